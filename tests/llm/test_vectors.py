"""Tests for embedding deduplication and vector search against brute-force NumPy and Python references."""

from __future__ import annotations

import math

import numpy as np
import pytest

from cellarmart.llm import queries, statements
from cellarmart.llm.embedding_duplicates import Quantised, embedding_duplicate_groups
from cellarmart.llm.vector_search import SearchConfig, top_k_inner_products
from tests.llm.support import find_connected_components, run_duckdb_query
from tests.support import assert_rows_equal, create_df, load

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"
VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_groups(rows: list[tuple]) -> list[tuple]:
    ids, vectors, labels = map(np.array, zip(*rows))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    components = find_connected_components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    return [
        (node, degree - 1, components[node], components[node] == node)
        for node, degree in zip(ids, adjacency.sum(axis=1))
    ]


def brute_force_search(
    query_rows: list[tuple], corpus_rows: list[tuple], k: int
) -> list[tuple]:
    def score(query: list[float], vector: list[float]) -> int:
        inner_product = sum(
            math.floor(1024 * x) * math.floor(1024 * y) for x, y in zip(query, vector)
        )
        return min(max(inner_product, -(2**63)), 2**63 - 1)

    results = []
    for query_id, query in query_rows:
        candidates = [
            (-score(query, vector), vec_id)
            for vec_id, vector in corpus_rows
            if vec_id != query_id
        ]
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(candidates)[:k], 1)
        ]
    return results


def test_embedding_duplicates_matches_brute_force_and_sql(spark, medium_dir):
    groups = queries.embedding_duplicates(spark, medium_dir)
    assert_rows_equal(
        groups,
        brute_force_groups(
            [tuple(row.values()) for row in load(medium_dir, "embeddings")]
        ),
    )
    assert_rows_equal(
        groups,
        run_duckdb_query(statements.EMBEDDING_DUPLICATES, medium_dir, "embeddings"),
    )


@pytest.mark.parametrize("block_rows", [40, 4000])
def test_groups_near_threshold_clusters_and_exact_duplicates(
    spark, as_if_large, block_rows
):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(30, 16))[rng.integers(0, 30, 900)] + 0.33 * rng.normal(
        size=(900, 16)
    )
    vectors = np.concatenate(
        [
            vectors * rng.uniform(0.01, 100, (900, 1)),
            np.repeat(vectors[:2], 200, axis=0),
        ]
    )
    rows = list(
        zip(
            rng.permutation(1300).tolist(),
            vectors.tolist(),
            rng.binomial(1, 0.2, 1300).tolist(),
        )
    )
    expected = brute_force_groups(rows)
    assert 100 < sum(is_canonical for *_, is_canonical in expected) < 700
    assert_rows_equal(
        embedding_duplicate_groups(
            create_df(spark, EMBEDDINGS_SCHEMA, rows), block_values=64 * block_rows
        ),
        expected,
    )


@pytest.mark.parametrize("length", [1, 3, 64, 2000])
def test_quantised_cosine_upper_bound_is_valid_and_tight(length):
    vectors = np.random.default_rng(0).standard_t(3, (300, length)) + 1
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    quantised = Quantised.of(unit_vectors)
    slack = (
        quantised.highest_cosines(slice(None), slice(None))
        - unit_vectors @ unit_vectors.T
    )
    assert (
        quantised.codes.dtype == np.int8
        and slack.min() >= 0
        and np.median(slack) < 0.06
    )


def test_invalid_embeddings_form_singleton_groups(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    rows = [
        *((10 + i, vector, 1) for i, vector in enumerate(invalid_vectors)),
        (1, [1e300, 1e300], 1),
        (2, [1e-300, 1e-300], 1),
        (3, [1.0, 1.0], 1),
        (3, [1.0, 1.0], 1),
        (4, [1.0, 1.0], None),
        (5, [1.0, 1.0], None),
        (6, [1.0, 1.0, 0.0], 1),
        (None, [1.0, 1.0], 1),
    ]
    embeddings = create_df(spark, EMBEDDINGS_SCHEMA, rows).selectExpr(
        "*", "1 AS id", "2 AS n_links", "3 AS block"
    )
    duplicates = [(1, 3, 1, True), (2, 3, 1, False), (3, 3, 1, False), (3, 3, 1, False)]
    singletons = [
        (vec_id, 0, vec_id, True) for vec_id in (4, 5, 6, None, *range(10, 22))
    ]
    assert_rows_equal(embedding_duplicate_groups(embeddings), duplicates + singletons)
    assert embedding_duplicate_groups(embeddings.limit(0)).collect() == []


def test_nearest_vectors_matches_sql(spark, medium_dir):
    expected = run_duckdb_query(statements.NEAREST_VECTORS, medium_dir, "embeddings")
    assert_rows_equal(queries.nearest_vectors(spark, medium_dir), expected)


@pytest.mark.parametrize("spread", [0.001, 1, 100_000])
def test_multi_block_search_is_exact_with_ties_and_large_scores(spark, spread):
    vectors = (
        spread * np.random.default_rng(0).normal(size=(1500, 20)) * 0.9 ** np.arange(20)
    )
    rows = list(enumerate([*vectors.tolist(), *[vectors[0].tolist()] * 500]))
    config = SearchConfig(block_values=64 * 500)
    actual = top_k_inner_products(
        create_df(spark, VECTORS_SCHEMA, rows[::80]),
        create_df(spark, VECTORS_SCHEMA, rows),
        config,
    )
    assert_rows_equal(actual, brute_force_search(rows[::80], rows, 10))


def test_search_handles_mixed_magnitudes(spark):
    rng = np.random.default_rng(0)
    magnitudes = rng.choice([1, 1e5, 1e9, 1e30], (600, 1), p=[0.95, 0.02, 0.02, 0.01])
    rows = list(enumerate((magnitudes * rng.normal(size=(600, 12))).tolist()))
    vectors = create_df(spark, VECTORS_SCHEMA, rows)
    actual = top_k_inner_products(
        vectors, vectors, SearchConfig(k=20, block_values=64 * 200)
    )
    assert_rows_equal(actual, brute_force_search(rows, rows, 20))


def test_inner_product_avoids_catastrophic_cancellation(spark):
    vectors = create_df(
        spark, VECTORS_SCHEMA, [(1, [1e30, 1.0, 1e30]), (2, [1e30, 3.0, -1e30])]
    )
    assert_rows_equal(
        top_k_inner_products(vectors, vectors), [(1, 1, 2, 3 << 20), (2, 1, 1, 3 << 20)]
    )


def test_search_skips_invalid_vectors_and_handles_edge_cases(spark):
    valid = [
        (1, [1.0, -0.0001]),
        (2, [0.0, 0.0]),
        (3, [-1.0]),
        (4, []),
        (5, [0.5] * 50_000),
        (10, [1e300]),
    ]
    invalid = [
        (6, None),
        (7, [1.0, None]),
        (8, [math.nan]),
        (9, [math.inf]),
        (None, [1.0, 1.0]),
    ]
    df = create_df(spark, VECTORS_SCHEMA, [*valid, valid[0], *invalid]).selectExpr(
        "*", "1 AS score", "2 AS row", "3 AS id"
    )
    assert_rows_equal(
        top_k_inner_products(df, df), brute_force_search(valid, [*valid, valid[0]], 10)
    )
    assert top_k_inner_products(df.limit(0), df).collect() == []
    assert top_k_inner_products(df, df.limit(0)).collect() == []
