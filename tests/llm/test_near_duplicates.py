"""Tests for near-duplicate grouping against a brute-force pairwise comparison. All texts are synthetic."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest

from cellarmart.llm import near_duplicates, queries, setsketch, statements
from cellarmart.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    find_connected_components,
    run_duckdb_query,
)
from tests.support import assert_rows_equal, create_df


def shingles(text: str | None) -> set:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, min(len(words), 1)))
    }


def brute_force_deduplicate(rows: list[tuple]) -> list[tuple]:
    shingled_docs = [(doc_id, shingles(text)) for doc_id, text in rows]
    valid_docs = [
        (doc_id, shingle_set)
        for doc_id, shingle_set in shingled_docs
        if doc_id is not None and shingle_set
    ]
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(valid_docs, 2)
        if 100 * len(x & y) >= 75 * len(x | y)
    ]
    components = find_connected_components([doc_id for doc_id, _ in rows], edges)
    return [
        (doc_id, len(shingle_set), components[doc_id], components[doc_id] == doc_id)
        for doc_id, shingle_set in shingled_docs
    ]


def make_numbered_text(prefix: str, start: int, end: int) -> str:
    return " ".join(f"{prefix}{number}" for number in range(start, end))


def make_edited_copies(
    prefix: str,
    num_copies: int,
    edit_counts: range,
    rng: random.Random,
    choices: int = 10**6,
) -> list[str]:
    texts = []
    for _ in range(num_copies):
        words = make_numbered_text(prefix, 0, 120).split()
        for position in rng.sample(range(120), rng.choice(edit_counts)):
            words[position] = f"edit{rng.randrange(choices)}"
        texts.append(" ".join(words))
    return texts


def test_query_matches_duckdb_reference(spark, medium_dir):
    expected = run_duckdb_query(statements.NEAR_DUPLICATES, medium_dir, "documents")
    assert 50 < sum(not is_kept for *_, is_kept in expected) < 500
    assert_rows_equal(queries.near_duplicates(spark, medium_dir), expected)


def test_splitting_skewed_buckets_into_blocks_preserves_groups(spark, as_if_large):
    rng = random.Random(1)
    texts = [
        # The originals are omitted, so most edges between these copies do not involve a pivot.
        *make_edited_copies("a", 200, range(2, 7), rng),
        *make_edited_copies("b", 60, range(1, 5), rng),
        *make_edited_copies("c", 100, range(3, 6), rng, choices=1),
        *(make_numbered_text("chain", start, start + 40) for start in range(0, 200, 4)),
        *(
            f"{make_numbered_text('footer', 0, 40)} {make_numbered_text(f'own{i}_', 0, 2 + i % 12)}"
            for i in range(60)
        ),
        *["one text over and over again"] * 150,
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    groups = near_duplicate_groups(
        create_df(spark, DOCUMENTS_SCHEMA, rows), SimilarityConfig(block_documents=8)
    )
    assert_rows_equal(groups, brute_force_deduplicate(rows))


def test_similarity_threshold_and_edge_case_rows(spark):
    rows = [
        (1, make_numbered_text("at", 0, 104)),
        (2, make_numbered_text("at", 0, 79)),
        (3, make_numbered_text("below", 0, 104)),
        (4, make_numbered_text("below", 0, 78)),
        (5, None),
        (6, None),
        (7, ""),
        (8, " \t\n"),
        (9, "Two\x0bWORDS"),
        (10, " two words "),
        (11, "words two"),
        (12, "two\xa0words"),
        (13, "Émile"),
        (14, "émile"),
        (-15, make_numbered_text("long", 0, 200_000)),
        (2**40, make_numbered_text("long", 20_000, 210_000)),
        (16, "twice the same"),
        (16, "twice the same"),
        (17, "twice the same"),
        (17, "words two"),
        (None, "two words"),
    ]
    documents = create_df(spark, DOCUMENTS_SCHEMA, rows).selectExpr(
        "*", "1 AS size", "2 AS component", "3 AS kept"
    )
    expected = brute_force_deduplicate(rows)
    assert {
        (2, 75, 1, False),
        (4, 74, 4, True),
        (10, 1, 9, False),
        (16, 1, 11, False),
    } < set(expected)
    assert_rows_equal(near_duplicate_groups(documents), expected)


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        ("x", 3, "a b"),
        ("y", 2, "A B"),
        ("y", 2, "A B"),
        ("z", 4, None),
        ("z", None, "a b"),
        ("w", 5, "c"),
    ]
    deduplicated_df = drop_near_duplicates(
        create_df(spark, "kept string, doc_id long, text string", rows)
    )
    assert deduplicated_df.columns == ["kept", "doc_id", "text"]
    assert_rows_equal(
        deduplicated_df,
        [("y", 2, "A B"), ("z", 4, None), ("z", None, "a b"), ("w", 5, "c")],
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(create_df(spark, DOCUMENTS_SCHEMA, [])).collect() == []


@pytest.mark.parametrize("choices", [10**6, 20])
def test_large_group_of_edited_copies_needs_few_probes(spark, monkeypatch, choices):
    probe_counts = []
    original_links = near_duplicates._links

    def links_spy(grouped_df, *args):
        probe_counts.extend(
            row["count"]
            for row in grouped_df.filter("is_probe").groupBy("group").count().collect()
        )
        return original_links(grouped_df, *args)

    monkeypatch.setattr(near_duplicates, "_links", links_spy)
    texts = [
        *make_edited_copies("a", 1500, range(1, 12), random.Random(2), choices),
        make_numbered_text("a", 0, 120),
    ]
    groups = near_duplicate_groups(create_df(spark, DOCUMENTS_SCHEMA, enumerate(texts)))
    assert groups.filter("kept").count() > 900
    assert max(probe_counts) < 15


def test_merged_sketches_equal_sketch_of_union():
    left, right = np.random.default_rng(0).integers(0, 2**64, (2, 3000), np.uint64)
    sketches = setsketch.build_sketches([left, right, left[:0]], 128)
    assert (
        sketches.max(axis=0) == setsketch.build_sketches([np.union1d(left, right)], 128)
    ).all()


@pytest.mark.parametrize(
    ("shared", "own", "other"),
    [(300, 50, 50), (300, 100, 0), (30, 3, 7), (100, 150, 150)],
)
def test_estimates_and_band_collisions_match_jaccard_similarity(shared, own, other):
    similarity = shared / (shared + own + other)
    estimates = []
    candidate_flags = []
    band_matches = []
    for members in np.random.default_rng(1).integers(
        0, 2**64, (500, own + shared + other), np.uint64
    ):
        first, second = setsketch.build_sketches(
            [members[: own + shared], members[own:]], 128
        )
        estimate = setsketch.JointEstimate(
            first, own + shared, second[None], np.array([shared + other])
        )
        estimates.append(estimate.similarity()[0])
        candidate_flags.append(estimate.may_reach(0.75)[0])
        band_matches.append((first == second).reshape(32, 4).all(axis=1).sum())
    assert (
        np.mean(estimates) == pytest.approx(similarity, abs=0.01)
        and np.std(estimates) < 0.045
    )
    assert set(candidate_flags) == {similarity >= 0.75}
    assert np.mean(band_matches) == pytest.approx(32 * similarity**4, abs=0.4)
    assert np.var(band_matches) < 1.25 * 32 * similarity**4 * (1 - similarity**4)
