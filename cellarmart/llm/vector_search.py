"""Exact top-k inner product search for many queries, using columnar branch-and-bound.

Every query block is paired with every candidate block. Within a tile, candidates are stored by dimension and scores
accumulate one dimension block at a time. The remaining dimensions can add at most the product of the two residual
norms, so pairs that can no longer reach a query's top k are pruned and the rest compacted. Based on
de Vries et al., "Efficient k-NN Search on Vertically Decomposed Data" (2002).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
    zeroifnull,
)

from cellarmart.llm.arrays import to_matrix
from cellarmart.llm.runtime import prepare_executors
from cellarmart.llm.tiles import block_count
from cellarmart.llm.vectors import is_finite, vector_cost
from cellarmart.operators.ranking import top_k

# Doubles multiply fastest and are exact below the first squared norm limit. Below the second, scores and their
# differences fit in int64. Larger norms need Python's arbitrary-precision integers.
_SQUARED_NORM_LIMITS = (2.0**51, 2.0**61)
_DOUBLES, _LONGS, _UNLIMITED = range(3)

_NO_SCORE = -(2**62)
_DIMENSION_BLOCKS = 8
# A dense matrix product is faster than gathering the unpruned pairs until their fraction drops below this threshold.
_COMPACTION_THRESHOLD = 1 / 16
_QUERIES_PER_STRIP = 256
_PAIRS_PER_STRIP = 1 << 17


@dataclass(frozen=True)
class SearchConfig:
    """Settings for finding ``k`` candidates per query, with each component x quantized to floor(``scale`` * x).

    A full query or candidate block holds ``block_values`` components.
    """

    k: int = 10
    scale: float = 1024
    block_values: int = 1 << 21

    def __post_init__(self):
        if self.k < 1:
            raise ValueError(f"k must be positive, not {self.k}")


def top_k_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    config: SearchConfig = SearchConfig(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return up to k best candidates per query as ``query_id``, 1-based ``rank``, ``id_col`` and ``score``.

    Ties go to the lower id, and a query never matches its own id. Rows are dropped if their id is null, or if their
    vector is null or has a null or non-finite component. Shorter vectors are treated as zero-padded, and scores are
    clipped to the int64 range. Duplicate candidates are ranked separately, duplicate queries count once, and
    queries with the same id share one ranking. Other columns are ignored. The result is empty if either input is.
    """
    prepare_executors(candidates.sparkSession)
    queries = _filter_valid_vectors(queries, id_col, vector_col)
    candidates = _filter_valid_vectors(candidates, id_col, vector_col)
    num_query_blocks = _block_count(queries, config)
    num_candidate_blocks = _block_count(candidates, config)
    # Cap duplicates at k copies: they all hash to the same block, and at most k of them can be ranked.
    copies = explode(sequence(lit(1), least("count", lit(config.k))))
    candidates = (
        candidates.groupBy("id", "vector")
        .count()
        .withColumn("count", copies)
        .drop("count")
    )
    queries = queries.distinct().withColumns(
        {
            "row": _hash_to_block(num_query_blocks),
            "column": _explode_blocks(num_candidate_blocks),
        }
    )
    candidates = candidates.withColumns(
        {
            "row": _explode_blocks(num_query_blocks),
            "column": _hash_to_block(num_candidate_blocks),
        }
    )
    tiles = queries.groupBy("row", "column").cogroup(
        candidates.groupBy("row", "column")
    )
    schema = "query_id long, id long, score long"
    tile_results = tiles.applyInArrow(
        lambda query_block, candidate_block: _search_tile(
            query_block, candidate_block, config
        ),
        schema,
    )
    ranked = top_k(tile_results, config.k, ["query_id"], [desc("score"), "id"], "rank")
    return ranked.select(
        "query_id", col("rank").cast("int"), col("id").alias(id_col), "score"
    )


def _filter_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    df = df.select(
        col(id_col).cast("long").alias("id"), col(vector_col).alias("vector")
    )
    return df.filter(col("id").isNotNull() & is_finite(col("vector")))


def _block_count(df: DataFrame, config: SearchConfig) -> int:
    load = zeroifnull(F.sum(vector_cost(size("vector")))) / config.block_values
    return max(df.agg(block_count(df.sparkSession, load)).first()[0], 1)


def _hash_to_block(num_blocks: int) -> Column:
    return pmod(xxhash64("id", "vector"), lit(num_blocks)).cast("int")


def _explode_blocks(num_blocks: int) -> Column:
    return explode(sequence(lit(0), lit(num_blocks - 1)))


def _group_by_length_and_dtype(
    block: pa.Table, scale: float
) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Yield (ascending ids, quantized vectors, precision) for each vector length and required precision in a block."""
    block = block.sort_by("id")
    lengths = pc.list_value_length(block["vector"]).to_numpy()
    for length in np.unique(lengths):
        group = block.filter(lengths == length)
        with np.errstate(over="ignore"):
            vectors = np.nan_to_num(
                np.floor(scale * to_matrix(group["vector"]).astype(np.float64))
            )
            precisions = np.digitize(
                np.square(vectors).sum(axis=1), _SQUARED_NORM_LIMITS
            )
        for precision in np.unique(precisions):
            yield group["id"].to_numpy()[precisions == precision], vectors[
                precisions == precision
            ], precision


def _search_tile(
    queries: pa.Table, candidates: pa.Table, config: SearchConfig
) -> pa.Table:
    results = [np.empty((3, 0), np.int64)]
    group_pairs = product(
        _group_by_length_and_dtype(queries, config.scale),
        _group_by_length_and_dtype(candidates, config.scale),
    )
    for (query_ids, query_vectors, query_precision), (
        ids,
        vectors,
        candidate_precision,
    ) in group_pairs:
        shared_dims = min(query_vectors.shape[1], vectors.shape[1])
        precision = max(query_precision, candidate_precision)
        query_vectors = query_vectors[:, :shared_dims]
        vectors = vectors[:, :shared_dims]
        if precision == _UNLIMITED:
            results.extend(
                _top_k_pairs_brute_force(
                    query_ids, query_vectors, ids, vectors, config.k
                )
            )
            continue
        to_columnar = partial(
            _ColumnarVectors, dtype=np.float64 if precision == _DOUBLES else np.int64
        )
        columnar_candidates = to_columnar(ids, vectors)
        for start in range(0, len(query_vectors), _QUERIES_PER_STRIP):
            strip = slice(start, start + _QUERIES_PER_STRIP)
            results.append(
                _top_k_pairs(
                    to_columnar(query_ids[strip], query_vectors[strip]),
                    columnar_candidates,
                    config.k,
                )
            )
    return pa.table(list(np.concatenate(results, axis=1)), ["query_id", "id", "score"])


def _top_k_pairs_brute_force(
    query_ids: np.ndarray,
    query_vectors: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> Iterator[np.ndarray]:
    """Yield each query's top k pairs using Python integers, for vectors whose sums and bounds could overflow int64."""
    to_python_ints = np.frompyfunc(int, 1, 1)
    limits = np.iinfo(np.int64)
    vectors = to_python_ints(vectors)
    for query_id, query in zip(query_ids, query_vectors):
        scores = np.clip(
            vectors @ to_python_ints(query), limits.min, limits.max
        ).astype(np.int64)
        # Unlike negation, the bitwise complement reverses the sort order without overflowing.
        order = np.argsort(~scores, kind="stable")
        top_indices = order[ids[order] != query_id][:k]
        yield np.stack(
            [np.full(len(top_indices), query_id), ids[top_indices], scores[top_indices]]
        )


class _ColumnarVectors:
    """Quantized vectors in columnar layout: ``blocks[b]`` has one row per dimension in block b.

    ``remaining[b]`` is a slightly inflated upper bound on each vector's norm over the dimensions after block b.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, dtype: type):
        parts = np.array_split(vectors.T, _DIMENSION_BLOCKS)
        self.ids = ids
        self.blocks = [np.ascontiguousarray(part, dtype) for part in parts]
        squared_norms = np.array(
            [np.square(part).sum(axis=0) for part in parts[1:]]
            + [np.zeros(len(vectors))]
        )
        self.remaining = np.sqrt(np.cumsum(squared_norms[::-1], axis=0)[::-1]) * (
            1 + 1e-9
        )


def _top_k_pairs(
    queries: _ColumnarVectors, candidates: _ColumnarVectors, k: int
) -> np.ndarray:
    """Return the query id, candidate id and score of each query's top k pairs.

    Candidates are scanned in strips that double in width, so the pruning thresholds rise early. They are also sorted
    by id, so a later candidate must score strictly higher to replace an earlier one.
    """
    top_pairs = np.empty((3, 0), np.int64)
    thresholds = np.full(len(queries.ids), _NO_SCORE)
    start = 0
    while start < len(candidates.ids):
        strip = slice(
            start, start + max(k, min(start, _PAIRS_PER_STRIP // len(queries.ids)))
        )
        new_pairs = _scores_above(queries, candidates, strip, thresholds)
        top_pairs = np.concatenate(
            [
                top_pairs,
                new_pairs[:, queries.ids[new_pairs[0]] != candidates.ids[new_pairs[1]]],
            ],
            axis=1,
        )
        top_pairs = top_pairs[
            :, np.lexsort((top_pairs[1], -top_pairs[2], top_pairs[0]))
        ]
        ranks = np.arange(top_pairs.shape[1]) - np.searchsorted(
            top_pairs[0], top_pairs[0]
        )
        thresholds[top_pairs[0, ranks == k - 1]] = top_pairs[2, ranks == k - 1]
        top_pairs = top_pairs[:, ranks < k]
        start = strip.stop
    return np.stack(
        [queries.ids[top_pairs[0]], candidates.ids[top_pairs[1]], top_pairs[2]]
    )


def _scores_above(
    queries: _ColumnarVectors,
    candidates: _ColumnarVectors,
    strip: slice,
    thresholds: np.ndarray,
) -> np.ndarray:
    """Return the query index, candidate index and score of each pair in ``strip`` that exceeds its query's threshold."""
    scores = 0
    block_iter = iter(range(_DIMENSION_BLOCKS))
    for block in block_iter:
        scores = scores + queries.blocks[block].T @ candidates.blocks[block][:, strip]
        is_active = thresholds[:, None] - scores < np.outer(
            queries.remaining[block], candidates.remaining[block, strip]
        )
        if np.count_nonzero(is_active) < _COMPACTION_THRESHOLD * is_active.size:
            break
    rows, columns = np.nonzero(is_active)
    scores = scores[is_active]
    columns = columns + strip.start
    for block in block_iter:
        scores += np.einsum(
            "dp,dp->p",
            queries.blocks[block][:, rows],
            candidates.blocks[block][:, columns],
        )
        is_active = (
            thresholds[rows] - scores
            < queries.remaining[block, rows] * candidates.remaining[block, columns]
        )
        rows = rows[is_active]
        columns = columns[is_active]
        scores = scores[is_active]
    return np.stack([rows, columns, scores.astype(np.int64)])
