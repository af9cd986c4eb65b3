"""Group duplicate embeddings by exact cosine similarity against a threshold.

Identical vectors are deduplicated first. The rest are compared per label in tiles, using dot products of 8-bit codes.
Each vector's quantisation error norm bounds the error of those products, so only pairs that may reach the threshold
are recomputed in double precision. Each tile returns link counts and a union-find forest instead of all pairs.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exists,
    lit,
    monotonically_increasing_id,
    size,
)

from cellarmart.llm.arrays import to_matrix
from cellarmart.llm.tiles import UnionFind, compare_in_tiles, assign_blocks
from cellarmart.llm.vectors import is_finite, vector_cost
from cellarmart.operators.components import connected_components
from cellarmart.operators.joins import skew_join
from cellarmart.workspace import materialize

_MAX_CODE = 127
# Tolerance for rounding error in the bound itself, which is computed in single precision.
_MARGIN = 1e-5
# Number of tile rows per matrix multiplication.
_CHUNK_SIZE = 128


def embedding_duplicate_groups(
    embeddings: DataFrame,
    threshold: float = 0.93,
    key: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    block_values: int = 1 << 21,
) -> DataFrame:
    """Return one row per vector with its integer ``key``, ``n_links``, ``component_id`` and ``kept``.

    Vectors with the same label and dimension are linked if their cosine similarity is at least ``threshold``.
    ``n_links`` counts the other directly linked rows. ``component_id`` is the minimum key in the connected component,
    and that vector is kept. A full block holds ``block_values`` elements, so higher dimensions mean fewer rows.

    A row with a null key or label is left unlinked and kept, as is a vector that is null, empty or zero or has
    a null or non-finite element. Duplicate rows are counted separately, and rows with the same key belong to the same
    component. Other columns are ignored. Empty input returns an empty result.
    """
    if not -1 <= threshold <= 1:
        raise ValueError(f"a cosine lies between -1 and 1, unlike {threshold}")
    df = embeddings.select(col(key).cast("long"), label_col, vector_col).toDF(
        "id", "label", "vector"
    )
    is_valid_vector = is_finite(col("vector")) & exists(
        "vector", lambda value: value != 0
    )
    is_eligible = col("id").isNotNull() & col("label").isNotNull() & is_valid_vector
    grouped = df.filter(is_eligible).groupBy("label", "vector")
    distinct = grouped.agg(
        F.min("id").alias("lowest"),
        count("*").alias("copies"),
        size("vector").alias("length"),
    )
    distinct = materialize(distinct.withColumn("number", monotonically_increasing_id()))

    group_cols = ["label", "length"]
    schema = "number long, lowest long, root long, links long"
    blocks = assign_blocks(
        distinct,
        group_cols,
        "number",
        vector_cost(col("length")) / block_values,
        lit(True),
    )
    tile_results = materialize(
        compare_in_tiles(
            blocks, group_cols, partial(_link_tile, threshold=threshold), schema
        )
    )
    counts = tile_results.groupBy("number").agg(F.sum("links").alias("links"))
    n_links = (col("copies") - 1 + coalesce("links", lit(0))).alias("n_links")
    linked = (
        distinct.join(counts, "number", "left")
        .select("label", "vector", "lowest", n_links)
        .filter("n_links > 0")
    )
    vertices = skew_join(
        df.filter(is_eligible), materialize(linked), ["label", "vector"], "left"
    )
    ineligible = df.filter(~is_eligible).select("id", lit(None), lit(None))
    vertices = materialize(vertices.select("id", "lowest", "n_links").union(ineligible))

    edges = tile_results.select("lowest", "root").union(
        vertices.select("id", "lowest").dropna()
    )
    component = coalesce("component", "id")
    return vertices.join(
        connected_components(edges, "id", "component"), "id", "left"
    ).select(
        col("id").alias(key),
        coalesce("n_links", lit(0)).alias("n_links"),
        component.alias("component_id"),
        col("id").eqNullSafe(component).alias("kept"),
    )


class Quantised(NamedTuple):
    """Unit vectors approximated as 8-bit ``codes`` times ``scales``, with quantisation error norms in ``errors``."""

    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, unit_vectors: np.ndarray) -> Quantised:
        scales = np.abs(unit_vectors).max(axis=1) / _MAX_CODE
        codes = np.rint(unit_vectors / scales[:, None]).astype(np.int8)
        errors = np.linalg.norm(unit_vectors - codes * scales[:, None], axis=1)
        return cls(codes, scales.astype(np.float32), errors.astype(np.float32))

    def highest_cosines(self, rows: slice, columns: slice) -> np.ndarray:
        """Return cosine upper bounds: for unit vectors x = x' + e and y = y' + f, x.y <= x'.y' + |e| + |f| + |e||f|."""
        # Float multiplication is fastest, and the chosen dtype represents these integers exactly.
        dtype = np.float32 if self.codes.shape[1] * _MAX_CODE**2 < 2**24 else np.float64
        bounds = self.codes[rows].astype(dtype) @ self.codes[columns].astype(dtype).T
        bounds *= np.outer(self.scales[rows], self.scales[columns])
        bounds += np.outer(1 + self.errors[rows], 1 + self.errors[columns])
        return bounds - (1 - _MARGIN)


def _link_tile(tile: pa.Table, probes: int, threshold: float) -> dict:
    """Return the linked row count and minimum connected id for each vector that has links in this tile."""
    vectors = to_matrix(tile["vector"]).astype(np.float64)
    # Scaling by a power of two preserves cosines and avoids overflow or underflow when squaring extreme values.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    norms = np.linalg.norm(vectors, axis=1)
    quantised = Quantised.of(vectors / norms[:, None])
    copies = tile["copies"].to_numpy()
    links = np.zeros(len(tile), np.int64)
    forest = UnionFind(tile["lowest"].to_numpy())
    for row_start in range(0, probes, _CHUNK_SIZE):
        col_start = probes if probes < len(tile) else row_start
        is_candidate = (
            quantised.highest_cosines(
                slice(row_start, min(row_start + _CHUNK_SIZE, probes)),
                slice(col_start, None),
            )
            >= threshold
        )
        if col_start == row_start:
            is_candidate = np.triu(is_candidate, 1)
        for row in row_start + np.flatnonzero(is_candidate.any(axis=1)):
            neighbors = col_start + np.flatnonzero(is_candidate[row - row_start])
            neighbors = neighbors[
                vectors[neighbors] @ vectors[row] / (norms[neighbors] * norms[row])
                >= threshold
            ]
            links[row] += copies[neighbors].sum()
            links[neighbors] += copies[row]
            forest.connect(row, neighbors)
    columns = {name: tile[name].to_numpy() for name in ("number", "lowest")} | {
        "root": forest.roots,
        "links": links,
    }
    return {name: values[links > 0] for name, values in columns.items()}
