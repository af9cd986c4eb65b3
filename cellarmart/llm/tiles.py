"""Pairwise comparisons within groups of any size, split into bounded tiles without emitting every pair.

Each group is hash-partitioned into blocks, and a tile is a pair of blocks. *Probe* rows are compared with their whole
group; other rows only with the probes. A tile emits a spanning forest, so it never outputs more edges than rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from cellarmart.llm.runtime import prepare_executors
from cellarmart.operators.joins import get_shuffle_partitions, skew_join
from cellarmart.workspace import materialize

# Minimum target block size, as a fraction of a full block.
MIN_BLOCK_FRACTION = 1 / 32


def block_count(spark: SparkSession, load: Column) -> Column:
    """Return the number of blocks to use for rows that would fill ``load`` full blocks.

    Each row is replicated once per block, so larger blocks reduce the shuffle. Blocks start small so that every task
    gets a tile, then grow with the group size until they are full.
    """
    blocks_for_parallelism = math.isqrt(2 * get_shuffle_partitions(spark))
    return greatest(
        ceil(load), least(ceil(load / MIN_BLOCK_FRACTION), lit(blocks_for_parallelism))
    )


def assign_blocks(
    df: DataFrame,
    group_cols: Sequence[str],
    hash_col: str,
    row_weight: Column,
    is_probe: Column,
) -> DataFrame:
    """Assign each row a ``block`` by hashing ``hash_col``. ``row_weight`` is its size as a fraction of a full block.

    The first ``probe_blocks`` of a group's ``blocks`` hold its probes. Groups without probes are dropped.
    """

    def count_blocks(condition: Column) -> Column:
        num_blocks = block_count(
            df.sparkSession, F.sum(when(condition, row_weight).otherwise(0))
        )
        return least(num_blocks, count_if(condition)).cast("int")

    group_stats = df.groupBy(*group_cols).agg(
        count_if(is_probe).alias("probes"),
        count_blocks(is_probe).alias("probe_blocks"),
        (count_blocks(is_probe) + count_blocks(~is_probe)).alias("blocks"),
    )
    probe_blocks = col("probe_blocks")
    row_hash = xxhash64(hash_col)
    block = when(is_probe, pmod(row_hash, probe_blocks)).otherwise(
        probe_blocks + pmod(row_hash, col("blocks") - probe_blocks)
    )
    return skew_join(
        df, materialize(group_stats.filter(probe_blocks > 0)), group_cols
    ).withColumn("block", block.cast("int"))


def compare_in_tiles(
    df: DataFrame,
    group_cols: Sequence[str],
    compare: Callable[[pa.Table, int], dict],
    schema: str,
) -> DataFrame:
    """Call ``compare(tile, num_probes)`` on every tile and return the resulting named arrays as a DataFrame.

    The first ``num_probes`` rows are compared with the rest of the tile, or with each other in a single-block tile.
    """
    prepare_executors(df.sparkSession)
    num_partners = when(col("block") < col("probe_blocks"), col("blocks")).otherwise(
        col("probe_blocks")
    )
    replicated = df.withColumn("partner", explode(sequence(lit(0), num_partners - 1)))
    replicated = replicated.filter(
        (col("probes") > 1) | (col("partner") != col("block"))
    )
    tile_keys = {"low": least("block", "partner"), "high": greatest("block", "partner")}

    def compare_tile(key, tile):
        *_, low, high = key
        block_ids = tile["block"].to_numpy()
        num_probes = int(np.sum(block_ids == low.as_py()))
        # Hashing can leave a block empty, in which case its partner has nothing to compare against.
        is_partner_empty = low != high and num_probes == len(tile)
        return pa.table(
            compare(
                tile.take(np.argsort(block_ids, kind="stable")),
                0 if is_partner_empty else num_probes,
            )
        )

    tiles = replicated.withColumns(tile_keys).drop(
        "partner", "probes", "probe_blocks", "blocks"
    )
    return tiles.groupBy(*group_cols, *tile_keys).applyInArrow(compare_tile, schema)


class UnionFind:
    """Track the connected components of a tile's rows. Rows with the same id start in the same component."""

    def __init__(self, ids: np.ndarray):
        self._ids = ids
        self.roots = ids.copy()

    def connect(self, row: int, neighbors: np.ndarray) -> None:
        roots_to_merge = np.unique(np.append(self.roots[neighbors], self.roots[row]))
        if len(roots_to_merge) > 1:
            self.roots[np.isin(self.roots, roots_to_merge[1:])] = roots_to_merge[0]

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each non-root id and its root, the lowest id in its component."""
        is_non_root = self.roots != self._ids
        ids, first_indices = np.unique(self._ids[is_non_root], return_index=True)
        return ids, self.roots[is_non_root][first_indices]
