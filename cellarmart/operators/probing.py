"""Incremental search of ranked lists with early termination.

A *probe* identifies a list by its key. It is joined to the first few entries, then to geometrically growing rank
ranges, until the search can rule out the remaining entries. Even very long lists therefore need few passes.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, floor, lit, sequence

from cellarmart.operators.joins import size_aware_join, shuffle_skew_join, spread
from cellarmart.workspace import (
    fits_broadcast_threshold_in_memory,
    materialize_if_large,
)

# Minimum tile size, in entries per join key. For longer ranges it grows with the square root of the range length.
TILE_SIDE = 256
# Per-row cost of a tiled join relative to a plain join.
_TILE_WORK = 8


class RankRange(NamedTuple):
    """An inclusive range from ``first`` to ``last`` of 1-based ranks (``place``), applied to every list."""

    first: int
    last: int

    def met_by(
        self, probes: DataFrame, entries: DataFrame, key: str, laid_out: bool = False
    ) -> DataFrame:
        """Join each probe to its list's entries in this range. Filters on the result are pushed into the join.

        Probes are never broadcast: Spark would estimate their size from their files and ignore per-tile replication.
        Set ``laid_out`` if they are already in small partitions, to skip repartitioning when entries are broadcast.
        """
        range_entries = materialize_if_large(
            entries.filter(col("place").between(self.first, self.last))
        )
        if fits_broadcast_threshold_in_memory(range_entries):
            return (probes if laid_out else spread(probes)).join(
                broadcast(range_entries.drop("place")), key
            )
        tile_size = max(TILE_SIDE, isqrt(TILE_SIDE * (self.last - self.first + 1)))
        tiled_entries = range_entries.withColumn(
            "tile", floor((col("place") - self.first) / tile_size)
        ).drop("place")
        last_tile = tiled_entries.select(F.max("tile")).first()[0] or 0
        tiled_probes = probes.withColumn(
            "tile", explode(sequence(lit(0).cast("long"), lit(last_tile)))
        )
        return shuffle_skew_join(
            tiled_probes,
            tiled_entries,
            [key, "tile"],
            keys_from=tiled_probes,
            growth=_TILE_WORK,
        ).drop("tile")

    def followed_by(self, probes: DataFrame, entries: DataFrame, key: str) -> DataFrame:
        """Join each probe to the first entry after this range, dropping probes whose list is exhausted."""
        next_entries = entries.filter(col("place") == self.last + 1).drop("place")
        return size_aware_join(probes, materialize_if_large(next_entries), key)


def generate_rank_ranges(initial_size: int, growth: int) -> Iterator[RankRange]:
    """Yield consecutive rank ranges indefinitely, multiplying the upper bound by ``growth`` each time."""
    rank_range = RankRange(1, initial_size)
    while True:
        yield rank_range
        rank_range = RankRange(rank_range.last + 1, rank_range.last * growth)
