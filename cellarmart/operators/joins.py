"""Joins for skewed data, where one key may account for a large share of the rows.

Adaptive query execution (AQE) only splits a skewed join when both sides come directly from a shuffle,
which rules out the common case of a join to an aggregate. This module salts hot keys instead.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    create_map,
    desc,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType, StringType

from cellarmart.workspace import (
    cached,
    get_input_sizes,
    fits_broadcast_threshold,
    fits_broadcast_threshold_in_memory,
    materialize,
)

SALT_COLUMN = "_salt"
# A key with fewer rows than this is never worth salting.
ROWS_PER_SLICE = 100_000
# Limits the hot keys collected to the driver. Any key beyond the limit has under 0.1% of the rows.
MAX_HOT_KEYS = 1_000
# Fraction of rows sampled to detect hot keys. Affects only partitioning, never the result.
COUNTED_SHARE = 0.01
# Target input bytes per partition for ``spread``.
MIN_SKEW_BYTES = 1 << 20
# Target input bytes per partition for sorts and aggregations, which need tens of times as much memory.
PORTION_BYTES = 8 << 20
MAX_PARTITIONS = 100_000

_DETERMINISTIC_TYPES = (IntegralType, StringType)
_UNKNOWN_SIZE = 2**63 - 1


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def spread(rows: DataFrame, *key: str) -> DataFrame:
    """Repartition into small partitions before a step that multiplies rows, which AQE cannot anticipate."""
    target_partitions = max(
        rows.sparkSession.sparkContext.defaultParallelism,
        sum(get_input_sizes(rows)) // MIN_SKEW_BYTES,
    )
    return rows.repartition(
        min(target_partitions, get_shuffle_partitions(rows.sparkSession)), *key
    )


def estimate_partition_count(*dfs: DataFrame, growth: int = 1) -> int:
    """Estimate the partition count that bounds partition size when ``dfs`` expand by a factor of ``growth``."""
    spark = dfs[0].sparkSession
    total_bytes = sum(sum(get_input_sizes(df)) for df in dfs)
    if total_bytes >= _UNKNOWN_SIZE:
        return get_shuffle_partitions(spark)
    min_partitions = min(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    )
    return max(
        min_partitions, min(total_bytes * growth // PORTION_BYTES, MAX_PARTITIONS)
    )


def repartition_by_size(rows: DataFrame, *key: str, growth: int = 1) -> DataFrame:
    """Repartition into partitions of bounded size, so any grouping that includes ``key`` needs no further shuffle.

    Intended for small groups, where map-side aggregation saves nothing and buffers an entire input split.
    """
    return rows.repartition(estimate_partition_count(rows, growth=growth), *key)


@dataclass(frozen=True)
class _SaltingPlan:
    """Salting for a skewed join. ``slices`` evaluates to the number of salt buckets for a row's key."""

    slices: Column

    @classmethod
    def needed_by(cls, rows: DataFrame, on: Sequence[str]) -> _SaltingPlan | None:
        """Plan salt buckets of about a quarter of an average partition each, or return ``None`` if no key is hot."""
        keys = rows.select(*on)
        # Cast so both sides of the join hash a key identically, even if one uses a narrower type.
        key_hash = xxhash64(
            *(
                col(field.name).try_cast(field.dataType)
                for field in keys.schema.toNullable()
            )
        )
        counts = (
            keys.sample(COUNTED_SHARE, seed=0)
            .select(key_hash.alias("key"))
            .rollup("key")
            .count()
        )
        min_count = ROWS_PER_SLICE * COUNTED_SHARE
        top_counts = dict(
            counts.filter(col("count") > min_count)
            .orderBy(desc("count"))
            .take(MAX_HOT_KEYS + 1)
        )
        bucket_size = max(
            min_count,
            top_counts.pop(None, 0) / (4 * get_shuffle_partitions(rows.sparkSession)),
        )
        buckets_by_key = {
            value: math.ceil(count / bucket_size)
            for value, count in top_counts.items()
            if count > bucket_size
        }
        if not buckets_by_key:
            return None
        bucket_map = create_map(
            *(lit(number) for entry in buckets_by_key.items() for number in entry)
        )
        return cls(
            when(key_hash.isin(*buckets_by_key), bucket_map[key_hash]).otherwise(1)
        )

    def scatter(self, rows: DataFrame, is_unmatchable: Column) -> DataFrame:
        """Assign each row to one of its key's salt buckets. Where ``is_unmatchable``, the salt is unrestricted.

        The salt is a hash of the row's integer and string columns. Unlike random numbers or floating-point
        sums, these are deterministic across task retries, so no row is duplicated or lost.
        """
        row_hash = F.hash(
            *(
                field.name
                for field in rows.schema
                if isinstance(field.dataType, _DETERMINISTIC_TYPES)
            )
        )
        return rows.withColumn(
            SALT_COLUMN,
            when(is_unmatchable, row_hash).otherwise(pmod(row_hash, self.slices)),
        )

    def replicate(self, lookup: DataFrame) -> DataFrame:
        """Replicate each row to every salt bucket of its key."""
        return lookup.withColumn(
            SALT_COLUMN, explode(sequence(lit(0), self.slices - 1))
        )


def build_hot_key_predicate(rows: DataFrame, *key: str) -> Column | None:
    """Return a predicate matching keys with too many rows for one task, or ``None`` if there are none."""
    salting_plan = (
        None if fits_broadcast_threshold(rows) else _SaltingPlan.needed_by(rows, key)
    )
    return salting_plan.slices > 1 if salting_plan else None


def null_safe_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an equi-join that treats null keys as equal."""
    join_key = struct(*on)
    return (
        rows.withColumn("_key", join_key)
        .join(lookup.withColumn("_key", join_key).drop(*on), "_key", how)
        .drop("_key")
    )


def skew_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    keys_from: DataFrame | None = None,
    null_safe: bool = False,
) -> DataFrame:
    """Compute ``rows.join(lookup, on, how)`` where ``rows`` has hot keys and ``lookup`` does not.

    Uses a plain join if ``rows`` is small, and broadcasts a ``lookup`` that is known to be small. Otherwise hot
    keys are salted across several tasks, which requires their rows to differ in an integer or string column.
    Hot keys are detected eagerly by scanning ``keys_from``, a cheap table with the same keys, or else ``rows``.
    In the latter case, ``rows`` produced by another join is materialized first to avoid recomputation.
    """
    _check_saltable(how)
    on = [on] if isinstance(on, str) else list(on)
    join = null_safe_join if null_safe else DataFrame.join
    if fits_broadcast_threshold(rows):
        return join(rows, lookup, on, how)
    if fits_broadcast_threshold(lookup):
        return join(rows, broadcast(lookup), on, how)
    rows, lookup, on = _salt_join_inputs(rows, lookup, on, keys_from, null_safe)
    return join(rows, lookup, on, how).drop(SALT_COLUMN)


def _check_saltable(how: str) -> None:
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would repeat the replicated lookup rows")


def _salt_join_inputs(
    rows: DataFrame,
    lookup: DataFrame,
    on: list[str],
    keys_from: DataFrame | None,
    null_safe: bool = False,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return both join inputs and the join keys, salted if any key is hot."""
    if keys_from is None:
        rows = keys_from = materialize(rows) if len(get_input_sizes(rows)) > 1 else rows
    if salting_plan := _SaltingPlan.needed_by(keys_from, on):
        is_unmatchable = lit(False) if null_safe else reduce(or_, map(isnull, on))
        return (
            salting_plan.scatter(rows, is_unmatchable),
            salting_plan.replicate(lookup),
            [*on, SALT_COLUMN],
        )
    return rows, lookup, on


def shuffle_skew_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    keys_from: DataFrame | None = None,
    growth: int = 1,
) -> DataFrame:
    """Perform a ``skew_join`` that broadcasts neither side, with partitions sized by ``estimate_partition_count``."""
    _check_saltable(how)
    rows, lookup, on = _salt_join_inputs(rows, lookup, list(on), keys_from)
    num_partitions = estimate_partition_count(rows, lookup, growth=growth)
    return (
        rows.repartition(num_partitions, *on)
        .join(lookup.repartition(num_partitions, *on).hint("merge"), on, how)
        .drop(SALT_COLUMN)
    )


def size_aware_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str,
    how: str = "inner",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Perform a ``skew_join`` on inputs whose file size is a poor estimate because of arrays or row fan-out.

    ``rows`` is never broadcast, and ``lookup`` only after its in-memory size has been measured.
    """
    _check_saltable(how)
    if fits_broadcast_threshold_in_memory(lookup):
        return rows.join(broadcast(lookup), on, how)
    return shuffle_skew_join(rows, lookup, [on], how, keys_from)


@contextmanager
def repeated_join(
    rows: DataFrame, on: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield an inner ``skew_join`` for loops. ``rows`` is shuffled and sorted once; calls shuffle only the lookup.

    The partitioned rows are cached for the duration of the ``with`` block. Partitions lost with an executor
    are recomputed from ``rows``, which should be materialized.
    """
    salting_plan = (
        None if fits_broadcast_threshold(rows) else _SaltingPlan.needed_by(rows, [on])
    )
    rows, join_keys = (
        (salting_plan.scatter(rows, isnull(on)), [on, SALT_COLUMN])
        if salting_plan
        else (rows, [on])
    )
    with cached(
        spread(rows, *join_keys).sortWithinPartitions(*join_keys)
    ) as partitioned:
        # Populate the cache first; until then Spark ignores its partitioning and sort order.
        partitioned.count()

        def join(lookup: DataFrame) -> DataFrame:
            return partitioned.join(
                (salting_plan.replicate(lookup) if salting_plan else lookup).hint(
                    "merge"
                ),
                join_keys,
            ).drop(SALT_COLUMN)

        yield join
