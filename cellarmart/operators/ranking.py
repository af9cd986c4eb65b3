"""Top-k, row numbering and ranking that avoid processing an entire group in a single task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    get,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    spark_partition_id,
)

from cellarmart.functions.constants import constant_array
from cellarmart.operators.joins import ROWS_PER_SLICE, skew_join
from cellarmart.workspace import materialize_if_large, materialize_with_metrics

SortOrder = Sequence[Column | str]

# ``monotonically_increasing_id`` stores the row index within a partition in the lower 33 bits.
_IDS_PER_PARTITION = 1 << 33


def top_k(
    df: DataFrame,
    k: int,
    group_cols: Sequence[str],
    order_by: SortOrder,
    name: str = "position",
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in the column ``name``.

    Spark plans this filter as a group limit before the shuffle, so each map task emits at most
    ``k`` rows per group, regardless of group size.
    """
    numbered = df.withColumn(
        name, row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    )
    return numbered.filter(col(name) <= k).withColumn(name, col(name).cast("long"))


def first_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Return the first row of each group."""
    return top_k(df, 1, group_cols, order_by, "_first").drop("_first")


def with_global_row_number(
    df: DataFrame, order_by: SortOrder, name: str, start: int = 1
) -> DataFrame:
    """Number all rows consecutively from ``start``. ``order_by`` must have no ties.

    Rows are range-partitioned, numbered within each partition and materialized to fix the partition boundaries.
    Only the row count of each partition except the last is collected, to compute the partition offsets.
    """
    index_cols = {
        "_range": spark_partition_id(),
        "_place": monotonically_increasing_id() % _IDS_PER_PARTITION,
    }
    partitioned, metrics = materialize_with_metrics(
        df.orderBy(*order_by).withColumns(index_cols), last=F.max("_range")
    )
    last_partition = metrics["last"] or 0
    sizes = (
        dict(
            partitioned.filter(col("_range") < last_partition)
            .groupBy("_range")
            .count()
            .collect()
        )
        if last_partition
        else {}
    )
    offsets = list(
        accumulate(
            (sizes.get(index, 0) for index in range(last_partition)), initial=start
        )
    )
    return partitioned.withColumn(
        name, col("_place") + get(constant_array(offsets, "long"), "_range")
    ).drop(*index_cols)


def _with_group_start(
    numbered: DataFrame, group_cols: Sequence[str], name: str
) -> DataFrame:
    group_starts = materialize_if_large(
        numbered.groupBy(*group_cols).agg(F.min(name).alias("_start"))
    )
    return skew_join(numbered, group_starts, group_cols, null_safe=True)


def with_group_row_number(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder, name: str
) -> DataFrame:
    """Number each group's rows from 1. Large groups are sorted across multiple tasks."""
    numbered = _with_group_start(
        with_global_row_number(df, [*group_cols, *order_by], name), group_cols, name
    )
    return numbered.withColumn(name, col(name) - col("_start") + 1).drop("_start")


def rank_descending(df: DataFrame, measure_col: str, key: str, name: str) -> DataFrame:
    """Rank all rows by ``measure_col``, highest first. Ties share a rank and leave a gap: 1, 2, 2, 4."""
    numbered = _with_group_start(
        with_global_row_number(df, [desc(measure_col), key], name), [measure_col], name
    )
    return numbered.withColumn(name, col("_start")).drop("_start")


def find_first_free_ranks(
    groups: DataFrame, taken_ranks: DataFrame, group_cols: Sequence[str], k: int
) -> DataFrame:
    """Return each group's ``k`` lowest 1-based ranks (``place``) not in ``taken_ranks``, numbered by ``position``.

    ``groups`` holds the number of taken ranks in ``taken_count``, so only the first ``taken_count + k`` ranks
    need checking. Long ranges are split across tasks. Groups with no taken ranks get the first ``k`` without
    a shuffle.
    """
    max_rank = col("taken_count") + k
    has_taken_ranks = col("taken_count") > 0
    default_ranks = groups.filter(~has_taken_ranks).withColumn(
        "place", explode(constant_array(list(range(1, k + 1)), "long"))
    )
    chunks = groups.filter(has_taken_ranks).withColumn(
        "_from", explode(sequence(lit(1), max_rank, lit(ROWS_PER_SLICE)))
    )
    chunk_ranks = sequence("_from", least(max_rank, col("_from") + ROWS_PER_SLICE - 1))
    candidates = chunks.repartition(*group_cols, "_from").withColumn(
        "place", explode(chunk_ranks)
    )
    free_ranks = candidates.join(taken_ranks, [*group_cols, "place"], "left_anti").drop(
        "_from", "taken_count"
    )
    default_ranks = default_ranks.drop("taken_count").withColumn(
        "position", col("place")
    )
    return top_k(free_ranks, k, group_cols, ["place"]).unionByName(default_ranks)
