"""Build a dimension from a list column: explode it and assign surrogate keys in order of first occurrence."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    inline_outer,
    isnotnull,
    lit,
    pmod,
    posexplode_outer,
    size,
    sort_array,
    struct,
    transform,
)

from cellarmart.functions.lists import is_list, parse_list_items, parse_list
from cellarmart.operators.ranking import with_global_row_number

# Exclusive upper bound on the length of an array.
_MAX_POSITIONS = 2**31


def explode_list(df: DataFrame, column: str, label_col: str) -> DataFrame:
    """Explode a list string into one row per item, with its 1-based ``position`` and its value in ``label_col``.

    An empty list produces one row with position 0 and a null label. Null and malformed strings produce no rows.
    """
    other_cols = [name for name in df.columns if name != column]
    items = df.filter(is_list(column)).select(
        *other_cols,
        posexplode_outer(parse_list_items(column)).alias("position", label_col),
    )
    return items.withColumn(
        "position", coalesce(col("position") + 1, lit(0)).cast("long")
    )


def explode_list_distinct(
    df: DataFrame, column: str, label_col: str, count_col: str
) -> DataFrame:
    """Explode a list string into one row per distinct item, with its first ``position``.

    ``count_col`` holds the number of distinct items in the list.
    """

    def with_position(item: Column, index: Column) -> Column:
        return struct(item.alias(label_col), (index + 1).cast("long").alias("position"))

    def is_first_occurrence(item: Column, index: Column) -> Column:
        return ~item[label_col].eqNullSafe(get("_sorted", index - 1)[label_col])

    sorted_df = df.withColumn(
        "_sorted", sort_array(transform(parse_list(column), with_position))
    )
    deduplicated = sorted_df.withColumn(
        "_firsts", F.filter("_sorted", is_first_occurrence)
    )
    items = deduplicated.withColumn(count_col, size("_firsts").cast("long")).select(
        "*", inline_outer("_firsts")
    )
    return items.filter(isnotnull(label_col)).drop(column, "_sorted", "_firsts")


def find_first_occurrences(
    items: DataFrame, label_col: str, order_by: Sequence[str]
) -> DataFrame:
    """Return each distinct label, including null, with its lowest ``order_by`` (id, list position) as ``first_seen``."""
    id_col, position_col = order_by
    # A numeric minimum uses hash aggregation, whereas a struct minimum would require sorting all items.
    first_occurrences = items.groupBy(label_col).agg(
        F.min(id_col).alias(id_col),
        F.min(
            col(id_col).cast("decimal(19,0)") * _MAX_POSITIONS + col(position_col)
        ).alias(position_col),
    )
    first_position = (
        pmod(position_col, lit(_MAX_POSITIONS)).cast("long").alias(position_col)
    )
    return first_occurrences.select(
        label_col, struct(id_col, first_position).alias("first_seen")
    )


def assign_surrogate_keys(labels: DataFrame, key: str, start: int) -> DataFrame:
    """Assign consecutive surrogate keys from ``start`` to the output of ``find_first_occurrences``."""
    return with_global_row_number(labels, ["first_seen"], key, start).drop("first_seen")
