"""Data-skipping filters built from a batch's values, so joins against a large history read only relevant files."""

from __future__ import annotations

from functools import reduce
from itertools import pairwise
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_from_unix_date, lit, shiftright

from cellarmart.schemas import TIME

# Maximum number of ranges per filter. Beyond this, ranges are widened so every value is still covered.
MAX_RANGES = 32

_BUCKET_BITS = 12


def _compute_covering_ranges(values: DataFrame) -> list[tuple[int, int]]:
    """Return ranges that cover an integer column while excluding the widest gaps between its values."""
    values = values.toDF("value").select(col("value").cast("long")).dropna()
    min_max_exprs = F.min("value"), F.max("value")
    min_value, max_value = values.agg(*min_max_exprs).first()
    if min_value is None:
        return []
    bucket = shiftright(
        "value", max((max_value - min_value).bit_length() - _BUCKET_BITS, 0)
    )
    bucket_bounds = sorted(
        row[1:] for row in values.groupBy(bucket).agg(*min_max_exprs).collect()
    )
    gaps = sorted(
        (right[0] - left[1], index)
        for index, (left, right) in enumerate(pairwise(bucket_bounds), start=1)
    )
    splits = sorted(index for width, index in gaps[1 - MAX_RANGES :] if width > 1)
    return [
        (bucket_bounds[start][0], bucket_bounds[stop - 1][1])
        for start, stop in pairwise([0, *splits, len(bucket_bounds)])
    ]


def near_ids(rows: DataFrame, column: str) -> Column:
    """Build a range filter on ``column`` that matches every id in ``rows``, with some false positives."""
    return reduce(
        or_,
        (
            col(column).between(*bounds)
            for bounds in _compute_covering_ranges(rows.select(column))
        ),
        lit(False),
    )


def build_day_pruning_filter(days: DataFrame, start_col: str, end_col: str) -> Column:
    """Build a filter matching every period from ``start_col`` to ``end_col`` that overlaps one of the epoch ``days``."""

    def start_of_day(day: int) -> Column:
        return date_from_unix_date(lit(day)).cast(TIME)

    predicates = (
        (col(end_col) >= start_of_day(first))
        & (col(start_col) < start_of_day(last + 1))
        for first, last in _compute_covering_ranges(days)
    )
    return reduce(or_, predicates, lit(False))


def build_key_pruning_filter(keys: DataFrame) -> Column:
    """Build a filter matching the given distinct, non-null ``keys``, or all rows if there are over ``MAX_RANGES``."""
    key_rows = keys.take(MAX_RANGES + 1)
    predicates = (
        reduce(and_, (col(name) == key[name] for name in keys.columns))
        for key in key_rows
    )
    return (
        lit(True) if len(key_rows) > MAX_RANGES else reduce(or_, predicates, lit(False))
    )
