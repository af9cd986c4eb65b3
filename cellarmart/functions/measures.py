"""Deterministic sums and means that do not depend on row order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, rint, try_divide

SUM_TYPE = "decimal(28,9)"


def exact_sum(value: Column | str) -> Column:
    """Aggregate values into a decimal sum, exact to nine places. Returns null if there is no finite sum.

    Each value is split into whole quarters and a remainder in billionths. Doubles add whole numbers
    without rounding error, so rows are summed with fast double arithmetic and only the totals are cast to decimal.
    """
    value = col(value) if isinstance(value, str) else value
    quarters = rint(value * 4)
    billionths = rint((value - quarters / 4) * 1e9)
    total = (F.sum(quarters) / 4).try_cast(SUM_TYPE) + (
        F.sum(billionths) / 1e9
    ).try_cast(SUM_TYPE)
    return total.cast(SUM_TYPE)


def round_measure(value: Column | str) -> Column:
    """Round to two decimal places (half away from zero) and cast to double."""
    return F.round(value, 2).cast("double")


def _safe_divide(total: Column | str, count: Column | str) -> Column:
    total = col(total) if isinstance(total, str) else total
    return try_divide(total.cast(SUM_TYPE), count)


def mean_from_sum(total: Column | str, count: Column | str) -> Column:
    """Compute the unrounded mean from an ``exact_sum`` and its count. Returns null if the count is 0."""
    return _safe_divide(total, count).cast("double")


def score_from_sum(total: Column | str, count: Column | str) -> Column:
    """Compute the mean from an ``exact_sum`` and its count, rounding as a decimal so that 4.975 becomes 4.98."""
    return round_measure(_safe_divide(total, count))


def score(rating: Column | str) -> Column:
    """Aggregate the non-null ratings into a mean, rounded to two decimal places."""
    return score_from_sum(exact_sum(rating), F.count(rating))


def mean_score(column: str) -> Column:
    """Aggregate two-decimal scores into an unrounded mean. Equal means produce identical doubles."""
    return try_divide(F.sum(rint(col(column) * 100)), F.count(column) * 100)
