"""Sessionization: group each key's events into sessions separated by an inactivity gap."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    lag,
    lit,
    sequence,
    to_date,
    unix_date,
    when,
)

from cellarmart.operators.joins import skew_join


def with_session_start(
    events: DataFrame, key: str, time_col: str, gap: timedelta, output_col: str
) -> DataFrame:
    """Add each event's session start time. Inactivity longer than ``gap`` ends a session.

    Events are grouped into time buckets of width ``gap``, so no bucket spans two sessions. The window runs over
    a key's buckets rather than its events, so its size is bounded by the time range even for a hot key.
    """
    seconds = (col(time_col) - lit("0001-01-01").cast("timestamp_ntz")).cast("long")
    bucketed_events = events.withColumn(
        "_slot", floor(seconds / int(gap.total_seconds()))
    )
    buckets = bucketed_events.groupBy(key, "_slot").agg(
        F.min(time_col).alias("_first"), F.max(time_col).alias("_last")
    )
    bucket_window = Window.partitionBy(key).orderBy("_slot")
    continues_session = col("_first") - lag("_last").over(bucket_window) <= lit(gap)
    boundaries = buckets.withColumn(
        "_opens", when(continues_session, None).otherwise(col("_first"))
    )
    session_starts = boundaries.select(
        key, "_slot", F.max("_opens").over(bucket_window).alias(output_col)
    )
    return skew_join(bucketed_events, session_starts, [key, "_slot"]).drop("_slot")


def _explode_days(df: DataFrame, start: Column, end: Column) -> DataFrame:
    return df.withColumn(
        "_day",
        explode(sequence(*(unix_date(to_date(bound)) for bound in (start, end)))),
    )


def explode_period_days(
    periods: DataFrame, start_col: str, end_col: str, margin: timedelta = timedelta()
) -> DataFrame:
    """Return the epoch days within ``margin`` of each period, without deduplicating."""
    return _explode_days(
        periods, col(start_col) - margin, col(end_col) + margin
    ).select("_day")


def find_nearby_sessions(
    sessions: DataFrame, events: DataFrame, gap: timedelta
) -> DataFrame:
    """Return the (key, start, end) ``sessions`` overlapping a day within ``gap`` of that key's (key, time) ``events``.

    The result includes every session that the events extend or merge.
    """
    (key, start_col, end_col), event_time = sessions.columns, col(events.columns[1])
    days = (
        _explode_days(events, event_time - gap, event_time + gap)
        .select(key, "_day")
        .distinct()
    )
    return (
        _explode_days(sessions, col(start_col), col(end_col))
        .join(days, days.columns, "left_semi")
        .drop("_day")
        .distinct()
    )


def find_session_events(
    events: DataFrame, time_col: str, sessions: DataFrame
) -> DataFrame:
    """Return the events in the given (key, start, end) ``sessions``, using an equi-join on key and day."""
    key, start_col, end_col = sessions.columns
    session_days = _explode_days(sessions, col(start_col), col(end_col))
    same_day_events = skew_join(
        _explode_days(events, col(time_col), col(time_col)), session_days, [key, "_day"]
    )
    return same_day_events.filter(
        col(time_col).between(col(start_col), col(end_col))
    ).select(*events.columns)
