"""Submission deduplication and SCD Type 2 history. ``arrivalid`` orders submissions; higher is later."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, isnull, lit, struct

from cellarmart.operators.constraints import filter_not_null
from cellarmart.operators.joins import skew_join
from cellarmart.operators.ranking import first_per_group, with_global_row_number
from cellarmart.operators.reshape import union_all
from cellarmart.schemas import ID, TIME, TableSpec


def deduplicate_submissions(submissions: DataFrame) -> DataFrame:
    """Drop duplicate deliveries of the same submission."""
    return submissions.dropDuplicates(["arrivalid"])


def get_latest_versions(submissions: DataFrame, key: str) -> DataFrame:
    """Return the latest submission for each non-null key."""
    return first_per_group(
        filter_not_null(submissions, key), [key], [desc("arrivalid")]
    )


def initialize_history(df: DataFrame) -> DataFrame:
    """Create a history in which each row is the first and current version, with an unbounded validity period."""
    return df.withColumns(
        {
            "arrivalid": lit(None).cast(ID),
            "version": lit(1).cast(ID),
            "valid_from": lit(None).cast(TIME),
            "valid_to": lit(None).cast(TIME),
            "is_current": lit(True),
        }
    )


def _with_offset_version(
    numbered: DataFrame, key: str, offset: int, value: Column
) -> DataFrame:
    """Add ``_neighbour``, the ``value`` of the same key's version at the given ``offset``, like ``lead`` or ``lag``.

    Uses a self-join because a window would process all versions of a hot key in one task.
    """
    shifted = numbered.select(
        key, (col("_step") - offset).alias("_step"), value.alias("_neighbour")
    )
    return numbered.join(shifted, [key, "_step"], "left")


def extend_history(
    history: DataFrame, submissions: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return the history rows to upsert: the versions that ``submissions`` add or close.

    A submission creates a version unless it equals the preceding version or is older than the current one.
    """
    key, record = spec.key, struct(*spec.columns)
    incoming = deduplicate_submissions(
        filter_not_null(submissions, key)
    ).withColumnRenamed("received_at", "valid_from")
    current = history.filter("is_current").join(
        submissions.select(key).distinct(), key, "left_semi"
    )
    last_seen = current.select(key, col("arrivalid").alias("_seen"))
    incoming = skew_join(incoming, last_seen, key, "left", keys_from=submissions)
    new_submissions = incoming.filter(
        isnull("_seen") | (col("arrivalid") > col("_seen"))
    ).drop("_seen")

    numbered = with_global_row_number(
        union_all([current, new_submissions]), [key, "arrivalid"], "_step"
    )
    changed = _with_offset_version(numbered, key, -1, record).filter(
        ~record.eqNullSafe(col("_neighbour"))
    )
    numbered = with_global_row_number(
        changed.drop("_step", "_neighbour"), [key, "arrivalid"], "_step"
    )

    base_version = coalesce(F.max("version"), lit(1))
    offsets = numbered.groupBy(key).agg((base_version - F.min("_step")).alias("_shift"))
    versions = skew_join(
        _with_offset_version(numbered, key, 1, struct("valid_from")),
        offsets,
        key,
        keys_from=numbered,
    )
    scd_cols = {
        "version": col("_step") + col("_shift"),
        "valid_to": col("_neighbour.valid_from"),
        "is_current": isnull("_neighbour"),
    }
    return versions.withColumns(scd_cols).select(*history.columns)
