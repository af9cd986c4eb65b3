"""Incremental updates to running totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct, zeroifnull

from cellarmart.operators.joins import null_safe_join


def add_stored_totals(
    increments: DataFrame, stored_totals: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Add ``stored_totals`` to each key's ``increments``. Only keys present in ``increments`` are returned."""
    measures = [field for field in increments.schema if field.name not in key_cols]
    previous_totals = stored_totals.select(
        *key_cols, struct(*(field.name for field in measures)).alias("_before")
    )
    sum_exprs = {
        field.name: (zeroifnull(field.name) + zeroifnull(f"_before.{field.name}")).cast(
            field.dataType
        )
        for field in measures
    }
    return (
        null_safe_join(increments, previous_totals, key_cols, "left")
        .withColumns(sum_exprs)
        .drop("_before")
    )
