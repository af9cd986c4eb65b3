"""Primary key, foreign key, length and not-null constraints, which Parquet tables do not enforce themselves."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    nullif,
    struct,
    when,
)

from cellarmart.operators.joins import skew_join
from cellarmart.operators.reshape import union_all
from cellarmart.schemas import TEXT, Field, TableSpec
from cellarmart.workspace import materialize_if_large


class RejectedRowsError(ValueError):
    """Raised when a job in strict mode encounters rows that would otherwise be quarantined."""


def raise_if_rejected(rejected: DataFrame, message: str) -> None:
    """Raise ``RejectedRowsError`` with an example row unless ``rejected`` is empty."""
    example = rejected.first()
    if example is not None:
        raise RejectedRowsError(f"{message}, for example {example.asDict()}")


def conform_to_schema(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select the columns of ``spec``, matched case-insensitively, with their declared names, order and types."""
    source_names = {name.lower(): name for name in df.columns}
    resolved = (
        (field, source_names.get(field.name.lower(), field.name))
        for field in spec.fields
    )
    return df.select(
        *(col(name).cast(field.type).alias(field.name) for field, name in resolved)
    )


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows with no nulls in ``columns``. Unlike ``dropna``, this filter is pushed down to the Parquet scan."""
    return df.filter(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def nullify_empty_strings(df: DataFrame) -> DataFrame:
    """Replace empty strings with null in every string column."""
    return df.withColumns(
        {
            name: nullif(col(name), lit(""))
            for name, dtype in df.dtypes
            if dtype == "string"
        }
    )


def _is_missing(field: Field) -> Column:
    value = col(field.name)
    return value.isNull() | (value == "") if field.type == TEXT else value.isNull()


def has_missing_required(spec: TableSpec) -> Column:
    """Return whether a required value is missing. Empty strings count, since CSV cannot distinguish them from null."""
    return reduce(
        or_, (_is_missing(field) for field in spec.fields if field.required), lit(False)
    )


def find_missing_values(df: DataFrame, spec: TableSpec, key: str) -> DataFrame:
    """Return one (``row_key``, ``column_name``) row per missing required value."""
    required_fields = [
        field for field in spec.fields if field.required and field.name in df.columns
    ]
    missing = array_compact(
        array(*(when(_is_missing(field), field.name) for field in required_fields))
    )
    return df.select(col(key).alias("row_key"), explode(missing).alias("column_name"))


def exceeds_max_length(spec: TableSpec) -> Column:
    """Return whether any string exceeds its column's maximum length, measured in code points."""
    return reduce(
        or_,
        (length(name) > limit for name, limit in spec.max_lengths.items()),
        lit(False),
    )


def find_length_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the key, ``column_name``, ``actual_length`` and ``max_length`` of each string over its limit."""
    length_structs = (
        struct(
            lit(name).alias("column_name"),
            length(name).cast("long").alias("actual_length"),
            lit(limit).cast("long").alias("max_length"),
        )
        for name, limit in spec.max_lengths.items()
    )
    lengths = df.filter(exceeds_max_length(spec)).select(
        spec.key, inline(array(*length_structs))
    )
    return lengths.filter(col("actual_length") > col("max_length"))


def find_key_conflicts(stored: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Return the null or duplicate keys in the union of both tables, with the row count from each."""
    keys = union_all(
        df.select(col(key).alias("row_key"), lit(is_stored).alias("stored"))
        for df, is_stored in ((stored, True), (incoming, False))
    )
    counts = keys.groupBy("row_key").agg(
        count_if("stored").alias("stored_rows"),
        count_if(~col("stored")).alias("incoming_rows"),
    )
    is_duplicate = col("stored_rows") + col("incoming_rows") > 1
    problem = when(isnull("row_key"), "null_key").when(is_duplicate, "duplicate_key")
    flagged = counts.select(
        "row_key", problem.alias("problem"), "stored_rows", "incoming_rows"
    )
    return flagged.filter(isnotnull("problem"))


def find_orphan_keys(df: DataFrame, parents: DataFrame, column: str) -> DataFrame:
    """Return the distinct foreign keys in ``df`` that are missing from ``parents``, ignoring nulls."""
    # An anti join would be pushed below the distinct and shuffle every row. An outer join stays above it.
    parent_keys = parents.select(column, lit(True).alias("_known"))
    foreign_keys = filter_not_null(df, column).select(column).distinct()
    return (
        foreign_keys.join(parent_keys, column, "left")
        .filter(isnull("_known"))
        .drop("_known")
    )


def filter_by_foreign_keys(df: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """Keep the rows that reference one of ``keys``. If ``keys`` is small, ``df`` is not shuffled."""
    return skew_join(df, materialize_if_large(keys), column)


def validate_rows(
    df: DataFrame, spec: TableSpec, parents: DataFrame | None, carry: Sequence[str] = ()
) -> DataFrame:
    """Add ``problem`` with the first violation (null key, string too long, orphan foreign key), or null if valid.

    An existing ``problem`` is preserved. ``parents`` is the table the foreign key references;
    its columns listed in ``carry`` are added in the same join.
    """
    existing_problem = col("problem") if "problem" in df.columns else lit(None)
    problem = when(isnull(spec.key), "null_key").when(
        exceeds_max_length(spec), "too_long"
    )
    if foreign_key := spec.foreign_key:
        parent_keys = parents.select(
            foreign_key.column, *carry, lit(True).alias("_known")
        )
        df = skew_join(df, parent_keys, foreign_key.column, "left")
        problem = problem.when(
            isnotnull(foreign_key.column) & isnull("_known"), foreign_key.problem
        )
    return df.withColumn("problem", coalesce(existing_problem, problem)).drop("_known")


def flag_duplicate_keys(
    df: DataFrame, stored: DataFrame, key: str, order_col: str, claims: Column
) -> DataFrame:
    """Set ``problem`` to ``'duplicate_key'`` on otherwise valid rows whose key already exists.

    A key exists if it is in ``stored``, or in an earlier row by ``order_col`` that satisfies the ``claims`` predicate.
    The stored keys are only semi-joined to the batch, so a small batch does not shuffle a large table.
    """
    batch_keys = df.filter(claims).select(key, order_col)
    stored_keys = stored.select(key).join(
        batch_keys.select(key).distinct(), key, "left_semi"
    )
    first_seen = (
        union_all([batch_keys, stored_keys])
        .groupBy(key)
        .agg(
            F.min(order_col).alias("_holder"),
            bool_or(isnull(order_col)).alias("_stored"),
        )
    )
    is_duplicate = col("_stored") | (col("_holder") < col(order_col))
    problem = coalesce("problem", when(is_duplicate, "duplicate_key"))
    return (
        skew_join(df, first_seen, key, "left")
        .withColumn("problem", problem)
        .drop("_holder", "_stored")
    )


def find_duplicate_rows(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Return rows that duplicate a row with a lower ``key`` on ``columns``, with the lowest key as ``copy_of``."""
    groups = df.groupBy(*columns).agg(
        F.min(key).alias("copy_of"), count("*").alias("times_stored")
    )
    duplicate_groups = materialize_if_large(groups.filter(col("times_stored") > 1))
    duplicates = skew_join(
        df.select(key, *columns), duplicate_groups, columns, null_safe=True
    )
    return duplicates.filter(col(key) != col("copy_of")).select(
        key, "copy_of", "times_stored", *columns
    )
