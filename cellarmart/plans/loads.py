"""Validation of submissions and CSV lines before they are loaded into a source table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bit_xor,
    coalesce,
    col,
    count,
    get,
    isnotnull,
    isnull,
    lit,
    when,
    xxhash64,
)

from cellarmart.functions.delimited import parse_value, plain_fields, quoted_fields
from cellarmart.operators.constraints import (
    validate_rows,
    flag_duplicate_keys,
    filter_not_null,
)
from cellarmart.operators.joins import skew_join
from cellarmart.operators.versions import deduplicate_submissions
from cellarmart.schemas import TEXT, TableSpec
from cellarmart.sources.tables import TableSource
from cellarmart.workspace import materialize, materialize_if_large


def _read_parent_table(source: TableSource, spec: TableSpec) -> DataFrame | None:
    return source.read(spec.foreign_key.parent) if spec.foreign_key else None


def validate_submissions(
    submissions: DataFrame, spec: TableSpec, source: TableSource
) -> DataFrame:
    """Deduplicate submissions and record any row-level validation error in ``problem``."""
    return materialize(
        validate_rows(
            deduplicate_submissions(submissions), spec, _read_parent_table(source, spec)
        )
    )


def resolve_insert_outcomes(
    submissions: DataFrame, spec: TableSpec, source: TableSource
) -> DataFrame:
    """Determine each submission's ``outcome`` as if they were inserted sequentially in arrival order.

    No loop is needed: for each key not already stored, the first otherwise valid submission is accepted.
    """
    validated = validate_submissions(submissions, spec, source)
    flagged = flag_duplicate_keys(
        validated, source.read(spec), spec.key, "arrivalid", claims=isnull("problem")
    )
    return flagged.withColumn("outcome", coalesce("problem", lit("appended"))).drop(
        "problem"
    )


def extract_data_lines(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """Return a table's non-header lines. Unlike ``lineid``, the offset ``place`` is independent of other files."""
    data_lines = lines.filter((col("table_name") == spec.name) & (col("line_no") > 1))
    start_ids = materialize_if_large(
        data_lines.groupBy("file_name").agg(F.min("lineid").alias("start"))
    )
    offset = (col("lineid") - col("start")).alias("place")
    return skew_join(data_lines, start_ids, "file_name").select(
        "lineid", "file_name", "line_no", offset, "line"
    )


def compute_file_digests(lines: DataFrame) -> DataFrame:
    """Compute an order-sensitive digest, ``contents``, for each file in the output of ``extract_data_lines``."""
    return lines.groupBy("file_name").agg(
        bit_xor(xxhash64("place", "line")).alias("contents")
    )


def parse_lines(lines: DataFrame, spec: TableSpec, quoted: bool) -> DataFrame:
    """Parse each ``line`` into typed columns by position. All values are null for a line with a ``problem``."""
    split_fields = quoted_fields if quoted else plain_fields
    passthrough_columns = lines.drop("line").columns
    raw_values = {field: get("texts", index) for index, field in enumerate(spec.fields)}
    parsed = lines.select(
        *passthrough_columns, split_fields(col("line")).alias("texts")
    ).withColumns(
        {
            field.name: parse_value(raw_value, field.type)
            for field, raw_value in raw_values.items()
        }
    )
    parse_error = when(~array_size("texts").eqNullSafe(len(raw_values)), "field_count")
    for field, raw_value in raw_values.items():
        if field.type != TEXT:
            parse_error = parse_error.when(
                raw_value.isNotNull() & isnull(field.name), "bad_value"
            )
    values = (when(isnull("problem"), col(name)).alias(name) for name in spec.columns)
    return parsed.withColumn("problem", parse_error).select(
        *passthrough_columns, *values, "problem"
    )


def validate_lines(
    lines: DataFrame, spec: TableSpec, source: TableSource, quoted: bool
) -> DataFrame:
    """Parse and validate each line. A file is marked ``loaded`` only if none of its lines has a ``problem``.

    Every parseable line counts in the duplicate key check, so a file's outcome never depends on whether another loads.
    """
    parsed = materialize(parse_lines(lines, spec, quoted))
    validated = validate_rows(parsed, spec, _read_parent_table(source, spec))
    flagged = materialize(
        flag_duplicate_keys(
            validated, source.read(spec), spec.key, "lineid", isnotnull(spec.key)
        )
    )
    rejected_files = (
        filter_not_null(flagged, "problem")
        .select("file_name", lit(False).alias("loaded"))
        .distinct()
    )
    results = skew_join(
        flagged, materialize_if_large(rejected_files), "file_name", "left"
    ).fillna({"loaded": True})
    return results.select(*parsed.columns, "loaded")


def summarize_file_loads(validated_lines: DataFrame) -> DataFrame:
    """Count total and invalid lines per file in the output of ``validate_lines``."""
    by_file = validated_lines.groupBy("file_name", "loaded")
    return by_file.agg(
        count("*").alias("line_count"), count("problem").alias("bad_lines")
    )
