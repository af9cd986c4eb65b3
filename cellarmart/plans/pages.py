"""Downloaded extracts. A page is a single endpoint response and should contain a JSON array of records."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    coalesce,
    col,
    desc,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    map_keys,
    nullif,
    posexplode_outer,
    sha2,
    struct,
    transform,
    when,
)

from cellarmart.functions.names import mart_name
from cellarmart.functions.payloads import (
    json_kind,
    json_records,
    json_value,
    classify_payload_error,
    record_count,
)
from cellarmart.operators.constraints import filter_not_null
from cellarmart.operators.joins import skew_join
from cellarmart.operators.ranking import first_per_group
from cellarmart.schemas import EXTRACTS
from cellarmart.workspace import materialize


def parse_pages(
    pages: DataFrame, endpoints: Iterable[str] = tuple(EXTRACTS)
) -> DataFrame:
    """Parse the given endpoints' pages into one typed row per record, with its ``pageid`` and 1-based ``position``.

    A page with no records yields one row with a null ``position``; if it could not be parsed,
    ``fault`` holds the reason. Columns belonging to other endpoints are null.
    """
    endpoints = list(endpoints)
    field_types = {
        field.name: field.type
        for endpoint in endpoints
        for field in EXTRACTS[endpoint].fields
    }
    endpoint_pages = pages.filter(col("endpoint").isin(endpoints))
    records = (
        endpoint_pages.withColumn("records", json_records(col("payload"), field_types))
        .withColumn(
            "fault", when(isnull("records"), classify_payload_error(col("payload")))
        )
        .select(
            "pageid",
            "endpoint",
            "fault",
            posexplode_outer("records").alias("index", "record"),
        )
    )
    values = (
        json_value(col("record")[name], data_type).alias(name)
        for name, data_type in field_types.items()
    )
    position = (col("index") + 1).cast("long").alias("position")
    return records.select("pageid", "endpoint", "fault", position, *values)


def get_endpoint_records(parsed: DataFrame, endpoint: str) -> DataFrame:
    """Return one endpoint's records from the output of ``parse_pages``, including duplicates and null keys."""
    records = filter_not_null(parsed, "position").filter(col("endpoint") == endpoint)
    return records.select("pageid", "position", *EXTRACTS[endpoint].columns)


def _record_key() -> Column:
    endpoint = col("endpoint")
    return coalesce(
        *(
            when(endpoint == name, col(spec.key).cast("string"))
            for name, spec in EXTRACTS.items()
        )
    )


def find_keyless_records(parsed: DataFrame) -> DataFrame:
    """Find records with a null key across all endpoints in the output of ``parse_pages``."""
    return filter_not_null(parsed, "position").filter(_record_key().isNull())


def latest_extracts(parsed: DataFrame) -> dict[str, DataFrame]:
    """Split the output of ``parse_pages`` into the four extracts, keeping the last downloaded record per key."""
    keyed = filter_not_null(parsed.withColumn("key", _record_key()), "key")
    latest = materialize(
        first_per_group(keyed, ["endpoint", "key"], [desc("pageid"), desc("position")])
    )
    return {
        name: latest.filter(col("endpoint") == name).select(*spec.columns)
        for name, spec in EXTRACTS.items()
    }


def validate_pages(pages: DataFrame) -> DataFrame:
    """Return each page's ``status``, ``record_count`` and the earlier page it duplicates, if any.

    Pages are compared by SHA-256 digest, so the payloads themselves are never shuffled.
    """
    is_valid = isnotnull("record_count")
    validated = materialize(
        pages.withColumn(
            "record_count", record_count(col("payload")).cast("long")
        ).select(
            "pageid",
            "endpoint",
            when(is_valid, "ok")
            .otherwise(classify_payload_error(col("payload")))
            .alias("status"),
            "record_count",
            when(is_valid, sha2("payload", 256)).alias("digest"),
        )
    )
    originals = (
        filter_not_null(validated, "digest")
        .groupBy("endpoint", "digest")
        .agg(F.min("pageid").alias("original"))
    )
    duplicate_of = nullif(col("original"), col("pageid")).alias("repeat_of")
    joined = skew_join(validated, originals, ["endpoint", "digest"], "left")
    return joined.select("pageid", "endpoint", "status", "record_count", duplicate_of)


def profile_field_types(pages: DataFrame) -> DataFrame:
    """Profile each endpoint's fields: JSON type, mart column name, and present, missing and null counts."""
    records = pages.select(
        "endpoint", explode(json_records(col("payload"))).alias("record")
    )
    # Append a null field name as a sentinel to count records in the same pass.
    field_names = array_append(
        array_distinct(map_keys("record")), lit(None).cast("string")
    )
    entries = transform(
        field_names,
        lambda name: struct(
            name.alias("field"), json_kind(col("record")[name]).alias("kind")
        ),
    )
    counts = materialize(
        records.select("endpoint", inline(entries))
        .groupBy("endpoint", "field", "kind")
        .count()
    )
    endpoint_totals = counts.filter(isnull("field")).select(
        "endpoint", col("count").alias("record_count")
    )
    inferred_type = when(F.min("kind") != F.max("kind"), "mixed").otherwise(
        coalesce(F.min("kind"), lit("null"))
    )
    field_stats = (
        filter_not_null(counts, "field")
        .groupBy("endpoint", "field")
        .agg(
            inferred_type.alias("json_type"),
            F.sum("count").alias("present"),
            F.sum(when(isnull("kind"), col("count")).otherwise(0)).alias("null_count"),
        )
    )
    return skew_join(field_stats, endpoint_totals, "endpoint").select(
        "endpoint",
        "field",
        mart_name(col("endpoint"), col("field")).alias("column_name"),
        "json_type",
        "present",
        (col("record_count") - col("present")).alias("missing"),
        "null_count",
    )
