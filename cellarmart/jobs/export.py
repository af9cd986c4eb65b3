"""Export job that writes the source tables as four JSON extracts."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_compact, col, from_json, map_values, size

from cellarmart.operators.reshape import union_with_source
from cellarmart.plans.star import build_extracts
from cellarmart.schemas import EXTRACTS
from cellarmart.sources.tables import TableSource
from cellarmart.sources.text_files import read_json, write_json
from cellarmart.workspace import run_concurrently, materialize_if_large


def export_extracts(source: TableSource, export_dir: str) -> None:
    """Write one JSON directory per endpoint under ``export_dir``, overwriting any previous export."""
    run_concurrently(
        *(
            partial(write_json, df, export_dir, name)
            for name, df in build_extracts(source).items()
        )
    )


def read_extracts(spark: SparkSession, export_dir: str) -> dict[str, DataFrame]:
    """Read the exported extracts, keyed by endpoint."""
    return _read_json_extracts(
        spark,
        {endpoint: f"{export_dir}/{endpoint}" for endpoint in EXTRACTS},
        arrays=False,
    )


def read_downloads(
    spark: SparkSession, paths: Mapping[str, str]
) -> dict[str, DataFrame]:
    """Read extracts stored as one JSON array per file. ``paths`` maps each endpoint to a file or directory."""
    return _read_json_extracts(spark, paths, arrays=True)


def _read_json_extracts(
    spark: SparkSession, paths: Mapping[str, str], arrays: bool
) -> dict[str, DataFrame]:
    extracts = {
        endpoint: read_json(spark, paths[endpoint], spec, arrays)
        for endpoint, spec in EXTRACTS.items()
    }
    # The wine extract feeds four of the five tables, so materialize it if large to avoid reparsing it for each.
    return {**extracts, "wine": materialize_if_large(extracts["wine"])}


def read_exported_records(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read every exported record as raw JSON text, with its key, field count and explicit null count."""

    def read_records(endpoint: str) -> DataFrame:
        lines = spark.read.text(f"{export_dir}/{endpoint}", lineSep="\n")
        return lines.withColumn(
            "fields", from_json("value", "map<string,string>")
        ).select(
            col("fields")[EXTRACTS[endpoint].key].alias("record_key"),
            size("fields").cast("long").alias("field_count"),
            (size("fields") - size(array_compact(map_values("fields"))))
            .cast("long")
            .alias("null_fields"),
            col("value").alias("record"),
        )

    return union_with_source(
        {endpoint: read_records(endpoint) for endpoint in EXTRACTS}, "endpoint"
    )
