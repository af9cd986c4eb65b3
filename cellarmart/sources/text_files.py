"""JSON and CSV files exchanged between jobs. Each table is a folder ``<folder>/<name>`` of part files."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from cellarmart.operators.joins import skew_join
from cellarmart.operators.ranking import with_global_row_number
from cellarmart.operators.reshape import union_with_source
from cellarmart.schemas import BULK_LINES, TableSpec

# RFC 4180 quoting with no trimming, so that padding, quotes and line breaks are preserved.
_CSV = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Multiline CSV files are not splittable, so limit the size of each file.
CSV_ROWS_PER_FILE = 1_000_000


def write_json(rows: DataFrame, folder: str, name: str) -> None:
    """Overwrite an export with JSON Lines files, including null fields."""
    rows.write.mode("overwrite").option("ignoreNullFields", False).json(
        f"{folder}/{name}"
    )


def read_json(
    spark: SparkSession, path: str, spec: TableSpec | None = None, arrays: bool = False
) -> DataFrame:
    """Read JSON objects, one per line or, with ``arrays``, one array per file.

    Without a ``spec`` the schema is inferred. A malformed record fails the job.
    """
    return spark.read.json(
        path, schema=spec and spec.schema, multiLine=arrays, mode="FAILFAST"
    )


def read_pages(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Read each endpoint's downloaded file or folder as unvalidated pages, numbered in file path order."""
    pages_by_endpoint = {
        endpoint: spark.read.text(path, wholetext=True).select(
            "_metadata.file_path", col("value").alias("payload")
        )
        for endpoint, path in paths.items()
    }
    return with_global_row_number(
        union_with_source(pages_by_endpoint, "endpoint"),
        ["endpoint", "file_path"],
        "pageid",
    )


def write_csv(rows: DataFrame, folder: str, name: str) -> None:
    """Overwrite an export as CSV with headers. Nulls and empty strings are both written as empty fields."""
    writer = rows.write.options(
        **_CSV, emptyValue="", maxRecordsPerFile=CSV_ROWS_PER_FILE
    )
    writer.mode("overwrite").csv(f"{folder}/{name}")


def read_csv(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Read CSV files with a declared schema. A mismatched header or a malformed record fails the job.

    Spark only parses the columns that a query uses, so a load must read every column to validate them all.
    """
    reader = spark.read.options(
        **_CSV, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    return reader.schema(spec.schema).csv(path)


def read_lines(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read text files into the bulk loader's input schema, numbering the lines in file path order."""
    lines = spark.read.text(path).select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("place_in_block"),
        col("value").alias("line"),
    )
    lines = with_global_row_number(
        lines, ["file_name", "block", "place_in_block"], "lineid"
    )
    headers = lines.groupBy("file_name").agg(F.min("lineid").alias("header"))
    numbered_lines = skew_join(lines, headers, "file_name").withColumns(
        {"table_name": lit(table_name), "line_no": col("lineid") - col("header") + 1}
    )
    return numbered_lines.select(*BULK_LINES.columns)
