"""Sources for reading declared tables."""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from cellarmart.schemas import TableSpec
from cellarmart.sources.files import fingerprint

# Maximum files per micro-batch when processing a backlog, which limits the work lost to an interruption.
FILES_PER_BATCH = 10_000


class TableSource(Protocol):
    """A source of tables: a Parquet folder, a store, a catalog database or a JDBC database."""

    def read(self, spec: TableSpec) -> DataFrame:
        """Read the full table with its declared schema."""


class ParquetTables:
    """A folder that holds each table as ``<name>.parquet``, either a single file or a folder of files."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder.rstrip("/")

    def read(self, spec: TableSpec) -> DataFrame:
        return self._spark.read.schema(spec.schema).parquet(
            f"{self._folder}/{spec.name}.parquet"
        )

    def version(self, spec: TableSpec) -> str:
        """Return a short fingerprint that changes whenever the table's files do."""
        return fingerprint(self._spark, f"{self._folder}/{spec.name}.parquet")

    def stream(
        self, spec: TableSpec, files_per_batch: int = FILES_PER_BATCH
    ) -> DataFrame:
        """Read the table as a file stream, including files added later."""
        reader = self._spark.readStream.schema(spec.schema).option(
            "maxFilesPerTrigger", files_per_batch
        )
        # The file stream source rejects a path to a single file, but accepts a glob that matches one.
        return reader.parquet(f"{self._folder}/{{{spec.name}.parquet}}")


def read_table(spark: SparkSession, folder: str, spec: TableSpec) -> DataFrame:
    """Read one table from a Parquet folder."""
    return ParquetTables(spark, folder).read(spec)


def read_tables(spark: SparkSession, folder: str, *specs: TableSpec) -> list[DataFrame]:
    """Read the given tables from a Parquet folder, in the order of ``specs``."""
    return [read_table(spark, folder, spec) for spec in specs]
