"""Databases in the session catalog, which expose tables by name to SQL users and dashboards."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from cellarmart.operators.constraints import conform_to_schema
from cellarmart.schemas import TableSpec
from cellarmart.workspace import unique_name


def _quote_sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class Database:
    """A handle to a catalog database, which may not exist yet."""

    def __init__(self, spark: SparkSession, name: str):
        if not re.fullmatch(r"\w+", name, re.ASCII):
            raise ValueError(
                f"a database name holds only letters, digits and '_', unlike {name!r}"
            )
        self._spark = spark
        self.name = name

    def _qualified(self, spec: TableSpec) -> str:
        return f"`{self.name}`.`{spec.name}`"

    def create(self, below: str) -> None:
        """Create the database if it does not exist, located in a unique subdirectory of ``below``."""
        location = _quote_sql_literal(f"{below}/{unique_name(self.name)}")
        self._spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.name}` LOCATION {location}"
        )

    def drop(self) -> None:
        """Drop the database and all its tables, if it exists. Attached external files are not deleted."""
        self._spark.sql(f"DROP DATABASE IF EXISTS `{self.name}` CASCADE")

    def has(self, spec: TableSpec) -> bool:
        return self._spark.catalog.tableExists(self._qualified(spec))

    def read(self, spec: TableSpec) -> DataFrame:
        return conform_to_schema(self._spark.table(self._qualified(spec)), spec)

    def overwrite(self, spec: TableSpec, df: DataFrame) -> None:
        """Overwrite the table with ``df``, creating it with the declared schema if it does not exist."""
        table = self._qualified(spec)
        self._spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({spec.schema.toDDL()}) USING parquet"
        )
        conform_to_schema(df, spec).write.insertInto(table, overwrite=True)

    def attach(self, spec: TableSpec, path: str) -> None:
        """Point the table at fully written Parquet files in a single catalog operation, creating it if needed."""
        table = self._qualified(spec)
        location = _quote_sql_literal(path)
        if self.has(spec):
            self._spark.sql(f"ALTER TABLE {table} SET LOCATION {location}")
        else:
            self._spark.sql(
                f"CREATE TABLE {table} ({spec.schema.toDDL()}) USING parquet LOCATION {location}"
            )

    def drop_table(self, spec: TableSpec) -> None:
        self._spark.sql(f"DROP TABLE IF EXISTS {self._qualified(spec)}")
