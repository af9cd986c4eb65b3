"""JDBC reader for source tables in a relational database."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from cellarmart.operators.constraints import conform_to_schema
from cellarmart.schemas import ID, TableSpec


class JdbcTables:
    """Reads tables over up to ``connections`` parallel connections, range-partitioned by integer key.

    The database's JDBC driver JAR must be on Spark's classpath. ``properties`` holds the user,
    password and any other Spark JDBC options.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        connections: int = 16,
    ):
        self._spark = spark
        self._url = url
        # Without a fetch size, some databases return the entire result set at once.
        self._properties = {"fetchsize": "10000", **(properties or {})}
        self._connections = connections

    def read(self, spec: TableSpec) -> DataFrame:
        has_integer_key = spec.key is not None and spec.schema[spec.key].dataType == ID
        return conform_to_schema(
            self.scan(spec.name, spec.key if has_integer_key else None), spec
        )

    def query(self, sql: str, partition_col: str | None = None) -> DataFrame:
        """Push a SQL query down to the database and return its result."""
        return self.scan(f"({sql}) result", partition_col)

    def scan(self, table: str, partition_col: str | None = None) -> DataFrame:
        """Read a full table or view, range-partitioned by the integer column ``partition_col`` if given."""
        partition_options = {}
        if partition_col:
            bounds = self.query(
                f"SELECT MIN({partition_col}) AS lowest, MAX({partition_col}) AS highest FROM {table}"
            )
            lower_bound, upper_bound = bounds.first()
            if lower_bound is not None:
                partition_options = {
                    "column": partition_col,
                    "lowerBound": lower_bound,
                    "upperBound": upper_bound,
                    "numPartitions": self._connections,
                }
        return self._spark.read.jdbc(
            self._url, table, properties=self._properties, **partition_options
        )
