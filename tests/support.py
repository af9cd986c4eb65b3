"""Shared test helpers."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cellarmart import schemas
from cellarmart.queries import sql
from cellarmart.schemas import TableSpec

INPUT_TABLES = (
    *schemas.SOURCE_TABLES,
    *(spec.incoming for spec in schemas.SUBMITTED_TABLES),
    schemas.BULK_LINES,
    schemas.EXTRACT_PAGES,
    schemas.FACET_REQUESTS,
    schemas.CARD_PICKS,
)

_SPARK_TYPES = {"VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


def create_df(
    spark: SparkSession, schema: str | TableSpec, rows: Iterable[tuple | dict]
) -> DataFrame:
    """Create a small DataFrame from tuples or dicts. Columns missing from a dict are null."""
    struct = (
        schema.schema if isinstance(schema, TableSpec) else StructType.fromDDL(schema)
    )
    return spark.createDataFrame(_to_arrow_table(struct, rows), struct)


def _to_arrow_table(schema: StructType, rows: Iterable[tuple | dict]) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def append_parquet_file(
    data_dir: Path, spec: TableSpec, rows: Iterable[tuple | dict]
) -> None:
    """Append a Parquet part file to a table in the data directory."""
    table_dir = data_dir / f"{spec.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    # Write to a hidden file and rename it atomically so a running stream never reads a partial file.
    pq.write_table(_to_arrow_table(spec.schema, rows), table_dir / ".draft")
    (table_dir / ".draft").rename(part_path)


def write_tables(data_dir: Path, **tables: Iterable[tuple | dict]) -> str:
    """Write all input tables to ``data_dir`` and return its path. Omitted tables are written empty."""
    for spec in INPUT_TABLES:
        append_parquet_file(data_dir, spec, tables.get(spec.name, []))
    return str(data_dir)


def load(data_dir: str, table_name: str) -> list[dict]:
    """Read all rows of an input table without Spark."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    for spec in INPUT_TABLES:
        path = Path(data_dir, f"{spec.name}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(spec.name)
    return connection


def _order(row: tuple) -> list:
    return [
        (
            (0,)
            if value is None
            else (1, round(value, 7) if isinstance(value, float) else value)
        )
        for value in row
    ]


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple],
    expected: Iterable[tuple],
    tolerance: float = 1e-9,
) -> None:
    """Assert that rows match in any order, counting duplicates and comparing doubles within ``tolerance``."""
    actual = sorted(
        map(tuple, actual.collect() if isinstance(actual, DataFrame) else actual),
        key=_order,
    )
    expected = sorted(map(tuple, expected), key=_order)

    def values_equal(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-12, abs_tol=tolerance)
        return left == right

    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(values_equal, row, expected_row)
        ), f"got {row} in place of {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows in place of {len(expected)}"


def assert_matches_sql(result: DataFrame, query_name: str, data_dir: str) -> None:
    """Assert that a result has the same columns, types and rows as its reference SQL run in DuckDB."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql.load_statement(query_name))
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert result.dtypes == list(zip(expected.columns, types)), (
            result.dtypes,
            expected.columns,
            types,
        )
        assert_rows_equal(result, expected.fetchall())


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override Spark session settings for the duration of a ``with`` block."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


class Stopped(Exception):
    """Raised to simulate an application crash."""
