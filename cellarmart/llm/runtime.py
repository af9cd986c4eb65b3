"""Helpers for running vectorised functions on executors and adding their results to the caller's DataFrame."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterator, Sequence
from importlib.resources import files
from importlib.resources.abc import Traversable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, broadcast, col, make_valid_utf8
from pyspark.sql.types import StructType

from cellarmart.sources.files import write_bytes
from cellarmart.workspace import new_scratch_folder, unique_name

BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
# Keep batches small: a batch function's working arrays are about 30 times the size of its input text.
BATCH_BYTES = 1 << 20
# With a few numeric columns, this many rows take about 100 MB as a hash table.
MAX_BROADCAST_ROWS = 1_000_000

_PACKAGE = __name__.partition(".")[0]
_initialized_apps: set[str] = set()
_init_lock = threading.Lock()


def prepare_executors(spark: SparkSession) -> None:
    """Ship the library to executors once per application, and limit the Arrow batch size unless already configured."""
    if spark.conf.get(BATCH_BYTES_CONF, None) is None:
        spark.conf.set(BATCH_BYTES_CONF, BATCH_BYTES)
    sc = spark.sparkContext
    with _init_lock:
        if sc.applicationId not in _initialized_apps:
            sc.addPyFile(
                write_bytes(
                    spark, f"{new_scratch_folder(spark, _PACKAGE)}.zip", _zip_library()
                )
            )
            _initialized_apps.add(sc.applicationId)


def _zip_library() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, source in _iter_modules(files(_PACKAGE), _PACKAGE):
            archive.writestr(name, source)
    return buffer.getvalue()


def _iter_modules(directory: Traversable, path: str) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_modules(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()


def to_valid_utf8(column: str) -> Column:
    """Cast a column to a string Python can decode. Invalid UTF-8 bytes become the Unicode replacement character."""
    return make_valid_utf8(col(column).cast("string"))


def with_computed_columns(
    df: DataFrame,
    batch_fn: Callable[..., Sequence],
    schema: str,
    *input_cols: Column | str,
) -> DataFrame:
    """Add the columns declared in the DDL string ``schema``, replacing existing columns with the same names.

    ``batch_fn`` takes one Arrow array per input column and returns one array per field. Only the inputs leave the JVM.
    """
    prepare_executors(df.sparkSession)
    output_cols = StructType.fromDDL(schema).names

    def compute(*arrays: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(batch_fn(*arrays), output_cols)

    result_col = unique_name("result")
    computed = df.withColumn(result_col, arrow_udf(compute, schema)(*input_cols))
    return computed.withColumns(
        {name: col(result_col)[name] for name in output_cols}
    ).drop(result_col)


def map_batches(df: DataFrame, batch_fn: Callable[..., dict], schema: str) -> DataFrame:
    """Transform each Arrow batch with ``batch_fn``, which takes its columns and returns a dict of output arrays."""
    prepare_executors(df.sparkSession)
    return df.mapInArrow(
        lambda batches: (
            pa.record_batch(batch_fn(*batch.columns)) for batch in batches
        ),
        schema,
    )


def join_by_id(
    df: DataFrame, lookup: DataFrame, max_lookup_rows: int, how: str = "inner"
) -> DataFrame:
    """Join a wide ``df`` to a narrow ``lookup`` table whose first column is the join key.

    ``max_lookup_rows`` is an upper bound on the lookup's row count. A small lookup is broadcast to avoid shuffling ``df``.
    """
    join_key = lookup.columns[0]
    lookup_key = unique_name("listed")
    lookup = lookup.withColumnRenamed(join_key, lookup_key)
    lookup = broadcast(lookup) if max_lookup_rows <= MAX_BROADCAST_ROWS else lookup
    return df.join(lookup, col(join_key) == col(lookup_key), how).drop(lookup_key)
