"""Utilities for materializing intermediate results and running independent Spark actions concurrently."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache
from typing import TypeVar

from py4j.java_gateway import JavaObject
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    lit,
    map_keys,
    map_values,
    octet_length,
    struct,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

T = TypeVar("T")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, which must be accessible to every executor.

    It may be left unset only in local mode, which falls back to a temporary folder.
    """
    configured_folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_folder:
        return configured_folder.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return _get_process_temp_folder()


@cache
def _get_process_temp_folder() -> str:
    temp_folder = tempfile.mkdtemp(prefix="cellarmart-")
    atexit.register(shutil.rmtree, temp_folder, ignore_errors=True)
    return f"file:{temp_folder}"


def unique_name(label: str) -> str:
    """Generate a folder or database name that is unique across runs."""
    return f"{label}_{uuid.uuid4().hex[:16]}"


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and fully qualified ``Path`` for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(hadoop_path)


class TempFolderManager:
    """Allocates unique folder paths and cleans them up. It only deletes paths that it allocated."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._made: set[str] = set()

    def new(self, parent: str, label: str) -> str:
        path = f"{parent}/{unique_name(label)}"
        self._made.add(path)
        return path

    def remove(self, paths: Iterable[str] | None = None) -> None:
        """Delete the managed folders listed in ``paths``, or all managed folders by default."""
        for path in (
            self._made.copy() if paths is None else self._made.intersection(paths)
        ):
            fs, hadoop_path = resolve_hadoop_path(self._spark, path)
            fs.delete(hadoop_path, True)
            self._made.discard(path)


_intermediate_folders: ContextVar[TempFolderManager | None] = ContextVar(
    "passing_folders", default=None
)


@contextmanager
def passing_results(spark: SparkSession) -> Iterator[None]:
    """Delete the results materialized in a ``with`` block on exit. They must not be read afterwards."""
    manager = TempFolderManager(spark)
    token = _intermediate_folders.set(manager)
    try:
        yield
    finally:
        _intermediate_folders.reset(token)
        manager.remove()


def _get_application_folder(spark: SparkSession) -> str:
    return f"{get_shared_folder(spark)}/cellarmart-{spark.sparkContext.applicationId}"


def new_scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{_get_application_folder(spark)}/{unique_name(label)}"


def get_input_sizes(rows: DataFrame) -> list[int]:
    """Return the size in bytes of each input of ``rows``. Spark reports unknown sizes as a very large value."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return [leaves.apply(index).stats().sizeInBytes() for index in range(leaves.size())]


def fits_broadcast_threshold(rows: DataFrame) -> bool:
    """Check whether the total input size of ``rows`` is within the session's broadcast threshold."""
    return (
        sum(get_input_sizes(rows))
        <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def fits_broadcast_threshold_in_memory(rows: DataFrame) -> bool:
    """Check whether ``rows`` also fits the broadcast threshold in memory, where it can be far larger than on disk."""
    if not fits_broadcast_threshold(rows):
        return False
    size_bytes = (
        rows.select(F.sum(_estimate_memory_bytes(struct("*"), rows.schema))).first()[0]
        or 0
    )
    return size_bytes <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()


def _estimate_memory_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate a value's in-memory size as one 8-byte word plus its variable-length or nested content."""
    content_bytes = lit(0).cast("long")
    if isinstance(data_type, StructType):
        content_bytes = sum(
            (
                _estimate_memory_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            content_bytes,
        )
    elif isinstance(data_type, ArrayType):
        content_bytes = aggregate(
            value,
            content_bytes,
            lambda acc, x: acc + _estimate_memory_bytes(x, data_type.elementType),
        )
    elif isinstance(data_type, MapType):
        key_bytes = _estimate_memory_bytes(
            map_keys(value), ArrayType(data_type.keyType)
        )
        content_bytes = key_bytes + _estimate_memory_bytes(
            map_values(value), ArrayType(data_type.valueType)
        )
    elif isinstance(data_type, (StringType, BinaryType)):
        content_bytes = octet_length(value)
    return coalesce(content_bytes, lit(0)) + 8


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared folder and read them back.

    This truncates the lineage and survives executor loss. Unlike an RDD checkpoint, the files also
    let downstream queries prune columns and plan joins from accurate size statistics.
    """
    return _write_and_read_back(rows, _new_step_folder(rows.sparkSession))


def materialize_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df``, then delete the intermediate results that it materialized."""
    folder = _new_step_folder(spark)
    with passing_results(spark):
        return _write_and_read_back(build_df(), folder)


def _new_step_folder(spark: SparkSession) -> str:
    manager = _intermediate_folders.get()
    return (
        manager.new(_get_application_folder(spark), "step")
        if manager
        else new_scratch_folder(spark, "step")
    )


def _write_and_read_back(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def materialize_if_large(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` only if its inputs exceed the broadcast threshold, as small inputs do not benefit.

    Use this for results that are read twice or may turn out small enough to broadcast.
    """
    return rows if fits_broadcast_threshold(rows) else materialize(rows)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and compute table-level aggregate metrics in the same pass."""
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    materialized_df = materialize(rows.observe(observation, *metric_exprs))
    return materialized_df, observation.get


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(*actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently. Wait for all to finish, then raise the first failure, if any."""
    spark = SparkSession.active()
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
