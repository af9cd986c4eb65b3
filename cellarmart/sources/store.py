"""Parquet tables with atomic, idempotent batch writes.

Appending to or overwriting a Parquet folder is neither atomic nor idempotent. Here each change is written to its
own folder and committed by writing a numbered marker that lists the active folders. A failed job therefore leaves
the table unchanged, and a replayed batch is recognised by its name. A table supports one writer at a time.
Recent folders are compacted into larger ones, so n batches leave about log n active folders.
"""

from __future__ import annotations

import json
import re
from bisect import bisect_left
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit
from pyspark.sql.types import StructType

from cellarmart.operators.joins import null_safe_join
from cellarmart.operators.reshape import union_all
from cellarmart.schemas import TableSpec
from cellarmart.sources.files import Markers
from cellarmart.workspace import TempFolderManager, unique_name

# Number of folders at the same compaction level that triggers compacting them into one.
FOLDERS_PER_FOLD = 8

_METADATA_COLUMNS = ("_change", "_effect")


class _Part(NamedTuple):
    """A data folder, its compaction level, and whether it contains upserts that supersede earlier rows."""

    folder: str
    folds: int
    merges: bool


class _Version(NamedTuple):
    """A snapshot of the table after a batch. The last of the ``parts`` holds that batch's rows."""

    batch: str
    parts: list[_Part]
    key: list[str]
    schema: dict


class StoredTable:
    """A versioned Parquet table. A write with an already committed ``batch_name`` is a no-op.

    Compacted rows are sorted by ``order``, which enables data skipping for filters on its first column.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        order: Sequence[str] = (),
        own: TempFolderManager | None = None,
    ):
        self._spark = spark
        self._folder = folder
        self._order = order
        self._own = own
        self._markers = Markers(spark, f"{folder}/_changes")

    def exists(self) -> bool:
        return self._is_written(0)

    def has(self, batch_name: str) -> bool:
        return self._number_of(batch_name) is not None

    def last_batch(self) -> str:
        return self._version(self._count() - 1).batch

    def read(self, before: str | None = None, only: Column | None = None) -> DataFrame:
        """Read the latest snapshot, or the snapshot ``before`` the given batch.

        The filter ``only`` is pushed down to every file. If it matches a row, it must also match any upsert or
        tombstone that supersedes that row.
        """
        commit_id = self._number_of(before) if before else None
        version = (
            self._version(self._count() - 1)
            if commit_id is None
            else self._version_before(commit_id)
        )
        return _drop_tombstones(
            self._in_force(version, version.parts, lit(True) if only is None else only)
        )

    def read_batch(self, batch_name: str) -> DataFrame:
        """Read the rows written by a single batch."""
        version = self._version(self._number_of(batch_name))
        return _drop_tombstones(self._rows(version, version.parts[-1:]))

    def create(self, build_initial_df: Callable[[], DataFrame]) -> StoredTable:
        """Create the table from ``build_initial_df()`` if it does not exist, and return it."""
        if not self.exists():
            self.replace(build_initial_df())
        return self

    def replace(self, df: DataFrame, batch_name: str | None = None) -> None:
        """Overwrite the table with ``df``."""
        self._commit("replace", df, batch_name)

    def append(self, df: DataFrame, batch_name: str) -> None:
        self._commit("append", df, batch_name)

    def merge(
        self,
        df: DataFrame,
        key: Sequence[str],
        batch_name: str,
        clear: DataFrame | None = None,
    ) -> None:
        """Upsert ``df``, replacing all stored rows with a matching ``key`` and writing only the change.

        Stored rows whose key is in ``clear`` are deleted even if ``df`` has no replacement for them.
        All merges into one table must use the same key, which is compared with null-safe equality.
        """
        self._commit("merge", df, batch_name, key, clear)

    def _commit(
        self,
        effect: str,
        df: DataFrame,
        batch_name: str | None,
        key: Sequence[str] = (),
        clear: DataFrame | None = None,
    ) -> None:
        if batch_name and self.has(batch_name):
            return
        commit_id = self._count()
        df = df.withColumn("_effect", lit(effect))
        if clear is not None:
            tombstones = clear.select(
                *(name for name in clear.columns if name in df.columns)
            )
            df = union_all([df, tombstones.withColumn("_effect", lit("clear"))])
        df = df.withColumn("_change", lit(commit_id))
        empty_version = _Version(batch_name, [], [], df.schema.jsonValue())
        previous = self._version(commit_id - 1) if commit_id else empty_version
        base = empty_version if effect == "replace" else self._folded(previous)
        parts = [*base.parts, _Part(self._write(df), 0, effect == "merge")]
        if self._is_written(commit_id):
            raise RuntimeError(
                f"another job changed {self._folder} while batch {batch_name} was being written"
            )
        if batch_name:
            self._attempts(batch_name).write(unique_name(str(commit_id)))
        self._markers.write(
            f"{commit_id:010d}",
            json.dumps(_Version(batch_name, parts, list(key or base.key), base.schema)),
        )
        if self._own:
            self._own.remove(
                f"{self._folder}/{part.folder}"
                for part in previous.parts
                if part not in parts
            )

    def _folded(self, version: _Version) -> _Version:
        """Return an equivalent snapshot, compacting the most recent folders if enough share a compaction level."""
        start, level = len(version.parts), 0
        while (
            parts_at_level := sum(part.folds == level for part in version.parts)
        ) + bool(level) >= FOLDERS_PER_FOLD:
            start, level = start - parts_at_level, level + 1
        if not level:
            return version
        older = version.parts[:start]
        recent = version.parts[start:]
        # Tombstones can be dropped once compaction includes the oldest folder, as no earlier rows remain.
        df = self._in_force(version, recent, lit(True)).filter(
            (col("_effect") != "clear") | bool(older)
        )
        df = df.orderBy(*self._order) if self._order else df.hint("rebalance")
        return version._replace(
            parts=[
                *older,
                _Part(self._write(df), level, any(part.merges for part in recent)),
            ]
        )

    def _write(self, df: DataFrame) -> str:
        path = (
            self._own.new(self._folder, "rows")
            if self._own
            else f"{self._folder}/{unique_name('rows')}"
        )
        df.write.parquet(path)
        return path.rpartition("/")[2]

    def _in_force(
        self, version: _Version, parts: Sequence[_Part], only: Column
    ) -> DataFrame:
        """Return the rows of ``parts`` that are not superseded by a later one of those parts (merge-on-read)."""
        df = self._rows(version, parts).filter(only)
        if merge_parts := [part for part in parts[1:] if part.merges]:
            changes = self._rows(version, merge_parts).filter(
                only & (col("_effect") != "append")
            )
            last_merge = changes.groupBy(*version.key).agg(
                F.max("_change").alias("_merged")
            )
            is_current = isnull("_merged") | (col("_change") >= col("_merged"))
            df = (
                null_safe_join(df, last_merge, version.key, "left")
                .filter(is_current)
                .drop("_merged")
            )
        return df

    def _rows(self, version: _Version, parts: Sequence[_Part]) -> DataFrame:
        reader = self._spark.read.schema(StructType.fromJson(version.schema))
        return reader.parquet(*(f"{self._folder}/{part.folder}" for part in parts))

    def _is_written(self, commit_id: int) -> bool:
        return self._markers.has(f"{commit_id:010d}")

    def _count(self) -> int:
        """Count the commits by exponential search, since a stream soon produces too many markers to list."""
        upper = 0
        while self._is_written(upper):
            upper = 2 * upper + 1
        return bisect_left(
            range(upper),
            True,
            (upper + 1) // 2,
            key=lambda commit_id: not self._is_written(commit_id),
        )

    def _version(self, commit_id: int | None) -> _Version:
        if commit_id is None or commit_id < 0:
            raise FileNotFoundError(f"no such rows have been stored in {self._folder}")
        version = _Version(*json.loads(self._markers.read(f"{commit_id:010d}")))
        return version._replace(parts=[_Part(*part) for part in version.parts])

    def _version_before(self, commit_id: int) -> _Version:
        """Return the snapshot that a commit was applied to. The folders that it compacted may have expired."""
        version = self._version(commit_id)
        return (
            version._replace(parts=version.parts[:-1])
            if len(version.parts) > 1
            else self._version(commit_id - 1)
        )

    def _attempts(self, batch_name: str) -> Markers:
        """Return the markers that record the commit id of each attempt to commit a batch."""
        if not re.fullmatch(r"\w[\w.-]*", batch_name):
            raise ValueError(
                f"a batch name holds only letters, digits, '_', '.' and '-', unlike {batch_name!r}"
            )
        return Markers(self._spark, f"{self._folder}/_batches/{batch_name}")

    def _number_of(self, batch_name: str) -> int | None:
        attempted_ids = (
            int(name.partition("_")[0]) for name in self._attempts(batch_name).names()
        )
        return next(
            (
                n
                for n in attempted_ids
                if self._is_written(n) and self._version(n).batch == batch_name
            ),
            None,
        )


def _drop_tombstones(df: DataFrame) -> DataFrame:
    return df.filter(col("_effect") != "clear").drop(*_METADATA_COLUMNS)


class Store:
    """A job's working folder: stored tables, a quarantine for rejected rows, and exports.

    By default nothing is deleted, so a DataFrame that was read earlier stays valid. With ``expire``, folders written
    by this instance are deleted once they are no longer active, so time travel is limited to the snapshot before
    a table's last append or merge.
    """

    def __init__(self, spark: SparkSession, folder: str, expire: bool = False):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.extracts = f"{self.folder}/extracts"
        self.cleaned = f"{self.folder}/cleaned"
        self.releases = f"{self.folder}/releases"
        self.databases = f"{self.folder}/databases"
        self._own = TempFolderManager(spark) if expire else None

    def table(self, name: str, order: Sequence[str] = ()) -> StoredTable:
        return StoredTable(self.spark, f"{self.folder}/tables/{name}", order, self._own)

    def quarantine(self, name: str) -> StoredTable:
        return StoredTable(
            self.spark, f"{self.folder}/quarantine/{name}", own=self._own
        )

    def read(self, spec: TableSpec) -> DataFrame:
        """Read a declared table. Implements the ``TableSource`` protocol."""
        return self.table(spec.name).read().select(*spec.columns)
