"""Utilities for small files on any Hadoop-compatible file system."""

from __future__ import annotations

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64

from cellarmart.workspace import resolve_hadoop_path, unique_name


def fingerprint(spark: SparkSession, path: str) -> str:
    """Return a digest of the path, size and modification time of every data file at or under ``path``."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    (digest,) = files_df.agg(
        F.hex(bit_xor(xxhash64("path", "length", "modificationTime")))
    ).first()
    return digest or "none"


def write_bytes(spark: SparkSession, path: str, content: bytes) -> str:
    """Write a new file and return its fully qualified path."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    _create_file(fs, hadoop_path, content)
    return str(hadoop_path)


def _create_file(fs: JavaObject, hadoop_path: JavaObject, content: bytes) -> None:
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()


class Markers:
    """A directory of small, named marker files. Each is written once, atomically."""

    def __init__(self, spark: SparkSession, folder: str):
        self._files, self.folder = resolve_hadoop_path(spark, folder)

    def names(self) -> list[str]:
        """Return the sorted names of all markers."""
        if not self._files.exists(self.folder):
            return []
        names = (
            status.getPath().getName() for status in self._files.listStatus(self.folder)
        )
        return sorted(name for name in names if not name.startswith("."))

    def has(self, name: str) -> bool:
        return self._files.exists(self.folder.suffix(f"/{name}"))

    def write(self, name: str, text: str = "") -> None:
        temp_path = self.folder.suffix(unique_name("/.draft"))
        _create_file(self._files, temp_path, text.encode())
        if not self._files.rename(temp_path, self.folder.suffix(f"/{name}")):
            raise OSError(f"could not write the marker {name} in {self.folder}")

    def read(self, name: str) -> str:
        stream = self._files.open(self.folder.suffix(f"/{name}"))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()
