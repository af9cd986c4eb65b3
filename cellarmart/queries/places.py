"""Default output locations for queries when the caller does not specify one."""

from __future__ import annotations

from pyspark.sql import SparkSession

from cellarmart.sources.database import Database
from cellarmart.sources.store import Store
from cellarmart.workspace import new_scratch_folder, unique_name


def resolve_store(spark: SparkSession, work_dir: str | None) -> Store:
    """Return the store in ``work_dir``, defaulting to a new one in the shared scratch directory."""
    return Store(spark, work_dir or new_scratch_folder(spark, "store"))


def resolve_database(spark: SparkSession, name: str | None) -> Database:
    """Return the database ``name``, defaulting to a unique name to avoid overwriting an existing database."""
    return Database(spark, name or unique_name("cellarmart"))
