"""Snapshot the source tables so downstream jobs do not need to query the live database."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from cellarmart.operators.constraints import conform_to_schema
from cellarmart.schemas import SOURCE_TABLES, TableSpec
from cellarmart.sources.database import Database
from cellarmart.sources.store import Store
from cellarmart.sources.tables import TableSource
from cellarmart.workspace import run_concurrently


def snapshot(source: TableSource, database: Database, folder: str) -> None:
    """Overwrite the four typed tables in ``database``, creating the database and tables if needed."""
    database.create(below=folder)
    run_concurrently(
        *(
            partial(database.overwrite, spec, source.read(spec))
            for spec in SOURCE_TABLES
        )
    )


def seed_store(
    store: Store, source: TableSource, specs: Sequence[TableSpec] = SOURCE_TABLES
) -> Store:
    """Copy any source tables missing from ``store``, so they are ready for appends and merges."""

    def seed_table(spec: TableSpec) -> None:
        store.table(spec.name).create(
            lambda: conform_to_schema(source.read(spec), spec)
        )

    run_concurrently(*(partial(seed_table, spec) for spec in specs))
    return store
