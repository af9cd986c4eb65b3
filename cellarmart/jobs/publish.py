"""Publish job: validate the cleaned CSV files and load them as mart tables.

Data is read, validated and written to a new release folder while the existing mart stays
available. The catalog is updated last, which takes constant time regardless of data size.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from cellarmart.operators.constraints import (
    has_missing_required,
    raise_if_rejected,
    nullify_empty_strings,
)
from cellarmart.operators.reshape import union_with_source
from cellarmart.plans.star import clean_wines
from cellarmart.schemas import (
    CLUSTERED_WINES,
    MART,
    PUBLISHED,
    WINE_CLUSTERING,
    TableSpec,
)
from cellarmart.sources.database import Database
from cellarmart.sources.store import Store
from cellarmart.sources.text_files import read_csv
from cellarmart.workspace import cached, run_concurrently, unique_name


def write_clustered(
    rows: DataFrame, folder: str, cluster_columns: Sequence[str], key: str
) -> None:
    """Write Parquet files range-partitioned and sorted by ``cluster_columns`` to enable data skipping.

    ``key`` is the last sort column, so a skewed value can be split across multiple files.
    """
    sort_columns = [*cluster_columns, key]
    rows.repartitionByRange(*sort_columns).sortWithinPartitions(
        *sort_columns
    ).write.parquet(folder)


def _quarantine_invalid_rows(
    rows: DataFrame, spec: TableSpec, store: Store, strict: bool
) -> DataFrame:
    """Return rows with all required values, and overwrite the table's quarantine with the rest."""
    quarantine = store.quarantine(spec.name)
    quarantine.replace(rows.filter(has_missing_required(spec)))
    if strict:
        raise_if_rejected(
            quarantine.read(), f"rows of {spec.name} lack a required value"
        )
    return rows.filter(~has_missing_required(spec))


def _load_wines(
    rows: DataFrame, release_folder: str, store: Store, strict: bool
) -> None:
    """Load wines through a typed staging table, since clustering reads its input more than once."""
    staging = Database(store.spark, unique_name("staging"))
    staging.create(below=store.databases)
    try:
        staging.overwrite(MART["wines"], rows)
        valid_df = _quarantine_invalid_rows(
            staging.read(MART["wines"]), CLUSTERED_WINES, store, strict
        )
        write_clustered(
            clean_wines(valid_df), release_folder, WINE_CLUSTERING, CLUSTERED_WINES.key
        )
    finally:
        staging.drop_table(MART["wines"])
        staging.drop()


def _load_table(name: str, cleaned_folder: str, store: Store, strict: bool) -> str:
    return _write_release(
        name,
        read_csv(store.spark, f"{cleaned_folder}/{name}", MART[name]),
        store,
        strict,
    )


def _write_release(name: str, rows: DataFrame, store: Store, strict: bool) -> str:
    """Validate one table, write it to a new release folder, and return the folder path."""
    release_folder = f"{store.releases}/{unique_name(name)}"
    if name == "wines":
        _load_wines(rows, release_folder, store, strict)
    else:
        with cached(rows):
            _quarantine_invalid_rows(rows, MART[name], store, strict).write.parquet(
                release_folder
            )
    return release_folder


def publish_table(
    name: str, cleaned_folder: str, store: Store, mart: Database, strict: bool = False
) -> DataFrame:
    """Overwrite one ``MART`` table and return the published data. Other tables are unchanged."""
    release_folder = _load_table(name, cleaned_folder, store, strict)
    mart.create(below=store.databases)
    mart.attach(PUBLISHED[name], release_folder)
    return mart.read(PUBLISHED[name])


def publish_tables(
    tables: Mapping[str, DataFrame], store: Store, mart: Database, strict: bool = False
) -> None:
    """Overwrite the given ``MART`` tables without dropping the mart. Empty strings become null, as in CSV."""
    tasks = (
        partial(_write_release, name, nullify_empty_strings(rows), store, strict)
        for name, rows in tables.items()
    )
    release_folders = run_concurrently(*tasks)
    mart.create(below=store.databases)
    for name, release_folder in zip(tables, release_folders):
        mart.attach(PUBLISHED[name], release_folder)


def publish_mart(
    cleaned_folder: str, store: Store, mart: Database, strict: bool = False
) -> None:
    """Drop the ``mart`` database and all its contents, then recreate it with the five validated tables.

    A CSV line that violates its schema fails the job before the mart is modified. With ``strict``, so does
    a row missing a required value; otherwise that row is only quarantined.
    """
    release_folders = run_concurrently(
        *(
            partial(_load_table, name, cleaned_folder, store, strict)
            for name in PUBLISHED
        )
    )
    mart.drop()
    mart.create(below=store.databases)
    for spec, release_folder in zip(PUBLISHED.values(), release_folders):
        mart.attach(spec, release_folder)


def load_report(store: Store, mart: Database) -> DataFrame:
    """Return each published table's row count and the number of rows rejected by its last load."""

    def count_rows(spec: TableSpec) -> DataFrame:
        dfs_by_status = {
            "loaded": mart.read(spec),
            "rejected": store.quarantine(spec.name).read(),
        }
        return union_with_source(dfs_by_status, "fate").agg(
            *(
                count_if(col("fate") == status).alias(f"{status}_rows")
                for status in dfs_by_status
            )
        )

    return union_with_source(
        {spec.name: count_rows(spec) for spec in PUBLISHED.values()}, "table_name"
    )
