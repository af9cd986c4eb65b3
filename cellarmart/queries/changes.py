"""Ingestion queries for pending rows. Each copies the tables it needs into its store and modifies the copies."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull

from cellarmart.jobs import append, derived, incremental, upsert
from cellarmart.jobs.snapshot import seed_store
from cellarmart.jobs.unite import publish_merged_catalogues
from cellarmart.operators.constraints import filter_not_null
from cellarmart.operators.reshape import union_with_source
from cellarmart.plans.dashboard import DashboardWines, compare_displayed_wines
from cellarmart.plans.loads import summarize_file_loads
from cellarmart.queries.places import resolve_database, resolve_store
from cellarmart.schemas import (
    BULK_LINES,
    EXTRACT_PAGES,
    PICTURES,
    PUBLISHED,
    RATINGS,
    SUBMITTED_TABLES,
    WINERIES,
    WINES,
    TableSpec,
)
from cellarmart.sources.store import Store
from cellarmart.sources.tables import ParquetTables, read_table, read_tables
from cellarmart.sources.text_files import read_pages


def _seed_store_from_source(
    spark: SparkSession, data_dir: str, work_dir: str | None, *specs: TableSpec
) -> Store:
    return seed_store(
        resolve_store(spark, work_dir), ParquetTables(spark, data_dir), specs
    )


def _waiting(
    spark: SparkSession, data_dir: str, spec: TableSpec, job: str
) -> tuple[DataFrame, str]:
    """Return a table of pending rows and a batch id that is stable while the table's files are unchanged."""
    tables = ParquetTables(spark, data_dir)
    return tables.read(spec), f"{job}-{tables.version(spec)}"


def ratings_bulk_load(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load each unquoted ratings CSV file atomically and return the load status of every line."""
    store = _seed_store_from_source(spark, data_dir, work_dir, WINES, RATINGS)
    return append.bulk_load(store, RATINGS, read_table(spark, data_dir, BULK_LINES))


def wines_bulk_load(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load each quoted wines CSV file atomically and return the load status of every line."""
    store = _seed_store_from_source(spark, data_dir, work_dir, WINERIES, WINES)
    load_results = append.bulk_load(
        store, WINES, read_table(spark, data_dir, BULK_LINES), quoted=True
    )
    wine_cols = ["wineid", "winename", "abv", "harmonize", "wineryid"]
    return load_results.select("lineid", "file_name", *wine_cols, "problem", "loaded")


def delimited_bulk_load(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load wine files, then rating files, which may reference those wines. Return one summary row per file."""
    store = _seed_store_from_source(spark, data_dir, work_dir, WINERIES, WINES, RATINGS)
    lines = read_table(spark, data_dir, BULK_LINES)
    wine_results = append.bulk_load(store, WINES, lines, quoted=True)
    rating_results = append.bulk_load(store, RATINGS, lines)
    return union_with_source(
        {
            WINES.name: summarize_file_loads(wine_results),
            RATINGS.name: summarize_file_loads(rating_results),
        },
        "table_name",
    )


def _append_pending(
    spark: SparkSession, data_dir: str, store: Store, spec: TableSpec
) -> DataFrame:
    return append.append_submissions(
        store, spec, read_table(spark, data_dir, spec.incoming)
    )


def _append_tables_in_order(
    spark: SparkSession, data_dir: str, work_dir: str | None, *specs: TableSpec
) -> DataFrame:
    store = _seed_store_from_source(spark, data_dir, work_dir, *specs)
    outcomes = {}
    for spec in specs:
        append_results = _append_pending(spark, data_dir, store, spec)
        outcomes[spec.name] = append_results.select(
            "arrivalid", col(spec.key).alias("row_key"), "outcome"
        )
    return union_with_source(outcomes, "table_name")


def catalog_append(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Insert the submitted wineries, then the submitted wines, and return the outcome of each submission."""
    return _append_tables_in_order(spark, data_dir, work_dir, WINERIES, WINES)


def ratings_append(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Insert the submitted ratings and return the outcome of each submission."""
    append_results = _append_pending(
        spark,
        data_dir,
        _seed_store_from_source(spark, data_dir, work_dir, WINES, RATINGS),
        RATINGS,
    )
    return append_results.select("arrivalid", "ratingid", "wineid", "rating", "outcome")


def table_append(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Insert all pending wineries, wines and ratings, parent tables first, and count the outcomes per table."""
    outcomes = _append_tables_in_order(
        spark, data_dir, work_dir, WINERIES, WINES, RATINGS
    )
    return outcomes.groupBy("table_name", "outcome").agg(
        count("*").alias("submissions")
    )


def wines_upsert(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert the latest valid version of each submitted wine and return the updated catalogue."""
    store = _seed_store_from_source(spark, data_dir, work_dir, WINERIES, WINES)
    return upsert.upsert(
        store, WINES, *_waiting(spark, data_dir, WINES.incoming, "upsert")
    )


def ratings_upsert_means(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert new and corrected ratings and return each wine's mean rating before and after."""
    store = _seed_store_from_source(spark, data_dir, work_dir, WINES, RATINGS)
    return upsert.upsert_ratings(
        store, *_waiting(spark, data_dir, RATINGS.incoming, "upsert")
    )


def pairing_keys_extend(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Assign surrogate keys to new food labels from submitted wines, preserving all existing keys."""
    wines, pictures = read_tables(spark, data_dir, WINES, PICTURES)
    changes, batch_id = _waiting(spark, data_dir, WINES.incoming, "keys")
    pairing_keys = filter_not_null(
        derived.extend_pairing_keys(
            resolve_store(spark, work_dir), wines, changes, batch_id
        ),
        "pairing",
    )
    keys_with_pictures = pairing_keys.join(
        pictures, col("pairing") == col("snacks"), "left"
    )
    return keys_with_pictures.select(
        *pairing_keys.columns, isnotnull("snacks").alias("pictured")
    )


def bridge_incremental_refresh(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Apply the submitted wines to the stored bridge table and return the inserted and deleted rows."""
    wines, pictures = read_tables(spark, data_dir, WINES, PICTURES)
    changes, batch_id = _waiting(spark, data_dir, WINES.incoming, "links")
    return derived.refresh_bridge(
        resolve_store(spark, work_dir), wines, changes, pictures, batch_id
    )


def wine_history(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Store every version of each wine with its validity period (SCD Type 2)."""
    changes, batch_id = _waiting(spark, data_dir, WINES.incoming, "history")
    history = derived.record_history(
        resolve_store(spark, work_dir),
        read_table(spark, data_dir, WINES),
        changes,
        batch_id,
    )
    scd_cols = ["version", "valid_from", "valid_to", "is_current"]
    return history.select(
        "wineid", *scd_cols, "winename", "abv", "harmonize", "wineryid", "url"
    )


def mart_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    mart: str | None = None,
) -> DataFrame:
    """Apply all pending rows to the published mart and return every wine displayed before or after the refresh."""
    tables = ParquetTables(spark, data_dir)
    store = resolve_store(spark, work_dir)
    database = resolve_database(spark, mart)
    incremental.initialize_mart(tables, store, database)
    pending_by_table = {
        spec.name: tables.read(spec.incoming) for spec in SUBMITTED_TABLES
    }
    batch_id = "-".join(
        ["refresh", *(tables.version(spec.incoming) for spec in SUBMITTED_TABLES)]
    )
    previous_wines = incremental.update_mart(
        store, pending_by_table, database, batch_id
    )
    return compare_displayed_wines(
        previous_wines,
        DashboardWines.from_mart(database),
        database.read(PUBLISHED["wineries"]),
    )


def catalog_merge(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    mart: str | None = None,
    downloads: Mapping[str, str] | None = None,
) -> DataFrame:
    """Merge the stored and downloaded catalogues into one published mart and return every wine with its merged id.

    ``downloads`` maps each endpoint to a file or directory. If omitted, the extract pages in ``data_dir`` are used.
    """
    pages = (
        read_pages(spark, downloads)
        if downloads
        else read_table(spark, data_dir, EXTRACT_PAGES)
    )
    return publish_merged_catalogues(
        ParquetTables(spark, data_dir),
        pages,
        resolve_store(spark, work_dir),
        resolve_database(spark, mart),
    )
