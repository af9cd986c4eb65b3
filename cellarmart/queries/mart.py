"""Queries that build the mart: the export, clean and publish jobs and their output tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce

from cellarmart.functions.names import lowercase_columns, with_mart_names
from cellarmart.jobs import clean, derived, export, publish
from cellarmart.jobs.refresh import refresh_mart
from cellarmart.jobs.snapshot import snapshot
from cellarmart.operators.reshape import union_with_source
from cellarmart.plans import dashboard, pages, star
from cellarmart.plans.audits import profile_columns
from cellarmart.plans.scores import compute_mean_ratings, compute_wine_scores
from cellarmart.queries.places import resolve_database, resolve_store
from cellarmart.schemas import (
    EXTRACT_PAGES,
    MART,
    PICTURES,
    PUBLISHED,
    RATINGS,
    SOURCE_TABLES,
    WINERIES,
    WINES,
)
from cellarmart.sources.tables import ParquetTables, read_table, read_tables
from cellarmart.sources.text_files import read_csv, write_csv


def source_snapshot(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Snapshot the four source tables into a typed database and profile every column of the snapshot."""
    target = resolve_database(spark, database)
    snapshot(
        ParquetTables(spark, data_dir), target, resolve_store(spark, work_dir).databases
    )
    return union_with_source(
        {spec.name: profile_columns(target.read(spec)) for spec in SOURCE_TABLES},
        "table_name",
    )


def json_records_export(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the four JSON extracts and read back every record as written."""
    folder = resolve_store(spark, work_dir).extracts
    export.export_extracts(ParquetTables(spark, data_dir), folder)
    return export.read_exported_records(spark, folder)


def json_records_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the downloaded wine records into typed rows with mart column names."""
    records = pages.get_endpoint_records(
        pages.parse_pages(read_table(spark, data_dir, EXTRACT_PAGES), ["wine"]), "wine"
    )
    return with_mart_names(
        records.select("pageid", "position", *sorted(WINES.columns)), "wine"
    )


def star_schema_build(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Clean the downloaded extracts into five CSV tables and return the keys and names of all rows."""
    store = resolve_store(spark, work_dir)
    tables = clean.clean_pages(
        read_table(spark, data_dir, EXTRACT_PAGES), store.cleaned, store, strict
    )
    combined_df = lowercase_columns(union_with_source(tables, "table_name"))
    name_col = coalesce("winename", "wineryname", "regionname", "harmonize").alias(
        "name"
    )
    return combined_df.select(
        "table_name",
        "wineid",
        "regionid",
        "wineryid",
        "harmonizeid",
        name_col,
        "avg_rating",
    )


def mart_full_refresh(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    mart: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Stage five CSV tables, fully refresh the mart from them, and return loaded and rejected row counts."""
    store = resolve_store(spark, work_dir)
    database = resolve_database(spark, mart)
    clean.clean_extracts(
        star.build_extracts(ParquetTables(spark, data_dir)), store.cleaned, store
    )
    publish.publish_mart(store.cleaned, store, database, strict)
    return publish.load_report(store, database)


def source_to_dashboard(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    mart: str | None = None,
) -> DataFrame:
    """Export, clean and publish, then query the published mart for the top five wines per country."""
    database = resolve_database(spark, mart)
    refresh_mart(
        ParquetTables(spark, data_dir), resolve_store(spark, work_dir), database
    )
    return dashboard.top_per_country(
        dashboard.DashboardWines.from_mart(database),
        database.read(PUBLISHED["wineries"]),
    )


def _write_rated_wines(spark: SparkSession, data_dir: str, folder: str) -> None:
    wines, ratings = read_tables(spark, data_dir, WINES, RATINGS)
    write_csv(
        star.select_rated_wines(wines, compute_mean_ratings(ratings)), folder, "wines"
    )


def rated_wines_csv(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Export the rated wines with their scores as CSV and read the files back."""
    folder = resolve_store(spark, work_dir).cleaned
    _write_rated_wines(spark, data_dir, folder)
    return read_csv(spark, f"{folder}/wines", MART["wines"])


def clustered_wine_table(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    mart: str | None = None,
) -> DataFrame:
    """Publish the complete, rated wines from CSV through staging, clustered by type and country."""
    store = resolve_store(spark, work_dir)
    _write_rated_wines(spark, data_dir, store.cleaned)
    return publish.publish_table(
        "wines", store.cleaned, store, resolve_database(spark, mart)
    )


def winery_dimension(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    mart: str | None = None,
) -> DataFrame:
    """Stage the winery dimension as CSV and publish it, excluding wineries without a name."""
    store = resolve_store(spark, work_dir)
    write_csv(
        star.build_winery_dimension(read_table(spark, data_dir, WINERIES)),
        store.cleaned,
        "wineries",
    )
    return publish.publish_table(
        "wineries", store.cleaned, store, resolve_database(spark, mart)
    )


def avg_rating_per_wine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratings extract: each wine's mean rating, rounded to two decimal places."""
    return compute_mean_ratings(read_table(spark, data_dir, RATINGS))


def pairing_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the foods that have a picture, with surrogate keys in order of first appearance."""
    return star.build_pairing_dimension(*read_tables(spark, data_dir, WINES, PICTURES))


def bridge_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bridge table linking each wine to its region, its winery and its foods that have a picture."""
    return star.build_bridge(
        read_table(spark, data_dir, WINES), pairing_dimension(spark, data_dir)
    )


def region_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct regions in the wines table."""
    return star.build_region_dimension(read_table(spark, data_dir, WINES))


def list_elements(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Explode each wine's grape, food and vintage lists into one row per element. Quarantine malformed lists."""
    return clean.unnest_lists(
        read_table(spark, data_dir, WINES), resolve_store(spark, work_dir), strict
    )


def grape_bridge(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the grape dimension and the wine-to-grape bridge table, and return their join."""
    return derived.rebuild_grapes(
        resolve_store(spark, work_dir), read_table(spark, data_dir, WINES)
    )


def wine_name_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each wine name with a sequential surrogate key and its highest score."""
    wines, ratings = read_tables(spark, data_dir, WINES, RATINGS)
    return star.build_name_dimension(wines, compute_wine_scores(ratings))


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize the star schema by joining each bridge row to its food, region, winery and wine."""
    tables = star.drop_incomplete_rows(
        star.build_star(star.build_extracts(ParquetTables(spark, data_dir)))
    )
    wide_df = lowercase_columns(star.flatten(tables)).withColumnRenamed(
        "harmonize", "pairing"
    )
    dimension_columns = [
        "wineid",
        "regionid",
        "wineryid",
        "pairing",
        "harmonize_url",
        "regionname",
        "wineryname",
    ]
    return wide_df.select(
        *dimension_columns, "winename", "type", "country", "abv", "avg_rating"
    )
