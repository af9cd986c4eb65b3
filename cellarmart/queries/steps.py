"""Individual steps of the mart build, for inspecting intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, to_json

from cellarmart.functions import lists, measures
from cellarmart.functions.names import with_mart_names
from cellarmart.jobs import clean, publish
from cellarmart.operators.constraints import conform_to_schema
from cellarmart.operators.joins import skew_join
from cellarmart.operators.reshape import union_with_source
from cellarmart.operators.versions import deduplicate_submissions
from cellarmart.plans import star
from cellarmart.plans.audits import profile_columns
from cellarmart.plans.scores import compute_mean_ratings, compute_wine_scores
from cellarmart.queries.mart import bridge_table
from cellarmart.queries.places import resolve_database, resolve_store
from cellarmart.schemas import (
    CLUSTERED_WINES,
    LIST_COLUMNS,
    MART,
    PICTURES,
    RATINGS,
    WINE_CLUSTERING,
    WINERIES,
    WINES,
)
from cellarmart.sources.tables import ParquetTables, read_table, read_tables
from cellarmart.sources.text_files import read_csv, write_csv
from cellarmart.workspace import unique_name


def source_table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full wines table with its declared schema."""
    return read_table(spark, data_dir, WINES)


def schema_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the submitted ratings and conform them to the ratings table schema."""
    return conform_to_schema(
        deduplicate_submissions(read_table(spark, data_dir, RATINGS.incoming)), RATINGS
    )


def normalize_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the winery columns to their mart names, all of which follow the naming convention."""
    return with_mart_names(read_table(spark, data_dir, WINERIES), "wineries")


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the wine columns to their mart names. ``ABV`` and ``wine_url`` are exceptions to the convention."""
    return with_mart_names(read_table(spark, data_dir, WINES), "wine")


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each wine's region columns, keeping the duplicates that the region dimension removes."""
    return conform_to_schema(read_table(spark, data_dir, WINES), MART["regions"])


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all wines, rated or not, dropping columns that are not in the mart's wines table."""
    wines = rename_columns(spark, data_dir)
    return wines.select(
        *(name for name in MART["wines"].columns if name in wines.columns)
    )


def parse_list_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each wine's three list columns and serialize them as JSON arrays. Malformed lists become null."""
    json_columns = (
        to_json(lists.parse_list(name)).alias(name) for name in LIST_COLUMNS
    )
    return read_table(spark, data_dir, WINES).select("wineid", *json_columns)


def explode_list_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode food lists into one row per wine and label. An empty list yields one row with a null label."""
    return star.explode_food_items(read_table(spark, data_dir, WINES)).select(
        "WineID", "position", "Harmonize"
    )


def first_seen_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct food label with the wine and list position of its first occurrence."""
    return star.extract_food_labels(read_table(spark, data_dir, WINES)).select(
        "Harmonize", "first_seen.*"
    )


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign surrogate keys to all food labels, including those whose exclusion leaves key gaps in the dimension."""
    return star.pairing_keys(read_table(spark, data_dir, WINES))


def pairing_key_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each wine's food labels to their keys. The join is null-safe, so an empty list's null label matches."""
    food_items = explode_list_column(spark, data_dir)
    pairing_keys = surrogate_keys(spark, data_dir)
    return skew_join(food_items, pairing_keys, "Harmonize", null_safe=True)


def pairing_picture_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each wine's food labels to their keys and pictures, dropping labels without a picture."""
    pairings = star.build_pairing_dimension(
        *read_tables(spark, data_dir, WINES, PICTURES)
    )
    joined_df = skew_join(explode_list_column(spark, data_dir), pairings, "Harmonize")
    return joined_df.select("WineID", "position", *pairings.columns)


def rated_wines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rated wines with their scores, as loaded into staging."""
    wines, ratings = read_tables(spark, data_dir, WINES, RATINGS)
    return star.select_rated_wines(wines, compute_mean_ratings(ratings))


def clean_wines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rated wines in their published format, before incomplete rows are rejected."""
    return star.clean_wines(rated_wines(spark, data_dir))


def strip_brackets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip the brackets from each wine's vintage list for display on the dashboard."""
    return read_table(spark, data_dir, WINES).select(
        "wineid", lists.strip_brackets("vintages").alias("vintages")
    )


def cast_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rated wine's rating sum and mean, computed as decimals and cast back to doubles."""
    mean = measures.mean_from_sum("rating_sum", "rating_count").alias("mean_rating")
    return compute_wine_scores(read_table(spark, data_dir, RATINGS)).select(
        "wineid", col("rating_sum").cast("double"), mean
    )


def round_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rated wine's mean rating before and after rounding."""
    mean = measures.mean_from_sum("rating_sum", "rating_count").alias("mean_rating")
    return compute_wine_scores(read_table(spark, data_dir, RATINGS)).select(
        "wineid", mean, "avg_rating"
    )


def csv_export(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the five cleaned tables as CSV and profile every column of the files."""
    store = resolve_store(spark, work_dir)
    clean.clean_extracts(
        star.build_extracts(ParquetTables(spark, data_dir)), store.cleaned, store
    )
    tables = {
        name: read_csv(spark, f"{store.cleaned}/{name}", spec)
        for name, spec in MART.items()
    }
    return union_with_source(
        {name: profile_columns(df) for name, df in tables.items()}, "table_name"
    )


def csv_typed_load(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    mart: str | None = None,
) -> DataFrame:
    """Load the bridge from CSV into its typed mart table, excluding rows with no region or winery."""
    store = resolve_store(spark, work_dir)
    write_csv(bridge_table(spark, data_dir), store.cleaned, "joined")
    return publish.publish_table(
        "joined", store.cleaned, store, resolve_database(spark, mart)
    )


def clustered_table_write(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the rated wines clustered by type and country, then read back each cluster's row count and ID range."""
    output_dir = f"{resolve_store(spark, work_dir).releases}/{unique_name('wines')}"
    publish.write_clustered(
        clean_wines(spark, data_dir), output_dir, WINE_CLUSTERING, CLUSTERED_WINES.key
    )
    clusters = (
        spark.read.schema(CLUSTERED_WINES.schema)
        .parquet(output_dir)
        .groupBy(*WINE_CLUSTERING)
    )
    return clusters.agg(
        count("*").alias("wine_count"),
        F.min("WineID").alias("first_wineid"),
        F.max("WineID").alias("last_wineid"),
    )
