"""Upsert new and corrected rows into the stored source tables.

Batches must be applied in arrival order, and an interrupted batch must be rerun before the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, when

from cellarmart.functions.measures import exact_sum
from cellarmart.operators.constraints import filter_not_null
from cellarmart.operators.spans import near_ids
from cellarmart.operators.totals import add_stored_totals
from cellarmart.operators.versions import get_latest_versions
from cellarmart.plans.loads import validate_submissions
from cellarmart.plans.scores import rating_aggregates, with_score
from cellarmart.schemas import RATINGS, TableSpec
from cellarmart.sources.store import Store, StoredTable

WINE_MEANS = "wine_means"


def _validate_and_deduplicate(
    store: Store, spec: TableSpec, submissions_df: DataFrame, batch_id: str
) -> DataFrame:
    """Return the latest valid submission for each key, and write invalid ones to the batch's quarantine."""
    validated_df = validate_submissions(submissions_df, spec, store)
    store.quarantine(f"{spec.name}/{batch_id}").replace(
        filter_not_null(validated_df, "problem")
    )
    return get_latest_versions(validated_df.filter(isnull("problem")), spec.key).select(
        *spec.columns
    )


def upsert(
    store: Store, spec: TableSpec, submissions_df: DataFrame, batch_id: str
) -> DataFrame:
    """Upsert the latest valid submission for each key.

    Returns the merged table, with ``outcome`` marking each row as inserted, updated or unchanged by the batch.
    """
    table = store.table(spec.name)
    if not table.has(batch_id):
        table.merge(
            _validate_and_deduplicate(store, spec, submissions_df, batch_id),
            [spec.key],
            batch_id,
        )
    row_struct = struct(*spec.columns)
    batch_df = table.read_batch(batch_id)
    replaced_df = (
        table.read(before=batch_id)
        .join(batch_df, spec.key, "left_semi")
        .select(spec.key, row_struct.alias("old"))
    )
    outcome = when(isnull("old"), "inserted").when(row_struct != col("old"), "updated")
    outcomes_df = batch_df.join(replaced_df, spec.key, "left").select(
        spec.key, outcome.alias("outcome")
    )
    return (
        table.read()
        .join(outcomes_df, spec.key, "left")
        .fillna({"outcome": "unchanged"})
    )


def _compute_rating_deltas(added_df: DataFrame, removed_df: DataFrame) -> DataFrame:
    """Compute the net change in each wine's rating count and sum from the added and removed ratings."""
    changes_df = added_df.withColumn("sign", lit(1)).unionByName(
        removed_df.withColumn("sign", lit(-1))
    )
    grouped_by_wine = filter_not_null(changes_df, "wineid").groupBy("wineid")
    return grouped_by_wine.agg(
        F.sum(when(isnotnull("rating"), col("sign"))).alias("rating_count"),
        exact_sum(col("rating") * col("sign")).alias("rating_sum"),
    )


def stored_means(store: Store) -> StoredTable:
    """Get or create ``WINE_MEANS``, with each wine's ``rating_aggregates`` and score. Must run before merging ratings."""
    grouped_by_wine = filter_not_null(store.read(RATINGS), "wineid").groupBy("wineid")
    return store.table(WINE_MEANS).create(
        lambda: with_score(grouped_by_wine.agg(*rating_aggregates()))
    )


def update_means(store: Store, batch_id: str) -> StoredTable:
    """Incrementally update ``WINE_MEANS`` from a merged batch of ratings.

    Adds the incoming ratings and subtracts those they replace, so other ratings are not re-aggregated.
    """
    ratings_table = store.table(RATINGS.name)
    means_table = store.table(WINE_MEANS)
    added_df = ratings_table.read_batch(batch_id)
    removed_df = ratings_table.read(batch_id, only=near_ids(added_df, "ratingid")).join(
        added_df, "ratingid", "left_semi"
    )
    means_table.merge(
        with_score(
            add_stored_totals(
                _compute_rating_deltas(added_df, removed_df),
                means_table.read(),
                ["wineid"],
            )
        ),
        ["wineid"],
        batch_id,
    )
    return means_table


def upsert_ratings(store: Store, submissions_df: DataFrame, batch_id: str) -> DataFrame:
    """Upsert ratings, update the stored means, and return each wine's old and new rating count and mean."""
    ratings_table = store.table(RATINGS.name)
    means_table = stored_means(store)
    if not ratings_table.has(batch_id):
        ratings_table.merge(
            _validate_and_deduplicate(store, RATINGS, submissions_df, batch_id),
            ["ratingid"],
            batch_id,
        )
    update_means(store, batch_id)
    columns = ("wineid", "rating_count", "avg_rating")
    old_df = (
        means_table.read(before=batch_id)
        .select(*columns)
        .toDF("wineid", "old_count", "old_rating")
    )
    new_df = (
        means_table.read().select(*columns).toDF("wineid", "new_count", "new_rating")
    )
    comparison_df = new_df.join(old_df, "wineid", "left").fillna({"old_count": 0})
    return comparison_df.select(
        "wineid", "old_count", "new_count", "old_rating", "new_rating"
    )
