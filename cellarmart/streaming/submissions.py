"""Streaming jobs for submitted ratings: ingestion, daily aggregates, and tasting sessions."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    struct,
    to_date,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from cellarmart.functions.measures import mean_from_sum
from cellarmart.operators.constraints import validate_rows, filter_not_null
from cellarmart.operators.sessions import (
    explode_period_days,
    find_session_events,
    find_nearby_sessions,
    with_session_start,
)
from cellarmart.operators.spans import build_day_pruning_filter
from cellarmart.operators.totals import add_stored_totals
from cellarmart.plans.scores import rating_aggregates
from cellarmart.schemas import RATINGS, WINES
from cellarmart.sources.tables import TableSource
from cellarmart.streaming.runner import StreamRunner, deduplicate_and_log_batch
from cellarmart.workspace import (
    cached,
    run_concurrently,
    materialize,
    materialize_if_large,
)

LANDED_RATINGS = "landed_ratings"
DAILY_RATINGS = "daily_ratings"
TASTINGS = "tastings"


def land_ratings(
    runner: StreamRunner, submissions: DataFrame, catalogue: TableSource
) -> StreamingQuery:
    """Append valid submissions to ``LANDED_RATINGS`` with their wine's country and type; quarantine the rest."""
    store = runner.store

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        deduplicated = deduplicate_and_log_batch(
            store.table(f"{LANDED_RATINGS}_log", ["arrivalid"]), batch_df, batch_name
        )
        validated_df = validate_rows(
            deduplicated, RATINGS, catalogue.read(WINES), carry=["country", "type"]
        )
        with cached(validated_df):
            valid_df = validated_df.filter(isnull("problem")).drop("problem")
            invalid_df = filter_not_null(validated_df, "problem").drop(
                "country", "type"
            )
            run_concurrently(
                partial(store.table(LANDED_RATINGS).append, valid_df, batch_name),
                partial(
                    store.quarantine(LANDED_RATINGS).append, invalid_df, batch_name
                ),
            )

    return runner.on_rows(LANDED_RATINGS, submissions, process_batch)


def compute_daily_totals(
    submissions: DataFrame, wines: DataFrame, late_after: timedelta
) -> DataFrame:
    """Return the count and sum of on-time ratings, and the count of late ratings, per day and country."""
    is_late = col("received_at") - col("date") > lit(late_after)
    wine_totals = (
        filter_not_null(submissions, "date", "rating")
        .withColumn("rating", when(~is_late, col("rating")))
        .groupBy(to_date("date").alias("rating_day"), "wineid")
        .agg(*rating_aggregates(), count_if(is_late).alias("late_count"))
    )
    totals_with_country = wine_totals.join(
        wines.select("wineid", "country"), "wineid", "left"
    )
    sums = (
        F.sum(name).alias(name) for name in ("rating_count", "rating_sum", "late_count")
    )
    return totals_with_country.groupBy("rating_day", "country").agg(*sums)


def maintain_daily_ratings(
    runner: StreamRunner,
    submissions: DataFrame,
    catalogue: TableSource,
    late_after: timedelta = timedelta(hours=168),
) -> StreamingQuery:
    """Add each batch's daily totals to the running totals in ``DAILY_RATINGS``."""
    table = runner.store.table(DAILY_RATINGS)
    merge_key = ["rating_day", "country"]

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        ratings = batch_df.select(
            "arrivalid", "received_at", "wineid", "rating", "date"
        )
        deduplicated = deduplicate_and_log_batch(
            runner.store.table(f"{DAILY_RATINGS}_log", ["arrivalid"]),
            ratings,
            batch_name,
        )
        daily_totals = compute_daily_totals(
            deduplicated, catalogue.read(WINES), late_after
        )
        if table.exists():
            daily_totals = add_stored_totals(daily_totals, table.read(), merge_key)
        table.merge(
            daily_totals.withColumn(
                "mean_rating", mean_from_sum("rating_sum", "rating_count")
            ),
            merge_key,
            batch_name,
        )

    return runner.on_rows(DAILY_RATINGS, submissions, process_batch)


def sessionize_ratings(ratings: DataFrame, gap: timedelta) -> DataFrame:
    """Split each user's ratings into sessions on inactivity longer than ``gap``, with each session's top-rated wine."""
    return (
        with_session_start(ratings, "userid", "date", gap, "first_date")
        .groupBy("userid", "first_date")
        .agg(
            F.max("date").alias("last_date"),
            count("*").alias("rating_count"),
            count_distinct("wineid").alias("wine_count"),
            F.min(struct(-col("rating"), "wineid"))["wineid"].alias("best_wineid"),
            F.max("rating").alias("best_rating"),
        )
    )


def maintain_tastings(
    runner: StreamRunner, submissions: DataFrame, gap: timedelta = timedelta(minutes=30)
) -> StreamingQuery:
    """Maintain ``TASTINGS``. A late rating can merge existing sessions, so those near a new rating are recomputed."""
    log = runner.store.table(f"{TASTINGS}_log", ["date", "arrivalid"])
    table = runner.store.table(TASTINGS, ["first_date", "userid"])
    required_cols = ("arrivalid", "userid", "wineid", "rating", "date")

    def build_same_day_filter(ratings: DataFrame) -> Column:
        return build_day_pruning_filter(
            explode_period_days(ratings, "date", "date"), "date", "date"
        )

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        if table.has(batch_name):
            return
        ratings = deduplicate_and_log_batch(
            log, batch_df, batch_name, build_same_day_filter
        )
        affected_sessions = None
        if table.exists():
            # Pruning by day is safe: sessions only grow, so a replacement covers all the days of the original.
            stored_sessions = table.read(
                only=build_day_pruning_filter(
                    explode_period_days(ratings, "date", "date", gap),
                    "first_date",
                    "last_date",
                )
            )
            stored_sessions = stored_sessions.select(
                "userid", "first_date", "last_date"
            )
            affected_sessions = materialize(
                find_nearby_sessions(
                    stored_sessions, ratings.select("userid", "date"), gap
                )
            )
            history = log.read(
                batch_name,
                only=build_day_pruning_filter(
                    explode_period_days(affected_sessions, "first_date", "last_date"),
                    "date",
                    "date",
                ),
            )
            ratings = materialize_if_large(
                ratings.unionByName(
                    find_session_events(history, "date", affected_sessions)
                )
            )
        table.merge(
            sessionize_ratings(ratings, gap),
            ["userid", "first_date"],
            batch_name,
            clear=affected_sessions,
        )

    return runner.on_rows(
        TASTINGS,
        filter_not_null(submissions, *required_cols).select(*required_cols),
        process_batch,
    )
