"""Streaming jobs for catalogue changes: current food pairings per wine, and first-week ratings of new wines."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, isnull, lit, struct
from pyspark.sql.streaming import StreamingQuery

from cellarmart.functions.measures import score
from cellarmart.operators.constraints import (
    filter_not_null,
    find_orphan_keys,
    filter_by_foreign_keys,
)
from cellarmart.operators.joins import skew_join
from cellarmart.operators.reshape import union_with_source
from cellarmart.operators.spans import near_ids
from cellarmart.plans.pairings import with_pairings
from cellarmart.schemas import ID, PICTURES, WINES
from cellarmart.sources.tables import TableSource
from cellarmart.streaming.runner import StreamRunner, deduplicate_and_log_batch
from cellarmart.workspace import run_concurrently, materialize

WINE_PAIRINGS = "wine_pairings"
DEBUTS = "wine_debuts"


def maintain_wine_pairings(
    runner: StreamRunner, changes: DataFrame, catalogue: TableSource
) -> StreamingQuery:
    """Maintain ``WINE_PAIRINGS``, one row per wine and food, initialised from the stored catalogue.

    The streaming state holds each wine's latest version, so an out-of-order update cannot overwrite it.
    """

    def explode_pairings(versions: DataFrame) -> DataFrame:
        paired_wines = with_pairings(versions, catalogue.read(PICTURES))
        return paired_wines.select(
            "wineid",
            explode("pairings").alias("pairing"),
            "country",
            "type",
            "arrivalid",
        )

    table = runner.store.table(WINE_PAIRINGS)
    table.create(
        lambda: explode_pairings(
            catalogue.read(WINES).withColumn("arrivalid", lit(None).cast(ID))
        )
    )
    latest_version = F.max(struct("arrivalid", "country", "type", "harmonize")).alias(
        "version"
    )
    versions = (
        filter_not_null(changes, "wineid")
        .groupBy("wineid")
        .agg(latest_version)
        .select("wineid", "version.*")
    )
    return runner.on_updates(
        WINE_PAIRINGS,
        versions,
        lambda df, batch_name: table.merge(
            explode_pairings(df), ["wineid"], batch_name, clear=df
        ),
    )


def _first_listings(listings: DataFrame) -> DataFrame:
    return listings.groupBy("wineid").agg(F.min("received_at").alias("listed_at"))


def compute_debuts(
    listings: DataFrame, ratings: DataFrame, lookback: timedelta, lookahead: timedelta
) -> DataFrame:
    """Return each wine's first listing time, with stats for ratings received ``lookback`` before to ``lookahead`` after."""
    first_listings = _first_listings(listings)
    delay = col("received_at") - col("listed_at")
    debut_ratings = skew_join(ratings, first_listings, "wineid").filter(
        delay.between(-lit(lookback), lit(lookahead))
    )
    stats = debut_ratings.groupBy("wineid").agg(
        count("*").alias("rating_count"), score("rating").alias("avg_rating")
    )
    return first_listings.join(stats, "wineid", "left").fillna({"rating_count": 0})


def maintain_debuts(
    runner: StreamRunner,
    wine_changes: DataFrame,
    submitted_ratings: DataFrame,
    catalogue: TableSource,
    lookback: timedelta = timedelta(hours=24),
    lookahead: timedelta = timedelta(hours=168),
) -> StreamingQuery:
    """Maintain ``DEBUTS`` for wines that are not in the stored catalogue.

    A late listing shifts a wine's window and retracts earlier matches, which a stream-stream join cannot
    do. Both sides are therefore logged, for new wines only, and each batch recomputes the wines it affects.
    A window can only shift earlier, so ratings received after it ends need not be logged.
    """
    streams = {
        "listing": wine_changes.select("arrivalid", "received_at", "wineid"),
        "rating": filter_not_null(submitted_ratings, "rating").select(
            "arrivalid", "received_at", "wineid", "rating"
        ),
    }
    logs = {
        side: runner.store.table(f"{DEBUTS}_{side}s", ["wineid", "arrivalid"])
        for side in streams
    }
    build_wine_filter = partial(near_ids, column="wineid")

    def read_history(side: str, wines: DataFrame) -> DataFrame:
        return filter_by_foreign_keys(
            logs[side].read(only=build_wine_filter(wines)), wines, "wineid"
        )

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        new_wines = materialize(
            find_orphan_keys(batch_df, catalogue.read(WINES), "wineid")
        )
        listings, ratings = (
            filter_by_foreign_keys(
                batch_df.filter(col("side") == side).select(*stream.columns),
                new_wines,
                "wineid",
            )
            for side, stream in streams.items()
        )
        listings = deduplicate_and_log_batch(
            logs["listing"], listings, batch_name, build_wine_filter
        )
        ratings = skew_join(
            ratings,
            _first_listings(read_history("listing", new_wines)),
            "wineid",
            "left",
        )
        is_on_time = isnull("listed_at") | (
            col("received_at") - col("listed_at") <= lit(lookahead)
        )
        ratings = deduplicate_and_log_batch(
            logs["rating"],
            ratings.filter(is_on_time).drop("listed_at"),
            batch_name,
            build_wine_filter,
        )
        affected_wines = materialize(
            listings.select("wineid").union(ratings.select("wineid")).distinct()
        )
        histories = run_concurrently(
            *(partial(read_history, side, affected_wines) for side in streams)
        )
        runner.store.table(DEBUTS).merge(
            compute_debuts(*histories, lookback, lookahead), ["wineid"], batch_name
        )

    return runner.on_rows(DEBUTS, union_with_source(streams, "side"), process_batch)
