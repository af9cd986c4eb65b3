"""Streaming queries. Each runs its job until all available input is processed and returns the output table.

When rerun with the same ``work_dir``, a job reads only the files added since the previous run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cellarmart.operators.reshape import union_all
from cellarmart.queries.places import resolve_store
from cellarmart.schemas import RATINGS, WINES
from cellarmart.sources.tables import ParquetTables
from cellarmart.streaming import catalogue, scores, submissions
from cellarmart.streaming.runner import StreamRunner


def _setup(
    spark: SparkSession, data_dir: str, work_dir: str | None
) -> tuple[ParquetTables, StreamRunner]:
    return ParquetTables(spark, data_dir), StreamRunner(resolve_store(spark, work_dir))


def stream_rating_ingest(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Ingest submitted ratings and return the landed and quarantined rows with their outcome."""
    tables, runner = _setup(spark, data_dir, work_dir)
    submissions.land_ratings(
        runner, tables.stream(RATINGS.incoming), tables
    ).awaitTermination()
    landed = (
        runner.store.table(submissions.LANDED_RATINGS)
        .read()
        .withColumn("outcome", lit("landed"))
    )
    quarantined = (
        runner.store.quarantine(submissions.LANDED_RATINGS)
        .read()
        .withColumnRenamed("problem", "outcome")
    )
    return union_all([landed, quarantined]).select(
        "arrivalid", *RATINGS.columns, "outcome", "country", "type"
    )


def stream_avg_rating(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Incrementally update each wine's score from the ratings stream."""
    tables, runner = _setup(spark, data_dir, work_dir)
    scores.maintain_means(runner, tables.stream(RATINGS)).awaitTermination()
    return runner.store.table(scores.LIVE_MEANS).read()


def stream_top5_wines(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Update the top five wines per country and type from the ratings stream."""
    tables, runner = _setup(spark, data_dir, work_dir)
    scores.maintain_top_wines(runner, tables.stream(RATINGS), tables).awaitTermination()
    return runner.store.table(scores.LIVE_TOP).read()


def stream_daily_ratings(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Aggregate submitted ratings by day and country. Ratings arriving over a week late are counted separately."""
    tables, runner = _setup(spark, data_dir, work_dir)
    submissions.maintain_daily_ratings(
        runner, tables.stream(RATINGS.incoming), tables
    ).awaitTermination()
    daily_ratings = runner.store.table(submissions.DAILY_RATINGS).read()
    return daily_ratings.select(
        "rating_day", "country", "rating_count", "mean_rating", "late_count"
    )


def stream_tasting_sessions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Sessionize each user's submitted ratings into tastings, with the top-rated wine per session."""
    tables, runner = _setup(spark, data_dir, work_dir)
    submissions.maintain_tastings(
        runner, tables.stream(RATINGS.incoming)
    ).awaitTermination()
    return runner.store.table(submissions.TASTINGS).read()


def stream_wine_pairings(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Update each wine's food pairings from the catalogue change stream."""
    tables, runner = _setup(spark, data_dir, work_dir)
    catalogue.maintain_wine_pairings(
        runner, tables.stream(WINES.incoming), tables
    ).awaitTermination()
    return runner.store.table(catalogue.WINE_PAIRINGS).read()


def stream_new_wine_ratings(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Summarize each new wine's first-week ratings from the wine and rating streams."""
    tables, runner = _setup(spark, data_dir, work_dir)
    streams = tables.stream(WINES.incoming), tables.stream(RATINGS.incoming)
    catalogue.maintain_debuts(runner, *streams, tables).awaitTermination()
    return runner.store.table(catalogue.DEBUTS).read()
