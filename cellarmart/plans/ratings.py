"""Rating reports: rankings, vintages, repeat raters, trends and bursts.

Every window runs over rows pre-aggregated by month, day or listed vintage, so partition size is
bounded by the date range or a wine's vintage list rather than by its number of raters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_list,
    count_distinct,
    desc,
    inline,
    isnotnull,
    lead,
    lit,
    max_by,
    pmod,
    row_number,
    struct,
    to_date,
    trunc,
    unix_date,
    when,
    xxhash64,
    year,
)

from cellarmart.functions.lists import parse_list
from cellarmart.functions.measures import mean_from_sum, score, score_from_sum
from cellarmart.operators.constraints import filter_not_null
from cellarmart.operators.joins import repartition_by_size, skew_join
from cellarmart.operators.ranking import rank_descending, top_k
from cellarmart.plans.scores import rating_aggregates, compute_wine_scores, with_score
from cellarmart.workspace import materialize_if_large

# Number of hash buckets for the raters of each wine and day, so a burst is aggregated across many tasks.
RATER_BUCKETS = 64


def preview(ratings: DataFrame, count: int) -> DataFrame:
    """Return the ``count`` ratings with the lowest ids."""
    return ratings.orderBy("ratingid").limit(count)


def rank_by_total(ratings: DataFrame) -> DataFrame:
    """Rank every rated wine by ``rating_sum`` in descending order."""
    rating_sums = compute_wine_scores(ratings).select(
        "wineid", F.round("rating_sum", 6).cast("double").alias("rating_sum")
    )
    return rank_descending(rating_sums, "rating_sum", "wineid", "rating_rank")


def score_vintages(wines: DataFrame, ratings: DataFrame) -> DataFrame:
    """Compute a score per wine and raw vintage value, and rank each wine's listed vintages by descending score."""
    vintage_scores = with_score(
        filter_not_null(ratings, "wineid", "rating")
        .groupBy("wineid", "vintage")
        .agg(*rating_aggregates())
    )
    vintage_lists = wines.select("wineid", parse_list("vintages").alias("years"))
    is_listed = coalesce(array_contains("years", col("vintage")), lit(False))
    vintages = skew_join(
        vintage_scores, vintage_lists, "wineid", keys_from=ratings
    ).withColumn("listed", is_listed)
    # Free-text values have unbounded cardinality, so each unlisted vintage gets its own window partition.
    vintage_window = Window.partitionBy(
        "wineid", "listed", when(~col("listed"), col("vintage"))
    )
    rank = row_number().over(
        vintage_window.orderBy(desc("avg_rating"), desc("rating_count"), "vintage")
    )
    position = when(col("listed"), rank).cast("long").alias("position")
    return vintages.select(
        "wineid", "vintage", "rating_count", "avg_rating", "listed", position
    )


def top_by_bayesian_average(
    wines: DataFrame, ratings: DataFrame, count: int = 5, prior_weight: int = 10
) -> DataFrame:
    """Return the top wines per country and type, smoothing each mean with ``prior_weight`` ratings at the global mean."""
    wine_totals = materialize_if_large(
        filter_not_null(ratings, "rating").groupBy("wineid").agg(*rating_aggregates())
    )
    global_mean = wine_totals.select(
        mean_from_sum(F.sum("rating_sum"), F.sum("rating_count"))
    ).scalar()
    smoothed_sum = col("rating_sum").cast("double") + prior_weight * global_mean
    weighted_ratings = wine_totals.select(
        "wineid",
        "rating_count",
        mean_from_sum("rating_sum", "rating_count").alias("mean_rating"),
        (smoothed_sum / (col("rating_count") + prior_weight)).alias("weighted_rating"),
    )
    candidates = filter_not_null(wines, "country", "type").join(
        weighted_ratings, "wineid"
    )
    top_wines = top_k(
        candidates,
        count,
        ["country", "type"],
        [F.round("weighted_rating", 9).desc(), "wineid"],
    )
    return top_wines.select("country", "type", "position", *weighted_ratings.columns)


def compare_latest_rating_scores(ratings: DataFrame) -> DataFrame:
    """Compare each wine's score over all ratings with its score over only each user's latest rating."""
    latest_rating = max_by("rating", struct("date", "ratingid"))
    user_wine_totals = (
        filter_not_null(ratings, "wineid", "rating")
        .groupBy("wineid", "userid")
        .agg(*rating_aggregates(), latest_rating.alias("vote"))
    )
    vote = when(isnotnull("userid"), col("vote"))
    return user_wine_totals.groupBy("wineid").agg(
        F.sum("rating_count").alias("rating_count"),
        score_from_sum(F.sum("rating_sum"), F.sum("rating_count")).alias("avg_rating"),
        F.count(vote).alias("vote_count"),
        score(vote).alias("vote_rating"),
    )


def compute_monthly_trend(ratings: DataFrame) -> DataFrame:
    """Compute each wine's monthly, rolling 12-month and cumulative scores."""
    month = trunc(to_date("date"), "month").alias("month_start")
    monthly_totals = (
        filter_not_null(ratings, "wineid", "rating", "date")
        .groupBy("wineid", month)
        .agg(*rating_aggregates())
    )
    monthly_totals = monthly_totals.withColumn(
        "month_number", year("month_start") * 12 + F.month("month_start")
    )
    month_window = Window.partitionBy("wineid").orderBy("month_number")
    rolling_window = month_window.rangeBetween(-11, 0)
    cumulative_window = month_window.rangeBetween(Window.unboundedPreceding, 0)
    rating_sum = F.sum("rating_sum")
    rating_count = F.sum("rating_count")
    return monthly_totals.select(
        "wineid",
        "month_start",
        "rating_count",
        score_from_sum("rating_sum", "rating_count").alias("month_rating"),
        score_from_sum(
            rating_sum.over(rolling_window), rating_count.over(rolling_window)
        ).alias("year_rating"),
        rating_count.over(cumulative_window).alias("running_count"),
        score_from_sum(
            rating_sum.over(cumulative_window), rating_count.over(cumulative_window)
        ).alias("running_rating"),
    )


def detect_bursts(
    ratings: DataFrame, min_ratings: int = 10, factor: int = 5, prior_days: int = 30
) -> DataFrame:
    """Find days when a wine's rating count reached both ``min_ratings`` and ``factor`` times its trailing daily mean."""
    daily_keys = ["wineid", "rating_day"]
    bucket = pmod(xxhash64("userid"), lit(RATER_BUCKETS))
    bucketed_ratings = filter_not_null(ratings, "wineid", "rating", "date").withColumns(
        {"rating_day": to_date("date"), "lane": bucket}
    )
    # Each user hashes to exactly one bucket, so distinct rater counts can be summed across buckets.
    measures = {
        "rating_count": F.count("*"),
        "rating_sum": F.sum("rating"),
        "rater_count": count_distinct("userid"),
    }
    buckets = repartition_by_size(
        bucketed_ratings, *daily_keys, "lane", growth=2
    ).groupBy(*daily_keys, "lane")
    buckets = buckets.agg(*(measure.alias(name) for name, measure in measures.items()))
    daily_totals = (
        repartition_by_size(buckets, "wineid", growth=2)
        .groupBy(*daily_keys)
        .agg(*(F.sum(name).alias(name) for name in measures))
    )
    prior_window = (
        Window.partitionBy("wineid").orderBy("day_number").rangeBetween(-prior_days, -1)
    )
    daily_with_baseline = daily_totals.withColumn(
        "day_number", unix_date("rating_day")
    ).select(
        "wineid",
        "rating_day",
        "rating_count",
        coalesce(F.sum("rating_count").over(prior_window), lit(0)).alias("prior_count"),
        "rater_count",
        (col("rating_sum") / col("rating_count")).alias("day_rating"),
        (
            F.sum("rating_sum").over(prior_window)
            / F.sum("rating_count").over(prior_window)
        ).alias("prior_rating"),
    )
    rating_count = col("rating_count")
    return daily_with_baseline.filter(
        (rating_count >= min_ratings)
        & (rating_count * prior_days >= factor * col("prior_count"))
    )


def backtest(wines: DataFrame, ratings: DataFrame, count: int = 5) -> DataFrame:
    """Return the top wines per country and type as of each quarter's start, with wine and group ratings for that quarter."""
    group_keys = ["country", "type"]
    rating_sum = F.sum("rating_sum")
    rating_count = F.sum("rating_count")
    quarter = trunc(to_date("date"), "quarter").alias("quarter")
    quarterly_totals = (
        filter_not_null(ratings, "wineid", "rating", "date")
        .groupBy("wineid", quarter)
        .agg(*rating_aggregates())
    )
    quarterly_totals = materialize_if_large(
        quarterly_totals.join(
            filter_not_null(wines, *group_keys).select("wineid", *group_keys), "wineid"
        )
    )
    group_quarter = struct(
        col("quarter").alias("quarter_start"),
        mean_from_sum(rating_sum, rating_count).alias("group_rating"),
    )
    group_history = quarterly_totals.groupBy(*group_keys, "quarter").agg(
        group_quarter.alias("entry")
    )
    group_history = group_history.groupBy(*group_keys).agg(
        collect_list("entry").alias("calendar")
    )

    # A wine's cumulative totals at the end of a quarter carry forward through its next quarter with ratings.
    quarter_window = Window.partitionBy("wineid").orderBy("quarter")
    cumulative_scores = quarterly_totals.withColumns(
        {
            "prior_count": rating_count.over(quarter_window),
            "prior_rating": score_from_sum(
                rating_sum.over(quarter_window), rating_count.over(quarter_window)
            ),
            "next": lead(struct("quarter", "rating_count", "rating_sum")).over(
                quarter_window
            ),
        }
    )
    quarter_start = col("quarter_start")
    next_rated_quarter = col("next.quarter")
    candidates = skew_join(
        cumulative_scores,
        materialize_if_large(group_history),
        group_keys,
        keys_from=quarterly_totals,
    )
    candidates = candidates.select("*", inline("calendar")).drop("calendar")
    candidates = candidates.filter(
        (quarter_start > col("quarter"))
        & (next_rated_quarter.isNull() | (quarter_start <= next_rated_quarter))
    )
    return top_k(
        candidates,
        count,
        [*group_keys, "quarter_start"],
        [desc("prior_rating"), "wineid"],
    ).select(
        *group_keys,
        "quarter_start",
        "position",
        "wineid",
        "prior_count",
        "prior_rating",
        when(quarter_start == next_rated_quarter, col("next.rating_count"))
        .otherwise(0)
        .alias("quarter_count"),
        when(
            quarter_start == next_rated_quarter,
            mean_from_sum("next.rating_sum", "next.rating_count"),
        ).alias("quarter_rating"),
        "group_rating",
    )
