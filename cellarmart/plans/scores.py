"""Rating aggregates per wine or per user and wine.

Ratings are by far the largest table and can be heavily skewed towards one wine. Every plan therefore
applies one of these aggregations, which combine rows on the map side, before any join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, count_if, desc

from cellarmart.functions.measures import exact_sum, score, score_from_sum
from cellarmart.operators.constraints import filter_not_null

# A user likes a wine if any of their ratings for it is at or above this threshold.
MIN_LIKED_RATING = 4.0


def rating_aggregates() -> list[Column]:
    """Return the ``rating_count`` and ``rating_sum`` aggregate expressions over non-null ratings."""
    return [
        count("rating").alias("rating_count"),
        exact_sum("rating").alias("rating_sum"),
    ]


def with_score(wine_totals: DataFrame) -> DataFrame:
    """Add ``avg_rating``, the score computed from the ``rating_aggregates`` columns."""
    return wine_totals.withColumn(
        "avg_rating", score_from_sum("rating_sum", "rating_count")
    )


def score_sort_order() -> list[Column]:
    """Return the sort order for top-N lists: score descending, then wine id ascending."""
    return [desc("avg_rating"), asc("wineid")]


def compute_mean_ratings(ratings: DataFrame) -> DataFrame:
    """Build the ratings extract: one score per ``wineid``, null if all of its ratings are null."""
    return (
        ratings.groupBy("wineid")
        .agg(score("rating").alias("avg_rating"))
        .select("avg_rating", "wineid")
    )


def compute_wine_scores(ratings: DataFrame) -> DataFrame:
    """Compute ``rating_count``, ``rating_sum`` and ``avg_rating`` for each wine with a non-null rating."""
    return with_score(
        filter_not_null(ratings, "wineid", "rating")
        .groupBy("wineid")
        .agg(*rating_aggregates())
    )


def get_likes(ratings: DataFrame) -> DataFrame:
    """Return the distinct (``userid``, ``wineid``) pairs with a rating of at least ``MIN_LIKED_RATING``."""
    likes = filter_not_null(ratings, "userid", "wineid").filter(
        col("rating") >= MIN_LIKED_RATING
    )
    return likes.select("userid", "wineid").distinct()


def aggregate_user_wine_ratings(ratings: DataFrame) -> DataFrame:
    """Aggregate ratings per user and wine into a count (``n``), a sum (``total``) and a ``liked`` flag."""
    grouped = filter_not_null(ratings, "userid", "wineid").groupBy("userid", "wineid")
    return grouped.agg(
        count("rating").alias("n"),
        F.sum("rating").alias("total"),
        (count_if(col("rating") >= MIN_LIKED_RATING) > 0).alias("liked"),
    )
