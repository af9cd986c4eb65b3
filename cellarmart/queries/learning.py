"""ML queries that train and apply a model in one call. Predictive models hold out data for evaluation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cellarmart.models import (
    entries,
    matching,
    offsets,
    prediction,
    recommender,
    styles,
)
from cellarmart.operators.constraints import filter_not_null
from cellarmart.plans import pages
from cellarmart.plans.scores import compute_wine_scores
from cellarmart.schemas import EXTRACT_PAGES, PICTURES, RATINGS, TIME, WINERIES, WINES
from cellarmart.sources.tables import read_table, read_tables

# Ratings on or after this date are excluded from training and held out for evaluation.
CUTOFF = "2024-07-01"


def _before(cutoff: str) -> Column:
    return col("date") < lit(cutoff).cast(TIME)


def bias_adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each wine's rating adjusted for user bias."""
    return offsets.debias_ratings(read_table(spark, data_dir, RATINGS))


def rating_prediction(
    spark: SparkSession, data_dir: str, cutoff: str = CUTOFF
) -> DataFrame:
    """Train on ratings before ``cutoff`` and return the held-out ratings with their predictions."""
    ratings, wines = read_tables(spark, data_dir, RATINGS, WINES)
    holdout = filter_not_null(ratings, "userid", "wineid", "rating").filter(
        ~_before(cutoff)
    )
    test_df = holdout.select("ratingid", "userid", "wineid", "rating")
    return prediction.predict_ratings(ratings.filter(_before(cutoff)), test_df, wines)


def user_recommendations(
    spark: SparkSession, data_dir: str, cutoff: str = CUTOFF
) -> DataFrame:
    """Recommend five wines each user has not rated, based on ratings before ``cutoff``."""
    ratings, wines = read_tables(spark, data_dir, RATINGS, WINES)
    return recommender.recommend(ratings.filter(_before(cutoff)), wines)


def unrated_wine_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a score for every wine so that unrated wines can be included in the mart."""
    wines, ratings = read_tables(spark, data_dir, WINES, RATINGS)
    return entries.estimate_scores(wines, compute_wine_scores(ratings))


def pairing_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest three food pairings for each wine that has none and for each held-out wine."""
    return entries.suggest_pairings(*read_tables(spark, data_dir, WINES, PICTURES))


def missing_body_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict ``body`` for every wine, to impute missing values that the mart would otherwise reject."""
    return entries.predict_bodies(read_table(spark, data_dir, WINES))


def wine_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster wines that have food pairings into twelve styles based on those pairings."""
    return styles.cluster_wines_by_food(*read_tables(spark, data_dir, WINES, PICTURES))


def catalog_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the downloaded catalogue wines that match a stored wine, with the stored ``wineid``."""
    extracts = pages.latest_extracts(
        pages.parse_pages(read_table(spark, data_dir, EXTRACT_PAGES))
    )
    stored_tables = read_tables(spark, data_dir, WINES, WINERIES)
    return matching.match_catalogues(
        extracts["wine"], extracts["wineries"], *stored_tables
    )
