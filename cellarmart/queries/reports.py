"""Reports on ratings, producers, foods and users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellarmart.plans import discovery, estimates, foods, producers, ratings, tastes
from cellarmart.plans.dashboard import DashboardWines
from cellarmart.plans.scores import compute_wine_scores
from cellarmart.schemas import PICTURES, RATINGS, WINERIES, WINES
from cellarmart.sources.tables import ParquetTables, read_table, read_tables


def ratings_limit(spark: SparkSession, data_dir: str, count: int = 2_000) -> DataFrame:
    """Return the ``count`` raw ratings with the lowest IDs as a deterministic preview."""
    return ratings.preview(read_table(spark, data_dir, RATINGS), count)


def rating_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all wines by the sum of their ratings."""
    return ratings.rank_by_total(read_table(spark, data_dir, RATINGS))


def vintage_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a score per wine and vintage, and rank each wine's listed vintages."""
    return ratings.score_vintages(*read_tables(spark, data_dir, WINES, RATINGS))


def weighted_top_wines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five wines per country and type by Bayesian average, so one high rating cannot dominate."""
    return ratings.top_by_bayesian_average(
        *read_tables(spark, data_dir, WINES, RATINGS)
    )


def one_vote_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each wine's score over all ratings with its score using only each user's latest rating."""
    return ratings.compare_latest_rating_scores(read_table(spark, data_dir, RATINGS))


def monthly_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each wine's monthly, trailing-year and cumulative scores."""
    return ratings.compute_monthly_trend(read_table(spark, data_dir, RATINGS))


def rating_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the days on which a wine's rating volume spiked."""
    return ratings.detect_bursts(read_table(spark, data_dir, RATINGS))


def top_list_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest recommending by mean rating: return each quarter's top five wines with their subsequent ratings."""
    return ratings.backtest(*read_tables(spark, data_dir, WINES, RATINGS))


def region_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up catalogue size and ratings by region, by country and overall."""
    return producers.region_rollup(*read_tables(spark, data_dir, WINES, RATINGS))


def winery_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each winery's product range, raters, mean score and top wine."""
    return producers.winery_scorecard(
        *read_tables(spark, data_dir, WINERIES, WINES, RATINGS)
    )


def grapes_for_pairing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five grapes most often paired with each food."""
    wines, pictures = read_tables(spark, data_dir, WINES, PICTURES)
    return foods.top_grapes_per_food(
        wines, compute_wine_scores(read_table(spark, data_dir, RATINGS)), pictures
    )


def menu_wines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five wines for each pair of foods."""
    return foods.top_wines_per_food_pair(
        DashboardWines.from_source(ParquetTables(spark, data_dir))
    )


def pairing_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a small set of wines per country that covers every food with a good match."""
    return foods.select_covering_wines(
        DashboardWines.from_source(ParquetTables(spark, data_dir))
    )


def frequent_pairing_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets in the wines' food pairings."""
    return foods.find_frequent_food_sets(*read_tables(spark, data_dir, WINES, PICTURES))


def user_taste_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each user's activity and favourite country, type and food."""
    return tastes.build_taste_profiles(
        *read_tables(spark, data_dir, WINES, RATINGS, PICTURES)
    )


def personal_top5(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five wines each user has not rated within their favourite country and type."""
    tables = ParquetTables(spark, data_dir)
    return tastes.top_unrated_per_user(
        DashboardWines.from_source(tables), tables.read(RATINGS)
    )


def similar_wines_by_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each wine, return the five wines most liked by the same users."""
    return discovery.find_co_liked_wines(read_table(spark, data_dir, RATINGS))


def pairing_walk_scores(
    spark: SparkSession, data_dir: str, pairing: str = "Oysters"
) -> DataFrame:
    """Score liked wines by personalized PageRank over user likes, seeded from the wines paired with ``pairing``."""
    return discovery.compute_food_pagerank(
        *read_tables(spark, data_dir, WINES, RATINGS), pairing
    )


def approx_similar_wines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find up to five substitutes for each wine by similarity of grapes and food pairings."""
    return discovery.find_substitutes(read_table(spark, data_dir, WINES))


def approx_raters_by_facet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct count of raters for each filter combination."""
    return estimates.estimate_raters_per_setting(
        *read_tables(spark, data_dir, WINES, RATINGS, PICTURES)
    )


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate percentiles of wine scores, per country and overall."""
    scores = compute_wine_scores(read_table(spark, data_dir, RATINGS))
    return estimates.estimate_score_percentiles(
        read_table(spark, data_dir, WINES), scores
    )


def approx_most_rated_wines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the wines that account for at least 0.1% of their country's ratings."""
    return estimates.find_most_rated_wines(
        *read_tables(spark, data_dir, WINES, RATINGS)
    )
