"""Reports by region, country and winery."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    create_map,
    explode,
    grouping,
    isnotnull,
    lit,
    struct,
    when,
)

from cellarmart.functions.measures import mean_from_sum, mean_score
from cellarmart.functions.spelling import name_key, site_key
from cellarmart.operators.components import connected_components_by_trait
from cellarmart.operators.constraints import filter_not_null
from cellarmart.operators.joins import skew_join
from cellarmart.plans.scores import compute_wine_scores


def region_rollup(wines: DataFrame, ratings: DataFrame) -> DataFrame:
    """Roll up catalogue counts and ratings by region, by country and overall. ``level`` identifies the grain."""
    level = when(grouping("country") == 1, "all").when(
        grouping("regionid") == 1, "country"
    )
    aggregated = (
        wines.join(compute_wine_scores(ratings), "wineid", "left")
        .rollup("country", "regionid")
        .agg(
            level.otherwise("region").alias("level"),
            count("*").alias("wine_count"),
            count_distinct("wineryid").alias("winery_count"),
            coalesce(F.sum("rating_count"), lit(0)).alias("rating_count"),
            mean_from_sum(F.sum("rating_sum"), F.sum("rating_count")).alias(
                "mean_rating"
            ),
            mean_score("avg_rating").alias("mean_score"),
        )
    )
    return aggregated.select(
        "level", *(name for name in aggregated.columns if name != "level")
    )


def winery_scorecard(
    wineries: DataFrame, wines: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Return one row per winery with its wine, region, rating and rater counts, mean score and top-rated wine."""
    winery_wines = filter_not_null(wines, "wineryid").select(
        "wineid", "wineryid", "regionid"
    )
    sort_key = when(isnotnull("avg_rating"), struct(-col("avg_rating"), "wineid"))
    winery_stats = (
        winery_wines.join(compute_wine_scores(ratings), "wineid", "left")
        .groupBy("wineryid")
        .agg(
            count("*").alias("wine_count"),
            count_distinct("regionid").alias("region_count"),
            F.sum("rating_count").alias("rating_count"),
            mean_score("avg_rating").alias("mean_score"),
            F.min(sort_key)["wineid"].alias("best_wineid"),
            F.max("avg_rating").alias("best_score"),
        )
    )
    valid_ratings = filter_not_null(ratings, "userid", "wineid", "rating").select(
        "ratingid", "userid", "wineid"
    )
    rater_counts = (
        skew_join(valid_ratings, winery_wines.drop("regionid"), "wineid")
        .groupBy("wineryid")
        .agg(count_distinct("userid").alias("rater_count"))
    )
    count_cols = ["wine_count", "region_count", "rating_count", "rater_count"]
    scorecards = (
        wineries.join(winery_stats, "wineryid", "left")
        .join(rater_counts, "wineryid", "left")
        .fillna(0, count_cols)
    )
    return scorecards.select(
        "wineryid", "wineryname", *count_cols, "mean_score", "best_wineid", "best_score"
    )


def resolve_winery_entities(wineries: DataFrame) -> DataFrame:
    """Group winery ids into entities, linking them transitively by matching name or website."""
    match_keys = create_map(
        lit("name"), name_key("wineryname"), lit("site"), site_key("website")
    )
    traits = wineries.select(
        "wineryid", explode(match_keys).alias("kind", "value")
    ).filter(col("value") != "")
    components = connected_components_by_trait(
        traits, "wineryid", ["kind", "value"], "groupid"
    )
    members = wineries.join(components, "wineryid", "left")
    members = members.select(
        "wineryid", coalesce("groupid", "wineryid").alias("groupid")
    )
    group_sizes = components.groupBy("groupid").agg(
        (count("*") + 1).alias("group_size")
    )
    members_with_size = skew_join(
        members, group_sizes, "groupid", "left", keys_from=components
    ).fillna({"group_size": 1})
    return members_with_size.select("wineryid", "groupid", "group_size")
