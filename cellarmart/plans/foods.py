"""Food pairing reports: top grapes, top wines per food pair, set cover and frequent itemsets."""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    col,
    desc,
    explode,
    isnull,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    try_divide,
)

from cellarmart.functions.lists import distinct_items
from cellarmart.functions.measures import mean_score
from cellarmart.operators.constraints import filter_not_null
from cellarmart.operators.cover import greedy_cover
from cellarmart.operators.ranking import top_k
from cellarmart.plans.dashboard import DashboardWines
from cellarmart.plans.facets import explode_pairing_facet
from cellarmart.plans.pairings import get_paired_wines
from cellarmart.plans.scores import score_sort_order
from cellarmart.workspace import materialize, materialize_with_metrics


def top_grapes_per_food(
    wines: DataFrame, scores: DataFrame, pictures: DataFrame, count: int = 5
) -> DataFrame:
    """Return the grapes most often paired with each food. A ``lift`` above 1 means more often than by chance."""
    paired_wines = get_paired_wines(wines, pictures).withColumn(
        "grapes", distinct_items("grapes")
    )
    paired_wines = paired_wines.filter(size("grapes") > 0).join(
        scores, "wineid", "left"
    )
    # A null food or grape means "any", so one aggregation also yields the marginal counts and grand total.
    grape_facet = explode(array_append("grapes", lit(None).cast("string")))
    cube = materialize(
        explode_pairing_facet(paired_wines)
        .withColumn("grape", grape_facet)
        .groupBy("pairing", "grape")
        .agg(
            F.count("*").alias("wine_count"),
            mean_score("avg_rating").alias("mean_score"),
        )
    )
    food_totals = cube.filter(isnull("grape")).select(
        "pairing", col("wine_count").alias("food_wines")
    )
    grape_totals = cube.filter(isnull("pairing")).select(
        "grape", col("wine_count").alias("grape_wines")
    )
    grand_total = food_totals.filter(isnull("pairing")).select("food_wines").scalar()
    expected_count = col("food_wines").cast("double") * col("grape_wines") / grand_total
    top_grapes = top_k(
        filter_not_null(cube, "pairing", "grape"),
        count,
        ["pairing"],
        [desc("wine_count"), "grape"],
    )
    return (
        top_grapes.join(food_totals, "pairing")
        .join(grape_totals, "grape")
        .withColumn("lift", col("wine_count") / expected_count)
        .select("pairing", "position", "grape", "wine_count", "lift", "mean_score")
    )


def top_wines_per_food_pair(dashboard: DashboardWines, count: int = 5) -> DataFrame:
    """Return the top wines for each pair of foods that co-occur in a wine's pairings.

    Among wines with identical pairings, only the top ``count`` can appear in the result, so only
    those are exploded into food pairs.
    """
    wines = dashboard.wines.withColumn("pairings", sort_array("pairings"))
    candidates = top_k(wines, count, ["pairings"], score_sort_order())
    exploded = candidates.select(
        "*", posexplode("pairings").alias("index", "first_pairing")
    )
    remaining_foods = F.slice("pairings", col("index") + 2, size("pairings"))
    pair_key = ["first_pairing", "second_pairing"]
    top_wines = top_k(
        exploded.withColumn("second_pairing", explode(remaining_foods)),
        count,
        pair_key,
        score_sort_order(),
    )
    return top_wines.select(
        *pair_key, "position", "wineid", "winename", "country", "avg_rating"
    )


def select_covering_wines(dashboard: DashboardWines) -> DataFrame:
    """Select wines that cover all of each country's food pairings, using greedy set cover."""
    rank = struct((-col("avg_rating")).alias("order"), "wineid", "avg_rating").alias(
        "rank"
    )
    cover = greedy_cover(
        dashboard.wines.select("country", col("pairings").alias("items"), rank),
        "country",
    )
    return cover.select(
        "country",
        "position",
        "rank.wineid",
        "rank.avg_rating",
        col("gain").alias("new_pairings"),
        col("covered").alias("covered_pairings"),
    )


def find_frequent_food_sets(
    wines: DataFrame, pictures: DataFrame, min_count: int = 5, min_percent: float = 1
) -> DataFrame:
    """Find sets of two or more foods shared by at least ``min_count`` wines and ``min_percent`` of paired wines."""
    baskets, metrics = materialize_with_metrics(
        get_paired_wines(wines, pictures).select("pairings"), size=F.count("*")
    )
    basket_count = metrics["size"]
    min_frequency = max(min_count, math.ceil(basket_count * min_percent / 100))
    # Subtract 0.5 so that floating-point error cannot round the threshold up to the next integer.
    fp_growth = FPGrowth(
        itemsCol="pairings",
        minSupport=min(1.0, (min_frequency - 0.5) / max(basket_count, 1)),
    )
    itemsets = fp_growth.fit(
        baskets if basket_count >= min_frequency else baskets.limit(0)
    ).freqItemsets
    return itemsets.filter(size("items") > 1).select(
        array_join(sort_array("items"), " | ").alias("pairings"),
        size("items").cast("long").alias("set_size"),
        col("freq").alias("wine_count"),
        try_divide("freq", lit(basket_count)).alias("support"),
    )
