"""Estimates of distinct raters, score percentiles and heavy hitters from bounded-size summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
)

from cellarmart.operators.constraints import filter_not_null
from cellarmart.operators.joins import skew_join
from cellarmart.plans.facets import expand_facet_cube, explode_pairing_facet
from cellarmart.plans.pairings import get_paired_wines
from cellarmart.schemas import FACETS
from cellarmart.workspace import materialize_if_large

# 2**13 registers give a standard error of about 1.2%.
SKETCH_BITS = 13
PERCENTILES = (25, 50, 75, 90, 99)
# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000


def estimate_raters_per_setting(
    wines: DataFrame, ratings: DataFrame, pictures: DataFrame
) -> DataFrame:
    """Compute the exact rating count and approximate distinct rater count for each filter setting.

    Ratings are pre-aggregated into one HyperLogLog sketch per wine. Sketches merge without double-counting
    users, so they are expanded across the settings instead of the raw ratings.
    """
    wine_sketches = (
        filter_not_null(ratings, "userid", "wineid", "rating")
        .groupBy("wineid")
        .agg(
            count("*").alias("rating_count"),
            hll_sketch_agg("userid", SKETCH_BITS).alias("raters"),
        )
    )
    merge_aggs = [
        F.sum("rating_count").alias("rating_count"),
        hll_union_agg("raters").alias("raters"),
    ]
    rated = get_paired_wines(filter_not_null(wines, "country", "type"), pictures).join(
        wine_sketches, "wineid"
    )
    facet_sketches = explode_pairing_facet(rated).groupBy(*FACETS).agg(*merge_aggs)
    cube = (
        expand_facet_cube(facet_sketches, "country", "type")
        .groupBy(*FACETS)
        .agg(*merge_aggs)
    )
    return cube.select(
        *FACETS, "rating_count", hll_sketch_estimate("raters").alias("approx_raters")
    )


def estimate_score_percentiles(wines: DataFrame, scores: DataFrame) -> DataFrame:
    """Estimate wine score percentiles per country, plus an overall row with a null country."""
    scored = expand_facet_cube(
        filter_not_null(wines, "country").join(scores, "wineid"), "country"
    )
    fractions = [percent / 100 for percent in PERCENTILES]
    country_stats = scored.groupBy("country").agg(
        count("*").alias("wine_count"),
        percentile_approx("avg_rating", fractions, PERCENTILE_ACCURACY).alias("spread"),
    )
    percentile_columns = (
        col("spread")[index].alias(f"p{percent}")
        for index, percent in enumerate(PERCENTILES)
    )
    return country_stats.select("country", "wine_count", *percentile_columns)


def find_most_rated_wines(
    wines: DataFrame, ratings: DataFrame, share_denominator: int = 1_000
) -> DataFrame:
    """Find wines that account for at least ``1 / share_denominator`` of their country's ratings.

    Ratings must be joined to wines to get the country, and counting per wine first is the cheapest
    way to do that. The counts then need no sketch, so the results are exact.
    """
    counts = ratings.groupBy("wineid").agg(count("*").alias("approx_ratings"))
    with_country = materialize_if_large(
        filter_not_null(wines, "country")
        .select("wineid", "country")
        .join(counts, "wineid")
    )
    country_totals = with_country.groupBy("country").agg(
        F.sum("approx_ratings").alias("country_ratings")
    )
    with_totals = skew_join(
        with_country, materialize_if_large(country_totals), "country"
    )
    return with_totals.filter(
        col("approx_ratings") * share_denominator >= col("country_ratings")
    )
