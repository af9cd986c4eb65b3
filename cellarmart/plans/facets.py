"""Faceted queries evaluated for many filter settings at once.

A setting is a country, a type and a pairing, each a value or null for "all". Wines are expanded to
the settings they match and aggregated per setting, so requests look up their results with an equi-join.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    avg,
    col,
    concat,
    count_distinct,
    create_map,
    explode,
    isnull,
    lit,
    row_number,
    struct,
    when,
)

from cellarmart.functions.measures import mean_score
from cellarmart.operators.joins import null_safe_join, skew_join
from cellarmart.operators.ranking import top_k
from cellarmart.operators.reshape import union_all
from cellarmart.plans.dashboard import DashboardWines
from cellarmart.plans.scores import score_sort_order
from cellarmart.schemas import CARD_COLUMNS, FACETS, TEXT
from cellarmart.workspace import materialize, materialize_if_large


def create_single_request(
    spark: SparkSession, setting: Mapping[str, str | None]
) -> DataFrame:
    """Create a single-row requests DataFrame. Filters omitted from ``setting`` default to "all"."""
    if unknown := set(setting) - set(FACETS):
        raise ValueError(
            f"a setting has the filters {', '.join(FACETS)}, but not {', '.join(sorted(unknown))}"
        )
    return spark.range(1).select(
        *(lit(setting.get(name)).cast(TEXT).alias(name) for name in FACETS)
    )


def explode_pairing_facet(wines: DataFrame) -> DataFrame:
    """Explode each wine into one row per food in ``pairings``, plus a row with a null pairing for "all"."""
    return wines.withColumn(
        "pairing", explode(array_append("pairings", lit(None).cast("string")))
    )


def expand_facet_cube(df: DataFrame, *facets: str) -> DataFrame:
    """Expand each row to every combination of its own value and null ("all") across ``facets``."""
    for facet in facets:
        df = df.withColumn(facet, explode(array(facet, lit(None))))
    return df


def top_per_setting(dashboard: DashboardWines, count: int) -> DataFrame:
    """Return the top wines per setting. Only the top wines per country and type can rank in a broader setting."""
    candidates = top_k(
        explode_pairing_facet(dashboard.wines), count, FACETS, score_sort_order()
    )
    return top_k(
        expand_facet_cube(candidates, "country", "type"),
        count,
        FACETS,
        score_sort_order(),
    )


def summary_per_setting(dashboard: DashboardWines) -> DataFrame:
    """Compute summary statistics per setting, counting each wine once."""
    expanded = expand_facet_cube(
        explode_pairing_facet(dashboard.wines), "country", "type"
    )
    return expanded.groupBy(*FACETS).agg(
        F.count("*").alias("wine_count"),
        count_distinct("wineryid").alias("winery_count"),
        avg("abv").alias("avg_abv"),
        mean_score("avg_rating").alias("avg_rating"),
        F.max("avg_rating").alias("max_rating"),
    )


def _best_wine_per_setting(dashboard: DashboardWines) -> DashboardWines:
    """Keep the top wine per ``setting``, preserving its original country and type."""
    wines = dashboard.wines.withColumns(
        {"own_country": col("country"), "own_type": col("type")}
    )
    best_wines = top_per_setting(replace(dashboard, wines=wines), 1).withColumns(
        {
            "setting": struct(*FACETS),
            "country": col("own_country"),
            "type": col("own_type"),
            "pairings": when(isnull("pairing"), col("pairings")).otherwise(
                array("pairing")
            ),
        }
    )
    return replace(dashboard, wines=best_wines)


def _join_requests_to_results(requests: DataFrame, results: DataFrame) -> DataFrame:
    keyed_requests = requests.select("requestid", struct(*FACETS).alias("setting"))
    return skew_join(keyed_requests, materialize_if_large(results), "setting").drop(
        "setting"
    )


def best_card_per_request(dashboard: DashboardWines, requests: DataFrame) -> DataFrame:
    """Return the card of each request's top wine. A region with multiple names yields one card per name."""
    cards = _join_requests_to_results(
        requests, _best_wine_per_setting(dashboard).cards("setting")
    )
    return cards.select(
        "requestid", "wineid", *CARD_COLUMNS, col("abv").alias("avg_abv"), "avg_rating"
    )


def best_pairings_per_request(
    dashboard: DashboardWines, requests: DataFrame
) -> DataFrame:
    """Return the pairings of each request's top wine, limited to the requested food if there is one."""
    best_wines = _best_wine_per_setting(dashboard).wines.select(
        "setting", "wineid", "pairings"
    )
    return _join_requests_to_results(requests, dashboard.with_pictures(best_wines))


def best_country_per_request(
    dashboard: DashboardWines, requests: DataFrame
) -> DataFrame:
    """Return the country of each request's top wine."""
    return _join_requests_to_results(
        requests, _best_wine_per_setting(dashboard).wines.select("setting", "country")
    )


def _distinct_facet_combinations(dashboard: DashboardWines) -> DataFrame:
    """Return the distinct combinations of country, type and pairing present in the wines."""
    return dashboard.wines.select(
        "country", "type", explode("pairings").alias("pairing")
    ).distinct()


def find_unmatched_settings(
    dashboard: DashboardWines, requests: DataFrame
) -> DataFrame:
    """Find requested settings that match no wine, with their request count and latest request time."""
    request_stats = requests.groupBy(*FACETS).agg(
        F.count("*").alias("request_count"),
        F.max("requested_at").alias("last_requested_at"),
    )
    return null_safe_join(
        request_stats,
        expand_facet_cube(_distinct_facet_combinations(dashboard), *FACETS).distinct(),
        FACETS,
        "left_anti",
    )


def _other_facets() -> Column:
    other_columns = (
        when(col("facet") != facet, col(facet)).alias(facet) for facet in FACETS
    )
    return struct("facet", *other_columns).alias("others")


def get_available_facet_values(
    dashboard: DashboardWines, requests: DataFrame
) -> DataFrame:
    """Return the available values for each requested setting and ``facet``, given the other two filters."""
    facet_map = create_map(
        *(expr for facet in FACETS for expr in (lit(facet), col(facet)))
    )
    options = expand_facet_cube(
        _distinct_facet_combinations(dashboard).select(
            "*", explode(facet_map).alias("facet", "facet_value")
        ),
        *FACETS,
    )
    options = materialize_if_large(
        options.select(_other_facets(), "facet_value").distinct()
    )
    requested_facets = (
        requests.select(*FACETS)
        .distinct()
        .withColumn("facet", explode(lit(list(FACETS))))
    )
    return skew_join(
        requested_facets.select("*", _other_facets()), options, "others"
    ).drop("others")


def build_main_page(
    dashboard: DashboardWines, requests: DataFrame, count: int = 5
) -> DataFrame:
    """Build the main page, with one row per requested setting, ``sheet`` and ``entry``.

    The sheets are the ``top`` wines, the best wine's ``foods`` and its country on the ``map``, and a menu per filter.
    """
    wines = dashboard.wines.select(
        "wineid", "winename", "avg_rating", "country", "type", "pairings"
    )
    dashboard = replace(
        dashboard,
        wines=materialize_if_large(wines.withColumn("own_country", col("country"))),
    )
    settings = materialize_if_large(requests.select(*FACETS).distinct())
    top_wines = materialize(
        null_safe_join(top_per_setting(dashboard, count), settings, FACETS, "left_semi")
    )
    best_wines = top_wines.filter(col("position") == 1)
    foods = when(isnull("pairing"), col("pairings")).otherwise(array("pairing"))
    sheets = (
        best_wines.select(*FACETS, lit("map"), "own_country"),
        best_wines.select(*FACETS, lit("foods"), explode(foods)),
        get_available_facet_values(dashboard, settings).select(
            *FACETS, concat("facet", lit("_menu")), "facet_value"
        ),
    )
    entries = union_all(df.toDF(*FACETS, "sheet", "entry") for df in sheets)
    position = (
        row_number()
        .over(Window.partitionBy(*FACETS, "sheet").orderBy("entry"))
        .cast("long")
    )
    top_entries = top_wines.withColumns({"sheet": lit("top"), "entry": col("winename")})
    page = union_all([top_entries, entries.withColumn("position", position)])
    return page.select(*FACETS, "sheet", "position", "entry", "wineid", "avg_rating")
