"""Build the star schema from four extracts: wine, winery, region and food dimensions, plus a bridge table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count

from cellarmart.functions.lists import strip_brackets
from cellarmart.functions.measures import round_measure
from cellarmart.functions.names import with_mart_names
from cellarmart.operators.constraints import conform_to_schema, filter_not_null
from cellarmart.operators.dimensions import (
    assign_surrogate_keys,
    find_first_occurrences,
    explode_list,
    explode_list_distinct,
)
from cellarmart.operators.joins import skew_join
from cellarmart.operators.ranking import with_global_row_number
from cellarmart.plans.scores import compute_mean_ratings
from cellarmart.schemas import (
    CLUSTERED_WINES,
    FIRST_SURROGATE_KEY,
    MART,
    PICTURES,
    RATINGS,
    WINERIES,
    WINES,
)
from cellarmart.sources.tables import TableSource
from cellarmart.workspace import fits_broadcast_threshold, materialize_if_large

# The bridge table's foreign key column for each dimension.
BRIDGE_KEYS = {
    "wines": "WineID",
    "wineries": "WineryID",
    "regions": "RegionID",
    "harmonize": "HarmonizeID",
}


def build_extracts(source: TableSource) -> dict[str, DataFrame]:
    """Return the four extracts keyed by endpoint. Ratings are extracted only as per-wine means."""
    return {
        "wine": source.read(WINES),
        "wineries": source.read(WINERIES),
        "ratings": compute_mean_ratings(source.read(RATINGS)),
        "harmonizer": source.read(PICTURES),
    }


def explode_food_items(wines: DataFrame) -> DataFrame:
    """Explode each wine's food list into ``Harmonize`` rows, keeping the ids needed by the bridge table."""
    food_lists = with_mart_names(wines, "wine").select(
        "WineID", "RegionID", "WineryID", "Harmonize"
    )
    return explode_list(food_lists, "Harmonize", "Harmonize")


def extract_food_labels(wines: DataFrame) -> DataFrame:
    """Return each distinct food label with the wine id and list position of its first occurrence."""
    return find_first_occurrences(
        explode_food_items(wines), "Harmonize", ["WineID", "position"]
    )


def pairing_keys(wines: DataFrame) -> DataFrame:
    """Assign a ``HarmonizeID`` to every food label, with or without a picture. Empty lists share a null label."""
    return assign_surrogate_keys(
        extract_food_labels(wines), "HarmonizeID", FIRST_SURROGATE_KEY
    ).select("HarmonizeID", "Harmonize")


def build_pairing_dimension(wines: DataFrame, pictures: DataFrame) -> DataFrame:
    """Build the dimension of foods that have a picture. Other foods still get keys, leaving gaps in the sequence."""
    return join_pictures(pairing_keys(wines), pictures)


def join_pictures(pairing_keys: DataFrame, pictures: DataFrame) -> DataFrame:
    """Join pictures to the output of ``pairing_keys`` to produce the pairing dimension."""
    return conform_to_schema(
        pairing_keys.join(with_mart_names(pictures, "harmonizer"), "Harmonize"),
        MART["harmonize"],
    )


def build_bridge(wines: DataFrame, pairing_dim: DataFrame) -> DataFrame:
    """Build the bridge table with one row per wine and food item in ``pairing_dim``, including unrated wines."""
    pairing_keys = pairing_dim.select("Harmonize", "HarmonizeID")
    # Spark underestimates the size of exploded lists and overestimates join output, so without a hint
    # it would broadcast the exploded items.
    pairing_keys = (
        broadcast(pairing_keys)
        if fits_broadcast_threshold(pairing_keys)
        else pairing_keys
    )
    return conform_to_schema(
        skew_join(explode_food_items(wines), pairing_keys, "Harmonize"), MART["joined"]
    )


def build_region_dimension(wines: DataFrame) -> DataFrame:
    """Return distinct region id and name pairs. An id with multiple name spellings gets one row for each."""
    return conform_to_schema(wines, MART["regions"]).distinct()


def build_winery_dimension(wineries: DataFrame) -> DataFrame:
    """Return distinct winery id and name pairs."""
    return conform_to_schema(wineries, MART["wineries"]).distinct()


def select_rated_wines(wines: DataFrame, mean_ratings: DataFrame) -> DataFrame:
    """Select the wines present in the ratings extract, dropping columns that belong to other tables."""
    rated_wines = with_mart_names(wines, "wine").join(
        with_mart_names(mean_ratings, "ratings"), "WineID"
    )
    return conform_to_schema(rated_wines, MART["wines"])


def clean_wines(staged_wines: DataFrame) -> DataFrame:
    """Prepare the wine table for publishing: strip brackets from vintages and round scores to two decimals."""
    cleaned_cols = {
        "Vintages": strip_brackets("Vintages"),
        "Avg_Rating": round_measure("Avg_Rating"),
    }
    return conform_to_schema(staged_wines.withColumns(cleaned_cols), CLUSTERED_WINES)


def build_star(extracts: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Build the five unvalidated star schema tables, keyed as in ``MART``."""
    pairing_dim = build_pairing_dimension(extracts["wine"], extracts["harmonizer"])
    return build_star_tables(
        extracts["wine"], extracts["wineries"], extracts["ratings"], pairing_dim
    )


def build_star_tables(
    wines: DataFrame,
    wineries: DataFrame,
    mean_ratings: DataFrame,
    pairing_dim: DataFrame,
) -> dict[str, DataFrame]:
    """Build the same tables as ``build_star`` using an existing pairing dimension."""
    return {
        "wines": select_rated_wines(wines, mean_ratings),
        "wineries": build_winery_dimension(wineries),
        "regions": build_region_dimension(wines),
        "harmonize": pairing_dim,
        "joined": build_bridge(wines, pairing_dim),
    }


def drop_incomplete_rows(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Drop rows with a null in any required column from each star schema table."""
    required_cols = {
        name: [field.name for field in spec.fields if field.required]
        for name, spec in MART.items()
    }
    return {
        name: filter_not_null(df, *required_cols[name]) for name, df in tables.items()
    }


def flatten(
    tables: Mapping[str, DataFrame], dimensions: Sequence[str] = tuple(BRIDGE_KEYS)
) -> DataFrame:
    """Denormalize the bridge table by joining the requested dimensions.

    Left joins are needed because the bridge also references unrated wines, which are not in the wine table.
    The result has one row per wine and food, so compute averages over wines from ``DashboardWines`` instead.
    """
    denormalized = bridge = materialize_if_large(tables["joined"])
    for name in dimensions:
        denormalized = skew_join(
            denormalized, tables[name], BRIDGE_KEYS[name], "left", keys_from=bridge
        )
    return denormalized


def build_grape_dimension(wines: DataFrame) -> DataFrame:
    """Assign a consecutive ``grapeid`` to each grape in order of first occurrence."""
    items = filter_not_null(
        explode_list(wines.select("wineid", "grapes"), "grapes", "grape"), "grape"
    )
    grapes = find_first_occurrences(items, "grape", ["wineid", "position"])
    return assign_surrogate_keys(grapes, "grapeid", FIRST_SURROGATE_KEY).select(
        "grapeid", "grape"
    )


def build_grape_bridge(wines: DataFrame, grape_dim: DataFrame) -> DataFrame:
    """Build one row per wine and distinct grape, with the grape's first ``position`` and the wine's ``grape_count``."""
    items = explode_list_distinct(
        wines.select("wineid", "grapes"), "grapes", "grape", "grape_count"
    )
    return skew_join(items, grape_dim, "grape").select(
        "wineid", "grapeid", "position", "grape_count"
    )


def build_name_dimension(wines: DataFrame, scores: DataFrame) -> DataFrame:
    """Build one row per wine name with its maximum score and a ``nameid`` assigned in order of lowest wine id."""
    name_stats = (
        filter_not_null(wines, "winename")
        .join(scores, "wineid", "left")
        .groupBy("winename")
        .agg(
            F.min("wineid").alias("first_wineid"),
            count("*").alias("wine_count"),
            F.max("avg_rating").alias("max_rating"),
        )
    )
    return with_global_row_number(
        name_stats, ["first_wineid"], "nameid", FIRST_SURROGATE_KEY
    ).select("nameid", *name_stats.columns)
