"""Merge the stored catalogue and a downloaded one into a single mart, deduplicating wines listed in both."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, min_by, struct, when

from cellarmart.jobs.clean import clean_extracts, parse_valid_extracts
from cellarmart.jobs.publish import publish_mart
from cellarmart.models.matching import match_catalogues
from cellarmart.operators.constraints import filter_not_null
from cellarmart.operators.joins import skew_join
from cellarmart.operators.ranking import with_global_row_number
from cellarmart.operators.reshape import union_with_source, union_all
from cellarmart.plans.star import build_extracts
from cellarmart.sources.database import Database
from cellarmart.sources.store import Store
from cellarmart.sources.tables import TableSource
from cellarmart.workspace import run_concurrently, materialize

MERGED_WINES = "merged_wines"

Extracts = Mapping[str, DataFrame]


def publish_merged_catalogues(
    source: TableSource, pages_df: DataFrame, store: Store, mart: Database
) -> DataFrame:
    """Rebuild ``mart`` from both catalogues and return the ``MERGED_WINES`` table.

    The table has one row per wine from each ``origin``, with the wine's id, name and rating in the mart.
    Among duplicates, the stored wine takes precedence, then the lowest id. Id assignment is deterministic.
    """
    stored = build_extracts(source)
    incoming = parse_valid_extracts(pages_df, store)
    matches_df = match_catalogues(
        incoming["wine"], incoming["wineries"], stored["wine"], stored["wineries"]
    )
    matched_ids_df = materialize(
        matches_df.select("offered_wineid", "wineid").toDF("wineid", "merged_wineid")
    )
    unmatched_df = incoming["wine"].join(matched_ids_df, "wineid", "left_anti")
    wine_ids_df, winery_ids_df = run_concurrently(
        lambda: _assign_new_ids("wineid", [unmatched_df], [stored["wine"]]),
        lambda: _assign_new_ids(
            "wineryid",
            *(
                [extracts["wine"], extracts["wineries"]]
                for extracts in (incoming, stored)
            ),
        ),
    )
    merged_table = store.table(MERGED_WINES)
    merged_table.replace(
        _build_merged_wines(stored, incoming, matched_ids_df.union(wine_ids_df))
    )

    new_records = {
        "wine": _remap_ids(_remap_ids(unmatched_df, wine_ids_df), winery_ids_df),
        "wineries": _remap_ids(incoming["wineries"], winery_ids_df),
        "harmonizer": incoming["harmonizer"].join(
            stored["harmonizer"], "snacks", "left_anti"
        ),
    }
    ratings_df = (
        filter_not_null(merged_table.read(), "merged_rating")
        .select("merged_rating", "merged_wineid")
        .distinct()
    )
    merged_extracts = {
        endpoint: stored[endpoint].unionByName(df)
        for endpoint, df in new_records.items()
    }
    clean_extracts(
        {**merged_extracts, "ratings": ratings_df.toDF("avg_rating", "wineid")},
        store.cleaned,
        store,
    )
    publish_mart(store.cleaned, store, mart)
    return merged_table.read()


def _assign_new_ids(
    key: str, incoming_dfs: list[DataFrame], stored_dfs: list[DataFrame]
) -> DataFrame:
    """Map the distinct incoming ``key`` values, in sorted order, to sequential ids after the maximum stored id."""
    incoming_ids_df, stored_ids_df = (
        union_all(filter_not_null(df, key).select(key) for df in dfs)
        for dfs in (incoming_dfs, stored_dfs)
    )
    (max_id,) = stored_ids_df.agg(F.max(key)).first()
    return with_global_row_number(
        incoming_ids_df.distinct(), [key], f"merged_{key}", (max_id or 0) + 1
    )


def _remap_ids(df: DataFrame, id_mapping_df: DataFrame) -> DataFrame:
    old_key, new_key = id_mapping_df.columns
    return (
        skew_join(df, id_mapping_df, old_key, "left")
        .drop(old_key)
        .withColumnRenamed(new_key, old_key)
    )


def _build_merged_wines(
    stored: Extracts, incoming: Extracts, id_mapping_df: DataFrame
) -> DataFrame:
    def join_ratings(wines_df: DataFrame, ratings_df: DataFrame) -> DataFrame:
        joined_df = wines_df.join(ratings_df, "wineid", "left").select(
            "wineid", "winename", "avg_rating", "merged_wineid"
        )
        return joined_df.withColumnsRenamed(
            {"wineid": "source_wineid", "avg_rating": "own_rating"}
        )

    wines_by_origin = {
        "stored": join_ratings(
            stored["wine"].withColumn("merged_wineid", col("wineid")), stored["ratings"]
        ),
        "offered": join_ratings(
            incoming["wine"].join(id_mapping_df, "wineid"), incoming["ratings"]
        ),
    }
    wines_df = materialize(union_with_source(wines_by_origin, "origin"))
    precedence = struct(col("origin") != "stored", "source_wineid")
    merged_df = wines_df.groupBy("merged_wineid").agg(
        min_by("winename", precedence).alias("merged_name"),
        min_by("own_rating", when(isnotnull("own_rating"), precedence)).alias(
            "merged_rating"
        ),
    )
    return skew_join(wines_df, merged_df, "merged_wineid").select(
        *wines_df.columns, "merged_name", "merged_rating"
    )
