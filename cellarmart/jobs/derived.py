"""Tables derived from the catalogue, updated incrementally from batches of changes.

Each job initializes its table from ``wines`` on the first run. Batches must be applied in arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from cellarmart.operators.constraints import filter_not_null
from cellarmart.operators.dimensions import (
    assign_surrogate_keys,
    find_first_occurrences,
    explode_list,
)
from cellarmart.operators.joins import skew_join
from cellarmart.operators.reshape import union_with_source
from cellarmart.operators.versions import (
    extend_history,
    initialize_history,
    get_latest_versions,
)
from cellarmart.plans import star
from cellarmart.plans.pairings import explode_pairings
from cellarmart.schemas import FIRST_SURROGATE_KEY, WINES
from cellarmart.sources.store import Store, StoredTable

PAIRING_KEYS = "pairing_keys"


def rebuild_grapes(store: Store, wines: DataFrame) -> DataFrame:
    """Rebuild the grape dimension and the wine-to-grape bridge, and return the bridge with grape names."""
    grapes = store.table("grapes")
    bridge = store.table("wine_grapes")
    grapes.replace(star.build_grape_dimension(wines))
    bridge.replace(star.build_grape_bridge(wines, grapes.read()))
    bridge_with_names = skew_join(bridge.read(), grapes.read(), "grapeid")
    return bridge_with_names.select(
        "wineid", "grapeid", "grape", "position", "grape_count"
    )


def stored_pairing_keys(store: Store, wines: DataFrame) -> StoredTable:
    """Get or create the table that maps each food pairing to its surrogate key."""
    return store.table(PAIRING_KEYS).create(
        lambda: star.pairing_keys(wines).toDF("harmonizeid", "pairing")
    )


def add_pairing_keys(
    key_table: StoredTable, wines: DataFrame, order_by: str, batch: str
) -> None:
    """Assign the next surrogate keys to new food pairings in ``wines``, by first occurrence in ``order_by`` order."""
    if not key_table.has(batch):
        existing = key_table.read()
        items = filter_not_null(
            explode_list(wines.select(order_by, "harmonize"), "harmonize", "pairing"),
            "pairing",
        )
        new_pairings = find_first_occurrences(
            items, "pairing", [order_by, "position"]
        ).join(existing, "pairing", "left_anti")
        max_key = existing.agg(F.max("harmonizeid")).first()[0]
        next_key = FIRST_SURROGATE_KEY if max_key is None else max_key + 1
        key_table.append(
            assign_surrogate_keys(new_pairings, "harmonizeid", next_key).select(
                *existing.columns
            ),
            batch,
        )


def extend_pairing_keys(
    store: Store, wines: DataFrame, changes: DataFrame, batch: str
) -> DataFrame:
    """Assign surrogate keys to new food pairings in ``changes`` and return all keys with an ``is_new`` flag."""
    table = stored_pairing_keys(store, wines)
    add_pairing_keys(table, changes, "arrivalid", batch)
    existing_keys = table.read(before=batch)
    new_keys = table.read_batch(batch)
    return existing_keys.withColumn("is_new", lit(False)).unionByName(
        new_keys.withColumn("is_new", lit(True))
    )


def refresh_bridge(
    store: Store, wines: DataFrame, changes: DataFrame, pictures: DataFrame, batch: str
) -> DataFrame:
    """Replace the bridge rows of changed wines and return each wine-to-pairing link whose row count changed."""

    def build_bridge_rows(versions: DataFrame) -> DataFrame:
        valid_wines = filter_not_null(versions, "regionid", "wineryid")
        return explode_pairings(
            valid_wines.select("wineid", "regionid", "wineryid", "harmonize"), pictures
        )

    table = store.table("wine_links").create(lambda: build_bridge_rows(wines))
    changed_ids = filter_not_null(changes, "wineid").select("wineid").distinct()
    table.merge(
        build_bridge_rows(get_latest_versions(changes, "wineid")),
        ["wineid"],
        batch,
        clear=changed_ids,
    )
    snapshots = {
        "before": table.read(before=batch).join(changed_ids, "wineid", "left_semi"),
        "after": table.read_batch(batch),
    }
    counts = (
        union_with_source(snapshots, "side")
        .groupBy("wineid", "regionid", "wineryid", "pairing")
        .agg(
            *(count_if(col("side") == side).alias(f"rows_{side}") for side in snapshots)
        )
    )
    return counts.filter(col("rows_before") != col("rows_after"))


def record_history(
    store: Store, wines: DataFrame, changes: DataFrame, batch: str
) -> DataFrame:
    """Add a version for each actual change, close the previous version (SCD Type 2) and return the full history."""
    table = store.table("wine_history").create(lambda: initialize_history(wines))
    if not table.has(batch):
        table.merge(
            extend_history(table.read(), changes, WINES), ["wineid", "version"], batch
        )
    return table.read()
