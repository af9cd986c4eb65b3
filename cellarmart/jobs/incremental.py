"""Incremental updates to the published mart from pending submissions.

The store holds the source tables, rating totals, food pairing keys and the five mart tables before validation. A batch
recomputes only the rows of the affected wines, wineries and regions. Each step is idempotent per batch, so an
interrupted job is safe to rerun.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit

from cellarmart.jobs import derived, upsert
from cellarmart.jobs.publish import publish_tables
from cellarmart.jobs.snapshot import seed_store
from cellarmart.operators.joins import skew_join
from cellarmart.operators.reshape import union_all
from cellarmart.operators.versions import deduplicate_submissions, get_latest_versions
from cellarmart.plans import star
from cellarmart.plans.dashboard import DashboardWines
from cellarmart.schemas import (
    MART,
    PICTURES,
    PUBLISHED,
    SUBMITTED_TABLES,
    WINERIES,
    WINES,
    TableSpec,
)
from cellarmart.sources.database import Database
from cellarmart.sources.store import Store
from cellarmart.sources.tables import TableSource
from cellarmart.workspace import run_concurrently, materialize


def initialize_mart(source: TableSource, store: Store, mart: Database) -> None:
    """Seed a new ``store`` from ``source`` and publish its tables, unless they all already exist in ``mart``."""
    seed_store(store, source)
    wines = store.read(WINES)
    means, _ = run_concurrently(
        partial(upsert.stored_means, store),
        partial(derived.stored_pairing_keys, store, wines),
    )
    foods = store.table(MART["harmonize"].name).create(partial(_read_foods, store))
    tables = star.build_star_tables(
        wines, store.read(WINERIES), means.read(), foods.read()
    )
    run_concurrently(
        *(
            partial(store.table(MART[name].name).create, partial(tables.get, name))
            for name in tables
        )
    )
    if not all(map(mart.has, PUBLISHED.values())):
        _publish_from_store(store, mart)


def update_mart(
    store: Store, pending: Mapping[str, DataFrame], mart: Database, batch: str
) -> DataFrame:
    """Upsert each source table's ``pending`` submissions into an initialized mart, keeping the latest per key.

    Returns the ``wineid`` and ``avg_rating`` of the wines visible in the mart before this batch.
    """
    pre_batch_snapshot = store.table("shown_wines")
    pre_batch_snapshot.replace(
        DashboardWines.from_mart(mart).wines.select("wineid", "avg_rating"), batch
    )

    def merge_source(spec: TableSpec) -> None:
        submissions = pending[spec.name]
        store.quarantine(f"{spec.name}/{batch}").replace(
            deduplicate_submissions(submissions.filter(isnull(spec.key))), batch
        )
        store.table(spec.name).merge(
            get_latest_versions(submissions, spec.key).select(*spec.columns),
            [spec.key],
            batch,
        )

    run_concurrently(*(partial(merge_source, spec) for spec in SUBMITTED_TABLES))
    steps = _merge_wines, _merge_wineries, _merge_regions, _merge_foods
    run_concurrently(*(partial(step, store, batch) for step in steps))
    _publish_from_store(store, mart)
    return pre_batch_snapshot.read_batch(batch)


def _publish_from_store(store: Store, mart: Database) -> None:
    publish_tables({name: store.read(spec) for name, spec in MART.items()}, store, mart)


def _read_foods(store: Store) -> DataFrame:
    keys = store.table(derived.PAIRING_KEYS).read().toDF("HarmonizeID", "Harmonize")
    return star.join_pictures(keys, store.read(PICTURES))


def _merge_wines(store: Store, batch: str) -> None:
    """Upsert the wines affected by the batch.

    No deletes are needed: a wine that loses its last rating gets a null score, which the publish step rejects.
    """
    means = upsert.update_means(store, batch)
    affected_ids = union_all(
        table.read_batch(batch).select("wineid")
        for table in (means, store.table(WINES.name))
    )
    updates = star.select_rated_wines(
        store.read(WINES).join(affected_ids, "wineid", "left_semi"), means.read()
    )
    store.table(MART["wines"].name).merge(updates, ["WineID"], batch)


def _merge_wineries(store: Store, batch: str) -> None:
    updates = star.build_winery_dimension(store.table(WINERIES.name).read_batch(batch))
    store.table(MART["wineries"].name).merge(updates, ["WineryID"], batch)


def _merge_regions(store: Store, batch: str) -> None:
    """Recompute the current and previous regions of changed wines.

    Previous regions are included because a region can lose one of its names when a wine is reassigned.
    """
    wines = store.table(WINES.name)
    changed = wines.read_batch(batch)
    previous = wines.read(before=batch).join(
        changed.select("wineid", lit(True).alias("goes")), "wineid", "left"
    )
    versions = union_all([previous, changed.withColumn("comes", lit(True))]).fillna(
        False
    )
    region_names = materialize(
        versions.select("regionid", "regionname", "goes", "comes").distinct()
    )
    affected_ids = (
        region_names.filter(col("goes") | col("comes")).select("regionid").distinct()
    )
    current = region_names.filter(~col("goes"))
    updates = star.build_region_dimension(
        skew_join(current, affected_ids, "regionid", "left_semi", null_safe=True)
    )
    store.table(MART["regions"].name).merge(
        updates, ["RegionID"], batch, clear=affected_ids.toDF("RegionID")
    )


def _merge_foods(store: Store, batch: str) -> None:
    changed = store.table(WINES.name).read_batch(batch)
    derived.add_pairing_keys(
        store.table(derived.PAIRING_KEYS), changed, "wineid", batch
    )
    foods = store.table(MART["harmonize"].name)
    foods.replace(_read_foods(store), batch)
    bridge_rows = star.build_bridge(changed, foods.read())
    store.table(MART["joined"].name).merge(
        bridge_rows, ["WineID"], batch, clear=changed.select("wineid").toDF("WineID")
    )
