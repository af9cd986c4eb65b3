"""End-to-end refresh from the source tables to the published mart, in three resumable stages."""

from __future__ import annotations

import logging

from cellarmart.jobs.clean import clean_extracts
from cellarmart.jobs.export import export_extracts, read_extracts
from cellarmart.jobs.publish import publish_mart
from cellarmart.schemas import PUBLISHED
from cellarmart.sources.database import Database
from cellarmart.sources.files import Markers
from cellarmart.sources.store import Store
from cellarmart.sources.tables import TableSource

log = logging.getLogger(__name__)


def refresh_mart(
    source: TableSource, run_store: Store, mart: Database, strict: bool = False
) -> list[str]:
    """Run the export, clean and publish stages, and return the names of those that were executed.

    ``run_store`` holds the state of a single refresh. Reusing it skips the stages marked as completed
    and reruns the interrupted one. A new store starts a full refresh from the source.
    """
    publish_stage = f"publish_{mart.name}"
    stages = {
        "export": lambda: export_extracts(source, run_store.extracts),
        "clean": lambda: clean_extracts(
            read_extracts(run_store.spark, run_store.extracts),
            run_store.cleaned,
            run_store,
            strict,
        ),
        publish_stage: lambda: publish_mart(run_store.cleaned, run_store, mart, strict),
    }
    markers = Markers(run_store.spark, f"{run_store.folder}/finished")
    completed_stages = markers.names()
    # An in-memory catalog loses the mart's tables when the Spark application exits.
    has_missing_tables = not all(map(mart.has, PUBLISHED.values()))
    pending_stages = [
        name
        for name in stages
        if name not in completed_stages
        or (name == publish_stage and has_missing_tables)
    ]
    for name in pending_stages:
        log.info("running stage %s in %s", name, run_store.folder)
        stages[name]()
        if name not in completed_stages:
            markers.write(name)
    return pending_stages
