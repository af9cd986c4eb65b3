"""Validated inserts into the stored source tables.

Validation results are persisted first, then applied to the table and its quarantine. If a job stops in between, the
next run completes it. Input that already has a final result is not revalidated, so resubmitting it is idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cellarmart.operators.joins import skew_join
from cellarmart.operators.versions import deduplicate_submissions
from cellarmart.plans.loads import (
    extract_data_lines,
    resolve_insert_outcomes,
    validate_lines,
    compute_file_digests,
)
from cellarmart.schemas import TableSpec
from cellarmart.sources.store import Store
from cellarmart.workspace import materialize, unique_name

_FILE_KEY_COLUMNS = ["file_name", "contents"]


def append_submissions(
    store: Store, spec: TableSpec, submissions: DataFrame
) -> DataFrame:
    """Insert the submissions that satisfy the table's constraints and return every submission with its ``outcome``.

    Each ``arrivalid`` is validated only once. Rejected submissions go to the ``<table>_submissions`` quarantine.
    """
    _apply_validation_results(store, spec)
    results_table = store.table(f"{spec.name}_submissions")
    pending = submissions
    if results_table.exists():
        pending = skew_join(
            submissions,
            results_table.read().select("arrivalid"),
            "arrivalid",
            "left_anti",
        )
    results_table.append(
        resolve_insert_outcomes(pending, spec, store), unique_name("append")
    )
    _apply_validation_results(store, spec)
    return results_table.read().join(
        deduplicate_submissions(submissions.select("arrivalid")),
        "arrivalid",
        "left_semi",
    )


def bulk_load(
    store: Store, spec: TableSpec, lines: DataFrame, quoted: bool = False
) -> DataFrame:
    """Load the CSV files in ``lines`` that have no invalid lines and return every line with its validation result.

    A file already loaded with the same name and contents keeps its results. All others are validated on each run, so
    a rejected file loads once its errors or missing parent rows are fixed. Until then it stays in the
    ``<table>_lines`` quarantine.
    """
    _apply_validation_results(store, spec)
    results_table = store.table(f"{spec.name}_lines")
    lines = extract_data_lines(lines, spec)
    pending_files = compute_file_digests(lines)
    if results_table.exists():
        pending_files = pending_files.join(
            results_table.read().filter("loaded").select(_FILE_KEY_COLUMNS).distinct(),
            _FILE_KEY_COLUMNS,
            "left_anti",
        )
    results = validate_lines(
        skew_join(lines, materialize(pending_files), "file_name"), spec, store, quoted
    )
    results_table.merge(results.drop("lineid"), ["file_name"], unique_name("load"))
    _apply_validation_results(store, spec)
    lines_with_results = lines.join(results_table.read(), ["file_name", "place"])
    return lines_with_results.select(
        "lineid", "file_name", *spec.columns, "problem", "loaded"
    )


def _apply_validation_results(store: Store, spec: TableSpec) -> None:
    """Apply the latest validation results to the table and its quarantines, unless already applied."""
    table = store.table(spec.name)
    for suffix, is_accepted in ("submissions", col("outcome") == "appended"), (
        "lines",
        col("loaded"),
    ):
        results_table = store.table(f"{spec.name}_{suffix}")
        quarantine = store.quarantine(f"{spec.name}_{suffix}")
        if results_table.exists() and not table.has(
            batch := results_table.last_batch()
        ):
            results = results_table.read_batch(batch)
            if suffix == "lines":
                files = results.select("file_name").distinct()
                quarantine.merge(
                    results.filter(~is_accepted), ["file_name"], batch, clear=files
                )
            else:
                quarantine.append(results.filter(~is_accepted), batch)
            table.append(results.filter(is_accepted).select(*spec.columns), batch)
