"""Cleaning job that transforms the four extracts into five CSV tables and quarantines invalid data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame

from cellarmart.operators.constraints import filter_not_null, raise_if_rejected
from cellarmart.operators.dimensions import explode_list
from cellarmart.plans.audits import find_invalid_lists
from cellarmart.plans.pages import find_keyless_records, latest_extracts, parse_pages
from cellarmart.plans.star import build_star
from cellarmart.schemas import LIST_COLUMNS
from cellarmart.sources.store import Store
from cellarmart.sources.text_files import write_csv
from cellarmart.workspace import run_concurrently, materialize


def quarantine_lists(
    wines: DataFrame, store: Store, columns: Sequence[str], strict: bool
) -> None:
    """Quarantine null or malformed lists. If ``strict`` is set, fail the job when any are found."""
    quarantine = store.quarantine("lists")
    quarantine.replace(find_invalid_lists(wines, "wineid", columns))
    if strict:
        raise_if_rejected(quarantine.read(), "some lists cannot be read")


def unnest_lists(wines: DataFrame, store: Store, strict: bool = False) -> DataFrame:
    """Explode the lists that pass ``quarantine_lists`` into one row per wine, list and item."""
    quarantine_lists(wines, store, LIST_COLUMNS, strict)
    return explode_list(
        wines.unpivot("wineid", list(LIST_COLUMNS), "list_name", "text"), "text", "item"
    )


def clean_extracts(
    extracts: Mapping[str, DataFrame],
    output_dir: str,
    store: Store,
    strict: bool = False,
) -> dict[str, DataFrame]:
    """Build the star schema, overwrite its five CSV directories under ``output_dir`` and return the built tables."""
    tables, _ = run_concurrently(
        partial(build_star, extracts),
        partial(quarantine_lists, extracts["wine"], store, ["harmonize"], strict),
    )
    run_concurrently(
        *(partial(write_csv, df, output_dir, name) for name, df in tables.items())
    )
    return tables


def clean_pages(
    pages: DataFrame, output_dir: str, store: Store, strict: bool = False
) -> dict[str, DataFrame]:
    """Parse downloaded pages and run ``clean_extracts`` on the result."""
    return clean_extracts(
        parse_valid_extracts(pages, store, strict), output_dir, store, strict
    )


def parse_valid_extracts(
    pages: DataFrame, store: Store, strict: bool = False
) -> dict[str, DataFrame]:
    """Parse downloaded pages once into the four extracts, quarantining invalid pages and records without a key."""
    parsed = materialize(parse_pages(pages))
    invalid_pages = pages.join(
        filter_not_null(parsed, "fault").select("pageid", "fault"), "pageid"
    )
    extracts, *_ = run_concurrently(
        partial(latest_extracts, parsed),
        partial(store.quarantine("pages").replace, invalid_pages),
        partial(store.quarantine("records").replace, find_keyless_records(parsed)),
    )
    if strict:
        raise_if_rejected(
            store.quarantine("pages").read().drop("payload"),
            "some pages cannot be read",
        )
        raise_if_rejected(
            store.quarantine("records").read(), "some records have no key"
        )
    return extracts
