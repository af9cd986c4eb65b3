"""Command-line interface to refresh the mart, bulk-load files, fetch a dashboard page, or run a query."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from cellarmart.jobs.append import bulk_load
from cellarmart.jobs.clean import clean_extracts
from cellarmart.jobs.export import read_downloads
from cellarmart.jobs.publish import load_report, publish_mart
from cellarmart.jobs.refresh import refresh_mart
from cellarmart.jobs.snapshot import seed_store
from cellarmart.plans.dashboard import (
    DashboardWines,
    drill_through,
    only_card,
    top_cards,
)
from cellarmart.plans.facets import build_main_page, create_single_request
from cellarmart.plans.loads import summarize_file_loads
from cellarmart.queries.registry import QUERIES
from cellarmart.schemas import CARD_COLUMNS, EXTRACTS, FACETS, SOURCE_TABLES
from cellarmart.session import build_session
from cellarmart.sources.database import Database
from cellarmart.sources.jdbc import JdbcTables
from cellarmart.sources.store import Store
from cellarmart.sources.tables import ParquetTables, TableSource
from cellarmart.sources.text_files import read_lines

_TABLES = {spec.name: spec for spec in SOURCE_TABLES}


def _get_source(spark: SparkSession, args: argparse.Namespace) -> TableSource:
    if args.jdbc:
        properties = (
            json.loads(Path(args.jdbc_properties).read_text("utf-8"))
            if args.jdbc_properties
            else {}
        )
        return JdbcTables(spark, args.jdbc, properties, args.connections)
    return Store(spark, args.store) if args.store else ParquetTables(spark, args.data)


def _run_refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    store = Store(spark, args.work)
    mart = Database(spark, args.mart)
    refresh_mart(_get_source(spark, args), store, mart, args.strict)
    return load_report(store, mart)


def _run_publish(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    store = Store(spark, args.work)
    mart = Database(spark, args.mart)
    paths = {
        endpoint: getattr(args, endpoint) or f"{args.downloads}/{endpoint}.json"
        for endpoint in EXTRACTS
    }
    clean_extracts(read_downloads(spark, paths), store.cleaned, store, args.strict)
    publish_mart(store.cleaned, store, mart, args.strict)
    return load_report(store, mart)


def _run_load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    store = seed_store(Store(spark, args.work), _get_source(spark, args))
    return summarize_file_loads(
        bulk_load(
            store,
            _TABLES[args.table],
            read_lines(spark, args.files, args.table),
            args.quoted,
        )
    )


def _load_catalog(spark: SparkSession, args: argparse.Namespace) -> DashboardWines:
    return (
        DashboardWines.from_mart(Database(spark, args.mart))
        if args.mart
        else DashboardWines.from_source(_get_source(spark, args))
    )


def _run_page(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    request = create_single_request(
        spark, {facet: getattr(args, facet) for facet in FACETS}
    )
    return (
        build_main_page(_load_catalog(spark, args), request, args.count)
        .drop(*FACETS)
        .orderBy("sheet", "position")
    )


def _run_card(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return drill_through(
        _load_catalog(spark, args),
        partial(
            only_card, card={field: getattr(args, field) for field in CARD_COLUMNS}
        ),
    )


def _run_top(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    catalog = _load_catalog(spark, args).filtered(args.country, args.type, args.pairing)
    if args.sheet == "cards":
        return top_cards(catalog, args.count)
    return (
        catalog.best(args.count).foods()
        if args.sheet == "foods"
        else catalog.best(args.count).countries()
    )


def _run_query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return QUERIES[args.name](spark, args.data, **args.options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cellarmart", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name and describe all queries")

    def add_command(
        name: str, handler: Callable[..., DataFrame], summary: str
    ) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(name, help=summary, description=summary)
        command_parser.add_argument(
            "--output",
            metavar="DIR",
            help="write the result to this new Parquet folder",
        )
        command_parser.set_defaults(run=handler)
        return command_parser

    refresh = add_command("refresh", _run_refresh, "export, clean and publish the mart")
    publish = add_command(
        "publish", _run_publish, "clean downloaded JSON extracts and publish the mart"
    )
    publish.add_argument(
        "downloads",
        nargs="?",
        default=".",
        help="the folder of those that are given no path",
    )
    for endpoint in EXTRACTS:
        publish.add_argument(
            f"--{endpoint}",
            metavar="PATH",
            help=f"a file or folder; default: {endpoint}.json",
        )
    for subparser in (refresh, publish):
        subparser.add_argument(
            "--work",
            metavar="DIR",
            required=True,
            help="this run's folder; reuse it after a stop",
        )
        subparser.add_argument(
            "--mart", metavar="NAME", required=True, help="the database to replace"
        )
        subparser.add_argument(
            "--strict",
            action="store_true",
            help="stop at rows that would be quarantined",
        )

    load = add_command(
        "load", _run_load, "bulk-load CSV files into a stored copy of the source tables"
    )
    load.add_argument("table", choices=_TABLES)
    load.add_argument("files", help="a CSV file with a header, or a folder of them")
    load.add_argument(
        "--work",
        metavar="DIR",
        required=True,
        help="the store, filled from the source if it is new",
    )
    load.add_argument(
        "--quoted", action="store_true", help="fields may stand in double quotes"
    )

    top = add_command("top", _run_top, "the best wines under the dashboard's filters")
    top.add_argument(
        "--sheet", choices=("cards", "foods", "countries"), default="cards"
    )
    page = add_command(
        "page",
        _run_page,
        "the dashboard's whole main page, menus included, under its filters",
    )
    for subparser in (top, page):
        subparser.add_argument("--count", type=int, default=5)
        for facet in FACETS:
            subparser.add_argument(f"--{facet}", help="default: all")
    card = add_command("card", _run_card, "the means and foods of one wine card")
    for field in CARD_COLUMNS:
        card.add_argument(
            f"--{field.replace('_', '-')}", help="default: the card has none"
        )

    for subparser in (refresh, load, top, page, card):
        source_group = subparser.add_mutually_exclusive_group(required=True)
        source_group.add_argument(
            "--data", metavar="DIR", help="read a folder of Parquet tables"
        )
        source_group.add_argument(
            "--store", metavar="DIR", help="read a store that loads have kept current"
        )
        source_group.add_argument(
            "--jdbc", metavar="URL", help="read a relational database"
        )
        if subparser in (top, page, card):
            source_group.add_argument(
                "--mart", metavar="NAME", help="read a published mart"
            )
        subparser.add_argument(
            "--jdbc-properties",
            metavar="FILE",
            help="a JSON object of texts: user, password and more",
        )
        subparser.add_argument(
            "--connections",
            type=int,
            default=16,
            help="how many read a database table at once",
        )

    query = add_command("query", _run_query, "run a query by name")
    query.add_argument("name", choices=QUERIES, metavar="NAME")
    query.add_argument(
        "--data", metavar="DIR", required=True, help="a folder of Parquet tables"
    )
    query.add_argument(
        "--options",
        metavar="JSON",
        type=json.loads,
        default={},
        help="the query's other arguments",
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command, creating a Spark session if ``spark`` is not provided."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:28}{inspect.getdoc(query).splitlines()[0]}")
        return
    result = args.run(spark or build_session(), args)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(200, truncate=60)
