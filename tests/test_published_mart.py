"""Tests for serving, refreshing and merging catalogues into the published mart. All downloads are synthetic."""

from __future__ import annotations

import json
from operator import itemgetter

import pytest

from cellarmart.jobs.unite import MERGED_WINES
from cellarmart.queries import changes, dashboard, mart
from cellarmart.schemas import CARD_COLUMNS, FACETS, PUBLISHED, SUBMITTED_TABLES
from cellarmart.sources.database import Database
from cellarmart.workspace import unique_name
from tests import samples
from tests.support import (
    Stopped,
    append_parquet_file,
    assert_matches_sql,
    assert_rows_equal,
    load,
    write_tables,
)

SHEETS = (
    "top5_wines",
    "top_wine",
    "top_wine_pairings",
    "top_wine_country",
    "selected_wine",
    "selected_wine_pairings",
    "facet_values",
    "exclusion_filter",
    "mart_main_page",
    "mart_drill_through",
)


@pytest.fixture(scope="module")
def published(spark, sample_dir) -> str:
    mart_name = unique_name("mart")
    mart.mart_full_refresh(spark, sample_dir, mart=mart_name)
    return mart_name


def read_mart_tables(spark, mart_name: str) -> dict[str, list]:
    """Collect the rows of each mart table, replacing food surrogate keys with food names."""
    tables = {
        table: Database(spark, mart_name).read(spec)
        for table, spec in PUBLISHED.items()
    }
    tables["joined"] = tables["joined"].join(tables["harmonize"], "HarmonizeID", "left")
    return {table: df.drop("HarmonizeID").collect() for table, df in tables.items()}


def test_dashboard_sheets_are_served_without_source_tables(
    spark, published, tmp_path, side_by_side
):
    logs_dir = write_tables(
        tmp_path / "logs",
        **{name: samples.TABLES[name] for name in ("facet_requests", "card_picks")},
    )
    # The mart treats empty strings as null.
    wines = [
        {column: value for column, value in wine.items() if value != ""}
        for wine in samples.WINES
    ]
    source_dir = write_tables(tmp_path / "source", **{**samples.TABLES, "wines": wines})

    def check_sheet(name: str) -> None:
        assert_matches_sql(
            getattr(dashboard, name)(spark, logs_dir, mart=published), name, source_dir
        )

    side_by_side(check_sheet, SHEETS)


def test_main_page_applies_filters_and_rejects_unknown_facets(spark, published):
    page_df = dashboard.mart_main_page(
        spark, "unread", mart=published, setting={"country": "Montrevia", "type": "Red"}
    )
    expected = [
        ("top", 1, "Duna", 4, 4.98),
        ("top", 2, "Duna", 6, 3.0),
        ("map", 1, "Montrevia", None, None),
        *((sheet, 1, "Chef's Pie", None, None) for sheet in ("foods", "pairing_menu")),
        *((sheet, 2, "Oysters", None, None) for sheet in ("foods", "pairing_menu")),
        ("country_menu", 1, "Montrevia", None, None),
        ("country_menu", 2, "Valdorenne", None, None),
        ("type_menu", 1, "Red", None, None),
    ]
    assert_rows_equal(page_df.drop(*FACETS), expected)
    with pytest.raises(ValueError, match="colour"):
        dashboard.mart_main_page(
            spark, "unread", mart=published, setting={"colour": "Red"}
        )


def test_drill_through_aggregates_wines_for_a_single_card(spark, published):
    card = dict(
        zip(CARD_COLUMNS, (None, "Duna", "Côte d'Est", "Fresh", "Red", "Montrevia"))
    )
    page_df = dashboard.mart_drill_through(spark, "unread", mart=published, card=card)
    assert_rows_equal(
        page_df.drop(*CARD_COLUMNS),
        [(2, 13.0, 3.99, "Chef's Pie", "p4"), (2, 13.0, 3.99, "Oysters", "p6")],
    )


def test_incremental_refresh_matches_rebuild_and_preserves_keys_after_interruption(
    spark, small_dir, tmp_path, store, stopping_at
):
    mart_name, tables = unique_name("mart"), {
        "pairing_pictures": load(small_dir, "pairing_pictures")
    }
    by_arrival = itemgetter("arrivalid")
    incoming = {
        spec: sorted(load(small_dir, spec.incoming.name), key=by_arrival)
        for spec in SUBMITTED_TABLES
    }
    tables |= {spec.name: load(small_dir, spec.name) for spec in incoming}
    initial_batches = {
        spec.incoming.name: rows[: len(rows) // 2] for spec, rows in incoming.items()
    }
    data_dir = write_tables(tmp_path / "data", **tables, **initial_batches)
    changes.mart_incremental_refresh(spark, data_dir, store.folder, mart_name)
    spark.sql(f"CREATE VIEW {mart_name}.of_an_analyst AS SELECT 1 AS one")
    for spec, rows in incoming.items():
        append_parquet_file(tmp_path / "data", spec.incoming, rows[len(rows) // 3 :])
    with stopping_at(f"{store.folder}/tables/joined_table/"), pytest.raises(Stopped):
        changes.mart_incremental_refresh(spark, data_dir, store.folder, mart_name)
    report = changes.mart_incremental_refresh(
        spark, data_dir, store.folder, mart_name
    ).collect()
    assert_rows_equal(
        changes.mart_incremental_refresh(spark, data_dir, store.folder, mart_name),
        report,
    )

    for spec, rows in incoming.items():
        latest_by_key = {
            row[spec.key]: row
            for row in tables[spec.name] + rows
            if row[spec.key] is not None
        }
        tables[spec.name] = latest_by_key.values()
    mart.mart_full_refresh(
        spark, write_tables(tmp_path / "merged", **tables), mart=f"{mart_name}_rebuilt"
    )
    refreshed = read_mart_tables(spark, mart_name)
    rebuilt = read_mart_tables(spark, f"{mart_name}_rebuilt")
    assert set(refreshed.pop("harmonize")) >= set(rebuilt["harmonize"])
    for table, rows in refreshed.items():
        assert_rows_equal(rows, rebuilt[table])
    assert (
        mart.pairing_dimension(spark, small_dir)
        .subtract(spark.table(f"{mart_name}.harmonize_table"))
        .isEmpty()
    )
    assert spark.catalog.tableExists(f"{mart_name}.of_an_analyst")


def test_catalog_merge_deduplicates_wines_across_catalogues(spark, tmp_path, store):
    tables = {
        "wineries": [(100, "Monte", "monte.example")],
        "wines": [
            samples.wine(1, winename="Alba Vecchia"),
            samples.wine(2, winename="Bruma Alta", type="White"),
        ],
        "ratings": [samples.rating(1, 1, 4.0)],
        "pairing_pictures": [("Roast Goose", "own")],
    }
    new_wine_fields = {"wineryid": 100, "abv": 9.0, "harmonize": "['Brie']"}
    incoming_wines = [
        samples.wine(1, winename="Zenit", **new_wine_fields),
        samples.wine(2, winename="VECCHIA, Alba", wineryid=7),
        samples.wine(3, winename="Bruma Alta", type="White", wineryid=7),
        samples.wine(4, winename="Brumma Alta", type="White", wineryid=7),
        samples.wine(-5, winename="Nadir", **new_wine_fields),
        samples.wine(None),
    ]
    ratings_by_wine = {1: 2, 2: 1, 3: "?", 4: 3}
    files = {
        "wine/1": json.dumps([samples.wine(1, winename="Outdated")]),
        "wine/2": json.dumps(incoming_wines, indent=1),
        "wine/3": "<html>",
        "wineries/1": '[{"wineryid": 7, "wineryname": "MONTE"}, {"wineryid": 100, "wineryname": "Rival"}]',
        "ratings/1": json.dumps(
            [
                {"wineid": wine_id, "avg_rating": rating}
                for wine_id, rating in ratings_by_wine.items()
            ]
        ),
        "harmonizer/1": '[{"snacks": "Brie", "url": "new"}, {"snacks": "Roast Goose", "url": "other"}]',
    }
    for path, text in files.items():
        (tmp_path / path).parent.mkdir(exist_ok=True)
        (tmp_path / path).write_text(text)
    data_dir = write_tables(tmp_path / "data", **tables)
    mart_name = unique_name("mart")
    downloads = {path[:-2]: f"{tmp_path}/{path[:-2]}" for path in files}
    expected = [
        ("stored", 1, "Alba Vecchia", 4.0, 1, "Alba Vecchia", 4.0),
        ("offered", 2, "VECCHIA, Alba", 1.0, 1, "Alba Vecchia", 4.0),
        ("stored", 2, "Bruma Alta", None, 2, "Bruma Alta", 3.0),
        ("offered", 3, "Bruma Alta", None, 2, "Bruma Alta", 3.0),
        ("offered", 4, "Brumma Alta", 3.0, 2, "Bruma Alta", 3.0),
        ("offered", -5, "Nadir", None, 3, "Nadir", None),
        ("offered", 1, "Zenit", 2.0, 4, "Zenit", 2.0),
    ]
    for _ in range(2):
        assert_rows_equal(
            changes.catalog_merge(spark, data_dir, store.folder, mart_name, downloads),
            expected,
        )
    merged_tables = read_mart_tables(spark, mart_name)
    expected_wines = [
        (1, "Alba Vecchia", 4.0),
        (2, "Bruma Alta", 3.0),
        (4, "Zenit", 2.0),
    ]
    assert_rows_equal([row[-3:] for row in merged_tables["wines"]], expected_wines)
    assert_rows_equal(
        merged_tables["wineries"], [(100, "Monte"), (101, "MONTE"), (102, "Rival")]
    )
    expected_links = [
        (1, 100, "own"),
        (2, 100, "own"),
        (3, 102, "new"),
        (4, 102, "new"),
    ]
    assert_rows_equal(
        [
            (row.WineID, row.WineryID, row.harmonize_url)
            for row in merged_tables["joined"]
        ],
        expected_links,
    )
    assert [store.quarantine(kind).read().count() for kind in ("pages", "records")] == [
        1,
        1,
    ]
    assert store.table(MERGED_WINES).read().count() == len(expected)
