"""Tests for export, clean and publish job outputs, including interrupted runs and malformed files."""

from __future__ import annotations

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cellarmart.jobs import clean, publish
from cellarmart.jobs.refresh import refresh_mart
from cellarmart.operators.constraints import RejectedRowsError
from cellarmart.queries import mart as queries
from cellarmart.queries import steps
from cellarmart.schemas import MART, PUBLISHED, SOURCE_TABLES, TEXT
from cellarmart.sources.database import Database
from cellarmart.sources.tables import ParquetTables
from cellarmart.workspace import unique_name
from tests import brute_force
from tests.support import Stopped, assert_matches_sql, assert_rows_equal, load


@pytest.fixture
def mart(spark) -> Database:
    return Database(spark, unique_name("mart"))


def get_table_names(spark, mart: Database) -> set[str]:
    return {row.tableName for row in spark.sql(f"SHOW TABLES IN {mart.name}").collect()}


def test_source_snapshot_is_idempotent(spark, sample_dir, store, mart):
    queries.source_snapshot(spark, sample_dir, store.folder, mart.name)
    report = queries.source_snapshot(spark, sample_dir, store.folder, mart.name)
    expected = []
    for spec in SOURCE_TABLES:
        rows = load(sample_dir, spec.name)
        assert_rows_equal(mart.read(spec), [tuple(row.values()) for row in rows])
        for position, field in enumerate(spec.fields, start=1):
            values = [
                row[field.name] for row in brute_force.drop_nulls(rows, field.name)
            ]
            max_length = max(map(len, values)) if field.type == TEXT else None
            expected.append(
                (
                    spec.name,
                    field.name,
                    position,
                    len(rows),
                    len(rows) - len(values),
                    max_length,
                )
            )
    assert_rows_equal(report, expected)


def test_exported_json_records_match_source_rows(spark, sample_dir, small_dir, store):
    queries.json_records_export(spark, small_dir, store.folder)
    rows = queries.json_records_export(spark, sample_dir, store.folder).collect()
    exported = brute_force.group_by(rows, lambda row: row.endpoint)
    scores = {**brute_force.scores(sample_dir), 9: None, None: 1.0}
    expected = {
        "wine": load(sample_dir, "wines"),
        "wineries": load(sample_dir, "wineries"),
        "harmonizer": load(sample_dir, "pairing_pictures"),
        "ratings": [
            {"wineid": wineid, "avg_rating": score} for wineid, score in scores.items()
        ],
    }
    for endpoint, records in expected.items():
        keys = [
            None if (key := next(iter(record.values()))) is None else str(key)
            for record in records
        ]
        assert {
            row.record_key: json.loads(row.record) for row in exported[endpoint]
        } == dict(zip(keys, records))
        counts = [
            (key, len(record), list(record.values()).count(None))
            for key, record in zip(keys, records)
        ]
        assert_rows_equal([row[1:4] for row in exported[endpoint]], counts)


def test_cleaning_writes_five_tables_and_quarantines_invalid_input(
    spark, sample_dir, store
):
    queries.star_schema_build(spark, sample_dir, store.folder)
    for name, spec in MART.items():
        headers = {
            part.read_text().splitlines()[0]
            for part in Path(store.cleaned, name).glob("*.csv")
        }
        assert headers == {",".join(spec.columns)}
    pageids_by_error = {
        "malformed": [4, 5, 12],
        "not_records": [6, 11],
        "empty": [7, 8],
    }
    expected = [
        (pageid, error)
        for error, pageids in pageids_by_error.items()
        for pageid in pageids
    ]
    assert_rows_equal(
        store.quarantine("pages").read().select("pageid", "fault"), expected
    )
    assert_rows_equal(
        store.quarantine("records").read().select("pageid", "position"),
        [(1, 3), (16, 3)],
    )
    assert_rows_equal(
        store.quarantine("lists").read().select("row_key", "problem"),
        [(52, "null"), (53, "malformed")],
    )


def test_csv_export_profiles_written_files(spark, sample_dir):
    profile = {
        row[:2]: row[3:] for row in steps.csv_export(spark, sample_dir).collect()
    }
    assert set(profile) == {
        (name, column) for name, spec in MART.items() for column in spec.columns
    }
    assert profile["wineries", "WineryName"] == (6, 2, 19)
    assert profile["joined", "RegionID"] == (16, 2, None)


@pytest.mark.parametrize("query", [queries.list_elements, queries.star_schema_build])
def test_strict_cleaning_raises_on_unparseable_input(spark, sample_dir, store, query):
    with pytest.raises(RejectedRowsError):
        query(spark, sample_dir, store.folder, strict=True)
    assert not Path(store.cleaned).exists()


def test_full_refresh_replaces_existing_mart_with_exactly_five_tables(
    spark, sample_dir, small_dir, store, mart
):
    queries.mart_full_refresh(spark, small_dir, store.folder, mart.name)
    spark.range(3).write.saveAsTable(f"{mart.name}.leftover")
    wines = mart.read(PUBLISHED["wines"]).collect()
    with pytest.raises(RejectedRowsError):
        queries.mart_full_refresh(
            spark, sample_dir, store.folder, mart.name, strict=True
        )
    assert "leftover" in get_table_names(spark, mart)
    assert_rows_equal(mart.read(PUBLISHED["wines"]), wines)

    publish.publish_mart(store.cleaned, store, mart)
    assert get_table_names(spark, mart) == {spec.name for spec in PUBLISHED.values()}
    assert_matches_sql(
        publish.load_report(store, mart), "mart_full_refresh", sample_dir
    )
    assert not spark.catalog.listDatabases("staging*")


@pytest.mark.parametrize(
    "text",
    [
        "WineryID,WineryName\n1,A,extra\n",
        "WineryID,WineryName\none,A\n",
        "Name,ID\n1,2\n",
    ],
)
def test_schema_mismatch_leaves_published_table_unchanged(spark, store, mart, text):
    """The malformed files are synthetic."""
    csv_path = Path(store.cleaned, "wineries", "part.csv")
    csv_path.parent.mkdir(parents=True)
    for name in ("Old", "New"):
        csv_path.write_text(f"WineryID,WineryName\n7,{name}\n8,\n")
        assert_rows_equal(
            publish.publish_table("wineries", store.cleaned, store, mart), [(7, name)]
        )
    assert_rows_equal(store.quarantine("wineries_table").read(), [(8, None)])
    csv_path.write_text(text)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        publish.publish_table("wineries", store.cleaned, store, mart)
    assert_rows_equal(mart.read(MART["wineries"]), [(7, "New")])


def test_clustered_files_are_sorted_and_do_not_overlap(spark, small_dir, as_if_large):
    files = sorted(queries.clustered_wine_table(spark, small_dir).inputFiles())
    cluster_keys = [
        (row["Type"], row["Country"])
        for file in files
        for row in pq.read_table(file).to_pylist()
    ]
    assert len(files) == 8 and cluster_keys == sorted(cluster_keys)


def test_restarted_refresh_reruns_only_incomplete_stages(
    spark, sample_dir, store, mart, stopping_at
):
    source = ParquetTables(spark, sample_dir)
    with stopping_at("finished/clean"), pytest.raises(Stopped):
        refresh_mart(source, store, mart)
    assert not spark.catalog.databaseExists(mart.name)
    # Simulate a partial file left by the interrupted write.
    Path(store.cleaned, "wines", "part-cut-off.csv").write_text("ABV,Aci")
    assert refresh_mart(source, store, mart) == ["clean", f"publish_{mart.name}"]
    assert refresh_mart(source, store, mart) == []
    mart.drop()
    assert refresh_mart(source, store, mart) == [f"publish_{mart.name}"]
    result_df = queries.source_to_dashboard(
        spark, "no longer read", store.folder, mart.name
    )
    assert_matches_sql(result_df, "source_to_dashboard", sample_dir)
