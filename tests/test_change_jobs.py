"""Tests for append, bulk load and upsert jobs: stored output, crash recovery and idempotency."""

from __future__ import annotations

import csv
import os
from collections import Counter
from datetime import datetime

import pytest

from cellarmart.jobs import append, derived, upsert
from cellarmart.jobs.snapshot import seed_store
from cellarmart.plans.scores import compute_mean_ratings
from cellarmart.queries import changes
from cellarmart.schemas import (
    BULK_LINES,
    ID,
    NUMBER,
    PICTURES,
    RATINGS,
    TEXT,
    TIME,
    WINES,
    TableSpec,
)
from cellarmart.sources.store import Store
from cellarmart.sources.tables import ParquetTables, read_table
from cellarmart.sources.text_files import read_lines
from tests import samples
from tests.support import (
    Stopped,
    append_parquet_file,
    assert_matches_sql,
    assert_rows_equal,
    create_df,
    load,
    write_tables,
)

_FIELD_PARSERS = {
    ID: int,
    NUMBER: float,
    TEXT: str,
    TIME: lambda text: datetime.strptime(text, "%Y-%m-%d %H:%M:%S"),
}


def _parse_line(line: str, spec: TableSpec) -> tuple[dict, str | None]:
    raw_values = (
        next(csv.reader([line]))
        if spec is WINES
        else [text * (text != r"\N") for text in line.split(",")]
    )
    if len(raw_values) != len(spec.fields):
        return {}, "field_count"
    try:
        return {
            field.name: _FIELD_PARSERS[field.type](text)
            for field, text in zip(spec.fields, raw_values)
            if text
        }, None
    except ValueError:
        return {}, "bad_value"


def _load_line_by_line(data_dir: str, spec: TableSpec) -> list[dict]:
    foreign_key = spec.foreign_key
    seen_keys = {row[spec.key] for row in load(data_dir, spec.name)}
    parent_keys = {
        None,
        *(row[foreign_key.column] for row in load(data_dir, foreign_key.parent.name)),
    }
    results = []
    for line in sorted(load(data_dir, "bulk_lines"), key=lambda line: line["lineid"]):
        if line["table_name"] == spec.name and line["line_no"] > 1:
            row, parse_error = _parse_line(line["line"], spec)
            checks = {
                "null_key": spec.key not in row,
                "too_long": any(
                    len(row.get(name, "")) > limit
                    for name, limit in spec.max_lengths.items()
                ),
                foreign_key.problem: row.get(foreign_key.column) not in parent_keys,
                "duplicate_key": row.get(spec.key) in seen_keys,
            }
            results.append(
                {
                    **line,
                    **row,
                    "problem": parse_error or next(filter(checks.get, checks), None),
                }
            )
            seen_keys.add(row.get(spec.key))
    rejected_files = {line["file_name"] for line in results if line["problem"]}
    return [
        {**line, "loaded": line["file_name"] not in rejected_files} for line in results
    ]


@pytest.mark.parametrize(
    ("query", "spec"),
    [(changes.ratings_bulk_load, RATINGS), (changes.wines_bulk_load, WINES)],
)
def test_bulk_load_matches_line_by_line_reference(
    spark, medium_dir, store, query, spec
):
    expected = _load_line_by_line(medium_dir, spec)
    results = query(spark, medium_dir, store.folder)
    assert_rows_equal(
        results, [tuple(map(line.get, results.columns)) for line in expected]
    )
    assert_rows_equal(query(spark, medium_dir, store.folder), results.collect())
    expected_stored = load(medium_dir, spec.name) + [
        line for line in expected if line["loaded"]
    ]
    assert_rows_equal(
        store.read(spec), [tuple(map(row.get, spec.columns)) for row in expected_stored]
    )


def test_duplicate_key_check_includes_rejected_files(spark, sample_dir, store):
    """The invalid lines are synthetic test data."""
    files = {
        "bad": [
            "7001,1,404,,,",
            "7002,1,1,,x,",
            "7003,1",
            ",1,1,,,",
            f"7004,1,404,{'v' * 256},,",
            "1,1,1,,,",
        ],
        "blocked": ["7001,1,1,,,"],
        "good": ['7002,1,\\N,"2019",4,2024-02-29 00:00:00', "7003,,,,,"],
    }
    seed_store(store, ParquetTables(spark, sample_dir))
    results = append.bulk_load(
        store,
        RATINGS,
        create_df(spark, BULK_LINES, samples.make_csv_lines("ratings", files)),
    )
    expected_errors = [
        "unknown_wine",
        "bad_value",
        "field_count",
        "null_key",
        "too_long",
        "duplicate_key",
        "duplicate_key",
    ]
    assert [line.problem for line in results.orderBy("lineid").collect()] == [
        *expected_errors,
        None,
        None,
    ]
    inserted = [
        (7002, 1, None, '"2019"', 4.0, datetime(2024, 2, 29)),
        (7003, None, None, None, None, None),
    ]
    assert_rows_equal(
        store.read(RATINGS).exceptAll(read_table(spark, sample_dir, RATINGS)), inserted
    )


def test_corrected_file_loads_and_loaded_files_keep_their_status(
    spark, sample_dir, store, tmp_path
):
    """The invalid date is synthetic test data."""
    input_dir = tmp_path / "files"
    input_dir.mkdir()
    seed_store(store, ParquetTables(spark, sample_dir))

    def write_and_load(file_name: str, line: str) -> tuple[list[bool], int]:
        (input_dir / file_name).write_text(f"header\n{line}\n")
        os.utime(input_dir / file_name, (1, 1))
        results = append.bulk_load(
            store, RATINGS, read_lines(spark, str(input_dir), "ratings")
        )
        num_quarantined = store.quarantine("ratings_lines").read().count()
        return [
            line.loaded for line in results.sort("lineid").collect()
        ], num_quarantined

    assert write_and_load("b.csv", "7001,1,1,,4,2024-02-30 00:00:00") == ([False], 1)
    assert write_and_load("c.csv", "7002,1,1,,4.5E+000,") == ([False, True], 1)
    assert write_and_load("b.csv", "7001,1,1,,4,2024-02-28 00:00:00") == (
        [True, True],
        0,
    )
    assert write_and_load("a.csv", "7002,1,1,,1,") == ([False, True, True], 1)
    inserted = store.read(RATINGS).exceptAll(read_table(spark, sample_dir, RATINGS))
    assert_rows_equal(inserted.select("ratingid", "rating"), [(7001, 4.0), (7002, 4.5)])


def test_submissions_are_processed_once_when_file_arrives_after_crash(
    spark, sample_dir, store, tmp_path, stopping_at
):
    incoming = samples.TABLES["incoming_ratings"]
    data_dir = write_tables(
        tmp_path / "data", **{**samples.TABLES, "incoming_ratings": incoming[:6]}
    )
    with stopping_at(
        f"{store.folder}/tables/ratings/_changes/0000000001"
    ), pytest.raises(Stopped):
        changes.ratings_append(spark, data_dir, store.folder)
    append_parquet_file(tmp_path / "data", RATINGS.incoming, incoming[1:])
    results = changes.ratings_append(spark, data_dir, store.folder)
    assert_matches_sql(results, "ratings_append", sample_dir)
    quarantined = (
        store.quarantine("ratings_submissions").read().select(*results.columns)
    )
    assert_rows_equal(quarantined, results.filter("outcome != 'appended'").collect())
    assert (
        store.read(RATINGS).count()
        == len(samples.RATINGS) + results.filter("outcome = 'appended'").count()
    )


def test_rating_files_can_reference_wines_from_same_bulk_load(spark, sample_dir):
    expected = [
        ("wines", "c.csv", True, 1, 0),
        ("ratings", "a.csv", True, 1, 0),
        ("ratings", "b.csv", False, 1, 1),
    ]
    assert_rows_equal(changes.delimited_bulk_load(spark, sample_dir), expected)


def test_appends_pictures_with_string_primary_key(spark, sample_dir, store):
    submissions = [
        samples.make_submission(i, {"snacks": name})
        for i, name in enumerate(["Oysters", "Brie", "b" * 17])
    ]
    seed_store(store, ParquetTables(spark, sample_dir), [PICTURES])
    results = append.append_submissions(
        store, PICTURES, create_df(spark, PICTURES.incoming, submissions)
    )
    assert_rows_equal(
        results.select("arrivalid", "outcome"),
        enumerate(["duplicate_key", "appended", "too_long"]),
    )


def test_rerun_recovers_from_crash_during_write(
    spark, sample_dir, tmp_path, side_by_side, stopping_at
):
    target_tables = {
        "catalog_append": "wines",
        "ratings_append": "ratings",
        "wines_upsert": "wines",
        "ratings_upsert_means": upsert.WINE_MEANS,
        "pairing_keys_extend": "pairing_keys",
        "bridge_incremental_refresh": "wine_links",
        "wine_history": "wine_history",
    }

    def check_recovery(name: str) -> None:
        query = getattr(changes, name)
        table = target_tables[name]
        store = Store(spark, f"{tmp_path}/{name}")
        with stopping_at(
            f"{store.folder}/tables/{table}/_changes/0000000001"
        ), pytest.raises(Stopped):
            query(spark, sample_dir, store.folder)
        query(spark, sample_dir, store.folder)
        stored = store.table(table).read().collect()
        assert_matches_sql(query(spark, sample_dir, store.folder), name, sample_dir)
        assert_rows_equal(store.table(table).read(), stored)

    side_by_side(check_recovery, target_tables)


def test_appended_and_quarantined_counts_reconcile_after_rerun(spark, small_dir, store):
    seed_store(store, ParquetTables(spark, small_dir))
    submissions = read_table(spark, small_dir, RATINGS.incoming)
    outcomes = Counter(
        row.outcome
        for row in append.append_submissions(store, RATINGS, submissions).collect()
    )
    append.append_submissions(store, RATINGS, submissions)
    ids = [row.ratingid for row in store.read(RATINGS).collect()]
    assert (
        len(ids)
        == len(set(ids))
        == len(load(small_dir, "ratings")) + outcomes.pop("appended")
    )
    assert (
        Counter(
            row.outcome
            for row in store.quarantine("ratings_submissions").read().collect()
        )
        == outcomes
    )


def test_incremental_means_match_full_recomputation(spark, small_dir, store):
    seed_store(store, ParquetTables(spark, small_dir))
    submissions = read_table(spark, small_dir, RATINGS.incoming)
    upsert.upsert_ratings(store, submissions.filter("arrivalid < 400"), "early")
    upsert.upsert_ratings(store, submissions.filter("arrivalid >= 400"), "late")
    replayed = upsert.upsert_ratings(store, submissions, "same-rows").collect()
    assert all(
        (row.old_count, row.old_rating) == (row.new_count, row.new_rating)
        for row in replayed
    )
    recomputed = compute_mean_ratings(store.read(RATINGS)).dropna()
    assert_rows_equal(
        recomputed, [(row.new_rating, row.wineid) for row in replayed if row.new_count]
    )


@pytest.mark.parametrize("name", ["wine_history", "pairing_keys_extend"])
def test_two_incremental_batches_match_single_batch(
    spark, sample_dir, tmp_path, store, name
):
    query = getattr(changes, name)
    incoming = samples.TABLES["incoming_wines"]
    data_dir = write_tables(
        tmp_path / "data", **{**samples.TABLES, "incoming_wines": incoming[:2]}
    )
    query(spark, data_dir, store.folder)
    append_parquet_file(tmp_path / "data", WINES.incoming, incoming[2:])
    assert_rows_equal(
        query(spark, data_dir, store.folder).drop("is_new"),
        query(spark, sample_dir).drop("is_new").collect(),
    )


def test_incremental_bridge_refresh_matches_full_rebuild(
    spark, small_dir, store, tmp_path
):
    tables = ParquetTables(spark, small_dir)
    wines, incoming, pictures = map(tables.read, (WINES, WINES.incoming, PICTURES))
    derived.refresh_bridge(store, wines, incoming, pictures, "one")
    assert derived.refresh_bridge(
        store, wines, incoming, pictures, "same-rows"
    ).isEmpty()
    versions = load(small_dir, "wines") + sorted(
        load(small_dir, "incoming_wines"), key=lambda row: row["arrivalid"]
    )
    latest_by_id = {row["wineid"]: row for row in versions if row["wineid"] is not None}
    rebuilt = Store(spark, str(tmp_path / "rebuilt"))
    derived.refresh_bridge(
        rebuilt,
        create_df(spark, WINES, latest_by_id.values()),
        incoming.limit(0),
        pictures,
        "none",
    )
    assert_rows_equal(
        store.table("wine_links").read(), rebuilt.table("wine_links").read().collect()
    )
