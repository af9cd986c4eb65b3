"""Round-trip tests for files and stored tables. All edge-case and malformed data is synthetic."""

from __future__ import annotations

import json
import os
import random
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter

from cellarmart import workspace
from cellarmart.schemas import ID, PICTURES, TEXT, WINERIES, Field, TableSpec
from cellarmart.sources import store as store_module
from cellarmart.sources import text_files
from cellarmart.sources.database import Database
from cellarmart.sources.jdbc import JdbcTables
from cellarmart.sources.store import Store
from cellarmart.sources.tables import ParquetTables
from tests.support import (
    Stopped,
    append_parquet_file,
    assert_rows_equal,
    configured,
    create_df,
)

NOTES_SPEC = TableSpec(
    "notes", (Field("first", TEXT), Field("id", ID), Field("last", TEXT))
)


@pytest.fixture(scope="module")
def awkward() -> list[tuple]:
    rng = random.Random(2)
    tokens = [*"\",\\\n\r \t#'aé🍷\u2028\ufeff", "\\N", "null", '""']

    def generate_text() -> str | None:
        return (
            "".join(rng.choices(tokens, k=rng.randint(0, 5)))
            if rng.random() < 0.95
            else None
        )

    return [(generate_text(), row_id, generate_text()) for row_id in range(5_000)] + [
        (None, None, None),
        ("x" * 100_000, 2**62, " "),
    ]


def test_json_round_trip_preserves_all_values(spark, tmp_path, awkward):
    text_files.write_json(create_df(spark, NOTES_SPEC, awkward), str(tmp_path), "notes")
    assert_rows_equal(
        text_files.read_json(spark, f"{tmp_path}/notes", NOTES_SPEC), awkward
    )


def test_csv_round_trip_preserves_all_values_except_empty_strings(
    spark, tmp_path, awkward
):
    text_files.write_csv(
        create_df(spark, NOTES_SPEC, [("stale", 0, "stale")]), str(tmp_path), "notes"
    )
    text_files.write_csv(create_df(spark, NOTES_SPEC, awkward), str(tmp_path), "notes")
    expected = [
        (first or None, row_id, last or None) for first, row_id, last in awkward
    ]
    notes_df = text_files.read_csv(spark, f"{tmp_path}/notes", NOTES_SPEC)
    assert_rows_equal(notes_df, expected)
    assert_rows_equal(notes_df.select("last"), [row[2:] for row in expected])
    assert notes_df.count() == len(expected)


def test_read_json_supports_single_line_and_multiline_arrays(spark, tmp_path):
    (tmp_path / "a.json").write_text(
        json.dumps([{"snacks": "Pâté", "url": None}, {"snacks": "Brie", "url": "b"}])
    )
    (tmp_path / "b.json").write_text(
        json.dumps([{"snacks": "Figs", "url": "f"}], indent=2)
    )
    for spec in (PICTURES, None):
        records_df = text_files.read_json(spark, str(tmp_path), spec, arrays=True)
        assert_rows_equal(records_df, [("Pâté", None), ("Brie", "b"), ("Figs", "f")])


def test_read_lines_preserves_order_across_file_splits(spark, tmp_path):
    files = {
        name: [f"{name} {line_no}" for line_no in range(1, size)]
        for name, size in (("a", 900), ("b", 40))
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines))
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        lines_df = text_files.read_lines(spark, str(tmp_path), "ratings").select(
            "lineid", "line_no", "line"
        )
    expected = [
        (line_id, int(line[2:]), line)
        for line_id, line in enumerate(files["a"] + files["b"], start=1)
    ]
    assert_rows_equal(lines_df, expected)


def pairs(spark, *rows):
    return create_df(spark, "key long, value string", rows)


def test_append_is_idempotent_per_batch_id(spark, store):
    table = store.table("t")
    for batch_id, value in (("one", "a"), ("two", "b"), ("one", "again")):
        table.append(pairs(spark, (1, value)), batch_id)
    assert_rows_equal(table.read(), [(1, "a"), (1, "b")])
    assert_rows_equal(table.read(before="two"), [(1, "a")])
    assert_rows_equal(table.read_batch("two"), [(1, "b")])


def test_merge_upserts_and_deletes_keys_across_compactions(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "FOLDERS_PER_FOLD", 2)
    table = store.table("t")
    table.replace(pairs(spark, (1, "a"), (1, "b"), (2, "c"), (3, "d"), (None, "e")))
    snapshot_df = table.read()
    table.merge(
        pairs(spark, (1, "f"), (None, "g")),
        ["key"],
        "one",
        clear=pairs(spark, (1, None), (2, None)),
    )
    assert_rows_equal(table.read(), [(1, "f"), (3, "d"), (None, "g")])
    table.merge(pairs(spark, (2, "h")), ["key"], "two")
    table.merge(pairs(spark, (2, "i"), (2, "j")), ["key"], "three")
    table.merge(pairs(spark, (3, "again")), ["key"], "one")
    assert_rows_equal(
        table.read(), [(1, "f"), (2, "i"), (2, "j"), (3, "d"), (None, "g")]
    )
    assert (
        snapshot_df.count() == table.read(before="one").count() == 5
        and table.read_batch("one").count() == 2
    )


def test_compaction_preserves_rows_and_bounds_directory_count_for_mixed_writes(
    spark, store, monkeypatch
):
    monkeypatch.setattr(store_module, "FOLDERS_PER_FOLD", 3)
    rng, table, expected = (
        random.Random(1),
        Store(spark, store.folder, expire=True).table("t", ["key"]),
        [],
    )
    for batch_id in map(str, range(29)):
        row, deleted_key, previous_rows = (
            (rng.randrange(12), batch_id),
            rng.randrange(12),
            expected,
        )
        if rng.random() < 0.5:
            table.append(pairs(spark, row), batch_id)
            expected = [*expected, row]
        else:
            table.merge(
                pairs(spark, row),
                ["key"],
                batch_id,
                clear=pairs(spark, (deleted_key, None)),
            )
            expected = [
                *(
                    existing
                    for existing in expected
                    if existing[0] not in (row[0], deleted_key)
                ),
                row,
            ]
        assert_rows_equal(table.read(), expected)
        assert len({file.rpartition("/")[0] for file in table.read().inputFiles()}) <= 7
        if previous_rows:
            assert_rows_equal(table.read(before=batch_id), previous_rows)
    assert table.has("0") and table.last_batch() == "28"


def test_expiry_removes_only_superseded_directories_written_by_same_store(spark, store):
    store.table("t").replace(pairs(spark, (1, "by an earlier run")))
    snapshot_df = store.table("t").read()
    expiring_store = Store(spark, store.folder, expire=True)
    for value in "abc":
        expiring_store.table("t").replace(pairs(spark, (1, value)))
    assert len(list(Path(store.folder, "tables/t").glob("rows_*"))) == 2
    assert_rows_equal(
        snapshot_df.union(store.table("t").read()), [(1, "by an earlier run"), (1, "c")]
    )


def test_only_temporary_results_are_deleted_on_context_exit(spark):
    retained_df = workspace.materialize(spark.range(1))
    with workspace.passing_results(spark):
        (temporary_df,) = workspace.run_concurrently(
            lambda: workspace.materialize(retained_df)
        )
    assert [
        Path(urlparse(df.inputFiles()[0]).path).exists()
        for df in (retained_df, temporary_df)
    ] == [True, False]


def test_interrupted_write_leaves_table_unchanged(spark, store, stopping_at):
    table = store.table("t").create(lambda: pairs(spark, (1, "old")))
    with stopping_at("tables/t/"), pytest.raises(Stopped):
        table.merge(pairs(spark, (1, "half")), ["key"], "one")
    assert_rows_equal(table.read(), [(1, "old")])
    table.merge(pairs(spark, (1, "new")), ["key"], "one")
    assert_rows_equal(table.read(), [(1, "new")])


def test_concurrent_write_conflict_is_detected_before_commit(spark, store, monkeypatch):
    table = store.table("t")
    original_write = DataFrameWriter.parquet

    def write_with_concurrent_commit(writer, path):
        monkeypatch.setattr(DataFrameWriter, "parquet", original_write)
        original_write(writer, path)
        table.append(pairs(spark, (1, "quick")), "other")

    monkeypatch.setattr(DataFrameWriter, "parquet", write_with_concurrent_commit)
    with pytest.raises(RuntimeError, match="another job"):
        table.append(pairs(spark, (1, "slow")), "own")
    assert_rows_equal(table.read(), [(1, "quick")])


def test_rejects_path_traversal_and_sql_injection_in_names(spark, store):
    with pytest.raises(ValueError):
        store.table("t").append(pairs(spark), "../elsewhere")
    with pytest.raises(ValueError):
        Database(spark, "mart`; DROP")


def test_table_version_changes_when_data_files_change(spark, tmp_path):
    tables = ParquetTables(spark, str(tmp_path))
    append_parquet_file(tmp_path, PICTURES, [("Brie", None)])
    version = tables.version(PICTURES)
    os.utime(tmp_path / f"{PICTURES.name}.parquet", (1, 1))
    assert tables.version(PICTURES) == version
    os.utime(next(tmp_path.glob("*/*.parquet")), (1, 1))
    assert version != (version := tables.version(PICTURES))
    append_parquet_file(tmp_path, PICTURES, [("Figs", None)])
    assert tables.version(PICTURES) != version


def test_jdbc_reads_are_partitioned_by_key_range(spark, monkeypatch):
    """Spark's JDBC reader is mocked, so this verifies the read arguments rather than real database results."""
    calls = []

    def fake_jdbc(reader, url, table, properties, **partition_options):
        calls.append((table, partition_options))
        if "MIN(" in table:
            return create_df(spark, "lowest int, highest int", [(3, 90)])
        return create_df(
            spark,
            "WINERYID int, WINERYNAME string, WEBSITE string",
            [(3, "Monte", None)],
        )

    monkeypatch.setattr(DataFrameReader, "jdbc", fake_jdbc)
    wineries_df = JdbcTables(spark, "jdbc:example", connections=4).read(WINERIES)
    assert wineries_df.schema == WINERIES.schema
    assert calls[-1] == (
        "wineries",
        {"column": "wineryid", "lowerBound": 3, "upperBound": 90, "numPartitions": 4},
    )


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = workspace.materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context)
        )
