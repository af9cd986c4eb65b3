"""Tests that streaming results are independent of micro-batch boundaries and restarts."""

from __future__ import annotations

import random

import pytest
from pyspark.errors import StreamingQueryException

from cellarmart.operators.spans import near_ids
from cellarmart.queries import live
from cellarmart.schemas import PICTURES, RATINGS, WINES, TableSpec
from cellarmart.sources import store as store_module
from cellarmart.sources.store import Store
from cellarmart.sources.tables import ParquetTables
from cellarmart.streaming import catalogue, scores, submissions
from cellarmart.streaming.runner import StreamRunner, deduplicate_and_log_batch
from tests import samples
from tests.support import (
    append_parquet_file,
    assert_matches_sql,
    assert_rows_equal,
    load,
)

STREAMS = {
    "stream_rating_ingest": (submissions.LANDED_RATINGS, [RATINGS.incoming]),
    "stream_avg_rating": (scores.LIVE_MEANS, [RATINGS]),
    "stream_top5_wines": (scores.LIVE_TOP, [RATINGS]),
    "stream_daily_ratings": (submissions.DAILY_RATINGS, [RATINGS.incoming]),
    "stream_tasting_sessions": (submissions.TASTINGS, [RATINGS.incoming]),
    "stream_wine_pairings": (catalogue.WINE_PAIRINGS, [WINES.incoming]),
    "stream_new_wine_ratings": (catalogue.DEBUTS, [WINES.incoming, RATINGS.incoming]),
}


def _simulate_out_of_order_delivery(data_dir: str, spec: TableSpec) -> list[dict]:
    """Return a table's rows in random order, duplicating a quarter of them for submission tables."""
    rng = random.Random(3)
    rows = load(data_dir, spec.name)
    rows += rng.sample(rows, len(rows) // 4) if spec.key == "arrivalid" else []
    return rng.sample(rows, len(rows))


def test_streams_match_reference_sql_after_out_of_order_batches_and_restart(
    spark, small_dir, tmp_path, side_by_side, stopping_at
):
    def check_stream(name: str) -> None:
        query, (sink_table, source_specs) = getattr(live, name), STREAMS[name]
        data_dir = tmp_path / name / "data"
        work_dir = f"{tmp_path}/{name}/work"

        def append_batch(batch_index: int) -> None:
            for spec in source_specs:
                append_parquet_file(
                    data_dir,
                    spec,
                    _simulate_out_of_order_delivery(small_dir, spec)[batch_index::3],
                )

        for spec in (WINES, PICTURES):
            append_parquet_file(data_dir, spec, load(small_dir, spec.name))
        append_batch(0)
        query(spark, str(data_dir), work_dir)
        append_batch(1)
        with stopping_at(f"{work_dir}/tables/{sink_table}/"), pytest.raises(
            StreamingQueryException, match="Stopped"
        ):
            query(spark, str(data_dir), work_dir)
        append_batch(2)
        assert_matches_sql(query(spark, str(data_dir), work_dir), name, small_dir)

    side_by_side(check_stream, STREAMS)


def test_running_stream_merges_tasting_sessions_bridged_by_late_rating(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "FOLDERS_PER_FOLD", 2)
    store = Store(spark, f"{tmp_path}/work", expire=True)

    def append_ratings(*minutes: int) -> None:
        event_times = {
            minute: samples.START_TIME.replace(hour=minute // 60, minute=minute % 60)
            for minute in minutes
        }
        rows = [
            samples.make_submission(
                minute, samples.rating(minute, 1, 4.0, date=event_time)
            )
            for minute, event_time in event_times.items()
        ]
        append_parquet_file(tmp_path, RATINGS.incoming, rows)

    append_ratings(0, 60)
    stream_df = ParquetTables(spark, str(tmp_path)).stream(RATINGS.incoming)
    query = submissions.maintain_tastings(
        StreamRunner(store, interval="1 second"), stream_df
    )
    try:
        query.processAllAvailable()
        assert_rows_equal(
            store.table(submissions.TASTINGS).read().select("rating_count"),
            [(1,), (1,)],
        )
        append_ratings(30)
        query.processAllAvailable()
        assert_rows_equal(
            store.table(submissions.TASTINGS)
            .read()
            .select("rating_count", "wine_count"),
            [(3, 1)],
        )
        for expected_count, minute in enumerate((90, 120, 150), start=4):
            append_ratings(0, minute)
            query.processAllAvailable()
            assert_rows_equal(
                store.table(submissions.TASTINGS).read().select("rating_count"),
                [(expected_count,)],
            )
    finally:
        query.stop()


def test_deduplication_prunes_log_scan_despite_old_redelivered_record(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "FOLDERS_PER_FOLD", 3)
    log_table = Store(spark, str(tmp_path), expire=True).table("log", ["arrivalid"])
    predicates = []

    def build_and_record_predicate(submissions_df):
        predicates.append(predicate := near_ids(submissions_df, "arrivalid"))
        assert len(log_table.read(only=predicate).inputFiles()) <= 7
        return predicate

    for batch_id in range(28):
        batch_df = (
            spark.range(1_000 * batch_id, 1_000 * batch_id + 1_000)
            .union(spark.range(1))
            .toDF("arrivalid")
        )
        assert (
            deduplicate_and_log_batch(
                log_table, batch_df, str(batch_id), build_and_record_predicate
            ).count()
            == 1_000
        )
    assert (
        log_table.read(only=predicates[-1]).count() == 1_001
        and log_table.read().count() == 28_000
    )
    assert len(list(tmp_path.glob("tables/log/rows_*"))) <= 7


def test_top5_promotes_unchanged_wine_when_top_wine_rating_drops(spark, tmp_path):
    def ingest_and_get_top_ids(*ratings: tuple[int, float]) -> list[int]:
        append_parquet_file(
            tmp_path,
            RATINGS,
            [samples.rating(0, wine_id, rating) for wine_id, rating in ratings],
        )
        top_df = live.stream_top5_wines(spark, str(tmp_path), f"{tmp_path}/work")
        return [row.wineid for row in top_df.sort("position").collect()]

    append_parquet_file(tmp_path, WINES, map(samples.wine, range(1, 8)))
    append_parquet_file(tmp_path, PICTURES, samples.TABLES["pairing_pictures"])
    assert ingest_and_get_top_ids(*((wine_id, 4.0) for wine_id in range(1, 7))) == [
        1,
        2,
        3,
        4,
        5,
    ]
    assert ingest_and_get_top_ids((7, 5.0), (2, 5.0)) == [7, 2, 1, 3, 4]
    assert ingest_and_get_top_ids((7, 1.0), (1, 1.0)) == [2, 3, 4, 5, 6]
