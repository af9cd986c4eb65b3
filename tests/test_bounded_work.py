"""Tests that broadcast size, per-task data and shuffle volume stay bounded as input tables grow."""

from __future__ import annotations

from datetime import date, datetime
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import array_repeat, col, lit

from cellarmart.jobs import incremental
from cellarmart.models import offsets, recommender
from cellarmart.operators import cooccurrence, joins
from cellarmart.operators.probing import RankRange
from cellarmart.plans.discovery import find_co_liked_wines
from cellarmart.plans.ratings import detect_bursts
from cellarmart.queries.registry import QUERIES
from cellarmart.schemas import PUBLISHED, SUBMITTED_TABLES
from cellarmart.sources.database import Database
from cellarmart.sources.tables import ParquetTables
from cellarmart.workspace import fits_broadcast_threshold, materialize, unique_name
from tests import samples
from tests.support import assert_matches_sql, assert_rows_equal, create_df, write_tables
from tests.test_plans import get_query_plan


def _make_wide_entries(spark):
    """Build one long ranked list that is tiny on disk but takes over 20 MB in memory."""
    columns = {"list": lit(0).cast("long"), "features": array_repeat(lit("x" * 50), 20)}
    return materialize(spark.range(1, 20_001).toDF("place").withColumns(columns))


def test_deep_rank_range_does_not_broadcast_replicated_probes_or_wide_entries(spark):
    probes = materialize(spark.range(50).withColumn("list", col("id") % 2))
    entries = _make_wide_entries(spark)
    joined = RankRange(8_193, 131_072).met_by(
        probes, entries.withColumn("entry", col("place")), "list"
    )
    assert fits_broadcast_threshold(entries) and "Broadcast" not in get_query_plan(
        joined
    )
    assert (
        joined.count()
        == joined.select("id", "entry").distinct().count()
        == 25 * (20_000 - 8_192)
    )


def test_lookup_broadcast_depends_on_in_memory_size(spark):
    df = spark.range(10).toDF("place")
    lookup = _make_wide_entries(spark)
    assert "Broadcast" not in get_query_plan(joins.size_aware_join(df, lookup, "place"))
    assert "BuildRight" in get_query_plan(
        joins.size_aware_join(df, lookup.filter("place < 100"), "place")
    )


def _assert_aggregations_repartitioned(
    spark, monkeypatch, query_name: str, data_dir: str
) -> None:
    """Assert that no aggregation uses the session's eight shuffle partitions when the ratings need ten."""
    input_bytes = sum(
        file.stat().st_size
        for file in Path(data_dir, "ratings.parquet").glob("*.parquet")
    )
    monkeypatch.setattr(joins, "PORTION_BYTES", input_bytes // 10, raising=False)
    result = QUERIES[query_name](spark, data_dir)
    assert (
        "ENSURE_REQUIREMENTS" not in get_query_plan(result)
        and result.rdd.getNumPartitions() >= 10
    )
    assert_matches_sql(result, query_name, data_dir)


def test_taste_profile_partitions_scale_with_input_size(spark, sample_dir, monkeypatch):
    _assert_aggregations_repartitioned(
        spark, monkeypatch, "user_taste_profile", sample_dir
    )


def test_taste_profile_matches_sql_for_skewed_users(spark, sample_dir, as_if_large):
    profiles = QUERIES["user_taste_profile"](spark, sample_dir)
    assert "Union" in get_query_plan(profiles)
    assert_matches_sql(profiles, "user_taste_profile", sample_dir)


def _get_task_counter(spark, counter_name: str) -> int:
    source = (
        spark.sparkContext._jsc.sc()
        .env()
        .metricsSystem()
        .getSourcesByName("executor")
        .head()
    )
    return source.metricRegistry().counter(counter_name).getCount()


def _get_rows_shuffled(spark) -> int:
    """Return the cumulative number of shuffle records written by tasks in this local session."""
    return _get_task_counter(spark, "shuffleRecordsWritten")


def _get_rows_read(spark) -> int:
    """Return the cumulative number of records read from files by tasks in this local session."""
    return _get_task_counter(spark, "recordsRead")


def test_top_ranked_candidates_are_pruned_before_shuffle(spark):
    rng = np.random.default_rng(3)
    num_users = 1_000
    num_wines = 200
    weights = rng.random((num_users, 13))
    is_rated = rng.random((num_users, num_wines)) < 0.05
    wine_factors = rng.random((num_wines, 13)) / np.arange(1, num_wines + 1)[:, None]
    affinities = np.where(is_rated, -1, weights @ wine_factors.T)
    expected = [
        (user, position, int(wine), float(affinities[user, wine]))
        for user in range(num_users)
        for position, wine in enumerate(np.argsort(-affinities[user])[:5], start=1)
    ]
    tables = (
        create_df(
            spark, "userid long, weights array<double>", enumerate(weights.tolist())
        ),
        create_df(
            spark,
            "wineid long, appeals array<double>",
            enumerate(wine_factors.tolist()),
        ),
        create_df(spark, "userid long, wineid long", np.argwhere(is_rated).tolist()),
    )
    before = _get_rows_shuffled(spark)
    assert_rows_equal(
        recommender.top_k_by_affinity(*map(materialize, tables), 5), expected
    )
    assert 0 < _get_rows_shuffled(spark) - before < 50 * num_users


def test_debiasing_iterations_do_not_shuffle_per_user_rows(spark):
    num_users, num_wines = 2_000, 20
    scores = (
        np.random.default_rng(4).integers(1, 6, (num_users, num_wines)).astype(float)
    )
    rating_rows = [(*index, float(score)) for index, score in np.ndenumerate(scores)]
    ratings = materialize(
        create_df(spark, "userid long, wineid long, rating double", rating_rows)
    )
    # Every user rates every wine, so the user biases cancel out.
    adjusted = scores.mean() + (scores - scores.mean()).sum(axis=0) / (num_users + 10)
    expected = zip(
        range(num_wines),
        [num_users] * num_wines,
        scores.mean(axis=0).tolist(),
        adjusted.tolist(),
    )
    before = _get_rows_shuffled(spark)
    assert_rows_equal(offsets.debias_ratings(ratings), expected, tolerance=1e-6)
    assert 0 < _get_rows_shuffled(spark) - before < 2 * len(rating_rows) + num_users


def test_burst_detection_partitions_scale_with_input_size(
    spark, sample_dir, monkeypatch
):
    _assert_aggregations_repartitioned(spark, monkeypatch, "rating_bursts", sample_dir)


def test_burst_counts_distinct_raters_across_salt_buckets(spark):
    burst_rows = [
        (1, user, 5.0, datetime(2024, 3, 2, hour))
        for user in (None, *range(500))
        for hour in (1, 23)
    ]
    rows = [*burst_rows, (1, 7, 2.0, datetime(2024, 3, 1))]
    ratings = create_df(
        spark, "wineid long, userid long, rating double, date timestamp_ntz", rows
    )
    assert_rows_equal(
        detect_bursts(ratings), [(1, date(2024, 3, 2), 1_002, 1, 500, 5.0, 2.0)]
    )


def test_pairs_that_cooccur_once_are_not_shuffled_as_rows(spark):
    # Each grid row and column is an owner, so only item 0 and its duplicate (-1) share two owners.
    grid_size = 60
    edges = [
        (owner, item)
        for item in range(grid_size * grid_size)
        for owner in (item // grid_size, grid_size + item % grid_size)
    ]
    edges = create_df(
        spark, "owner long, item long", [*edges, (0, -1), (grid_size, -1)]
    )
    before = _get_rows_shuffled(spark)
    assert_rows_equal(
        cooccurrence.cosine_neighbours(edges, 5),
        [(0, -1, 2, 1.0, 1), (-1, 0, 2, 1.0, 1)],
    )
    assert (
        0
        < _get_rows_shuffled(spark) - before
        < grid_size * grid_size * (grid_size - 1) / 4
    )


def test_candidates_are_scanned_once_when_top_candidates_resolve_all_items(spark):
    num_items = 250
    edges = create_df(
        spark,
        "owner long, item long",
        [(owner, item) for owner in range(2) for item in range(num_items)],
    )
    before = _get_rows_read(spark)
    assert_rows_equal(
        cooccurrence.cosine_neighbours(edges, 1),
        [(item, int(item == 0), 2, 1.0, 1) for item in range(num_items)],
    )
    assert 0 < _get_rows_read(spark) - before < 1.5 * num_items * (num_items - 1)


def test_co_liked_wines_deduplicates_likes_and_ignores_nulls(spark):
    schema = "userid long, wineid long, rating double"
    likes = [(user, wine, 4.0) for user in (1, 2, None) for wine in (10, 20, None)]
    ratings = create_df(spark, schema, [*likes, *likes, (3, 10, None), (3, 20, 3.5)])
    assert_rows_equal(
        find_co_liked_wines(ratings), [(10, 1, 20, 2, 1.0), (20, 1, 10, 2, 1.0)]
    )
    assert_rows_equal(find_co_liked_wines(create_df(spark, schema, [])), [])


def _write_wines_and_ratings(
    data_dir: Path, wines: list[dict], rating_rows: list[tuple], **extra_tables: list
) -> str:
    """Write the wines and (userid, wineid, rating) rows to ``data_dir`` and return its path."""
    ratings = [
        dict(zip(("ratingid", "userid", "wineid", "rating"), (key, *row)))
        for key, row in enumerate(rating_rows)
    ]
    pictures = samples.TABLES["pairing_pictures"]
    return write_tables(
        data_dir,
        wines=wines,
        ratings=ratings,
        pairing_pictures=pictures,
        **extra_tables,
    )


def test_personal_top5_does_not_shuffle_irrelevant_ratings(spark, tmp_path):
    rating_rows = [(user, wine, 2.0) for user in range(200) for wine in range(100, 200)]
    rating_rows += [(user, user % 100, 5.0) for user in range(200)]
    data_dir = _write_wines_and_ratings(
        tmp_path, [samples.wine(wine) for wine in range(200)], rating_rows
    )
    before = _get_rows_shuffled(spark)
    assert_matches_sql(
        QUERIES["personal_top5"](spark, data_dir), "personal_top5", data_dir
    )
    assert 0 < _get_rows_shuffled(spark) - before < len(rating_rows) / 4


@pytest.mark.parametrize("paths", ["spark", "as_if_large"])
def test_personal_top5_skips_any_number_of_already_rated_wines(
    spark, tmp_path, request, paths
):
    request.getfixturevalue(paths)
    # User n has rated the top n reds, and every user has also rated the top white.
    wines = [
        samples.wine(wine, type="Red" if wine < 60 else "White") for wine in range(70)
    ]
    rating_rows = [
        (user, wine, 4.0) for user in range(61) for wine in (*range(user), 60)
    ]
    data_dir = _write_wines_and_ratings(tmp_path, wines, rating_rows)
    assert_matches_sql(
        QUERIES["personal_top5"](spark, data_dir), "personal_top5", data_dir
    )


def test_personal_top5_treats_null_ratings_as_seen_and_deduplicates_likes(
    spark, tmp_path
):
    wines = [
        samples.wine(wine, type="Red" if wine < 3 else "White")
        for wine in (1, 2, 3, 4, 5, 6, 6)
    ]
    rating_rows = [
        *[(1, 1, 5.0)] * 3,
        (1, 3, 4.0),
        (1, 4, 4.0),
        (1, 5, None),
        (1, None, 5.0),
        (2, 1, 1.0),
    ]
    rating_rows += [(None, wine, 4.5) for wine in range(1, 7)]
    recommendations = QUERIES["personal_top5"](
        spark, _write_wines_and_ratings(tmp_path, wines, rating_rows)
    )
    assert_rows_equal(
        recommendations.drop("country"),
        [(1, 1, "White", 6, 4.5), (1, 2, "White", 6, 4.5)],
    )


def test_incremental_refresh_scans_catalogue_once_each_for_wines_and_regions(
    spark, tmp_path, store
):
    def wine(wineid: int | None, regionid: int | None, regionname: str | None) -> dict:
        return samples.wine(wineid, regionid=regionid, regionname=regionname)

    unchanged = [samples.wine(wineid, harmonize=None) for wineid in range(100, 5_100)]
    edge_cases = [
        wine(1, 1, "Left"),
        wine(1, 2, "Too"),
        wine(2, 3, "Kept"),
        wine(None, 1, "Keyless"),
        wine(3, None, "Lost"),
    ]
    updates = [
        wine(1, 3, "New"),
        wine(3, 4, None),
        wine(4, None, "Found"),
        wine(None, 5, "Refused"),
    ]
    incoming = {
        "incoming_wines": [
            samples.make_submission(*arrival) for arrival in enumerate(updates)
        ]
        * 2,
        # This upsert reassigns wine 2's only rating to wine 1.
        "incoming_ratings": [samples.make_submission(1, samples.rating(0, 1, 5.0))],
    }
    tables = ParquetTables(
        spark,
        _write_wines_and_ratings(
            tmp_path / "data", [*unchanged, *edge_cases], [(1, 2, 4.0)], **incoming
        ),
    )
    mart = Database(spark, unique_name("mart"))
    incremental.initialize_mart(tables, store, mart)
    before = _get_rows_read(spark)
    incremental.update_mart(
        store,
        {spec.name: tables.read(spec.incoming) for spec in SUBMITTED_TABLES},
        mart,
        "first",
    )
    rows_read = _get_rows_read(spark) - before

    assert_rows_equal(
        mart.read(PUBLISHED["wines"]).select("WineID", "Avg_Rating"), [(1, 5.0)]
    )
    assert_rows_equal(
        mart.read(PUBLISHED["regions"]),
        [(1, "Keyless"), (3, "Kept"), (3, "New"), (10, "Colline")],
    )
    assert_rows_equal(
        store.quarantine(PUBLISHED["regions"].name).read(), [(4, None), (None, "Found")]
    )
    assert 0 < rows_read < 2.5 * len(unchanged)
