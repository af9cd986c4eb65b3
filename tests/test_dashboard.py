"""Tests for mart and dashboard business rules, using the hand-written sample catalogue."""

from __future__ import annotations

import pytest

from cellarmart.plans.dashboard import DashboardWines
from cellarmart.queries import dashboard, mart, steps
from cellarmart.sources.tables import ParquetTables
from tests import samples
from tests.support import assert_rows_equal


@pytest.fixture
def shelf(spark, sample_dir) -> DashboardWines:
    return DashboardWines.from_source(ParquetTables(spark, sample_dir))


def test_surrogate_keys_follow_first_occurrence_with_gaps_for_labels_without_pictures(
    spark, sample_dir
):
    labels = [
        row.Harmonize
        for row in steps.surrogate_keys(spark, sample_dir)
        .orderBy("HarmonizeID")
        .collect()
    ]
    assert labels[:6] == [
        "Roast Goose",
        "Braised Oxtail",
        "Cold Cuts",
        "Soufflé",
        None,
        "Chef's Pie",
    ]
    keys = sorted(
        row.HarmonizeID - 1_000_000
        for row in mart.pairing_dimension(spark, sample_dir).collect()
    )
    assert keys == [1, 2, 4, 6, 7, 8]


def test_bridge_table_keeps_duplicates_and_unrated_wines(spark, sample_dir):
    bridge_df = (
        mart.bridge_table(spark, sample_dir)
        .filter("WineID IN (3, 4, 5)")
        .select("WineID", "HarmonizeID")
    )
    assert_rows_equal(
        bridge_df, [(4, 1_000_006), (4, 1_000_007), (4, 1_000_007), (5, 1_000_001)]
    )


def test_card_aggregates_count_each_wine_once_regardless_of_pairings(spark, sample_dir):
    card = dashboard.selected_wine(spark, sample_dir).filter("pickid = 1")
    assert_rows_equal(
        card.select("wine_url", "wine_count", "avg_abv", "avg_rating"),
        [(None, 2, 13.0, (4.98 + 3.0) / 2)],
    )


def test_filters_apply_before_ranking_and_ties_break_by_lowest_id(shelf):
    assert_rows_equal(shelf.best(1).wines.select("wineid"), [(samples.BIG_ID,)])
    assert_rows_equal(
        shelf.filtered(pairing="Roast Goose")
        .best(1)
        .wines.select("wineid", "avg_rating"),
        [(1, 4.25)],
    )
    assert_rows_equal(
        shelf.filtered(wine_type="White").best(1).wines.select("wineid", "avg_rating"),
        [(2, 4.25)],
    )


def test_pairing_filter_restricts_pairings_of_top_wine(shelf):
    assert_rows_equal(
        shelf.filtered("Montrevia").best(1).foods(),
        [("Chef's Pie", "p4"), ("Oysters", "p6")],
    )
    assert_rows_equal(
        shelf.filtered("Montrevia", pairing="Oysters").best(1).foods(),
        [("Oysters", "p6")],
    )
    assert_rows_equal(
        shelf.filtered(pairing="Chef's Pie").best(1).countries(), [("Montrevia",)]
    )


def test_region_with_two_names_produces_two_cards_per_wine(spark, sample_dir):
    cards = dashboard.top5_wines(
        spark, sample_dir, country=None, wine_type="White", pairing=None
    )
    expected = [(1, "Bruma", "Colline"), (2, "Bruma", "Colline Alte")]
    assert_rows_equal(cards.select("position", "winename", "regionname"), expected)
