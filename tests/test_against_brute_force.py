"""Tests for iterative and approximate reports against brute-force Python implementations."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations, product

import pytest

from cellarmart.operators import cover
from cellarmart.queries import reports
from tests import brute_force
from tests.support import assert_rows_equal, load


@pytest.fixture(params=["medium_dir", "sample_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def _greedy_lists(data_dir: str) -> list[tuple]:
    rows = []
    for country, wines in brute_force.group_by(
        brute_force.get_dashboard_wines(data_dir), lambda wine: wine["country"]
    ).items():
        covered, position = set(), 0
        while any(wine["pairings"] - covered for wine in wines):
            best = max(
                wines,
                key=lambda wine: (
                    len(wine["pairings"] - covered),
                    wine["score"],
                    -wine["wineid"],
                ),
            )
            newly_covered = best["pairings"] - covered
            covered |= newly_covered
            position += 1
            rows.append(
                (
                    country,
                    position,
                    best["wineid"],
                    best["score"],
                    len(newly_covered),
                    len(covered),
                )
            )
    return rows


def test_pairing_cover_matches_greedy_set_cover(spark, folder):
    assert_rows_equal(reports.pairing_cover(spark, folder), _greedy_lists(folder))


def test_pairing_cover_handles_groups_too_large_for_one_row(
    spark, small_dir, monkeypatch
):
    monkeypatch.setattr(cover, "MAX_OFFERS_PER_ROW", 20)
    assert_rows_equal(reports.pairing_cover(spark, small_dir), _greedy_lists(small_dir))


def test_finds_all_frequent_itemsets(spark, folder):
    baskets = [
        sorted(foods) for foods in brute_force.pairings(folder).values() if foods
    ]
    counts = Counter(
        itemset
        for basket in baskets
        for size in range(2, len(basket) + 1)
        for itemset in combinations(basket, size)
    )
    expected = [
        (" | ".join(itemset), len(itemset), count, count / len(baskets))
        for itemset, count in counts.items()
        if count >= 5 and count * 100 >= len(baskets)
    ]
    assert_rows_equal(reports.frequent_pairing_sets(spark, folder), expected)


def test_walk_scores_match_ten_personalized_pagerank_iterations(spark, folder):
    likes = brute_force.get_liked_pairs(folder)
    wine_degrees = Counter(wine for _, wine in likes)
    user_degrees = Counter(user for user, _ in likes)
    oyster_wines = {
        wine["wineid"]
        for wine in load(folder, "wines")
        if "Oysters" in brute_force.items(wine["harmonize"])
    }
    seeds = oyster_wines.intersection(wine_degrees)
    scores = initial_scores = {
        wine: (wine in seeds) / len(seeds) for wine in wine_degrees
    }
    for _ in range(10):
        user_mass, wine_mass = defaultdict(float), defaultdict(float)
        for user, wine in likes:
            user_mass[user] += scores[wine] / wine_degrees[wine]
        for user, wine in likes:
            wine_mass[wine] += user_mass[user] / user_degrees[user]
        scores = {
            wine: 0.85 * wine_mass[wine] + 0.15 * initial_scores[wine]
            for wine in wine_degrees
        }
    expected = [(wine, wine in seeds, scores[wine]) for wine in wine_degrees]
    assert_rows_equal(
        reports.pairing_walk_scores(spark, folder), expected, tolerance=1e-13
    )


def test_approx_similar_wines_have_exact_jaccard_scores_and_match_counts(spark, folder):
    features = {
        wine["wineid"]: {
            (column, item)
            for column in ("grapes", "harmonize")
            for item in brute_force.items(wine[column])
        }
        for wine in load(folder, "wines")
    }
    similarities = {}
    for left, right in combinations([wine for wine in features if features[wine]], 2):
        intersection_size = len(features[left] & features[right])
        if intersection_size and 5 * intersection_size >= 3 * (
            union_size := len(features[left] | features[right])
        ):
            similarities[left, right] = similarities[right, left] = (
                intersection_size / union_size
            )
    actual = reports.approx_similar_wines(spark, folder).collect()
    assert len({(row.wineid, row.other_wineid) for row in actual}) == len(actual)
    assert all(
        similarities[row.wineid, row.other_wineid] == row.similarity for row in actual
    )
    expected_counts = {
        wine: min(count, 5)
        for wine, count in Counter(wine for wine, _ in similarities).items()
    }
    assert Counter(row.wineid for row in actual) == expected_counts


def test_approx_raters_are_within_tolerance_and_rating_counts_are_exact(spark, folder):
    pairings = brute_force.pairings(folder)
    ratings = brute_force.drop_nulls(load(folder, "ratings"), "userid", "rating")
    ratings_by_wine = brute_force.group_by(ratings, lambda row: row["wineid"])
    raters = defaultdict(list)
    for wine in brute_force.drop_nulls(load(folder, "wines"), "country", "type"):
        if pairings[wine["wineid"]] and wine["wineid"] in ratings_by_wine:
            for facet_key in product(
                (wine["country"], None),
                (wine["type"], None),
                (*pairings[wine["wineid"]], None),
            ):
                raters[facet_key] += [
                    row["userid"] for row in ratings_by_wine[wine["wineid"]]
                ]
    actual = reports.approx_raters_by_facet(spark, folder).collect()
    assert_rows_equal(
        [row[:4] for row in actual],
        [(*facet_key, len(users)) for facet_key, users in raters.items()],
    )
    for row in actual:
        assert row.approx_raters == pytest.approx(len(set(raters[row[:3]])), rel=0.05)


def test_approx_percentiles_are_observed_scores_within_rank_tolerance(spark, folder):
    scores = brute_force.scores(folder)
    scores_by_country = defaultdict(list)
    for wine in brute_force.drop_nulls(load(folder, "wines"), "country"):
        if wine["wineid"] in scores:
            for country in (wine["country"], None):
                scores_by_country[country].append(scores[wine["wineid"]])
    actual = reports.approx_score_quantiles(spark, folder).collect()
    assert_rows_equal(
        [row[:2] for row in actual],
        [(country, len(group)) for country, group in scores_by_country.items()],
    )
    for row, percentile in product(actual, (25, 50, 75, 90, 99)):
        sorted_scores = sorted(scores_by_country[row.country])
        value = row[f"p{percentile}"]
        assert value in sorted_scores
        assert (
            bisect_left(sorted_scores, value)
            <= (percentile / 100 + 0.005) * len(sorted_scores) + 1
        )
        assert (
            bisect_right(sorted_scores, value)
            >= (percentile / 100 - 0.005) * len(sorted_scores) - 1
        )
