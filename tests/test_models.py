"""Tests that evaluate models on held-out data and check for data leakage."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime
from itertools import islice
from statistics import fmean
from string import ascii_lowercase

import numpy as np
import pytest

from cellarmart.models import entries, matching, recommender, traits
from cellarmart.models.matching import match_catalogues
from cellarmart.queries import learning
from cellarmart.schemas import WINERIES, WINES
from tests import brute_force, samples
from tests.support import assert_rows_equal, create_df, load, write_tables

CUTOFF = datetime.fromisoformat(learning.CUTOFF)


def _rmse(pairs) -> float:
    return fmean((label - prediction) ** 2 for label, prediction in pairs) ** 0.5


def _solve_ridge(data_dir: str) -> list[tuple]:
    ratings = brute_force.drop_nulls(
        load(data_dir, "ratings"), "userid", "wineid", "rating"
    )
    terms = sorted(
        {(id_col, row[id_col]) for row in ratings for id_col in ("userid", "wineid")}
    )
    term_index = {term: index for index, term in enumerate(terms)}
    design = np.zeros((len(ratings), len(terms)))
    for index, row in enumerate(ratings):
        design[
            index,
            [term_index["userid", row["userid"]], term_index["wineid", row["wineid"]]],
        ] = 1
    labels = np.array([row["rating"] for row in ratings])
    biases = np.linalg.solve(
        design.T @ design + 10 * np.eye(len(terms)), design.T @ (labels - labels.mean())
    )
    return [
        (
            wine,
            len(rows),
            fmean(row["rating"] for row in rows),
            labels.mean() + biases[term_index["wineid", wine]],
        )
        for wine, rows in brute_force.group_by(
            ratings, lambda row: row["wineid"]
        ).items()
    ]


def test_bias_adjusted_ratings_match_ridge_solution(spark, small_dir):
    assert_rows_equal(
        learning.bias_adjusted_ratings(spark, small_dir),
        _solve_ridge(small_dir),
        tolerance=1e-6,
    )


def test_bias_adjusted_ratings_match_ridge_solution_with_salted_keys(
    spark, sample_dir, as_if_large
):
    assert_rows_equal(
        learning.bias_adjusted_ratings(spark, sample_dir),
        _solve_ridge(sample_dir),
        tolerance=1e-6,
    )


def test_rating_predictions_beat_training_mean_baseline(spark, medium_dir):
    ratings = brute_force.drop_nulls(
        load(medium_dir, "ratings"), "userid", "wineid", "rating", "date"
    )
    train_mean = fmean(row["rating"] for row in ratings if row["date"] < CUTOFF)
    predictions = learning.rating_prediction(spark, medium_dir).collect()
    assert sorted(row.ratingid for row in predictions) == sorted(
        row["ratingid"] for row in ratings if row["date"] >= CUTOFF
    )
    assert all(1 <= row.prediction <= 5 for row in predictions)
    assert len(
        {(row.userid, row.wineid, row.prediction) for row in predictions}
    ) == len({row[1:3] for row in predictions})
    assert _rmse(row[3:] for row in predictions) <= 0.8 * _rmse(
        (row.rating, train_mean) for row in predictions
    )


def _get_training_histories(data_dir: str) -> dict[int, set[int]]:
    ratings = brute_force.drop_nulls(
        load(data_dir, "ratings"), "userid", "wineid", "rating", "date"
    )
    by_user = brute_force.group_by(
        (row for row in ratings if row["date"] < CUTOFF), lambda row: row["userid"]
    )
    return {user: {row["wineid"] for row in rows} for user, rows in by_user.items()}


def _check_recommendations(
    recommendations: list, histories: dict[int, set[int]]
) -> None:
    train_wines = set().union(*histories.values())
    by_user = brute_force.group_by(sorted(recommendations), lambda row: row.userid)
    assert set(by_user) <= set(histories)
    for user, rated in histories.items():
        rows, expected_count = by_user[user], min(5, len(train_wines) - len(rated))
        assert [row.position for row in rows] == list(range(1, expected_count + 1))
        assert (
            len(
                {
                    row.wineid
                    for row in rows
                    if row.wineid in train_wines and row.wineid not in rated
                }
            )
            == expected_count
        )
        assert [row.affinity for row in rows] == sorted(
            (row.affinity for row in rows), reverse=True
        )


def test_recommendations_beat_popularity_baseline(spark, medium_dir):
    histories = _get_training_histories(medium_dir)
    recommendations = learning.user_recommendations(spark, medium_dir).collect()
    _check_recommendations(recommendations, histories)
    user_counts = Counter(wine for rated in histories.values() for wine in rated)
    popular = sorted(user_counts, key=lambda wine: (-user_counts[wine], wine))
    holdout_positives = {
        (row["userid"], row["wineid"])
        for row in brute_force.drop_nulls(load(medium_dir, "ratings"), "rating", "date")
        if row["date"] >= CUTOFF and row["rating"] >= 4 and row["wineid"] != popular[0]
    }
    baseline = {
        (user, wine)
        for user, rated in histories.items()
        for wine in islice((w for w in popular if w not in rated), 5)
    }
    assert len(
        {(row.userid, row.wineid) for row in recommendations} & holdout_positives
    ) >= 2 * len(baseline & holdout_positives)


def test_recommends_remaining_wines_when_user_has_rated_nearly_all(spark, sample_dir):
    _check_recommendations(
        learning.user_recommendations(spark, sample_dir).collect(),
        _get_training_histories(sample_dir),
    )


def test_score_estimates_beat_training_mean_baseline(spark, medium_dir):
    predictions = learning.unrated_wine_scores(spark, medium_dir).collect()
    scores = brute_force.scores(medium_dir)
    ids = [wine["wineid"] for wine in load(medium_dir, "wines")]
    expected_splits = [
        "unrated" if wine not in scores else "train" if wine % 5 else "test"
        for wine in ids
    ]
    assert_rows_equal(
        [row[:3] for row in predictions],
        zip(ids, expected_splits, map(scores.get, ids)),
    )
    assert all(1 <= row.estimate <= 5 for row in predictions)
    splits = brute_force.group_by(predictions, lambda row: row.usage)
    train_mean = fmean(row.avg_rating for row in splits["train"])
    assert _rmse(row[2:] for row in splits["test"]) <= 0.9 * _rmse(
        (row.avg_rating, train_mean) for row in splits["test"]
    )


def test_body_predictions_beat_majority_class_baseline(spark, medium_dir):
    predictions = learning.missing_body_fill(spark, medium_dir).collect()
    source_bodies = [
        (wine["wineid"], wine["body"]) for wine in load(medium_dir, "wines")
    ]
    assert_rows_equal([(row.wineid, row.body) for row in predictions], source_bodies)
    splits = brute_force.group_by(predictions, lambda row: row.usage)
    class_counts = Counter(row.body for row in splits["train"])
    assert splits["missing"] and {row.predicted_body for row in predictions} <= set(
        class_counts
    )
    baseline_accuracy = fmean(
        row.body == class_counts.most_common(1)[0][0] for row in splits["test"]
    )
    assert (
        fmean(row.body == row.predicted_body for row in splits["test"])
        >= baseline_accuracy + 0.3
    )


def test_pairing_suggestions_beat_popularity_baseline(spark, medium_dir):
    suggestions = learning.pairing_suggestions(spark, medium_dir).collect()
    pairings = brute_force.pairings(medium_dir)
    target_wines = {
        wine: "test" if pairings[wine] else "unpaired"
        for wine in pairings
        if wine % 5 == 0 or not pairings[wine]
    }
    assert_rows_equal(
        [row[:3] for row in suggestions],
        [(*wine, position) for wine in target_wines.items() for position in (1, 2, 3)],
    )
    assert len({(row.wineid, row.pairing) for row in suggestions}) == len(suggestions)
    top_pairings = dict(
        Counter(
            pairing
            for wine in pairings
            if wine not in target_wines
            for pairing in pairings[wine]
        ).most_common(3)
    )
    baseline_hits = sum(
        len(pairings[wine].intersection(top_pairings)) for wine in target_wines
    )
    assert (
        sum(row.pairing in pairings[row.wineid] for row in suggestions)
        >= 1.5 * baseline_hits
    )


def test_style_clusters_are_compact_and_converged(spark, medium_dir):
    assignments = learning.wine_style_clusters(spark, medium_dir).collect()
    pairings = brute_force.pairings(medium_dir)
    assert_rows_equal(
        [row[:2] for row in assignments],
        [
            (wine, len(wine_pairings))
            for wine, wine_pairings in pairings.items()
            if wine_pairings
        ],
    )
    assert len({(pairings[row.wineid], row.styleid) for row in assignments}) == len(
        {pairings[row.wineid] for row in assignments}
    )
    vocabulary = sorted(frozenset().union(*pairings.values()))
    points = np.array(
        [
            [pairing in pairings[row.wineid] for pairing in vocabulary]
            for row in assignments
        ],
        dtype=float,
    )
    cluster_ids = np.array([row.styleid - 1 for row in assignments])
    assert set(cluster_ids) == set(range(12))
    distances = np.stack(
        [
            ((points - points[cluster_ids == cluster_id].mean(0)) ** 2).sum(1)
            for cluster_id in range(12)
        ],
        axis=1,
    )
    assigned_distances = distances[np.arange(len(assignments)), cluster_ids]
    assert [row.distance for row in assignments] == pytest.approx(
        assigned_distances, abs=1e-9
    )
    assert np.mean(assigned_distances <= distances.min(1)) >= 0.98
    assert assigned_distances.sum() <= 0.75 * ((points - points.mean(0)) ** 2).sum()


def _perturb_holdout_labels(data_dir: str, query_name: str) -> dict[str, list[dict]]:
    tables = {
        table: load(data_dir, table)
        for table in ("wines", "ratings", "pairing_pictures")
    }
    pairings = brute_force.pairings(data_dir)
    for row in brute_force.drop_nulls(tables["ratings"], "wineid", "rating", "date"):
        if (
            row["wineid"] % 5 == 0
            if query_name == "unrated_wine_scores"
            else row["date"] >= CUTOFF
        ):
            row["rating"] = 6 - row["rating"]
    for wine in (wine for wine in tables["wines"] if wine["wineid"] % 5 == 0):
        if query_name == "missing_body_fill" and wine["body"]:
            wine["body"] = "Other"
        if query_name == "pairing_suggestions" and pairings[wine["wineid"]]:
            wine["harmonize"] = "['Olives']"
    return tables


def test_holdout_labels_do_not_leak_into_predictions(
    spark, small_dir, tmp_path, side_by_side
):
    label_columns = {
        "rating_prediction": ["rating"],
        "user_recommendations": [],
        "unrated_wine_scores": ["avg_rating"],
        "missing_body_fill": ["body"],
        "pairing_suggestions": [],
    }

    def assert_no_leakage(query_name: str) -> None:
        perturbed_dir = write_tables(
            tmp_path / query_name, **_perturb_holdout_labels(small_dir, query_name)
        )
        original_df, perturbed_df = (
            getattr(learning, query_name)(spark, data_dir).drop(
                *label_columns[query_name]
            )
            for data_dir in (small_dir, perturbed_dir)
        )
        assert_rows_equal(original_df, perturbed_df.collect(), tolerance=1e-7)

    side_by_side(assert_no_leakage, label_columns)


def test_models_handle_single_training_wine(spark, tmp_path):
    wines = [
        samples.wine(1),
        {"wineid": 2},
        samples.wine(5, grapes="['Unseen'", body="Slender"),
    ]
    tables = {**samples.TABLES, "wines": wines, "ratings": [samples.rating(1, 1, 4.0)]}
    data_dir = write_tables(tmp_path, **tables)
    assert {
        row.predicted_body
        for row in learning.missing_body_fill(spark, data_dir).collect()
    } == {"Broad"}
    assert {
        row.estimate for row in learning.unrated_wine_scores(spark, data_dir).collect()
    } == {4.0}
    assert (
        len(
            {
                (row.wineid, row.pairing)
                for row in learning.pairing_suggestions(spark, data_dir).collect()
            }
        )
        == 6
    )
    assert_rows_equal(
        learning.wine_style_clusters(spark, data_dir), [(1, 1, 1, 0.0), (5, 1, 1, 0.0)]
    )


def test_predict_bodies_handles_many_classes(spark):
    wines = [
        samples.wine(i, body=f"b{i // 5}", grapes=f"['g{i // 5}']")
        for i in range(1_500)
    ]
    assert all(
        row.predicted_body == row.body
        for row in entries.predict_bodies(create_df(spark, WINES, wines)).collect()
    )


def test_rarest_trait_affects_estimate_when_traits_share_feature_indices(
    spark, monkeypatch
):
    monkeypatch.setattr(traits, "OWN_FEATURES", 8)
    wines = [
        samples.wine(i, wineryid=None, grapes="['Rare']" if i < 2 else "[]")
        for i in range(30)
    ]
    scores = create_df(
        spark, "wineid long, avg_rating double", enumerate([5.0] * 2 + [3.0] * 28)
    )
    predictions = (
        entries.estimate_scores(create_df(spark, WINES, wines), scores)
        .sort("wineid")
        .collect()
    )
    assert (
        predictions[0].usage == predictions[5].usage == "test"
        and predictions[0].estimate > predictions[5].estimate + 0.01
    )


@pytest.mark.parametrize(
    "name", ["missing_body_fill", "unrated_wine_scores", "wine_style_clusters"]
)
def test_raises_when_model_does_not_converge(spark, small_dir, monkeypatch, name):
    monkeypatch.setattr(traits, "MAX_ITERATIONS", 2)
    with pytest.raises(RuntimeError, match="did not converge"):
        getattr(learning, name)(spark, small_dir)


def test_top_k_by_affinity_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    user_factors = (
        rng.random((40, 13)) * (rng.random((40, 13)) < 0.3)
        + np.eye(40, 13)[np.arange(40) % 13]
    )
    wine_factors = rng.random((300, 13))
    rated_mask = rng.random((40, 300)) < np.linspace(0, 1, 40)[:, None]
    affinities = user_factors @ wine_factors.T
    expected = [
        (user, position, wine, affinities[user, wine])
        for user in range(40)
        for position, wine in enumerate(
            [w for w in np.argsort(-affinities[user]) if not rated_mask[user, w]][:5],
            start=1,
        )
    ]
    recommendations = recommender.top_k_by_affinity(
        create_df(
            spark,
            "userid long, weights array<double>",
            enumerate(user_factors.tolist()),
        ),
        create_df(
            spark,
            "wineid long, appeals array<double>",
            enumerate(wine_factors.tolist()),
        ),
        create_df(spark, "userid long, wineid long", np.argwhere(rated_mask).tolist()),
        5,
    )
    assert_rows_equal(recommendations, expected)


def _misspell(name: str, rng: random.Random) -> str:
    """Uppercase a name, reverse its words or add a typo to simulate a second catalogue's spelling."""
    index = rng.randrange(len(name) - 1)
    reordered = " ".join(reversed(name.split()))
    typos = [
        name[:index] + name[index + 1 :],
        name[:index] + "x" + name[index + 1 :],
        name[:index] + "e" + name[index:],
    ]
    return rng.choice([name.upper(), reordered, *typos])


def test_matching_has_high_precision_and_recall_on_misspelled_wines(
    spark, medium_dir, tmp_path
):
    rng, id_offset = random.Random(1), 10**9
    wines, wineries = load(medium_dir, "wines"), load(medium_dir, "wineries")
    name_counts = Counter((wine["winename"], wine["wineryid"]) for wine in wines)
    wines = [
        wine
        for wine in brute_force.drop_nulls(wines, "wineryid")
        if name_counts[wine["winename"], wine["wineryid"]] == 1
    ]
    wines = [wine for wine in wines if wine["winename"]]
    stored = wines[: len(wines) * 2 // 3]
    incoming = wines[len(wines) // 3 :]
    misspelled = [
        wine
        | {
            "wineid": wine["wineid"] + id_offset,
            "wineryid": wine["wineryid"] + id_offset,
        }
        | {"winename": _misspell(wine["winename"], rng)}
        | rng.choice([{}, {"abv": 9.9}, {"harmonize": None}, {"regionname": None}])
        for wine in incoming
    ]
    incoming_wineries = [
        winery | {"wineryid": winery["wineryid"] + id_offset, "website": None}
        for winery in wineries
    ]
    pages = samples.make_pages(("wine", misspelled), ("wineries", incoming_wineries))
    data_dir = write_tables(
        tmp_path, wines=stored, wineries=wineries, extract_pages=pages
    )
    matches = learning.catalog_matching(spark, data_dir).collect()
    true_positives = sum(
        row.offered_wineid - id_offset == row.wineid for row in matches
    )
    assert len({row.offered_wineid for row in matches}) == len(matches)
    assert true_positives >= 0.97 * len(matches)
    assert true_positives >= 0.97 * (len(stored) + len(incoming) - len(wines))


def test_matching_searches_large_blocks_and_accounts_for_winery(spark):
    wineries = [(1, "Clos Monte", "monte.example"), (2, "Hof Sud", None)]
    mismatched_fields = {
        "type": "White",
        "grapes": "['Blanc']",
        "body": "Slender",
        "vintages": "[1999]",
    }
    same_name_wines = [
        samples.wine(i, winename="Alba", wineryid=1, **mismatched_fields)
        for i in range(20)
    ]
    stored = [
        *same_name_wines,
        samples.wine(20, winename="Alba", wineryid=1),
        samples.wine(21, winename="Bruma", wineryid=2),
    ]
    incoming_wineries = [
        (7, "MONTE, Clos", None),
        (8, "United Growers", None),
        (9, "Rival Estate", "rival.example"),
    ]
    incoming = [
        samples.wine(70, winename="ALBA", wineryid=7, abv=14.0, regionname=None),
        samples.wine(80, winename="Bruma", wineryid=8),
        samples.wine(90, winename="Bruma", wineryid=9),
    ]
    tables = zip((WINES, WINERIES) * 2, (incoming, incoming_wineries, stored, wineries))
    matches = match_catalogues(*(create_df(spark, spec, rows) for spec, rows in tables))
    assert_rows_equal(matches.select("offered_wineid", "wineid"), [(70, 20), (80, 21)])


def test_matching_prefers_exact_match_over_fifty_near_duplicates(spark):
    near_duplicates = [
        samples.wine(i, winename="Alba", abv=13.1 + i / 100) for i in range(50)
    ]
    stored = [
        *near_duplicates,
        samples.wine(50, winename="Alba"),
        samples.wine(51, winename="Alba"),
    ]
    tables = zip(
        (WINES, WINERIES) * 2,
        ([stored[-1]], [(100, "Monte", None)], stored, [(100, "Monte", None)]),
    )
    matches = match_catalogues(*(create_df(spark, spec, rows) for spec, rows in tables))
    assert_rows_equal(
        matches.select("offered_wineid", "wineid", "match_score"), [(51, 50, 1.0)]
    )


def test_blocking_prunes_pairs_that_share_only_descriptive_attributes(
    spark, monkeypatch
):
    pair_counts = []
    candidate_pairs = matching.candidate_pairs
    rng = random.Random(2)

    def candidate_pairs_spy(*args):
        pair_counts.append(candidate_pairs(*args).count())
        return candidate_pairs(*args)

    def make_catalogue(size: int) -> list:
        names = ["".join(rng.choices(ascii_lowercase, k=24)) for _ in range(size)]
        wines = [
            samples.wine(i, winename=name[:8], wineryid=i)
            for i, name in enumerate(names)
        ]
        return [
            create_df(spark, WINES, wines),
            create_df(spark, WINERIES, zip(range(size), names, names)),
        ]

    monkeypatch.setattr(matching, "candidate_pairs", candidate_pairs_spy)
    for size in 1_000, 2_000:
        assert match_catalogues(*make_catalogue(size), *make_catalogue(size)).isEmpty()
    assert pair_counts[1] <= 2 * pair_counts[0] + 10
