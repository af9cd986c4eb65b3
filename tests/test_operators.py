"""Tests for table operators on skewed data, forcing the code paths used for large tables."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import permutations
from math import sqrt

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from cellarmart.operators import cooccurrence, joins, probing, ranking
from cellarmart.operators.components import connected_components_by_trait
from cellarmart.operators.constraints import conform_to_schema
from cellarmart.operators.jaccard import jaccard_neighbours
from cellarmart.operators.spans import near_ids
from cellarmart.schemas import WINERIES
from tests.brute_force import group_by
from tests.support import assert_rows_equal, create_df

pytestmark = pytest.mark.usefixtures("as_if_large")

LINKS_SCHEMA = "owner long, item long"
FEATURES_SCHEMA = "item long, features array<string>"


@pytest.fixture
def chance() -> random.Random:
    return random.Random(5)


@pytest.fixture
def skewed(chance) -> list[tuple]:
    """Return (id, key, value) rows where about a third share one hot key and a sixth have a null key."""
    keys = [0, 0, None, *([-1] * 3)]
    sampled_keys = (chance.choice(keys) for _ in range(600))
    return [
        (row_id, chance.randint(1, 150) if key == -1 else key, chance.randint(0, 20))
        for row_id, key in enumerate(sampled_keys)
    ]


@pytest.fixture
def rows(spark, skewed):
    return create_df(spark, "id long, key long, value long", skewed).repartition(5)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_regular_join(spark, rows, how):
    labels = [(0, "a"), (0, "b"), (None, "c"), *((key, "d") for key in range(1, 99))]
    lookup_df = create_df(spark, "key int, label string", labels)
    assert_rows_equal(
        joins.skew_join(rows, lookup_df, "key", how),
        rows.join(lookup_df, "key", how).collect(),
    )


def test_skew_join_spreads_hot_and_null_keys_across_partitions(spark, rows):
    joined_df = joins.skew_join(rows, spark.range(200).toDF("key"), "key", "left")
    partitions_by_key = group_by(
        joined_df.select("key", spark_partition_id()).collect(), lambda row: row.key
    )
    assert (
        len(set(partitions_by_key[0])) >= 6 and len(set(partitions_by_key[None])) >= 6
    )


def test_skew_join_rejects_full_outer_join(rows):
    with pytest.raises(ValueError):
        joins.skew_join(rows, rows, "key", "full")


def test_null_safe_join_matches_null_keys(spark, rows, skewed):
    lookup_df = create_df(spark, "key long, label string", [(None, "none"), (0, "hot")])
    expected = [
        (*row, "hot" if row[1] == 0 else "none") for row in skewed if not row[1]
    ]
    assert_rows_equal(joins.null_safe_join(rows, lookup_df, ["key"]), expected)


def test_repeated_join_shuffles_only_lookup_side(spark, rows):
    lookup_df = spark.range(100).toDF("key")
    with joins.repeated_join(rows, "key") as join:
        joined_df = join(lookup_df)
        assert_rows_equal(joined_df, rows.join(lookup_df, "key").collect())
        plan = joined_df._jdf.queryExecution().executedPlan().toString()
    assert (
        "Exchange"
        not in plan[plan.index("SortMergeJoin") : plan.index("InMemoryTableScan")]
    )


def test_global_row_numbers_are_consecutive_across_range_partitions(rows, skewed):
    sorted_rows = sorted(skewed, key=lambda row: (-row[2], row[0]))
    numbered_df = ranking.with_global_row_number(
        rows, [desc("value"), "id"], "number", start=2**40
    )
    assert_rows_equal(
        numbered_df,
        [(*row, row_number) for row_number, row in enumerate(sorted_rows, start=2**40)],
    )


def test_group_row_number_and_top_k_match_window_semantics(rows, skewed):
    groups = group_by(
        sorted(skewed, key=lambda row: (row[2], row[0])), lambda row: row[1]
    ).values()
    expected = [
        (*row, row_number)
        for group in groups
        for row_number, row in enumerate(group, start=1)
    ]
    assert_rows_equal(
        ranking.with_group_row_number(rows, ["key"], ["value", "id"], "number"),
        expected,
    )
    assert_rows_equal(
        ranking.top_k(rows, 2, ["key"], ["value", "id"]),
        [row for row in expected if row[3] <= 2],
    )


def test_ties_share_a_rank_and_leave_a_gap(rows, skewed):
    expected = [
        (*row, 1 + sum(other[2] > row[2] for other in skewed)) for row in skewed
    ]
    assert_rows_equal(ranking.rank_descending(rows, "value", "id", "rank"), expected)


def test_find_first_free_ranks_skips_occupied_ranks(spark, monkeypatch):
    monkeypatch.setattr(ranking, "ROWS_PER_SLICE", 7)
    occupied = {1: set(), 2: {2, 3, 900}, 3: set(range(1, 60)) - {31}}
    owners_df = create_df(
        spark,
        "owner long, taken_count long",
        [(owner, len(ranks)) for owner, ranks in occupied.items()],
    )
    occupied_df = create_df(
        spark,
        "owner long, place long",
        [(owner, rank) for owner in occupied for rank in occupied[owner]],
    )
    expected = {1: [1, 2, 3], 2: [1, 4, 5], 3: [31, 60, 61]}
    assert_rows_equal(
        ranking.find_first_free_ranks(owners_df, occupied_df, ["owner"], 3),
        [
            (owner, rank, position)
            for owner in expected
            for position, rank in enumerate(expected[owner], start=1)
        ],
    )


def test_connected_components_handle_long_chains_and_common_traits(spark, chance):
    chains = [range(40), chance.sample(range(100, 140), 40)]
    edges = [
        (member, f"{chain[0]}/{index + offset}")
        for chain in chains
        for index, member in enumerate(chain)
        for offset in (0, 1)
    ]
    clique = range(200, 300)
    traits_df = create_df(
        spark,
        "member long, trait string",
        [*edges, *((member, "common") for member in clique), (999, "own")],
    )
    expected = [
        (member, min(component))
        for component in (*chains, clique)
        for member in component
        if member != min(component)
    ]
    assert_rows_equal(
        connected_components_by_trait(traits_df, "member", ["trait"], "group"), expected
    )


def _brute_force_nearest_neighbours(links: list[tuple], k: int) -> list[tuple]:
    owners = {
        item: {link[0] for link in item_links}
        for item, item_links in group_by(links, lambda link: link[1]).items()
    }
    pairs = [
        (item, other, overlap, overlap / sqrt(len(owners[item]) * len(owners[other])))
        for item, other in permutations(owners, 2)
        if (overlap := len(owners[item] & owners[other])) >= 2
    ]
    ranked = group_by(
        sorted(pairs, key=lambda pair: (-round(pair[3], 9), pair[1])),
        lambda pair: pair[0],
    ).values()
    return [
        (*pair, position)
        for group in ranked
        for position, pair in enumerate(group[:k], start=1)
    ]


@pytest.fixture
def considered(monkeypatch) -> list[int]:
    """Record the number of candidate pairs in each pass of the cosine similarity search."""
    counts = []
    original_consider = cooccurrence._TopKPairs.consider

    def consider_spy(top_k_pairs, candidates):
        counts.append(candidates.count())
        original_consider(top_k_pairs, candidates)

    monkeypatch.setattr(cooccurrence._TopKPairs, "consider", consider_spy)
    return counts


@pytest.mark.parametrize(
    ("tile_side", "signature_words"), [(1_000, 4), (30, 4), (2, 1)]
)
def test_cosine_neighbours_match_brute_force_across_tile_and_signature_sizes(
    spark, chance, monkeypatch, tile_side, signature_words
):
    monkeypatch.setattr(probing, "TILE_SIDE", tile_side)
    monkeypatch.setattr(cooccurrence, "SIGNATURE_WORDS", signature_words)
    sizes = [110, 80, 60, 40, *(chance.randint(1, 8) for _ in range(90))]
    links = [
        (owner, item)
        for owner, size in enumerate(sizes)
        for item in {0, *chance.sample(range(120), size)}
    ]
    assert_rows_equal(
        cooccurrence.cosine_neighbours(create_df(spark, LINKS_SCHEMA, links), 3),
        _brute_force_nearest_neighbours(links, 3),
    )


def test_cosine_neighbours_are_exact_despite_signature_collisions(spark, monkeypatch):
    monkeypatch.setattr(probing, "TILE_SIDE", 2)
    monkeypatch.setattr(cooccurrence, "SIGNATURE_WORDS", 1)
    # Items 0, 1 and 2 share no high-degree owner, but their signatures collide. Only item 3 shares two owners with item 0.
    links = [
        (owner, item)
        for owner in range(192)
        for item in (owner // 64, 1_000 + owner, 2_000 + owner)
    ]
    links += [
        (owner, item)
        for owner, other in enumerate((1, 2, 3, 3), start=500)
        for item in (0, other)
    ]
    assert_rows_equal(
        cooccurrence.cosine_neighbours(create_df(spark, LINKS_SCHEMA, links), 1),
        _brute_force_nearest_neighbours(links, 1),
    )


def test_cosine_search_prunes_candidates_for_overlapping_high_degree_owners(
    spark, chance, considered
):
    # Items come in groups of three with identical owners, so most similarity scores tie.
    base_links = [
        (owner, base_item)
        for owner in range(200)
        for base_item in chance.sample(range(0, 900, 3), 100)
    ]
    links = [
        (owner, base_item + offset)
        for owner, base_item in base_links
        for offset in range(3)
    ]
    assert_rows_equal(
        cooccurrence.cosine_neighbours(create_df(spark, LINKS_SCHEMA, links), 5),
        _brute_force_nearest_neighbours(links, 5),
    )
    assert sum(considered) < 200 * 300**2 / 50


def test_cosine_search_bounds_candidates_when_two_owners_share_all_items(
    spark, considered
):
    links = [(owner, item) for owner in range(2) for item in range(20_000)]
    expected = [(item, int(item == 0), 2, 1.0, 1) for item in range(20_000)]
    assert_rows_equal(
        cooccurrence.cosine_neighbours(create_df(spark, LINKS_SCHEMA, links), 1),
        expected,
    )
    assert len(considered) == 2 and sum(considered) < 20 * len(links)


def test_jaccard_neighbours_handle_duplicate_small_and_large_sets(spark, chance):
    def drop_random_features(base: range, drop_count: int) -> set[int]:
        return set(base) - set(chance.sample(base, drop_count))

    feature_sets = [
        set(),
        *[{1, 2}] * 40,
        *(set(chance.sample(range(9), chance.randint(1, 7))) for _ in range(80)),
    ]
    feature_sets += [drop_random_features(range(100, 140), 2) for _ in range(30)] + [
        set(range(200, 212)),
        set(range(200, 214)),
    ]
    items_df = create_df(
        spark,
        FEATURES_SCHEMA,
        [(i, list(map(str, features))) for i, features in enumerate(feature_sets)],
    )
    expected_scores = {
        (item, other): len(left & right) / len(left | right)
        for (item, left), (other, right) in permutations(enumerate(feature_sets), 2)
        if 5 * len(left & right) >= 3 * len(left | right)
    }
    actual = jaccard_neighbours(items_df, 5, Fraction(3, 5)).collect()
    assert len({row[:2] for row in actual}) == len(actual) and all(
        expected_scores[row[:2]] == row[2] for row in actual
    )
    expected_counts = {
        item: min(5, count)
        for item, count in Counter(item for item, _ in expected_scores).items()
    }
    assert Counter(row.item for row in actual) == expected_counts


def test_jaccard_neighbours_pair_duplicate_sets_with_an_exclusive_feature_once(spark):
    feature_sets = [[*"abcdef", "own"], [*"abcdef", "own"], [*"abcdef"]]
    neighbours_df = jaccard_neighbours(
        create_df(spark, FEATURES_SCHEMA, enumerate(feature_sets)), 5, Fraction(3, 5)
    )
    assert_rows_equal(
        neighbours_df,
        [(*pair, 6 / 7 if 2 in pair else 1.0) for pair in permutations(range(3), 2)],
    )


def test_jaccard_neighbours_include_large_sets_exactly_at_threshold(spark):
    feature_sets = [
        [f"{item // 2 if index < 12 else item}/{index}" for index in range(16)]
        for item in range(600)
    ]
    neighbours_df = jaccard_neighbours(
        create_df(spark, FEATURES_SCHEMA, enumerate(feature_sets)), 5, Fraction(3, 5)
    )
    assert_rows_equal(neighbours_df, [(item, item ^ 1, 0.6) for item in range(600)])


def test_jaccard_probing_scales_linearly_when_no_items_match(spark, monkeypatch):
    counts = []
    original_met_by = probing.RankRange.met_by

    def met_by_spy(*args):
        counts.append(original_met_by(*args).count())
        return original_met_by(*args)

    monkeypatch.setattr(probing.RankRange, "met_by", met_by_spy)
    for size in 1_000, 2_000:
        items = [(item, [*"abcd", f"x{item}", f"y{item}"]) for item in range(size)]
        assert jaccard_neighbours(
            create_df(spark, FEATURES_SCHEMA, items), 5, Fraction(3, 5)
        ).isEmpty()
    assert len(counts) == 2 and counts[1] == 2 * counts[0]


def test_id_range_filter_matches_all_ids_with_bounded_false_positives(spark, chance):
    ids = [-(2**63), 2**63 - 1, None, *chance.sample(range(10**6), 100)]
    for batch_ids, max_matches in (
        ([], 0),
        ([7, *range(900_000, 901_000)], 1_001),
        (ids[3:], 500_000),
        (ids, 10**6),
    ):
        batch_df = create_df(spark, "id long", zip(batch_ids))
        predicate = near_ids(batch_df, "id")
        assert (
            batch_df.filter(predicate).count() == batch_df.dropna().count()
            and spark.range(10**6).filter(predicate).count() <= max_matches
        )


def test_conform_to_schema_reorders_renames_and_casts_columns(spark):
    source_df = create_df(
        spark,
        "WEBSITE string, extra int, WineryName string, wineryid int",
        [(None, 0, " A ", 7)],
    )
    conformed_df = conform_to_schema(source_df, WINERIES)
    assert conformed_df.dtypes == [
        ("wineryid", "bigint"),
        ("wineryname", "string"),
        ("website", "string"),
    ]
    assert_rows_equal(conformed_df, [(7, " A ", None)])
