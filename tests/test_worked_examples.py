"""Tests with results derived by hand from the business rules, to catch errors shared by a query and its reference SQL."""

from __future__ import annotations

import json
from collections import Counter
from datetime import date, datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cellarmart.plans import pages, ratings
from cellarmart.queries import dashboard, mart
from cellarmart.schemas import EXTRACT_PAGES, RATINGS, WINES
from tests import samples
from tests.samples import BIG_ID
from tests.support import assert_rows_equal, create_df


def test_top_wine_returns_one_card_per_request_and_region_name(spark, sample_dir):
    # Wines 1 and 2 tie at 4.25 for goose. Lowercase and empty country filters match nothing.
    top_wines = [(1, BIG_ID, 5.17), (2, 1, 4.25), (3, 1, 4.25), (5, 2, 4.25)]
    expected = [
        (*top_wine, region)
        for top_wine in top_wines
        for region in ("Colline", "Colline Alte")
    ]
    cards_df = dashboard.top_wine(spark, sample_dir).select(
        "requestid", "wineid", "avg_rating", "regionname"
    )
    assert_rows_equal(cards_df, [*expected, (6, 4, 4.98, "Côte d'Est")])
    expected_countries = [
        *((request_id, "Valdorenne") for request_id, *_ in top_wines),
        (6, "Montrevia"),
    ]
    assert_rows_equal(dashboard.top_wine_country(spark, sample_dir), expected_countries)


def test_top_wine_pairings_filters_to_requested_food_and_allows_null_picture(
    spark, sample_dir
):
    pairings_df = dashboard.top_wine_pairings(spark, sample_dir).filter(
        "requestid IN (2, 5, 6)"
    )
    expected = [
        (2, "Roast Goose", "p1"),
        (5, "Roast Goose", "p1"),
        (5, "Soufflé", None),
        (6, "Oysters", "p6"),
    ]
    assert_rows_equal(
        pairings_df.select("requestid", "pairing", "harmonize_url"), expected
    )


def test_selection_is_null_safe_distinguishes_empty_strings_and_excludes_unrated_wines(
    spark, sample_dir
):
    foods_by_pick = {
        1: ["Chef's Pie", "Oysters"],
        2: ["Chef's Pie", "Oysters"],
        4: ["Roast Goose", "Braised Oxtail"],
    }
    expected = [
        (6, "Roast Goose"),
        *(
            (pick_id, food)
            for pick_id in foods_by_pick
            for food in foods_by_pick[pick_id]
        ),
    ]
    assert_rows_equal(
        dashboard.selected_wine_pairings(spark, sample_dir).select("pickid", "pairing"),
        expected,
    )
    expected_countries = [
        (1, "Montrevia"),
        (2, "Montrevia"),
        (4, "Valdorenne"),
        (6, "Valdorenne"),
    ]
    assert_rows_equal(
        dashboard.selected_wine_country(spark, sample_dir), expected_countries
    )


def test_facet_ignores_its_own_filter_even_when_no_rows_match(spark, sample_dir):
    facets_df = dashboard.facet_values(spark, sample_dir).select("facet", "facet_value")
    assert_rows_equal(
        facets_df.filter("country = 'valdorenne'"),
        [("country", "Valdorenne"), ("country", "Montrevia")],
    )
    white_facets = {
        "country": ["Valdorenne"],
        "type": ["Red", "White"],
        "pairing": ["Roast Goose", "Soufflé"],
    }
    assert_rows_equal(
        facets_df.filter("type = 'White'"),
        [(facet, value) for facet in white_facets for value in white_facets[facet]],
    )


def test_exclusion_filter_applies_per_region_name_and_is_null_safe(spark, sample_dir):
    expected = [
        (1, "Colline Alte"),
        (BIG_ID, "Colline Alte"),
        (2, "Colline"),
        (2, "Colline Alte"),
    ]
    expected += [
        (4, "Côte d'Est"),
        (6, "Côte d'Est"),
        (7, "Colline"),
        (7, "Colline Alte"),
    ]
    assert_rows_equal(
        dashboard.exclusion_filter(spark, sample_dir).select("wineid", "regionname"),
        expected,
    )


def test_star_join_preserves_rows_with_unmatched_wine_or_region_keys(spark, sample_dir):
    joined_df = mart.star_join(spark, sample_dir).filter("wineid IN (5, -11, 8)")
    expected = [(5, "Colline", None), (5, "Colline Alte", None), (-11, None, 3.18)]
    assert_rows_equal(joined_df.select("wineid", "regionname", "avg_rating"), expected)


def test_burst_requires_ten_ratings_and_five_times_the_thirty_day_average(spark):
    reference_time = datetime(2024, 3, 31, 23, 59)
    # Maps each wine ID to {days before reference_time: rating count}.
    rating_counts = {
        1: {0: 10},
        2: {0: 9},
        3: {0: 10, 30: 60},
        4: {0: 10, 30: 61},
        5: {0: 10, 31: 61},
    }
    rows = [
        samples.rating(0, wine_id, 5.0, date=reference_time - timedelta(days_ago))
        for wine_id in rating_counts
        for days_ago in Counter(rating_counts[wine_id]).elements()
    ]
    bursts_df = ratings.detect_bursts(create_df(spark, RATINGS, rows)).filter(
        "rating_day = '2024-03-31'"
    )
    assert_rows_equal(
        bursts_df.select("wineid", "prior_count", "prior_rating"),
        [(1, 0, None), (3, 60, 5.0), (5, 0, None)],
    )


def test_backtest_ranks_wines_using_only_prior_quarters(spark):
    rating_data = [
        (1, 4.0, 1),
        (2, 4.0, 3),
        (2, 5.0, 4),
        (3, 5.0, 4),
        (1, 2.0, 12),
        (2, None, 7),
        (404, 1.0, 7),
    ]
    rows = [
        samples.rating(0, wine_id, rating, date=datetime(2024, month, 1))
        for wine_id, rating, month in rating_data
    ]
    backtest_df = ratings.backtest(
        create_df(spark, WINES, map(samples.wine, (1, 2, 3))),
        create_df(spark, RATINGS, rows),
        count=2,
    )
    expected = [
        (date(2024, 4, 1), 1, 1, 1, 4.0, 0, None, 5.0),
        (date(2024, 4, 1), 2, 2, 1, 4.0, 1, 5.0, 5.0),
        (date(2024, 10, 1), 1, 3, 1, 5.0, 0, None, 2.0),
        (date(2024, 10, 1), 2, 2, 2, 4.5, 0, None, 2.0),
    ]
    assert_rows_equal(backtest_df.drop("country", "type"), expected)


def test_duplicate_nested_json_keys_do_not_drop_records(spark):
    pages_df = create_df(
        spark,
        EXTRACT_PAGES,
        samples.make_pages(("wine", '[{"wineid":2,"x":{"a":1,"a":2}},{"wineid":3}]')),
    )
    expected = [
        ("wine", "wineid", "WineID", "number", 2, 0, 0),
        ("wine", "x", "X", "object", 1, 1, 0),
    ]
    assert_rows_equal(pages.profile_field_types(pages_df), expected)


JSON_TYPES_BY_LITERAL = {
    "1e999": "number",
    "-0": "number",
    '"1"': "string",
    '"~\\\\"': "string",
    "false": "boolean",
    "null": None,
}
JSON_TYPES_BY_LITERAL |= {
    '{"a":1,"a":2}': "object",
    '[{"":[],"":"\\""}]': "array",
    "9" * 50: "number",
}
RECORD_STRATEGY = st.dictionaries(
    st.text('a~"\\é', max_size=2), st.sampled_from(list(JSON_TYPES_BY_LITERAL))
)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.lists(RECORD_STRATEGY), min_size=5))
def test_field_present_and_missing_counts_sum_to_record_count(spark, downloads):
    def serialize_record(record: dict) -> str:
        return (
            "{"
            + ",".join(
                f"{json.dumps(field)}: {value}" for field, value in record.items()
            )
            + "}"
        )

    payloads = [
        ("any", f"[{','.join(map(serialize_record, page))}]") for page in downloads
    ]
    pages_df = create_df(spark, EXTRACT_PAGES, samples.make_pages(*payloads))
    records = [record for page in downloads for record in page]
    expected = []
    for field in set().union(*records):
        type_counts = Counter(
            JSON_TYPES_BY_LITERAL[record[field]]
            for record in records
            if field in record
        )
        first_type, *other_types = set(type_counts) - {None} or ["null"]
        expected.append(
            (
                field,
                "mixed" if other_types else first_type,
                type_counts.total(),
                len(records) - type_counts.total(),
                type_counts[None],
            )
        )
    assert_rows_equal(
        pages.profile_field_types(pages_df).drop("endpoint", "column_name"), expected
    )
    assert sum(
        page.record_count for page in pages.validate_pages(pages_df).collect()
    ) == len(records)
