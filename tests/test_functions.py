"""Tests for column expressions. The malformed lists, lines and payloads are synthetic."""

from __future__ import annotations

import csv
import io
import json
import random
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array_size, col, format_string, lit, when

from cellarmart.functions import delimited, lists, measures, payloads, spelling
from cellarmart.functions.names import NAMING_RULES, mart_name
from cellarmart.schemas import ID, NUMBER, TEXT, TIME
from tests.support import create_df

few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)


def apply_to_texts(spark, column_fn, texts) -> list:
    df = create_df(spark, "text string", [(text,) for text in texts])
    return [row[0] for row in df.select(column_fn(col("text"))).collect()]


def assert_function_outputs(spark, column_fn, expected: dict) -> None:
    assert dict(zip(expected, apply_to_texts(spark, column_fn, expected))) == expected


def test_parse_list_extracts_items(spark):
    expected = {
        "[]": [],
        "  [  ] ": [],
        """['Nuts, Salted', "Hunter's Pot"]""": ["Nuts, Salted", "Hunter's Pot"],
        "[2021,007 , 'N.V.']": ["2021", "007", "N.V."],
        """['', ' a ', '[b]', '"', ", '"]""": ["", " a ", "[b]", '"', ", '"],
        "['two\nlines']": ["two\nlines"],
    }
    assert_function_outputs(spark, lists.parse_list, expected)


def test_invalid_lists_parse_to_null_and_report_error(spark):
    malformed = ["", "[", "['a'", "['a',]", "[,]", "[a]", "[1.5]", "[-1]", "['a' 'b']"]
    malformed += ["[[1]]", "[1]\n", "[1] 2", "[٣]"]
    assert_function_outputs(spark, lists.parse_list, dict.fromkeys([None, *malformed]))
    assert_function_outputs(
        spark,
        lists.list_problem,
        {None: "null", "[]": None, **dict.fromkeys(malformed, "malformed")},
    )


def test_parse_list_handles_very_long_lists(spark):
    items = [f"food {i}" for i in range(100_000)]
    assert apply_to_texts(spark, lists.parse_list, [str(items), str(items)[:-1]]) == [
        items,
        None,
    ]


@few_examples
@given(st.lists(st.lists(st.text('ab ,[]"1é\\')), min_size=20))
def test_parse_list_round_trip(spark, item_lists):
    texts = [
        "[" + ", ".join(f"'{item}'" for item in items) + "]" for items in item_lists
    ]
    assert apply_to_texts(spark, lists.parse_list, texts) == item_lists


def test_score_rounds_exact_mean_half_away_from_zero(spark):
    rng = random.Random(0)
    groups = [["5"] * 19 + ["4.5"], ["-1.005"], ["1.005"], ["0.1"] * 9_999 + ["50.1"]]
    groups += [
        [f"{rng.randint(100, 500) / 100}" for _ in range(rng.choice([2, 4, 8]))]
        for _ in range(500)
    ]
    df = create_df(
        spark,
        "id int, rating double",
        [(i, float(rating)) for i, ratings in enumerate(groups) for rating in ratings],
    )
    means = (sum(map(Decimal, ratings)) / len(ratings) for ratings in groups)
    expected = {
        i: float(mean.quantize(Decimal("0.01"), ROUND_HALF_UP))
        for i, mean in enumerate(means)
    }
    assert (
        dict(df.repartition(7).groupBy("id").agg(measures.score("rating")).collect())
        == expected
    )


def test_null_or_non_finite_rating_does_not_affect_other_wines_scores(spark):
    df = create_df(
        spark,
        "id int, rating double",
        [(1, float("nan")), (2, float("inf")), (3, None), (4, 2.0)],
    )
    scores = dict(df.groupBy("id").agg(measures.score("rating")).collect())
    assert scores == {1: None, 2: None, 3: None, 4: 2.0}


def test_mart_name_expression_matches_column_naming_rules(spark):
    names = [
        "wineid",
        "regionname",
        "abv",
        "url",
        "avg_rating",
        "acid",
        "id",
        "snacks",
        "ABV",
        "x2y z",
        "éTé",
        "",
    ]
    expected = ["WineID", "RegionName", "ABV", "wine_url", "Avg_Rating", "AcID", "Id"]
    assert [NAMING_RULES["wine"].of_name(name) for name in names[:7]] == expected
    for endpoint, rule in NAMING_RULES.items():
        assert_function_outputs(
            spark,
            lambda text: mart_name(lit(endpoint), text),
            {name: rule.of_name(name) for name in names},
        )


def test_plain_fields_splits_on_every_comma(spark):
    assert_function_outputs(
        spark,
        delimited.plain_fields,
        {'1,"a, b",\\N,, x': ["1", '"a', ' b"', None, None, " x"], "": [None]},
    )


def test_quoted_fields_returns_null_for_invalid_quoting(spark):
    assert_function_outputs(
        spark,
        delimited.quoted_fields,
        dict.fromkeys(['"open', 'a"b', '"a"b', ' "a"', '"a""']),
    )


@few_examples
@given(st.lists(st.lists(st.text('a ,"\\Né'), min_size=1), min_size=20))
def test_quoted_fields_round_trip(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    expected = [[field or None for field in record] for record in records]
    assert (
        apply_to_texts(spark, delimited.quoted_fields, buffer.getvalue().splitlines())
        == expected
    )


def test_parse_value_enforces_strict_formats(spark):
    invalid_ids = [" 1", "1 ", "1.0", "1e3", "1L", str(2**63), "1\n"]
    assert_function_outputs(
        spark,
        lambda text: delimited.parse_value(text, ID),
        {"-7": -7, str(2**62): 2**62, **dict.fromkeys(invalid_ids)},
    )
    invalid_numbers = [
        "NaN",
        "Infinity",
        "4.5d",
        "four",
        ".",
        " 4",
        "0x1p2",
        "1e999",
        "-1e99999999999",
        "1e",
    ]
    numbers = {
        "4": 4.0,
        "-.5": -0.5,
        "4.5E+000": 4.5,
        "1e100": 1e100,
        "1e-999": 0.0,
        **dict.fromkeys(invalid_numbers),
    }
    assert_function_outputs(
        spark, lambda text: delimited.parse_value(text, NUMBER), numbers
    )
    invalid_timestamps = [
        "2023-02-29 10:00:00",
        "2024-01-01",
        "2024-1-1 1:00:00",
        "2024-01-01T10:00:00",
        "2024-01-01 24:00:00",
    ]
    timestamps = {
        "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        **dict.fromkeys(invalid_timestamps),
    }
    assert_function_outputs(
        spark, lambda text: delimited.parse_value(text, TIME), timestamps
    )


@pytest.mark.parametrize("fields", [None, {}, {"a": TEXT}, {"a": NUMBER}])
def test_payload_must_be_single_valid_json_array_of_objects(spark, fields):
    def classify_payload(text):
        return when(
            payloads.json_records(text, fields).isNull(),
            payloads.classify_payload_error(text),
        ).otherwise("ok")

    cases = {
        "ok": [
            "[]",
            " [{}]\n",
            '[{"a": [1, {"b": null}]}, {"seal": 1}]',
            '[{"a": 1, "a": 2}]',
        ],
        "empty": [None, "", " \t\r\n"],
        "not_records": [
            "{}",
            "null",
            "3",
            '"[]"',
            "[null]",
            "[{}, 1]",
            '["{}"]',
            "[[{}]]",
            '[""]',
        ],
        "malformed": [
            "[{}",
            "[{}] x",
            "[{}][{}]",
            "[{}],[{}]",
            '[],[{"seal":1}]]',
            "[{},]",
        ],
    }
    cases["malformed"] += [
        "[{'a': 1}]",
        '[{"a": NaN}]',
        '[{"a": 01}]',
        '[{"a": tru}]',
        '[{"a": [1,,2]}]',
    ]
    cases["malformed"] += [
        '[{"a": "\\x"}]',
        '[{"a": "two\nlines"}]',
        '[{"a": [1,]}]',
        '[{"a": {"b" 1}}]',
    ]
    assert_function_outputs(
        spark,
        classify_payload,
        {payload: status for status, examples in cases.items() for payload in examples},
    )


@pytest.mark.parametrize("fields", [None, {}, {"a": TEXT, "b": NUMBER}])
def test_json_records_agrees_with_python_parser_on_corrupted_payloads(spark, fields):
    rng = random.Random(4)
    valid_payload = (
        '[{"a": "x\\n", "b": 1.5, "c": [true]}, {"a": {"d": null}, "b": "y"}]'
    )

    def corrupt_payload() -> str:
        index = rng.randrange(len(valid_payload))
        return (
            valid_payload[:index]
            + rng.choice(["", *'[]{}",:\\ 0e-\n'])
            + valid_payload[index + rng.randrange(4) :]
        )

    def count_records(payload: str) -> int | None:
        try:
            value = json.loads(payload)
        except ValueError:
            return None
        return (
            len(value)
            if isinstance(value, list) and all(isinstance(item, dict) for item in value)
            else None
        )

    expected = {
        payload: count_records(payload)
        for payload in (corrupt_payload() for _ in range(5_000))
    }
    assert_function_outputs(
        spark, lambda text: array_size(payloads.json_records(text, fields)), expected
    )


def test_numeric_fields_accept_only_json_numbers(spark):
    def make_parser(data_type):
        def parse(text):
            records = payloads.json_records(
                format_string('[{"x": %s}]', text), {"x": data_type}
            )
            return payloads.json_value(records[0]["x"], data_type)

        return parse

    non_numeric = dict.fromkeys(
        ['"7"', "true", "null", "[7]", "{}", '{"a": 1, "a": 2}']
    )
    assert_function_outputs(
        spark,
        make_parser(NUMBER),
        {"7": 7.0, "13.10": 13.1, "1e2": 100.0, **non_numeric},
    )
    assert_function_outputs(
        spark,
        make_parser(ID),
        {
            str(2**62 + 1): 2**62 + 1,
            "7.0": 7,
            "7.5": None,
            str(2**70): None,
            **non_numeric,
        },
    )
    assert_function_outputs(
        spark,
        make_parser(TEXT),
        {'"\\u00e9\\ud83c\\udf77"': "é🍷", '""': "", '"null"': "null", "null": None},
    )
    assert_function_outputs(
        spark,
        make_parser(TEXT),
        {'"~a\\"b\\\\"': '~a"b\\', '["~", {"a": "b"}]': '["~",{"a":"b"}]', "7": "7"},
    )


def test_spelling_variants_are_normalized(spark):
    assert_function_outputs(
        spark, spelling.name_key, {"  Clos   DU  Roi ": "clos du roi", "É\t": "é\t"}
    )
    sites = {
        "HTTPS://WWW.a.example//": "a.example",
        "www.http://a": "http://a",
        "http://www.www.a/b": "www.a/b",
    }
    assert_function_outputs(spark, spelling.site_key, sites)
    assert_function_outputs(
        spark,
        spelling.plain_words,
        {'CUVÉE d\'Or, "Ñu"': ["cuvee", "d", "or", "nu"], "Cuve\u0301e": ["cuvee"]},
    )


def test_letter_signatures_overlap_despite_typo_and_word_reordering(spark):
    names = [
        "trequa old vines",
        "vines old trqua",
        "old trequaa vines",
        "trexua old vines",
        "terqua old vines",
    ]
    original, *variants = apply_to_texts(spark, spelling.letter_signatures, names)
    assert all(set(original) & set(signatures) for signatures in variants)


def test_typo_keys_tolerate_typo_and_reordering_but_not_word_substitution(spark):
    names = [
        "trequa old vines",
        "vines old trqua",
        "old trequaa vines",
        "trequaold vines",
        "old vines terqua",
    ]
    non_match, original, *variants = apply_to_texts(
        spark, spelling.typo_keys, ["trequa new vines", *names]
    )
    assert all(set(original) & set(keys) for keys in variants) and not set(
        original
    ) & set(non_match)
