"""Tests for URL filtering against a brute-force check of every rule on every URL. All URLs are synthetic."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.errors import PySparkException

from cellarmart.llm import digest_array, queries, statements
from cellarmart.llm.digest_array import MISSING, DigestArray
from cellarmart.llm.runtime import with_computed_columns
from cellarmart.llm.url_filter import apply_url_rules, create_url_rules
from tests.llm.support import run_duckdb_query
from tests.support import assert_rows_equal, create_df


def brute_force_filter_url(url: str, rules: list[tuple]) -> tuple:
    host, path = re.search("://([^/?#]*)([^?#]*)", url).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        (len(rule_host + rule_path), len(rule_host), rule_host + rule_path, verdict)
        for rule_host, rule_path, verdict in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
    ]
    return url, host, path, *max(matching_rules, default=(0, 0, None, "allow"))[2:]


@pytest.fixture(params=["probed", "joined"])
def either_way(request: pytest.FixtureRequest, monkeypatch: pytest.MonkeyPatch) -> None:
    """Run a test with the index lookup, then with the join fallback for rule sets too large to replicate."""
    if request.param == "joined":
        monkeypatch.setattr(digest_array, "MAX_TOTAL_BYTES", 1)
        request.getfixturevalue("as_if_large")


def test_query_matches_duckdb_reference(spark, medium_dir):
    assert_rows_equal(
        queries.url_verdicts(spark, medium_dir),
        run_duckdb_query(statements.URL_VERDICTS, medium_dir, "pages"),
    )


def test_handles_edge_case_urls(spark, either_way):
    long_host = "a." * 100_000 + "example.com"
    long_path = "/de/" + "x" * 10**6
    expected = [
        (
            "HTTP://WWW.Example.NET/en/1?x#y",
            "www.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        ("http://example.net?/en/", "example.net", "", None, "allow"),
        ("http://internet/", "internet", "/", None, "allow"),
        ("http://net/", "net", "/", "net/", "block"),
        ("http://É.org/fr/é\nà", "É.org", "/fr/é\nà", "org/fr/", "allow"),
        ("http://a.com/?to=http://b.net/", "a.com", "/", None, "allow"),
        (
            f"://{long_host}{long_path}",
            long_host,
            long_path,
            "example.com/de/",
            "block",
        ),
        ("example.net/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages = create_df(
        spark,
        "url string, host int, path int, rule int",
        [(row[0], 1, 2, 3) for row in expected],
    )
    assert_rows_equal(
        apply_url_rules(pages, create_url_rules(spark, queries.URL_RULES)), expected
    )


def test_overlapping_rules_across_shards_match_brute_force(
    spark, monkeypatch, either_way
):
    monkeypatch.setattr(digest_array, "SHARD_BYTES", 1000)
    rng = random.Random(0)

    def make_host_and_path(depth: int) -> tuple[str, str]:
        host = ".".join(
            rng.choices(["a", "b", "cc", "d", "é"], k=rng.randint(depth - 1, depth + 1))
        )
        return host, "".join(rng.choices(["/", "/x", "/yy"], k=rng.randint(0, depth)))

    rules = [
        (*make_host_and_path(2), rng.choice(["allow", "block"])) for _ in range(200)
    ]
    urls = ["http://" + "".join(make_host_and_path(3)) for _ in range(2000)]
    actual = apply_url_rules(
        create_df(spark, "url string", zip(urls)), create_url_rules(spark, rules)
    )
    assert_rows_equal(actual, [brute_force_filter_url(url, rules) for url in urls])


def test_resolves_digest_collisions_by_key(spark):
    numbers = spark.range(200).selectExpr("string(id) AS key", "id AS value")
    index = DigestArray.build(numbers.filter("value < 100"), bits=3)
    actual = with_computed_columns(
        numbers, lambda keys: [index.get(keys)], "found byte", "key"
    )
    assert_rows_equal(
        actual.drop("key"),
        [(number, number if number < 100 else MISSING) for number in range(200)],
    )


def test_empty_input_incomplete_rules_and_malformed_rules(spark):
    pages = create_df(spark, "url string", [("http://a.net/",)])
    assert (
        apply_url_rules(
            pages.limit(0), create_url_rules(spark, queries.URL_RULES)
        ).collect()
        == []
    )
    incomplete_rules = create_url_rules(
        spark, [(None, "/", "allow"), ("net", "/", None)]
    )
    assert apply_url_rules(pages, incomplete_rules, default="block").select(
        "rule", "verdict"
    ).collect() == [(None, "block")]
    with pytest.raises(PySparkException, match="malformed URL rule"):
        apply_url_rules(pages, create_url_rules(spark, [("net", "en", "block")]))
