"""Tests for the physical plan properties that determine query performance on large tables."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame

from cellarmart.queries import dashboard, mart
from cellarmart.queries.registry import QUERIES


def get_query_plan(df: DataFrame) -> str:
    explain_string = df.sparkSession._jvm.PythonSQLUtils.explainString
    return re.sub(r"#\d+L?", "", explain_string(df._jdf.queryExecution(), "formatted"))


def test_avg_rating_prunes_columns_and_shuffles_once_after_partial_aggregation(
    spark, small_dir
):
    plan = get_query_plan(mart.avg_rating_per_wine(spark, small_dir))
    assert "ReadSchema: struct<wineid:bigint,rating:double>" in plan
    assert plan.count("hashpartitioning") == 1 and "partial_sum" in plan


def test_top5_wines_pushes_down_filters_parses_lists_once_and_avoids_global_sort(
    spark, small_dir
):
    plan = get_query_plan(dashboard.top5_wines(spark, small_dir, wine_type="Red"))
    assert "EqualTo(country,Valdorenne)" in plan and "EqualTo(type,Red)" in plan
    assert plan.count("regexp_extract_all") == 1 and "INSET" in plan
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_json_scan_validates_and_parses_once_and_pushes_down_endpoint_filter(
    spark, small_dir
):
    plan = get_query_plan(mart.json_records_scan(spark, small_dir))
    assert (
        plan.count("from_json") == 2
        and plan.count("StructField(seal") == plan.count("StructField(~abv") == 1
    )
    assert "EqualTo(endpoint,wine)" in plan and "Exchange" not in plan


@pytest.mark.parametrize(
    "name", ["top_wine_country", "weighted_top_wines", "menu_wines"]
)
def test_top_k_queries_apply_partial_limit_before_shuffle(spark, small_dir, name):
    plan = get_query_plan(QUERIES[name](spark, small_dir))
    assert plan.count(", Partial") == plan.count(", Final") > 0


@pytest.mark.parametrize(
    "name",
    [
        "rating_rank",
        "sorted_wine_cards",
        "wine_name_dimension",
        "facet_values",
        "top_wine",
        "selected_wine_pairings",
    ],
)
def test_plan_avoids_cross_joins_single_partitions_and_python_udfs(
    spark, small_dir, name
):
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition|Python",
        get_query_plan(QUERIES[name](spark, small_dir)),
    )


def test_first_seen_distinct_parses_once_without_sorting(spark, small_dir):
    plan = get_query_plan(QUERIES["first_seen_distinct"](spark, small_dir))
    assert (
        "Sort" not in plan
        and plan.count("RLIKE") == plan.count("regexp_extract_all") == 1
    )


def test_bridge_table_broadcasts_foods_instead_of_exploded_wines(spark, small_dir):
    plan = get_query_plan(mart.bridge_table(spark, small_dir))
    assert (
        re.search("Build(Left|Right)", plan)[0] == "BuildRight"
        and "hashpartitioning" not in plan
    )
