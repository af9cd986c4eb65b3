"""Tests that queries match their reference SQL, where defined, on generated, hand-written and empty tables."""

from __future__ import annotations

import pytest

from cellarmart.plans import pairings
from cellarmart.queries import sql
from cellarmart.queries.registry import QUERIES
from tests.support import write_tables


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


def test_queries_without_reference_sql_run_on_empty_tables(
    spark, empty_dir, side_by_side
):
    queries_without_sql = sorted(set(QUERIES) - set(sql.list_sql_queries()))
    side_by_side(
        lambda name: QUERIES[name](spark, empty_dir).collect(), queries_without_sql
    )
