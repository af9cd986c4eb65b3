"""Tests for the command-line interface."""

from __future__ import annotations

import json
import re

import pytest

from cellarmart import cli
from cellarmart.cli import main
from cellarmart.queries.registry import QUERIES
from cellarmart.workspace import unique_name
from tests import samples
from tests.support import Stopped, assert_rows_equal


def test_list_prints_every_query_with_description(capsys):
    main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(QUERIES)


def test_query_accepts_options_and_writes_output(spark, sample_dir, tmp_path):
    options = '{"country": "Montrevia", "pairing": null}'
    output = str(tmp_path / "result")
    main(
        [
            "query",
            "facet_filter",
            "--data",
            sample_dir,
            "--options",
            options,
            "--output",
            output,
        ],
        spark,
    )
    assert_rows_equal(spark.read.parquet(output).select("wineid"), [(4,), (6,)])


def test_load_and_refresh_rank_newly_rated_wine_first(
    spark, sample_dir, tmp_path, capsys
):
    csv_path = tmp_path / "new.csv"
    store = str(tmp_path / "store")
    mart = unique_name("mart")
    csv_path.write_text(
        "ratingid,userid,wineid,vintage,rating,date\n7001,1,5,2020,5.0,\\N\n"
    )
    main(
        ["load", "ratings", str(csv_path), "--data", sample_dir, "--work", store], spark
    )
    main(
        [
            "refresh",
            "--store",
            store,
            "--work",
            str(tmp_path / "refresh"),
            "--mart",
            mart,
        ],
        spark,
    )
    capsys.readouterr()
    main(["top", "--mart", mart, "--pairing", "Roast Goose", "--count", "1"], spark)
    assert "Eco" in capsys.readouterr().out
    main(["page", "--mart", mart, "--type", "White"], spark)
    assert re.search(
        r"top\| +1\| +Bruma.*type_menu\| +2\| +White",
        capsys.readouterr().out,
        re.DOTALL,
    )
    card_args = [
        "--winename",
        "Duna",
        "--regionname",
        "Côte d'Est",
        "--acidity",
        "Fresh",
        "--type",
        "Red",
    ]
    main(["card", "--mart", mart, *card_args, "--country", "Montrevia"], spark)
    assert re.search(r"2\| +13.0\| +3.99\| +Oysters", capsys.readouterr().out)


def test_jdbc_source_receives_file_properties_and_connection_count(
    spark, tmp_path, monkeypatch
):
    """JdbcTables is stubbed to raise with its arguments. The password is a dummy value."""
    properties_path = tmp_path / "database.json"
    properties_path.write_text('{"password": "not-a-real-one"}')

    def raise_with_args(*args):
        raise Stopped(*args)

    monkeypatch.setattr(cli, "JdbcTables", raise_with_args)
    with pytest.raises(Stopped) as exc_info:
        main(
            [
                "top",
                "--jdbc",
                "jdbc:example",
                "--jdbc-properties",
                str(properties_path),
                "--connections",
                "200",
            ],
            spark,
        )
    assert exc_info.value.args[1:] == (
        "jdbc:example",
        {"password": "not-a-real-one"},
        200,
    )


def test_publish_builds_mart_from_downloaded_json_arrays(spark, tmp_path):
    downloads = {
        "wine": [samples.wine(1), samples.wine(2)],
        "wineries": [{"wineryid": 100, "wineryname": "Monte"}],
        "ratings": [{"wineid": 2, "avg_rating": 4.975}],
        "harmonizer": [{"snacks": "Roast Goose", "url": None}],
    }
    for endpoint, records in downloads.items():
        (tmp_path / f"{endpoint}.json").write_text(json.dumps(records))
    mart = unique_name("mart")
    pictures_path = (tmp_path / "harmonizer.json").rename(tmp_path / "harmonize.json")
    path_args = [
        str(tmp_path),
        "--harmonizer",
        str(pictures_path),
        "--work",
        str(tmp_path / "work"),
    ]
    main(["publish", *path_args, "--mart", mart, "--strict"], spark)
    wines = spark.sql(
        f"SELECT WineID, Vintages, Avg_Rating FROM {mart}.wines_table_clustered"
    )
    assert_rows_equal(wines, [(2, "2020, 2019", 4.98)])
    assert_rows_equal(
        spark.table(f"{mart}.joined_table"),
        [(1, 10, 100, 1_000_001), (2, 10, 100, 1_000_001)],
    )
