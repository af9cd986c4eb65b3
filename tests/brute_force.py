"""Pure-Python reference implementations of core catalogue logic, for checks that cannot be expressed in SQL."""

from __future__ import annotations

import ast
from collections import defaultdict
from collections.abc import Callable, Iterable
from fractions import Fraction
from math import floor

from tests.support import load


def items(text: str | None) -> list[str]:
    try:
        parsed = ast.literal_eval(text)
    except (SyntaxError, ValueError):
        return []
    return (
        [] if text.replace(" ", "").endswith(",]") else [str(item) for item in parsed]
    )


def group_by(rows: Iterable, key: Callable) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def drop_nulls(rows: Iterable[dict], *columns: str) -> list[dict]:
    return [row for row in rows if all(row[name] is not None for name in columns)]


def pairings(folder: str) -> dict[int, frozenset[str]]:
    foods_with_pictures = frozenset(
        row["snacks"] for row in load(folder, "pairing_pictures")
    )
    return {
        wine["wineid"]: foods_with_pictures.intersection(items(wine["harmonize"]))
        for wine in load(folder, "wines")
    }


def scores(folder: str) -> dict[int, float]:
    ratings_by_wine = group_by(
        drop_nulls(load(folder, "ratings"), "wineid", "rating"),
        lambda row: row["wineid"],
    )
    means = {
        wineid: sum(Fraction(str(row["rating"])) for row in rows) / len(rows)
        for wineid, rows in ratings_by_wine.items()
    }
    return {
        wineid: floor(mean * 100 + Fraction(1, 2)) / 100
        for wineid, mean in means.items()
    }


def get_dashboard_wines(folder: str) -> list[dict]:
    """Return the wines eligible for the dashboard, each with its ``score`` and ``pairings``."""
    score_by_wine = scores(folder)
    pairings_by_wine = pairings(folder)
    required_cols = (
        "winename",
        "type",
        "elaborate",
        "abv",
        "body",
        "acidity",
        "wineryid",
        "country",
        "regionid",
    )
    return [
        {
            **wine,
            "score": score_by_wine[wine["wineid"]],
            "pairings": pairings_by_wine[wine["wineid"]],
        }
        for wine in drop_nulls(load(folder, "wines"), *required_cols)
        if wine["wineid"] in score_by_wine and pairings_by_wine[wine["wineid"]]
    ]


def get_liked_pairs(folder: str) -> set[tuple[int, int]]:
    ratings = drop_nulls(load(folder, "ratings"), "userid", "wineid", "rating")
    return {(row["userid"], row["wineid"]) for row in ratings if row["rating"] >= 4}
