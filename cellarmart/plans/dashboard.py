"""Dashboard queries: filtered rankings of wine cards and card drill-through."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    asc_nulls_first,
    avg,
    col,
    collect_set,
    desc,
    explode,
    lit,
    row_number,
    size,
    zeroifnull,
)

from cellarmart.functions.measures import mean_score
from cellarmart.functions.names import lowercase_columns
from cellarmart.operators.constraints import filter_not_null
from cellarmart.operators.joins import null_safe_join, skew_join
from cellarmart.operators.ranking import with_global_row_number, top_k
from cellarmart.plans.pairings import get_paired_wines
from cellarmart.plans.scores import score_sort_order, compute_wine_scores
from cellarmart.schemas import CARD_COLUMNS, PICTURES, PUBLISHED, RATINGS, WINES
from cellarmart.sources.tables import TableSource
from cellarmart.workspace import materialize, materialize_if_large

# A wine with a null in any of these columns is rejected by the mart's wine table or bridge table.
REQUIRED_DISPLAY_COLUMNS = (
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
# Join key for matching user exclusions to cards.
EXCLUSION_KEY = ("regionname", "type", "winename")


def get_eligible_wines(source: TableSource) -> DataFrame:
    """Return the wines that can be displayed once scored, with their ``pairings``."""
    return get_paired_wines(
        filter_not_null(source.read(WINES), *REQUIRED_DISPLAY_COLUMNS),
        source.read(PICTURES),
    )


@dataclass(frozen=True)
class DashboardWines:
    """The wines that the dashboard can show: those that are complete, scored and paired with a food.

    ``wines`` has one row per wine, with its score in ``avg_rating`` and its foods in the array
    ``pairings``. At this grain a food filter is a simple predicate and averages never double-count a wine.
    """

    wines: DataFrame
    regions: DataFrame
    pictures: DataFrame

    @classmethod
    def from_source(
        cls, source: TableSource, scores: DataFrame | None = None
    ) -> DashboardWines:
        """Build from the source tables, computing ``scores`` from the ratings if not provided."""
        wines = source.read(WINES)
        pictures = source.read(PICTURES)
        scores = compute_wine_scores(source.read(RATINGS)) if scores is None else scores
        scored_wines = get_eligible_wines(source).join(scores, "wineid")
        return cls(
            scored_wines.withColumnRenamed("url", "wine_url").drop(
                "regionname", "harmonize", "grapes", "vintages"
            ),
            filter_not_null(wines, "regionid", "regionname")
            .select("regionid", "regionname")
            .distinct(),
            pictures.select(
                col("snacks").alias("pairing"), col("url").alias("harmonize_url")
            ),
        )

    @classmethod
    def from_mart(cls, mart: TableSource) -> DashboardWines:
        """Build from the published star schema."""
        wines, regions, foods, bridge = (
            lowercase_columns(mart.read(PUBLISHED[name]))
            for name in ("wines", "regions", "harmonize", "joined")
        )
        foods = foods.withColumnRenamed("harmonize", "pairing")
        wine_attrs = (
            skew_join(bridge, foods.select("harmonizeid", "pairing"), "harmonizeid")
            .groupBy("wineid")
            .agg(
                F.min("regionid").alias("regionid"),
                F.min("wineryid").alias("wineryid"),
                collect_set("pairing").alias("pairings"),
            )
        )
        return cls(
            wines.drop("vintages").join(wine_attrs, "wineid"),
            regions,
            foods.drop("harmonizeid"),
        )

    def filtered(
        self,
        country: str | None = None,
        wine_type: str | None = None,
        pairing: str | None = None,
    ) -> DashboardWines:
        """Apply the three filters; ``None`` means all. Filtering by food also removes a wine's other pairings."""
        wines = self.wines
        if country is not None:
            wines = wines.filter(col("country") == country)
        if wine_type is not None:
            wines = wines.filter(col("type") == wine_type)
        if pairing is not None:
            wines = wines.filter(array_contains("pairings", pairing)).withColumn(
                "pairings", lit([pairing])
            )
        return replace(self, wines=wines)

    def best(self, count: int) -> DashboardWines:
        """Keep the top ``count`` wines by score."""
        return replace(self, wines=self.wines.orderBy(*score_sort_order()).limit(count))

    def cards(self, *extra_columns: str) -> DataFrame:
        """Return one row per wine and region name, with the card fields, measures and ``extra_columns``."""
        wine_columns = [name for name in CARD_COLUMNS if name != "regionname"]
        wines = self.wines.select(
            "wineid", "regionid", *wine_columns, "abv", "avg_rating", *extra_columns
        )
        return skew_join(
            wines, materialize_if_large(self.regions), "regionid", "left"
        ).drop("regionid")

    def with_pictures(self, df: DataFrame) -> DataFrame:
        """Explode ``pairings`` into one row per ``pairing`` and join its ``harmonize_url``."""
        other_columns = [name for name in df.columns if name != "pairings"]
        exploded = df.select(*other_columns, explode("pairings").alias("pairing"))
        return skew_join(exploded, self.pictures, "pairing").select(
            *other_columns, "pairing", "harmonize_url"
        )

    def foods(self) -> DataFrame:
        """Return the distinct paired foods with their pictures."""
        return self.with_pictures(self.wines.select("pairings").distinct()).distinct()

    def countries(self) -> DataFrame:
        """Return the distinct wine countries for the map."""
        return self.wines.select("country").distinct()


def compute_card_measures(dashboard: DashboardWines) -> DataFrame:
    """Aggregate measures per card. Wines that match on all six fields share a card and count once each."""
    return _aggregate_cards(dashboard.cards())


def _aggregate_cards(cards: DataFrame) -> DataFrame:
    return cards.groupBy(*CARD_COLUMNS).agg(
        F.count("*").alias("wine_count"),
        avg("abv").alias("avg_abv"),
        mean_score("avg_rating").alias("avg_rating"),
        F.max("avg_rating").alias("max_rating"),
    )


def max_score_by_name(df: DataFrame, score_column: str) -> DataFrame:
    """Return the maximum of ``score_column`` per wine name as ``name_rating``."""
    return df.groupBy("winename").agg(F.max(score_column).alias("name_rating"))


def _card_order() -> list[Column]:
    return [
        desc("avg_rating"),
        desc("name_rating"),
        *map(asc_nulls_first, CARD_COLUMNS),
    ]


def top_cards(dashboard: DashboardWines, count: int) -> DataFrame:
    """Rank the top ``count`` wines' cards in dashboard order. The result is too small to need range partitioning."""
    cards = compute_card_measures(dashboard.best(count))
    cards = cards.withColumn(
        "name_rating", F.max("max_rating").over(Window.partitionBy("winename"))
    )
    position = row_number().over(Window.orderBy(*_card_order())).cast("long")
    return cards.select(
        position.alias("position"), *CARD_COLUMNS, "avg_abv", "avg_rating"
    ).orderBy("position")


def rank_cards(dashboard: DashboardWines) -> DataFrame:
    """Rank all cards in dashboard order: by score, then by the maximum score for the wine name."""
    cards = materialize(compute_card_measures(dashboard))
    cards = skew_join(cards, max_score_by_name(cards, "max_rating"), "winename")
    ranked = with_global_row_number(cards, _card_order(), "position")
    return ranked.select(
        "position", *CARD_COLUMNS, "wine_count", "avg_abv", "avg_rating", "name_rating"
    )


def top_per_country(
    dashboard: DashboardWines, wineries: DataFrame, count: int = 5
) -> DataFrame:
    """Return the top wines per country, with their winery name and pairing count."""
    top_wines = top_k(dashboard.wines, count, ["country"], score_sort_order())
    pairing_count = size("pairings").cast("long").alias("pairing_count")
    joined = top_wines.join(lowercase_columns(wineries), "wineryid", "left")
    return joined.select(
        "country",
        "position",
        "wineid",
        "winename",
        "type",
        "wineryname",
        "avg_rating",
        pairing_count,
    )


def compare_displayed_wines(
    previous_scores: DataFrame, dashboard: DashboardWines, wineries: DataFrame
) -> DataFrame:
    """Full-join ``previous_scores`` to the dashboard wines, returning both scores and current display attributes."""
    name_counts = dashboard.regions.groupBy("regionid").agg(
        F.count("*").alias("region_name_count")
    )
    wines = skew_join(dashboard.wines, name_counts, "regionid", "left")
    current = skew_join(wines, lowercase_columns(wineries), "wineryid", "left").select(
        "wineid",
        col("avg_rating").alias("new_rating"),
        "winename",
        "country",
        "wineryname",
        size("pairings").cast("long").alias("pairing_count"),
        zeroifnull("region_name_count").alias("region_name_count"),
    )
    return previous_scores.withColumnRenamed("avg_rating", "old_rating").join(
        current, "wineid", "full"
    )


def _filter_picks(picks: DataFrame, kind: str, *columns: str) -> DataFrame:
    return picks.filter(col("kind") == kind).select(*columns)


def only_selected(
    cards: DataFrame, picks: DataFrame, fields: Sequence[str] = CARD_COLUMNS
) -> DataFrame:
    """Filter ``DashboardWines.cards`` to rows that match a selection on ``fields``."""
    selections = _filter_picks(picks, "select", *fields).distinct()
    return skew_join(cards, selections, fields, "left_semi", null_safe=True)


def only_card(cards: DataFrame, card: Mapping[str, str | None]) -> DataFrame:
    """Filter ``DashboardWines.cards`` to rows that match ``card``. Omitted fields match only nulls."""
    if unknown := set(card) - set(CARD_COLUMNS):
        raise ValueError(
            f"a card has the fields {', '.join(CARD_COLUMNS)}, but not {', '.join(sorted(unknown))}"
        )
    return cards.filter(
        reduce(and_, (col(name).eqNullSafe(card.get(name)) for name in CARD_COLUMNS))
    )


def drop_excluded_cards(cards: DataFrame, picks: DataFrame) -> DataFrame:
    """Drop rows of ``DashboardWines.cards`` that match any user's exclusion on region, type and name."""
    exclusions = _filter_picks(picks, "exclude", *EXCLUSION_KEY).distinct()
    return skew_join(cards, exclusions, EXCLUSION_KEY, "left_anti", null_safe=True)


def selected_cards(dashboard: DashboardWines, picks: DataFrame) -> DataFrame:
    """Return each selection that still matches a card, with that card's measures."""
    return skew_join(
        _filter_picks(picks, "select", "pickid", *CARD_COLUMNS),
        compute_card_measures(dashboard),
        CARD_COLUMNS,
        null_safe=True,
    )


def selected_pairings(dashboard: DashboardWines, picks: DataFrame) -> DataFrame:
    """Return each selection's distinct foods and their pictures, across all wines that share its card."""
    foods = only_selected(dashboard.cards("pairings"), picks).select(
        *CARD_COLUMNS, explode("pairings").alias("pairing")
    )
    card_foods = foods.groupBy(*CARD_COLUMNS).agg(
        collect_set("pairing").alias("pairings")
    )
    matched = skew_join(
        _filter_picks(picks, "select", "pickid", *CARD_COLUMNS),
        card_foods,
        CARD_COLUMNS,
        null_safe=True,
    )
    return dashboard.with_pictures(matched.select("pickid", "pairings"))


def drill_through(
    dashboard: DashboardWines, card_filter: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``card_filter`` and return one row per card and food with a picture, including the card's measures."""
    cards = materialize_if_large(card_filter(dashboard.cards("pairings")))
    foods = dashboard.with_pictures(cards.select(*CARD_COLUMNS, "pairings")).distinct()
    return null_safe_join(
        _aggregate_cards(cards).drop("max_rating"), foods, CARD_COLUMNS
    )
