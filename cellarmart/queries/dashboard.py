"""Dashboard sheet queries, for a single filter setting or for all logged requests and selections at once.

Each sheet is computed from the source tables or, if ``mart`` is given, from that published mart only.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cellarmart.jobs.publish import publish_tables
from cellarmart.plans import dashboard, facets, star
from cellarmart.queries.places import resolve_database, resolve_store
from cellarmart.schemas import CARD_PICKS, FACET_REQUESTS, FACETS, PUBLISHED
from cellarmart.sources.database import Database
from cellarmart.sources.tables import ParquetTables, read_table

# The dashboard's initial filter values.
DEFAULT_COUNTRY = "Valdorenne"
DEFAULT_PAIRING = "Roast Goose"


def _load_dashboard_wines(
    spark: SparkSession, data_dir: str, mart: str | None
) -> dashboard.DashboardWines:
    if mart:
        return dashboard.DashboardWines.from_mart(Database(spark, mart))
    return dashboard.DashboardWines.from_source(ParquetTables(spark, data_dir))


def top5_wines(
    spark: SparkSession,
    data_dir: str,
    country: str | None = DEFAULT_COUNTRY,
    wine_type: str | None = None,
    pairing: str | None = DEFAULT_PAIRING,
    mart: str | None = None,
) -> DataFrame:
    """Return cards for the top five wines matching the filters, highest score first. ``None`` disables a filter."""
    return dashboard.top_cards(
        _load_dashboard_wines(spark, data_dir, mart).filtered(
            country, wine_type, pairing
        ),
        5,
    )


def facet_filter(
    spark: SparkSession,
    data_dir: str,
    country: str | None = DEFAULT_COUNTRY,
    wine_type: str | None = "Red",
    pairing: str | None = "Braised Oxtail",
    mart: str | None = None,
) -> DataFrame:
    """Return one row per wine matching the filters. ``None`` disables a filter."""
    wines = (
        _load_dashboard_wines(spark, data_dir, mart)
        .filtered(country, wine_type, pairing)
        .wines
    )
    return wines.select(
        "wineid", "winename", "abv", "acidity", "body", "wine_url", "avg_rating"
    )


def top_wine(spark: SparkSession, data_dir: str, mart: str | None = None) -> DataFrame:
    """Return the top wine's card for each request."""
    return facets.best_card_per_request(
        _load_dashboard_wines(spark, data_dir, mart),
        read_table(spark, data_dir, FACET_REQUESTS),
    )


def top_wine_pairings(
    spark: SparkSession, data_dir: str, mart: str | None = None
) -> DataFrame:
    """Return the top wine's food pairings and their pictures for each request."""
    return facets.best_pairings_per_request(
        _load_dashboard_wines(spark, data_dir, mart),
        read_table(spark, data_dir, FACET_REQUESTS),
    )


def top_wine_country(
    spark: SparkSession, data_dir: str, mart: str | None = None
) -> DataFrame:
    """Return the country of each request's top wine for the map view."""
    return facets.best_country_per_request(
        _load_dashboard_wines(spark, data_dir, mart),
        read_table(spark, data_dir, FACET_REQUESTS),
    )


def selected_wine(
    spark: SparkSession, data_dir: str, mart: str | None = None
) -> DataFrame:
    """Return the mean ABV and mean score for each selected card."""
    selections = read_table(spark, data_dir, CARD_PICKS)
    return dashboard.selected_cards(
        _load_dashboard_wines(spark, data_dir, mart), selections
    ).drop("max_rating")


def selected_wine_pairings(
    spark: SparkSession, data_dir: str, mart: str | None = None
) -> DataFrame:
    """Return the food pairings and their pictures for each selected card."""
    return dashboard.selected_pairings(
        _load_dashboard_wines(spark, data_dir, mart),
        read_table(spark, data_dir, CARD_PICKS),
    )


def selected_wine_country(
    spark: SparkSession, data_dir: str, mart: str | None = None
) -> DataFrame:
    """Return the country of each selected card for the map view."""
    return selected_wine(spark, data_dir).select("pickid", "country")


def facet_values(
    spark: SparkSession, data_dir: str, mart: str | None = None
) -> DataFrame:
    """Return each facet's available values given the other two filters, for every requested setting."""
    return facets.get_available_facet_values(
        _load_dashboard_wines(spark, data_dir, mart),
        read_table(spark, data_dir, FACET_REQUESTS),
    )


def unanswered_requests(
    spark: SparkSession, data_dir: str, mart: str | None = None
) -> DataFrame:
    """Return the requested filter settings that match no wines, indicating unmet demand."""
    return facets.find_unmatched_settings(
        _load_dashboard_wines(spark, data_dir, mart),
        read_table(spark, data_dir, FACET_REQUESTS),
    )


def top5_all_facets(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    mart: str | None = None,
) -> DataFrame:
    """Overwrite and return the lookup table of the top five wines for every possible filter setting."""
    lookup = resolve_store(spark, work_dir).table("top_wines_by_setting")
    top_wines = facets.top_per_setting(_load_dashboard_wines(spark, data_dir, mart), 5)
    lookup.replace(
        top_wines.select(*FACETS, "position", "wineid", "winename", "avg_rating")
    )
    return lookup.read()


def facet_summary(
    spark: SparkSession, data_dir: str, mart: str | None = None
) -> DataFrame:
    """Return counts, mean ABV and mean score for every possible filter setting."""
    return facets.summary_per_setting(_load_dashboard_wines(spark, data_dir, mart))


def exclusion_filter(
    spark: SparkSession, data_dir: str, mart: str | None = None
) -> DataFrame:
    """Filter out wines matching an excluded combination of region, type and name."""
    remaining_cards = dashboard.drop_excluded_cards(
        _load_dashboard_wines(spark, data_dir, mart).cards(),
        read_table(spark, data_dir, CARD_PICKS),
    )
    return remaining_cards.select("wineid", *dashboard.EXCLUSION_KEY, "avg_rating")


def sorted_wine_cards(
    spark: SparkSession, data_dir: str, mart: str | None = None
) -> DataFrame:
    """Return all cards with their averages, ranked from best to worst."""
    return dashboard.rank_cards(_load_dashboard_wines(spark, data_dir, mart))


def selection_filter(
    spark: SparkSession, data_dir: str, mart: str | None = None
) -> DataFrame:
    """Return the wines matching the selected cards, deduplicating repeated selections of a card."""
    return dashboard.only_selected(
        _load_dashboard_wines(spark, data_dir, mart).cards(),
        read_table(spark, data_dir, CARD_PICKS),
    )


def pairing_semi_filter(
    spark: SparkSession,
    data_dir: str,
    pairing: str = DEFAULT_PAIRING,
    mart: str | None = None,
) -> DataFrame:
    """Return one row per wine with the given food pairing, across all countries and types."""
    wines = _load_dashboard_wines(spark, data_dir, mart).filtered(pairing=pairing).wines
    return wines.select("wineid", "winename", "type", "country", "avg_rating")


def top_n_filter(
    spark: SparkSession, data_dir: str, count: int = 5, mart: str | None = None
) -> DataFrame:
    """Return all food pairings of the top ``count`` wines overall. The limit applies to wines, not output rows."""
    top_wines = _load_dashboard_wines(spark, data_dir, mart).best(count)
    return top_wines.with_pictures(
        top_wines.wines.select("wineid", "winename", "avg_rating", "pairings")
    )


def wine_card_measures(
    spark: SparkSession, data_dir: str, mart: str | None = None
) -> DataFrame:
    """Return the wine count, mean ABV, mean score and maximum score for each card."""
    return dashboard.compute_card_measures(_load_dashboard_wines(spark, data_dir, mart))


def max_rating_per_name(
    spark: SparkSession, data_dir: str, mart: str | None = None
) -> DataFrame:
    """Return the maximum score per wine name, used as a tiebreaker when sorting cards."""
    return dashboard.max_score_by_name(
        _load_dashboard_wines(spark, data_dir, mart).wines, "avg_rating"
    )


def sort_by_aggregate(
    spark: SparkSession,
    data_dir: str,
    country: str = DEFAULT_COUNTRY,
    mart: str | None = None,
) -> DataFrame:
    """Rank one country's cards in dashboard order, using mean and maximum scores computed within that country."""
    return dashboard.rank_cards(
        _load_dashboard_wines(spark, data_dir, mart).filtered(country)
    )


def _load_published_wines(
    spark: SparkSession, data_dir: str, work_dir: str | None, mart: str | None
) -> dashboard.DashboardWines:
    """Load ``DashboardWines`` from ``mart``, first publishing the mart from the source if any table is missing."""
    database = resolve_database(spark, mart)
    if not all(map(database.has, PUBLISHED.values())):
        tables = star.build_star(star.build_extracts(ParquetTables(spark, data_dir)))
        publish_tables(tables, resolve_store(spark, work_dir), database)
    return dashboard.DashboardWines.from_mart(database)


def mart_main_page(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    mart: str | None = None,
    setting: Mapping[str, str | None] | None = None,
) -> DataFrame:
    """Build the full main page from the published mart, for all requested settings or a single ``setting``."""
    requests = (
        read_table(spark, data_dir, FACET_REQUESTS)
        if setting is None
        else facets.create_single_request(spark, setting)
    )
    return facets.build_main_page(
        _load_published_wines(spark, data_dir, work_dir, mart), requests
    )


def mart_drill_through(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    mart: str | None = None,
    card: Mapping[str, str | None] | None = None,
) -> DataFrame:
    """Build the full drill-through page from the published mart, for all selected cards or a single ``card``."""
    if card is None:
        card_filter = partial(
            dashboard.only_selected, picks=read_table(spark, data_dir, CARD_PICKS)
        )
    else:
        card_filter = partial(dashboard.only_card, card=card)
    return dashboard.drill_through(
        _load_published_wines(spark, data_dir, work_dir, mart), card_filter
    )
