"""User taste profiles and recommendations of top wines that each user has not yet rated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    desc,
    least,
    lit,
    posexplode,
    struct,
    when,
)

from cellarmart.operators.constraints import filter_not_null
from cellarmart.operators.joins import (
    size_aware_join,
    build_hot_key_predicate,
    repartition_by_size,
    skew_join,
)
from cellarmart.operators.ranking import (
    find_first_free_ranks,
    first_per_group,
    with_global_row_number,
    with_group_row_number,
)
from cellarmart.plans.dashboard import DashboardWines
from cellarmart.plans.pairings import with_pairings
from cellarmart.plans.scores import (
    score_sort_order,
    get_likes,
    aggregate_user_wine_ratings,
)
from cellarmart.schemas import FACETS
from cellarmart.workspace import materialize, materialize_if_large

# Extra candidates kept per segment beyond the requested number of recommendations. Does not affect results.
RANK_BUFFER = 32


def build_taste_profiles(
    wines: DataFrame, ratings: DataFrame, pictures: DataFrame
) -> DataFrame:
    """Compute each user's rating activity and the most common country, type and food among their liked wines.

    Each user's votes are exploded and aggregated in a single task of bounded size. The few users with too many
    ratings for that (hot keys) skip the repartition by user and are partially aggregated in place, then merged.
    """
    traits = with_pairings(wines, pictures).select(
        "wineid", "country", "type", "pairings"
    )
    valid_ratings = filter_not_null(ratings, "userid", "wineid", "rating")
    is_hot_key = build_hot_key_predicate(valid_ratings, "userid")
    non_skewed_profiles = _aggregate_profiles(
        repartition_by_size(
            _build_trait_votes(
                (
                    valid_ratings
                    if is_hot_key is None
                    else valid_ratings.filter(~is_hot_key)
                ),
                traits,
            ),
            "userid",
            growth=2,
        )
    )
    return (
        non_skewed_profiles
        if is_hot_key is None
        else non_skewed_profiles.union(
            _aggregate_profiles(
                _build_trait_votes(valid_ratings.filter(is_hot_key), traits)
            )
        )
    )


def _build_trait_votes(ratings: DataFrame, traits: DataFrame) -> DataFrame:
    """Return one row per user and wine, with the facet values to count in the ``ballot`` array."""
    user_wines = size_aware_join(
        aggregate_user_wine_ratings(repartition_by_size(ratings, "userid", "wineid")),
        traits,
        "wineid",
        keys_from=ratings,
    )
    # Slot 0 is a placeholder used to count every rated wine. Liked wines also add values for the three facets.
    placeholder = array(lit(""))
    facet_values = when(
        col("liked"), concat(placeholder, array("country", "type"), "pairings")
    ).otherwise(placeholder)
    return user_wines.select("userid", "n", "total", facet_values.alias("ballot"))


def _aggregate_profiles(trait_votes: DataFrame) -> DataFrame:
    facet_totals = (
        filter_not_null(
            trait_votes.select(
                "userid", "n", "total", posexplode("ballot").alias("slot", "value")
            ),
            "value",
        )
        .groupBy("userid", least("slot", lit(len(FACETS))).alias("slot"), "value")
        .agg(
            F.count("*").alias("wines"),
            F.sum("n").alias("n"),
            F.sum("total").alias("total"),
        )
    )

    def get_user_total(measure: str) -> Column:
        return F.sum(when(col("slot") == 0, col(measure)))

    def get_top_facet_value(slot: int) -> Column:
        return F.min(when(col("slot") == slot, struct(-col("wines"), "value")))["value"]

    return facet_totals.groupBy("userid").agg(
        get_user_total("n").alias("rating_count"),
        get_user_total("wines").alias("wine_count"),
        (get_user_total("total") / get_user_total("n")).alias("mean_rating"),
        *(
            get_top_facet_value(slot).alias(f"top_{facet}")
            for slot, facet in enumerate(FACETS, start=1)
        ),
    )


def top_unrated_per_user(
    dashboard_wines: DashboardWines, ratings: DataFrame, count: int = 5
) -> DataFrame:
    """Recommend the top wines each user has not rated from the segment in which they like the most wines.

    Each segment (country and type) is ranked once. Only likes determine the preferred segment, and for most users
    only their ratings of its top candidates affect the result, so other ratings are not shuffled. Users who have
    rated nearly all of the top candidates fall back to a join against the full ranking.
    """
    ranking = _rank_wines_by_segment(dashboard_wines)
    liked_wines = skew_join(get_likes(ratings), ranking, "wineid", keys_from=ratings)
    preferred_segments = first_per_group(
        liked_wines.groupBy("userid", "kind").count(),
        ["userid"],
        [desc("count"), "kind"],
    )

    top_candidates = materialize(ranking.filter(col("place") <= count + RANK_BUFFER))
    users, rated_ranks = _find_rated_ranks(
        preferred_segments,
        skew_join(ratings, top_candidates, "wineid", "left_semi"),
        top_candidates,
    )
    has_enough_candidates = col("taken_count") <= RANK_BUFFER
    recommendations = _select_top_unrated(
        users.filter(has_enough_candidates), rated_ranks, top_candidates, count
    )

    fallback_users = materialize(users.filter(~has_enough_candidates))
    if fallback_users.isEmpty():
        return recommendations
    users, rated_ranks = _find_rated_ranks(
        fallback_users,
        skew_join(ratings, fallback_users, "userid", "left_semi"),
        ranking,
    )
    return recommendations.union(
        _select_top_unrated(users, rated_ranks, ranking, count)
    )


def _rank_wines_by_segment(dashboard_wines: DashboardWines) -> DataFrame:
    """Compute each wine's rank (``place``) within its segment (``kind``, an id assigned in country and type order)."""
    segment_keys = ["country", "type"]
    wines = materialize_if_large(
        dashboard_wines.wines.select(*segment_keys, "wineid", "avg_rating")
    )
    segments = with_global_row_number(
        wines.select(*segment_keys).distinct(), segment_keys, "kind"
    )
    return materialize(
        with_group_row_number(
            skew_join(wines, segments, segment_keys),
            ["kind"],
            score_sort_order(),
            "place",
        )
    )


def _find_rated_ranks(
    users: DataFrame, ratings: DataFrame, ranking: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return ``users`` with the number of wines rated in their segment (``taken_count``), and all rated ranks per user."""
    user_segment_keys = ["userid", "kind"]
    rated_ranks = materialize(
        skew_join(aggregate_user_wine_ratings(ratings), ranking, "wineid").select(
            *user_segment_keys, "place"
        )
    )
    rated_counts = rated_ranks.groupBy(*user_segment_keys).agg(
        F.count("*").alias("taken_count")
    )
    return (
        materialize(
            users.select(*user_segment_keys)
            .join(rated_counts, user_segment_keys, "left")
            .fillna({"taken_count": 0})
        ),
        rated_ranks,
    )


def _select_top_unrated(
    users: DataFrame, rated_ranks: DataFrame, ranking: DataFrame, count: int
) -> DataFrame:
    unrated_ranks = find_first_free_ranks(users, rated_ranks, ["userid", "kind"], count)
    wines = skew_join(unrated_ranks, ranking, ["kind", "place"])
    return wines.select("userid", "position", "country", "type", "wineid", "avg_rating")
