"""Recommendations from people of like taste.

A user has a taste for each wine style, as strong as its share of their history. A wine's appeal to a taste is
the share of its holders who like the wine, and its affinity for a user is its appeal weighted by all their tastes.

Each taste ranks all wines once. A user goes down the rankings of their tastes until no wine further down all of
them could beat their best (Fagin, Lotem and Naor, "Optimal Aggregation Algorithms for Middleware", 2001).
So the highest affinities are found exactly, and no step pairs all users with all wines.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    col,
    collect_set,
    desc,
    isnull,
    lit,
    posexplode,
    rint,
    transform,
    when,
)

from cellarmart.models.styles import assign_style_clusters
from cellarmart.models.traits import build_traits_column
from cellarmart.operators.constraints import filter_not_null
from cellarmart.operators.joins import (
    size_aware_join,
    repartition_by_size,
    estimate_partition_count,
)
from cellarmart.operators.probing import RankRange, generate_rank_ranges
from cellarmart.operators.ranking import with_group_row_number, top_k
from cellarmart.plans.scores import aggregate_user_wine_ratings
from cellarmart.workspace import (
    run_concurrently,
    fits_broadcast_threshold_in_memory,
    materialize,
)

NUM_STYLES = 12
# Wines that the catalogue lacks share this style.
UNKNOWN_STYLE = 0
# Down to this place, the rankings hold so few wines that those a user has tried fit in one row.
SHORTLIST_SIZE = 100

_ALL_STYLES = range(UNKNOWN_STYLE, NUM_STYLES + 1)
# About how many offers a user gets from the top of the rankings. It only sizes the tasks.
_CANDIDATES_PER_USER = 32


def _sum_by_style(value: Column) -> Column:
    """Aggregate: an array with the sum of ``value`` under each style."""
    return array(
        *(
            F.sum(when(col("styleid") == style, value).otherwise(0.0))
            for style in _ALL_STYLES
        )
    )


def _compute_style_preferences(tried: DataFrame, styles: DataFrame) -> DataFrame:
    """Each user's ``weights``: the share of every style in their history. A like counts double."""
    styled = size_aware_join(tried, styles, "wineid", "left").fillna(
        {"styleid": UNKNOWN_STYLE}
    )
    vote = 1 + col("liked").cast("int")
    tallies = styled.groupBy("userid").agg(
        _sum_by_style(vote).alias("votes"), F.sum(vote).alias("total")
    )
    return tallies.select(
        "userid",
        transform("votes", lambda votes: votes / col("total")).alias("weights"),
    )


def _compute_wine_factors(tried: DataFrame, tastes: DataFrame) -> DataFrame:
    """Each wine's ``appeals`` to every taste. The stronger a user's taste is, the more their opinion counts."""
    # Whole numbers add up the same in any order, which keeps ties and so the rankings repeatable.
    devotions = [rint(F.pow(col("weights")[style], 2) * 1e6) for style in _ALL_STYLES]
    holders = tastes.agg(*map(F.sum, devotions)).first()
    fans = (
        F.sum(devotion * col("liked").cast("int")) / (total or 1)
        for devotion, total in zip(devotions, holders)
    )
    return (
        size_aware_join(tried, tastes, "userid")
        .groupBy("wineid")
        .agg(array(*fans).alias("appeals"))
    )


def _explode_user_weights(users: DataFrame) -> DataFrame:
    return users.select("*", posexplode("weights").alias("styleid", "weight")).filter(
        col("weight") > 0
    )


def _generate_candidates(
    stretch: RankRange, searching: DataFrame, entries: DataFrame, tried: DataFrame
) -> DataFrame:
    """The untried wines among the ``entries`` of a stretch whose affinity is above a user's floor.

    Every user meets the top of the rankings, so those offers are sifted in the task that makes them.
    """
    affinity = sum(
        col("weights")[style] * col("appeals")[style] for style in _ALL_STYLES
    ).alias("affinity")
    if stretch.last > SHORTLIST_SIZE:
        met = stretch.met_by(
            _explode_user_weights(searching), entries, "styleid"
        ).filter(affinity > col("floor"))
        return met.select("userid", "wineid", affinity).join(
            tried, ["userid", "wineid"], "left_anti"
        )
    tasks = estimate_partition_count(searching, growth=_CANDIDATES_PER_USER)
    known = tried.join(
        broadcast(entries.select("wineid")), "wineid", "left_semi"
    ).repartition(tasks, "userid")
    known = known.groupBy("userid").agg(collect_set("wineid").alias("known"))
    users = searching.repartition(tasks, "userid").join(
        known.hint("merge"), "userid", "left"
    )
    untried = isnull("known") | ~array_contains("known", col("wineid"))
    met = stretch.met_by(
        _explode_user_weights(users), entries, "styleid", laid_out=True
    )
    return met.filter((affinity > col("floor")) & untried).select(
        "userid", "wineid", affinity
    )


def top_k_by_affinity(
    tastes: DataFrame, appeals: DataFrame, tried: DataFrame, count: int
) -> DataFrame:
    """For each user's ``weights``, the untried wines whose ``appeals`` give the highest weighted sum."""

    def best_of(offers: DataFrame) -> DataFrame:
        return top_k(
            offers.drop("position").distinct(),
            count,
            ["userid"],
            [desc("affinity"), "wineid"],
        )

    listed = appeals.select("wineid", posexplode("appeals").alias("styleid", "appeal"))
    rankings = materialize(
        with_group_row_number(listed, ["styleid"], [desc("appeal"), "wineid"], "place")
    )
    searching, histories, best, settled = (
        tastes.withColumn("floor", lit(-1.0)),
        tried,
        None,
        [],
    )
    for stretch in generate_rank_ranges(2 * count, 8):
        placed = materialize(
            rankings.filter(col("place").between(stretch.first, stretch.last))
        )
        found = best_of(
            _generate_candidates(
                stretch,
                searching,
                materialize(size_aware_join(appeals, placed, "wineid")),
                histories,
            )
        )
        if best is not None:
            found = best_of(
                found.union(best).repartition(estimate_partition_count(best), "userid")
            )
        best = materialize(found)

        onward = stretch.followed_by(
            _explode_user_weights(searching), rankings, "styleid"
        ).groupBy("userid", "weights")
        ceilings = onward.agg(F.sum(col("weight") * col("appeal")).alias("ceiling"))
        floors = best.filter(col("position") == count).select(
            "userid", col("affinity").alias("floor")
        )
        bounded = ceilings.join(floors, "userid", "left").fillna({"floor": -1.0})
        searching = materialize(
            bounded.filter(col("ceiling") > col("floor")).drop("ceiling")
        )
        if searching.isEmpty():
            return reduce(DataFrame.unionByName, settled, best).select(
                "userid", "position", "wineid", "affinity"
            )
        # Once few users are left, the rows of all others stay out of the further passes.
        if fits_broadcast_threshold_in_memory(searching.select("userid")):
            remaining = broadcast(searching.select("userid"))
            settled.append(best.join(remaining, "userid", "left_anti"))
            best, histories = (
                rows.join(remaining, "userid", "left_semi") for rows in (best, tried)
            )


def recommend(ratings: DataFrame, wines: DataFrame, count: int = 5) -> DataFrame:
    """For each user in ``ratings``, the wines with the highest ``affinity`` that only others have rated."""
    entries = wines.select("wineid", build_traits_column("grapes", "harmonize"))
    rated = repartition_by_size(
        filter_not_null(ratings, "userid", "wineid", "rating"), "userid", "wineid"
    )
    tried, styles = run_concurrently(
        lambda: materialize(
            aggregate_user_wine_ratings(rated).select("userid", "wineid", "liked")
        ),
        lambda: materialize(assign_style_clusters(entries, NUM_STYLES).drop("traits")),
    )
    tastes = materialize(_compute_style_preferences(tried, styles))
    return top_k_by_affinity(
        tastes, materialize(_compute_wine_factors(tried, tastes)), tried, count
    )
