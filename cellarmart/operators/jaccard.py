"""Find up to k neighbours per set at or above a Jaccard similarity threshold. Exact for sets of any size.

Uses prefix and positional filtering: two similar sets share one of the rarest features of each, and from the first
shared feature onwards each must contain the whole overlap (Xiao et al., "Efficient Similarity Joins for Near
Duplicate Detection", 2008). Each set probes the posting lists of those features, and stops once it has enough
neighbours or the remaining entries cannot meet the threshold.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_count,
    col,
    collect_list,
    dense_rank,
    desc,
    explode,
    expr,
    floor,
    inline,
    lit,
    row_number,
    size,
    sort_array,
    struct,
)

from cellarmart.operators.joins import size_aware_join
from cellarmart.operators.probing import generate_rank_ranges
from cellarmart.operators.ranking import (
    with_global_row_number,
    with_group_row_number,
    top_k,
)
from cellarmart.workspace import materialize, materialize_if_large

_SET_COLUMNS = ("set", "size", "signature", "features")


def jaccard_neighbours(items: DataFrame, k: int, threshold: Fraction) -> DataFrame:
    """Return ``k`` neighbours (``other``, ``similarity``) per ``item``, or all of them if there are fewer.

    Each input row holds an ``item`` and an array of distinct ``features``.
    """
    items = materialize_if_large(
        items.withColumn("features", sort_array("features"))
    ).filter(size("features") > 0)
    by_features = top_k(items, k + 1, ["features"], ["item"]).groupBy("features")
    sets = by_features.agg(
        F.min("item").alias("set"), collect_list("item").alias("members")
    )
    sets = materialize(
        sets.withColumns({"size": size("features"), "signature": _signature()})
    )

    # Items with identical features share a shortlist, so it keeps k + 1 entries to allow for the self-match.
    candidates = sets.select(
        "set", explode("members").alias("other"), lit(1.0).alias("similarity")
    )
    postings = materialize(
        with_group_row_number(
            _build_prefix_index(sets, threshold),
            ["feature"],
            [desc("reach"), "set"],
            "place",
        )
    )
    entry_aliases = {
        name: f"entry_{name}" for name in (*_SET_COLUMNS, "reach", "members")
    }
    entries = postings.select("feature", "place", *entry_aliases).withColumnsRenamed(
        entry_aliases
    )
    probes = postings.filter(size("members") <= k).select(
        "feature", *_SET_COLUMNS, "reach"
    )
    for rank_range in generate_rank_ranges(32, 16):
        candidates = candidates.union(
            _verify_candidates(rank_range.met_by(probes, entries, "feature"), threshold)
        )
        ranked = materialize(_top_k_candidates(candidates, k + 1))
        viable_probes = rank_range.followed_by(probes, entries, "feature").filter(
            col("entry_reach") >= col("size")
        )
        completed_sets = ranked.filter(col("position") == k + 1)
        probes = materialize(
            viable_probes.drop(*entry_aliases.values()).join(
                completed_sets, "set", "left_anti"
            )
        )
        candidates = ranked.drop("position")
        if probes.isEmpty():
            break

    shortlist = sort_array(
        collect_list(struct("position", "other", "similarity"))
    ).alias("shortlist")
    shortlists = (
        ranked.groupBy("set")
        .agg(shortlist)
        .join(sets.select("set", "features").hint("merge"), "set")
    )
    neighbours = F.slice(
        F.filter("shortlist", lambda candidate: candidate["other"] != col("item")), 1, k
    )
    return (
        size_aware_join(items, shortlists, "features")
        .select("item", inline(neighbours))
        .drop("position")
    )


def _top_k_candidates(candidates: DataFrame, k: int) -> DataFrame:
    """Return each set's top ``k`` distinct candidates.

    Duplicates share a rank, so Spark can apply the group limit before the shuffle.
    """
    position = dense_rank().over(
        Window.partitionBy("set").orderBy(desc("similarity"), "other")
    )
    return (
        candidates.withColumn("position", position)
        .filter(col("position") <= k)
        .distinct()
    )


def _signature() -> Column:
    """Build a bitmap with one bit per hashed feature.

    The Hamming distance between two signatures is a lower bound on the size of the sets' symmetric difference.
    """
    return expr(
        "aggregate(features, 0L, (bits, feature) -> bits | shiftleft(1L, hash(feature)))"
    )


def _build_prefix_index(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Index each set by its prefix features, those that can be the rarest it shares with a match.

    ``reach`` is the maximum size of a match whose rarest shared feature is the indexed one. Features are encoded
    as integer ids; those unique to one set are dropped, but still count towards its ``size``.
    """
    set_features = sets.select("set", explode("features").alias("name"))
    vocabulary = with_global_row_number(
        materialize(set_features.groupBy("name").count().filter(col("count") > 1)),
        ["name"],
        "feature",
    )
    frequency_window = Window.partitionBy("set").orderBy(desc("count"), "feature")
    full_window = frequency_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = size_aware_join(set_features, vocabulary, "name").withColumns(
        {
            "overlap": row_number().over(frequency_window),
            "features": collect_list("feature").over(full_window),
        }
    )
    overlap, (numerator, denominator) = (
        col("overlap").cast("long"),
        threshold.as_integer_ratio(),
    )
    prefixes = ranked.join(sets.drop("features").hint("merge"), "set").filter(
        overlap * denominator >= col("size") * numerator
    )
    max_match_size = floor(overlap * (numerator + denominator) / numerator) - col(
        "size"
    )
    return prefixes.select(
        "feature", *_SET_COLUMNS, "members", max_match_size.alias("reach")
    )


def _verify_candidates(pairs: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the members of candidate sets that meet the threshold, with exact similarities. Excludes self-pairs."""
    numerator, denominator = threshold.as_integer_ratio()
    total_size = col("size") + col("entry_size")
    within_size_bounds = (col("entry_size") <= col("reach")) & (
        col("size") <= col("entry_reach")
    )
    hamming_distance = bit_count(col("signature").bitwiseXOR(col("entry_signature")))
    candidates = pairs.filter(
        within_size_bounds
        & (
            hamming_distance * (denominator + numerator)
            <= total_size * (denominator - numerator)
        )
    )
    overlap = size(array_intersect("features", "entry_features"))
    matches = candidates.filter(
        (col("set") != col("entry_set"))
        & (overlap * (denominator + numerator) >= total_size * numerator)
    )
    return matches.select(
        "set", explode("entry_members"), overlap / (total_size - overlap)
    )
