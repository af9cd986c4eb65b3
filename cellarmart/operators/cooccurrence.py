"""Exact nearest neighbours of items by the cosine similarity of their owner sets.

An owner of n items generates n * n pairs. Owners whose items fit one tile are counted directly, at a bounded cost per
link. All other owners are *busy*, and their inverted lists are probed instead: each item scans its owners from least
to most active, and each list from the rarest item on, only while an upper bound beats its current k-th best. Every
pair that survives pruning is counted exactly before it is ranked, so the tile size does not affect the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bit_count,
    bit_or,
    col,
    collect_list,
    count,
    desc,
    expr,
    floor,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    named_struct,
    posexplode,
    rint,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from cellarmart.operators import probing
from cellarmart.operators.joins import repartition_by_size, skew_join, spread
from cellarmart.operators.ranking import (
    with_global_row_number,
    with_group_row_number,
    top_k,
)
from cellarmart.workspace import (
    fits_broadcast_threshold,
    materialize,
    materialize_if_large,
)

# Number of 64-bit words in the bitmap signature of an item's busy owners. Collisions only loosen the upper bound.
SIGNATURE_WORDS = 4

# Approximate size ratio of the counted pairs to their links. Only used to size partitions.
_PAIR_GROWTH = 4


def cosine_neighbours(links: DataFrame, k: int, min_common: int = 2) -> DataFrame:
    """Return each item's ``k`` most similar ``other`` items, given distinct (``owner``, ``item``) links.

    Also returns ``position``, the number of ``common`` owners (at least ``min_common``) and the
    ``similarity``. Similarities equal to nine decimals tie, and the lower id comes first.
    """
    links = _with_link_stats(materialize(links), min_common)
    busy_links = materialize(links.filter(isnotnull("activity")))
    top_pairs = _TopKPairs(busy_links.select("owner", "item"), k, min_common)
    top_pairs.consider(_count_cooccurrences(links.filter(isnull("activity"))))

    probes = busy_links.filter(col("one.busy") >= min_common)
    if not probes.isEmpty():
        # ``left`` counts an item's busy owners from this one to the most active.
        # A pair is found at its first common owner.
        probes = with_group_row_number(
            probes, ["item"], [desc("activity")], "left"
        ).filter(col("left") >= min_common)
        inverted_lists = with_group_row_number(
            probes, ["owner"], ["one.owners", "item"], "place"
        )
        _probe_inverted_lists(
            materialize(inverted_lists.select("owner", "place", "item", "one", "left")),
            top_pairs,
        )
    similarity = (col("common") / col("norm")).alias("similarity")
    return top_pairs.pairs.select("item", "other", "common", similarity, "position")


def _with_link_stats(links: DataFrame, min_common: int) -> DataFrame:
    """Add each busy owner's ``activity`` rank and a ``one`` struct of the item statistics used for upper bounds."""
    owner_counts = materialize_if_large(
        links.groupBy("owner").count().filter(col("count") > probing.TILE_SIDE)
    )
    busy_owners = with_global_row_number(
        owner_counts, ["count", "owner"], "activity"
    ).drop("count")
    ranked = skew_join(links, busy_owners, "owner", "left")
    # A broadcast join is cheaper to recompute than to materialize. Materialize a shuffle join so it runs only once.
    ranked = ranked if fits_broadcast_threshold(busy_owners) else materialize(ranked)
    bit = expr("shiftleft(1L, int(activity % 64))")
    word = floor(col("activity") / 64) % SIGNATURE_WORDS
    signature = (
        bit_or(when(word == index, bit).otherwise(0))
        for index in range(SIGNATURE_WORDS)
    )
    stats = (
        count("*").alias("owners"),
        count("activity").alias("busy"),
        array(*signature).alias("signature"),
    )
    items = ranked.groupBy("item").agg(struct("item", *stats).alias("one"))
    return skew_join(
        ranked,
        materialize(items.filter(col("one.owners") >= min_common)),
        "item",
        keys_from=links,
    )


def _count_cooccurrences(links: DataFrame) -> DataFrame:
    """Return every item pair that shares an owner in ``links``, with the co-occurrence count as ``counted``.

    Pairs are partitioned by their rarer item to avoid skew on popular items. Each link carries its more frequent
    partners through the shuffle as arrays, which are only exploded into rows afterwards.
    """
    rarest_first = sort_array(
        collect_list(struct("one.owners", "one.item", "one.busy", "one.signature"))
    )
    owner_items = (
        spread(links, "owner").groupBy("owner").agg(rarest_first.alias("strip"))
    )
    tails = owner_items.select(posexplode("strip").alias("at", "one"), "strip").filter(
        col("at") + 1 < size("strip")
    )
    tails = tails.select(
        "one", F.slice("strip", col("at") + 2, size("strip")).alias("tail")
    )
    item = col("one")
    partners = {
        "other": col("tail.item"),
        "other_owners": col("tail.owners"),
        "is_smaller": transform(
            "tail.busy", lambda busy_count: item["busy"] <= busy_count
        ),
        "uncounted": transform(
            "tail", lambda other: _busy_overlap_upper_bound(item, other)
        ),
    }
    pair_arrays = tails.select(
        "one.item",
        "one.owners",
        *(values.alias(name) for name, values in partners.items()),
    )
    cooccurrences = repartition_by_size(pair_arrays, "item", growth=_PAIR_GROWTH)
    cooccurrences = cooccurrences.select(
        "item", "owners", inline(arrays_zip(*partners))
    )
    pairs = cooccurrences.groupBy(*cooccurrences.columns).agg(
        count("*").alias("counted")
    )
    reversed_pair = struct(col("other").alias("item"), col("item").alias("other"))
    return pairs.select(
        inline(array(struct("item", "other"), reversed_pair)),
        sqrt(col("owners").cast("double") * col("other_owners")).alias("norm"),
        when(col("is_smaller"), col("item")).otherwise(col("other")).alias("smaller"),
        "uncounted",
        "counted",
    )


def _busy_overlap_upper_bound(item: Column, other: Column) -> Column:
    """Return an upper bound on the number of busy owners that two items share.

    The bound is the number of shared signature bits plus the smaller collision count, or zero if no bit is shared.
    """

    def count_shared_bits(*sides: Column) -> Column:
        words = (
            [side["signature"][index] for side in sides]
            for index in range(SIGNATURE_WORDS)
        )
        return sum(bit_count(left.bitwiseAND(right)) for left, right in words)

    shared_bits = count_shared_bits(item, other)
    collisions = least(
        *(side["busy"] - count_shared_bits(side, side) for side in (item, other))
    )
    return when(shared_bits > 0, shared_bits + collisions).otherwise(0)


def _pair_columns(uncounted: Column) -> list[Column]:
    """Build pair columns from ``one`` and ``other``. Common busy owners are looked up from the ``smaller`` side."""
    smaller = when(col("one.busy") <= col("other.busy"), col("one.item")).otherwise(
        col("other.item")
    )
    norm = sqrt(col("one.owners").cast("double") * col("other.owners"))
    columns = {
        "item": col("one.item"),
        "other": col("other.item"),
        "norm": norm,
        "smaller": smaller,
    }
    return [
        *(value.alias(name) for name, value in columns.items()),
        uncounted.alias("uncounted"),
    ]


def _neighbour_sort_key(
    common: Column, norm: Column | str = "norm", other: Column | str = "other"
) -> Column:
    """Build an ascending sort key that ranks neighbours by highest similarity, then lowest id."""
    return named_struct(
        lit("distance"), -rint(try_divide(common, norm) * 1e9), lit("other"), other
    )


def _beats_threshold(sort_key: Column) -> Column:
    return isnull("floor") | (sort_key < col("floor"))


class _TopKPairs:
    """Track each item's current top-k ``pairs`` with their exact counts."""

    def __init__(self, busy_links: DataFrame, k: int, min_common: int):
        self._busy_links = busy_links
        self._k = k
        self.min_common = min_common
        self.pairs: DataFrame | None = None
        self._floors: DataFrame | None = None

    def with_floor(self, df: DataFrame) -> DataFrame:
        """Add the pruning threshold ``floor``: the sort key of the item's k-th best pair, or null if it has fewer."""
        return skew_join(df, self._floors, "item", "left")

    def consider(self, candidates: DataFrame) -> None:
        """Merge in candidate pairs that have ``counted`` common owners and at most ``uncounted`` more.

        Candidates with the best upper bounds are counted first, since they tighten the thresholds for the rest.
        If an item's best remaining candidate cannot beat its threshold, all its remaining candidates are pruned.
        """
        upper_bound = col("counted") + col("uncounted")
        candidates = materialize(candidates.filter(upper_bound >= self.min_common))
        top_candidates = materialize(
            top_k(candidates, self._k + 1, ["item"], [_neighbour_sort_key(upper_bound)])
        )
        self._count_and_rank(top_candidates.filter(col("position") <= self._k))

        can_enter_top_k = _beats_threshold(_neighbour_sort_key(upper_bound))
        runners_up = top_candidates.filter(col("position") > self._k).join(
            self._floors, "item", "left"
        )
        pending_items = materialize(
            runners_up.filter(can_enter_top_k).select("item", "floor")
        )
        if not pending_items.isEmpty():
            eligible_pairs = skew_join(candidates, pending_items, "item").filter(
                can_enter_top_k
            )
            self._count_and_rank(
                materialize(
                    eligible_pairs.join(self.pairs, ["item", "other"], "left_anti")
                )
            )

    def _count_and_rank(self, candidates: DataFrame) -> None:
        """Compute exact counts for materialized ``candidates``, then update the top-k pairs and thresholds."""
        pair_cols = ["item", "other", "norm"]
        if self.pairs is not None and candidates.isEmpty():
            return
        larger = (
            when(col("smaller") == col("item"), col("other"))
            .otherwise(col("item"))
            .alias("larger")
        )
        lookups = candidates.filter(col("uncounted") > 0).select(
            *pair_cols, "smaller", larger
        )
        lookups = skew_join(
            lookups, self._busy_links.toDF("owner", "smaller"), "smaller"
        )
        shared_owners = skew_join(
            lookups,
            self._busy_links.toDF("owner", "larger"),
            ["owner", "larger"],
            "left_semi",
        )
        partial_counts = candidates.select(*pair_cols, "counted").union(
            shared_owners.select(*pair_cols, lit(1))
        )
        exact_counts = (
            partial_counts.groupBy(*pair_cols)
            .agg(F.sum("counted").alias("common"))
            .filter(col("common") >= self.min_common)
        )
        if self.pairs is not None:
            # Take the max, since a probed pair's count excludes the non-busy owners counted earlier.
            exact_counts = (
                exact_counts.union(self.pairs.drop("position"))
                .groupBy(*pair_cols)
                .agg(F.max("common").alias("common"))
            )
        sort_key = _neighbour_sort_key(col("common"))
        self.pairs = materialize(top_k(exact_counts, self._k, ["item"], [sort_key]))
        kth_pairs = self.pairs.filter(col("position") == self._k)
        self._floors = materialize(kth_pairs.select("item", sort_key.alias("floor")))


def _probe_inverted_lists(inverted_lists: DataFrame, top_pairs: _TopKPairs) -> None:
    """Update ``top_pairs`` with every pair that could reach the top k through busy owners alone."""
    entries = inverted_lists.select(
        "owner", "place", col("one").alias("other"), col("left").alias("other_left")
    )
    probes = materialize(top_pairs.with_floor(inverted_lists.drop("place")))
    for rank_range in probing.generate_rank_ranges(32, 16):
        candidates = rank_range.met_by(probes, entries, "owner").filter(
            col("item") != col("other.item")
        )
        pair_cols = _pair_columns(_busy_overlap_upper_bound(col("one"), col("other")))
        candidates = candidates.select(
            *pair_cols, least("left", "other_left").alias("left"), "floor"
        )
        upper_bound = least("uncounted", "left")
        eligible_pairs = candidates.filter(
            (upper_bound >= top_pairs.min_common)
            & _beats_threshold(_neighbour_sort_key(upper_bound))
        )
        top_pairs.consider(
            eligible_pairs.drop("left", "floor")
            .distinct()
            .withColumn("counted", lit(0).cast("long"))
        )

        next_probes = rank_range.followed_by(
            top_pairs.with_floor(probes.drop("floor")), entries, "owner"
        )
        probes = materialize(
            next_probes.filter(_can_improve_top_k()).select(*probes.columns)
        )
        if probes.isEmpty():
            return


def _can_improve_top_k() -> Column:
    """Check whether a list can still yield a better pair. Items after ``other`` have higher ids or more owners."""

    def bound_beats_threshold(owner_count: Column, other: Column) -> Column:
        return _beats_threshold(
            _neighbour_sort_key(
                col("left"), sqrt(col("one.owners").cast("double") * owner_count), other
            )
        )

    owner_count = col("other.owners")
    return bound_beats_threshold(
        owner_count, col("other.item")
    ) | bound_beats_threshold(owner_count + 1, lit(-(2**63)))
