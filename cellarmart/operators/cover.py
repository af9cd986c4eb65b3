"""Greedy set cover, computed independently for each group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_except,
    col,
    collect_list,
    concat,
    desc,
    flatten,
    get,
    inline,
    lit,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
)

from cellarmart.operators.joins import skew_join
from cellarmart.operators.ranking import first_per_group
from cellarmart.operators.reshape import union_all
from cellarmart.workspace import materialize

# Maximum number of distinct candidates a group can have to be collected into one row and solved there.
MAX_OFFERS_PER_ROW = 20_000


def greedy_cover(candidates: DataFrame, group_col: str) -> DataFrame:
    """Repeatedly select each group's candidate with the most uncovered ``items``, breaking ties by lowest ``rank``.

    Returns each selection's ``rank``, 1-based ``position``, ``gain`` and cumulative count of ``covered`` items.
    Among candidates with identical uncovered items only the best ranked can be selected, so every selection
    shrinks a group. Distributed iterations run until no group exceeds ``MAX_OFFERS_PER_ROW`` candidates.
    """
    selections = []
    while True:
        non_empty = candidates.filter(size("items") > 0).withColumn(
            "items", sort_array("items")
        )
        candidates = materialize(
            non_empty.groupBy(group_col, "items").agg(F.min("rank").alias("rank"))
        )
        if (
            candidates.groupBy(group_col)
            .count()
            .filter(col("count") > MAX_OFFERS_PER_ROW)
            .isEmpty()
        ):
            break
        selections.append(
            first_per_group(candidates, [group_col], [size("items").desc(), "rank"])
        )
        selected = selections[-1].select(group_col, col("items").alias("chosen"))
        candidates = skew_join(candidates, selected, group_col).withColumn(
            "items", array_except("items", "chosen")
        )
    gains = union_all(
        [*selections, _select_remaining_candidates(candidates, group_col)]
    ).withColumn("gain", size("items"))
    # Gains are non-increasing and ties are broken by rank, so this ordering matches the selection order.
    selection_window = Window.partitionBy(group_col).orderBy(desc("gain"), "rank")
    return gains.select(
        group_col,
        "rank",
        row_number().over(selection_window).cast("long").alias("position"),
        col("gain").cast("long"),
        F.sum("gain").over(selection_window).alias("covered"),
    )


def _candidate_sort_key(items: Column, rank: Column) -> Column:
    return struct(
        (-size(items)).alias("order"), rank.alias("rank"), items.alias("items")
    )


def _select_remaining_candidates(candidates: DataFrame, group_col: str) -> DataFrame:
    """Run the remaining greedy iterations on a sorted array of each group's candidates."""

    def select_next(acc: Column, iteration: Column) -> Column:
        selected_items = get(acc, iteration - 1)["items"]
        remaining = transform(
            F.slice(acc, iteration + 1, size(acc)),
            lambda candidate: _candidate_sort_key(
                array_except(candidate["items"], selected_items), candidate["rank"]
            ),
        )
        non_empty = sort_array(
            F.filter(remaining, lambda candidate: candidate["order"] < 0)
        )
        return concat(F.slice(acc, 1, iteration), non_empty)

    sorted_candidates = sort_array(
        collect_list(_candidate_sort_key(col("items"), col("rank")))
    )
    iterations = sequence(lit(1), size(array_distinct(flatten("standings.items"))))
    groups = candidates.groupBy(group_col).agg(sorted_candidates.alias("standings"))
    return groups.select(
        group_col, inline(aggregate(iterations, "standings", select_next))
    ).drop("order")
