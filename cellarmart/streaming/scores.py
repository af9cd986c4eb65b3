"""Live scores and top-k rankings from a stream of ratings. The state is one running total per wine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from cellarmart.operators.constraints import filter_not_null
from cellarmart.operators.joins import skew_join
from cellarmart.operators.ranking import top_k
from cellarmart.operators.spans import build_key_pruning_filter
from cellarmart.plans.dashboard import get_eligible_wines
from cellarmart.plans.scores import score_sort_order, rating_aggregates, with_score
from cellarmart.sources.tables import TableSource
from cellarmart.streaming.runner import StreamRunner
from cellarmart.workspace import materialize

LIVE_MEANS = "live_means"
LIVE_TOP = "live_top"


def _running_means(ratings: DataFrame) -> DataFrame:
    totals = (
        filter_not_null(ratings, "wineid")
        .groupBy("wineid")
        .agg(*rating_aggregates(), F.max("date").alias("last_date"))
    )
    return with_score(totals).select(
        "wineid", "rating_count", "avg_rating", "last_date"
    )


def maintain_means(runner: StreamRunner, ratings: DataFrame) -> StreamingQuery:
    """Upsert the running means of the wines updated by each batch into ``LIVE_MEANS``."""
    means_table = runner.store.table(LIVE_MEANS)
    return runner.on_updates(
        LIVE_MEANS,
        _running_means(ratings),
        lambda df, batch_name: means_table.merge(df, ["wineid"], batch_name),
    )


def maintain_top_wines(
    runner: StreamRunner, ratings: DataFrame, catalogue: TableSource, k: int = 5
) -> StreamingQuery:
    """Refresh ``LIVE_TOP``, the top ``k`` wines per country and type, after each batch.

    The catalogue is read once, when the stream first starts. Each batch ranks its updated wines against the current
    top wines in their groups. Any other wine can enter only when a top wine's score drops, so all scores are stored too.
    """
    group_cols = ["country", "type"]
    scores_table = runner.store.table(f"{LIVE_TOP}_scores", [*group_cols, "wineid"])
    top_table = runner.store.table(LIVE_TOP)
    wines_table = runner.store.table(f"{LIVE_TOP}_wines")
    wines_table.create(
        lambda: get_eligible_wines(catalogue).select("wineid", *group_cols)
    )

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        scores_table.merge(
            batch_df.join(wines_table.read(), "wineid"), ["wineid"], batch_name
        )
        candidates = scores_table.read_batch(batch_name)
        if top_table.exists():
            current_top = top_table.read().join(
                candidates.select(*group_cols).distinct(), group_cols, "left_semi"
            )
            rescored = current_top.join(
                candidates.select("wineid", col("avg_rating").alias("new_rating")),
                "wineid",
            )
            stale_groups = materialize(
                rescored.filter(col("new_rating") < col("avg_rating"))
                .select(*group_cols)
                .distinct()
            )
            candidates = candidates.unionByName(
                current_top.join(candidates, "wineid", "left_anti").drop("position")
            )
            if not stale_groups.isEmpty():
                group_scores = skew_join(
                    scores_table.read(only=build_key_pruning_filter(stale_groups)),
                    stale_groups,
                    group_cols,
                    "left_semi",
                )
                candidates = candidates.unionByName(group_scores).distinct()
        new_top = top_k(candidates, k, group_cols, score_sort_order())
        top_table.merge(
            new_top.select(
                *group_cols, "position", "wineid", "avg_rating", "rating_count"
            ),
            group_cols,
            batch_name,
        )

    return runner.on_updates(
        LIVE_TOP,
        _running_means(filter_not_null(ratings, "rating")).drop("last_date"),
        process_batch,
    )
