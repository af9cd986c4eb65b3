"""Wine recommendations for a wine or food, based on user likes or on grape and pairing similarity."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, avg, concat, lit, when

from cellarmart.functions.lists import parse_list, prefix_items
from cellarmart.operators.cooccurrence import cosine_neighbours
from cellarmart.operators.jaccard import jaccard_neighbours
from cellarmart.operators.joins import repeated_join, skew_join
from cellarmart.plans.scores import get_likes
from cellarmart.workspace import materialize

# Number of PageRank iterations between lineage truncations.
STEPS_PER_PLAN = 2


def find_co_liked_wines(ratings: DataFrame, count: int = 5) -> DataFrame:
    """Find each wine's nearest neighbours by cosine similarity of likes, with at least two users in common."""
    neighbours = cosine_neighbours(
        get_likes(ratings).toDF("owner", "item"), count, min_common=2
    )
    renames = {"item": "wineid", "other": "other_wineid", "common": "common_likers"}
    return neighbours.select(
        "item", "position", "other", "common", "similarity"
    ).withColumnsRenamed(renames)


def find_substitutes(
    wines: DataFrame, count: int = 5, threshold: Fraction = Fraction(3, 5)
) -> DataFrame:
    """Find each wine's neighbours with a Jaccard similarity of at least ``threshold`` on grapes and foods."""
    features = concat(prefix_items("grapes"), prefix_items("harmonize"))
    items = wines.select("wineid", features).toDF("item", "features")
    return jaccard_neighbours(items, count, threshold).toDF(
        "wineid", "other_wineid", "similarity"
    )


def compute_food_pagerank(
    wines: DataFrame,
    ratings: DataFrame,
    food: str,
    iterations: int = 10,
    damping: float = 0.85,
) -> DataFrame:
    """Run personalised PageRank on the user-wine graph of likes, seeded with liked wines that list ``food``.

    Each iteration splits a wine's score among the users who like it, then each user's score among
    the wines they like. The walk restarts at the seeds with probability ``1 - damping``.
    """
    paired_wines = wines.filter(array_contains(parse_list("harmonize"), food))
    seeds = paired_wines.select("wineid", lit(True).alias("is_seed"))
    edges = materialize(
        skew_join(
            get_likes(ratings), seeds, "wineid", "left", keys_from=ratings
        ).fillna(False)
    )
    seed_count = edges.filter("is_seed").select("wineid").distinct().count()
    is_seed = F.max("is_seed")
    initial_score = when(is_seed, 1 / max(seed_count, 1)).otherwise(0.0)

    def aggregate_by_wine(df: DataFrame, score: Column) -> DataFrame:
        contribution = (score / F.count("*")).alias("share")
        return df.groupBy("wineid").agg(
            is_seed.alias("is_seed"), score.alias("walk_score"), contribution
        )

    scores = aggregate_by_wine(edges, initial_score)
    with repeated_join(edges, "wineid") as join_on_wine, repeated_join(
        edges, "userid"
    ) as join_on_user:
        for iteration in range(1, iterations + 1):
            users = (
                join_on_wine(scores.select("wineid", "share"))
                .groupBy("userid")
                .agg(avg("share").alias("share"))
            )
            scores = aggregate_by_wine(
                join_on_user(users),
                damping * F.sum("share") + (1 - damping) * initial_score,
            )
            if iteration % STEPS_PER_PLAN == 0 or iteration == iterations:
                scores = materialize(scores)
    return scores.drop("share")
