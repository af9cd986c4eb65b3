"""Food pairings: the items in a wine's ``harmonize`` list that have a picture."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, collect_set, explode, size

from cellarmart.functions.constants import filter_items_in
from cellarmart.functions.lists import distinct_items, parse_list
from cellarmart.operators.joins import skew_join

# Maximum number of foods with pictures to inline as a literal. Larger sets use a join instead.
MAX_INLINE_FOODS = 1_000


def with_pairings(wines: DataFrame, pictures: DataFrame) -> DataFrame:
    """Add ``pairings``, an array of each wine's distinct foods that have a picture. Expects one row per ``wineid``."""
    foods = [row.snacks for row in pictures.select("snacks").take(MAX_INLINE_FOODS + 1)]
    if len(foods) <= MAX_INLINE_FOODS:
        parsed_wines = wines.withColumn("pairings", distinct_items("harmonize"))
        return parsed_wines.withColumn("pairings", filter_items_in("pairings", foods))
    exploded_pairings = explode_pairings(wines.select("wineid", "harmonize"), pictures)
    pairings_by_wine = exploded_pairings.groupBy("wineid").agg(
        collect_set("pairing").alias("pairings")
    )
    return wines.join(pairings_by_wine, "wineid", "left").withColumn(
        "pairings", coalesce("pairings", array())
    )


def get_paired_wines(wines: DataFrame, pictures: DataFrame) -> DataFrame:
    """Apply ``with_pairings`` and keep only wines with at least one pairing."""
    # Use explode to drop empty arrays. A filter would be pushed down ahead of all cheaper predicates
    # and would duplicate the parsing expression.
    non_empty_pairings = explode(
        F.filter(array("pairings"), lambda foods: size(foods) > 0)
    )
    return with_pairings(wines, pictures).withColumn("pairings", non_empty_pairings)


def explode_pairings(wines: DataFrame, pictures: DataFrame) -> DataFrame:
    """Explode ``harmonize`` into one ``pairing`` row per item that has a picture, keeping duplicates."""
    items = wines.withColumn("pairing", explode(parse_list("harmonize"))).drop(
        "harmonize"
    )
    return skew_join(
        items, pictures.select(col("snacks").alias("pairing")), "pairing", "left_semi"
    )
