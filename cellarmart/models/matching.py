"""Entity resolution: match the wines of a second catalogue to stored wines.

The catalogues share no ids, so pairs are compared on three features: wine name, winery (name or website)
and detail attributes. A match needs two of them to agree, so each blocking key combines two, and every pair
that shares a block is scored. Typos are resolved first, on the distinct names.
"""

from __future__ import annotations

from functools import reduce
from itertools import product
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_intersect,
    array_join,
    array_union,
    coalesce,
    col,
    concat_ws,
    desc,
    explode,
    greatest,
    isnotnull,
    lit,
    lower,
    nullif,
    size,
    sort_array,
    struct,
    trim,
    when,
    xxhash64,
    zeroifnull,
)

from cellarmart.functions.lists import distinct_items
from cellarmart.functions.spelling import (
    edit_similarity,
    letter_signatures,
    plain_words,
    site_key,
    typo_keys,
)
from cellarmart.operators.joins import skew_join, spread
from cellarmart.operators.ranking import first_per_group
from cellarmart.schemas import LIST_COLUMNS
from cellarmart.workspace import run_concurrently, materialize

# Minimum similarities for two names, wineries or sets of details to count as matching or compatible.
NAME_MATCH_THRESHOLD = 0.75
WINERY_MATCH_THRESHOLD = 0.85
DETAIL_MATCH_THRESHOLD = 0.97
COMPATIBILITY_THRESHOLD = 0.7

_CATEGORICAL_COLUMNS = ("country", "regionname", "type", "elaborate", "body", "acidity")
_DETAIL_COLUMNS = (*_CATEGORICAL_COLUMNS, *LIST_COLUMNS, "abv")


def _join_words(words: Column) -> Column:
    return nullif(array_join(words, " "), lit(""))


def _normalize_entries(wines: DataFrame, wineries: DataFrame) -> DataFrame:
    """Normalize each wine's fields into an ``entry`` struct for comparison."""
    normalized_wineries = wineries.select(
        "wineryid",
        _join_words(sort_array(plain_words("wineryname"))).alias("house"),
        nullif(site_key("website"), lit("")).alias("site"),
    )
    joined = spread(skew_join(wines, normalized_wineries, "wineryid", "left"), "wineid")
    normalized = joined.withColumn("words", plain_words("winename")).withColumns(
        {
            "name": _join_words(col("words")),
            "sorted_name": _join_words(sort_array("words")),
            **{name: lower(trim(name)) for name in _CATEGORICAL_COLUMNS},
            **{name: sort_array(distinct_items(lower(name))) for name in LIST_COLUMNS},
        }
    )
    entry = struct("name", "sorted_name", "house", "site", *_DETAIL_COLUMNS).alias(
        "entry"
    )
    return normalized.select("wineid", "winename", entry)


def _with_spelling_variants(
    offered: DataFrame, stored: DataFrame, field: str
) -> DataFrame:
    """Left join each offered entry to every ``stored_<field>`` within one typo of its own, ignoring word order."""
    offered = offered.withColumn("text", col("entry")[field])
    offered_keys, stored_keys = (
        spread(texts.toDF("text"), "text")
        .distinct()
        .withColumn("key", explode(typo_keys(col("text"))))
        for texts in (offered.select("text"), stored.select(col("entry")[field]))
    )
    variants = materialize(
        offered_keys.join(stored_keys.toDF(f"stored_{field}", "key"), "key")
        .drop("key")
        .distinct()
    )
    return skew_join(offered, variants, "text", "left").drop("text")


def _blocking_keys(name: Column, winery: Column, is_offered: bool) -> Column:
    """Generate one row per blocking key of an entry, using the stored spellings ``name`` and ``winery``."""
    entry = col("entry")
    site = entry["site"]
    details_hash = xxhash64(*(entry[detail] for detail in _DETAIL_COLUMNS))
    origin = concat_ws("/", entry["regionname"], entry["type"], entry["grapes"])
    # A match on name and details alone requires that the wineries do not conflict: their names are similar,
    # one name is missing, or neither has a website.
    if_unnamed = when(entry["house"].isNull(), True)
    always = lit(True)
    compatibility_keys = [
        *(
            when(entry["house"].isNotNull(), letter_signatures(entry["house"])[index])
            for index in range(3)
        ),
        *((if_unnamed, always) if is_offered else (always, if_unnamed)),
        when(site.isNull(), True),
    ]
    keys = [
        *product((name, details_hash), (winery, site)),
        *product([name], [origin], compatibility_keys),
    ]
    blocks = (
        when(reduce(and_, map(isnotnull, key)), xxhash64(lit(n), *key))
        for n, key in enumerate(keys)
    )
    return explode(array_compact(array(*blocks))).alias("block")


def candidate_pairs(offered: DataFrame, stored: DataFrame) -> DataFrame:
    """Return candidate (``offered_wineid``, ``wineid``) pairs, with one row per shared block."""
    with_variants = _with_spelling_variants(
        _with_spelling_variants(offered, stored, "name"), stored, "house"
    )
    blocks = _blocking_keys(col("stored_name"), col("stored_house"), is_offered=True)
    offered_blocks = materialize(
        with_variants.select(col("wineid").alias("offered_wineid"), blocks).distinct()
    )
    stored_blocks = stored.select(
        "wineid",
        _blocking_keys(col("entry.name"), col("entry.house"), is_offered=False),
    )
    return skew_join(stored_blocks, offered_blocks, "block").select(
        "offered_wineid", "wineid"
    )


def _detail_similarity(entry: Column, other: Column) -> Column:
    """Return the mean similarity of the details present in both entries, or null if fewer than half are."""

    def jaccard_similarity(name: str) -> Column:
        intersection = array_intersect(entry[name], other[name])
        union = array_union(entry[name], other[name])
        return when(
            (size(entry[name]) > 0) & (size(other[name]) > 0),
            size(intersection) / size(union),
        )

    abv_score = 1 / (1 + F.abs(entry["abv"] - other["abv"]))
    categorical_scores = (
        (entry[name] == other[name]).cast("double") for name in _CATEGORICAL_COLUMNS
    )
    scores = [abv_score, *categorical_scores, *map(jaccard_similarity, LIST_COLUMNS)]
    non_null_count = sum(score.isNotNull().cast("int") for score in scores)
    return when(
        non_null_count * 2 >= len(scores), sum(map(zeroifnull, scores)) / non_null_count
    )


def _score_pairs(pairs: DataFrame, offered: DataFrame, stored: DataFrame) -> DataFrame:
    """Score each distinct pair on name, winery and details. A similarity is null if too much data is missing."""
    pairs = materialize(pairs.distinct())
    joined = skew_join(
        skew_join(pairs, offered, "offered_wineid"), stored, "wineid", keys_from=pairs
    )
    left = col("offered_entry")
    right = col("entry")
    name_score = greatest(
        *(
            edit_similarity(left[field], right[field])
            for field in ("name", "sorted_name")
        )
    )
    winery_score = when(left["site"] == right["site"], 1.0).otherwise(
        edit_similarity(left["house"], right["house"])
    )
    return materialize(
        joined.select(
            "offered_wineid",
            "wineid",
            "offered_winename",
            "winename",
            name_score.alias("name_similarity"),
            winery_score.alias("house_similarity"),
            _detail_similarity(left, right).alias("detail_similarity"),
            coalesce(left["site"], right["site"]).isNotNull().alias("has_site"),
        )
    )


def _filter_matches(
    pairs: DataFrame, offered: DataFrame, stored: DataFrame
) -> DataFrame:
    """Keep the pairs that match on at least two of name, winery and details and have no conflict.

    Dissimilar details are a conflict. Dissimilar wineries conflict only if at least one has a website:
    wineries get renamed, and without a website a rename is indistinguishable from a different winery.
    """
    name, winery, details = similarities = [
        col(f"{feature}_similarity") for feature in ("name", "house", "detail")
    ]
    same_name = name >= NAME_MATCH_THRESHOLD
    same_winery = winery >= WINERY_MATCH_THRESHOLD
    same_details = details >= DETAIL_MATCH_THRESHOLD
    two_features_match = (
        (same_name & same_winery)
        | (same_name & same_details)
        | (same_winery & same_details)
    )
    has_conflict = (details < COMPATIBILITY_THRESHOLD) | (
        (winery < COMPATIBILITY_THRESHOLD) & col("has_site")
    )
    matches = (
        _score_pairs(pairs, offered, stored)
        .filter(two_features_match & ~has_conflict.eqNullSafe(True))
        .drop("has_site")
    )
    return matches.withColumn(
        "match_score", sum(map(zeroifnull, similarities)) / len(similarities)
    )


def match_catalogues(
    offered_wines: DataFrame,
    offered_wineries: DataFrame,
    wines: DataFrame,
    wineries: DataFrame,
) -> DataFrame:
    """Return each offered wine's best stored match and its similarity scores, omitting unmatched wines."""
    offered, stored = run_concurrently(
        lambda: materialize(_normalize_entries(offered_wines, offered_wineries)),
        # Deduplicate identical entries: they would tie, and ties resolve to the lowest id.
        lambda: materialize(
            first_per_group(_normalize_entries(wines, wineries), ["entry"], ["wineid"])
        ),
    )
    pairs = candidate_pairs(offered, stored)
    matches = _filter_matches(
        pairs,
        offered.toDF("offered_wineid", "offered_winename", "offered_entry"),
        stored,
    )
    return first_per_group(matches, ["offered_wineid"], [desc("match_score"), "wineid"])
