"""Group near-duplicate documents by the Jaccard similarity of their word shingles.

1. Sketch every text in one pass and deduplicate texts with identical shingle sets.
2. Hash bands of SetSketch registers so that similar documents land in the same LSH buckets.
3. Compare every member of a bucket with its pivot, the most representative member. This takes about
   one comparison per document for a duplicate group of any size.
4. Resolve buckets that still span several components by exact comparison. A prefix filter on the rarest shingles
   selects the members that can still gain a link, and only those are compared with the rest.

Each comparison prefilters on the sketches' likelihood before reading the texts to compute the exact intersection.
Comparisons run in bounded-size tiles that each return a union-find forest, so pairs are never materialized.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    struct,
    substring,
    xxhash64,
)

from cellarmart.llm import setsketch
from cellarmart.llm.arrays import lengths_to_offsets, pack, unpack
from cellarmart.llm.runtime import join_by_id, map_batches, to_valid_utf8
from cellarmart.llm.tiles import UnionFind, compare_in_tiles, assign_blocks
from cellarmart.operators.components import connected_components
from cellarmart.operators.joins import skew_join
from cellarmart.operators.ranking import top_k
from cellarmart.workspace import (
    materialize,
    materialize_with_metrics,
    materialize_with_cleanup,
    unique_name,
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and candidate search settings for near-duplicate detection.

    Two sets are linked if their Jaccard similarity is at least ``percent`` / 100. With the default bands,
    the LSH false negative rate is five in a million at the threshold, and five in a hundred million at 80%.
    A full block holds ``block_documents`` documents or ``block_shingles`` shingles, whichever limit is reached first.
    """

    percent: int = 75
    shingle_words: int = 5
    bands: int = 32
    band_registers: int = 4
    block_documents: int = 4096
    block_shingles: int = 1 << 21

    def __post_init__(self):
        if not 0 < self.percent <= 100:
            raise ValueError(f"percent must lie between 1 and 100, not {self.percent}")

    @property
    def registers(self) -> int:
        return self.bands * self.band_registers


def near_duplicate_groups(
    documents: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per document with its integer ``key``, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the minimum key in the connected component, which also breaks ties, and that document is kept.
    A text that is null or has no words is left unlinked. Texts are never truncated. Rows with the same key are
    treated as one document, linked through any of their texts, and each gets a result row. A row with a null key
    is left unlinked and kept. Other columns are ignored. Empty input returns an empty result.
    """
    texts = documents.select(col(key).cast("long"), to_valid_utf8(text)).toDF(
        "doc_id", "text"
    )
    groups = materialize_with_cleanup(
        documents.sparkSession, partial(_find_components, texts, likeness)
    )
    is_kept = col("doc_id").eqNullSafe(col("component"))
    return groups.withColumn("kept", is_kept).toDF(
        key, "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    documents: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the documents that ``near_duplicate_groups`` marks as kept, with all their columns.

    If several rows share a kept key, only one with the first text in sort order is kept. All null-key rows are kept.
    """
    groups = near_duplicate_groups(documents, likeness, key, text).filter(
        col(key).isNotNull()
    )
    key_counts = groups.groupBy(key, "kept").agg(count("*").alias("rows"))
    affected_keys, metrics = materialize_with_metrics(
        key_counts.filter(~col("kept") | (col("rows") > 1)),
        keys=count("*"),
        repeated=count_if("kept"),
    )
    deduped = join_by_id(
        documents, affected_keys.select(key), metrics["keys"], "left_anti"
    )
    if metrics["repeated"]:
        key_dupes = join_by_id(
            documents,
            affected_keys.filter("kept").select(key),
            metrics["repeated"],
            "left_semi",
        )
        rank_col = unique_name("place")
        deduped = deduped.union(
            top_k(key_dupes, 1, [key], [asc_nulls_last(text)], rank_col).drop(rank_col)
        )
    return deduped


def _find_components(texts: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    sketches = materialize(_compute_sketches(texts, likeness))
    distinct, exact_links = _deduplicate_sketches(
        sketches.filter(col("doc_id").isNotNull() & (col("size") > 0))
    )
    buckets, metrics = materialize_with_metrics(
        _find_shared_buckets(distinct, likeness), seats=count("*")
    )
    candidate_texts = join_by_id(
        texts, buckets.select("doc_id").distinct(), metrics["seats"], "left_semi"
    )
    candidates = materialize(
        _compute_sketches(candidate_texts, likeness, with_text=True).filter(
            col("size") > 0
        )
    )
    if not candidates.groupBy("doc_id").count().filter(col("count") > 1).isEmpty():
        # Deduplicate to avoid skew, since all duplicates of a row would land in the same tiles.
        candidates = materialize(candidates.distinct())

    pivot_components = connected_components(
        _links(_group_by_pivot(buckets), candidates, likeness), "doc_id", "component"
    )
    unresolved = join_by_id(
        candidates,
        _filter_unresolved_buckets(buckets, pivot_components),
        metrics["seats"],
    )
    prefix_links = _links(
        _group_by_dominant_component(_get_prefix_shingles(unresolved, likeness)),
        candidates,
        likeness,
    )

    components = connected_components(
        exact_links.union(pivot_components).union(prefix_links), "doc_id", "component"
    )
    return _with_component(sketches, components).select("doc_id", "size", "component")


def _compute_sketches(
    texts: DataFrame, likeness: SimilarityConfig, with_text: bool = False
) -> DataFrame:
    """Compute each shingle set's ``size`` and ``registers``, plus either its text or its 128-bit ``digest``."""

    def sketch_batch(ids: pa.Array, batch: pa.Array) -> dict:
        sets = setsketch.shingle_sets(batch, likeness.shingle_words)
        registers = pack(
            setsketch.build_sketches(sets, likeness.registers),
            np.arange(len(sets) + 1) * likeness.registers,
        )
        content = (
            {"text": batch}
            if with_text
            else {"digest": list(map(xxhash.xxh3_128_digest, sets))}
        )
        return {
            "doc_id": ids,
            "size": list(map(len, sets)),
            "registers": registers,
            **content,
        }

    schema = f"doc_id long, size long, registers binary, {'text string' if with_text else 'digest binary'}"
    return map_batches(texts, sketch_batch, schema)


def _deduplicate_sketches(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return one sketch per distinct set with its minimum id, and links to that id from all documents with that set."""
    grouped = sketches.groupBy("digest", "size", "registers")
    distinct = materialize(
        grouped.agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
    )
    duplicated = materialize(
        distinct.filter(col("copies") > 1).select(
            "digest", col("doc_id").alias("original")
        )
    )
    return distinct, skew_join(
        sketches.select("digest", "doc_id"), duplicated, "digest"
    ).select("doc_id", "original")


def _find_shared_buckets(sketches: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return one row per document and non-singleton LSH ``bucket``, with the bucket size in ``members``."""
    band_bytes = likeness.band_registers * setsketch.REGISTER_DTYPE.itemsize
    bands = sketches.withColumn(
        "band", explode(sequence(lit(0), lit(likeness.bands - 1)))
    )
    bucket = xxhash64(
        "band", substring("registers", col("band") * band_bytes + 1, band_bytes)
    )
    assignments = bands.select(bucket.alias("bucket"), "doc_id", "size")
    shared_buckets = (
        assignments.groupBy("bucket")
        .agg(count("*").alias("members"))
        .filter(col("members") > 1)
    )
    return skew_join(assignments, materialize(shared_buckets), "bucket")


def _group_by_pivot(seats: DataFrame) -> DataFrame:
    """Group documents by the pivots of their buckets, given the bucket assignments in ``seats``.

    A pivot is the member with the most bucket collisions. Among edited copies, that is the least edited one.
    """
    total_members = F.sum("members").over(Window.partitionBy("doc_id"))
    pivots = top_k(
        seats.withColumn("company", total_members),
        1,
        ["bucket"],
        [desc("company"), "doc_id"],
    )
    pivots = materialize(pivots.select("bucket", col("doc_id").alias("group")))
    groups = (
        skew_join(seats, pivots, "bucket").select("group", "doc_id", "size").distinct()
    )
    return groups.withColumns(
        {"component": col("doc_id"), "is_probe": col("doc_id") == col("group")}
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    return df.join(components, "doc_id", "left").withColumn(
        "component", coalesce("component", "doc_id")
    )


def _filter_unresolved_buckets(seats: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members of buckets that span several components. The pivot pass already resolved buckets of two."""
    large_buckets = materialize(
        _with_component(seats.filter(col("members") > 2), components)
    )
    split_flags = large_buckets.groupBy("bucket").agg(
        (F.min("component") < F.max("component")).alias("is_split")
    )
    split_buckets = materialize(split_flags.filter("is_split").select("bucket"))
    return (
        skew_join(large_buckets, split_buckets, "bucket", "left_semi")
        .select("doc_id", "component")
        .distinct()
    )


def _get_prefix_shingles(
    unresolved: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return each set's prefix: the shingles that could be the rarest one it shares with a matching set.

    The whole overlap must fit from that position onward, which caps the size of a matching set at ``reach``. These
    are the prefix and position filters of Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection".
    """

    def shingle_batch(ids: pa.Array, components: pa.Array, texts: pa.Array) -> dict:
        hashes = setsketch.shingle_sets(texts, likeness.shingle_words)
        shingles = pa.ListArray.from_arrays(
            lengths_to_offsets(list(map(len, hashes))),
            np.concatenate(hashes).view(np.int64),
        )
        return {"doc_id": ids, "component": components, "shingles": shingles}

    schema = "doc_id long, component long, shingles array<long>"
    sets = map_batches(
        unresolved.select("doc_id", "component", "text"), shingle_batch, schema
    )
    sets = sets.withColumns(
        {"set": monotonically_increasing_id(), "size": F.size("shingles").cast("long")}
    )
    sets = materialize(sets)
    exploded = sets.select("set", "size", explode("shingles").alias("shingle"))
    doc_frequencies = (
        exploded.groupBy("shingle")
        .agg(count("*").alias("holders"))
        .filter(col("holders") > 1)
    )
    shared_shingles = skew_join(exploded, materialize(doc_frequencies), "shingle")
    frequency_window = Window.partitionBy("set").orderBy(desc("holders"), "shingle")
    overlap = col("overlap")
    size = col("size")
    percent = likeness.percent
    ranked = shared_shingles.withColumn(
        "overlap", row_number().over(frequency_window).cast("long")
    )
    max_match_size = floor(overlap * (100 + percent) / percent) - size
    prefixes = ranked.filter(100 * overlap >= percent * size).join(
        sets.select("set", "doc_id", "component"), "set"
    )
    return materialize(
        prefixes.select(
            "shingle", "doc_id", "component", "size", max_match_size.alias("reach")
        )
    )


def _group_by_dominant_component(prefixes: DataFrame) -> DataFrame:
    """Group the documents that share a prefix shingle by their most frequent component (``host``).

    Documents in that dominant component are already connected, so only the remaining documents are probes.
    Shingles with the same dominant and minimum probe component form one group, so a document is shuffled once for all.
    """
    component_stats = prefixes.groupBy("shingle", "component").agg(
        count("*").alias("holders"),
        F.min("size").alias("size"),
        F.max("reach").alias("reach"),
    )
    shingle_stats = component_stats.groupBy("shingle").agg(
        F.max(struct("holders", "component"))["component"].alias("host"),
        count("*").alias("parties"),
        F.min("size").alias("least_size"),
        F.max("reach").alias("best_reach"),
    )
    shared = skew_join(
        prefixes, materialize(shingle_stats.filter(col("parties") > 1)), "shingle"
    )
    size_filter = (col("reach") >= col("least_size")) & (
        col("size") <= col("best_reach")
    )
    eligible = materialize(
        shared.filter(size_filter).withColumn(
            "is_probe", col("component") != col("host")
        )
    )
    grouped_probes = eligible.filter("is_probe").groupBy("shingle", "host")
    groups = materialize(
        grouped_probes.agg(xxhash64("host", F.min("component")).alias("group")).drop(
            "host"
        )
    )
    return (
        skew_join(eligible, groups, "shingle")
        .select("group", "doc_id", "size", "component", "is_probe")
        .distinct()
    )


def _links(
    gathered: DataFrame, candidates: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return links connecting each probe's component to those of all similar documents in its ``group``."""
    block_fraction = greatest(
        lit(1 / likeness.block_documents), col("size") / likeness.block_shingles
    )
    gathered, metrics = materialize_with_metrics(gathered, size=count("*"))
    blocks = assign_blocks(
        gathered, ["group"], "doc_id", block_fraction, col("is_probe")
    )
    assignments = blocks.select(
        "doc_id", *blocks.drop("doc_id", "is_probe", "size").columns
    )
    joined = join_by_id(candidates, assignments, metrics["size"])
    return compare_in_tiles(
        joined,
        ["group"],
        partial(_link_tile, likeness=likeness),
        "component long, lowest long",
    )


def _link_tile(tile: pa.Table, probes: int, likeness: SimilarityConfig) -> dict:
    sizes = tile["size"].to_numpy()
    percent = likeness.percent
    registers = unpack(tile["registers"], setsketch.REGISTER_DTYPE)[0].reshape(
        len(tile), -1
    )
    forest = UnionFind(tile["component"].to_numpy())
    shingle_cache = {}
    for row in range(probes):
        others = np.arange(probes if probes < len(tile) else row + 1, len(tile))
        size_filter = 100 * np.minimum(
            sizes[others], sizes[row]
        ) >= percent * np.maximum(sizes[others], sizes[row])
        others = others[size_filter & (forest.roots[others] != forest.roots[row])]
        estimate = setsketch.JointEstimate(
            registers[row], sizes[row], registers[others], sizes[others]
        )
        others = others[estimate.may_reach(percent / 100)]
        if len(others):
            if uncached := [
                index for index in (row, *others.tolist()) if index not in shingle_cache
            ]:
                texts = tile["text"].take(uncached).combine_chunks()
                shingle_cache.update(
                    zip(uncached, setsketch.shingle_sets(texts, likeness.shingle_words))
                )
            overlaps = setsketch.intersection_sizes(
                shingle_cache[row], [shingle_cache[other] for other in others]
            )
            forest.connect(
                row,
                others[
                    100 * overlaps >= percent * (sizes[row] + sizes[others] - overlaps)
                ],
            )
    return dict(zip(("component", "lowest"), forest.links()))
