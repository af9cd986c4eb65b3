"""Size-bounded stratified sampling of labelled texts for classifier training."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, octet_length, xxhash64

from cellarmart.operators.ranking import top_k
from cellarmart.workspace import materialize_with_metrics

# A column with higher cardinality is assumed not to hold class labels. The limit also bounds the sample's row count.
MAX_LABELS = 2_000


@dataclass(frozen=True)
class SampleSize:
    """Sample limits: at most ``rows_per_label`` distinct texts per label, with ``total_bytes`` split evenly across labels.

    The text that crosses a label's byte budget is included in full, so every label gets at least one text.
    """

    rows_per_label: int = 4_000
    total_bytes: int = 16 << 20


def compute_text_stats(df: DataFrame) -> DataFrame:
    """Replace ``text`` with the hash (``digest``) and byte length (``bytes``) used for sampling."""
    return df.withColumns(
        {"digest": xxhash64("text"), "bytes": octet_length("text")}
    ).drop("text")


def sample_digests(text_stats: DataFrame, sample_size: SampleSize) -> DataFrame:
    """Return the ``label`` and ``digest`` of the sampled texts, with a broadcast hint.

    The lowest digests per label are selected, so the sample is independent of ids, row order and duplicates.
    """
    deduplicated = text_stats.select("label", "digest", "bytes").distinct()
    sampled = top_k(deduplicated, sample_size.rows_per_label, ["label"], ["digest"])
    preceding_bytes = F.sum("bytes").over(
        Window.partitionBy("label").orderBy("digest")
    ) - col("bytes")
    sampled, metrics = materialize_with_metrics(
        sampled.withColumn("before", preceding_bytes),
        labels=count_if(col("position") == 1),
    )
    if metrics["labels"] > MAX_LABELS:
        raise ValueError(
            f"{metrics['labels']} labels are more than the {MAX_LABELS} that a classifier can have"
        )
    within_budget = col("before") * metrics["labels"] < sample_size.total_bytes
    return broadcast(sampled.filter(within_budget).select("label", "digest"))
