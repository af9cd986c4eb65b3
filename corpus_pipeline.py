"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the data folder. Its result is materialized
as Parquet in the shared folder, so losing an executor never forces an earlier stage to be recomputed.
Only the final result is retained.

Every stage processes texts of any length without truncation, and returns empty output for empty input. All but the
last pass unused columns through unchanged, regardless of their names or null values.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from cellarmart.llm.fragments import resolve_tokenizer_path
from cellarmart.llm.language import fit_language_model, filter_by_language
from cellarmart.llm.near_duplicates import drop_near_duplicates
from cellarmart.llm.packing import assemble_sequences, pack_documents
from cellarmart.llm.personal_data import redact_personal_data
from cellarmart.llm.quality import fit_quality_model, filter_by_quality
from cellarmart.llm.queries import PACKING_TOKENIZER, read_table
from cellarmart.session import build_session
from cellarmart.workspace import materialize, materialize_with_cleanup


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier fitted to ``docs`` without labels.

    Texts that are null or have no words are dropped. Identical texts and duplicate rows are kept or dropped together.
    """
    return filter_by_quality(docs, fit_quality_model(docs))


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are not confidently identified as one of the languages labelled in ``docs``.

    Texts that are null or have no letters are dropped. Rows with a null ``lang`` are excluded from training but still
    classified. If no row has a label, every text with a letter is kept. Identical texts and duplicate rows are kept
    or dropped together.
    """
    return filter_by_language(docs, fit_language_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates.

    Texts that are null or have no words are never treated as duplicates. At most one row is kept per id, and all
    rows with a null id are kept.
    """
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data (PII) with placeholders and recompute ``n_chars``.

    All rows are kept, including duplicates. Null and empty texts are unchanged, with ``n_chars`` null and 0 respectively.
    """
    return redact_personal_data(docs).withColumn("n_chars", length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack their chunks, with token ids and a checksum, into 1,024-token sequences.

    A null or empty text yields only the EOS token. Duplicate rows and rows with a null id are packed like any other.
    """
    return pack_documents(docs, resolve_tokenizer_path(PACKING_TOKENIZER)).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("quality", filter_quality),
    ("language", filter_language),
    ("near_duplicates", deduplicate),
    ("personal_data", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in a data folder, and return the packed chunks."""

    def apply_stages() -> DataFrame:
        *upstream_stages, final_stage = (stage for _, stage in STAGES)
        docs = read_table(spark, sf_dir, "documents")
        for stage in upstream_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return final_stage(spark, docs, sf_dir)

    return materialize_with_cleanup(spark, apply_stages)


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, redact and pack a corpus."
    )
    parser.add_argument("data", help="a folder that holds documents.parquet")
    parser.add_argument(
        "output", help="a new folder for the padded sequences, as Parquet"
    )
    args = parser.parse_args()
    assemble_sequences(run(build_session(), args.data)).write.parquet(args.output)


if __name__ == "__main__":
    main()
