"""Queries that run each operator on a full table in a data directory, with results that are easy to compare across runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    crc32,
    isnotnull,
    isnull,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from cellarmart.llm import byte_pairs
from cellarmart.llm.chat_layouts import as_record, normalize_turns
from cellarmart.llm.chat_template import (
    format_conversations,
    get_part_index,
    read_loss_texts,
    read_turns,
)
from cellarmart.llm.embedding_duplicates import embedding_duplicate_groups
from cellarmart.llm.fragments import resolve_tokenizer_path
from cellarmart.llm.language import fit_language_model, identify_language
from cellarmart.llm.near_duplicates import near_duplicate_groups
from cellarmart.llm.packing import pack_documents
from cellarmart.llm.personal_data import PII_KINDS, find_personal_data
from cellarmart.llm.quality import QUALITY_THRESHOLD, fit_quality_model, score_quality
from cellarmart.llm.runtime import join_by_id
from cellarmart.llm.url_filter import ALLOW, BLOCK, apply_url_rules, create_url_rules
from cellarmart.llm.vector_search import top_k_inner_products
from cellarmart.workspace import materialize_with_metrics

ENCODING_RANKS = "byte_bpe_multi_50k.tiktoken"
PACKING_TOKENIZER = "byte_bpe_50k.json"
# Each rule is (host, path, verdict).
URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using five-word shingles and a similarity threshold of 0.75."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of plain PII matches, plus all spans, including recovered ones."""

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_plain_spans(kind: str) -> Column:
        return size(F.filter("plain", lambda span: span.kind == kind)).cast("long")

    annotated = find_personal_data(read_table(spark, data_dir, "documents"))
    return annotated.withColumn(
        "plain", F.filter("spans", lambda span: ~span.recovered)
    ).select(
        "doc_id",
        *(count_plain_spans(kind).alias(f"n_{kind}") for kind in PII_KINDS),
        sha2(serialize_spans(col("plain")), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
        (size("spans") - size("plain")).cast("long").alias("n_recovered"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, matching rule from ``URL_RULES`` and verdict. Unmatched pages are allowed."""
    verdicts = apply_url_rules(
        read_table(spark, data_dir, "pages"), create_url_rules(spark, URL_RULES)
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded bytes."""
    vocabulary = byte_pairs.Vocabulary.read(
        resolve_tokenizer_path(ENCODING_RANKS, tokenizer_dir)
    )
    return byte_pairs.round_trip(
        read_table(spark, data_dir, "documents"), vocabulary
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links and duplicate group within its label, at a cosine similarity threshold of 0.93."""
    return embedding_duplicate_groups(read_table(spark, data_dir, "embeddings"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 matches by inner product, across all vectors, for each vector whose id is divisible by 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return top_k_inner_products(embeddings.filter(col("vec_id") % 100 == 0), embeddings)


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model trained without the 20% ``held_out`` split."""
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    documents = read_table(spark, data_dir, "documents").withColumn(
        "held_out", held_out
    )
    model = fit_language_model(documents.filter(~col("held_out")))
    return identify_language(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's weakly supervised quality score and whether it meets the threshold."""
    documents = read_table(spark, data_dir, "documents")
    scored = score_quality(documents, fit_quality_model(documents))
    return scored.select(
        "doc_id", "score", (col("score") >= QUALITY_THRESHOLD).alias("kept")
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the packed 1,024-token sequences, with a checksum of its token ids."""
    pieces = pack_documents(
        read_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir),
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text``, then parse the output and compute its digests.

    Nearly all conversations have a single part and are hashed before the aggregation shuffle. Per-part digests
    cannot be combined, so the parts of a multipart conversation are concatenated and then hashed.
    """
    records = conversations.select(
        "conv_id", "turn", as_record("role", "text").alias("record")
    )
    formatted = format_conversations(normalize_turns(records, position="turn"))
    lines = transform(
        "turns", lambda turn: concat(turn.role, lit("\n"), turn.text, lit("\n"))
    )
    parts = formatted.withColumn("turns", read_turns(col("formatted"))).withColumns(
        {
            "lines": array_join(lines, ""),
            "loss_text": array_join(
                read_loss_texts(col("formatted"), col("loss_spans")), ""
            ),
        }
    )
    multipart_ids = conversations.filter(~get_part_index("turn").eqNullSafe(0)).select(
        "conv_id", lit(True).alias("is_longer")
    )
    multipart_ids, metrics = materialize_with_metrics(
        multipart_ids.distinct(), size=count("*")
    )
    is_single_part = isnull("is_longer") & isnotnull("conv_id")
    parts = join_by_id(parts, multipart_ids, metrics["size"], "left").withColumn(
        "is_whole", is_single_part
    )

    def aggregate_digest(text_col: str) -> Column:
        content = (
            when(col("is_whole"), sha2(text_col, 256))
            .otherwise(col(text_col))
            .alias("content")
        )
        concatenated = array_join(
            sort_array(collect_list(struct(isnull("part"), "part", content)))[
                "content"
            ],
            "",
        )
        return when(col("is_whole"), concatenated).otherwise(sha2(concatenated, 256))

    digests = parts.groupBy("conv_id", "is_whole").agg(
        F.sum(size("turns")).alias("n_turns"),
        aggregate_digest("lines").alias("turns_sha256"),
        F.sum(length("loss_text")).alias("loss_chars"),
        aggregate_digest("loss_text").alias("loss_sha256"),
        F.sum(length("formatted")).alias("formatted_chars"),
    )
    return digests.drop("is_whole")
