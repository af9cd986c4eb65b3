"""End-to-end tests for the corpus pipeline. The injected documents and their email address are synthetic."""

from __future__ import annotations

import numpy as np
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

import corpus_pipeline
from cellarmart.llm.fragments import resolve_tokenizer_path
from cellarmart.llm.queries import PACKING_TOKENIZER, read_table
from cellarmart.workspace import materialize
from tests.llm.support import SyntheticTextGenerator
from tests.support import assert_rows_equal, create_df

CORPUS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_processes_previous_stage_output(spark, small_dir):
    generator = SyntheticTextGenerator("ka ki ko ta ti to na ni no ma mi mo")
    original = generator.text(200)
    pii_prefix = generator.text(100)
    injected_docs = {
        -1: " | ".join(generator.words(100)),
        -2: None,
        -3: "",
        -4: "1234",
        -5: f"{original} Added.",
        -6: original,
        -7: f"{pii_prefix} ada [at] example [dot] org",
        -8: generator.text(100_000),
        None: generator.text(50),
    }
    rows = [
        (doc_id, text, "aa", None, None)
        for doc_id, text in (*injected_docs.items(), (-6, original))
    ]
    docs = read_table(spark, small_dir, "documents").union(
        create_df(spark, CORPUS_SCHEMA, rows)
    )
    docs = docs.selectExpr(
        "*", "'x' AS score", "'x' AS lang_pred", "'x' AS kept", "'x' AS spans"
    )
    expected_dtypes, remaining_ids = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, small_dir))
        assert docs.dtypes == expected_dtypes
        remaining_ids.append(
            sorted(-row.doc_id for row in docs.filter("doc_id < 0").collect())
        )
    assert remaining_ids == [[4, 5, 6, 6, 7, 8], [5, 6, 6, 7, 8], [6, 7, 8], [6, 7, 8]]
    texts = {
        row.doc_id: row.text for row in docs.filter("n_chars = length(text)").collect()
    }
    assert (
        texts[-7] == f"{pii_prefix} <EMAIL>"
        and texts[-6] == original
        and None in texts
        and len(texts) > 130
    )

    tokens_by_doc = {}
    for piece in corpus_pipeline.pack(spark, docs, small_dir).sort("start").collect():
        tokens_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(PACKING_TOKENIZER))
    assert {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in tokens_by_doc.items()
    } == texts


def test_each_stage_handles_null_empty_and_duplicate_rows(spark, side_by_side):
    rows = [
        (1, None),
        (2, ""),
        (3, "Twice."),
        (3, "Twice."),
        (4, "Twice."),
        (None, "Twice."),
    ]
    docs = create_df(
        spark,
        CORPUS_SCHEMA,
        [{"doc_id": doc_id, "text": text} for doc_id, text in rows],
    )
    expected_ids = {
        "quality": [3, 3, 4, None],
        "language": [3, 3, 4, None],
        "near_duplicates": [1, 2, 3, None],
        "personal_data": [1, 2, 3, 3, 4, None],
        "packing": [1, 2, 3, 3, 4, None],
    }
    stages = dict(corpus_pipeline.STAGES)

    def check_stage(name: str) -> None:
        assert_rows_equal(
            stages[name](spark, docs, "").select("doc_id"),
            list(zip(expected_ids[name])),
        )

    side_by_side(check_stage, stages)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    create_df(spark, CORPUS_SCHEMA, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_handles_unlabelled_text_with_invalid_utf8(spark, tmp_path):
    # The bytes are intentionally invalid UTF-8.
    documents = create_df(spark, CORPUS_SCHEMA, [{"doc_id": 1}]).withColumn(
        "text", lit(b"caf\xe9").cast("string")
    )
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    (piece,) = corpus_pipeline.run(spark, str(tmp_path)).collect()
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(PACKING_TOKENIZER))
    assert (
        tokenizer.decode(np.frombuffer(piece.ids, "<u4")[:-1].tolist())
        == "caf\N{REPLACEMENT CHARACTER}"
    )
