"""Tests for encoding, decoding and packing against reference tokenizer libraries. The random texts are synthetic."""

from __future__ import annotations

import base64
import random
import sys
import zlib
from collections import defaultdict
from hashlib import sha256
from itertools import accumulate, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cellarmart.llm import byte_pairs, fragments, queries
from cellarmart.llm.fragments import SPLIT_PATTERN, resolve_tokenizer_path
from cellarmart.llm.packing import (
    PackingConfig,
    assemble_sequences,
    solve_subset_sum,
    pack_documents,
)
from cellarmart.llm.perfect_hash import PerfectHash
from tests.llm.support import DOCUMENTS_SCHEMA, read_document_texts
from tests.support import assert_rows_equal, create_df


def make_random_texts(count: int) -> list[str]:
    rng = random.Random(0)
    parts = [
        *"   \n\n\t\r\x0b\x1c\x85\xa0\x00''.,!1st",
        "re",
        "ll",
        "The",
        "é",
        "語",
        "😀",
        "²",
        "<|endoftext|>",
    ]
    return ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(count)]


def build_reference_encoding(pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    lines = map(
        bytes.split,
        Path(resolve_tokenizer_path(queries.ENCODING_RANKS)).read_bytes().splitlines(),
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def vocabulary() -> byte_pairs.Vocabulary:
    return byte_pairs.Vocabulary.read(resolve_tokenizer_path(queries.ENCODING_RANKS))


def test_round_trip_query_matches_tiktoken_ids_and_original_bytes(spark, medium_dir):
    encoding = build_reference_encoding()
    expected = []
    for doc_id, text in read_document_texts(medium_dir):
        ids = encoding.encode_ordinary(text)
        digests = (
            sha256(content.encode()).hexdigest()
            for content in (",".join(map(str, ids)), text)
        )
        expected.append((doc_id, len(ids), *digests))
    assert_rows_equal(queries.token_round_trip(spark, medium_dir), expected)


def test_edge_case_texts_match_tiktoken_and_round_trip(spark, vocabulary):
    encoding = build_reference_encoding()
    texts = [
        None,
        None,
        "",
        "a" * 50_001,
        "ab" * 20_000 + " " * 5000,
        "many words " * 300_000,
        *make_random_texts(5000),
    ]
    df = create_df(
        spark, "ids int, text string, decoded int", [(1, text, 2) for text in texts]
    )
    actual = byte_pairs.decode(byte_pairs.encode(df, vocabulary), vocabulary).collect()
    assert actual == [
        (encoding.encode_ordinary(text or ""), text, (text or "").encode())
        for text in texts
    ]
    assert byte_pairs.encode(df.limit(0), vocabulary).collect() == []


@pytest.mark.parametrize("pattern", [SPLIT_PATTERN, r"(?s).{1,7}"])
def test_ids_match_tiktoken_with_cache_eviction_and_custom_patterns(
    pattern, monkeypatch
):
    monkeypatch.setattr(fragments, "REMEMBERED_FRAGMENTS", 20)
    encoding = build_reference_encoding(pattern)
    texts = pa.array(make_random_texts(300))
    vocab = byte_pairs.Vocabulary.read(
        resolve_tokenizer_path(queries.ENCODING_RANKS), pattern
    )
    actual = [
        ids
        for start in range(0, 300, 5)
        for ids in vocab.encode(texts[start : start + 5]).to_pylist()
    ]
    assert actual == encoding.encode_ordinary_batch(texts.to_pylist())


def test_splitting_matches_tiktoken_for_all_assigned_code_points(vocabulary):
    assigned_chars = regex.findall(
        r"[^\p{Cn}\p{Cs}\p{Co}]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    # An apostrophe is grouped with a preceding symbol, but starts a contraction after a letter or digit.
    texts = [
        "'s ".join(assigned_chars[start : start + 500]) + "'s"
        for start in range(0, len(assigned_chars), 500)
    ]
    expected = build_reference_encoding().encode_ordinary_batch(texts)
    actual = vocabulary.encode(pa.array(texts)).to_pylist()
    assert [
        text[0]
        for text, actual_ids, expected_ids in zip(texts, actual, expected)
        if actual_ids != expected_ids
    ] == []


def test_unknown_ids_decode_to_null(spark, vocabulary):
    df = create_df(
        spark, "ids array<int>", zip([[0, 10**6], [-1], [0, None], None, [], [0]])
    )
    assert [row.decoded for row in byte_pairs.decode(df, vocabulary).collect()] == [
        None
    ] * 4 + [b"", b"!"]


@given(st.sets(st.binary(max_size=6), min_size=1, max_size=300))
def test_perfect_hash_assigns_unique_slot_per_key(keys):
    assert sorted(PerfectHash(list(keys)).slots(list(keys))) == list(range(len(keys)))


@given(
    st.dictionaries(st.integers(1, 30), st.integers(1, 6), max_size=4),
    st.integers(0, 80),
)
def test_subset_sum_solution_is_optimal(length_counts, capacity):
    solution = solve_subset_sum(length_counts.items(), capacity)
    sums = map(
        sum,
        product(
            *(
                range(0, length * count + 1, length)
                for length, count in length_counts.items()
            )
        ),
    )
    assert sum(length * count for length, count in solution) == max(
        total for total in sums if total <= capacity
    )
    assert all(0 < count <= length_counts[length] for length, count in solution)


def get_reference_token_ids(
    rows: list[tuple], tokenizer_name: str = queries.PACKING_TOKENIZER
) -> dict:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    tokenizer.encode_special_tokens = True
    return {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for doc_id, text in rows
    }


def check_coverage_and_get_lengths(pieces: list, tokens_by_doc: dict) -> list[int]:
    """Assert that the pieces cover every document and sequence without gaps, and return the sorted sequence lengths."""
    by_document = defaultdict(list)
    by_sequence = defaultdict(list)
    for piece in pieces:
        expected_ids = np.array(
            tokens_by_doc[piece.doc_id][piece.start : piece.start + piece.length], "<u4"
        )
        assert (piece.ids_crc32, piece.doc_tokens) == (
            zlib.crc32(expected_ids),
            len(tokens_by_doc[piece.doc_id]),
        ) and piece.length > 0
        by_document[piece.doc_id].append((piece.start, piece.length))
        by_sequence[piece.sequence_id].append((piece.offset, piece.length))

    def get_contiguous_length(spans: list[tuple]) -> int:
        starts, lengths = zip(*sorted(spans))
        assert starts == tuple(accumulate(lengths[:-1], initial=0))
        return sum(lengths)

    assert {
        doc_id: get_contiguous_length(spans) for doc_id, spans in by_document.items()
    } == {doc_id: len(ids) for doc_id, ids in tokens_by_doc.items()}
    return sorted(map(get_contiguous_length, by_sequence.values()))


def pack_with_checksums(
    documents, config: PackingConfig, tokenizer_name: str = queries.PACKING_TOKENIZER
):
    return pack_documents(
        documents, resolve_tokenizer_path(tokenizer_name), config
    ).selectExpr("*", "crc32(ids) AS ids_crc32")


def test_packing_query_packs_each_token_once_with_little_padding(spark, medium_dir):
    lengths = check_coverage_and_get_lengths(
        queries.packed_pieces(spark, medium_dir).collect(),
        get_reference_token_ids(read_document_texts(medium_dir)),
    )
    assert lengths[-1] == 1024 and sum(lengths) > 0.995 * 1024 * len(lengths)


@pytest.mark.parametrize("name", [queries.PACKING_TOKENIZER, "word_bpe_49k.json"])
def test_packs_edge_case_documents_with_small_pool_and_multiple_partitions(spark, name):
    rows = [
        (None, "no id"),
        *enumerate([None, "", "long text " * 30_000, *make_random_texts(2000)]),
    ]
    documents = (
        create_df(spark, DOCUMENTS_SCHEMA, rows)
        .selectExpr("*", "1 AS start", "2 AS sequence_id")
        .repartition(3)
    )
    pieces = pack_with_checksums(
        documents, PackingConfig(capacity=32, max_slack=0, pool_tokens=500), name
    )
    assert set(
        check_coverage_and_get_lengths(
            pieces.collect(), get_reference_token_ids(rows, name)
        )[3:]
    ) == {32}


def test_splits_remainders_only_when_max_slack_is_exceeded(spark):
    rows = [(doc_id, " a" * 5) for doc_id in range(10)]
    documents = create_df(spark, DOCUMENTS_SCHEMA, rows).coalesce(1)
    tokens_by_doc = get_reference_token_ids(rows)
    assert (
        check_coverage_and_get_lengths(
            pack_with_checksums(
                documents, PackingConfig(capacity=10, max_slack=4)
            ).collect(),
            tokens_by_doc,
        )
        == [6] * 10
    )
    assert (
        check_coverage_and_get_lengths(
            pack_with_checksums(
                documents, PackingConfig(capacity=10, max_slack=0)
            ).collect(),
            tokens_by_doc,
        )
        == [10] * 6
    )


def test_assembles_duplicate_rows_into_padded_sequence(spark):
    documents = create_df(spark, DOCUMENTS_SCHEMA, [(1, "a"), (1, "a")]).coalesce(1)
    config = PackingConfig(capacity=6, end_id=9)
    (sequence,) = assemble_sequences(
        pack_with_checksums(documents, config), config, pad_id=7
    ).collect()
    assert np.frombuffer(sequence.ids, "<u4").tolist() == [64, 9, 64, 9, 7, 7]
    assert (sequence.length, sequence.offsets) == (4, [0, 2])
    assert pack_with_checksums(documents.limit(0), config).collect() == []
