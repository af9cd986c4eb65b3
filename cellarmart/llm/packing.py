"""Pack documents into fixed-capacity training sequences using the minimum bin slack heuristic.

Each document is split into full sequences and one remainder. Each further sequence starts with the longest buffered
remainder, and a subset-sum over the buffered lengths selects the best fill (Gupta and Ho, "A New Heuristic
Algorithm for the One-Dimensional Bin-Packing Problem", 1999). Packing is partition-local, so it needs no shuffle.
"""

from __future__ import annotations

import json
from array import array
from bisect import bisect_right, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, count, islice
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    shiftleft,
    sort_array,
    spark_partition_id,
    struct,
)
from tokenizers import Tokenizer

from cellarmart.llm.fragments import TOKEN_DTYPE, FragmentEncoder
from cellarmart.llm.runtime import prepare_executors, to_valid_utf8

_PIECE_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
_SEQUENCE_BITS = 32
_TOKENS_PER_BATCH = 1 << 19


@dataclass(frozen=True)
class PackingConfig:
    """Settings for sequence packing.

    ``end_id`` is appended to every document. If whole remainders leave more than ``max_slack`` tokens of a sequence
    unused, another remainder is split to fill it; set it to the capacity to disable this. Each task buffers about
    ``pool_tokens`` tokens of remainders to choose from.
    """

    capacity: int = 1024
    end_id: int = 0
    max_slack: int = 4
    pool_tokens: int = 4 << 20

    def __post_init__(self):
        if self.capacity < 1 or self.max_slack < 0:
            raise ValueError(
                "the capacity must be positive and the slack must not be negative"
            )


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    packing: PackingConfig = PackingConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenise documents with a ``tokenizers`` file and pack them, returning one row per document piece.

    Each row has the document's integer ``id_col`` and ``doc_tokens``, the piece's ``start`` and ``length``, its token
    ``ids`` as little-endian 32-bit integers, and its ``offset`` in sequence ``sequence_id``. Sequence ids are unique
    but not consecutive. Each partition is sorted by document id, so task retries produce the same packing.

    Special tokens in the input are encoded as ordinary text. Null or empty text yields only the end id, and long text
    spans as many sequences as needed. Duplicate rows and rows with a null id are packed like any other.
    Other columns are ignored, and empty input gives empty output.
    """
    spark = documents.sparkSession
    prepare_executors(spark)
    tokenizer = spark.sparkContext.broadcast(
        _Tokenizer(Path(tokenizer_path).read_text(encoding="utf-8"))
    )

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = zip(
            count(),
            _pack_sequences(
                _tokenize_batches(batches, tokenizer.value.encoder, packing.end_id),
                packing,
            ),
        )
        while sequence_batch := list(
            islice(sequences, _TOKENS_PER_BATCH // packing.capacity + 1)
        ):
            yield _to_record_batch(sequence_batch)

    texts = documents.select(
        col(id_col).cast("long").alias("doc_id"), to_valid_utf8(text_col).alias("text")
    )
    pieces = texts.sortWithinPartitions("doc_id", "text").mapInArrow(
        pack_partition, _PIECE_SCHEMA
    )
    partition_base_id = shiftleft(spark_partition_id().cast("long"), _SEQUENCE_BITS)
    return pieces.withColumn(
        "sequence_id", partition_base_id + col("sequence_id")
    ).withColumnRenamed("doc_id", id_col)


def assemble_sequences(
    pieces: DataFrame, packing: PackingConfig = PackingConfig(), pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with its padded ``ids``, unpadded ``length`` and piece ``offsets``."""
    parts = sort_array(collect_list(struct("offset", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        parts.alias("parts"), F.sum("length").alias("length")
    )
    concatenated = aggregate("parts.ids", lit(b""), lambda acc, part: concat(acc, part))
    padded = rpad(
        concatenated,
        packing.capacity * TOKEN_DTYPE.itemsize,
        lit(np.array(pad_id, TOKEN_DTYPE).tobytes()),
    )
    return sequences.select(
        "sequence_id",
        padded.alias("ids"),
        "length",
        col("parts.offset").alias("offsets"),
    )


class _Tokenizer:
    """A JSON tokenizer definition, loaded lazily once per worker."""

    def __init__(self, definition: str):
        self._definition = definition
        config = json.loads(definition)
        pre_tokenizer = config.get("pre_tokenizer") or {}
        self._splits_by_pattern = (
            (pre_tokenizer.get("type"), pre_tokenizer.get("add_prefix_space"))
            == ("ByteLevel", False)
            and pre_tokenizer.get("use_regex", True)
            and not config.get("normalizer")
            and all(token["special"] for token in config.get("added_tokens", []))
        )

    @cached_property
    def encoder(self) -> FragmentEncoder:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()

        def encode(fragments: list[bytes]) -> Iterator[bytes]:
            for fragment in fragments:
                yield array(
                    "I",
                    tokenizer.encode(fragment.decode(), add_special_tokens=False).ids,
                ).tobytes()

        return FragmentEncoder(encode, self._splits_by_pattern)


class _Piece(NamedTuple):
    doc_id: int | None
    start: int
    length: int
    ids: bytes
    doc_tokens: int

    def part(self, start: int, end: int) -> _Piece:
        ids = self.ids[start * TOKEN_DTYPE.itemsize : end * TOKEN_DTYPE.itemsize]
        return _Piece(
            self.doc_id, self.start + start, end - start, ids, self.doc_tokens
        )


def _tokenize_batches(
    batches: Iterable[pa.RecordBatch], encoder: FragmentEncoder, end_id: int
) -> Iterator[_Piece]:
    end_token_bytes = np.array(end_id, TOKEN_DTYPE).tobytes()
    for batch in batches:
        ids, offsets = encoder(batch["text"])
        for doc_id, start, end in zip(
            batch["doc_id"].to_pylist(), offsets.tolist(), offsets[1:].tolist()
        ):
            yield _Piece(
                doc_id,
                0,
                end - start + 1,
                ids[start:end].tobytes() + end_token_bytes,
                end - start + 1,
            )


def _pack_sequences(
    documents: Iterable[_Piece], packing: PackingConfig
) -> Iterator[list[_Piece]]:
    pool = _RemainderPool(packing)
    capacity = packing.capacity
    for document in documents:
        remainder_start = document.length - document.length % capacity
        for start in range(0, remainder_start, capacity):
            yield [document.part(start, start + capacity)]
        if remainder_start < document.length:
            pool.add(document.part(remainder_start, document.length))
        while pool.tokens > packing.pool_tokens:
            yield pool.next_sequence()
    while pool.tokens:
        yield pool.next_sequence()


class _RemainderPool:
    """A buffer of document remainders still to be packed, indexed by length."""

    def __init__(self, packing: PackingConfig):
        self._packing = packing
        self._waiting: dict[int, list[_Piece]] = {}
        self._lengths: list[int] = []
        self.tokens = 0

    def add(self, piece: _Piece) -> None:
        if piece.length not in self._waiting:
            insort(self._lengths, piece.length)
        self._waiting.setdefault(piece.length, []).append(piece)
        self.tokens += piece.length

    def next_sequence(self) -> list[_Piece]:
        pieces = [self._take(self._lengths[-1])]
        slack = self._packing.capacity - pieces[0].length
        candidate_lengths = reversed(
            self._lengths[: bisect_right(self._lengths, slack)]
        )
        for length, num_pieces in solve_subset_sum(
            ((length, len(self._waiting[length])) for length in candidate_lengths),
            slack,
        ):
            pieces += [self._take(length) for _ in range(num_pieces)]
            slack -= length * num_pieces
        # The fill is optimal, so every remainder left in the pool is longer than the slack.
        if slack > self._packing.max_slack and self.tokens:
            longest = self._take(self._lengths[-1])
            pieces.append(longest.part(0, slack))
            self.add(longest.part(slack, longest.length))
        return pieces

    def _take(self, length: int) -> _Piece:
        piece = self._waiting[length].pop()
        if not self._waiting[length]:
            del self._waiting[length]
            self._lengths.remove(length)
        self.tokens -= length
        return piece


def solve_subset_sum(
    length_counts: Iterable[tuple[int, int]], capacity: int
) -> list[tuple[int, int]]:
    """Return the selection of ``(length, count)`` pairs with the largest total that does not exceed ``capacity``.

    ``sums`` is a bitset in which bit s is set if the sum s is reachable. Counts are split into chunks of 1, 2, 4
    and so on, which can combine to form any count. Ties favour lengths that appear earlier in ``length_counts``.
    """
    sums, mask, chunks = 1, (2 << capacity) - 1, []
    for length, available in length_counts:
        remaining = min(available, capacity // length)
        chunk_size = 1
        while remaining:
            chunk_size = min(chunk_size, remaining)
            chunks.append((length, chunk_size, sums))
            sums |= (sums << length * chunk_size) & mask
            remaining = remaining - chunk_size
            chunk_size = 2 * chunk_size
        if sums >> capacity:
            break
    total, selected = sums.bit_length() - 1, {}
    for length, chunk_size, previous_sums in reversed(chunks):
        if not previous_sums >> total & 1:
            selected[length] = selected.get(length, 0) + chunk_size
            total -= length * chunk_size
    return sorted(selected.items(), reverse=True)


def _to_record_batch(sequences: list[tuple[int, list[_Piece]]]) -> pa.RecordBatch:
    rows = [
        (*piece, sequence_id, offset)
        for sequence_id, pieces in sequences
        for piece, offset in zip(
            pieces, accumulate((piece.length for piece in pieces), initial=0)
        )
    ]
    types = dict.fromkeys((*_Piece._fields, "sequence_id", "offset"), pa.int64()) | {
        "ids": pa.binary()
    }
    return pa.record_batch(list(zip(*rows)), schema=pa.schema(types))
