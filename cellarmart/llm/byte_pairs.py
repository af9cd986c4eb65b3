"""Byte-level BPE encoding and decoding using a rank table.

Pre-tokens already in the vocabulary take a fast path through a minimal perfect hash. The rest are
encoded by merging byte pairs, lowest rank first, using a heap over a linked list.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator, Mapping
from functools import cached_property, lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from tokenizers import Regex, normalizers

from cellarmart.llm.arrays import lengths_to_offsets, pack, unpack
from cellarmart.llm.fragments import SPLIT_PATTERN, FragmentEncoder
from cellarmart.llm.perfect_hash import PerfectHash
from cellarmart.llm.runtime import to_valid_utf8, with_computed_columns

# The vocabulary is broadcast to every executor. Published vocabularies have at most a few hundred thousand tokens.
MAX_RANK = 1 << 21

# Tokenizer libraries use older Unicode tables than ``regex`` and treat newer letters as non-letters.
# To split the same way, mask those characters with U+FFFF, which will never be assigned.
_MASK_UNASSIGNED_CHARACTERS = normalizers.Replace(Regex(r"\p{Cn}"), "\uffff")


class Vocabulary:
    """A BPE vocabulary: token ranks, which also serve as token ids, and the pre-tokenization pattern."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary must hold every single byte")
        if len(set(ranks.values())) < len(ranks) or not all(
            0 <= rank <= MAX_RANK for rank in ranks.values()
        ):
            raise ValueError(f"ranks must be distinct and lie between 0 and {MAX_RANK}")
        self._ranks, self._pattern = dict(ranks), pattern
        self._slots = PerfectHash(list(ranks))
        self._rank_in_slot = np.empty(len(ranks), np.int32)
        self._rank_in_slot[self._slots.slots(list(ranks))] = list(ranks.values())
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.large_binary()
        )

    @staticmethod
    def read(path: str, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Read a rank file with one Base64-encoded token and its rank per line."""
        return _parse_vocabulary(Path(path).read_bytes(), pattern)

    def encode(self, texts: pa.Array) -> pa.Array:
        ids, offsets = self._encoder(texts)
        return pa.ListArray.from_arrays(offsets, ids.view(np.int32))

    def decode(self, ids: pa.Array) -> pa.Array:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._tokens)))
        )
        token_bytes, token_offsets = unpack(tokens)
        row_offsets = lengths_to_offsets(
            pc.list_value_length(ids).fill_null(0).to_numpy()
        )
        unknown_counts = np.diff(
            lengths_to_offsets(tokens.is_null().to_numpy(zero_copy_only=False))[
                row_offsets
            ]
        )
        return pc.if_else(
            pc.and_(ids.is_valid(), unknown_counts == 0),
            pack(token_bytes, token_offsets[row_offsets]),
            None,
        )

    @cached_property
    def _encoder(self) -> FragmentEncoder:
        return FragmentEncoder(
            self._encode_fragments, may_cut=self._pattern == SPLIT_PATTERN
        )

    def _encode_fragments(self, fragments: list[bytes]) -> Iterator[bytes]:
        pattern = regex.compile(self._pattern)
        pre_tokens = [
            _pre_tokenize(fragment.decode(), pattern) for fragment in fragments
        ]
        unique_pre_tokens = list(dict.fromkeys(chain.from_iterable(pre_tokens)))
        ids_by_pre_token = {
            pre_token: array(
                "I", [rank] if rank >= 0 else self._merged(pre_token)
            ).tobytes()
            for pre_token, rank in zip(
                unique_pre_tokens, self._whole_ranks(unique_pre_tokens).tolist()
            )
        }
        return (b"".join(map(ids_by_pre_token.get, parts)) for parts in pre_tokens)

    def _whole_ranks(self, pre_tokens: list[bytes]) -> np.ndarray:
        """Fast path: return the rank of each pre-token, or -1 if it is not in the vocabulary."""
        ranks = self._rank_in_slot[self._slots.slots(pre_tokens)]
        is_token = pc.equal(
            self._tokens.take(ranks), pa.array(pre_tokens, self._tokens.type)
        )
        return np.where(is_token.to_numpy(zero_copy_only=False), ranks, -1)

    def _merged(self, word: bytes) -> list[int]:
        """Slow path: merge the lowest-rank adjacent pair, leftmost on ties, until no pair forms a token."""
        get_rank, size = self._ranks.get, len(word)
        # Each symbol is indexed by its start offset. An end offset of 0 marks one merged into its predecessor.
        ends = list(range(1, size + 2))
        prev_starts = list(range(-1, size))
        heap = [
            (rank, i, i + 1, i + 2)
            for i in range(size - 1)
            if (rank := get_rank(word[i : i + 2])) is not None
        ]
        heapify(heap)
        while heap:
            _, start, middle, end = heappop(heap)
            if ends[start] != middle or ends[middle] != end:
                continue
            ends[start], ends[middle], prev_starts[end] = end, 0, start
            if start and (rank := get_rank(word[prev_starts[start] : end])) is not None:
                heappush(heap, (rank, prev_starts[start], start, end))
            if end < size and (rank := get_rank(word[start : ends[end]])) is not None:
                heappush(heap, (rank, start, end, ends[end]))
        ids, start = [], 0
        while start < size:
            ids.append(get_rank(word[start : ends[start]]))
            start = ends[start]
        return ids


def _pre_tokenize(text: str, pattern: regex.Pattern) -> list[bytes]:
    masked_text = (
        text if text.isascii() else _MASK_UNASSIGNED_CHARACTERS.normalize_str(text)
    )
    return [
        text[match.start() : match.end()].encode()
        for match in pattern.finditer(masked_text)
    ]


@lru_cache(maxsize=4)
def _parse_vocabulary(rank_file: bytes, pattern: str) -> Vocabulary:
    lines = (line.split() for line in rank_file.splitlines() if line.strip())
    return Vocabulary(
        {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
    )


def encode(
    df: DataFrame, vocabulary: Vocabulary, text_col: str = "text", ids_col: str = "ids"
) -> DataFrame:
    """Add ``ids_col`` with the token ids of the full text. Special tokens are treated as ordinary text.

    Null or empty text yields no ids. Encoding an n-byte word takes O(n log n) at any length. Rows are encoded
    independently, duplicates are kept, and empty input yields empty output. An existing ``ids_col`` is replaced.
    """
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(vocabulary)
    return with_computed_columns(
        df,
        lambda texts: [broadcast_vocab.value.encode(texts)],
        f"`{ids_col}` array<int>",
        to_valid_utf8(text_col),
    )


def decode(
    df: DataFrame,
    vocabulary: Vocabulary,
    ids_col: str = "ids",
    decoded_col: str = "decoded",
) -> DataFrame:
    """Add ``decoded_col`` with the bytes decoded from the token ids, which may end mid-character.

    The result is null if the list is null or contains a null or unknown id. Other behaviour matches ``encode``.
    """
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(vocabulary)
    return with_computed_columns(
        df,
        lambda ids: [broadcast_vocab.value.decode(ids)],
        f"`{decoded_col}` binary",
        ids_col,
    )


def round_trip(
    df: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Add ``ids`` and ``decoded``, like ``encode`` followed by ``decode``, using one Python worker instead of two."""
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
        ids = broadcast_vocab.value.encode(texts)
        return [ids, broadcast_vocab.value.decode(ids)]

    return with_computed_columns(
        df, encode_and_decode, "ids array<int>, decoded binary", to_valid_utf8(text_col)
    )
