"""Cache token ids per text fragment to avoid tokenising every occurrence.

The standard byte-level BPE split pattern always separates certain adjacent characters, such as a letter and a following
space. Texts are split at those boundaries with array operations, and each fragment's ids are looked up or computed.
"""

from __future__ import annotations

import os
import string
from collections.abc import Callable, Iterable
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cellarmart.llm.arrays import as_bytes, lengths_to_offsets, mix64, pack, unpack

# The pre-tokens of byte-level BPE: contractions, letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
TOKEN_DTYPE = np.dtype("<u4")

# Cache capacity per worker. Each entry takes 64 bytes: the fragment and its token ids, each followed by its length.
REMEMBERED_FRAGMENTS = 1 << 20
_KEY_BYTES, _VALUE_BYTES = 24, 40

_LETTER, _MARK, _SPACE, _BREAK = 1, 2, 4, 8
_BYTE_CLASSES = np.zeros(256, np.uint8)
_BYTE_CLASSES[list(string.ascii_letters.encode())] = _LETTER
_BYTE_CLASSES[list((string.digits + string.punctuation).encode())] = _MARK
_BYTE_CLASSES[list(b" ")] = _SPACE
_BYTE_CLASSES[list(b"\t\n\r")] = _BREAK


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def _mark_safe_splits(splits: np.ndarray, content: np.ndarray) -> None:
    """Mark the offsets where UTF-8 texts can be split without changing their ``SPLIT_PATTERN`` pre-tokens."""
    classes = _BYTE_CLASSES[content]
    before, after = classes[:-1], classes[1:]
    visible = (classes & (_LETTER | _MARK)) > 0
    blank = classes >= _SPACE
    # Split off the last whitespace byte before a visible character, unless that character starts the next text.
    splits[:-2] |= blank[:-1] & visible[1:] & ~splits[1:-1]
    splits[1:-1] |= (
        visible[:-1] & blank[1:]
        | (before == _LETTER) & (after == _MARK)
        | (before == _BREAK) & visible[1:]
    )


class FragmentEncoder:
    """Caching wrapper around ``encode``, which returns each fragment's token ids as packed ``TOKEN_DTYPE`` bytes.

    Set ``may_cut`` if ``encode`` splits by ``SPLIT_PATTERN``. Otherwise each text is treated as one fragment.
    """

    def __init__(self, encode: Callable[[list[bytes]], Iterable[bytes]], may_cut: bool):
        self._encode, self._may_cut = encode, may_cut
        self._memory = np.zeros(
            (REMEMBERED_FRAGMENTS, _KEY_BYTES + _VALUE_BYTES), np.uint8
        )

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offsets into them. A null text has no tokens."""
        content, text_offsets = unpack(texts)
        splits = np.zeros(len(content) + 1, bool)
        splits[text_offsets] = True
        if self._may_cut:
            _mark_safe_splits(splits, content)
        fragment_offsets = np.flatnonzero(splits)
        fragments = pack(content, fragment_offsets).dictionary_encode()
        token_ids, token_offsets = unpack(
            self._ids_of(fragments.dictionary).take(fragments.indices), TOKEN_DTYPE
        )
        return token_ids, token_offsets[np.searchsorted(fragment_offsets, text_offsets)]

    def _ids_of(self, fragments: pa.Array) -> pa.Array:
        """Look up token ids in the direct-mapped cache. Misses are encoded and, if they fit, overwrite their slot."""
        keys, key_fits = _pad_strings(fragments, _KEY_BYTES)
        slots = reduce(
            lambda acc, word: mix64(acc ^ word), keys.view(np.uint64).T, 0
        ) % len(self._memory)
        entries = self._memory[slots]
        is_hit = key_fits & (entries[:, :_KEY_BYTES] == keys).all(axis=1)
        misses = np.flatnonzero(~is_hit)
        computed = pa.array(
            list(self._encode(as_bytes(fragments.take(misses)))), pa.binary()
        )

        values, value_fits = _pad_strings(computed, _VALUE_BYTES)
        cacheable = np.flatnonzero(key_fits[misses] & value_fits)
        write_slots, first_indices = np.unique(
            slots[misses[cacheable]], return_index=True
        )
        self._memory[write_slots] = np.hstack([keys[misses], values])[
            cacheable[first_indices]
        ]

        cached = _unpad_strings(entries[is_hit, _KEY_BYTES:])
        indices = (
            np.where(is_hit, np.cumsum(is_hit), len(cached) + np.cumsum(~is_hit)) - 1
        )
        return pa.concat_arrays([cached, computed]).take(indices)


def _pad_strings(strings: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return padded byte rows ending in a length byte, and a mask of the strings that fit. Other rows are all zeros."""
    fits = pc.binary_length(strings).to_numpy() < width
    lengths = pc.binary_length(strings).to_numpy() * fits
    rows = np.zeros((len(strings), width), np.uint8)
    rows[np.arange(width) < lengths[:, None]] = unpack(strings.filter(fits))[0]
    rows[:, -1] = lengths
    return rows, fits


def _unpad_strings(rows: np.ndarray) -> pa.Array:
    return pack(
        rows[np.arange(rows.shape[1]) < rows[:, -1:]], lengths_to_offsets(rows[:, -1])
    )
