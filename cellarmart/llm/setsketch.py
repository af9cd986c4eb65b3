"""Shingle sets and their SetSketch registers.

Based on Ertl, "SetSketch: Filling the Gap between MinHash and HyperLogLog" (2021). A register
is the minimum of one exponentially distributed hash over the set, rounded to a power of ``BASE`` and truncated
to 16 bits. The probability that two sets match in a register approximates their Jaccard similarity.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cellarmart.llm.arrays import (
    GOLDEN_GAMMA,
    WordBatch,
    as_bytes,
    lengths_to_offsets,
    hash_strings,
    mix64,
    segment_ids,
)

# The paper's 16-bit configuration, which supports sets of up to 10**18 elements.
BASE, RATE, TOP_REGISTER = 1.001, 20.0, 65535
REGISTER_DTYPE = np.dtype("<u2")

# Number of shingles hashed per chunk, chosen to keep the working set in the CPU cache.
_STRIDE = 1024


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct ASCII-lowercased shingles of ``shingle_size`` words, as sorted 64-bit hashes.

    A text with fewer words yields a single shingle, and a text with no words yields none.
    """
    words = WordBatch.of(pc.ascii_lower(texts))
    # Zero padding after each text stops shingles from crossing text boundaries and completes those of short texts.
    padding = shingle_size - 1
    padded_hashes = np.zeros(
        len(words.sequence) + padding * (len(texts) + 1), np.uint64
    )
    positions = np.arange(len(words.sequence)) + padding * segment_ids(words.per_text)
    padded_hashes[positions] = hash_strings(as_bytes(words.distinct))[words.sequence]
    shingles = np.zeros(len(padded_hashes) - padding, np.uint64)
    for offset in range(shingle_size):
        shingles = (
            shingles * GOLDEN_GAMMA + padded_hashes[offset : offset + len(shingles)]
        )
    shingles = mix64(shingles)
    counts = np.maximum(words.per_text - padding, np.minimum(words.per_text, 1))
    return [
        _distinct(shingles[start : start + count])
        for start, count in zip(lengths_to_offsets(words.per_text + padding), counts)
    ]


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_first[1:])
    return values[is_first]


def build_sketches(sets: list[np.ndarray], num_registers: int) -> np.ndarray:
    """Return one row of registers per set of hashes. An empty set has all-zero registers.

    Sketches merge by element-wise maximum, so large sets are sketched in chunks and then merged.
    """
    multipliers = (
        mix64(np.arange(1, num_registers + 1, dtype=np.uint64) * GOLDEN_GAMMA).astype(
            np.uint32
        )
        | 1
    )[:, None]
    chunks = [
        (row, start)
        for row, members in enumerate(sets)
        for start in range(0, len(members), _STRIDE)
    ]
    minima = np.empty((len(chunks), num_registers), np.uint32)
    for chunk_minima, (row, start) in zip(minima, chunks):
        (multipliers * sets[row][start : start + _STRIDE].astype(np.uint32)).min(
            axis=1, out=chunk_minima
        )
    exponential = -np.log1p(-(minima + 0.5) / 2**32) / RATE
    chunk_sketches = np.clip(
        np.floor(1 - np.log(exponential) / np.log(BASE)), 0, TOP_REGISTER
    ).astype(REGISTER_DTYPE)
    merged = np.zeros((len(sets), num_registers), REGISTER_DTYPE)
    for chunk_sketch, (row, _) in zip(chunk_sketches, chunks):
        np.maximum(merged[row], chunk_sketch, out=merged[row])
    return merged


class JointEstimate:
    """Jaccard similarity estimates between one set and several others, based on their sketch registers."""

    def __init__(
        self,
        own: np.ndarray,
        own_size: int,
        others: np.ndarray,
        other_sizes: np.ndarray,
    ):
        self._above = (own > others).sum(axis=1)
        self._below = (own < others).sum(axis=1)
        self._equal = len(own) - self._above - self._below
        self._own = own_size / (own_size + other_sizes)
        self._other = 1 - self._own

    def log_likelihood(self, similarity: np.ndarray | float) -> np.ndarray:
        """Return the log-likelihood of the observed higher, lower and equal register counts at this similarity."""

        def compute_probability(difference_fraction: np.ndarray) -> np.ndarray:
            return -np.log1p(-difference_fraction * (BASE - 1) / BASE) / np.log(BASE)

        p_above = compute_probability(self._own - self._other * similarity)
        p_below = compute_probability(self._other - self._own * similarity)
        outcomes = (
            (self._above, p_above),
            (self._below, p_below),
            (self._equal, 1 - p_above - p_below),
        )
        return sum(
            count * np.log(np.maximum(probability, 1e-12))
            for count, probability in outcomes
        )

    def similarity(self) -> np.ndarray:
        """Return the maximum-likelihood similarity, using the closed form that holds when ``BASE`` is close to 1."""
        own_term = self._own**2 * (self._equal + self._below)
        other_term = self._other**2 * (self._equal + self._above)
        size_product = self._own * self._other
        root = np.sqrt(
            (own_term - other_term) ** 2
            + 4 * self._above * self._below * size_product**2
        )
        return (own_term + other_term - root) / (
            2 * (self._above + self._below + self._equal) * size_product
        )

    def may_reach(self, threshold: float, max_z_score: float = 5.0) -> np.ndarray:
        """Return whether each similarity could plausibly reach the threshold.

        False where a likelihood-ratio test puts it more than ``max_z_score`` standard deviations below the threshold.
        """
        estimate = self.similarity()
        lr_statistic = 2 * (
            self.log_likelihood(estimate) - self.log_likelihood(threshold)
        )
        return (estimate >= threshold) | (lr_statistic <= max_z_score**2)


def intersection_sizes(own: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """Return the intersection size of the sorted set ``own`` with each of ``others``. All sets must be non-empty."""
    members = np.concatenate(others)
    is_shared = own.take(np.searchsorted(own, members), mode="clip") == members
    return np.add.reduceat(
        is_shared,
        lengths_to_offsets([len(other) for other in others])[:-1],
        dtype=np.int64,
    )
