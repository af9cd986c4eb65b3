"""A weakly supervised quality classifier that needs no labelled documents.

Heuristic labelling functions vote on every document, and a label model converts the votes into probabilities.
These soft labels train a linear scorer over hashed word, word shape and repetition features, which generalises
to documents on which the labelling functions abstain.
"""

from __future__ import annotations

import string
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from cellarmart.llm.arrays import (
    GOLDEN_GAMMA,
    as_bytes,
    lengths_to_offsets,
    hash_strings,
    mix64,
    segment_ids,
    pack,
    unpack,
)
from cellarmart.llm.runtime import map_batches, to_valid_utf8, with_computed_columns
from cellarmart.llm.sampling import SampleSize, sample_digests, compute_text_stats
from cellarmart.llm.weak_labels import (
    BAD,
    MIN_WORDS,
    LABELING_FUNCTIONS,
    LabelModel,
    WordFeatures,
    logistic,
    apply_labeling_functions,
)
from cellarmart.workspace import materialize, unique_name

QUALITY_THRESHOLD = 0.5
FEATURE_BITS = 18
RIDGE_PENALTY = 0.01

_MAX_STEPS = 200
# One bit for all digits, and one for each ASCII punctuation mark.
_BIT_OF_BYTE = np.zeros(256, np.uint64)
_BIT_OF_BYTE[list(string.digits.encode())] = 1
_BIT_OF_BYTE[list(string.punctuation.encode())] = 2 << np.arange(
    len(string.punctuation)
)
_IS_PUNCTUATION = _BIT_OF_BYTE > 1


@dataclass(frozen=True)
class QualityModel:
    """A label model and the scorer's hashed feature weights. The label model's prior log odds are the intercept."""

    labels: LabelModel
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is high quality, or 0 if it has no words."""
        word_features = WordFeatures(texts)
        word_counts = word_features.words.per_text
        weight_sums = np.bincount(
            word_features.text_of_word,
            sum(self.weights[slots] for slots in _slots(word_features)),
            len(texts),
        )
        return logistic(
            self.labels.prior + weight_sums * _word_weights(word_counts)
        ) * (word_counts > 0)


def fit_quality_model(
    documents: DataFrame, sample_size: SampleSize = SampleSize(), text_col: str = "text"
) -> QualityModel:
    """Fit the label model on the votes for all distinct texts, and the scorer on a sample bounded by ``sample_size``.

    Half of the sample is drawn from texts with at least one ``BAD`` vote, so that rare defects are learned too.
    Duplicates count once. With no training text, the model classifies every text containing a word as high quality.
    """
    texts = documents.select(to_valid_utf8(text_col).alias("text")).filter(
        col("text").isNotNull()
    )
    text_stats = materialize(
        compute_text_stats(
            with_computed_columns(
                texts, _vote_batch, "votes binary, label boolean", "text"
            )
        )
    )
    # Safe to collect: there are at most 3 ** len(LABELING_FUNCTIONS) vote patterns.
    vote_counts = (
        text_stats.distinct().groupBy("votes").count().toArrow().sort_by("votes")
    )
    label_model = LabelModel.fit(
        _unpack_votes(vote_counts), vote_counts["count"].to_numpy()
    )

    sampled = texts.withColumn("digest", xxhash64("text")).join(
        sample_digests(text_stats, sample_size), "digest", "left_semi"
    )
    schema = "digest long, votes binary, slots binary, values binary"
    examples = map_batches(
        sampled.select("digest", "text").distinct(), _featurize_batch, schema
    )
    examples = examples.toArrow().sort_by("digest")
    (slots, offsets), (values, _) = unpack(examples["slots"], np.int32), unpack(
        examples["values"], np.float32
    )
    active_slots, column_indices = np.unique(slots, return_inverse=True)
    features = _SparseMatrix(
        segment_ids(np.diff(offsets)),
        column_indices,
        values,
        (len(examples), len(active_slots)),
    )
    weights = np.zeros(1 << FEATURE_BITS)
    weights[active_slots] = _logistic_regression(
        features, label_model.posterior(_unpack_votes(examples)), label_model.prior
    )
    return QualityModel(label_model, weights)


def score_quality(
    df: DataFrame, model: QualityModel, text_col: str = "text", score_col: str = "score"
) -> DataFrame:
    """Add ``score_col``, the probability that the whole text is high quality.

    Text that is null or has no words scores 0, and very short text scores close to the corpus prior.
    Rows are scored independently, so identical texts get the same score, and empty input gives empty output.
    An existing ``score_col`` is replaced.
    """
    broadcast_model = df.sparkSession.sparkContext.broadcast(model)
    return with_computed_columns(
        df,
        lambda texts: [broadcast_model.value.scores(texts)],
        f"`{score_col}` double",
        to_valid_utf8(text_col),
    )


def filter_by_quality(
    df: DataFrame,
    model: QualityModel,
    min_score: float = QUALITY_THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that ``score_quality`` scores at ``min_score`` or higher, with their columns unchanged."""
    score_col = unique_name("score")
    return (
        score_quality(df, model, text_col, score_col)
        .filter(col(score_col) >= min_score)
        .drop(score_col)
    )


def _pack_votes(votes: np.ndarray) -> pa.Array:
    return pack(votes, np.arange(len(votes) + 1) * len(LABELING_FUNCTIONS))


def _unpack_votes(table: pa.Table) -> np.ndarray:
    return unpack(table["votes"])[0].reshape(-1, len(LABELING_FUNCTIONS))


def _vote_batch(texts: pa.Array) -> list:
    votes = apply_labeling_functions(WordFeatures(texts))
    return [_pack_votes(votes), (votes == BAD).any(axis=1)]


def _featurize_batch(text_digests: pa.Array, texts: pa.Array) -> dict:
    word_features = WordFeatures(texts)
    flat_indices = np.concatenate(
        [
            word_features.text_of_word << FEATURE_BITS | slots
            for slots in _slots(word_features)
        ]
    )
    flat_indices, counts = np.unique(flat_indices, return_counts=True)
    row_indices, slots = np.divmod(flat_indices, 1 << FEATURE_BITS)
    offsets = lengths_to_offsets(np.bincount(row_indices, minlength=len(texts)))
    values = counts * _word_weights(word_features.words.per_text)[row_indices]
    return {
        "digest": text_digests,
        "votes": _pack_votes(apply_labeling_functions(word_features)),
        "slots": pack(slots.astype(np.int32), offsets),
        "values": pack(values.astype(np.float32), offsets),
    }


def _word_weights(word_counts: np.ndarray) -> np.ndarray:
    """Return the per-word weight that normalises feature counts by text length, with shrinkage for short texts."""
    return 1 / (word_counts + MIN_WORDS)


def _slots(word_features: WordFeatures) -> list[np.ndarray]:
    """Return three hashed feature indices per word: lowercase spelling, shape and repetition of earlier words."""

    def hash_to_slots(namespace: int, hashes: np.ndarray) -> np.ndarray:
        return (
            mix64(hashes * GOLDEN_GAMMA + np.uint64(namespace)) >> (64 - FEATURE_BITS)
        ).astype(np.int64)

    vocabulary = word_features.words.distinct
    word_ids = word_features.words.sequence
    repetition_codes = 2 * np.frexp(word_features.distances)[1] + word_features.echoes
    return [
        hash_to_slots(1, hash_strings(as_bytes(pc.utf8_lower(vocabulary))))[word_ids],
        hash_to_slots(2, _word_shapes(vocabulary))[word_ids],
        hash_to_slots(3, np.arange(128, dtype=np.uint64))[repetition_codes],
    ]


def _word_shapes(words: pa.Array) -> np.ndarray:
    """Encode each word's case, ASCII punctuation marks, punctuation count and presence of digits as an integer."""
    word_bytes, offsets = unpack(words)
    punctuation_counts = np.add.reduceat(
        _IS_PUNCTUATION[word_bytes], offsets[:-1], dtype=np.uint64
    )
    shapes = np.bitwise_or.reduceat(
        _BIT_OF_BYTE[word_bytes], offsets[:-1]
    ) * 4 + np.minimum(punctuation_counts, 3)
    for has_case in pc.utf8_is_lower, pc.utf8_is_upper:
        shapes = shapes * 2 + has_case(words).to_numpy(zero_copy_only=False)
    return shapes


@dataclass(frozen=True)
class _SparseMatrix:
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, self.values * vector[self.rows], self.shape[1])


def _logistic_regression(
    features: _SparseMatrix, targets: np.ndarray, intercept: float
) -> np.ndarray:
    """Minimise the ridge-penalised cross-entropy against soft targets using damped Newton steps."""

    def compute_loss(weights: np.ndarray) -> float:
        log_odds = intercept + features.times(weights)
        return (
            np.sum(np.logaddexp(0, log_odds) - targets * log_odds)
            + RIDGE_PENALTY / 2 * weights @ weights
        )

    weights = np.zeros(features.shape[1])
    for _ in range(_MAX_STEPS):
        predicted = logistic(intercept + features.times(weights))
        gradient = (
            features.transposed_times(predicted - targets) + RIDGE_PENALTY * weights
        )
        if np.linalg.norm(gradient) <= RIDGE_PENALTY / 10:
            return weights
        variance = predicted * (1 - predicted)
        step = _solve_conjugate_gradient(
            lambda x: features.transposed_times(variance * features.times(x))
            + RIDGE_PENALTY * x,
            gradient,
        )
        current_loss = compute_loss(weights)
        while compute_loss(weights - step) > current_loss:
            step /= 2
        weights = weights - step
    raise RuntimeError(f"the quality scorer did not converge in {_MAX_STEPS} steps")


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Solve a positive definite system by conjugate gradients, to a relative residual norm of 0.1."""
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs
    while (residual_norm_sq := residual @ residual) > 0.01 * (rhs @ rhs):
        product = matvec(direction)
        step_size = residual_norm_sq / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = residual + residual @ residual / residual_norm_sq * direction
    return solution
