"""Weak supervision for text quality: heuristic labeling functions and a label model that estimates their accuracy.

The labeling functions are noisy and several measure the same signal. Expectation-maximisation estimates each one's
vote distribution on good and bad text from their agreement alone (Dawid and Skene, "Maximum Likelihood Estimation of
Observer Error-Rates Using the EM Algorithm", 1979).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cellarmart.llm.arrays import WordBatch, segment_ids

BAD, ABSTAIN, GOOD = range(3)
# Word fractions are unreliable for texts shorter than this, so all labeling functions abstain.
MIN_WORDS = 16

_MAX_ITERATIONS = 100_000


class WordFeatures:
    """Per-word features for a batch of texts, used by the labeling functions and the scorer."""

    def __init__(self, texts: pa.Array):
        self.words = WordBatch.of(texts)
        self.text_of_word = segment_ids(self.words.per_text)

    def matching(self, pattern: str) -> np.ndarray:
        """Return a mask of the words that contain a match for an RE2 pattern."""
        matches = pc.match_substring_regex(self.words.distinct, pattern)
        return matches.to_numpy(zero_copy_only=False)[self.words.sequence]

    @cached_property
    def distances(self) -> np.ndarray:
        """Distance in words to each word's previous occurrence in the same text, or 0 if there is none."""
        num_words = len(self.text_of_word)
        # Sort by word, then position, so that successive occurrences of a word are adjacent.
        sorted_keys = np.sort(
            self.words.sequence.astype(np.int64) << 32 | np.arange(num_words)
        )
        word_ids = sorted_keys >> 32
        positions = sorted_keys & 0xFFFFFFFF
        is_repeat = (np.diff(word_ids) == 0) & (
            np.diff(self.text_of_word[positions]) == 0
        )
        distances = np.zeros(num_words, np.int64)
        distances[positions[1:]] = np.diff(positions) * is_repeat
        return distances

    @cached_property
    def echoes(self) -> np.ndarray:
        """Mask of repeated bigrams: a word and its predecessor were also adjacent at their previous occurrences."""
        return (self.distances > 0) & (self.distances == np.roll(self.distances, 1))


class LabelingFunction(NamedTuple):
    """Votes on the fraction of words flagged by ``symptom``: good up to ``good_up_to``, bad from ``bad_from``."""

    name: str
    symptom: Callable[[WordFeatures], np.ndarray]
    good_up_to: float
    bad_from: float


LABELING_FUNCTIONS = (
    LabelingFunction(
        "words without a letter",
        lambda features: ~features.matching(r"\pL"),
        0.05,
        0.25,
    ),
    LabelingFunction(
        "words with a symbol",
        lambda features: features.matching(r"[#%&*\\_{}\pS]"),
        0.03,
        0.15,
    ),
    LabelingFunction(
        "runs of punctuation",
        lambda features: features.matching(r"[!?]{2}|[\pP\pS]{3}"),
        0.02,
        0.15,
    ),
    LabelingFunction(
        "words in capitals",
        lambda features: features.matching(r"^\P{Ll}*\p{Lu}{2}\P{Ll}*$"),
        0.05,
        0.3,
    ),
    LabelingFunction(
        "other than plain words",
        lambda features: ~features.matching(r"^\pP?\pL[\pL\pM'’-]*\pP?$"),
        0.1,
        0.3,
    ),
    LabelingFunction(
        "a word twice in a row", lambda features: features.distances == 1, 0.05, 0.25
    ),
    LabelingFunction(
        "a word again within three",
        lambda features: (features.distances > 0) & (features.distances <= 3),
        0.1,
        0.3,
    ),
    LabelingFunction("repeated phrases", lambda features: features.echoes, 0.1, 0.5),
)


def apply_labeling_functions(features: WordFeatures) -> np.ndarray:
    """Return the vote matrix, with one row per text and one column per labeling function."""
    word_counts = features.words.per_text
    votes = np.full((len(word_counts), len(LABELING_FUNCTIONS)), ABSTAIN, np.uint8)
    for column, lf in zip(votes.T, LABELING_FUNCTIONS):
        fraction = np.bincount(
            features.text_of_word[lf.symptom(features)], minlength=len(word_counts)
        ) / np.maximum(word_counts, 1)
        column[fraction <= lf.good_up_to] = GOOD
        column[fraction >= lf.bad_from] = BAD
    votes[word_counts < MIN_WORDS] = ABSTAIN
    return votes


def logistic(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


@dataclass(frozen=True)
class LabelModel:
    """The prior log odds that a text is good, and each labeling function's vote probabilities on good and bad text."""

    prior: float
    if_good: np.ndarray
    if_bad: np.ndarray

    @classmethod
    def fit(cls, patterns: np.ndarray, counts: np.ndarray) -> LabelModel:
        """Fit the model to distinct vote patterns and their counts, running EM until the posteriors converge."""
        has_votes = (patterns != ABSTAIN).any(axis=1)
        patterns = patterns[has_votes]
        counts = counts[has_votes]
        one_hot_votes = patterns[:, :, None] == np.arange(3)

        def estimate_vote_probs(weights: np.ndarray, label: int) -> np.ndarray:
            # Pseudo-counts favouring the correct vote separate the classes where the corpus does not.
            smoothed_counts = np.tensordot(weights, one_hot_votes, 1) + np.where(
                np.arange(3) == label, 2, 0.25
            )
            return smoothed_counts / smoothed_counts.sum(axis=1, keepdims=True)

        p_good = 0.3 ** (patterns == BAD).sum(axis=1)
        for _ in range(_MAX_ITERATIONS):
            good, bad = counts * p_good, counts * (1 - p_good)
            model = cls(
                np.log((good.sum() + 2) / (bad.sum() + 1)),
                estimate_vote_probs(good, GOOD),
                estimate_vote_probs(bad, BAD),
            )
            prev_p_good = p_good
            p_good = model.posterior(patterns)
            if np.allclose(prev_p_good, p_good, rtol=0, atol=1e-7):
                return model
        raise RuntimeError(
            f"the label model did not settle in {_MAX_ITERATIONS} passes"
        )

    def posterior(self, patterns: np.ndarray) -> np.ndarray:
        """Return the probability that a text is good given its votes, or the prior if all labeling functions abstain."""
        log_likelihood_ratio = np.log(self.if_good / self.if_bad)[
            np.arange(patterns.shape[1]), patterns
        ].sum(axis=1)
        return logistic(
            self.prior + log_likelihood_ratio * (patterns != ABSTAIN).any(axis=1)
        )

    def accuracies(self) -> np.ndarray:
        """Return each labeling function's estimated accuracy when it does not abstain."""
        joint_good = logistic(self.prior) * self.if_good
        joint_bad = logistic(-self.prior) * self.if_bad
        correct = joint_good[:, GOOD] + joint_bad[:, BAD]
        incorrect = joint_good[:, BAD] + joint_bad[:, GOOD]
        return correct / (correct + incorrect)
