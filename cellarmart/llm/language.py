"""Word-based language identification with backoff to character n-grams.

A word seen in any training language is scored by its log frequency in each. An out-of-vocabulary word is scored by its
longest n-grams seen in any language. The method follows Jauhiainen et al., "HeLI, a Word-Based Backoff Method
for Language Identification" (2016).
"""

from __future__ import annotations

import sys
from collections.abc import Collection
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from cellarmart.llm.arrays import (
    GOLDEN_GAMMA,
    WordBatch,
    lengths_to_offsets,
    mix64,
    segment_ids,
    concat_ranges,
)
from cellarmart.llm.runtime import map_batches, to_valid_utf8, with_computed_columns
from cellarmart.llm.sampling import SampleSize, sample_digests, compute_text_stats
from cellarmart.workspace import unique_name

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 5
# Smoothing frequency for a word or n-gram that was not seen in a language.
UNSEEN_FREQUENCY = 1e-7

_LETTER, _MARK = 2, 1
# Features are n-grams of length n, or whole words when n has this sentinel value.
_WHOLE_WORD = 0
_BACKOFF = (_WHOLE_WORD, *range(MAX_NGRAM_LENGTH, 0, -1))


@dataclass(frozen=True)
class LanguageModel:
    """A CSR matrix of ``gains`` over sorted ``features``, with row offsets ``bounds`` and language ids ``speakers``.

    A gain is the smoothed log ratio of the feature's frequency to ``UNSEEN_FREQUENCY``.
    """

    languages: list[str]
    features: np.ndarray
    bounds: np.ndarray
    speakers: np.ndarray
    gains: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the predicted language and confidence score for each text."""
        tokens = WordBatch.of(texts)
        words = _NormalizedWords(tokens.distinct)
        token_to_text = segment_ids(tokens.per_text)

        def sum_by_text(word_values: np.ndarray) -> np.ndarray:
            token_values = np.bincount(
                words.token_of_word, word_values, len(tokens.distinct)
            )
            return np.bincount(token_to_text, token_values[tokens.sequence], len(texts))

        if not self.languages:
            return pa.array([UNDETERMINED] * len(texts)), np.zeros(len(texts))
        gains, is_scored = self._word_gains(words)
        word_counts = sum_by_text(np.ones(len(is_scored)))
        totals = np.array([sum_by_text(col) for col in gains.T])
        # Words in a text are strongly correlated, so weight n words as sqrt(n) independent observations.
        odds = np.exp(
            (totals - totals.max(axis=0)) / np.sqrt(np.maximum(word_counts, 1))
        )
        confidence = (
            sum_by_text(is_scored) / np.maximum(word_counts, 1) / odds.sum(axis=0)
        )
        predicted_ids = np.where(
            word_counts > 0, totals.argmax(axis=0), len(self.languages)
        )
        return pa.array([*self.languages, UNDETERMINED]).take(predicted_ids), confidence

    def _word_gains(self, words: _NormalizedWords) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's mean gain per language over its longest known features, and whether it has any."""
        n_words = len(words.token_of_word)
        n_langs = len(self.languages)
        gains = np.zeros(n_words * n_langs)
        match_counts = np.zeros(n_words)
        for n in _BACKOFF:
            word_ids, features = words.features(n, np.flatnonzero(match_counts == 0))
            distinct, inverse = np.unique(features, return_inverse=True)
            feature_indices = np.minimum(
                np.searchsorted(self.features, distinct), len(self.features) - 1
            )[inverse]
            is_known = self.features[feature_indices] == features
            word_ids = word_ids[is_known]
            feature_indices = feature_indices[is_known]
            lang_counts = (
                self.bounds[feature_indices + 1] - self.bounds[feature_indices]
            )
            entries = concat_ranges(self.bounds[feature_indices], lang_counts)
            np.add.at(
                gains,
                np.repeat(word_ids, lang_counts) * n_langs + self.speakers[entries],
                self.gains[entries],
            )
            match_counts += np.bincount(word_ids, minlength=n_words)
        return (
            gains.reshape(n_words, n_langs) / np.maximum(match_counts, 1)[:, None],
            match_counts > 0,
        )


def fit_language_model(
    documents: DataFrame,
    sample_size: SampleSize = SampleSize(),
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Fit word and n-gram frequencies on a sample of the labelled documents that contain at least one letter.

    The model has at most six entries per sampled byte, so ``sample_size`` bounds it regardless of corpus size.
    Duplicate texts count once. If no documents qualify, the model has no languages.
    """
    labelled = documents.select(
        F.col(lang_col).cast("string").alias("label"),
        to_valid_utf8(text_col).alias("text"),
    )
    labelled = labelled.filter(
        F.col("label").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    sampled_digests = sample_digests(compute_text_stats(labelled), sample_size)
    texts = labelled.withColumn("digest", xxhash64("text")).join(
        sampled_digests, ["label", "digest"], "left_semi"
    )
    texts = texts.select("label", "text").distinct()
    batch_counts = map_batches(
        texts, _count_ngrams, "label string, n int, feature long, count long"
    )
    counts = (
        batch_counts.groupBy("label", "n", "feature")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    counts = counts.sort_by([("feature", "ascending"), ("label", "ascending")])

    languages = sorted(pc.unique(counts["label"]).to_pylist())
    lang_ids = pc.index_in(counts["label"], pa.array(languages, pa.string())).to_numpy()
    group_ids = lang_ids * (MAX_NGRAM_LENGTH + 1) + counts["n"].to_numpy()
    occurrences = counts["count"].to_numpy()
    gains = np.log1p(
        occurrences / np.bincount(group_ids, occurrences)[group_ids] / UNSEEN_FREQUENCY
    )
    features, lang_counts = np.unique(counts["feature"].to_numpy(), return_counts=True)
    return LanguageModel(
        languages,
        features,
        lengths_to_offsets(lang_counts),
        lang_ids.astype(np.int16),
        gains,
    )


def identify_language(
    df: DataFrame,
    model: LanguageModel,
    text_col: str = "text",
    pred_col: str = "lang_pred",
    score_col: str = "score",
) -> DataFrame:
    """Add the predicted language as ``pred_col`` and a 0 to 1 score as ``score_col``, based only on the full text.

    The score is the language's probability times the fraction of words with known features, so it is 0 for an unknown
    script. Ties go to the first language in sort order. A text that is null or has no letter gets ``und`` with score 0,
    as does every text if the model has no languages. Rows are scored independently, including duplicates, and empty
    input returns an empty result. Existing columns with either output name are replaced.
    """
    bc_model = df.sparkSession.sparkContext.broadcast(model)
    schema = f"`{pred_col}` string, `{score_col}` double"
    return with_computed_columns(
        df, lambda texts: bc_model.value.predict(texts), schema, to_valid_utf8(text_col)
    )


def filter_by_language(
    df: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Keep rows predicted as one of ``languages`` (default: all in the model) with a score of at least ``min_score``.

    If the model is empty and ``languages`` is not given, every text that contains a letter is kept.
    """
    if languages is None and not model.languages:
        return df.filter(F.col(text_col).rlike(r"\p{L}"))
    pred_col = unique_name("language")
    score_col = unique_name("score")
    is_allowed = F.col(pred_col).isin(
        list(model.languages if languages is None else languages)
    )
    predictions = identify_language(df, model, text_col, pred_col, score_col)
    return predictions.filter(is_allowed & (F.col(score_col) >= min_score)).drop(
        pred_col, score_col
    )


def _count_ngrams(labels: pa.Array, texts: pa.Array) -> dict:
    parts = []
    for label in pc.unique(labels):
        tokens = WordBatch.of(texts.filter(pc.equal(labels, label)))
        words = _NormalizedWords(tokens.distinct)
        occurrences = np.bincount(tokens.sequence)[words.token_of_word]
        for n in _BACKOFF:
            word_ids, features = words.features(n, np.arange(len(occurrences)))
            distinct, inverse = np.unique(features, return_inverse=True)
            counts = np.bincount(inverse, occurrences[word_ids]).astype(np.int64)
            parts.append(
                [
                    pa.repeat(label, len(counts)),
                    np.full(len(counts), n, np.int32),
                    distinct,
                    counts,
                ]
            )
    columns = (
        pa.concat_arrays([pa.array(part) for part in column]) for column in zip(*parts)
    )
    return dict(zip(("label", "n", "feature", "count"), columns))


@cache
def _build_character_classes() -> np.ndarray:
    all_characters = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    classes = np.zeros(len(all_characters), np.uint8)
    for pattern, char_class in (r"\p{L}+", _LETTER), (r"\p{M}+", _MARK):
        for match in regex.finditer(pattern, all_characters):
            classes[match.start() : match.end()] = char_class
    return classes


class _NormalizedWords:
    """Lowercased words extracted from tokens, where a word is a run of letters and combining marks."""

    def __init__(self, tokens: pa.Array):
        lowercased = pc.utf8_lower(tokens).to_numpy(zero_copy_only=False)
        code_points = np.frombuffer(
            f" {' '.join(lowercased)} ".encode("utf-32-le"), "<u4"
        )
        classes = _build_character_classes()[code_points]
        starts, ends = (np.flatnonzero(np.diff(classes > 0)) + 1).reshape(-1, 2).T
        letter_offsets = lengths_to_offsets(classes == _LETTER)
        has_letter = letter_offsets[ends] > letter_offsets[starts]
        self._starts = starts[has_letter]
        self._lengths = (ends - starts)[has_letter]
        self._characters = np.where(classes > 0, code_points, ord(" ")).astype(
            np.uint64
        )
        self.token_of_word = np.cumsum(code_points == ord(" "))[self._starts] - 1

    def features(self, n: int, word_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the word id and hash of each feature. For n > 1, words are padded with a space on both sides."""
        starts = self._starts[word_ids]
        lengths = self._lengths[word_ids]
        if n == _WHOLE_WORD:
            positions = concat_ranges(np.zeros_like(starts), lengths).astype(np.uint64)
            char_hashes = mix64(
                self._characters[concat_ranges(starts, lengths)] + (positions << 32)
            )
            return word_ids, np.add.reduceat(
                char_hashes, lengths_to_offsets(lengths)[:-1]
            ).view(np.int64)
        padding = int(n > 1)
        counts = np.maximum(lengths + 2 * padding - n + 1, 0)
        ngram_starts = concat_ranges(starts - padding, counts)
        hashes = np.full(len(ngram_starts), n, np.uint64)
        for offset in range(n):
            hashes = hashes * GOLDEN_GAMMA + self._characters[ngram_starts + offset]
        return np.repeat(word_ids, counts), hashes.view(np.int64)
