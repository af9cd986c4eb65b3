"""Tests for the language and quality classifiers on held-out data. The languages and low-quality texts are synthetic."""

from __future__ import annotations

import zlib

import numpy as np
import pytest

from cellarmart.llm import queries
from cellarmart.llm.language import (
    fit_language_model,
    identify_language,
    filter_by_language,
)
from cellarmart.llm.quality import fit_quality_model, filter_by_quality, score_quality
from cellarmart.llm.sampling import SampleSize, sample_digests, compute_text_stats
from cellarmart.llm.weak_labels import ABSTAIN, BAD, GOOD, LabelModel
from tests.llm.support import DOCUMENTS_SCHEMA, SyntheticTextGenerator
from tests.support import assert_rows_equal, create_df, load

SYLLABLES = {
    "aa": "ka ki ko ta ti to na ni no ma mi mo",
    "bb": "sch ung ber ein ach lich ver heit keit ge",
    "cc": "да но ли ст ра ко ве ми",
}
LABELLED_DOCUMENTS_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def language_model(spark):
    generators = {
        language: SyntheticTextGenerator(syllables)
        for language, syllables in SYLLABLES.items()
    }
    rows = [
        (0, generator.text(60), language)
        for language, generator in generators.items()
        for _ in range(30)
    ]
    # Include one "aa" word built from "bb" syllables.
    edge_case_rows = [
        (0, "kato heitkeitheitkeitung " * 9, "aa"),
        (0, "qqq", None),
        (0, None, "dd"),
        (None, "123", "dd"),
    ]
    return fit_language_model(
        create_df(spark, LABELLED_DOCUMENTS_SCHEMA, rows + edge_case_rows)
    )


def test_predicts_language_of_held_out_documents(spark, medium_dir):
    true_labels = {row["doc_id"]: row["lang"] for row in load(medium_dir, "documents")}
    predictions = queries.predicted_languages(spark, medium_dir).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(true_labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0)
        and 0 <= row.score <= 1
        for row in predictions
    )
    assert (
        np.mean(
            [
                row.lang_pred == true_labels[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        >= 0.98
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [
        (
            doc_id,
            f"text {doc_id}",
            "seen" if zlib.crc32(b"%d" % doc_id) % 5 else "hidden",
        )
        for doc_id in range(50)
    ]
    create_df(spark, LABELLED_DOCUMENTS_SCHEMA, rows).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert {
        row.lang_pred
        for row in queries.predicted_languages(spark, str(tmp_path)).collect()
    } == {"seen"}


def test_known_words_take_precedence_and_unseen_words_back_off(spark, language_model):
    expected = {
        "HEITKEITHEITKEITUNG!": "aa",
        "heitkeitverlichberach": "bb",
        "kakikotatitonanino": "aa",
        "xxлxx": "cc",
        "kato " * 1000 + "schung berein " * 300_000: "bb",
    }
    predictions = identify_language(
        create_df(spark, "text string", zip(expected)), language_model
    ).collect()
    assert [row.lang_pred for row in predictions] == list(expected.values()) and min(
        row.score for row in predictions
    ) > 0.8


def test_texts_without_letters_or_known_features_score_zero(spark, language_model):
    texts = [
        None,
        None,
        "",
        " 12 -- ?",
        "\N{COMBINING ACUTE ACCENT}",
        "語語",
        "kato nami",
    ]
    df = create_df(
        spark,
        "score string, text string, lang_pred int",
        [("x", text, 1) for text in texts],
    )
    predictions = [
        (row.lang_pred, round(row.score, 2))
        for row in identify_language(df, language_model).collect()
    ]
    assert predictions == [("und", 0)] * 5 + [
        ("aa", 0),
        ("aa", 1),
    ] and language_model.languages == list(SYLLABLES)
    assert filter_by_language(df, language_model).collect() == [("x", "kato nami", 1)]
    assert filter_by_language(df, language_model, ["bb"]).collect() == []


def test_classifiers_handle_empty_training_data(spark):
    empty_df = create_df(spark, LABELLED_DOCUMENTS_SCHEMA, [])
    single_row_df = create_df(spark, DOCUMENTS_SCHEMA, [(1, "a text")])
    lang_model = fit_language_model(empty_df)
    quality_model = fit_quality_model(empty_df)
    assert identify_language(single_row_df, lang_model).collect() == [
        (1, "a text", "und", 0)
    ]
    assert (
        filter_by_quality(single_row_df, quality_model).collect()
        == filter_by_language(single_row_df, lang_model).collect()
        == [(1, "a text")]
    )
    assert (
        identify_language(empty_df, lang_model).collect()
        == score_quality(empty_df, quality_model).collect()
        == []
    )


def test_sample_respects_size_limits_and_includes_every_label(spark):
    rows = [
        *(("many", f"{number:010}") for number in range(500)),
        *[("copied", "x")] * 500,
        ("long", "y" * 1000),
    ]
    text_stats = compute_text_stats(create_df(spark, "label string, text string", rows))
    for size, expected_count in (SampleSize(20, 10**6), 20), (SampleSize(20, 300), 10):
        assert_rows_equal(
            sample_digests(text_stats, size).groupBy("label").count(),
            [("many", expected_count), ("copied", 1), ("long", 1)],
        )


def test_quality_predictions_match_unseen_labels(spark, medium_dir):
    predictions = {
        row.doc_id: row.kept
        for row in queries.quality_scores(spark, medium_dir).collect()
    }
    for quality in 0, 1:
        doc_ids = [
            row["doc_id"]
            for row in load(medium_dir, "labels")
            if row["quality"] == quality
        ]
        assert np.mean([predictions[doc_id] == quality for doc_id in doc_ids]) >= 0.97


def test_label_model_estimates_labelling_function_accuracies():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.75, 0.65, 0.5])
    is_good = rng.random((50_000, 1)) < 0.7
    votes = np.where(is_good == (rng.random((50_000, 5)) < accuracies), GOOD, BAD)
    votes[rng.random(votes.shape) < 0.3] = ABSTAIN
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies() == pytest.approx(accuracies, abs=0.02)
    majority_vote = (votes == GOOD).sum(axis=1) >= (votes == BAD).sum(axis=1)
    assert (
        np.mean((model.posterior(votes) > 0.5) == is_good[:, 0])
        > np.mean(majority_vote == is_good[:, 0]) + 0.02
    )


def test_quality_filter_generalizes_to_unseen_texts(spark):
    generator = SyntheticTextGenerator(SYLLABLES["aa"])

    def make_low_quality_texts() -> list[str]:
        return [
            " | ".join(generator.words(40)),
            "!! ".join(generator.words(20) * 3).upper(),
            "### ".join(generator.words(50)),
            " ".join(word for word in generator.words(4) for _ in range(15)),
        ]

    corpus = [
        None,
        "",
        *(generator.text(20 + size) for size in range(300)),
        *(text for _ in range(15) for text in make_low_quality_texts()),
    ]
    model = fit_quality_model(
        create_df(spark, DOCUMENTS_SCHEMA, enumerate(corpus)).selectExpr(
            "*", "1 AS votes", "2 AS label"
        )
    )
    good_texts = [generator.text(size) for size in (1, 3, 12, 50, 500, 300_000)]
    texts = [
        *good_texts,
        good_texts[0],
        None,
        "",
        " \n",
        *make_low_quality_texts(),
        f"{generator.text(500)} {' | '.join(generator.words(9000))}",
    ]
    df = create_df(spark, "score int, text string", [(None, text) for text in texts])
    assert_rows_equal(
        filter_by_quality(df, model),
        [(None, text) for text in (*good_texts, good_texts[0])],
    )


def test_quality_filter_keeps_all_documents_in_clean_corpus(spark):
    generator = SyntheticTextGenerator(SYLLABLES["bb"])
    documents = create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(size, generator.text(size)) for size in range(1, 400)],
    )
    assert filter_by_quality(documents, fit_quality_model(documents)).count() == 399
