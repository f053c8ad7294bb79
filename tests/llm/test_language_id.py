"""Test language identification on held-out documents."""

from statistics import mean
from zlib import crc32

import numpy as np
import pytest

from terrashelf.llm import queries
from terrashelf.llm.language_id import (
    DEFAULT_DIMENSIONS,
    encode_trigram_signs,
    identify_languages,
    learn_profiles,
    with_acceptance,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    with_conflicting_columns,
)

# Synthetic training data.
TRAINING_SAMPLES = [
    (
        "the weather is fine and the children are playing in the garden with their friends",
        "en",
    ),
    ("das wetter ist schön und die kinder spielen mit ihren freunden im garten", "de"),
    ("погода хорошая и дети играют в саду со своими друзьями", "ru"),
    ("without a label", None),
    (None, "fr"),
    ("12345", "es"),
]


def train_profiles(spark, training_rows):
    return learn_profiles(
        with_conflicting_columns(
            spark.createDataFrame(training_rows, "text string, lang string"),
            "trigram",
            "count",
        )
    )


def predict_languages(spark, profiles, texts):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, texts), "score", "guess", "lang"
    )
    return [
        (row.lang_pred, row.score)
        for row in identify_languages(docs_df, profiles).orderBy("doc_id").collect()
    ]


def test_trigram_encoding_depends_on_character_order():
    trigrams = [
        ord(a) << 42 | ord(b) << 21 | ord(c)
        for a, b, c in ("abc", "acb", "cba", "abd", "aab", "bbb")
    ]
    vectors = 1 - 2.0 * encode_trigram_signs(np.array(trigrams), DEFAULT_DIMENSIONS)
    assert (
        np.abs(vectors @ vectors.T / DEFAULT_DIMENSIONS - np.eye(len(trigrams))).max()
        < 4 / DEFAULT_DIMENSIONS**0.5
    )


def test_classifies_unseen_sentences_and_edge_case_texts(spark):
    profiles = train_profiles(spark, TRAINING_SAMPLES)
    assert profiles.languages == ["de", "en", "ru"]
    sentences = [
        "THEY are in the garden",
        "die Freunde spielen",
        "дети в саду",
        "дети в саду",
    ]
    sentences += ["12 + 34 = ½ Ⅷ _", TRAINING_SAMPLES[0][0]]
    predictions = predict_languages(spark, profiles, [*sentences, *EDGE_CASE_TEXTS])
    assert [lang for lang, _ in predictions[:5]] == ["en", "de", "ru", "ru", "und"]
    assert predictions[2] == predictions[3] and predictions[5] == (
        "en",
        pytest.approx(1),
    )
    for text, (lang, score) in zip(EDGE_CASE_TEXTS, predictions[len(sentences) :]):
        assert (lang != "und") == any(map(str.isalpha, text or "")) and 0 <= score <= (
            lang != "und"
        )


def test_long_text_is_not_truncated(spark):
    ((lang, _),) = predict_languages(
        spark,
        train_profiles(spark, TRAINING_SAMPLES),
        ["the garden " + "- " * 500_000 + TRAINING_SAMPLES[1][0]],
    )
    assert lang == "de"


def test_ties_are_broken_alphabetically(spark):
    assert predict_languages(
        spark, train_profiles(spark, [("same", "b"), ("same", "a")]), ["same"]
    ) == [("a", 1)]


def test_acceptance_threshold_depends_on_language_and_length(spark):
    inliers = [("en", 1000, 0.8), ("en", 5, 0.15), ("zh", 1000, 0.2)] * 3
    outliers = [("en", 900, 0.2), ("de", 1, 0.05), ("und", None, 0.0)]
    scored_df = spark.createDataFrame(
        inliers + outliers, "lang_pred string, n_chars long, score double"
    )
    rejected = (
        with_acceptance(with_conflicting_columns(scored_df, "median", "accepted"))
        .where("NOT accepted")
        .collect()
    )
    assert {row[:3] for row in rejected} == set(outliers)


def test_handles_empty_training_set_and_empty_input(spark):
    profiles = train_profiles(spark, [])
    assert predict_languages(spark, profiles, ["words"]) == [("und", 0)]
    assert predict_languages(spark, profiles, []) == []


def test_held_out_accuracy_on_sample_corpus(spark, corpus_folder, corpus):
    predictions = queries.predict_document_languages(spark, corpus_folder).collect()
    assert {row.doc_id: row.held_out for row in predictions} == {
        doc_id: crc32(b"%d" % doc_id) % 3 == 1 for doc_id in corpus
    }
    eval_rows = [row for row in predictions if row.held_out and row.lang_pred != "und"]
    assert mean(row.lang_pred == corpus[row.doc_id]["lang"] for row in eval_rows) > 0.95
