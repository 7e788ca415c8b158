"""Tests for language identification: kernel correctness and held-out accuracy."""

import math
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from latentshelf.llm import queries
from latentshelf.llm.language import (
    identify_languages,
    filter_by_language_score,
    presence_matrices,
    train_language_model,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    generate_text,
    load_stored_rows,
    with_clashing_columns,
)

LABELLED_DOCS = [
    (seed, generate_text(seed, 5 + seed, name), name)
    for name in SYLLABLES
    for seed in range(30)
]


def build_normalised_presence_matrix(texts):
    presence = np.vstack(list(presence_matrices(pa.array(texts)))).astype(float)
    return presence / np.sqrt(presence.sum(axis=1, keepdims=True))


@pytest.fixture(scope="module")
def model(spark):
    ignored_rows = [
        (1, None, "aa"),
        (2, "123", "zz"),
        (3, generate_text(1, 20), None),
        LABELLED_DOCS[0],
    ]
    return train_language_model(documents(spark, LABELLED_DOCS + ignored_rows))


def test_kernel_counts_shared_ngrams_of_all_lengths():
    def extract_ngrams(text):
        normalised = re.sub(r"[\W\d_]+", " ", f" {text.lower()} ")
        return {
            normalised[start : start + size]
            for size in range(1, 5)
            for start in range(len(normalised) - size + 1)
        }

    texts = ["Kato mira, KATO!", "kato shino", "École 12 vi", "a"]
    expected = [
        [
            len(extract_ngrams(a) & extract_ngrams(b))
            / math.sqrt(len(extract_ngrams(a)) * len(extract_ngrams(b)))
            for b in texts
        ]
        for a in texts
    ]
    np.testing.assert_allclose(
        build_normalised_presence_matrix(texts)
        @ build_normalised_presence_matrix(texts).T,
        expected,
    )


def test_matches_exact_kernel_ridge_regression_when_all_texts_are_landmarks(model):
    train_features = build_normalised_presence_matrix([row[1] for row in LABELLED_DOCS])
    test_features = build_normalised_presence_matrix(
        [generate_text(99, 9, name) for name in SYLLABLES]
    )
    targets = np.array(
        [[row[2] == name for name in model.languages] for row in LABELLED_DOCS], float
    )
    coefficients = np.linalg.solve(
        train_features @ train_features.T + 0.05 * np.eye(len(train_features)), targets
    )
    np.testing.assert_allclose(
        test_features @ model.weights,
        test_features @ train_features.T @ coefficients,
        atol=1e-3,
    )


def test_held_out_accuracy_on_stored_documents(spark, small_dir):
    labels = dict(load_stored_rows(small_dir, "documents", "doc_id", "lang"))
    rows = queries.predicted_languages(spark, small_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in labels
    }
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.95
    )
    assert all(0 <= row.score <= 1 for row in rows)


def test_duplicate_training_rows_do_not_change_model(spark):
    baseline_model, model_with_duplicates = (
        train_language_model(documents(spark, rows), max_training_rows=30)
        for rows in (LABELLED_DOCS, LABELLED_DOCS + LABELLED_DOCS[:1] * 3_000)
    )
    assert model_with_duplicates.languages == baseline_model.languages
    np.testing.assert_allclose(
        model_with_duplicates.weights, baseline_model.weights, atol=1e-4
    )


def test_identify_languages_handles_edge_case_rows(spark, model):
    long_text = "12 " * 100_000 + generate_text(5, 20_000, "cc")
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, long_text),
        *[(50, generate_text(77, 8, "bb").upper())] * 2,
    ]
    predictions = identify_languages(
        with_clashing_columns(documents(spark, rows), "score", "LANG_PRED"), model
    ).collect()
    assert len(predictions) == len(rows) and model.languages == tuple(SYLLABLES)
    for row in predictions:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (
            row.lang_pred in SYLLABLES and row.score > 0
            if has_letter
            else (row.lang_pred, row.score) == ("und", 0)
        )
    assert {
        (row.doc_id, row.lang_pred) for row in predictions if row.doc_id in (None, 50)
    } == {(None, "cc"), (50, "bb")}


def test_filter_drops_low_confidence_texts_and_corrects_labels(spark, model):
    mixed_text = " ".join(generate_text(3, 30, name) for name in SYLLABLES)
    docs = documents(
        spark,
        [
            (1, generate_text(200, 40), "cc"),
            (2, "4 2", "aa"),
            (3, None),
            (4, mixed_text),
        ],
    )
    filtered = filter_by_language_score(
        with_clashing_columns(docs, "score"), model, min_score=0.6
    )
    assert filtered.select("doc_id", "lang", "score").collect() == [(1, "aa", "mine")]


def test_handles_empty_training_set_and_empty_input(spark, model):
    empty_model = train_language_model(documents(spark, []))
    assert identify_languages(documents(spark, [(1, "words")]), empty_model).first()[
        -2:
    ] == ("und", 0)
    assert identify_languages(documents(spark, []), model).collect() == []
