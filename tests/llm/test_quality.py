"""Tests for text quality counts, quantile sketch accuracy and adaptive thresholds."""

import re
from collections import Counter

import numpy as np
import pytest

from latentshelf.llm import quantile_sketch, queries
from latentshelf.llm.quality import judge_quality
from tests.helpers import collect_multiset
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_fuzz_texts,
    generate_text,
    load_stored_rows,
    with_clashing_columns,
)

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def compute_base_counts(doc_id, text):
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols, failed = len(re.findall(r"[#*$%&|<>]", text)), len(
        words
    ) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_edge_case_counts_match_reference(spark):
    eight_words = "a b c d e f g h"
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_fuzz_texts(200),
        eight_words,
        eight_words,
        f"{eight_words} x {eight_words}",
        "a " * 9,
        generate_text(1, 200_000) + generate_text(1, 100),
    ]
    rows = [*enumerate(texts), (3, "one"), (None, generate_text(2, 50))]
    result = judge_quality(
        with_clashing_columns(documents(spark, rows), "kept", "n_words", "group")
    )
    assert collect_multiset(result.select(BASE_COLUMNS)) == Counter(
        compute_base_counts(*row) for row in rows
    )
    assert [
        row.doc_id for row in result.filter("kept").orderBy("doc_id").collect()
    ] == [None, len(texts) - 1]


def test_merged_sketches_estimate_quantiles_within_one_percent(spark):
    values = np.append(np.random.default_rng(1).lognormal(0, 3, 3_000), np.zeros(500))
    partitioned_rows = [("all", i % 7, float(value)) for i, value in enumerate(values)]
    df = spark.createDataFrame(partitioned_rows, "k STRING, part INT, v DOUBLE")
    merged = quantile_sketch.merge(
        quantile_sketch.build_sketches(df, ["k", "part"], "v"), ["k"]
    )
    assert collect_multiset(merged) == collect_multiset(
        quantile_sketch.build_sketches(df, ["k"], "v")
    )
    probabilities = {"tenth": 0.1, "half": 0.5, "most": 0.99}
    estimates = quantile_sketch.estimate_quantiles(merged, ["k"], probabilities).first()
    exact = np.quantile(values, list(probabilities.values()), method="inverted_cdf")
    assert list(estimates[1:]) == pytest.approx([3_500, *exact], rel=0.01)


def test_outlier_thresholds_adapt_to_each_source(spark):
    def make_table_text(seed):
        return generate_text(seed, 60).replace(" ", " | ")

    rows = [(seed, generate_text(seed, 60), "aa", "stories") for seed in range(200)]
    rows += [(seed, make_table_text(seed), "aa", None) for seed in range(200, 240)]
    rows += [
        (-1, make_table_text(0), "aa", "stories"),
        (-2, make_table_text(0), "aa", None),
        (-3, make_table_text(0), "aa", "tiny"),
        (-4, make_table_text(0)),
    ]
    rejected = (
        judge_quality(documents(spark, rows), min_documents=30)
        .filter("NOT kept")
        .collect()
    )
    assert {row.doc_id for row in rejected} == {-1, -3, -4}
    assert all("symbols" in row.outliers and not row.base_failed for row in rejected)


def test_quality_filter_agrees_with_stored_labels(spark, small_dir):
    rows_by_id = {
        row.doc_id: row for row in queries.quality_verdicts(spark, small_dir).collect()
    }
    texts = load_stored_rows(small_dir, "documents", "doc_id", "text")
    assert {row[:7] for row in rows_by_id.values()} == {
        compute_base_counts(*row) for row in texts
    }
    labels = load_stored_rows(small_dir, "labels", "doc_id", "quality")
    outcomes = [
        (is_high_quality, rows_by_id[doc_id].kept)
        for doc_id, is_high_quality in labels
        if not rows_by_id[doc_id].base_failed
    ]
    assert (
        np.mean([is_kept for is_high_quality, is_kept in outcomes if is_high_quality])
        > 0.95
    )
    assert (
        np.mean(
            [is_kept for is_high_quality, is_kept in outcomes if not is_high_quality]
        )
        < 0.35
    )


def test_empty_input_returns_no_rows(spark):
    assert judge_quality(documents(spark, [])).collect() == []
