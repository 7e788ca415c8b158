"""Tests for suffix-array deduplication against a brute-force sliding-window reference."""

import hashlib
import math
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit

from latentshelf.llm import arrays, blocks, queries, repeated_passages
from latentshelf.llm.repeated_passages import remove_repeated_passages
from latentshelf.llm.suffix_levels import SuffixLevels, repeated_suffixes
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    load_stored_rows,
)


def brute_force_remove_passages(rows, width=50):
    """Yield the expected (doc_id, n_bytes, n_removed, spans, kept) for each row."""
    ranked = [
        (doc_id, math.inf if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    min_rank_by_window = {}
    for _, rank, data in sorted(ranked, key=lambda row: row[1]):
        for start in range(len(data) - width + 1):
            min_rank_by_window.setdefault(data[start : start + width], rank)
    for doc_id, rank, data in ranked:
        mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if min_rank_by_window[data[start : start + width]] < rank:
                mask[start : start + width] = b"x" * width
        spans = tuple(match.span() for match in re.finditer(b"x+", mask))
        yield doc_id, len(data), mask.count(b"x"), spans, bytes(
            byte for byte, is_removed in zip(data, mask) if not is_removed
        )


def collect_results(df):
    return Counter(
        (
            row.doc_id,
            row.n_bytes,
            row.n_removed,
            tuple(map(tuple, row.spans)),
            bytes(row.kept),
        )
        for row in df.collect()
    )


def make_edge_case_rows():
    passage = generate_text(1, 30, "bb")
    base_text = generate_text(2, 200)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(
            f"{generate_text(seed, 15)} {passage} {generate_text(-seed, 15, 'cc')}"
            for seed in range(10, 50)
        ),
        *(replace_random_words(base_text, seed, 6) for seed in range(8)),
        *(base_text[:size] for size in (49, 50, 51)),
        base_text[300:330],
        base_text[330:360],
        "a" * 70_000,
        "a" * 60,
        "ab" * 500,
        "ba" * 400,
        "\x00" * 80,
        "z" + "\x00" * 55,
        generate_text(3, 30_000) + base_text,
    ]
    rows = list(zip(range(len(texts) * 7, -7 * len(texts), -14), texts))
    duplicate_text = generate_text(4, 40)
    return [
        *rows,
        (2**40, duplicate_text),
        (2**40, duplicate_text),
        (None, duplicate_text),
        (None, generate_text(5, 40)),
        (None, generate_text(5, 40)),
    ]


@pytest.mark.parametrize(
    "sizes",
    [{}, {"block_bytes": 2_000, "suffixes_per_shard": 500, "hot_documents": 3}],
    ids=["usual", "tiny_tasks"],
)
def test_edge_case_rows_match_brute_force(spark, sizes):
    rows = make_edge_case_rows()
    assert collect_results(
        remove_repeated_passages(documents(spark, rows), **sizes)
    ) == Counter(brute_force_remove_passages(rows))


def test_multi_stage_counting_and_matching_agree_with_brute_force(spark, monkeypatch):
    monkeypatch.setattr(blocks, "KEYS_PER_SHARD", 1_000)
    monkeypatch.setattr(blocks, "MAX_PARTNERS", 3)
    monkeypatch.setattr(repeated_passages, "MAX_PARTNERS", 3)
    rows = make_edge_case_rows()
    actual = remove_repeated_passages(
        documents(spark, rows),
        block_bytes=2_000,
        suffixes_per_shard=500,
        hot_documents=3,
    )
    assert collect_results(actual) == Counter(brute_force_remove_passages(rows))


def test_periodic_texts_shuffle_each_distinct_window_once(spark, monkeypatch):
    match_in_shards = repeated_passages._match_in_shards
    shuffled_bytes = []

    def spy_match_in_shards(segments, *args):
        shuffled_bytes.append(segments.agg(F.sum(length("text"))).first()[0] or 0)
        return match_in_shards(segments, *args)

    monkeypatch.setattr(repeated_passages, "_match_in_shards", spy_match_in_shards)
    rows = [
        (
            seed,
            f"{generate_text(seed, 20)} {'=-+' * 30_000} {generate_text(-seed, 20, 'cc')}",
        )
        for seed in range(1, 9)
    ]
    assert collect_results(
        remove_repeated_passages(documents(spark, rows), block_bytes=2_000)
    ) == Counter(brute_force_remove_passages(rows))
    assert 0 < sum(shuffled_bytes) < len(rows) * 3_000


def test_supports_custom_match_length(spark):
    rows = make_edge_case_rows()
    assert collect_results(
        remove_repeated_passages(documents(spark, rows), 17)
    ) == Counter(brute_force_remove_passages(rows, 17))


def test_report_matches_brute_force(spark, small_dir):
    rows = load_stored_rows(small_dir, "documents", "doc_id", "text")
    expected = {
        (
            doc_id,
            n_bytes,
            n_removed,
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, n_bytes, n_removed, spans, retained_bytes in brute_force_remove_passages(
            rows
        )
    }
    assert {
        row[:5] for row in queries.repeated_passage_report(spark, small_dir).collect()
    } == expected


def test_spans_can_expand_to_character_boundaries(spark):
    passage = generate_text(1, 20)
    docs = documents(
        spark, [(1, f"é{passage}\U0001f642"), (2, f"xĩ{passage}\U0001f643y")]
    )
    cleaned = (
        remove_repeated_passages(docs, whole_characters=True)
        .filter("doc_id = 2")
        .first()
    )
    assert bytes(cleaned.kept) == b"xy"


def test_extra_columns_pass_through_unless_names_collide(spark):
    docs = documents(spark, [(1, "a" * 50, "aa"), (2, "a" * 50, None)])
    docs = docs.withColumns(
        {name: lit("mine") for name in ("block", "docs", "KEPT", "spans", "n_bytes")}
    )
    result = remove_repeated_passages(docs).select(
        "doc_id", "lang", "block", "docs", "n_removed"
    )
    assert sorted(result.collect()) == [
        (1, "aa", "mine", "mine", 0),
        (2, None, "mine", "mine", 50),
    ]


def test_handles_empty_input_and_null_text(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
    assert collect_results(remove_repeated_passages(documents(spark, [(1, None)]))) == {
        (1, 0, 0, (), b""): 1
    }


def test_argsort_is_stable_for_hashes_differing_only_in_low_bits():
    rng = np.random.default_rng(2)
    hashes = rng.integers(0, 4, 500, np.uint64) << np.uint64(62) | rng.integers(
        0, 40, 500, np.uint64
    )
    assert list(arrays.stable_argsort(hashes)) == list(
        np.argsort(hashes, kind="stable")
    )


def test_level_sizes_match_binary_decomposition_of_batch_count():
    text = np.random.default_rng(1).integers(0, 256, 2_000, np.uint8)
    suffix_index = SuffixLevels(16)
    for batch in range(13):
        suffix_index.add(
            text, np.arange(batch * 100, batch * 100 + 100), np.full(100, batch)
        )
    assert [
        (level.n_batches, len(level.prefixes)) for level in suffix_index.levels
    ] == [(8, 800), (4, 400), (1, 100)]
    assert all(
        list(level.prefixes) == sorted(level.prefixes) for level in suffix_index.levels
    )


@settings(deadline=None, max_examples=60)
@given(
    st.lists(st.sampled_from([0, 0, 0, 255]), min_size=10, max_size=150),
    st.integers(1, 20),
    st.randoms(),
)
def test_finds_all_repeated_suffixes_at_any_batch_size(values, batch_size, rng):
    data = bytes(values)
    positions = np.arange(len(values) - 9)
    doc_ids = np.array([rng.randrange(6) for _ in positions])
    windows = [(data[start : start + 10], doc_ids[start]) for start in positions]
    expected = [
        any(
            other_window == window and other_id < doc_id
            for other_window, other_id in windows
        )
        for window, doc_id in windows
    ]
    assert (
        list(
            repeated_suffixes(
                np.frombuffer(data, np.uint8), positions, doc_ids, 10, batch_size
            )
        )
        == expected
    )
