"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

import itertools
import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from latentshelf.llm import queries
from latentshelf.llm.components import connected_components
from latentshelf.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_components,
    find_similar_pairs,
)
from tests.helpers import collect_multiset
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    load_stored_rows,
)


def shingle_set(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(1, len(words) - width + 1))
        if words
    }


def build_component_lookup(edges):
    """Return a function that maps a node ID to the lowest ID in its connected component."""
    parents = {}

    def find_root(node):
        while node in parents:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        if low != high:
            parents[high] = low
    return find_root


def brute_force_clusters(rows, width=5, threshold_percent=80):
    doc_shingles = [(doc_id, shingle_set(text, width)) for doc_id, text in rows]
    candidates = [
        (doc_id, shingles)
        for doc_id, shingles in doc_shingles
        if doc_id is not None and shingles
    ]
    find_root = build_component_lookup(
        (left_id, right_id)
        for (left_id, a), (right_id, b) in itertools.combinations(candidates, 2)
        if not a.isdisjoint(b) and 100 * len(a & b) >= threshold_percent * len(a | b)
    )
    return Counter(
        (doc_id, len(shingles), find_root(doc_id)) for doc_id, shingles in doc_shingles
    )


def make_edge_case_rows():
    numbered_words = [f"w{i}" for i in range(400)]
    boilerplate = generate_text(7, 80)
    texts = [
        *EDGE_CASE_TEXTS,
        *(text and text.upper() for text in EDGE_CASE_TEXTS),
        *[generate_text(1, 60)] * 30,
        *(
            replace_random_words(generate_text(group, 150), seed, 1 + seed % 4)
            for group in (2, 3, 4)
            for seed in range(40)
        ),
        *(
            " ".join(numbered_words[start : start + 49])
            for start in (*range(0, 150, 5), *range(151, 300, 5))
        ),
        *(" ".join(numbered_words[350:stop]) for stop in (357, 358, 359, 361)),
        *(
            f"{boilerplate} {generate_text(seed, seed % 25)}"
            for seed in range(100, 160)
        ),
        generate_text(8, 40_000),
        replace_random_words(generate_text(8, 40_000), 1, 300),
    ]
    random.Random(5).shuffle(texts)
    rows = [(i * 2**33 - 2**40, text) for i, text in enumerate(texts)]
    return [
        *rows,
        *rows[:20],
        (None, generate_text(1, 60)),
        (1, generate_text(9, 30)),
        (1, generate_text(10, 30)),
        (3, generate_text(10, 30)),
    ]


def test_edge_case_rows_match_brute_force(spark):
    rows = make_edge_case_rows()
    docs = documents(spark, rows).withColumns(
        {name: lit("x") for name in ("size", "component_id", "block")}
    )
    assert collect_multiset(
        find_near_duplicate_components(docs)
    ) == brute_force_clusters(rows)


@pytest.mark.usefixtures("as_if_large")
def test_dense_overlaps_match_brute_force_in_small_salted_tasks(spark):
    rng = random.Random(3)
    rows = [
        (doc_id, " ".join(rng.sample("abcdefghijklmnopqrstuv", rng.randint(1, 12))))
        for doc_id in range(300)
    ]
    actual = find_near_duplicate_components(
        documents(spark, rows),
        1,
        65,
        n_orders=4,
        block_bytes=3_000,
        postings_per_salt=5,
    )
    assert collect_multiset(actual) == brute_force_clusters(rows, 1, 65)


def test_join_returns_each_similar_pair_of_distinct_sets_once(spark):
    rows = [row for row in make_edge_case_rows() if row[0] not in (None, 1)]
    shingles_by_id = {
        doc_id: frozenset(doc_shingles)
        for doc_id, text in sorted(rows, reverse=True)
        if (doc_shingles := shingle_set(text, 5))
    }
    canonical_ids = {shingles: doc_id for doc_id, shingles in shingles_by_id.items()}
    expected_pairs = (
        (*sorted([canonical_ids[a], canonical_ids[b]]), len(a & b) / len(a | b))
        for a, b in itertools.combinations(canonical_ids, 2)
        if not a.isdisjoint(b) and 100 * len(a & b) >= 80 * len(a | b)
    )
    pairs, duplicates = find_similar_pairs(documents(spark, rows))
    assert collect_multiset(pairs) == Counter(expected_pairs)
    assert collect_multiset(duplicates) == Counter(
        (doc_id, canonical_ids[doc_shingles])
        for doc_id, doc_shingles in shingles_by_id.items()
        if doc_id != canonical_ids[doc_shingles]
    )


def test_stored_documents_match_brute_force(spark, tiny_dir):
    expected = brute_force_clusters(
        load_stored_rows(tiny_dir, "documents", "doc_id", "text")
    )
    assert any(doc_id != component for doc_id, _, component in expected)
    assert collect_multiset(queries.near_duplicate_groups(spark, tiny_dir)) == expected


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_components(documents(spark, [])).collect() == []


def test_keeps_one_document_per_cluster(spark):
    text = generate_text(1, 200)
    rows = [
        (4, text),
        (2, replace_random_words(text, 1, 1)),
        (9, text),
        (5, "solo"),
        (5, "solo"),
        (6, None),
        (7, None),
    ]
    docs = documents(spark, [*rows, (None, "x"), (None, "x"), (None, "y")]).withColumn(
        "place", lit("mine")
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_multiset(deduplicated.select("doc_id", "place")) == Counter(
        (doc_id, "mine") for doc_id in (2, 5, 6, 7, None, None)
    )


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    path = rng.sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((900, leaf) for leaf in range(500, 600)),
        (7_000, 7_000),
    ]
    edges += [
        (rng.randrange(1_000, 1_300), rng.randrange(1_000, 1_300)) for _ in range(200)
    ]
    find_root = build_component_lookup(edges)
    expected = Counter(
        (node, find_root(node))
        for node in set(itertools.chain(*edges))
        if find_root(node) != node
    )
    assert (
        collect_multiset(
            connected_components(
                spark.createDataFrame(edges, "left BIGINT, right BIGINT")
            )
        )
        == expected
    )
