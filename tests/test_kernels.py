"""Tests for the NumPy kernels against brute-force references, without a Spark session."""

import subprocess
import sys

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle

from latentshelf.kernels import arrays, top_k
from latentshelf.kernels.arrays import to_vectors
from latentshelf.kernels.cells import probe_requests
from latentshelf.kernels.layout import relax
from latentshelf.kernels.least_squares import solve_block
from latentshelf.kernels.nonnegative import solve_from_rows, solve_from_systems
from tests.helpers import brute_force_top_k

SEEDS = st.integers(0, 2**32 - 1)
HYPOTHESIS_SETTINGS = settings(
    max_examples=150, deadline=None, database=None, derandomize=True
)


def make_edge_case_vectors(rng, n, rank):
    """Generate signed vectors with widely varying norms, including zero vectors and duplicates."""
    base_vectors = rng.normal(size=(n, rank)) * rng.choice(
        [0, 0.01, 1, 1, 30], size=(n, 1)
    )
    return base_vectors[rng.integers(0, n, n)].astype(np.float32).astype(float)


def run_search_kernel(kernel, queries, items, k, query_columns, item_columns):
    """Run a search kernel with small TILE_VALUES and LEAD_ITEMS settings to exercise every branch."""
    query_table = pa.table(
        {
            "query_id": np.arange(len(queries)),
            "features": to_vectors(queries),
            **query_columns,
        }
    )
    item_table = pa.table(
        {
            "item": [{"book_id": item_id} for item_id in items],
            "features": to_vectors(np.array(list(items.values()))),
            **item_columns,
        }
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(arrays, "TILE_VALUES", 100)
        patch.setattr(top_k, "LEAD_ITEMS", 8)
        chunked = (
            pa.Table.from_batches(table.to_batches(max_chunksize=5))
            for table in (query_table, item_table)
        )
        results = (
            pa.Table.from_batches(list(kernel(*chunked, k)))
            .sort_by("query_id")
            .to_pylist()
        )
    return [
        [tuple(match.values()) for match in result["matches"]] for result in results
    ], results


@HYPOTHESIS_SETTINGS
@given(SEEDS, st.integers(1, 60), st.integers(1, 12), st.integers(1, 6))
def test_exact_matches_equal_brute_force(seed, n_items, k, rank):
    rng = np.random.default_rng(seed)
    queries = make_edge_case_vectors(rng, 12, rank)
    items = dict(
        zip(
            rng.permutation(n_items).tolist(),
            make_edge_case_vectors(rng, n_items, rank),
        )
    )
    excluded_ids = [
        rng.permutation(n_items)[: rng.integers(0, n_items + 1)].tolist() or None
        for _ in queries
    ]
    columns = {
        "floor": np.full(len(queries), -np.inf),
        "banned": pa.array(excluded_ids, pa.list_(pa.int64())),
    }
    actual, _ = run_search_kernel(top_k.exact_matches, queries, items, k, columns, {})
    assert actual == [
        brute_force_top_k(query, items, k, ids or ())
        for query, ids in zip(queries, excluded_ids)
    ]


@HYPOTHESIS_SETTINGS
@given(SEEDS, st.integers(1, 60), st.integers(1, 12), st.integers(1, 30), st.booleans())
def test_streamed_matches_equal_brute_force(seed, n_items, k, chunk_size, prune):
    rng = np.random.default_rng(seed)
    queries = make_edge_case_vectors(rng, 12, 3)
    items = dict(
        zip(rng.permutation(n_items).tolist(), make_edge_case_vectors(rng, n_items, 3))
    )
    excluded_ids = [
        rng.permutation(n_items)[: rng.integers(0, n_items + 1)].tolist() or None
        for _ in queries
    ]
    columns = {
        "floor": np.full(len(queries), -np.inf),
        "banned": pa.array(excluded_ids, pa.list_(pa.int64())),
    }

    def search_in_chunks(query_table, shard, k):
        chunks = (
            shard.slice(start, chunk_size) for start in range(0, n_items, chunk_size)
        )
        return top_k.streamed_matches(query_table, chunks, k, prune)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(top_k, "PIECE_BYTES", 1)
        patch.setattr(top_k, "TILE_VALUES", 20)
        actual, results = run_search_kernel(
            search_in_chunks, queries, items, k, columns, {}
        )
    assert actual == [
        brute_force_top_k(query, items, k, ids or ())
        for query, ids in zip(queries, excluded_ids)
    ]
    assert prune or all(result["n_scored"] == n_items for result in results)


@HYPOTHESIS_SETTINGS
@given(
    SEEDS,
    st.integers(1, 60),
    st.integers(1, 12),
    st.sampled_from([-1.0, 0.0, 0.5, 1e9]),
)
def test_keeps_matches_at_or_above_min_score(seed, n_items, k, min_score):
    rng = np.random.default_rng(seed)
    queries = make_edge_case_vectors(rng, 12, 3)
    items = dict(enumerate(make_edge_case_vectors(rng, n_items, 3)))
    columns = {
        "floor": np.full(len(queries), min_score),
        "banned": pa.nulls(len(queries), pa.list_(pa.int64())),
    }
    actual, _ = run_search_kernel(top_k.exact_matches, queries, items, k, columns, {})
    for query, matches in zip(queries, actual, strict=True):
        expected = [
            match
            for match in brute_force_top_k(query, items, k)
            if match[1] >= min_score
        ]
        assert matches[: len(expected)] == expected


@HYPOTHESIS_SETTINGS
@given(SEEDS, st.integers(1, 60), st.integers(1, 12))
def test_probing_returns_top_k_within_probed_cells(seed, n_items, k):
    rng = np.random.default_rng(seed)
    queries = make_edge_case_vectors(rng, 12, 4)
    items = dict(enumerate(make_edge_case_vectors(rng, n_items, 4)))
    cells = rng.integers(3, 9, n_items)
    probes = [sorted(set(rng.choice(cells, 3).tolist())) for _ in queries]
    actual, results = run_search_kernel(
        top_k.probed_matches, queries, items, k, {"cells": probes}, {"cell": cells}
    )
    candidates = [
        {item_id: items[item_id] for item_id in items if cells[item_id] in probed_cells}
        for probed_cells in probes
    ]
    assert actual == [
        brute_force_top_k(query, subset, k)
        for query, subset in zip(queries, candidates)
    ]
    assert [result["n_scored"] for result in results] == list(map(len, candidates))


@HYPOTHESIS_SETTINGS
@given(
    SEEDS, st.integers(1, 25), st.integers(1, 40), st.sampled_from([1e-4, 0.09, 10.0])
)
def test_nonnegative_solutions_satisfy_kkt_conditions(seed, rank, n_ratings, ridge):
    rng = np.random.default_rng(seed)
    observed_factors = rng.normal(size=(20, n_ratings, rank)) * (
        rng.random((20, 1, rank)) < 0.8
    )
    systems = observed_factors.transpose(0, 2, 1) @ observed_factors + ridge * np.eye(
        rank
    )
    ratings = rng.integers(-1, 6, (20, n_ratings)).astype(float)
    rhs = np.einsum("nri,nr->ni", observed_factors, ratings)
    for solution in (
        solve_from_systems(systems, rhs),
        solve_from_rows(observed_factors, ratings, np.full(20, ridge)),
    ):
        gradients = np.einsum("nij,nj->ni", systems, solution) - rhs
        assert (solution >= 0).all()
        assert (gradients > -1e-7).all()
        assert np.abs(gradients[solution > 0]).max(initial=0) < 1e-7


def test_kernels_unpickle_without_importing_package(tmp_path):
    script = "import pickle, sys; pickle.load(sys.stdin.buffer); assert 'latentshelf' not in sys.modules"
    pickled_kernels = cloudpickle.dumps(
        [top_k.exact_matches, top_k.probed_matches, solve_block, probe_requests, relax]
    )
    subprocess.run(
        [sys.executable, "-c", script], input=pickled_kernels, cwd=tmp_path, check=True
    )
