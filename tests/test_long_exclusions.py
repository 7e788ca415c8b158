"""Tests that search does not copy a large exclusion list for each catalogue chunk."""

import tracemalloc

import numpy as np
import pyarrow as pa

from latentshelf.kernels.arrays import to_lists
from latentshelf.kernels.top_k import exact_matches


def test_peak_memory_stays_below_exclusion_list_size():
    history = np.arange(5_000_000)
    excluded_ids = to_lists(np.array([1, len(history) - 1]), history)
    queries = pa.table(
        {
            "query_id": [0, 1],
            "features": [[1.0]] * 2,
            "floor": [-np.inf] * 2,
            "banned": excluded_ids,
        }
    )
    items = pa.table(
        {
            "item": [{"id": item_id} for item_id in (0, 4_999_999, 5_000_000)],
            "features": [[3.0], [2.0], [1.0]],
        }
    )
    tracemalloc.start()
    try:
        [results] = exact_matches(queries, items, 3)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    matches_by_query = {
        row["query_id"]: [match["id"] for match in row["matches"]]
        for row in results.to_pylist()
    }
    assert matches_by_query == {0: [4_999_999, 5_000_000], 1: [0, 5_000_000]}
    assert peak_bytes < history.nbytes / 4
