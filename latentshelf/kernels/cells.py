"""Kernels for assigning items to search index cells and selecting the cells each query probes."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from latentshelf.kernels.arrays import (
    partition_by_widest_axis,
    start_offsets,
    split_into_tiles,
    flatten_with_row_indices,
    to_lists,
    to_matrix,
    to_vectors,
)

ITERATIONS = 4

# Well above the relative rounding error of a dot product in double precision.
_ROUNDING_MARGIN = 1e-12


def _nearest_centroids(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    half_sq_norms = (centres**2).sum(axis=1) / 2
    nearest = np.empty(len(vectors), np.int32)
    for rows in split_into_tiles(np.arange(len(vectors)), len(centres)):
        nearest[rows] = (vectors[rows] @ centres.T - half_sq_norms).argmax(axis=1)
    return nearest


def group_sums(
    vectors: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct labels, with the vector count and vector sum for each."""
    unique_labels, counts = np.unique(labels, return_counts=True)
    return (
        unique_labels,
        counts,
        np.add.reduceat(
            vectors[np.argsort(labels, kind="stable")], start_offsets(counts)
        ),
    )


def with_nearest_centre(
    batches: Iterable[pa.RecordBatch], centres: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Append `cell`, the index of the centroid nearest to `features`."""
    for batch in batches:
        yield batch.append_column(
            "cell", pa.array(_nearest_centroids(to_matrix(batch["features"]), centres))
        )


def cell_sums(
    batches: Iterable[pa.RecordBatch], centres: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield the count and sum of a partition's vectors, grouped by nearest centroid."""
    counts = np.zeros(len(centres), np.int64)
    sums = np.zeros(centres.shape)
    for batch in batches:
        vectors = to_matrix(batch["features"])
        cells, batch_counts, batch_sums = group_sums(
            vectors, _nearest_centroids(vectors, centres)
        )
        counts[cells] += batch_counts
        sums[cells] += batch_sums
    nonempty_cells = np.flatnonzero(counts)
    yield pa.record_batch(
        {
            "cell": nonempty_cells,
            "n": counts[nonempty_cells],
            "sums": to_vectors(sums[nonempty_cells]),
        }
    )


def assign_leaf_clusters(items: pa.Table, n_leaves: int) -> pa.Table:
    """Cluster one cell's items into about `n_leaves` clusters with k-means and append the label as `leaf`."""
    items = items.sort_by(items.column_names[0])
    vectors = to_matrix(items["features"])
    centres = np.array(
        [
            vectors[rows].mean(axis=0)
            for rows in partition_by_widest_axis(vectors, -(-len(items) // n_leaves))
        ]
    )
    for _ in range(ITERATIONS):
        _, counts, sums = group_sums(vectors, _nearest_centroids(vectors, centres))
        centres = sums / counts[:, None]
    return items.append_column("leaf", pa.array(_nearest_centroids(vectors, centres)))


def count_higher_ranked_items(scores: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each query and cluster, count the items in higher-scoring clusters."""
    descending_order = np.argsort(-scores, axis=1)
    n_higher_ranked = np.empty(descending_order.shape, np.int64)
    np.put_along_axis(
        n_higher_ranked,
        descending_order,
        start_offsets(sizes[descending_order]),
        axis=1,
    )
    return n_higher_ranked


def select_top_leaves(
    queries: pa.Table, items: pa.Table, fraction: float
) -> tuple[np.ndarray, pa.ChunkedArray]:
    """Return each item's leaf index within the shard and each query's top-scoring leaves.

    Leaves are selected until they cover `fraction` of the items in the query's `cells`.
    """
    leaves_per_cell = items["leaf"].to_numpy().max() + 1
    labels = (
        items["cell"].to_numpy().astype(np.int64) * leaves_per_cell
        + items["leaf"].to_numpy()
    )
    leaves, sizes, sums = group_sums(to_matrix(items["features"]), labels)
    cells, leaf_to_cell = np.unique(leaves // leaves_per_cell, return_inverse=True)
    vectors = to_matrix(queries["features"])
    probe_lists = queries["cells"].combine_chunks()
    selected_leaves = []
    for rows in split_into_tiles(np.arange(len(vectors)), len(leaves)):
        query_idx, probed_cells = flatten_with_row_indices(probe_lists.take(rows))
        is_probed = np.zeros((len(rows), len(cells)), bool)
        is_probed[query_idx, np.searchsorted(cells, probed_cells)] = True
        is_probed = is_probed[:, leaf_to_cell]
        n_higher_ranked = count_higher_ranked_items(
            np.where(is_probed, vectors[rows] @ sums.T / sizes, -np.inf), sizes
        )
        is_selected = n_higher_ranked < fraction * (is_probed @ sizes)[:, None]
        selected_leaves.append(
            to_lists(is_selected.sum(axis=1), np.nonzero(is_selected)[1])
        )
    return np.searchsorted(leaves, labels), pa.chunked_array(selected_leaves)


def probe_requests(
    batches: Iterable[pa.RecordBatch],
    centres: np.ndarray,
    sizes: np.ndarray,
    shards: np.ndarray,
    depth: int,
) -> Iterator[pa.RecordBatch]:
    """Select each query's top-scoring cells until they cover `depth` items. Yield one row per query and shard."""
    n_shards = shards.max() + 1
    for batch in batches:
        queries = to_matrix(batch["features"])
        for rows in split_into_tiles(np.arange(len(queries)), len(centres)):
            query_idx, cells = np.nonzero(
                count_higher_ranked_items(queries[rows] @ centres.T, sizes) < depth
            )
            request_keys, lengths = np.unique(
                query_idx * n_shards + shards[cells], return_counts=True
            )
            yield (
                batch.take(rows[request_keys // n_shards])
                .append_column("shard", pa.array(request_keys % n_shards, pa.int32()))
                .append_column("cells", to_lists(lengths, cells.astype(np.int32)))
            )


def route_queries_to_shards(
    batches: Iterable[pa.RecordBatch], cells: pa.Table
) -> Iterator[pa.RecordBatch]:
    """Yield one row per query and `shard` containing a cell that could meet the query's score threshold, `floor`.

    Scores in a cell have two upper bounds: the query norm times the cell's maximum norm (`longest`), and the
    maximum score over the corners of the cell's bounding box (`lowest` to `highest`).
    """
    cells = cells.sort_by("shard")
    shards, shard_offsets = np.unique(cells["shard"].to_numpy(), return_index=True)
    box_max = to_matrix(cells["highest"]).T
    box_min = to_matrix(cells["lowest"]).T
    max_norms = cells["longest"].to_numpy()
    for batch in batches:
        queries = to_matrix(batch["features"])
        thresholds = batch["floor"].to_numpy()
        for rows in split_into_tiles(np.arange(len(queries)), len(cells)):
            norm_bound = (
                np.linalg.norm(queries[rows], axis=1, keepdims=True) * max_norms
            )
            box_bound = (
                queries[rows].clip(min=0) @ box_max
                + queries[rows].clip(max=0) @ box_min
            )
            is_candidate = (
                np.minimum(norm_bound, box_bound) + _ROUNDING_MARGIN * norm_bound
                >= thresholds[rows, None]
            )
            query_idx, shard_idx = np.nonzero(
                np.logical_or.reduceat(is_candidate, shard_offsets, axis=1)
            )
            yield batch.take(rows[query_idx]).append_column(
                "shard", pa.array(shards[shard_idx], pa.int32())
            )
