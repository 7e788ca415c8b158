"""Array utilities and conversions between Arrow columns and NumPy arrays."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Approximate number of values per working array, regardless of block size.
TILE_VALUES = 1 << 21

ArrowColumn = pa.Array | pa.ChunkedArray


def to_matrix(vectors: ArrowColumn, dtype: type | None = np.float64) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays to a matrix. `dtype=None` preserves the element type."""
    return np.array(pc.list_flatten(vectors), dtype=dtype).reshape(len(vectors), -1)


def flatten_with_row_indices(lists: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a column of variable-length arrays into (parent row indices, elements)."""
    return np.asarray(pc.list_parent_indices(lists)), np.asarray(pc.list_flatten(lists))


def to_lists(lengths: np.ndarray, elements: np.ndarray | pa.Array) -> pa.ListArray:
    """Split a flat array into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), elements
    )


def to_vectors(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of a matrix to a column of arrays."""
    return to_lists(np.full(len(matrix), matrix.shape[1]), matrix.ravel())


def start_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment (the exclusive prefix sum of `lengths`)."""
    return np.cumsum(lengths, axis=-1) - lengths


def split_into_tiles(rows: np.ndarray, values_per_row: int) -> Iterator[np.ndarray]:
    """Split row indices into chunks whose working arrays fit in a tile."""
    rows_per_tile = max(1, TILE_VALUES // max(1, values_per_row))
    for start in range(0, len(rows), rows_per_tile):
        yield rows[start : start + rows_per_tile]


def partition_by_widest_axis(vectors: np.ndarray, size: int) -> list[np.ndarray]:
    """Partition row indices into groups of at most `size` by recursive median splits on the highest-variance axis."""

    def split_at_median(rows: np.ndarray) -> list[np.ndarray]:
        if len(rows) <= size:
            return [rows]
        points = vectors[rows]
        sorted_rows = rows[np.argsort(points[:, points.var(axis=0).argmax()])]
        return [
            group
            for half in np.array_split(sorted_rows, 2)
            for group in split_at_median(half)
        ]

    return split_at_median(np.arange(len(vectors)))


def outer_product_sums(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield the non-zero entries of one partition's Gram matrix X'X, where `values` holds the rows of X."""
    gram = np.zeros((width, width))
    for batch in batches:
        dense = to_matrix(batch["values"])
        gram += dense.T @ dense
    nonzero_idx = np.flatnonzero(gram)
    yield pa.record_batch({"place": nonzero_idx, "value": gram.ravel()[nonzero_idx]})
