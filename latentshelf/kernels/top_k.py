"""Top-k maximum inner product search between a block of queries and one shard of items.

A fast single-precision matrix product selects candidates, with a margin that covers its rounding
error. The candidates are then rescored in double precision and in element order. Final scores therefore
match the SQL dot product, identical vectors tie exactly, and ties are broken by the lower id.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from latentshelf.kernels.arrays import (
    TILE_VALUES,
    start_offsets,
    split_into_tiles,
    flatten_with_row_indices,
    to_lists,
    to_matrix,
)
from latentshelf.kernels.cells import select_top_leaves
from latentshelf.kernels.parcels import coalesce_tables

# Number of a shard's highest-norm vectors scored first to establish each query's pruning threshold.
LEAD_ITEMS = 8192
# Bytes of a streamed shard held in memory at a time.
PIECE_BYTES = 8 << 20

# Queries are batched into one matrix product only if each needs at least this fraction of the scanned items.
_SIMILAR_NORM_RATIO = 0.9
_QUERY_BATCH_SIZE = 64
_STAGE_GROWTH = 3
_MAX_APPROX_SCORE = np.finfo(np.float32).max


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ni,ni->n", vectors, vectors, dtype=np.float64))


def _sparse_flatnonzero(mask: np.ndarray) -> np.ndarray:
    """Compute `np.flatnonzero` for a sparse mask, bit-packing it to scan eight elements at a time."""
    packed = np.packbits(mask.ravel())
    byte_indices = np.flatnonzero(packed != 0)
    bit_indices = np.flatnonzero(np.unpackbits(packed[byte_indices]).view(bool))
    return byte_indices[bit_indices >> 3] << 3 | bit_indices & 7


def _lookup_indices(lists: pa.ChunkedArray, ids: pa.Array) -> pa.ListArray:
    """Map list elements to their indices in `ids`, dropping unmatched ones. Lists are read in tiles to bound memory."""
    counts, indices = [], [np.zeros(0, np.int32)]
    for chunk in lists.chunks:
        elements = chunk.flatten()
        match_offsets = [np.zeros(0, int)]
        for start in range(0, len(elements), TILE_VALUES):
            tile_indices = pc.index_in(elements.slice(start, TILE_VALUES), ids)
            match_offsets.append(start + np.flatnonzero(tile_indices.is_valid()))
            indices.append(tile_indices.drop_null().to_numpy())
        ends = np.cumsum(chunk.value_lengths().fill_null(0).to_numpy())
        counts.append(
            np.diff(np.searchsorted(np.concatenate(match_offsets), ends), prepend=0)
        )
    return to_lists(np.concatenate(counts), np.concatenate(indices))


class _Block:
    """The query and item vectors for one task.

    Approximate scores are normalised to [-1, 1], so they cannot overflow and all share one error `margin`.
    """

    def __init__(self, queries: pa.Table, items: pa.Table, k: int):
        self.k = k
        self.query_ids = queries["query_id"].combine_chunks()
        self.items = items["item"].combine_chunks()
        self.queries = to_matrix(queries["features"])
        vectors = to_matrix(items["features"], None)
        self.columns = np.ascontiguousarray(vectors.T)
        self.by_id = np.argsort(self.items.field(0))
        self.id_ranks = np.argsort(self.by_id)

        query_norms = _l2_norms(self.queries)
        item_norms = _l2_norms(vectors)
        self.is_zero = query_norms == 0
        query_norms[self.is_zero], max_norm = 1, item_norms.max() or 1
        self.scales = query_norms * max_norm
        self.item_lengths = item_norms / max_norm
        self.rough_queries = (self.queries / query_norms[:, None]).astype(np.float32)
        self.rough_columns = np.divide(
            self.columns,
            max_norm,
            np.empty(self.columns.shape, np.float32),
            dtype=float,
        )
        self.margin = (len(self.columns) + 4) * np.finfo(np.float32).eps

    def kth_best(self, approx_scores: np.ndarray) -> np.ndarray:
        """Return each row's k-th highest score, or -inf if it has fewer than k scores."""
        if approx_scores.shape[1] < self.k:
            return np.full(len(approx_scores), -np.inf)
        return np.partition(approx_scores, -self.k, axis=1)[:, -self.k]

    def shortlist(
        self, approx_scores: np.ndarray, thresholds: np.ndarray | float = -np.inf
    ) -> np.ndarray:
        """Return the flat indices of the top-k candidates. Scores of -inf are always excluded."""
        is_candidate = approx_scores >= self.cuts(thresholds)[..., None]
        if np.count_nonzero(is_candidate) > self.k * len(approx_scores):
            is_candidate = (
                approx_scores
                >= self.cuts(np.maximum(self.kth_best(approx_scores), thresholds))[
                    :, None
                ]
            )
        return _sparse_flatnonzero(is_candidate)

    def cuts(self, thresholds: np.ndarray | float) -> np.ndarray:
        """Convert thresholds to approximate-score cutoffs that allow for rounding error."""
        return np.clip(
            thresholds - self.margin, -_MAX_APPROX_SCORE, _MAX_APPROX_SCORE
        ).astype(np.float32)

    def ranked(
        self,
        rows: np.ndarray,
        owners: np.ndarray,
        item_indices: np.ndarray,
        n_scored: np.ndarray,
    ) -> pa.RecordBatch:
        """Rescore each item `item_indices[i]` against query `rows[owners[i]]` and return the top k per query."""
        counts = np.bincount(owners, minlength=len(rows))
        scores = np.zeros(len(item_indices))
        for query_column, item_column in zip(self.queries[rows].T, self.columns):
            scores += query_column.repeat(counts) * item_column.take(item_indices)
        distinct_scores, score_ranks = np.unique(-scores, return_inverse=True)
        order = np.argsort(
            (owners * len(distinct_scores) + score_ranks) * len(self.items)
            + self.id_ranks[item_indices]
        )
        top_indices = order[
            np.arange(len(order)) - start_offsets(counts)[owners] < self.k
        ]

        item_id, *extra_fields = self.items.take(item_indices[top_indices]).flatten()
        id_name, *extra_names = self.items.type.names
        matches = pa.StructArray.from_arrays(
            [item_id, scores[top_indices], *extra_fields],
            [id_name, "score", *extra_names],
        )
        return pa.record_batch(
            {
                "query_id": self.query_ids.take(rows),
                "matches": to_lists(np.minimum(counts, self.k), matches),
                "n_scored": n_scored,
            }
        )


class _NormOrderedScan:
    """Scan a block's items by descending norm in stages of increasing size, raising the score thresholds after each."""

    def __init__(self, block: _Block, queries: pa.Table, prune: bool):
        self.block = block
        self.prune = prune
        self.n_scored = np.zeros(len(queries), np.int64)
        self.floors = np.where(
            block.is_zero, -np.inf, queries["floor"].to_numpy() / block.scales
        )
        self.banned = _lookup_indices(queries["banned"], block.items.field(0))

    def _stage(
        self, rows: np.ndarray, start: int, stop: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (indices into `rows`, item indices, approximate scores) for candidate items in [start, stop)."""
        block = self.block
        thresholds = self.floors[rows] if self.prune else np.full(len(rows), -np.inf)
        scan_lengths = np.searchsorted(
            -block.item_lengths[start:stop], block.margin - thresholds, side="right"
        )
        pending = np.argsort(-scan_lengths)[: np.count_nonzero(scan_lengths)]
        while len(pending):
            batch = pending[:_QUERY_BATCH_SIZE]
            end = start + scan_lengths[pending[0]]
            batch = batch[start + scan_lengths[batch] >= _SIMILAR_NORM_RATIO * end]
            pending = pending[len(batch) :]
            batch_rows = rows[batch]
            excluded_rows, excluded_items = flatten_with_row_indices(
                self.banned.take(batch_rows)
            )
            self.n_scored[batch_rows] = end
            for tile_start in range(start, end, LEAD_ITEMS):
                tile_end = min(tile_start + LEAD_ITEMS, end)
                approx_scores = (
                    block.rough_queries[batch_rows]
                    @ block.rough_columns[:, tile_start:tile_end]
                )
                # All items tie for a zero query vector, so select its candidates by id instead of by score.
                approx_scores[block.is_zero[batch_rows]] = -block.id_ranks[
                    tile_start:tile_end
                ]
                in_tile = (tile_start <= excluded_items) & (excluded_items < tile_end)
                approx_scores[
                    excluded_rows[in_tile], excluded_items[in_tile] - tile_start
                ] = -np.inf
                candidates = block.shortlist(approx_scores, self.floors[batch_rows])
                query_indices, item_indices = np.divmod(
                    candidates, tile_end - tile_start
                )
                yield batch[
                    query_indices
                ], tile_start + item_indices, approx_scores.ravel()[candidates]

    def answers(self, rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Yield the top-k matches for the given queries, splitting them in half if ties produce too many candidates."""
        block, start, stop = self.block, 0, LEAD_ITEMS
        query_indices = np.zeros(0, int)
        item_indices = np.zeros(0, int)
        approx_scores = np.zeros(0, np.float32)
        while start < len(block.items):
            candidates = [(query_indices, item_indices, approx_scores)]
            n_candidates = len(query_indices)
            for chunk in self._stage(rows, start, stop):
                candidates.append(chunk)
                n_candidates += len(chunk[0])
                if n_candidates > TILE_VALUES and len(rows) > 1:
                    del candidates, query_indices, item_indices, approx_scores
                    for half in np.array_split(rows, 2):
                        yield from self.answers(half)
                    return
            query_indices, item_indices, approx_scores = self._raise_floors(
                rows, *map(np.concatenate, zip(*candidates))
            )
            start, stop = stop, stop * _STAGE_GROWTH
        for offset in range(0, len(rows), 2 * _QUERY_BATCH_SIZE):
            batch_rows = rows[offset : offset + 2 * _QUERY_BATCH_SIZE]
            chunk = slice(
                *np.searchsorted(query_indices, [offset, offset + len(batch_rows)])
            )
            yield block.ranked(
                batch_rows,
                query_indices[chunk] - offset,
                item_indices[chunk],
                self.n_scored[batch_rows],
            )

    def _raise_floors(
        self,
        rows: np.ndarray,
        owners: np.ndarray,
        item_indices: np.ndarray,
        approx_scores: np.ndarray,
    ) -> tuple:
        """Raise each threshold to the k-th best approximate score so far and return qualifying candidates by query."""
        k = self.block.k
        order = np.argsort(owners, kind="stable")
        counts = np.bincount(owners, minlength=len(rows))
        approx_scores = approx_scores[order]
        is_full = counts >= k
        for row, start, count in zip(
            rows[is_full], start_offsets(counts)[is_full], counts[is_full]
        ):
            self.floors[row] = max(
                self.floors[row],
                np.partition(approx_scores[start : start + count], -k)[-k],
            )
        is_candidate = approx_scores >= self.block.cuts(self.floors[rows]).repeat(
            counts
        )
        return (
            owners[order[is_candidate]],
            item_indices[order[is_candidate]],
            approx_scores[is_candidate],
        )


def exact_matches(
    queries: pa.Table, items: pa.Table, k: int, prune: bool = True
) -> Iterator[pa.RecordBatch]:
    """Find each query's top k items that meet its `floor` score threshold, excluding its `banned` ids.

    A dot product is at most the product of the two norms. With items sorted by descending norm, a query with a lower
    bound on its k-th score only needs to scan a prefix. If `prune` is false, every item is scored.
    """
    block = _Block(
        queries,
        items.take(np.argsort(-_l2_norms(to_matrix(items["features"], None)))),
        k,
    )
    scan = _NormOrderedScan(block, queries, prune)
    for rows in split_into_tiles(np.argsort(scan.floors), 6 * k):
        yield from scan.answers(rows)


def _merge_top_k(results: list[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Merge partial top-k results into one row per query, in query order. Query ids must be contiguous from 0."""
    table = pa.Table.from_batches(results)
    query_ids = table["query_id"].to_numpy()
    match_lists = table["matches"].combine_chunks()
    query_order = np.argsort(query_ids)
    n_lists = np.bincount(query_ids)
    starts = start_offsets(n_lists)
    n_scored = np.bincount(query_ids, table["n_scored"].to_numpy()).astype(np.int64)
    for rows in split_into_tiles(np.arange(len(n_lists)), 16 * k):
        tile_lists = match_lists.take(
            query_order[starts[rows[0]] : starts[rows[-1]] + n_lists[rows[-1]]]
        )
        matches = tile_lists.flatten()
        counts = np.add.reduceat(
            tile_lists.value_lengths().to_numpy(), start_offsets(n_lists[rows])
        )
        # Complex numbers act as a composite sort key, and a stable sort only has to merge the presorted lists.
        keys = np.arange(len(rows), dtype=complex).repeat(counts)
        keys.imag = -matches.field("score").to_numpy()
        order = np.argsort(keys, kind="stable")
        is_duplicate_key = np.append(False, np.diff(keys[order]) == 0)
        ties = np.flatnonzero(is_duplicate_key | np.roll(is_duplicate_key, -1))
        tied_ids = np.asarray(matches.field(0).take(order[ties]))
        order[ties] = order[ties][
            np.lexsort([tied_ids, np.cumsum(~is_duplicate_key[ties])])
        ]
        top_matches = matches.take(
            order[np.arange(len(order)) - start_offsets(counts).repeat(counts) < k]
        )
        merged = to_lists(np.minimum(counts, k), top_matches)
        yield pa.record_batch(
            {"query_id": rows, "matches": merged, "n_scored": n_scored[rows]}
        )


def streamed_matches(
    queries: pa.Table, parcels: Iterable[pa.Table], k: int, prune: bool = True
) -> Iterator[pa.RecordBatch]:
    """Run `exact_matches` over items streamed in any order. The running top k sets the thresholds for later chunks."""
    thresholds = queries["floor"].to_numpy().copy()
    results = []
    n_unmerged = 0
    indexed_queries = queries.select(["features", "banned"]).append_column(
        "query_id", pa.array(np.arange(len(queries)))
    )
    for items in coalesce_tables(parcels, PIECE_BYTES):
        if 2 * n_unmerged > k * len(queries):
            results = list(_merge_top_k(results, k))
            n_unmerged = 0
            for result in results:
                match_lists = result["matches"]
                is_full = match_lists.value_lengths().to_numpy() == k
                rows = result["query_id"].to_numpy()[is_full]
                kth_indices = match_lists.offsets.to_numpy()[1:][is_full] - 1
                thresholds[rows] = np.maximum(
                    thresholds[rows],
                    match_lists.values.field("score").to_numpy()[kth_indices],
                )
        for result in exact_matches(
            indexed_queries.append_column("floor", pa.array(thresholds)),
            items,
            k,
            prune,
        ):
            results.append(result)
            n_unmerged += len(result) + len(result["matches"].values)
    query_ids = queries["query_id"].combine_chunks()
    for result in _merge_top_k(results, k):
        yield result.set_column(0, "query_id", query_ids.take(result["query_id"]))


def search_top_leaves(
    queries: pa.Table, items: pa.Table, k: int, scan_fraction: float
) -> Iterator[pa.RecordBatch]:
    """Find each query's top k items in its top-ranked leaves, which cover `scan_fraction` of the items in its `cells`."""
    leaves, selected_leaves = select_top_leaves(queries, items, scan_fraction)
    probes = queries.drop_columns("cells").append_column("cells", selected_leaves)
    return probed_matches(
        probes, items.drop_columns("cell").append_column("cell", pa.array(leaves)), k
    )


def probed_matches(
    queries: pa.Table, items: pa.Table, k: int
) -> Iterator[pa.RecordBatch]:
    """Find each query's top k items within its probed `cells`.

    Queries that probe the same cell are scored in one matrix product. Each query's scores are stored
    contiguously in one row, so time and memory scale with the probed items rather than the shard size.
    """
    items = items.sort_by("cell")
    block = _Block(queries, items, k)
    cell_sizes = np.bincount(items["cell"].to_numpy())
    cell_starts = start_offsets(cell_sizes)
    probes = queries["cells"].combine_chunks()
    query_indices, cells = flatten_with_row_indices(probes)
    n_scored = np.bincount(query_indices, cell_sizes[cells]).astype(np.int64)
    width = n_scored.max()
    locality_order = np.argsort(
        np.bincount(query_indices, cells) / np.bincount(query_indices)
    )

    for rows in split_into_tiles(locality_order, width):
        probe_rows, probe_cells = flatten_with_row_indices(probes.take(rows))
        offsets = (
            probe_rows * width
            + start_offsets(cell_sizes[probe_cells])
            - start_offsets(n_scored[rows])[probe_rows]
        )
        approx_scores = np.full((len(rows) + 1, width), -np.inf, np.float32)
        windows = sliding_window_view(approx_scores.ravel(), width, writeable=True)
        cell_order = np.argsort(probe_cells)
        distinct_cells, group_starts = np.unique(
            probe_cells[cell_order], return_index=True
        )
        for cell, cell_probes in zip(
            distinct_cells, np.split(cell_order, group_starts[1:])
        ):
            cell_vectors = block.rough_columns[
                :, cell_starts[cell] : cell_starts[cell] + cell_sizes[cell]
            ]
            windows[offsets[cell_probes], : cell_sizes[cell]] = (
                block.rough_queries[rows[probe_rows[cell_probes]]] @ cell_vectors
            )
        candidates = block.shortlist(approx_scores[:-1])
        probe_indices = np.searchsorted(offsets, candidates, side="right") - 1
        item_indices = (
            cell_starts[probe_cells[probe_indices]]
            + candidates
            - offsets[probe_indices]
        )
        yield block.ranked(
            rows, probe_rows[probe_indices], item_indices, n_scored[rows]
        )
