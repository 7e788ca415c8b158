"""Kernels for counting common raters between the books in one group and the books in other groups."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from latentshelf.kernels.arrays import start_offsets
from latentshelf.kernels.parcels import arrays_of, pack_arrays, unpack

CO_RATINGS_PER_STEP = 1 << 19

Arrays = dict[str, np.ndarray]


def pack_group(entries: pa.Table) -> pa.Table:
    """Serialize a group of books and all their raters into one payload, indexed by both book and user.

    Each user's book list starts with the `n_open` books whose most active rater (`busiest`) is a different user.
    """
    book_ids, first_rows, book_idx = np.unique(
        entries["book_id"].to_numpy(), return_index=True, return_inverse=True
    )
    user_ids, user_idx = np.unique(entries["user_id"].to_numpy(), return_inverse=True)
    top_rater_ids = entries["busiest"].to_numpy()
    is_top_rater = user_ids[user_idx] == top_rater_ids
    arrays = {
        "book_ids": book_ids,
        "busiest": top_rater_ids[first_rows],
        "n_raters": np.bincount(book_idx),
        "raters": user_idx[np.argsort(book_idx * len(user_ids) + user_idx)].astype(
            np.int32
        ),
        "user_ids": user_ids,
        "n_books": np.bincount(user_idx).astype(np.int32),
        "n_open": np.bincount(user_idx, ~is_top_rater).astype(np.int32),
        "books": book_idx[np.argsort(2 * user_idx + is_top_rater)].astype(np.int32),
    }
    return pa.table(pack_arrays(arrays, entries["rack"][0].as_py())).append_column(
        "group", entries["group"][:1]
    )


def _count_common_raters(
    left: Arrays, right: Arrays
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (left book indices, right book indices, common rater counts), in chunks of left books."""
    user_idx = np.searchsorted(right["user_ids"], left["user_ids"]).clip(
        max=len(right["user_ids"]) - 1
    )
    is_shared = (right["user_ids"][user_idx] == left["user_ids"])[left["raters"]]
    books = np.repeat(np.arange(len(left["book_ids"])), left["n_raters"])[is_shared]
    raters = user_idx[left["raters"][is_shared]]
    is_top_rater = right["user_ids"][raters] == left["busiest"][books]
    lengths = np.where(is_top_rater, right["n_open"][raters], right["n_books"][raters])
    starts = start_offsets(right["n_books"])[raters]
    book_offsets = np.flatnonzero(np.diff(books, prepend=-1))
    split_points = book_offsets[1:][
        np.diff(start_offsets(lengths)[book_offsets] // CO_RATINGS_PER_STEP) > 0
    ]
    for book, start, length in zip(
        *(np.split(values, split_points) for values in (books, starts, lengths))
    ):
        co_rated_books = right["books"][
            np.repeat(start - start_offsets(length), length) + np.arange(length.sum())
        ]
        pair_keys, counts = np.unique(
            np.repeat(book << 32, length) | co_rated_books, return_counts=True
        )
        left_idx = pair_keys >> 32
        right_idx = pair_keys & 0xFFFFFFFF
        yield left_idx, right_idx, counts + (
            left["busiest"][left_idx] == right["busiest"][right_idx]
        )


def _prune_to_top_k(
    candidates: list[pa.Table], k: int, thresholds: np.ndarray
) -> pa.Table:
    """Return the top k candidates per book.

    For books with at least k candidates, `thresholds` is updated in place to the k-th highest similarity.
    """
    table = pa.concat_tables(candidates).combine_chunks()
    book_idx = table["host"].to_numpy()
    similarity = table["similarity"].to_numpy()
    order = np.lexsort([table["neighbour_id"].to_numpy(), -similarity, book_idx])
    ranks = (
        np.arange(len(order)) - start_offsets(np.bincount(book_idx))[book_idx[order]]
    )
    kth_rows = order[ranks == k - 1]
    thresholds[book_idx[kth_rows]] = similarity[kth_rows]
    return table.take(order[ranks < k])


def co_rated(
    resident: pa.Table, others: Iterable[pa.Table], k: int | None
) -> Iterator[pa.RecordBatch]:
    """For each book in `resident`, yield the books in `others` that share at least two raters with it.

    Keeps the top k by Jaccard similarity, or all matches if `k` is None.
    """
    if not len(resident):
        return
    left = arrays_of(unpack(resident["parcel"][0]))
    thresholds = np.zeros(len(left["book_ids"]))
    buffer = []
    n_new = 0

    def resolve_book_ids(table: pa.Table) -> list[pa.RecordBatch]:
        return table.set_column(
            0, "book_id", pa.array(left["book_ids"][table["host"].to_numpy()])
        ).to_batches()

    for right in map(arrays_of, others):
        for left_idx, right_idx, n_common in _count_common_raters(left, right):
            similarity = n_common / (
                left["n_raters"][left_idx] + right["n_raters"][right_idx] - n_common
            )
            rows = np.flatnonzero((n_common > 1) & (similarity >= thresholds[left_idx]))
            rows = rows[
                left["book_ids"][left_idx[rows]] != right["book_ids"][right_idx[rows]]
            ]
            candidates = pa.table(
                {
                    "host": left_idx[rows],
                    "neighbour_id": right["book_ids"][right_idx[rows]],
                    "n_common": n_common[rows],
                    "similarity": similarity[rows],
                }
            )
            if k is None:
                yield from resolve_book_ids(candidates)
                continue
            buffer.append(candidates)
            n_new += len(rows)
            if n_new > k * len(thresholds):
                buffer = [_prune_to_top_k(buffer, k, thresholds)]
                n_new = 0
    if buffer:
        yield from resolve_book_ids(_prune_to_top_k(buffer, k, thresholds))
