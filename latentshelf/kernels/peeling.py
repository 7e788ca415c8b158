"""Partition-local k-core filtering of user-book pairs."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def peel(batches: Iterable[pa.RecordBatch], min_pairs: int) -> Iterator[pa.RecordBatch]:
    """Drop pairs whose user or book has fewer than `min_pairs` pairs, repeating until convergence.

    Pairs in other partitions are assumed to be retained, so a global pass would also drop every pair dropped here.
    """
    if not (batches := list(batches)):
        return
    pairs = pa.Table.from_batches(batches)
    sides = [
        (
            np.unique(pairs[id_col].to_numpy(), return_inverse=True)[1],
            pairs[count_col].to_numpy(),
        )
        for id_col, count_col in (
            ("user_id", "n_user_books"),
            ("book_id", "n_book_users"),
        )
    ]
    is_dropped = np.zeros(len(pairs), bool)
    n_dropped = -1
    while n_dropped < (n_dropped := is_dropped.sum()):
        for entity_indices, degrees in sides:
            is_dropped |= (
                degrees - np.bincount(entity_indices, is_dropped)[entity_indices]
                < min_pairs
            )
    yield from pairs.filter(~is_dropped).to_batches()
