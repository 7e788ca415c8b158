"""Incremental suffix arrays using the logarithmic method (Bentley and Saxe, 1980). Each task indexes one bounded shard.

Only fixed-length matches are needed, so suffixes are sorted by their first `depth` bytes.
"""

from dataclasses import dataclass

import numpy as np

from latentshelf.llm.arrays import find_in_sorted, find_runs

SUFFIXES_PER_BATCH = 1 << 16


def prefixes_at(text: np.ndarray, positions: np.ndarray, depth: int) -> np.ndarray:
    """Return the first `depth` bytes of the suffixes at `positions` as fixed-width strings."""
    return np.ndarray(max(0, len(text) - depth + 1), f"S{depth}", text, strides=1)[
        positions
    ]


def suffix_order(text: np.ndarray, positions: np.ndarray, depth: int) -> np.ndarray:
    """Return the permutation that sorts `positions` into a suffix array.

    Presorting the first eight bytes as integers reduces the work done by the slower string sort.
    """
    presort_order = np.argsort(
        prefixes_at(text, positions, 8).view(">u8").astype(np.uint64)
    )
    return presort_order[
        np.argsort(prefixes_at(text, positions[presort_order], depth), kind="stable")
    ]


@dataclass(frozen=True)
class Level:
    """Sorted suffixes from one or more batches, deduplicated by prefix, keeping the lowest document id."""

    prefixes: np.ndarray
    owners: np.ndarray
    n_batches: int

    def merge(self, other: "Level") -> "Level":
        """Merge two sorted levels. Their prefixes must be disjoint."""
        insert_indices = np.searchsorted(self.prefixes, other.prefixes)
        return Level(
            np.insert(self.prefixes, insert_indices, other.prefixes),
            np.insert(self.owners, insert_indices, other.owners),
            self.n_batches + other.n_batches,
        )


class SuffixLevels:
    """Suffix index with at most one level per size (1, 2, 4, ... batches), so each suffix is merged O(log n) times."""

    def __init__(self, depth: int):
        self.depth = depth
        self.levels: list[Level] = []

    def add(
        self, text: np.ndarray, positions: np.ndarray, owners: np.ndarray
    ) -> np.ndarray:
        """Index a batch of suffixes and return a mask of those whose prefix occurs in a document with a lower id.

        `owners` holds the document id of each suffix. No id may be lower than an id from an earlier batch.
        """
        order = suffix_order(text, positions, self.depth)
        prefixes = prefixes_at(text, positions[order], self.depth)
        run_starts, run_lengths = find_runs(prefixes)
        prefixes = prefixes[run_starts]
        min_owners = np.minimum.reduceat(owners[order], run_starts)

        unmatched = np.arange(len(prefixes))
        for level in self.levels:
            found, match_indices = find_in_sorted(level.prefixes, prefixes[unmatched])
            min_owners[unmatched[found]] = level.owners[match_indices]
            unmatched = unmatched[~found]

        new_level = Level(prefixes[unmatched], min_owners[unmatched], 1)
        while self.levels and self.levels[-1].n_batches == new_level.n_batches:
            new_level = self.levels.pop().merge(new_level)
        self.levels.append(new_level)

        is_duplicate = np.empty(len(positions), bool)
        is_duplicate[order] = np.repeat(min_owners, run_lengths) < owners[order]
        return is_duplicate


def repeated_suffixes(
    text: np.ndarray,
    positions: np.ndarray,
    owners: np.ndarray,
    depth: int,
    batch_size: int = SUFFIXES_PER_BATCH,
) -> np.ndarray:
    """Index suffixes in document order and flag those whose prefix also occurs in a document with a lower id."""
    suffix_index = SuffixLevels(depth)
    is_duplicate = np.zeros(len(positions), bool)
    document_order = np.argsort(owners, kind="stable")
    for start in range(0, len(positions), batch_size):
        batch = document_order[start : start + batch_size]
        is_duplicate[batch] = suffix_index.add(text, positions[batch], owners[batch])
    return is_duplicate
