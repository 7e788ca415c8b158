"""Columns of texts as flat NumPy arrays, for the routines that run inside tasks."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from latentshelf.kernels.arrays import ArrowColumn, start_offsets

# The odd multipliers of the SplitMix64 generator.
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_MIX_A = np.uint64(0xBF58476D1CE4E5B9)
_MIX_B = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * _MIX_A
    values = (values ^ (values >> 27)) * _MIX_B
    return values ^ (values >> 31)


def stable_argsort(hashes: np.ndarray) -> np.ndarray:
    """The stable argsort of 64-bit hashes. A plain sort, with each place in the low bits, does nearly all of it."""
    low_bits = np.uint64((1 << len(hashes).bit_length()) - 1)
    rough = (
        np.sort(hashes & ~low_bits | np.arange(len(hashes), dtype=np.uint64)) & low_bits
    ).view(np.int64)
    return rough[np.argsort(hashes[rough], kind="stable")]


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """True for the first row and wherever any column differs from the row before."""
    heads = np.ones(len(columns[0]), bool)
    heads[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return heads


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of each run of equal rows."""
    starts = np.flatnonzero(run_start_mask(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Every index of the given ranges, range after range."""
    lengths = lengths.astype(np.int64)
    return np.repeat(starts - start_offsets(lengths), lengths) + np.arange(
        lengths.sum()
    )


def find_in_sorted(
    ordered: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Whether each value occurs in a sorted array, and the places of those that do."""
    if not len(ordered):
        return np.zeros(len(values), bool), np.zeros(0, np.int64)
    places = np.searchsorted(ordered, values).clip(max=len(ordered) - 1)
    found = ordered[places] == values
    return found, places[found]


def weighted_slices(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut rows into consecutive slices that weigh at most `limit`. A heavier row stands alone."""
    ends, start = np.cumsum(weights), 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(ends, ends[start] - weights[start] + limit, "right")),
        )
        yield slice(start, stop)
        start = stop


def byte_lengths(texts: ArrowColumn) -> np.ndarray:
    """The size of each text or binary value; 0 for null."""
    return np.asarray(pc.binary_length(texts).fill_null(0), np.int64)


def flat_bytes(texts: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all values end to end, and the n + 1 bounds of the values. Null is empty."""
    values = texts.cast(pa.large_binary()).fill_null(b"")
    values = values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def to_binary(values: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Cut an array into binary values of the given numbers of elements."""
    offsets = pa.array(np.append(0, np.cumsum(lengths)) * values.itemsize).cast(
        pa.int32()
    )
    data = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, offsets.buffers()[1], data]
    )


def from_binary(column: ArrowColumn, dtype: type) -> np.ndarray:
    """The elements of all values that `to_binary` made, end to end."""
    return flat_bytes(column)[0].copy().view(dtype)


def sum_by_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Add up per-element values within the bounds of each text."""
    totals = np.zeros(len(bounds) - 1, np.int64)
    filled = np.diff(bounds) > 0
    totals[filled] = np.add.reduceat(values, bounds[:-1][filled], dtype=np.int64)
    return totals


def map_characters(
    text: str, value_of: Callable[[str], int], dtype: type
) -> np.ndarray:
    """A value for each character of a text. The function is called once per distinct character."""
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    table = np.zeros(points.max(initial=0) + 1, dtype)
    table[points] = 1
    present = np.flatnonzero(table)
    table[present] = [value_of(chr(point)) for point in present]
    return table[points]


def to_strings(texts: ArrowColumn) -> list[str]:
    """Python strings of a column. Null is empty, and bytes that are not UTF-8 become U+FFFD."""
    return [
        (text or b"").decode(errors="replace")
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]


def hash_strings(strings: ArrowColumn) -> np.ndarray:
    """A 64-bit hash of each string. Each distinct string is hashed once."""
    strings = (
        strings.combine_chunks() if isinstance(strings, pa.ChunkedArray) else strings
    )
    coded = strings.cast(pa.large_binary()).dictionary_encode()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, coded.dictionary.to_numpy(False)), np.uint64
    )
    return hashes[np.asarray(coded.indices)]


def hash_words(texts: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of every word, in order. Words are separated by ASCII white space."""
    lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words = pc.list_flatten(lists)
    is_word = byte_lengths(words) > 0
    return (
        np.asarray(pc.list_parent_indices(lists))[is_word],
        hash_strings(words)[is_word],
    )


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every `width` consecutive hashes, which depends on their order."""
    count = max(0, len(hashes) - width + 1)
    combined = np.zeros(count, np.uint64)
    for step in range(width):
        combined = combined * GOLDEN + hashes[step : step + count]
    return mix64(combined)
