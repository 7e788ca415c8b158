"""Exact substring deduplication with suffix arrays: remove passages that occur in an earlier document.

A *window* is the first `min_bytes` bytes of a suffix. Its *anchor* (minimizer) is the minimum hash of its
half-length substrings, so identical windows always share an anchor, and adjacent windows usually do.

1. Count anchors across the corpus. A window cannot match unless its anchor occurs in another document.
2. Deduplicate the remaining windows within each block of documents. Shuffle first occurrences to their anchor's
   shard, coalescing adjacent windows into one text *segment* (`stretches`). To limit skew, windows with a hot
   anchor are partitioned by content hash instead, and salted if many blocks send them. For *local duplicates*
   within a document (`twins`), common in periodic text, only one copy is shuffled and the rest reuse its result.
3. Process each shard's suffixes in batches, in document order. Build a suffix array per batch, scan it against
   the shard's levels, and merge levels of equal size (see `suffix_levels`). Suffixes that start a segment are
   checked first, because a full-segment match resolves all of its windows at once.
4. Shuffle matches back to their source blocks and remove the matched bytes.

Hashes are only used for routing. Every match is verified by comparing bytes.
"""

import math
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, when, xxhash64
from pyspark.sql.types import StructType

from latentshelf.functions.columns import sum_or_zero
from latentshelf.kernels.arrays import start_offsets, to_lists
from latentshelf.llm import arrays
from latentshelf.llm.blocks import (
    BLOCK_BYTES,
    MAX_PARTNERS,
    DocumentBlocks,
    document_counts,
    source_blocks,
    assign_shards,
)
from latentshelf.llm.frames import materialize_and_clean_shuffle
from latentshelf.llm.suffix_levels import prefixes_at, repeated_suffixes
from latentshelf.sources.storage import drop_intermediates

MIN_BYTES = 50
SUFFIXES_PER_SHARD = 1 << 19
HOT_ANCHOR_DOCUMENTS = 1_000

# Overlapping segments exceed the input size. Split anchors across passes so only one pass's segments are on disk.
_NUM_PASSES = 2
# This many windows count as one extra document, so an anchor that dominates a few long texts is also hot.
_WINDOWS_PER_COUNT = 512
_WORD_BYTES = 8
_TILE_BYTES = 1 << 15
_NO_WINDOW = np.uint64(0)
_MAX_DOC_ID = np.iinfo(np.int64).max

_SEGMENTS_SCHEMA = "block BIGINT, shard BIGINT, n BIGINT, starts BINARY, lengths BINARY, owners BINARY, text BINARY, twins BINARY"
_ADDED_SCHEMA = "n_bytes BIGINT, n_removed BIGINT, spans ARRAY<STRUCT<start: BIGINT, end: BIGINT>>, kept BINARY"


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    *,
    whole_characters: bool = False,
    block_bytes: int = BLOCK_BYTES,
    suffixes_per_shard: int = SUFFIXES_PER_SHARD,
    hot_documents: int = HOT_ANCHOR_DOCUMENTS,
) -> DataFrame:
    """Remove every substring of at least `min_bytes` bytes that also occurs in a document with a lower `doc_id`.

    Matching runs on the original UTF-8 bytes and never crosses document boundaries. Each input row yields one
    output row, with `text` replaced by `n_bytes`, `n_removed`, `spans` (the maximal removed byte ranges, end
    exclusive) and `kept` (the remaining bytes). Other columns pass through unless they have one of those names.
    With `whole_characters`, spans expand to character boundaries so that `kept` is valid UTF-8.

    Null text is treated as empty. Rows with the same `doc_id` are not deduplicated against each other, and null
    IDs sort last. Texts are never truncated. Empty input returns an empty DataFrame. The last three arguments
    control task size and do not affect the result.
    """
    if min_bytes < 2 * _WORD_BYTES:
        raise ValueError(f"min_bytes must be at least {2 * _WORD_BYTES}")
    added_schema = StructType.fromDDL(_ADDED_SCHEMA)
    docs = docs.drop(*added_schema.names).withColumn("text", col("text").cast("string"))
    windows_per_anchor = (min_bytes - _anchor_bytes(min_bytes)) / 2 + 1

    blocks = DocumentBlocks.of(docs, block_bytes)
    shared_anchors = blocks.shared_keys(
        partial(_count_anchors, width=min_bytes), windows_per_anchor
    )
    n_suffixes = shared_anchors.agg(sum_or_zero("n")).first()[0] * windows_per_anchor
    n_shards = max(
        1, blocks.n_blocks, math.ceil(n_suffixes / _NUM_PASSES / suffixes_per_shard)
    )

    def run_pass(turn: int) -> DataFrame:
        route = partial(
            _route_segments,
            width=min_bytes,
            turn=turn,
            n_shards=n_shards,
            hot_documents=hot_documents,
        )
        segments = blocks.revisit(shared_anchors, route, _SEGMENTS_SCHEMA)
        fan_in = blocks.n_blocks
        while fan_in > MAX_PARTNERS:
            fan_in = math.ceil(fan_in / MAX_PARTNERS)
            salt = when(
                col("shard") >= n_shards,
                pmod(xxhash64("block", lit(fan_in)), lit(fan_in)),
            )
            segments = _match_in_shards(segments, salt, min_bytes)
        return materialize_and_clean_shuffle(
            _match_in_shards(segments, lit(None), min_bytes).drop(
                "shard", "n", "owners", "text"
            )
        )

    matches = reduce(DataFrame.union, map(run_pass, range(_NUM_PASSES)))
    drop_intermediates(shared_anchors)

    remove_matches = partial(
        _remove_matches, width=min_bytes, whole_characters=whole_characters
    )
    return blocks.revisit(
        matches, remove_matches, StructType([*docs.drop("text").schema, *added_schema])
    )


def _anchor_bytes(width: int) -> int:
    """Return half the window size in whole machine words, so anchors rarely match by chance but span many windows."""
    return width // (2 * _WORD_BYTES) * _WORD_BYTES


def _window_anchors(text: np.ndarray, width: int) -> np.ndarray:
    """Compute the anchor of the window at each position in `text`. Anchors are always odd."""
    anchor_size = _anchor_bytes(width)
    word_hashes = arrays.mix64(
        np.ndarray(len(text) - _WORD_BYTES + 1, "<u8", text, strides=1).copy()
    )
    min_hashes = np.zeros(len(text) - anchor_size + 1, np.uint64)
    for offset in range(0, anchor_size, _WORD_BYTES):
        min_hashes = (
            min_hashes + word_hashes[offset : offset + len(min_hashes)]
        ) * arrays.GOLDEN
    n_covered = 1
    hashes_per_window = width - anchor_size + 1
    while n_covered < hashes_per_window:
        step = min(n_covered, hashes_per_window - n_covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        n_covered += step
    return min_hashes | np.uint64(1)


def _anchor_runs(
    text: np.ndarray, bounds: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, window count and anchor of each run of same-anchor windows, sorted by anchor and start."""
    crosses_boundary = np.zeros(len(text), bool)
    tail_lengths = np.minimum(np.diff(bounds), width - 1)
    crosses_boundary[arrays.expand_ranges(bounds[1:] - tail_lengths, tail_lengths)] = (
        True
    )
    runs = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))]
    for offset in range(0, len(text) - width + 1, _TILE_BYTES):
        anchors = _window_anchors(
            text[offset : offset + _TILE_BYTES + width - 1], width
        )
        anchors[crosses_boundary[offset : offset + len(anchors)]] = _NO_WINDOW
        starts, lengths = arrays.find_runs(anchors)
        is_valid = anchors[starts] != _NO_WINDOW
        runs.append(
            (starts[is_valid] + offset, lengths[is_valid], anchors[starts[is_valid]])
        )
    starts, lengths, anchors = map(np.concatenate, zip(*runs))
    order = arrays.stable_argsort(anchors)
    return starts[order], lengths[order], anchors[order]


def _row_at(bounds: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return np.searchsorted(bounds, positions, "right") - 1


def _count_anchors(docs: pa.RecordBatch, width: int) -> tuple[np.ndarray, np.ndarray]:
    text, bounds = arrays.flat_bytes(docs["text"])
    starts, lengths, anchors = _anchor_runs(text, bounds, width)
    group_starts, _ = arrays.find_runs(anchors)
    n_documents = np.add.reduceat(
        arrays.run_start_mask(anchors, _row_at(bounds, starts)),
        group_starts,
        dtype=np.int64,
    )
    return (
        anchors[group_starts],
        n_documents + np.add.reduceat(lengths, group_starts) // _WINDOWS_PER_COUNT,
    )


def _shares_anchor(text: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Return a mask of the windows at `starts` whose anchor occurs more than once among them."""
    anchors = np.zeros(len(starts), np.uint64)
    batch_size = math.ceil(_TILE_BYTES / width)
    for offset in range(0, len(starts), batch_size):
        windows = prefixes_at(text, starts[offset : offset + batch_size], width)
        anchors[offset : offset + batch_size] = _window_anchors(
            windows.view(np.uint8), width
        )[::width]
    _, inverse, counts = np.unique(anchors, return_inverse=True, return_counts=True)
    return counts[inverse] > 1


def _find_repeated_windows(
    text: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    owners: np.ndarray,
    width: int,
) -> np.ndarray:
    """Flag windows that also occur in a lower-ID document, given segments of `lengths` same-anchor windows.

    A fully matched segment needs no further indexing, since the earlier copy contains all of its suffixes.
    """
    is_duplicate = np.zeros(len(starts), bool)
    for length in np.unique(lengths[lengths <= width]).tolist():
        indices = np.flatnonzero(lengths == length)
        is_duplicate[indices] = repeated_suffixes(
            text, starts[indices], owners[indices], length + width - 1
        )
    is_candidate = ~is_duplicate
    is_candidate[~is_duplicate] = _shares_anchor(text, starts[~is_duplicate], width)
    positions = arrays.expand_ranges(starts[is_candidate], lengths[is_candidate])
    matched = np.repeat(is_duplicate, lengths)
    matched[is_candidate.repeat(lengths)] = repeated_suffixes(
        text, positions, owners[is_candidate].repeat(lengths[is_candidate]), width
    )
    return matched


class _Windows(NamedTuple):
    """Windows at offsets `places` in `text`, each with its document ID, source block and position, and segment ID."""

    text: np.ndarray
    places: np.ndarray
    owners: np.ndarray
    blocks: np.ndarray
    positions: np.ndarray
    stretches: np.ndarray

    @classmethod
    def of(cls, stretches: pa.Table, width: int) -> "_Windows":
        """Deserialize windows from a table of segment packets."""
        lengths = arrays.from_binary(stretches["lengths"], np.int32)
        return cls(
            arrays.from_binary(stretches["text"], np.uint8),
            arrays.expand_ranges(start_offsets(lengths + (width - 1)), lengths),
            np.repeat(arrays.from_binary(stretches["owners"], np.int64), lengths),
            np.repeat(source_blocks(stretches), lengths),
            arrays.expand_ranges(
                arrays.from_binary(stretches["starts"], np.int32), lengths
            ),
            np.repeat(np.arange(len(lengths), dtype=np.int32), lengths),
        )

    def repeated(self, width: int) -> np.ndarray:
        """Return a mask of windows that also occur in a lower-ID document within this set."""
        run_starts, lengths = arrays.find_runs(self.stretches)
        return _find_repeated_windows(
            self.text, self.places[run_starts], lengths, self.owners[run_starts], width
        )

    def only(self, mask: np.ndarray) -> "_Windows":
        """Filter the windows by a boolean mask."""
        return (
            self
            if mask.all()
            else _Windows(self.text, *(column[mask] for column in self[1:]))
        )

    def as_stretches(
        self, shards: np.ndarray | int, matched: np.ndarray | bool, width: int
    ) -> pa.Table:
        """Serialize adjacent windows as segments, one packet per shard and block. Matches get a negative shard and no text."""
        shards = np.where(matched, -1 - self.blocks, shards)
        indices = np.arange(len(self.places))
        run_starts, run_lengths = arrays.find_runs(
            self.stretches, self.places - indices, shards
        )
        order = np.lexsort([self.blocks[run_starts], shards[run_starts]])
        run_starts = run_starts[order]
        run_lengths = run_lengths[order].astype(np.int32)
        packet_starts, counts = arrays.find_runs(
            shards[run_starts], self.blocks[run_starts]
        )
        n_bytes = np.where(shards[run_starts] < 0, 0, run_lengths + (width - 1))
        text = self.text[arrays.expand_ranges(self.places[run_starts], n_bytes)]
        columns = {
            "starts": self.positions[run_starts].astype(np.int32),
            "lengths": run_lengths,
            "owners": self.owners[run_starts],
        }
        return pa.table(
            {
                "block": self.blocks[run_starts[packet_starts]],
                "shard": shards[run_starts[packet_starts]],
                "n": counts,
                **{
                    name: arrays.to_binary(values, counts)
                    for name, values in columns.items()
                },
                "text": arrays.to_binary(text, np.add.reduceat(n_bytes, packet_starts)),
                "twins": pa.nulls(len(packet_starts), pa.binary()),
            }
        )


def _window_hashes(text: np.ndarray, positions: np.ndarray, width: int) -> np.ndarray:
    hashes = np.zeros(len(positions), np.uint64)
    for offset in [*range(0, width - _WORD_BYTES, _WORD_BYTES), width - _WORD_BYTES]:
        hashes = arrays.mix64(
            hashes + prefixes_at(text, positions + offset, _WORD_BYTES).view("<u8")
        )
    return hashes


def _find_first_occurrences(
    text: np.ndarray, positions: np.ndarray, hashes: np.ndarray, width: int
) -> np.ndarray:
    """Map each window to the first position with the same hash, or to its own position on a hash collision."""
    _, first_indices, inverse = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    first_positions = positions[first_indices[inverse]]
    return np.where(
        prefixes_at(text, first_positions, width)
        == prefixes_at(text, positions, width),
        first_positions,
        positions,
    )


def _build_local_duplicates_packet(
    block: int, positions: np.ndarray, first_positions: np.ndarray
) -> pa.Table:
    """Build a packet, routed back to `block`, that maps each local duplicate to its shuffled first occurrence."""
    pairs = np.column_stack([positions, first_positions])[
        positions != first_positions
    ].astype(np.int32)
    return pa.table(
        {"block": [block], "shard": [-1 - block], "twins": [pairs.tobytes()]}
    )


def _route_segments(
    block: int,
    docs: pa.RecordBatch,
    answers: pa.Table,
    width: int,
    turn: int,
    n_shards: int,
    hot_documents: int,
) -> pa.Table:
    """Assign the candidate windows of pass `turn` to shards. Hot-anchor windows use shard IDs from `n_shards` up."""
    text, bounds = arrays.flat_bytes(docs["text"])
    doc_ids = np.asarray(docs["doc_id"].cast(pa.int64()).fill_null(_MAX_DOC_ID))
    starts, lengths, anchors = _anchor_runs(text, bounds, width)
    counts = document_counts(answers, anchors)
    candidate_runs = np.flatnonzero(
        (counts > 1) & ((anchors >> 1) % _NUM_PASSES == turn)
    )

    def route_batch(run_indices: np.ndarray) -> pa.Table:
        positions = arrays.expand_ranges(starts[run_indices], lengths[run_indices])
        window_doc_ids = np.repeat(
            doc_ids[_row_at(bounds, starts[run_indices])], lengths[run_indices]
        )
        segment_ids = np.repeat(run_indices.astype(np.int32), lengths[run_indices])
        windows = _Windows(
            text,
            positions,
            window_doc_ids,
            np.full(len(positions), block),
            positions,
            segment_ids,
        )
        matched = windows.repeated(width)
        shards = np.repeat(
            assign_shards(anchors[run_indices], n_shards).astype(np.int64),
            lengths[run_indices],
        )
        is_hot = (
            np.repeat(counts[run_indices] > hot_documents, lengths[run_indices])
            & ~matched
        )
        hashes = _window_hashes(text, positions[is_hot], width)
        shards[is_hot] = assign_shards(hashes, n_shards).astype(np.int64) + n_shards
        first_positions = _find_first_occurrences(
            text, positions[is_hot], hashes, width
        )
        shuffle_mask = np.ones(len(positions), bool)
        shuffle_mask[is_hot] = first_positions == positions[is_hot]
        segments = windows.only(shuffle_mask).as_stretches(
            shards[shuffle_mask], matched[shuffle_mask], width
        )
        return pa.concat_tables(
            [
                segments,
                _build_local_duplicates_packet(
                    block, positions[is_hot], first_positions
                ),
            ],
            promote_options="default",
        )

    batch_slices = list(
        arrays.weighted_slices(lengths[candidate_runs], SUFFIXES_PER_SHARD)
    ) or [slice(0)]
    return pa.concat_tables(
        route_batch(candidate_runs[batch_slice]) for batch_slice in batch_slices
    )


def _match_in_shards(stretches: DataFrame, salt: Column, width: int) -> DataFrame:
    """Return segments of windows that also occur in a lower-ID document in the same shard.

    A group with a non-null `salt` holds only part of its shard, so its unmatched windows are forwarded too.
    """

    def match_group(group: pa.Table) -> pa.Table:
        shard = group["shard"][0].as_py()
        if shard < 0:
            return group.drop_columns("salt")
        windows = _Windows.of(group, width)
        matched = windows.repeated(width)
        if group["salt"][0].is_valid:
            return windows.as_stretches(shard, matched, width)
        return windows.only(matched).as_stretches(shard, True, width)

    return (
        stretches.withColumn("salt", salt.cast("long"))
        .groupBy("shard", "salt")
        .applyInArrow(match_group, _SEGMENTS_SCHEMA)
    )


def _expand_to_char_boundaries(is_removed: np.ndarray, text: np.ndarray) -> None:
    continuations = np.flatnonzero((text[1:] & 0xC0) == 0x80) + 1
    for _ in range(3):
        to_expand = continuations[
            is_removed[continuations] | is_removed[continuations - 1]
        ]
        is_removed[to_expand] = is_removed[to_expand - 1] = True


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of positions covered by any range. `starts` and `ends` must each be free of duplicates."""
    deltas = np.zeros(size + 1, np.int32)
    deltas[starts] += 1
    deltas[ends] -= 1
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def _removed_byte_mask(matches: pa.Table, size: int, width: int) -> np.ndarray:
    """Return a mask of the block's bytes covered by matched windows or their local duplicates."""
    starts = arrays.from_binary(matches["starts"], np.int32)
    ends = starts + arrays.from_binary(matches["lengths"], np.int32)
    duplicate_positions, first_positions = (
        arrays.from_binary(matches["twins"], np.int32).reshape(-1, 2).T
    )
    if len(duplicate_positions):
        duplicate_positions = duplicate_positions[
            _coverage_mask(starts, ends, size)[first_positions]
        ]
    return _coverage_mask(
        np.append(starts, duplicate_positions),
        np.append(ends - 1, duplicate_positions) + width,
        size,
    )


def _remove_matches(
    _: int, docs: pa.RecordBatch, matches: pa.Table, width: int, whole_characters: bool
) -> pa.Table:
    text, bounds = arrays.flat_bytes(docs["text"])
    is_removed = _removed_byte_mask(matches, len(text), width)
    if whole_characters:
        _expand_to_char_boundaries(is_removed, text)

    edges = np.union1d(arrays.find_runs(is_removed)[0], bounds)
    is_span = is_removed[edges[:-1]]
    starts = edges[:-1][is_span]
    ends = edges[1:][is_span]
    row_indices = _row_at(bounds, starts)
    spans = pa.StructArray.from_arrays(
        [starts - bounds[row_indices], ends - bounds[row_indices]], ["start", "end"]
    )
    n_removed = np.bincount(row_indices, ends - starts, len(docs)).astype(np.int64)
    return pa.table(
        {
            **{name: docs[name] for name in docs.schema.names if name != "text"},
            "n_bytes": np.diff(bounds),
            "n_removed": n_removed,
            "spans": to_lists(np.bincount(row_indices, minlength=len(docs)), spans),
            "kept": arrays.to_binary(text[~is_removed], np.diff(bounds) - n_removed),
        }
    )
