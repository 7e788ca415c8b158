"""Sequence packing: combine documents into training sequences of equal length and balanced compute cost.

When attention is restricted to each piece, a sequence with one long piece costs more than one with many short pieces,
and the most expensive sequence bottlenecks the training step. Documents are hash-partitioned into pools by id. Within
a pool they are assigned, longest first, to the lowest-cost sequence with enough free capacity (Graham, 1969).
"""

import heapq
import math
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, octet_length, pmod, xxhash64

from latentshelf.functions.columns import sum_or_zero
from latentshelf.kernels.arrays import ArrowColumn, start_offsets
from latentshelf.llm import arrays
from latentshelf.llm.frames import ROW_BYTES, select_id_and_text
from latentshelf.llm.vocabulary import Vocabulary, split_words

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
HIDDEN_SIZE = 2048
POOL_BYTES = 4 << 20

_SEQUENCE_BITS = 32
_MAX_CACHED_WORDS = 1 << 19
_PIECES_SCHEMA = "doc_id BIGINT, start BIGINT, length BIGINT, doc_tokens BIGINT, sequence_id BIGINT, offset BIGINT, ids BINARY"


class Piece(NamedTuple):
    """A span of `length` document tokens beginning at `start`, placed in a sequence at `offset`."""

    document: int
    start: int
    length: int
    sequence: int
    offset: int


def piece_cost(n_tokens: int, hidden_size: int = HIDDEN_SIZE) -> float:
    """Estimate a transformer layer's FLOPs (24nd² for projections, 4n²d for attention) in token equivalents."""
    return n_tokens + n_tokens * n_tokens / (6 * hidden_size)


def assign_pieces(
    lengths: Sequence[int], capacity: int, hidden_size: int = HIDDEN_SIZE
) -> Iterator[Piece]:
    """Assign documents to the minimum number of sequences that can hold them.

    A document is split only if it fits in no sequence. It then fills the sequence with the most free capacity, and
    the remainder is requeued.
    """
    pending = sorted((-length, document, 0) for document, length in enumerate(lengths))
    capacity_heap = [
        (-capacity, sequence, 0.0)
        for sequence in range(math.ceil(sum(lengths) / capacity))
    ]
    cost_heap: list[tuple[float, int, int]] = []
    while pending:
        neg_length, document, start = heapq.heappop(pending)
        length = -neg_length
        while capacity_heap and -capacity_heap[0][0] >= length:
            neg_free, sequence, cost = heapq.heappop(capacity_heap)
            heapq.heappush(cost_heap, (cost, sequence, neg_free))
        if cost_heap:
            cost, sequence, neg_free = heapq.heappop(cost_heap)
        else:
            neg_free, sequence, cost = heapq.heappop(capacity_heap)
        piece_length = min(length, -neg_free)
        yield Piece(document, start, piece_length, sequence, capacity + neg_free)
        if piece_length < length:
            heapq.heappush(
                pending, (piece_length - length, document, start + piece_length)
            )
        elif piece_length < -neg_free:
            heapq.heappush(
                capacity_heap,
                (
                    neg_free + piece_length,
                    sequence,
                    cost + piece_cost(piece_length, hidden_size),
                ),
            )


class _TextEncoder:
    """Encodes texts word by word, with a bounded cache of encoded words."""

    def __init__(self, vocabulary: Vocabulary):
        self._encode_words = vocabulary.word_encoder()
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def __call__(self, texts: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        words = split_words(texts)
        cached_words = self._words[:_MAX_CACHED_WORDS]
        dict_encoded = pa.concat_arrays(
            [cached_words, words.values]
        ).dictionary_encode()
        new_ids = self._encode_words(dict_encoded.dictionary[len(cached_words) :])
        self._words, self._ids = dict_encoded.dictionary, pa.concat_arrays(
            [self._ids[: len(cached_words)], new_ids]
        )
        ids = self._ids.take(dict_encoded.indices[len(cached_words) :])
        counts = arrays.sum_by_text(
            np.asarray(pc.list_value_length(ids)), np.asarray(words.offsets)
        )
        return np.asarray(ids.flatten()), counts


@dataclass(frozen=True)
class _SequencePacker:
    vocabulary: Vocabulary
    capacity: int
    end_id: int
    hidden_size: int
    pool_bytes: int

    def pack(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _TextEncoder(self.vocabulary)
        next_sequence_id = 0
        for (pool, _), slices in groupby(self._by_round(batches), itemgetter(0)):
            docs = pa.Table.from_batches([batch for _, batch in slices])
            ids, counts = encode(docs["text"])
            ids = np.insert(ids, np.cumsum(counts), self.end_id).astype("<u4")
            counts = counts + 1
            pieces = sorted(
                assign_pieces(counts.tolist(), self.capacity, self.hidden_size)
            )
            document, start, length, sequence, offset = np.array(pieces).T
            first_sequence_id = max(next_sequence_id, pool << _SEQUENCE_BITS)
            next_sequence_id = first_sequence_id + sequence.max() + 1
            yield pa.record_batch(
                {
                    "doc_id": docs["doc_id"].take(document).combine_chunks(),
                    "start": start,
                    "length": length,
                    "doc_tokens": counts[document],
                    "sequence_id": first_sequence_id + sequence,
                    "offset": offset,
                    "ids": arrays.to_binary(ids, length),
                }
            )

    def _by_round(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[tuple[int, int], pa.RecordBatch]]:
        """Yield batch slices keyed by (pool, round). Pools over twice `pool_bytes` are split into multiple rounds."""
        bytes_seen = Counter()
        for batch in batches:
            pools = np.asarray(batch["pool"])
            row_sizes = arrays.byte_lengths(batch["text"]) + ROW_BYTES
            for pool_start, count in zip(*arrays.find_runs(pools)):
                pool = int(pools[pool_start])
                pool_row_sizes = row_sizes[pool_start : pool_start + count]
                rounds = (bytes_seen[pool] + start_offsets(pool_row_sizes)) // (
                    2 * self.pool_bytes
                )
                bytes_seen[pool] += pool_row_sizes.sum()
                for round_start, size in zip(*arrays.find_runs(rounds)):
                    yield (pool, rounds[round_start]), batch.slice(
                        pool_start + round_start, size
                    )


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_OF_DOCUMENT,
    hidden_size: int = HIDDEN_SIZE,
    pool_bytes: int = POOL_BYTES,
) -> DataFrame:
    """Tokenize full texts, append `end_id` to each, and pack them into sequences of at most `capacity` tokens.

    Returns one row per piece: `doc_id`, `start`, `length`, `doc_tokens`, `sequence_id`, `offset`, and `ids` as
    little-endian unsigned 32-bit integers. Unused capacity is less than one sequence per pool. The result is
    independent of row order and cluster configuration. Sequence ids are unique but not consecutive.

    Null or empty text produces only `end_id`. Long texts span sequences. Cost ties go to the lower id. Duplicate
    rows and rows with a null id are all packed. Other columns are ignored, and empty input gives an empty result.
    """
    texts = select_id_and_text(docs)
    n_bytes = texts.agg(
        sum_or_zero(coalesce(octet_length("text"), lit(0)) + ROW_BYTES)
    ).first()[0]
    pooled = texts.withColumn(
        "pool", pmod(xxhash64("doc_id"), lit(max(1, math.ceil(n_bytes / pool_bytes))))
    )
    ordered = pooled.repartition("pool").sortWithinPartitions("pool", "doc_id", "text")
    return ordered.mapInArrow(
        _SequencePacker(vocabulary, capacity, end_id, hidden_size, pool_bytes).pack,
        _PIECES_SCHEMA,
    )
