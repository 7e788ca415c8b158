"""Corpus-wide document frequencies for keys too numerous to store as one Spark row each.

A text has about as many shingles as words. Nearly all occur only once, and duplicate detection needs only the
repeated ones. Documents are therefore grouped into blocks. Each block pre-aggregates its key counts and shuffles
them to shards as packed arrays, and the shards respond with the keys that occur in multiple documents.

Fan-in and fan-out are limited to roughly `MAX_PARTNERS`. If there are more shards, keys are routed in multiple
steps, one digit of the shard id at a time, and counts are aggregated at each step. This keeps the arrays large at
any scale and limits skew: a hot key present in every document costs a shard only one entry per sender.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)
from pyspark.sql.types import StructType

from latentshelf.functions.columns import sum_or_zero
from latentshelf.llm.arrays import (
    byte_lengths,
    from_binary,
    find_in_sorted,
    mix64,
    find_runs,
    to_binary,
)
from latentshelf.llm.frames import materialize_and_clean_shuffle, slice_by_text_bytes
from latentshelf.sources.storage import drop_intermediates

BLOCK_BYTES = 4 << 20
KEYS_PER_SHARD = 1 << 20
MAX_PARTNERS = 1 << 15

_PACKET_SCHEMA = "block BIGINT, shard BIGINT, n BIGINT, keys BINARY, counts BINARY"
_RESPONSE_SCHEMA = "block BIGINT, n BIGINT, keys BINARY, counts BINARY"

KeyCounter = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]


def build_packets(
    dest_column: str, destinations: np.ndarray, **columns: np.ndarray
) -> dict[str, pa.Array]:
    """Build one row per destination, with its entry count `n` and each column's entries packed as a binary value."""
    order = np.argsort(destinations, kind="stable")
    starts, lengths = find_runs(destinations[order])
    packed = {
        name: to_binary(values[order], lengths) for name, values in columns.items()
    }
    return {
        dest_column: pa.array(destinations[order[starts]], pa.int64()),
        "n": pa.array(lengths),
        **packed,
    }


def assign_shards(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Hash-partition 64-bit keys evenly across shards."""
    return (mix64(keys) % np.uint64(n_shards)).astype(np.min_scalar_type(n_shards))


def source_blocks(received: pa.Table) -> np.ndarray:
    """Return the source block id of each entry in the received packets."""
    return np.repeat(np.asarray(received["block"]), np.asarray(received["n"]))


def document_counts(answers: pa.Table, keys: np.ndarray) -> np.ndarray:
    """Return each key's document frequency, given one block's rows from `DocumentBlocks.shared_keys`."""
    shared, shared_counts = _sum_counts_by_key(answers)
    found, indices = find_in_sorted(shared, keys)
    counts = np.ones(len(keys), np.int64)
    counts[found] = shared_counts[indices]
    return counts


def _serialize_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for docs in slice_by_text_bytes(batches, block_bytes):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, docs.schema, options=options) as writer:
            writer.write_batch(docs)
        yield pa.record_batch(
            {
                "n_bytes": [byte_lengths(docs["text"]).sum()],
                "docs": [sink.getvalue().to_pybytes()],
            }
        )


def _deserialize_block(docs: pa.BinaryScalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(
        docs.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()


def _sum_counts_by_key(received: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys in the packets and the total count for each."""
    keys = from_binary(received["keys"], np.uint64)
    order = np.argsort(keys)
    starts, _ = find_runs(keys[order])
    counts = np.add.reduceat(
        from_binary(received["counts"], np.uint32)[order], starts, dtype=np.int64
    )
    return keys[order[starts]], counts.clip(max=np.iinfo(np.uint32).max)


def _build_responses(
    received: pa.Table, shared: np.ndarray, counts: np.ndarray
) -> pa.Table:
    """Build a response per sender with the counts of its keys found in `shared`, which must be sorted."""
    keys = from_binary(received["keys"], np.uint64)
    found, indices = find_in_sorted(shared, keys)
    answers = build_packets(
        "block",
        source_blocks(received)[found],
        keys=keys[found],
        counts=counts[indices].astype(np.uint32),
    )
    return pa.table(answers)


def _respond_with_shared_counts(received: pa.Table) -> pa.Table:
    keys, counts = _sum_counts_by_key(received)
    return _build_responses(received, keys[counts > 1], counts[counts > 1])


def _forward_responses(received: pa.Table, answers: pa.Table) -> pa.Table:
    return _build_responses(received, *_sum_counts_by_key(answers))


def _route_packets(
    sender: int, place: int, keys: np.ndarray, counts: np.ndarray, step: int, base: int
) -> pa.RecordBatch:
    """Build packets for the shards whose ids differ from `place` only in digit `step`, set by the key's hash."""
    packets = build_packets(
        "shard",
        assign_shards(keys + np.uint64(step), base),
        keys=keys,
        counts=counts.astype(np.uint32),
    )
    shards = (
        place + (np.asarray(packets["shard"]) - place // base**step % base) * base**step
    )
    return pa.record_batch(
        {"block": np.full(len(shards), sender), **packets, "shard": shards}
    )


def _aggregate_and_forward(packets: DataFrame, step: int, base: int) -> DataFrame:
    def aggregate_and_route(received: pa.Table) -> pa.Table:
        shard = received["shard"][0].as_py()
        return pa.table(
            _route_packets(shard, shard, *_sum_counts_by_key(received), step, base)
        )

    return packets.groupBy("shard").applyInArrow(aggregate_and_route, _PACKET_SCHEMA)


@dataclass(frozen=True)
class DocumentBlocks:
    """Whole documents grouped into compressed blocks, materialized so that block ids are stable across retries."""

    table: DataFrame
    n_blocks: int
    n_bytes: int

    @classmethod
    def of(cls, docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> "DocumentBlocks":
        """Group rows, with all their columns, into blocks of about `block_bytes` of `text`."""
        serialized = docs.mapInArrow(
            lambda batches: _serialize_blocks(batches, block_bytes),
            "n_bytes BIGINT, docs BINARY",
        )
        table = materialize_and_clean_shuffle(
            serialized.withColumn("block", monotonically_increasing_id())
        )
        return cls(table, *table.agg(count("*"), sum_or_zero("n_bytes")).first())

    def shared_keys(self, count_keys: KeyCounter, bytes_per_key: float) -> DataFrame:
        """Return packets of each block's `keys` that occur in multiple documents corpus-wide, with their `counts`.

        `count_keys` returns a block's distinct 64-bit keys and their document frequencies within that block.
        `bytes_per_key` estimates the bytes of text per key and only affects shard sizing.
        """
        n_shards = max(1, math.ceil(self.n_bytes / bytes_per_key / KEYS_PER_SHARD))
        n_steps = max(1, math.ceil(math.log(n_shards, MAX_PARTNERS)))
        base = math.ceil(n_shards ** (1 / n_steps))

        def emit_packets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block_id, start_shard, docs in zip(
                    batch["block"].to_pylist(),
                    batch["place"].to_pylist(),
                    batch["docs"],
                ):
                    yield _route_packets(
                        block_id,
                        start_shard,
                        *count_keys(_deserialize_block(docs)),
                        0,
                        base
                    )

        sharded_blocks = self.table.withColumn(
            "place", pmod(xxhash64("block"), lit(base**n_steps))
        )
        packets = sharded_blocks.mapInArrow(emit_packets, _PACKET_SCHEMA)
        intermediates = []
        for step in range(1, n_steps):
            intermediates.append(materialize_and_clean_shuffle(packets))
            packets = _aggregate_and_forward(intermediates[-1], step, base)
        answers = materialize_and_clean_shuffle(
            packets.groupBy("shard").applyInArrow(
                _respond_with_shared_counts, _RESPONSE_SCHEMA
            )
        )
        for received in reversed(intermediates):
            cogrouped = received.groupBy("shard").cogroup(answers.groupBy("block"))
            answers, previous = (
                materialize_and_clean_shuffle(
                    cogrouped.applyInArrow(_forward_responses, _RESPONSE_SCHEMA)
                ),
                answers,
            )
            drop_intermediates(received, previous)
        return answers

    def revisit(
        self,
        messages: DataFrame,
        func: Callable[[int, pa.RecordBatch, pa.Table], pa.Table],
        schema: StructType | str,
    ) -> DataFrame:
        """Cogroup with `messages` on `block` and call `func` with each block's id, documents and messages."""

        def process_block(block: pa.Table, received: pa.Table) -> pa.Table:
            return func(
                block["block"][0].as_py(),
                _deserialize_block(block["docs"][0]),
                received,
            )

        return (
            self.table.groupBy("block")
            .cogroup(messages.groupBy("block"))
            .applyInArrow(process_block, schema)
        )
