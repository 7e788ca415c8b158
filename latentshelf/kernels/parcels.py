"""Serialize small Arrow tables as binary payloads that Spark can shuffle without per-row processing.

The `parcel` column holds the payload, and the `rack` column identifies its target partition.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa

from latentshelf.kernels.arrays import start_offsets, to_matrix, to_vectors

PARCEL_BYTES = 1 << 20

_SORT_BUFFER_BYTES = 16 << 20

StreamKernel = Callable[[pa.Table, Iterator[pa.Table]], Iterable[pa.RecordBatch]]


def pack(
    table: pa.Table, partition_id: int = 0, compression: str | None = None
) -> pa.RecordBatch:
    """Serialize a table to a single (rack, parcel) row using Arrow IPC."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(
        sink, table.schema, options=pa.ipc.IpcWriteOptions(compression=compression)
    ) as writer:
        writer.write_table(table)
    return pa.record_batch(
        {
            "rack": pa.array([partition_id], pa.int32()),
            "parcel": [sink.getvalue().to_pybytes()],
        }
    )


def pack_rows(table: pa.Table, partition_id: int) -> Iterator[pa.RecordBatch]:
    """Serialize a table into payloads of about `PARCEL_BYTES` each."""
    chunk_size = max(1, len(table) * PARCEL_BYTES // max(1, table.nbytes))
    return (
        pack(table.slice(start, chunk_size), partition_id)
        for start in range(0, len(table), chunk_size)
    )


def pack_by_rack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize a partition's rows into payloads grouped by their `rack` column."""
    for batch in batches:
        partition_ids = batch["rack"].to_numpy()
        for partition_id in np.unique(partition_ids):
            yield from pack_rows(
                pa.table(batch)
                .drop_columns("rack")
                .filter(partition_ids == partition_id),
                partition_id,
            )


def pack_by_range(
    batches: Iterable[pa.RecordBatch], bounds: list[float]
) -> Iterator[pa.RecordBatch]:
    """Range-partition rows by `key` and serialize them, using `draw` as a salt to spread hot keys across ranges."""
    for table in coalesce_tables(map(pa.table, batches), _SORT_BUFFER_BYTES):
        first, last = (
            np.searchsorted(bounds, table["key"].to_numpy(), side)
            for side in ("left", "right")
        )
        partition_ids = first + table["draw"].to_numpy() % (last - first + 1)
        for partition_id in np.unique(partition_ids):
            yield from pack_rows(
                table.drop_columns("draw").filter(partition_ids == partition_id),
                partition_id,
            )


def pack_in_order(
    batches: Iterable[pa.RecordBatch], most_copies: int | None = None
) -> Iterator[pa.RecordBatch]:
    """Deserialize one range partition, sort its items by `key` and reserialize them by `rack`.

    If `most_copies` is set, keep at most that many items with the same key and vector, preferring the lowest ids.
    """
    if item_batches := list(unpack_all(batches)):
        items = pa.Table.from_batches(item_batches).sort_by("key")
        if most_copies:
            items = _drop_excess_duplicates(items, most_copies)
        yield from pack_by_rack(items.drop_columns("key").to_batches())


def _drop_excess_duplicates(items: pa.Table, most_copies: int) -> pa.Table:
    _, key_indices, key_counts = np.unique(
        items["key"].to_numpy(), return_inverse=True, return_counts=True
    )
    hot_key_rows = np.flatnonzero(key_counts[key_indices] > most_copies)
    if not len(hot_key_rows):
        return items
    hot_key_rows = hot_key_rows[
        np.argsort(items["item"].take(hot_key_rows).combine_chunks().field(0))
    ]
    vectors = to_matrix(items["features"].take(hot_key_rows), None)
    vector_bytes = vectors.view(f"V{vectors[0].nbytes}").ravel()
    _, vector_indices, counts = np.unique(
        vector_bytes, return_inverse=True, return_counts=True
    )
    duplicate_ranks = np.zeros(len(items), int)
    duplicate_ranks[hot_key_rows[np.argsort(vector_indices, kind="stable")]] = (
        np.arange(len(hot_key_rows)) - start_offsets(counts).repeat(counts)
    )
    return items.filter(duplicate_ranks < most_copies)


def pack_by_block(
    batches: Iterable[pa.RecordBatch], blocks_per_rack: int
) -> Iterator[pa.RecordBatch]:
    """Serialize rows into compressed payloads by `block`. `place` is the block's index within its target partition."""
    for table in coalesce_tables(map(pa.table, batches), _SORT_BUFFER_BYTES):
        table, start = table.sort_by("block"), 0
        for block, size in zip(
            *np.unique(table["block"].to_numpy(), return_counts=True)
        ):
            partition_id, block_offset = divmod(int(block), blocks_per_rack)
            yield pack(table.slice(start, size), partition_id, "zstd").append_column(
                "place", pa.array([block_offset], pa.int32())
            )
            start += size


def pack_arrays(
    arrays: Mapping[str, np.ndarray], partition_id: int = 0
) -> pa.RecordBatch:
    """Serialize named arrays, which may differ in length, into one compressed payload."""
    return pack(
        pa.table({name: to_vectors(values[None]) for name, values in arrays.items()}),
        partition_id,
        "lz4",
    )


def unpack(payload: pa.BinaryScalar) -> pa.Table:
    """Deserialize a table. The payload is copied so that the values are aligned and outlive the source batch."""
    return pa.ipc.open_stream(payload.as_py()).read_all()


def arrays_of(table: pa.Table) -> dict[str, np.ndarray]:
    """Extract the named arrays from a deserialized `pack_arrays` payload."""
    return {name: table[name][0].values.to_numpy() for name in table.column_names}


def unpack_all(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deserialize every payload in a partition into record batches."""
    return (
        rows
        for batch in batches
        for payload in batch["parcel"]
        for rows in unpack(payload).to_batches()
    )


def coalesce_tables(
    tables: Iterable[pa.Table], target_bytes: int
) -> Iterator[pa.Table]:
    """Concatenate small tables into tables of about `target_bytes`. The last may be smaller."""
    buffer, buffered_bytes = [], 0
    for table in filter(len, tables):
        buffer.append(table)
        buffered_bytes += table.nbytes
        if buffered_bytes >= target_bytes:
            yield pa.concat_tables(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_tables(buffer)


def run_on_stream(
    batches: Iterable[pa.RecordBatch], kernel: StreamKernel
) -> Iterator[pa.RecordBatch]:
    """Buffer a task's `resident` rows, which must come first, then run `kernel` on them and the streamed payloads."""
    batches, resident_batches = iter(batches), []

    def stream_tables() -> Iterator[pa.Table]:
        # A batch holds many payloads, so release it before reading the next one.
        nonlocal batch
        while batch is not None:
            yield from (
                unpack(payload) for payload in batch["parcel"] if payload.is_valid
            )
            batch = None
            batch = next(batches, None)

    for batch in batches:
        resident_batches.append(
            pa.RecordBatch.from_struct_array(batch["resident"].drop_null())
        )
        if batch["parcel"].null_count < len(batch):
            yield from kernel(pa.Table.from_batches(resident_batches), stream_tables())
