"""Task memory usage does not grow with the number of streamed messages."""

import numpy as np
import pyarrow as pa

from latentshelf.kernels.parcels import pack, run_on_stream

MEGABYTE = 1 << 20
KERNEL_INPUT_SCHEMA = pa.schema(
    {"parcel": pa.binary(), "resident": pa.struct({"id": pa.int64()})}
)


def test_message_batch_is_freed_before_next_batch_is_read():
    message = pack(pa.table({"value": np.zeros(MEGABYTE, np.int8)}))["parcel"][
        0
    ].as_py()
    allocated_bytes = []

    def generate_batches():
        yield pa.record_batch([[None, message], [{"id": 7}, None]], KERNEL_INPUT_SCHEMA)
        for _ in range(3):
            allocated_bytes.append(pa.total_allocated_bytes())
            yield pa.record_batch([[message], [None]], KERNEL_INPUT_SCHEMA)

    def kernel(partition_rows, messages):
        yield partition_rows.to_pylist(), sum(map(len, messages))

    baseline_bytes = pa.total_allocated_bytes()
    assert list(run_on_stream(generate_batches(), kernel)) == [
        ([{"id": 7}], 4 * MEGABYTE)
    ]
    assert max(allocated_bytes) - baseline_bytes < MEGABYTE / 2
