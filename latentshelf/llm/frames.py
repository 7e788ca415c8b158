"""DataFrame helpers for mapping functions over text batches and materializing intermediate results."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from latentshelf.llm.arrays import byte_lengths, weighted_slices
from latentshelf.sources.storage import materialize

SLICE_BYTES = 1 << 20
# Per-row overhead added to the text size, so that slices of empty texts are also bounded.
ROW_BYTES = 64

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    weights: Callable[[pa.RecordBatch], np.ndarray],
    limit: int,
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with a total row weight of about `limit` to bound memory usage.

    Python workers are reused across tasks, so Arrow's unused pool memory is released at the end.
    """
    for batch in batches:
        for row_slice in weighted_slices(weights(batch), limit):
            yield batch[row_slice]
    pa.default_memory_pool().release_unused()


def slice_by_text_bytes(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about `limit` bytes of `text`."""
    return slice_batches(
        batches, lambda batch: byte_lengths(batch["text"]) + ROW_BYTES, limit
    )


def select_id_and_text(docs: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select only `doc_id`, `text` and `extra_columns` to avoid name collisions with an operator's own columns."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        col("text").cast("string").alias("text"),
        *extra_columns
    )


def map_texts(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], Mapping[str, Any]],
    added_ddl: str,
    keep_columns: Sequence[str],
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `func` to each batch slice to compute the columns declared in `added_ddl`, without a shuffle.

    The result has one row per input row, with `keep_columns` followed by the added columns. An added column
    replaces an input column of the same name.
    """
    added_schema = StructType.fromDDL(added_ddl)
    arrow_schema = to_arrow_schema(added_schema)
    passthrough = [
        name for name in keep_columns if name.lower() not in added_schema.names
    ]

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_by_text_bytes(batches, slice_bytes):
            values = func(batch)
            computed = {
                field.name: pa.array(values[field.name], field.type)
                for field in arrow_schema
            }
            yield pa.record_batch(
                {name: batch[name] for name in passthrough} | computed
            )

    return rows.mapInArrow(
        process_batches,
        StructType([*(rows.schema[name] for name in passthrough), *added_schema]),
    )


def materialize_and_clean_shuffle(rows: DataFrame) -> DataFrame:
    """Materialize `rows` to shared storage and delete the shuffle files without waiting for garbage collection."""
    conf = rows.sparkSession.conf
    original_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(rows)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, original_value)
