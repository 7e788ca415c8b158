"""Share one materialized copy of data across a *bucket*, a bounded group of tasks.

A shuffle writes a row once for every task that needs it, and its files remain until the driver runs garbage
collection. Messages (the `parcel` column) are written once per bucket (the `rack` column) and can be deleted
immediately. The trade-off is that each task scans all messages in its bucket sequentially and filters them.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, monotonically_increasing_id, struct
from pyspark.sql.types import StructType

from latentshelf.kernels.parcels import (
    StreamKernel,
    pack_arrays,
    pack_by_block,
    run_on_stream,
    unpack_all,
)
from latentshelf.sources.storage import drop_intermediates, materialize

MESSAGE_SCHEMA = "rack INT, parcel BINARY"
# Up to this many buckets each scan the input for their blocks. With more, it is scanned once and written by bucket.
SMALL_BUCKET_COUNT = 4

# Spark reads up to a row group at a time, and by default a row group has at least 100 rows, regardless of row size.
_LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "4",
    "parquet.enable.dictionary": "false",
}


def materialize_messages(parcels: DataFrame, *partition_cols: str) -> DataFrame:
    """Materialize `MESSAGE_SCHEMA` rows, partitioned so that each bucket and subgroup can be read independently."""
    return materialize(
        parcels,
        partition_by=["rack", *partition_cols],
        options=_LARGE_ROW_PARQUET_OPTIONS,
    )


@contextmanager
def held(parcels: DataFrame, racks: Sequence[int] = ()) -> Iterator[DataFrame]:
    """Cache `MESSAGE_SCHEMA` rows for the duration of the context instead of materializing them.

    Each bucket listed in `racks` is cached separately so that it can be read independently. Lost partitions
    are recomputed, so the messages should be only one transformation away from materialized tables.
    """
    with ExitStack() as stack:

        def cache(df: DataFrame) -> DataFrame:
            stack.callback(df.persist(StorageLevel.MEMORY_AND_DISK).unpersist)
            return df

        _populate_caches(cache(parcels))
        if racks:
            bucket_dfs = (
                cache(parcels.filter(col("rack") == bucket)).withColumn(
                    "rack", lit(bucket)
                )
                for bucket in racks
            )
            all_messages, parcels = parcels, reduce(DataFrame.union, bucket_dfs)
            _populate_caches(parcels)
            all_messages.unpersist()
        yield parcels


def map_partitions_with_messages(
    bucket_dfs: Iterable[tuple[int, DataFrame]],
    parcels: DataFrame,
    kernel: StreamKernel,
    schema: StructType | str,
) -> DataFrame:
    """For each (bucket, rows), run `kernel` on every partition of the rows with that bucket's messages.

    The partition is held in memory and messages are streamed in arbitrary order. The kernel is skipped if there are none.
    """

    def join_messages(bucket: int, rows: DataFrame) -> DataFrame:
        stream_side = _prepend_null_sentinel(
            parcels.filter(col("rack") == bucket).coalesce(1), col("parcel"), "parcel"
        )
        local_side = _prepend_null_sentinel(
            rows, struct(*rows.columns), "resident"
        ).hint("shuffle_replicate_nl")
        # Each side's null sentinel matches the other side's values, emitting all local rows, then each message once.
        # Join on the flags only: referencing `parcel` would make Spark copy the payload once per local row.
        return stream_side.join(
            local_side, col("has_parcel") + col("has_resident") == 1
        ).select("parcel", "resident")

    joined = reduce(
        DataFrame.union, (join_messages(bucket, rows) for bucket, rows in bucket_dfs)
    )
    return joined.mapInArrow(partial(run_on_stream, kernel=kernel), schema)


@contextmanager
def kept_in_racks(
    rows: DataFrame,
    n_blocks: int,
    blocks_per_rack: int,
    arrange: Callable[[pa.Table], dict[str, np.ndarray]],
) -> Iterator[list[tuple[int, DataFrame]]]:
    """Yield cached (bucket, blocks) pairs for reuse across iterations.

    Each `block` of the rows is converted once by `arrange` and cached as a single `parcel` in its own partition.
    The input may be read multiple times, at any point until the context exits.
    """

    def build_block(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if fragments := list(unpack_all(batches)):
            yield pack_arrays(arrange(pa.Table.from_batches(fragments))).select(
                ["parcel"]
            )

    def serialize_by_block(df: DataFrame) -> DataFrame:
        return df.mapInArrow(
            partial(pack_by_block, blocks_per_rack=blocks_per_rack),
            f"{MESSAGE_SCHEMA}, place INT",
        )

    def cache_bucket_blocks(bucket: int, size: int) -> DataFrame:
        if materialized is None:
            fragments = serialize_by_block(
                rows.filter(f"block DIV {blocks_per_rack} = {bucket}")
            )
        else:
            fragments = materialized.filter(col("rack") == bucket)
        return (
            fragments.repartitionById(size, "place")
            .mapInArrow(build_block, "parcel BINARY")
            .persist()
        )

    bucket_sizes = [
        min(blocks_per_rack, n_blocks - start)
        for start in range(0, n_blocks, blocks_per_rack)
    ]
    materialized = (
        materialize_messages(serialize_by_block(rows))
        if len(bucket_sizes) > SMALL_BUCKET_COUNT
        else None
    )
    bucket_dfs = [
        (bucket, cache_bucket_blocks(bucket, size))
        for bucket, size in enumerate(bucket_sizes)
    ]
    try:
        yield bucket_dfs
    finally:
        for _, blocks in bucket_dfs:
            blocks.unpersist()
        if materialized is not None:
            drop_intermediates(materialized)


def _populate_caches(rows: DataFrame) -> None:
    """Run a no-op write to populate the caches that `rows` reads from."""
    rows.select("rack").write.format("noop").mode("append").save()


def _prepend_null_sentinel(rows: DataFrame, value: Column, name: str) -> DataFrame:
    """Prepend a null sentinel to each partition's values. `has_<name>` is 0 for the sentinel and 1 otherwise."""
    numbered = rows.select(
        value.alias(name), (monotonically_increasing_id() % (1 << 33)).alias("place")
    )
    exploded = numbered.selectExpr(
        name, "explode(IF(place = 0, array(false, true), array(true))) AS is_real"
    )
    return exploded.selectExpr(
        f"IF(is_real, {name}, NULL) AS {name}", f"INT(is_real) AS has_{name}"
    )
