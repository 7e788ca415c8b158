"""Routing queries to catalogue shards and merging the per-shard results.

Nothing is broadcast or collected except one count per shard. Each task holds one shard and a bounded
number of the queries routed to it, so its memory use does not grow with either table. Small shards are
replicated to each of their tasks. Larger shards are written once and streamed by each task.
"""

import math
from collections.abc import Callable, Iterable
from functools import partial, reduce
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    count,
    explode,
    flatten,
    get,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from latentshelf.functions.columns import literal_array, sum_or_zero
from latentshelf.functions.draws import random_bits
from latentshelf.kernels.parcels import pack_by_rack, pack_by_range, pack_in_order
from latentshelf.operators.blocks import Blocks
from latentshelf.operators.racks import (
    MESSAGE_SCHEMA,
    materialize_messages,
    map_partitions_with_messages,
)
from latentshelf.session import get_core_count

VALUES_PER_SHARD = 1 << 23
MATCHES_PER_TASK = 1 << 23
# Shards above the first size are streamed. They can be as large as the second, since a task holds one batch at a time.
MIN_STREAMED_VALUES = 1 << 20
VALUES_PER_STREAMED_SHARD = 1 << 29
MATCHES_PER_STREAMING_TASK = 1 << 21
MAX_QUERIES_PER_TASK = 1 << 16
MIN_QUERIES_PER_TASK = 128
# Maximum fan-out per task when replicating an item, and approximate maximum fan-in per row when merging results.
BRANCHING = 32
# Number of tasks that sort a shard for ordered streaming.
TIERS_PER_SHARD = 16

SearchKernel = Callable[
    [pa.Table, pa.Table | Iterable[pa.Table], int], Iterable[pa.RecordBatch]
]


def items_per_shard(length: int) -> int:
    """Return the number of vectors of dimension `length` that fit in a shard."""
    return VALUES_PER_SHARD // max(length, 1)


def items_per_streamed_shard(length: int) -> int:
    """Return the number of vectors of dimension `length` that fit in a streamed shard."""
    return VALUES_PER_STREAMED_SHARD // max(length, 1)


def should_stream_shard(n_items: int, length: int) -> bool:
    """Return whether a shard of `n_items` vectors is too large to replicate to every task."""
    return n_items * length > MIN_STREAMED_VALUES


def as_queries(rows: DataFrame) -> DataFrame:
    """Select (query_id, features). The id is an integer, or a struct of fields to pass through to the results."""
    query_id = col(rows.columns[0])
    is_struct = isinstance(rows.schema[0].dataType, StructType)
    return rows.select(
        (query_id if is_struct else query_id.cast("bigint")).alias("query_id"),
        "features",
    )


def limit_duplicate_vectors(items: DataFrame, k: int) -> DataFrame:
    """Keep the k lowest item ids per distinct vector, since the rest can never rank in the top k.

    Spark also applies the limit before the shuffle, so a heavily duplicated vector does not skew one task.
    Vectors are compared by a 128-bit hash, which sorts much faster than arrays.
    """
    vector_window = Window.partitionBy(
        *(random_bits("copies", seed, "features") for seed in (0, 1))
    )
    duplicate_rank = row_number().over(vector_window.orderBy(items.columns[0]))
    return (
        items.withColumn("_copy_no", duplicate_rank)
        .filter(col("_copy_no") <= k)
        .drop("_copy_no")
    )


def matches_type(shards: DataFrame) -> ArrayType:
    """Return the type of the `matches` array: structs of item id, score and any pass-through fields."""
    item_id, *extra_fields = (
        StructField(field.name, field.dataType)
        for field in shards.schema["item"].dataType
    )
    return ArrayType(
        StructType([item_id, StructField("score", DoubleType()), *extra_fields])
    )


def search_shards(
    requests: DataFrame,
    shards: DataFrame,
    kernel: SearchKernel,
    k: int,
    streamed: bool = False,
    sort_key: Column | None = None,
    most_copies: int | None = None,
) -> DataFrame:
    """Run each (query_id, shard) request against the `item` rows of that shard.

    Returns (query_id, matches, n_scored) per request. A hot shard is salted into as many buckets as its
    load requires, and its items are replicated to each bucket. Every k `banned` ids count as one extra request.
    If `streamed`, the buckets read one shared copy instead, which the kernel receives as an iterable of tables. These
    normally follow `sort_key`, which may speed up the kernel but must not change its results. During the sort,
    duplicate vectors beyond the `most_copies` lowest ids may be dropped.
    """
    if k < 1:
        raise ValueError(f"a list needs at least one place, not {k}")
    n_excluded = (
        sum_or_zero(array_size("banned")) if "banned" in requests.columns else lit(0)
    )
    shard_load = dict(
        requests.groupBy("shard").agg(count("*") + n_excluded / k).collect()
    )
    load_per_core = max(
        MIN_QUERIES_PER_TASK,
        math.ceil(sum(shard_load.values()) / get_core_count(shards.sparkSession)),
    )
    max_matches = MATCHES_PER_STREAMING_TASK if streamed else MATCHES_PER_TASK
    load_per_task = min(load_per_core, MAX_QUERIES_PER_TASK, math.ceil(max_matches / k))
    bucket_counts = [
        math.ceil(shard_load.get(shard, 0) / load_per_task)
        for shard in range(max(shard_load, default=0) + 1)
    ]
    n_buckets = get(literal_array(bucket_counts, "int"), "shard")
    first_block = get(
        literal_array(accumulate(bucket_counts, initial=0), "int"), "shard"
    )

    result_schema = StructType().add("query_id", requests.schema["query_id"].dataType)
    result_schema = result_schema.add("matches", matches_type(shards)).add(
        "n_scored", "long"
    )
    salt = pmod(xxhash64("query_id"), n_buckets).cast("int")
    if streamed:
        messages = _materialize_shards(
            shards.withColumnRenamed("shard", "rack"),
            len(bucket_counts),
            sort_key,
            most_copies,
        )
        requests_by_shard = (
            (
                shard,
                requests.filter(col("shard") == shard).repartitionById(max(n, 1), salt),
            )
            for shard, n in enumerate(bucket_counts)
            if n or not shard_load
        )
        return map_partitions_with_messages(
            requests_by_shard, messages, partial(kernel, k=k), result_schema
        )
    salted_requests = requests.withColumn("block", first_block + salt)
    requested_items = shards.filter(n_buckets > 0).withColumns(
        {"block": first_block, "last_block": first_block + n_buckets - 1}
    )
    return Blocks(salted_requests, sum(bucket_counts)).apply(
        _replicate_to_blocks(requested_items, bucket_counts),
        partial(kernel, k=k),
        result_schema,
    )


def _materialize_shards(
    items: DataFrame, n_shards: int, sort_key: Column | None, most_copies: int | None
) -> DataFrame:
    """Materialize the first `n_shards` shards as messages. With `sort_key`, write sorted tiers and read them in order."""
    if sort_key is None:
        return materialize_messages(items.mapInArrow(pack_by_rack, MESSAGE_SCHEMA))
    n_ranges = TIERS_PER_SHARD * n_shards
    keyed_items = items.filter(col("rack") < n_shards).withColumns(
        {"key": sort_key, "draw": xxhash64("item")}
    )
    bounds = keyed_items.approxQuantile(
        "key", [i / n_ranges for i in range(1, n_ranges)], 0.1 / n_ranges
    )
    range_partitioned = keyed_items.mapInArrow(
        partial(pack_by_range, bounds=bounds), MESSAGE_SCHEMA
    ).repartitionById(n_ranges, "rack")
    sorted_messages = range_partitioned.mapInArrow(
        partial(pack_in_order, most_copies=most_copies), MESSAGE_SCHEMA
    )
    messages = materialize_messages(
        sorted_messages.withColumn(
            "tier", (spark_partition_id() / n_shards).cast("int")
        ),
        "tier",
    )
    return reduce(
        DataFrame.union,
        (messages.filter(col("tier") == tier) for tier in range(TIERS_PER_SHARD)),
    )


def _replicate_to_blocks(items: DataFrame, bucket_counts: list[int]) -> DataFrame:
    """Replicate each item to every block from its `block` to its `last_block`.

    Replication fans out in stages, as a tree, so the single task that reads a shard does not write every replica.
    """
    stride = 1
    while stride * BRANCHING < max(bucket_counts):
        stride *= BRANCHING
    while stride:
        items = items.withColumn(
            "block", explode(sequence("block", "last_block", lit(stride)))
        )
        if stride > 1:
            branches = items.withColumn(
                "last_block", least("last_block", col("block") + (stride - 1))
            )
            items = branches.repartition(
                math.ceil(sum(bucket_counts) / stride), "block", "item"
            )
        stride //= BRANCHING
    return items.drop("last_block")


def merge_top_k(results: DataFrame, n_shards: int, k: int) -> DataFrame:
    """Merge each query's per-shard results into its top k, using tree aggregation to limit the lists per row."""
    sortable_matches = transform(
        flatten(collect_list("matches")),
        lambda match: struct(-match["score"], match.alias("match")),
    )
    agg_exprs = [
        F.slice(sort_array(sortable_matches), 1, k)["match"].alias("matches"),
        F.sum("n_scored").alias("n_scored"),
    ]
    n_lists = n_shards
    while n_lists > 1:
        n_lists = math.ceil(n_lists / BRANCHING)
        bucket = pmod(xxhash64(get("matches", 0)), lit(n_lists))
        results = (
            results.groupBy("query_id", bucket.alias("part"))
            .agg(*agg_exprs)
            .drop("part")
        )
    return results
