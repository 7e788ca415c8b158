"""Distributed row numbering that avoids a single-task bottleneck on a table, user or group of duplicates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
    when,
)

from latentshelf.functions.columns import literal_array
from latentshelf.session import get_core_count
from latentshelf.sources.storage import materialize

DUPLICATES_PER_CHUNK = 1_000_000


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str = "row_num",
    within: str | None = None,
) -> DataFrame:
    """Assign row numbers from 1, without gaps, in the given order. Tied rows get consecutive numbers.

    `within` optionally names a low-cardinality column; numbering restarts for each of its values.

    Rows are range-partitioned, then sorted and numbered within each partition. The input partition id
    breaks ties, so even a large group of equal rows spans many partitions. The sorted rows are
    materialized because Spark resamples range boundaries on each evaluation. Only partition statistics
    are collected to the driver: one row per partition and group.
    """
    group_col = col(within) if within else lit("")
    sort_keys = [within, *order_by] if within else list(order_by)
    sorted_df = materialize(
        df.withColumn("_source", spark_partition_id())
        .repartitionByRange(*sort_keys, "_source")
        .sortWithinPartitions(*sort_keys)
        .drop("_source")
        .withColumns(
            {"_range": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
    )
    partition_stats = (
        sorted_df.groupBy("_range", group_col)
        .agg(F.min("_place").alias("first"), count("*"))
        .collect()
    )

    partition_offsets = {}
    group_offsets = {}
    rows_before = 0
    for partition_id, group_value, first_row_id, n_rows in sorted(
        partition_stats, key=lambda row: row.first
    ):
        partition_offsets.setdefault(partition_id, rows_before - first_row_id)
        group_offsets.setdefault(group_value, rows_before)
        rows_before += n_rows
    offsets = [
        partition_offsets.get(partition_id, 0)
        for partition_id in range(max(partition_offsets, default=0) + 1)
    ]
    global_index = col("_place") + literal_array(offsets, "bigint")[col("_range")]
    group_starts = (
        when(group_col.eqNullSafe(value), offset)
        for value, offset in group_offsets.items()
    )
    return sorted_df.select(
        *df.columns,
        (global_index - coalesce(*group_starts, lit(0)) + 1).alias(output_col),
    )


def number_duplicates(
    df: DataFrame, output_col: str = "copy_no", chunk: int = DUPLICATES_PER_CHUNK
) -> DataFrame:
    """Number the duplicates of each row from 1, giving every row a unique key independent of input order.

    Duplicates are counted before the shuffle and exploded again after it. A row with more than
    `chunk` duplicates is exploded across multiple tasks, one chunk at a time.
    """
    duplicate_counts = df.groupBy(*df.columns).agg(count("*").alias("_copies"))
    chunks = duplicate_counts.withColumn(
        "_first", explode(sequence(lit(1), "_copies", lit(chunk)))
    )
    is_skewed = col("_copies") > chunk
    skewed_chunks = chunks.filter(is_skewed).repartition(
        get_core_count(df.sparkSession), *df.columns, "_first"
    )
    chunk_end = least("_copies", col("_first") + (chunk - 1))
    return (
        chunks.filter(~is_skewed)
        .unionByName(skewed_chunks)
        .select(*df.columns, explode(sequence("_first", chunk_end)).alias(output_col))
    )
