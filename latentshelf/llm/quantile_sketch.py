"""Mergeable quantile sketches with a relative error bound (DDSketch; Masson, Rim and Lee, 2019).

A sketch is a table of counts `n` per logarithmic `bucket`. Sketches merge by adding counts, so the result does
not depend on partitioning, row order or retries, and a group of any size has at most a few thousand rows.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, isnotnull, log, when

RELATIVE_ERROR = 0.01
MIN_INDEXABLE_VALUE = 1e-6

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
_ZERO_BUCKET = math.floor(math.log(MIN_INDEXABLE_VALUE, _BUCKET_GROWTH_FACTOR))


def build_sketches(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Build a sketch of a non-negative column per group. Nulls are skipped; values below `MIN_INDEXABLE_VALUE` count as 0."""
    bucket = when(
        col(value_col) >= MIN_INDEXABLE_VALUE,
        ceil(log(_BUCKET_GROWTH_FACTOR, value_col)),
    ).otherwise(_ZERO_BUCKET)
    return (
        df.filter(isnotnull(value_col))
        .groupBy(*keys, bucket.alias("bucket"))
        .agg(count("*").alias("n"))
    )


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches with the same `keys` by summing their bucket counts."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("n").alias("n"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return each sketch's count `n` and, per named probability, the smallest value whose CDF is at least that probability."""
    group_window = Window.partitionBy(*keys)
    cdf = sketches.withColumn(
        "reached",
        F.sum("n").over(group_window.orderBy("bucket")) / F.sum("n").over(group_window),
    )
    bucket_value = when(
        col("bucket") > _ZERO_BUCKET,
        2 * F.pow(_BUCKET_GROWTH_FACTOR, col("bucket")) / (_BUCKET_GROWTH_FACTOR + 1),
    ).otherwise(0.0)
    quantiles = (
        F.min(when(col("reached") >= probability, bucket_value)).alias(name)
        for name, probability in probabilities.items()
    )
    return cdf.groupBy(*keys).agg(F.sum("n").alias("n"), *quantiles)
