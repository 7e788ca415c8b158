"""Join helpers that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bitwise_not, col, isnotnull, lit
from pyspark.sql.types import StringType


def _encode_join_key(df: DataFrame, key: str) -> Column:
    """Encode a string or integer key one-to-one, so no upstream or downstream shuffle shares its partitioning."""
    return (
        col(key).cast("binary")
        if df.schema[key].dataType == StringType()
        else bitwise_not(key)
    )


def join_dimension(
    facts: DataFrame, dimension: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join `facts`, whose keys may be skewed or null, to a `dimension` with few rows per key.

    Spark broadcasts the dimension if its measured size is small. Otherwise it shuffles both sides
    and adaptive query execution (AQE) splits skewed partitions, but only if no other operator relies
    on either shuffle. This is silently skipped when the dimension was just grouped by the join key, or
    when the result is grouped by it next, which is the usual case here. Joining on an encoded key gives
    the join dedicated shuffles and lets a downstream aggregation use a map-side combine.

    `how` is inner, left, semi or anti. The column order of `facts` is preserved.
    """
    keys = [on] if isinstance(on, str) else list(on)
    encoded_keys = {f"_{key}_code": _encode_join_key(facts, key) for key in keys}
    joined = facts.withColumns(encoded_keys).join(
        dimension.withColumns(encoded_keys).drop(*keys), list(encoded_keys), how
    )
    return joined.drop(*encoded_keys)


def flag_matched_keys(
    facts: DataFrame, lookup: DataFrame, on: str | Sequence[str], output_col: str
) -> DataFrame:
    """Add a boolean column indicating whether each row's key exists in `lookup`."""
    keys = [on] if isinstance(on, str) else list(on)
    flagged_keys = lookup.select(*keys).distinct().withColumn(output_col, lit(True))
    return join_dimension(facts, flagged_keys, keys, "left").withColumn(
        output_col, isnotnull(output_col)
    )


def fill_missing_groups(groups: DataFrame, summary: DataFrame) -> DataFrame:
    """Return one summary row for each row of `groups`, filling the `n_` counts of missing groups with 0."""
    count_cols = [name for name in summary.columns if name.startswith("n_")]
    return groups.join(summary, groups.columns, "left").fillna(0, count_cols)
