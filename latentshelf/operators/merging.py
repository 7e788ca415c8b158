"""Latest-record deduplication and upserts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from latentshelf.functions.ratings import has_both_ids
from latentshelf.operators.joins import flag_matched_keys, join_dimension
from latentshelf.sources.schemas import USER_BOOK_KEY
from latentshelf.sources.storage import materialize


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest `order_by` values for each key. Nulls sort lowest.

    Uses an aggregation instead of a window so that each task shuffles only one row for a hot key. The
    remaining columns break ties, making the result independent of input order.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    latest = df.groupBy(*keys).agg(
        F.max(struct(*order_by, *other_cols)).alias("winner")
    )
    return latest.select(*keys, "winner.*").select(*df.columns)


def get_latest_shelf_states(feed: DataFrame) -> DataFrame:
    """Return the latest event for each (user, book) pair, breaking ties by highest event_id."""
    return get_latest_per_key(
        feed.filter(has_both_ids()), USER_BOOK_KEY, ["event_time", "event_id"]
    )


def upsert(target: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert `changes`, which must have one row per non-null key, replacing all matching rows of `target`.

    `origin` marks each row as kept, updated or inserted. Kept rows are not deduplicated.
    """
    changes = materialize(changes)
    unchanged = join_dimension(target, changes.select(*keys), keys, "anti").withColumn(
        "origin", lit("kept")
    )
    origin = when(col("existed"), "updated").otherwise("inserted")
    matched_keys = join_dimension(
        target.select(*keys), changes.select(*keys), keys, "semi"
    )
    upserted = flag_matched_keys(changes, matched_keys, keys, "existed").select(
        *target.columns, origin.alias("origin")
    )
    return unchanged.unionByName(upserted)
