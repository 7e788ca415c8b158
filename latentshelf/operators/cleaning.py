"""Filters and data quality checks that prepare shelf interactions for modelling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    isnotnull,
    isnull,
    when,
)

from latentshelf import defaults
from latentshelf.functions.columns import any_of, sum_or_zero
from latentshelf.functions.ratings import has_both_ids, is_rated
from latentshelf.operators.joins import join_dimension
from latentshelf.sources.schemas import USER_BOOK_KEY, SHELF_COLUMNS


def drop_unrated(df: DataFrame) -> DataFrame:
    """Drop rows whose rating is 0 or null. All other ratings are kept, even if out of range."""
    return df.filter(is_rated())


def select_rating_triples(df: DataFrame) -> DataFrame:
    """Select (user_id, book_id, rating) from rated rows that have both IDs. Duplicates are kept."""
    return df.filter(is_rated() & has_both_ids()).select(*USER_BOOK_KEY, "rating")


def get_distinct_rated_events(events: DataFrame, *extra_cols: str) -> DataFrame:
    """Return distinct (event_id, user_id, book_id, rating, *extra_cols) for rated events that have both IDs."""
    return (
        events.filter(is_rated() & has_both_ids())
        .select("event_id", *USER_BOOK_KEY, "rating", *extra_cols)
        .distinct()
    )


def active_users(df: DataFrame, min_rows: int = defaults.MIN_RATINGS) -> DataFrame:
    """Return (user_id, n_rows) for users with at least `min_rows` rows."""
    counts = (
        df.filter(isnotnull("user_id"))
        .groupBy("user_id")
        .agg(count("*").alias("n_rows"))
    )
    return counts.filter(col("n_rows") >= min_rows)


def keep_active_users(df: DataFrame, min_rows: int = defaults.MIN_RATINGS) -> DataFrame:
    """Keep all rows for users with at least `min_rows` rows."""
    return join_dimension(df, active_users(df, min_rows), "user_id", "semi")


def clean_ratings(
    interactions: DataFrame, min_rows: int = defaults.MIN_RATINGS
) -> DataFrame:
    """Return the rating triples of active users, used to train the rating models."""
    return keep_active_users(select_rating_triples(interactions), min_rows)


def _build_quality_checks() -> dict[str, Column]:
    invalid_flags = (
        isnull(flag) | ~col(flag).isin(0, 1) for flag in ("is_read", "is_reviewed")
    )
    return {
        "null_user": isnull("user_id"),
        "null_book": isnull("book_id"),
        "null_rating": isnull("rating"),
        "rating_out_of_range": isnotnull("rating") & ~col("rating").between(0, 5),
        "bad_flag": any_of(invalid_flags),
    }


def split_valid_and_invalid(interactions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into (valid, invalid), adding a `failed_checks` array to the invalid rows."""
    checks = _build_quality_checks()
    is_invalid = any_of(checks.values())
    failed_checks = array_compact(
        array(*(when(condition, name) for name, condition in checks.items()))
    )
    return interactions.filter(~is_invalid), interactions.filter(is_invalid).withColumn(
        "failed_checks", failed_checks
    )


def count_check_failures(interactions: DataFrame) -> DataFrame:
    """Count failing rows per check, including duplicates, in one scan. Return (check_name, n_rows, n_total)."""
    checks = _build_quality_checks()
    checks["quarantined"] = any_of(checks.values())
    distinct_rows = interactions.groupBy(*SHELF_COLUMNS).agg(count("*").alias("copies"))
    pair_counts = distinct_rows.groupBy(*USER_BOOK_KEY).agg(
        *(
            sum_or_zero("copies", condition).alias(name)
            for name, condition in checks.items()
        ),
        F.sum(col("copies") - 1).alias("repeated_row"),
        when(has_both_ids(), F.sum("copies") - 1).alias("repeated_pair"),
        F.sum("copies").alias("n_total"),
    )
    check_names = [*checks, "repeated_row", "repeated_pair"]
    totals = pair_counts.agg(
        *(sum_or_zero(name).alias(name) for name in [*check_names, "n_total"])
    )
    return totals.unpivot("n_total", check_names, "check_name", "n_rows").select(
        "check_name", "n_rows", "n_total"
    )
