"""Column expressions for shelf rows and predictions."""

from pyspark.sql import Column
from pyspark.sql.functions import avg, col, isnotnull, lit, sqrt, stack

from latentshelf.functions.columns import as_column


def is_rated() -> Column:
    """Check whether a row has a rating. A rating of 0 means shelved but not rated."""
    return col("rating") != 0


def has_both_ids() -> Column:
    """Check whether `user_id` and `book_id` are both non-null."""
    return isnotnull("user_id") & isnotnull("book_id")


def explode_user_and_book() -> Column:
    """Unpivot each row into two (side, entity_id) rows, one for the user and one for the book."""
    return stack(lit(2), lit("user"), "user_id", lit("book"), "book_id").alias(
        "side", "entity_id"
    )


def whole_stars(score: Column | str) -> Column:
    """Round a score half up to an integer rating, without clipping it to the rating scale.

    Subtracting two truncated values is exact and avoids the decimal that `F.round()` allocates per value.
    """
    return (
        (as_column(score) * 2).cast("bigint") - as_column(score).cast("bigint")
    ).cast("int")


def rmse(prediction: Column | str = "prediction") -> Column:
    """Compute the root mean squared error against `rating`, aggregated over rows with a non-null prediction."""
    error = col("rating") - as_column(prediction).cast("double")
    return sqrt(avg(error * error))
