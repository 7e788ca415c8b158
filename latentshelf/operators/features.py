"""Encode catalogue metadata as sparse features in long format: (book_id, feature_name, feature_value)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    avg,
    broadcast,
    coalesce,
    col,
    concat,
    explode,
    floor,
    lit,
    log2,
    nullif,
    stddev_pop,
    transform,
    trim,
    try_divide,
)

from latentshelf.functions.columns import ascii_lower
from latentshelf.operators.genres import with_genre_shares

CATEGORY_COLUMNS = ("publisher", "language_code", "book_format")
NUMERIC_COLUMNS = ("num_pages", "publication_year")


def catalogue(books: DataFrame, book_map: DataFrame) -> DataFrame:
    """Deduplicate the book attributes and inner-join them to `book_map`."""
    attributes = books.select(
        "book_key", "author_keys", *CATEGORY_COLUMNS, *NUMERIC_COLUMNS
    ).distinct()
    return attributes.join(book_map, "book_key")


def _one_hot_encode(books: DataFrame, labels: Column) -> DataFrame:
    feature_name = explode(array_distinct(array_compact(labels)))
    return books.select(
        "book_id", feature_name.alias("feature_name"), lit(1.0).alias("feature_value")
    )


def _build_category_label(column: str, value: Column) -> Column:
    return concat(lit(f"{column}="), nullif(ascii_lower(trim(value)), lit("")))


def _build_category_labels() -> Column:
    author_labels = transform(
        coalesce("author_keys", array()),
        lambda key: _build_category_label("author_keys", key),
    )
    return concat(
        array(*(_build_category_label(name, col(name)) for name in CATEGORY_COLUMNS)),
        author_labels,
    )


def encode_categorical_features(books: DataFrame) -> DataFrame:
    """One-hot encode trimmed, lower-cased categories and authors as `column=value` features."""
    return _one_hot_encode(books, _build_category_labels())


def standardise_numeric_features(books: DataFrame) -> DataFrame:
    """Return z-scores for the positive values of each numeric column, or 0 if those values are all equal."""
    values = books.unpivot(
        "book_id", list(NUMERIC_COLUMNS), "feature_name", "value"
    ).filter(col("value") > 0)
    column_stats = values.groupBy("feature_name").agg(
        avg("value").alias("mean"), stddev_pop("value").alias("spread")
    )
    z_score = coalesce(try_divide(col("value") - col("mean"), "spread"), lit(0.0))
    return values.join(broadcast(column_stats), "feature_name").select(
        "book_id", "feature_name", z_score.alias("feature_value")
    )


def build_metadata_features(books: DataFrame, genre_weights: DataFrame) -> DataFrame:
    """Build features that depend only on each book's own rows: categories, page count, decade and genre shares.

    Numeric values are binned rather than scaled, so an outlier such as a mistyped year has limited effect on a linear model.
    """
    bin_labels = array(
        concat(lit("page_doublings="), floor(log2("num_pages"))),
        concat(lit("decade="), floor(col("publication_year") / 10)),
    )
    genre_features = with_genre_shares(genre_weights).select(
        "book_id", concat(lit("genre="), "genre"), "genre_share"
    )
    return _one_hot_encode(books, concat(_build_category_labels(), bin_labels)).union(
        genre_features
    )
