"""Infer latent vectors for cold-start books from their genres or metadata.

Both methods use attribute-to-feature mapping, following Gantner et al. (2010).
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, when, zip_with

from latentshelf.functions.columns import literal_array
from latentshelf.functions.vectors import elementwise, weighted_mean_vector
from latentshelf.models.ridge import TOLERANCE, fit_ridge_effects, sum_effects
from latentshelf.operators.genres import with_genre_shares
from latentshelf.operators.joins import join_dimension
from latentshelf.sources.storage import drop_intermediates, materialize

RIDGE_PENALTY = 4.0

_INTERCEPT = "intercept"


def infer_vectors_from_genres(
    books: DataFrame, known_vectors: DataFrame, weights: DataFrame, rank: int
) -> DataFrame:
    """Add `n_genres` and `features` inferred from `known_vectors` to `books`, which must be distinct.

    A genre's vector is the mean of its books' known vectors, weighted by genre share. Each book gets the
    vote-weighted mean of its genre vectors, falling back to the mean of all known vectors if it has none.
    """
    book_genres = with_genre_shares(weights).join(known_vectors, "book_id")
    genre_vectors = book_genres.groupBy("genre").agg(
        weighted_mean_vector("features", rank, "genre_share").alias("features")
    )
    inferred = (
        join_dimension(weights.join(books, "book_id", "semi"), genre_vectors, "genre")
        .groupBy("book_id")
        .agg(
            count("*").cast("int").alias("n_genres"),
            weighted_mean_vector("features", rank, "votes").alias("features"),
        )
    )
    global_mean = known_vectors.agg(weighted_mean_vector("features", rank)).scalar()
    return (
        books.join(inferred, "book_id", "left")
        .fillna(0, "n_genres")
        .withColumn("features", coalesce("features", global_mean))
    )


def with_fallback_vectors(
    books: DataFrame, known_vectors: DataFrame, weights: DataFrame, rank: int
) -> DataFrame:
    """Return (book_id, features, vector_source) for all `known_vectors`, plus inferred vectors for cold-start `books`."""
    cold_books = (
        books.select("book_id").distinct().join(known_vectors, "book_id", "anti")
    )
    source = when(col("n_genres") > 0, "genres").otherwise("mean")
    inferred = infer_vectors_from_genres(
        cold_books, known_vectors, weights, rank
    ).select("book_id", "features", source)
    return known_vectors.select(
        "book_id", "features", lit("stored").alias("vector_source")
    ).union(inferred)


def infer_vectors_from_metadata(
    books: DataFrame,
    known_vectors: DataFrame,
    features: DataFrame,
    rank: int,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Predict non-negative vectors for `books`, which must be distinct, using a model fitted on `known_vectors`.

    Each vector is a sum of effects, one per sparse feature. All features, from genres to individual authors, are
    fitted jointly in a single ridge regression with an unpenalized intercept.
    """
    all_book_ids = (
        books.select("book_id").union(known_vectors.select("book_id")).distinct()
    )
    features = materialize(
        features.union(all_book_ids.select("book_id", lit(_INTERCEPT), lit(1.0)))
    )
    train_features = materialize(features.join(known_vectors, "book_id", "semi"))
    mean = literal_array(
        known_vectors.agg(weighted_mean_vector("features", rank)).first()[0]
        or [0.0] * rank,
        "double",
    )
    targets = known_vectors.select(
        "book_id", zip_with("features", mean, lambda x, mu: x - mu).alias("vector")
    )
    penalty = when(col("feature_name") == _INTERCEPT, 0.0).otherwise(RIDGE_PENALTY)
    effects = fit_ridge_effects(train_features, targets, rank, penalty, tolerance)
    drop_intermediates(train_features)

    predicted = books.join(
        sum_effects(features.join(books, "book_id", "semi"), effects, rank),
        "book_id",
        "left",
    )
    clipped = elementwise("greatest(vector[{i}] + mean[{i}], 0)", rank)
    return predicted.withColumn("mean", mean).select(
        *books.columns, clipped.alias("features")
    )
