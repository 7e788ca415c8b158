"""Queries that derive features, user profiles and cold-start book vectors from genres and catalogue data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latentshelf import defaults
from latentshelf.functions.vectors import dot
from latentshelf.models.cold_start import (
    infer_vectors_from_genres,
    infer_vectors_from_metadata,
    with_fallback_vectors,
)
from latentshelf.operators.features import (
    encode_categorical_features,
    standardise_numeric_features,
)
from latentshelf.operators.genres import build_user_genre_profiles, with_genre_shares
from latentshelf.operators.joins import join_dimension
from latentshelf.plans.inputs import DataFolder
from latentshelf.sources.storage import Workspace


def genre_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise genre votes into shares that sum to 1 per book, and flag each book's main genre."""
    return with_genre_shares(DataFolder(spark, data_dir).genre_weights())


def book_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the catalogue as sparse one-hot and standardised features."""
    books = DataFolder(spark, data_dir).catalogue()
    return encode_categorical_features(books).unionByName(
        standardise_numeric_features(books)
    )


def user_genre_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each user's genre profile: the weighted share of their ratings and mean rating per genre."""
    data = DataFolder(spark, data_dir)
    return build_user_genre_profiles(data.training_ratings(), data.genre_weights())


def infer_cold_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a vector from genre centroids for each mapped book missing from the stored model."""
    data = DataFolder(spark, data_dir)
    model = data.model()
    cold_books = (
        data.table("book_id_map").select("book_id").join(model.books, "book_id", "anti")
    )
    return infer_vectors_from_genres(
        cold_books, model.books, data.genre_weights(), model.rank
    )


def predict_with_cold_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict all held-out ratings of known users, falling back to genre-based vectors for cold-start books."""
    data = DataFolder(spark, data_dir)
    model = data.model()
    held_out = data.held_out_ratings()
    book_vectors = with_fallback_vectors(
        held_out, model.books, data.genre_weights(), model.rank
    )
    joined = join_dimension(
        join_dimension(
            held_out, model.users.withColumnRenamed("features", "taste"), "user_id"
        ),
        book_vectors,
        "book_id",
    )
    return joined.select(
        *held_out.columns,
        "vector_source",
        dot("taste", "features", model.rank).alias("prediction")
    )
