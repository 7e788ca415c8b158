"""Queries that score user-book pairs, generate recommendations and export the stored model."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size, struct, transform

from latentshelf import defaults
from latentshelf.functions.ratings import whole_stars
from latentshelf.functions.vectors import norm
from latentshelf.models.factors import FactorModel
from latentshelf.models.updating import fold_in
from latentshelf.operators.blocks import get_vector_dim
from latentshelf.operators.ids import SIDES, union_sides
from latentshelf.operators.joins import join_dimension
from latentshelf.plans.inputs import DataFolder
from latentshelf.search.exact import exact_top_k
from latentshelf.session import run_concurrently
from latentshelf.sources.schemas import USER_BOOK_KEY
from latentshelf.sources.storage import Workspace, materialize

RECENT_HOURS = 24


def predict_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the held-out ratings as raw scores and whole stars, dropping cold-start users and books."""
    data = DataFolder(spark, data_dir)
    return (
        data.model()
        .predict(data.held_out_ratings())
        .withColumn("stars", whole_stars("prediction"))
    )


def predict_keep_cold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every historical interaction, keeping and flagging cold-start rows that cannot be scored."""
    data = DataFolder(spark, data_dir)
    return data.model().predict(
        data.history().select(*USER_BOOK_KEY, "rating"), keep_cold=True
    )


def publish_recommendation_lists(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish one record per user with their ranked books, string keys and whole-star scores.

    User and book keys are passed through the search to avoid joining or shuffling the final lists.
    """
    data = DataFolder(spark, data_dir)
    model, (user_map, book_map) = data.model(), data.id_maps()
    users_with_keys = model.users.join(user_map, "user_id", "left")
    users = users_with_keys.select(
        struct("user_id", "user_key").alias("user"), "features"
    )
    recommendations = exact_top_k(
        users,
        model.books.join(book_map, "book_id", "left"),
        defaults.NUM_RECOMMENDATIONS,
    )
    records = recommendations.filter(size("matches") > 0).select(
        "user.*",
        col("matches.book_id").alias("book_ids"),
        col("matches.book_key").alias("book_keys"),
        transform("matches.score", whole_stars).alias("stars"),
    )
    return Workspace(spark, output_dir).save("recommendation_lists", records)


def export_vectors_with_keys(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the model vectors with string keys as JSON Lines for a search service, and read the export back."""
    data = DataFolder(spark, data_dir)
    workspace = Workspace(spark, output_dir)

    def export_vectors(side: str) -> DataFrame:
        vectors = data.table(f"{side}_vectors")
        vectors_with_keys = vectors.join(
            data.table(f"{side}_id_map"), f"{side}_id", "left"
        ).select(
            f"{side}_id",
            f"{side}_key",
            "features",
            norm("features", get_vector_dim(vectors)).alias("vector_norm"),
        )
        return workspace.save(f"{side}s", vectors_with_keys, file_format="json")

    return union_sides(
        *run_concurrently(spark, *(partial(export_vectors, side) for side in SIDES))
    )
