"""Queries that clean, sample and split the interaction history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from latentshelf import defaults
from latentshelf.operators.cleaning import active_users, drop_unrated, keep_active_users
from latentshelf.operators.genres import assign_genre_subsets
from latentshelf.operators.joins import flag_matched_keys, join_dimension
from latentshelf.operators.numbering import number_rows
from latentshelf.operators.rating_graph import compute_k_core
from latentshelf.plans.inputs import DataFolder
from latentshelf.sources.schemas import USER_BOOK_KEY, SHELF_COLUMNS
from latentshelf.sources.storage import Workspace, materialize
from latentshelf.sources.tables import table_path


def rating_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating matrix as (user, book, rating) triples, excluding unrated rows and null ids."""
    return DataFolder(spark, data_dir).training_ratings()


def filter_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the history for modelling: drop unrated rows, then users with ten or fewer ratings."""
    return keep_active_users(drop_unrated(DataFolder(spark, data_dir).history()))


def prune_to_dense_core(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the k-core in which every user and book has degree above ten, and save its ratings as `core`."""
    data = DataFolder(spark, data_dir)
    core_pairs = compute_k_core(data.training_ratings())
    Workspace(spark, output_dir).save(
        "core",
        join_dimension(drop_unrated(data.history()), core_pairs, USER_BOOK_KEY, "semi"),
    )
    return core_pairs


def sort_and_number_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each interaction a global row number, ordered by user, book and value columns, nulls first."""
    return number_rows(
        DataFolder(spark, data_dir).history(), list(SHELF_COLUMNS)
    ).select("row_num", *SHELF_COLUMNS)


def drop_unseen_books(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Keep the held-out ratings of books in the training set, and save the rest as `removed`."""
    data = DataFolder(spark, data_dir)
    flagged_ratings = materialize(
        flag_matched_keys(
            data.held_out_ratings(), data.training_ratings(), "book_id", "is_seen"
        )
    )
    Workspace(spark, output_dir).save(
        "removed", flagged_ratings.filter(~col("is_seen")).drop("is_seen")
    )
    return flagged_ratings.filter("is_seen").drop("is_seen")
