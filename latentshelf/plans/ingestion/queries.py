"""Queries that convert, validate and merge incoming data."""

from pyspark.sql import DataFrame, SparkSession
from latentshelf.operators.cleaning import count_check_failures, split_valid_and_invalid
from latentshelf.operators.genres import profile_genre_labels, explode_genre_votes
from latentshelf.operators.merging import (
    get_latest_shelf_states,
    get_latest_per_key,
    upsert,
)
from latentshelf.plans.inputs import DataFolder
from latentshelf.session import run_concurrently
from latentshelf.sources.schemas import USER_BOOK_KEY
from latentshelf.sources.storage import Workspace, materialize
from latentshelf.sources.tables import table_path


def validate_interactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count validation failures and duplicates in the history, and save `valid` and `quarantined` rows separately."""
    history = DataFolder(spark, data_dir).history()
    workspace = Workspace(spark, output_dir)
    valid, invalid = split_valid_and_invalid(history)
    failure_counts, *_ = run_concurrently(
        spark,
        lambda: workspace.report("checks", count_check_failures(history)),
        lambda: workspace.save("valid", valid),
        lambda: workspace.save("quarantined", invalid),
    )
    return failure_counts


def merge_feed_into_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest feed event per (user, book) into a saved copy of the history, replacing the pair's earlier rows."""
    data = DataFolder(spark, data_dir)
    merged = upsert(data.history(), get_latest_shelf_states(data.feed()), USER_BOOK_KEY)
    return Workspace(spark, output_dir).save("interactions", merged)
