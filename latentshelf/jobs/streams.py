"""Streaming jobs that process new files in an input directory.

Each job processes the available files and stops, so it can be scheduled. If `every` is set to a trigger interval
such as "1 minute", it keeps running instead. Both modes resume from the output directory's checkpoint on restart.
"""

from pyspark.sql import DataFrame, SparkSession

from latentshelf.models.factors import FactorModel
from latentshelf.sources.storage import Workspace
from latentshelf.streaming.sources import read_feed_stream, read_line_stream
from latentshelf.streaming.tables import (
    DailyError,
    RatedLines,
    ShelfStates,
    UserActivity,
)


def follow_csv(
    spark: SparkSession, csv_dir: str, output_dir: str, every: str | None = None
) -> DataFrame:
    """Append rated rows from incoming CSV files to `rated_interactions` with exactly-once semantics."""
    return RatedLines(spark, output_dir).follow(read_line_stream(spark, csv_dir), every)


def follow_shelves(
    spark: SparkSession, feed_dir: str, output_dir: str, every: str | None = None
) -> DataFrame:
    """Update `shelf_states` with the latest event for each (user, book) pair."""
    return ShelfStates(spark, output_dir).follow(
        read_feed_stream(spark, feed_dir), every
    )


def follow_activity(
    spark: SparkSession, feed_dir: str, output_dir: str, every: str | None = None
) -> DataFrame:
    """Update `user_activity` and return the users with enough ratings to be included in training."""
    table = UserActivity(spark, output_dir)
    table.follow(read_feed_stream(spark, feed_dir), every)
    return table.active_users()


def follow_error(
    spark: SparkSession,
    feed_dir: str,
    model_dir: str,
    output_dir: str,
    every: str | None = None,
) -> DataFrame:
    """Update `daily_error` with a saved model's coverage and error on incoming ratings."""
    model = FactorModel.load(Workspace(spark, model_dir))
    return DailyError(model, output_dir).follow(
        read_feed_stream(spark, feed_dir), every
    )
