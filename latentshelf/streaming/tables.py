"""Streaming tables for ingested ratings, shelf states, user activity and model error."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    isnotnull,
    lit,
    sqrt,
    try_divide,
)

from latentshelf import defaults
from latentshelf.functions.columns import utc_date
from latentshelf.functions.ratings import has_both_ids, is_rated
from latentshelf.models.factors import FactorModel
from latentshelf.operators.cleaning import drop_unrated
from latentshelf.operators.merging import get_latest_shelf_states
from latentshelf.sources import schemas
from latentshelf.sources.lines import number_lines
from latentshelf.sources.shelf_csv import parse_shelf_lines
from latentshelf.streaming.base import UpsertTable, StreamedTable


def deduplicate_rated_events(feed_df: DataFrame) -> DataFrame:
    """Deduplicate rated events with non-null user and book ids, emitting each only in its first batch.

    There is no watermark because duplicates can arrive arbitrarily late. `dropDuplicates` would shuffle every
    copy of an event to one task, whereas an aggregation combines them map-side. The state tracks when each
    event was first and last seen using the batch timestamp, which is stable across replays.
    """
    return (
        feed_df.filter(is_rated() & has_both_ids())
        .withColumn("batch_time", current_timestamp())
        .groupBy("event_id", *schemas.USER_BOOK_KEY, "rating", "event_time")
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )


class RatedLines(StreamedTable):
    """Rated interactions parsed from incoming CSV files."""

    name = "rated_interactions"
    schema = f"file_name STRING, line_no BIGINT, {schemas.INTERACTIONS_SCHEMA}"

    def changes(self, batch_df: DataFrame) -> DataFrame:
        lines_df = (
            batch_df
            if "line_no" in batch_df.columns
            else number_lines(batch_df, has_fixed_partitions=True)
        )
        return drop_unrated(parse_shelf_lines(lines_df)).drop("is_malformed")


class ShelfStates(UpsertTable):
    """The latest event per (user, book). Late events are processed but never overwrite newer ones."""

    name = "shelf_states"
    schema = f"{schemas.INTERACTIONS_SCHEMA}, event_id BIGINT, event_time TIMESTAMP"

    def changes(self, batch_df: DataFrame) -> DataFrame:
        return self.merge(
            batch_df.select(*schemas.SHELF_COLUMNS, "event_id", "event_time")
        )

    def merge(self, rows: DataFrame) -> DataFrame:
        return get_latest_shelf_states(rows)


class UserActivity(UpsertTable):
    """Per-user aggregates of incoming ratings: count, sum, and first and last event time."""

    name = "user_activity"
    schema = "user_id BIGINT, n_ratings BIGINT, stars BIGINT, first_time TIMESTAMP, last_time TIMESTAMP"

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate_rated_events(stream_df)

    def changes(self, batch_df: DataFrame) -> DataFrame:
        event_time = col("event_time")
        return self.merge(
            batch_df.withColumns(
                {
                    "n_ratings": lit(1),
                    "stars": col("rating"),
                    "first_time": event_time,
                    "last_time": event_time,
                }
            )
        )

    def merge(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy("user_id").agg(
            F.sum("n_ratings").alias("n_ratings"),
            F.sum("stars").alias("stars"),
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
        )

    def active_users(self, min_ratings: int = defaults.MIN_RATINGS) -> DataFrame:
        """Return the users with enough ratings to be included in training."""
        mean_rating = col("stars") / col("n_ratings")
        active_users_df = self.read().filter(col("n_ratings") >= min_ratings)
        return active_users_df.select(
            "user_id",
            "n_ratings",
            mean_rating.alias("mean_rating"),
            "first_time",
            "last_time",
        )


class DailyError(UpsertTable):
    """A model's prediction coverage and RMSE on incoming ratings, by UTC event date."""

    name = "daily_error"
    schema = "event_date DATE, n_events BIGINT, n_scored BIGINT, squared_error DOUBLE, scored_share DOUBLE, rmse DOUBLE"

    def __init__(self, model: FactorModel, output_dir: str | None = None):
        super().__init__(model.users.sparkSession, output_dir)
        self.model = model

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate_rated_events(stream_df)

    def changes(self, batch_df: DataFrame) -> DataFrame:
        event_metrics_df = self.model.predict(batch_df, keep_cold=True).select(
            utc_date("event_time").alias("event_date"),
            lit(1).alias("n_events"),
            isnotnull("prediction").cast("int").alias("n_scored"),
            F.pow(col("rating") - col("prediction"), 2).alias("squared_error"),
        )
        return self.merge(event_metrics_df)

    def merge(self, rows: DataFrame) -> DataFrame:
        sum_exprs = (
            F.sum(name).alias(name)
            for name in ("n_events", "n_scored", "squared_error")
        )
        return (
            rows.groupBy("event_date")
            .agg(*sum_exprs)
            .withColumns(
                {
                    "scored_share": col("n_scored") / col("n_events"),
                    "rmse": sqrt(try_divide("squared_error", "n_scored")),
                }
            )
        )
