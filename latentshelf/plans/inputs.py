"""Input tables of a data folder and the derived DataFrames shared across queries."""

from pyspark.sql import DataFrame, SparkSession

from latentshelf.models.factors import FactorModel
from latentshelf.operators.cleaning import (
    get_distinct_rated_events,
    select_rating_triples,
)
from latentshelf.operators.features import catalogue, build_metadata_features
from latentshelf.operators.genres import genre_weights
from latentshelf.operators.ranking_metrics import relevant_pairs
from latentshelf.sources.tables import read_table, table_path


class DataFolder:
    """A folder containing one `NAME.parquet` per table in `sources.schemas.TABLE_SCHEMAS`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def path(self, table_name: str) -> str:
        """Return the path of the given table."""
        return table_path(self.folder, table_name)

    def table(self, table_name: str) -> DataFrame:
        """Read the given table."""
        return read_table(self.spark, self.folder, table_name)

    def history(self) -> DataFrame:
        """Read the historical user-book interactions."""
        return self.table("interactions")

    def feed(self) -> DataFrame:
        """Read the shelf change events delivered after the historical snapshot."""
        return self.table("interaction_feed")

    def training_ratings(self) -> DataFrame:
        """Return the historical (user, book, rating) triples, including duplicates."""
        return select_rating_triples(self.history())

    def held_out_ratings(self) -> DataFrame:
        """Return the deduplicated rating events from the feed."""
        return get_distinct_rated_events(self.feed())

    def all_ratings(self) -> DataFrame:
        """Return the union of the training and held-out rating triples."""
        return self.training_ratings().unionByName(
            self.held_out_ratings().drop("event_id")
        )

    def relevant_pairs(self) -> DataFrame:
        """Return the distinct (user, book) pairs rated in the feed."""
        return relevant_pairs(select_rating_triples(self.feed()))

    def id_maps(self) -> tuple[DataFrame, DataFrame]:
        """Read the user and book id maps."""
        return self.table("user_id_map"), self.table("book_id_map")

    def model(self) -> FactorModel:
        """Load the stored factor model."""
        return FactorModel(self.table("user_vectors"), self.table("book_vectors"))

    def genre_weights(self) -> DataFrame:
        """Return each book's positive vote counts per genre."""
        return genre_weights(self.table("book_genres"), self.table("book_id_map"))

    def catalogue(self) -> DataFrame:
        """Return the attributes of each mapped book."""
        return catalogue(self.table("books"), self.table("book_id_map"))

    def observable_features(self) -> DataFrame:
        """Build sparse features from book metadata, without using ratings."""
        return build_metadata_features(self.catalogue(), self.genre_weights())
