"""Queries for approximate search and 2D visualisation of the stored model's latent space."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from latentshelf.models.geometry import assign_clusters, build_pca_columns
from latentshelf.models.neighbour_map import lay_out
from latentshelf.operators.genres import with_main_genre
from latentshelf.operators.ids import union_sides
from latentshelf.operators.rating_graph import find_jaccard_neighbours
from latentshelf.plans.inputs import DataFolder
from latentshelf.sources.storage import Workspace

N_SIMILAR_BOOKS = 10


def _load_vectors_with_genre(data: DataFolder) -> DataFrame:
    """Load all user and book vectors, with each book's main genre."""
    model = data.model()
    users = model.users.withColumn("main_genre", lit(None).cast("string"))
    return union_sides(users, with_main_genre(model.books, data.genre_weights()))


def co_rated_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each book's top ten neighbours by Jaccard similarity of raters, for comparison with the latent space."""
    return find_jaccard_neighbours(
        DataFolder(spark, data_dir).training_ratings(), N_SIMILAR_BOOKS
    )


def project_vectors_2d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project all books and users onto the books' first two principal components, with each book's main genre."""
    data = DataFolder(spark, data_dir)
    return _load_vectors_with_genre(data).select(
        "side", "entity_id", *build_pca_columns(data.model().books), "main_genre"
    )


def cluster_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each book to one of ten clusters in the latent space and add its main genre."""
    data = DataFolder(spark, data_dir)
    return with_main_genre(
        assign_clusters(data.model().books).drop("features"), data.genre_weights()
    )


def neighbour_map_2d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a non-linear, neighbour-preserving 2D embedding of all books and users, with main genres."""
    return lay_out(_load_vectors_with_genre(DataFolder(spark, data_dir))).select(
        "side", "entity_id", "x", "y", "main_genre"
    )
