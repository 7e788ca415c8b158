"""Queries that fit a model, update the stored model or derive training signals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latentshelf import defaults
from latentshelf.jobs.end_to_end import recommend_from_csv
from latentshelf.models.updating import fold_in, refresh_model
from latentshelf.operators.cleaning import clean_ratings
from latentshelf.plans.inputs import DataFolder
from latentshelf.sources.files import fingerprint
from latentshelf.sources.storage import Workspace, freeing_intermediates, materialize
from latentshelf.sources.tables import table_path


def csv_to_recommendations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the restartable pipeline from the CSV export to a saved model and each active user's top 500 books."""
    return recommend_from_csv(
        spark, table_path(data_dir, "interaction_lines"), output_dir
    )


def fold_in_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute vectors for users missing from the stored model, using all their ratings, without retraining."""
    data = DataFolder(spark, data_dir)
    return fold_in(data.model(), data.all_ratings())


def refresh_stored_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Continue training the stored model on the history, save the result and return the convergence trace."""
    data = DataFolder(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    input_paths = map(data.path, ("interactions", "user_vectors", "book_vectors"))
    model, trace = refresh_model(
        data.model(),
        data.training_ratings(),
        workspace,
        {"files": fingerprint(spark, *input_paths)},
    )
    model.save(workspace)
    return trace
