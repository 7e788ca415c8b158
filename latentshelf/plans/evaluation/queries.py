"""Queries that evaluate the stored model and the baselines against the ratings in the feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from latentshelf.models.baselines import (
    BiasModel,
    get_most_rated_books,
    evaluate_global_ranking,
)
from latentshelf.operators.ids import union_sides
from latentshelf.operators.joins import fill_missing_groups, join_dimension
from latentshelf.operators.ranking_metrics import (
    average_precision,
    find_hits_in_lists,
    compute_metrics_at_k,
    collect_relevant_chunks,
    relevant_pairs,
    collect_relevant_sets,
)
from latentshelf.plans.inputs import DataFolder
from latentshelf.sources.schemas import USER_BOOK_KEY
from latentshelf.sources.storage import Workspace, freeing_intermediates, materialize
from latentshelf.sources.tables import create_local_df


def _predict_held_out(data: DataFolder, keep_cold: bool = False) -> DataFrame:
    return data.model().predict(data.held_out_ratings(), keep_cold)


def relevant_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each user's set of held-out books, the ground truth for the ranking metrics."""
    return collect_relevant_sets(DataFolder(spark, data_dir).relevant_pairs())


def ranking_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each user's recommendations with their relevant books, in the format external evaluators expect.

    A user with more than 500 relevant books has them split across multiple numbered rows.
    """
    data = DataFolder(spark, data_dir)
    ground_truth = materialize(collect_relevant_chunks(data.relevant_pairs()))
    recommendations = (
        data.model()
        .for_users(ground_truth)
        .recommend()
        .select("user_id", col("matches.book_id").alias("ranked_ids"))
    )
    return join_dimension(ground_truth, recommendations, "user_id").select(
        "user_id", "chunk_no", "ranked_ids", "relevant_ids", "n_relevant"
    )


def unseen_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ranking metrics for recommendations as served, excluding books the user has already rated."""
    data = DataFolder(spark, data_dir)
    training_ratings = data.training_ratings()
    unseen_pairs = data.relevant_pairs().join(
        relevant_pairs(training_ratings), list(USER_BOOK_KEY), "anti"
    )
    recommendations = (
        data.model().for_users(unseen_pairs).recommend(exclude=training_ratings)
    )
    return compute_metrics_at_k(find_hits_in_lists(unseen_pairs, recommendations))


def popularity_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a ranking baseline that recommends the 500 most-rated books to every user."""
    data = DataFolder(spark, data_dir)
    metrics = evaluate_global_ranking(
        get_most_rated_books(data.training_ratings()), data.relevant_pairs()
    )
    return metrics.withColumnRenamed("mean_ap", "map_500")


def bias_baseline(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a baseline of global mean plus user and book biases, save the biases and report the error trace."""
    data = DataFolder(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    with freeing_intermediates():
        model = BiasModel(data.training_ratings())
        workspace.save(
            "offsets", union_sides(*model.offsets[-1].values()), partition_by=["side"]
        )
        return workspace.report(
            "error_trace", model.error_trace(data.held_out_ratings())
        )
