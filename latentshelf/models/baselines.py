"""Popularity and bias baselines for benchmarking latent-factor models."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    broadcast,
    col,
    count,
    count_distinct,
    desc,
    inline,
    isnotnull,
    lit,
)

from latentshelf import defaults
from latentshelf.functions.vectors import elementwise
from latentshelf.models.least_squares import build_explicit_terms
from latentshelf.operators.ids import SIDES
from latentshelf.operators.joins import join_dimension
from latentshelf.operators.ranking_metrics import average_precision, collect_hits
from latentshelf.sources.storage import materialize
from latentshelf.sources.tables import create_local_df


def get_most_rated_books(
    ratings: DataFrame, k: int = defaults.NUM_RECOMMENDATIONS
) -> DataFrame:
    """Return (list_rank, book_id, n_raters) for the top k books by distinct raters, breaking ties by lowest id."""
    rater_counts = ratings.groupBy("book_id").agg(
        count_distinct("user_id").alias("n_raters")
    )
    top_books = rater_counts.orderBy(desc("n_raters"), "book_id").take(k)
    ranked = ((list_rank, *row) for list_rank, row in enumerate(top_books, 1))
    return create_local_df(
        ratings.sparkSession, ranked, "list_rank INT, book_id BIGINT, n_raters BIGINT"
    )


def evaluate_global_ranking(ranking: DataFrame, relevant: DataFrame) -> DataFrame:
    """Evaluate one short `ranking` shared by all users, adding per-book `n_hits` and the overall `mean_ap`.

    The ranking is broadcast-joined to the relevant pairs to avoid replicating it for every user.
    """
    ranked_pairs = relevant.join(
        broadcast(ranking.select("book_id", "list_rank")), "book_id", "left"
    )
    hit_counts = (
        ranked_pairs.filter(isnotnull("list_rank"))
        .groupBy("list_rank")
        .agg(count("*").alias("n_hits"))
    )
    mean_ap = collect_hits(ranked_pairs).agg(avg(average_precision())).scalar()
    return (
        ranking.join(hit_counts, "list_rank", "left")
        .fillna(0, "n_hits")
        .withColumn("mean_ap", mean_ap)
    )


class BiasModel:
    """Baseline that predicts the global mean rating plus user and book biases, fitted by alternating updates.

    Each sweep sets every book's bias to its mean residual divided by 1 + `reg_param`, then does the same for
    users. `offsets[i][side]` holds that side's biases as (id, offset) after sweep i + 1.
    """

    def __init__(
        self,
        ratings: DataFrame,
        sweeps: int = defaults.ITERATIONS,
        reg_param: float = defaults.REG_PARAM,
    ):
        if sweeps < 1:
            raise ValueError(f"at least one sweep is needed, not {sweeps}")
        self.terms = materialize(build_explicit_terms(ratings))
        self.mean = lit(
            self.terms.agg(F.sum("target") / F.sum("weight")).first()[0]
        ).cast("double")
        residual = col("target") - col("weight") * (self.mean + col("offset"))
        bias = (F.sum(residual) / F.sum("weight") / (1 + reg_param)).alias("offset")

        self.offsets = []
        with_user_biases = self.terms.withColumn("offset", lit(0.0))
        for _ in range(sweeps):
            book_biases = materialize(with_user_biases.groupBy("book_id").agg(bias))
            user_biases = materialize(
                join_dimension(self.terms, book_biases, "book_id")
                .groupBy("user_id")
                .agg(bias)
            )
            with_user_biases = join_dimension(self.terms, user_biases, "user_id")
            self.offsets.append({"user": user_biases, "book": book_biases})

    def error_trace(self, holdout: DataFrame) -> DataFrame:
        """Compute (round_no, train_rmse, holdout_rmse) for the initial model and every sweep in a single pass."""
        rounds = range(len(self.offsets) + 1)
        terms = self.terms.withColumn("trains", lit(True)).unionByName(
            build_explicit_terms(holdout).withColumn("trains", lit(False))
        )
        bias_by_sweep = elementwise("max(IF(sweep = {i}, offset, NULL))", len(rounds))
        for side in SIDES:
            snapshots = (
                biases[side].withColumn("sweep", lit(sweep))
                for sweep, biases in enumerate(self.offsets, 1)
            )
            bias_history = (
                reduce(DataFrame.union, snapshots)
                .groupBy(f"{side}_id")
                .agg(bias_by_sweep.alias(f"{side}_path"))
            )
            terms = join_dimension(terms, bias_history, f"{side}_id", "left")
        predictions = elementwise(
            "mean + coalesce(user_path[{i}], 0) + coalesce(book_path[{i}], 0)",
            len(rounds),
        )
        squared_errors = elementwise(
            "abs(square + guesses[{i}] * (weight * guesses[{i}] - 2 * target))",
            len(rounds),
        )
        scored = (
            terms.withColumn("mean", self.mean)
            .withColumn("guesses", predictions)
            .withColumn("errors", squared_errors)
        )
        train_rmse, holdout_rmse = (
            elementwise(
                f"sqrt(sum(IF({predicate}, errors[{{i}}], NULL)) / sum(IF({predicate}, weight, NULL)))",
                len(rounds),
            )
            for predicate in ("trains", "NOT trains")
        )
        rmse_rows = inline(arrays_zip(lit(list(rounds)), train_rmse, holdout_rmse))
        return scored.select(rmse_rows.alias("round_no", "train_rmse", "holdout_rmse"))
