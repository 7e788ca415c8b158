"""Incremental updates to a stored model without retraining from scratch."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, sqrt

from latentshelf import defaults
from latentshelf.functions.vectors import dot
from latentshelf.models.factors import FactorModel
from latentshelf.models.least_squares import (
    TERMS_PER_BLOCK,
    RackedSolver,
    SideSolver,
    build_explicit_terms,
)
from latentshelf.operators.joins import fill_missing_groups, join_dimension
from latentshelf.sources.storage import Workspace, freeing_intermediates, materialize
from latentshelf.sources.tables import create_local_df


def fold_in(
    model: FactorModel, ratings: DataFrame, reg_param: float = defaults.REG_PARAM
) -> DataFrame:
    """Return (user_id, n_ratings, features, loss) for users not in the model, holding its book vectors fixed."""
    new_user_terms = join_dimension(
        build_explicit_terms(ratings), model.users, "user_id", "anti"
    )
    terms = materialize(join_dimension(new_user_terms, model.books, "book_id", "semi"))
    solutions = SideSolver.of(terms, "user").solve(model.books, reg_param)
    return solutions.select(
        "user_id",
        "n_ratings",
        "features",
        (col("squared_error") + col("penalty")).alias("loss"),
    )


def refresh_model(
    model: FactorModel,
    ratings: DataFrame,
    workspace: Workspace,
    inputs: dict[str, Any],
    sweeps: int = defaults.ITERATIONS,
    reg_param: float = defaults.REG_PARAM,
    terms_per_block: int = TERMS_PER_BLOCK,
) -> tuple[FactorModel, DataFrame]:
    """Warm-start training from the model's vectors and return the new model and its convergence trace.

    Each iteration solves exactly for all books, then all users. The next iteration needs only the user vectors,
    which are checkpointed so that an interrupted run with the same `inputs` can resume. Ratings that the model
    cannot score are ignored, and vectors without ratings are unchanged. After the initial loss, the trace is
    derived from the user solutions and needs no extra pass over the ratings.
    """
    if sweeps < 1:
        raise ValueError(f"at least one sweep is needed, not {sweeps}")
    terms = materialize(
        join_dimension(
            join_dimension(
                build_explicit_terms(ratings), model.users, "user_id", "semi"
            ),
            model.books,
            "book_id",
            "semi",
        )
    )
    user_solver, book_solver = SideSolver.pair(terms, terms_per_block)
    inputs = {**inputs, "reg_param": reg_param}
    users, iteration_results = model.users, []
    reads_books_twice = user_solver.is_salted and not user_solver.is_large
    with _persist_solver(user_solver) as cached_user_solver, _persist_solver(
        book_solver
    ) as cached_book_solver:
        for iteration in range(1, sweeps + 1):
            with freeing_intermediates() as retain:
                books = cached_book_solver.solve(users, reg_param)
                if iteration == sweeps:
                    books = retain(materialize(books))
                elif reads_books_twice:
                    books = materialize(books)
                users = workspace.stage(
                    f"sweeps/{iteration}",
                    inputs,
                    partial(cached_user_solver.solve, books, reg_param),
                )
            iteration_results.append(users.withColumn("round_no", lit(iteration)))

    losses = reduce(DataFrame.unionByName, iteration_results).select(
        "round_no",
        "n_ratings",
        "squared_error",
        (col("penalty") + col("partner_penalty")).alias("penalty"),
    )
    trace = (
        losses.union(_compute_initial_losses(model, terms, reg_param))
        .groupBy("round_no")
        .agg(
            F.sum("n_ratings").alias("n_ratings"),
            (F.sum("squared_error") + F.sum("penalty")).alias("objective"),
            sqrt(F.sum("squared_error") / F.sum("n_ratings")).alias("rmse"),
        )
    )
    refreshed_model = FactorModel(
        _upsert_vectors(model.users, users, "user_id"),
        _upsert_vectors(model.books, books, "book_id"),
    )
    return refreshed_model, fill_missing_groups(
        create_local_df(workspace.spark, zip(range(sweeps + 1)), "round_no INT"), trace
    )


@contextmanager
def _persist_solver(solver: SideSolver) -> Iterator[SideSolver | RackedSolver]:
    with (
        solver.in_racks() if solver.is_large else solver.kept_in_place()
    ) as bucketed_solver:
        yield bucketed_solver or solver


def _compute_initial_losses(
    model: FactorModel, terms: DataFrame, reg_param: float
) -> DataFrame:
    users = model.users.select("user_id", col("features").alias("x"))
    books = model.books.select("book_id", col("features").alias("y"))
    scored = join_dimension(
        join_dimension(terms, users, "user_id"), books, "book_id"
    ).withColumns(
        {
            "score": dot("x", "y", model.rank),
            "lengths": dot("x", "x", model.rank) + dot("y", "y", model.rank),
        }
    )
    squared_error = col("square") + col("score") * (
        col("weight") * col("score") - 2 * col("target")
    )
    return scored.select(
        lit(0), "n", F.abs(squared_error), reg_param * col("n") * col("lengths")
    )


def _upsert_vectors(existing: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    merged = existing.join(
        updates.select(key, col("features").alias("solved")), key, "left"
    )
    return merged.select(
        key, coalesce("solved", "features").cast("array<float>").alias("features")
    )
