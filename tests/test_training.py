"""Test that trained, folded-in and refreshed vectors solve their least-squares problems."""

from collections import defaultdict
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.recommendation import ALS
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, posexplode, sort_array
from latentshelf.kernels.least_squares import LeastSquaresProblem
from latentshelf.models.factors import FactorModel
from latentshelf.models.least_squares import SideSolver, build_explicit_terms
from latentshelf.models.updating import refresh_model
from latentshelf.plans.evaluation.queries import bias_baseline
from latentshelf.plans.inputs import DataFolder
from latentshelf.plans.training import queries
from latentshelf.sources.storage import Workspace, materialize
from latentshelf.sources.tables import create_local_df
from tests.helpers import (
    solve_nnls_by_coordinate_descent,
    load_held_out_rows,
    load_rating_rows,
    root_mean_square,
    select,
    load_stored_vectors,
    collect_vectors_by_id,
)

REG_PARAM = 0.09
RATINGS_SCHEMA = "user_id BIGINT, book_id BIGINT, rating INT"


def errors(ratings, users, books):
    return [rating - users[user] @ books[book] for user, book, rating in ratings]


def objective(ratings, users, books):
    l2_penalty = sum(
        users[user] @ users[user] + books[book] @ books[book]
        for user, book, _ in ratings
    )
    return np.square(errors(ratings, users, books)).sum() + REG_PARAM * l2_penalty


def solve_optimal_vectors(ratings, fixed_vectors):
    """Return the regularized NNLS solution for each entity, given (entity_id, fixed_id, rating) rows."""
    observations_by_id = defaultdict(list)
    for entity_id, fixed_id, rating in ratings:
        observations_by_id[entity_id].append((fixed_vectors[fixed_id], rating))
    solutions = {}
    for entity_id, observations in observations_by_id.items():
        features, targets = map(np.array, zip(*observations))
        normal_matrix = features.T @ features + REG_PARAM * len(targets) * np.eye(
            features.shape[1]
        )
        solutions[entity_id] = solve_nnls_by_coordinate_descent(
            normal_matrix, features.T @ targets
        )
    return solutions


def collect_vectors_by_side(df):
    return (
        collect_vectors_by_id(df.filter(df.side == side).drop("side"))
        for side in ("user", "book")
    )


def assert_same_vectors(actual, expected, tolerance=1e-6):
    assert actual.keys() == expected.keys()
    np.testing.assert_allclose(
        [actual[key] for key in expected], list(expected.values()), atol=tolerance
    )


def compute_mean_auc(ratings, users, books):
    book_matrix = np.array(list(books.values()))
    return np.mean(
        [
            (book_matrix @ users[user] < users[user] @ books[book]).mean()
            for user, book, _ in ratings
        ]
    )


def test_predictions_and_recommendations_match_mllib(spark, tiny_dir, out):
    ratings_df = (
        DataFolder(spark, tiny_dir)
        .training_ratings()
        .filter("user_id < 1e9 AND book_id < 1e9")
    )
    mllib_model = ALS(
        userCol="user_id",
        itemCol="book_id",
        maxIter=2,
        numUserBlocks=2,
        numItemBlocks=2,
        seed=1,
    ).fit(ratings_df)
    mllib_model.save(out)
    model = FactorModel.read(spark, f"{out}/userFactors", f"{out}/itemFactors")
    actual, expected = (
        sorted(df.collect())
        for df in (model.predict(ratings_df), mllib_model.transform(ratings_df))
    )
    np.testing.assert_allclose(actual, expected, atol=1e-5)
    actual, expected = (
        sorted(df.collect())
        for df in (model.recommend(5), mllib_model.recommendForAllUsers(5))
    )
    np.testing.assert_allclose(
        [row[1] for row in actual], [row[1] for row in expected], atol=1e-5
    )


def test_solutions_list_exact_destination_blocks_when_both_sides_are_salted(spark):
    rows = [
        (user, book, 3)
        for user in range(40)
        for book in range(40)
        if user * book % 13 == 0
    ]
    user_solver, book_solver = SideSolver.pair(
        materialize(build_explicit_terms(create_local_df(spark, rows, RATINGS_SCHEMA))),
        64,
    )
    assert user_solver.is_salted and book_solver.is_salted
    users_df = book_solver.addresses.withColumns(
        {"model_no": lit(0), "features": array(lit(1.0))}
    )
    books_df = book_solver.solve_addressed(users_df, LeastSquaresProblem([REG_PARAM]))
    actual_df, expected_df = (
        df.select("book_id", sort_array("blocks"))
        for df in (books_df, user_solver.addresses)
    )
    assert dict(actual_df.collect()) == dict(expected_df.collect())


def test_als_sweep_plan_has_no_joins(spark):
    user_solver, book_solver = SideSolver.pair(
        materialize(
            build_explicit_terms(create_local_df(spark, [(1, 2, 3)], RATINGS_SCHEMA))
        )
    )
    users_df = book_solver.addresses.withColumns(
        {"model_no": lit(0), "features": array(lit(1.0))}
    )
    updated_df = user_solver.solve_addressed(
        book_solver.solve_addressed(users_df, LeastSquaresProblem([1.0])),
        LeastSquaresProblem([1.0]),
    )
    assert "Join" not in updated_df._jdf.queryExecution().optimizedPlan().toString()
    assert updated_df.first().features == pytest.approx([3 * 1.5 / (1.5**2 + 1)])


@pytest.mark.parametrize("terms_per_block", [1_000_000, 100])
def test_splitting_user_ratings_across_blocks_gives_same_vectors(
    spark, tiny_dir, terms_per_block
):
    books = load_stored_vectors(tiny_dir, "book")
    ratings = [row for row in load_rating_rows(tiny_dir) if row[1] in books]
    terms_df = materialize(
        build_explicit_terms(create_local_df(spark, ratings, RATINGS_SCHEMA))
    )
    model_features = posexplode(
        array(F.slice("features", 1, 3), F.slice("features", 1, 6), "features")
    )
    books_df = (
        DataFolder(spark, tiny_dir)
        .model()
        .books.select("book_id", model_features.alias("model_no", "features"))
    )
    solver = SideSolver.of(terms_df, "user", terms_per_block, n_models=3)
    solutions_df = materialize(
        solver.solve_many(books_df, LeastSquaresProblem([5.0, REG_PARAM, REG_PARAM]))
    )
    for model_no, rank in [(1, 6), (2, 20)]:
        expected = solve_optimal_vectors(
            ratings, {book: vector[:rank] for book, vector in books.items()}
        )
        assert_same_vectors(
            collect_vectors_by_id(solutions_df.filter(col("model_no") == model_no)),
            expected,
        )


def test_refresh_matches_exact_als(spark, odd_dir, out):
    users, books = load_stored_vectors(odd_dir, "user"), load_stored_vectors(
        odd_dir, "book"
    )
    ratings = [
        row for row in load_rating_rows(odd_dir) if row[0] in users and row[1] in books
    ]
    expected = []
    for sweep in range(11):
        if sweep:
            books |= solve_optimal_vectors(
                [(book, user, rating) for user, book, rating in ratings], users
            )
            users |= solve_optimal_vectors(ratings, books)
        rmse = root_mean_square(errors(ratings, users, books))
        expected.append((sweep, len(ratings), objective(ratings, users, books), rmse))
    np.testing.assert_allclose(
        sorted(queries.refresh_stored_model(spark, odd_dir, out).collect()),
        expected,
        rtol=1e-7,
    )
    saved_model = FactorModel.load(Workspace(spark, out))
    assert_same_vectors(collect_vectors_by_id(saved_model.users), users)
    assert_same_vectors(collect_vectors_by_id(saved_model.books), books)


def test_multi_block_refresh_matches_exact_als(spark, tiny_dir, out):
    data, (users, books) = DataFolder(spark, tiny_dir), (
        load_stored_vectors(tiny_dir, side) for side in ("user", "book")
    )
    ratings = [
        row for row in load_rating_rows(tiny_dir) if row[0] in users and row[1] in books
    ]
    for _ in range(2):
        books |= solve_optimal_vectors(
            [(book, user, rating) for user, book, rating in ratings], users
        )
        users |= solve_optimal_vectors(ratings, books)
    model, _ = refresh_model(
        data.model(),
        data.training_ratings(),
        Workspace(spark, out),
        {},
        2,
        terms_per_block=400,
    )
    assert_same_vectors(collect_vectors_by_id(model.users), users)
    assert_same_vectors(collect_vectors_by_id(model.books), books)


def test_resumed_refresh_matches_uninterrupted_run(spark, tiny_dir, out):
    data = DataFolder(spark, tiny_dir)
    resumed_workspace = Workspace(spark, out)
    refresh_model(
        data.model(), data.training_ratings(), resumed_workspace, {}, sweeps=1
    )
    (model, history_df), (fresh_model, fresh_history_df) = (
        refresh_model(data.model(), data.training_ratings(), workspace, {}, sweeps=2)
        for workspace in (resumed_workspace, Workspace(spark))
    )
    assert resumed_workspace.version("sweeps/1") == "v000001"
    history = sorted(history_df.collect())
    assert history[0].objective > history[1].objective > history[2].objective
    np.testing.assert_allclose(history, sorted(fresh_history_df.collect()), rtol=1e-12)
    assert_same_vectors(
        collect_vectors_by_id(model.books),
        collect_vectors_by_id(fresh_model.books),
        tolerance=0,
    )


def test_load_rejects_vectors_from_different_fits(spark, odd_dir, out):
    model = DataFolder(spark, odd_dir).model()
    workspace = Workspace(spark, out)
    model.save(workspace, {"seed": 1})
    workspace.save(
        "user_vectors",
        model.users,
        note={"model_id": "a save that stopped halfway", "inputs": {"seed": 1}},
    )
    with pytest.raises(ValueError, match="different fits"):
        FactorModel.load(workspace)
    FactorModel.stage(workspace, {"seed": 1}, lambda: model)
    assert FactorModel.load(workspace).rank == 3


@pytest.mark.parametrize("folder", ["tiny_dir", "odd_dir"])
def test_bias_baseline_matches_alternating_updates(spark, request, out, folder):
    data_dir = request.getfixturevalue(folder)
    train = load_rating_rows(data_dir)
    held_out = load_held_out_rows(data_dir)
    global_mean = np.mean([row[2] for row in train])
    biases = [{}, {}]
    expected = []
    for sweep in range(11):
        for side in (1, 0) if sweep else ():
            residuals = defaultdict(list)
            for row in train:
                residuals[row[side]].append(
                    row[2] - global_mean - biases[1 - side].get(row[1 - side], 0)
                )
            biases[side] = {
                key: np.mean(values) / (1 + REG_PARAM)
                for key, values in residuals.items()
            }
        errors_by_split = (
            [
                rating - global_mean - biases[0].get(user, 0) - biases[1].get(book, 0)
                for user, book, rating in rows
            ]
            for rows in (train, held_out)
        )
        expected.append((sweep, *map(root_mean_square, errors_by_split)))
    np.testing.assert_allclose(
        sorted(bias_baseline(spark, data_dir, out).collect()), expected, rtol=1e-9
    )
    saved_biases = {
        row[:2]: row.offset for row in Workspace(spark, out).load("offsets").collect()
    }
    expected_biases = {
        (side, key): value
        for side, values in zip(("user", "book"), biases)
        for key, value in values.items()
    }
    assert saved_biases == pytest.approx(expected_biases)
