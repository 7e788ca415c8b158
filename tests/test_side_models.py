"""Test cold-start, projection and clustering models against held-out data or brute-force references."""

from functools import partial

import numpy as np
import pytest

from latentshelf.models.cold_start import RIDGE_PENALTY, infer_vectors_from_metadata
from latentshelf.models.neighbour_map import lay_out
from latentshelf.plans.exploration.queries import (
    cluster_books,
    neighbour_map_2d,
    project_vectors_2d,
)
from latentshelf.session import run_concurrently
from latentshelf.sources.tables import create_local_df
from tests.helpers import (
    root_mean_square,
    select,
    load_stored_vectors,
    create_vector_df,
    collect_vectors_by_id,
)


def load_all_vectors(data_dir):
    return {
        (side, entity_id): vector
        for side in ("user", "book")
        for entity_id, vector in load_stored_vectors(data_dir, side).items()
    }


def find_nearest_neighbours(points, k):
    """Return the indices of each point's k nearest neighbours, excluding the point itself."""
    squared_norms = (points**2).sum(axis=1)
    squared_distances = squared_norms[:, None] + squared_norms - 2 * points @ points.T
    np.fill_diagonal(squared_distances, np.inf)
    return np.argsort(squared_distances, axis=1)[:, :k]


def compute_neighbour_recall(vectors, positions, k=10):
    """Return the mean fraction of each vector's k nearest neighbours preserved in the embedding."""
    return np.mean(
        [
            len(set(expected) & set(actual)) / k
            for expected, actual in zip(
                find_nearest_neighbours(vectors, k),
                find_nearest_neighbours(positions, k),
            )
        ]
    )


def test_inferred_vectors_match_closed_form_ridge_solution(spark):
    rng = np.random.default_rng(0)
    design = rng.random((500, 400)) * (rng.random((500, 400)) < 0.01)
    vectors = (3 + design @ rng.normal(size=(400, 2))).astype(np.float32)
    feature_rows = [
        (int(book), f"f{feature_index}", design[book, feature_index])
        for book, feature_index in zip(*design.nonzero())
    ]
    predicted_df = infer_vectors_from_metadata(
        spark.range(500).toDF("book_id"),
        create_vector_df(spark, "book_id", dict(enumerate(vectors[:450]))),
        create_local_df(
            spark,
            feature_rows,
            "book_id BIGINT, feature_name STRING, feature_value DOUBLE",
        ),
        rank=2,
        tolerance=1e-6,
    )
    design_with_intercept = np.column_stack([design, np.ones(500)])
    effects = np.linalg.solve(
        design_with_intercept[:450].T @ design_with_intercept[:450]
        + np.diag([RIDGE_PENALTY] * 400 + [0]),
        design_with_intercept[:450].T @ vectors[:450],
    )
    np.testing.assert_allclose(
        [row.features for row in sorted(predicted_df.collect())],
        design_with_intercept @ effects,
        atol=1e-5,
    )


def test_learns_high_cardinality_author_features(spark):
    author_vectors = np.random.default_rng(0).random((2000, 2))
    author_by_book = {book: book % 2000 for book in range(42_000)}
    train_df = create_vector_df(
        spark,
        "book_id",
        {book: author_vectors[author_by_book[book]] for book in range(40_000)},
    )
    features_df = create_local_df(
        spark,
        [(book, f"author={author}", 1.0) for book, author in author_by_book.items()],
        "book_id BIGINT, feature_name STRING, feature_value DOUBLE",
    )
    predicted = collect_vectors_by_id(
        infer_vectors_from_metadata(
            spark.range(40_000, 42_000).toDF("book_id"), train_df, features_df, 2
        )
    )
    assert (
        root_mean_square(
            vector - author_vectors[author_by_book[book]]
            for book, vector in predicted.items()
        )
        < author_vectors.std() / 4
    )


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_projection_uses_principal_axes_of_book_vectors(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    vectors = load_all_vectors(data_dir)
    book_matrix = np.array(list(load_stored_vectors(data_dir, "book").values()))
    axes = np.linalg.svd(
        book_matrix - book_matrix.mean(axis=0), full_matrices=False
    ).Vh[:2]
    axes *= np.sign(axes[[0, 1], np.abs(axes).argmax(axis=1)])[:, None]
    rows = project_vectors_2d(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(vectors)
    expected = [axes @ (vectors[row[:2]] - book_matrix.mean(axis=0)) for row in rows]
    np.testing.assert_allclose([(row.x, row.y) for row in rows], expected, atol=1e-9)


def test_main_genre_breaks_ties_by_code_point(spark, odd_dir):
    main_genres = {
        row[:2]: row.main_genre
        for row in project_vectors_2d(spark, odd_dir).collect()
        if row.main_genre
    }
    assert main_genres == {("book", 1): "epic", ("book", 2): "Ａ", ("book", 3): " "}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_clusters_are_compact_and_converged(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    book_vectors = load_stored_vectors(data_dir, "book")
    rows = cluster_books(spark, data_dir).collect()
    assert sorted(row.book_id for row in rows) == sorted(book_vectors)
    points = np.array([book_vectors[row.book_id] for row in rows])
    labels = np.array([row.cluster_id for row in rows])
    centroids = {label: points[labels == label].mean(axis=0) for label in set(labels)}
    assigned_distances = np.linalg.norm(
        points - [centroids[label] for label in labels], axis=1
    )
    min_distances = np.linalg.norm(
        points[:, None] - list(centroids.values()), axis=2
    ).min(axis=1)
    np.testing.assert_allclose(
        [row.centre_distance for row in rows], assigned_distances, atol=1e-9
    )
    assert set(labels) <= set(range(10))
    assert (assigned_distances <= min_distances + 1e-9).mean() >= 0.98
    assert (assigned_distances**2).sum() < 0.6 * np.square(
        points - points.mean(axis=0)
    ).sum()


def test_neighbour_map_recall_exceeds_pca_regardless_of_partitioning(spark, small_dir):
    book_vectors = dict(sorted(load_stored_vectors(small_dir, "book").items()))
    books_df = create_vector_df(spark, "book_id", book_vectors)
    points = np.array(list(book_vectors.values()))
    layout_dfs = run_concurrently(
        spark,
        *(
            partial(
                lay_out, books_df, points_per_region=-(-len(book_vectors) // n_regions)
            )
            for n_regions in (1, 16)
        ),
    )
    layout_positions = (
        np.array([(row.x, row.y) for row in sorted(layout_df.collect())])
        for layout_df in layout_dfs
    )
    single_region_recall, multi_region_recall = (
        compute_neighbour_recall(points, positions) for positions in layout_positions
    )
    pca_positions = (
        points
        @ np.linalg.svd(points - points.mean(axis=0), full_matrices=False).Vh[:2].T
    )
    assert abs(single_region_recall - multi_region_recall) < 0.03
    assert multi_region_recall > 2 * compute_neighbour_recall(points, pca_positions)


def test_identical_vectors_have_same_map_position(spark, odd_dir):
    positions = {
        row[:2]: (row.x, row.y) for row in neighbour_map_2d(spark, odd_dir).collect()
    }
    assert positions.keys() == load_all_vectors(odd_dir).keys()
    assert np.isfinite(list(positions.values())).all()
    assert (
        positions["book", 1]
        == positions["book", 2]
        != positions["book", 3]
        == positions["user", -100]
    )
