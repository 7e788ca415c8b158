"""Ridge regression is correct regardless of partitioning, and its iterations require no shuffle."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from latentshelf.models import ridge
from latentshelf.sources.tables import create_local_df
from tests.helpers import count_shuffled_rows, collect_vectors_by_id

RNG = np.random.default_rng(0)
DESIGN_MATRIX = RNG.random((60, 5)) * (RNG.random((60, 5)) < [0.03, 0.1, 0.3, 0.5, 1])
# The last target dimension is all zeros, so it has converged before the first iteration.
TARGETS = RNG.normal(size=(60, 3)) * [1, 1, 0]


@pytest.fixture
def fit(spark):
    rows = [
        (int(book), f"f{feature_index}", DESIGN_MATRIX[book, feature_index])
        for book, feature_index in zip(*DESIGN_MATRIX.nonzero())
    ]
    rows += [(0, None, 1.0), (0, "f0", None)]
    features_df = create_local_df(
        spark, rows, "book_id BIGINT, feature_name STRING, feature_value DOUBLE"
    )
    targets_df = create_local_df(
        spark, enumerate(TARGETS.tolist()), "book_id BIGINT, vector ARRAY<DOUBLE>"
    )
    return lambda: ridge.fit_ridge_effects(features_df, targets_df, 3, lit(0.5), 1e-9)


def test_sharded_fit_matches_closed_form_solution(fit, monkeypatch):
    monkeypatch.setattr(ridge, "ENTRIES_PER_BLOCK", 50)
    monkeypatch.setattr(ridge, "VALUES_PER_SHARD", 8)
    effects = collect_vectors_by_id(fit().withColumnRenamed("effect", "features"))
    expected = np.linalg.solve(
        DESIGN_MATRIX.T @ DESIGN_MATRIX + 0.5 * np.eye(5), DESIGN_MATRIX.T @ TARGETS
    )
    np.testing.assert_allclose(
        [effects[name] for name in sorted(effects)], expected, atol=1e-9
    )


def test_additional_iterations_do_not_shuffle(spark, fit, as_if_large, monkeypatch):
    shuffled_row_counts = []
    for n_steps in (1, 2):
        monkeypatch.setattr(ridge, "MAX_STEPS", n_steps)
        shuffled_row_counts.append(count_shuffled_rows(spark, fit))
    assert shuffled_row_counts[0] == shuffled_row_counts[1]
