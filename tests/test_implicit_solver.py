"""Tests that implicit ALS solves short histories exactly, using one equation per interaction."""

import numpy as np
import pyarrow as pa

from latentshelf.kernels.arrays import to_matrix
from latentshelf.kernels.least_squares import (
    LeastSquaresProblem,
    arrange,
    solve_arranged,
)


def test_short_history_uses_one_equation_per_interaction(monkeypatch):
    fixed_factors = np.random.default_rng(0).normal(size=(8, 12))
    weights = np.array([1.0, 4.0, 6.0])
    gram_matrix = fixed_factors.T @ fixed_factors
    observed_factors = fixed_factors[:3]
    solve = np.linalg.solve
    system_sizes = []
    expected = solve(
        gram_matrix
        + observed_factors.T * weights @ observed_factors
        + 0.1 * 3 * np.eye(12),
        observed_factors.T @ (1 + weights),
    )

    def spy_solve(systems, rhs):
        system_sizes.append(systems.shape[-1])
        return solve(systems, rhs)

    monkeypatch.setattr(np.linalg, "solve", spy_solve)
    pairs = {
        "entity_id": [7] * 3,
        "partner_id": [0, 1, 2],
        "partner_block": [0] * 3,
        "n": [1] * 3,
    }
    terms = arrange(
        pa.table(
            {**pairs, "weight": weights, "target": 1 + weights, "square": 1 + weights}
        )
    )
    [solution] = solve_arranged(
        terms, {0: observed_factors}, LeastSquaresProblem([0.1], False, gram_matrix)
    )
    np.testing.assert_allclose(to_matrix(solution["features"])[0], expected, atol=1e-11)
    assert system_sizes == [3]
