"""Models that differ only in reg_param warm-start each other's active sets and match independent solves."""

import numpy as np
import pyarrow as pa
import pytest

from latentshelf.kernels.arrays import to_matrix
from latentshelf.kernels.least_squares import (
    LeastSquaresProblem,
    arrange,
    solve_arranged,
)

N_ENTITIES, RANK = 100, 30


def make_rating_histories(length):
    """Return arranged terms and partner vectors for fixed-length rating histories with some duplicate ratings."""
    rng = np.random.default_rng(0)
    n_terms = N_ENTITIES * length
    ratings = rng.integers(1, 6, n_terms).astype(float)
    counts = 1 + (rng.random(n_terms) < 0.1)
    terms = pa.table(
        {
            "entity_id": np.arange(n_terms) // length,
            "partner_id": np.arange(n_terms),
            "partner_block": np.zeros(n_terms, np.int32),
            "n": counts,
            "weight": counts.astype(float),
            "target": counts * ratings,
            "square": counts * ratings**2,
        }
    )
    return arrange(terms), rng.normal(size=(n_terms, RANK)) / RANK**0.5


def solved(terms, partner_factors, reg_params):
    """Solve the least-squares problems and return one factor matrix per model."""
    solutions = pa.Table.from_batches(
        list(
            solve_arranged(
                terms, dict(enumerate(partner_factors)), LeastSquaresProblem(reg_params)
            )
        )
    )
    return [
        to_matrix(
            solutions["features"].filter(solutions["model_no"].to_numpy() == model_no)
        )
        for model_no in range(len(partner_factors))
    ]


@pytest.mark.parametrize("length", [RANK // 2, RANK * 2])
def test_warm_start_solves_fewer_systems_than_independent_fits(monkeypatch, length):
    (terms, vectors), reg_params = (
        make_rating_histories(length),
        np.linspace(0.05, 0.14, 10).tolist(),
    )
    n_systems, original_solve = [0], np.linalg.solve

    def counting_solve(systems, moments):
        n_systems[-1] += len(systems)
        return original_solve(systems, moments)

    monkeypatch.setattr(np.linalg, "solve", counting_solve)
    independent_solutions = [
        solved(terms, [vectors], [reg_param])[0] for reg_param in reg_params
    ]
    n_systems.append(0)
    np.testing.assert_allclose(
        solved(terms, [vectors] * 10, reg_params), independent_solutions, atol=1e-12
    )
    assert n_systems[1] < n_systems[0] / 2


@pytest.mark.parametrize("length", [1, RANK // 2, RANK * 2])
def test_dissimilar_models_solved_jointly_match_independent_fits(length):
    terms, vectors = make_rating_histories(length)
    partner_factors = [
        vectors,
        -vectors,
        vectors[:, :7],
        vectors * 0,
        np.abs(vectors),
        vectors[::-1],
    ]
    reg_params = [0.1, 0.1, 0.2, 0.1 + 1e-12, 5.0, 0.001]
    for joint_solution, factors, reg_param in zip(
        solved(terms, partner_factors, reg_params), partner_factors, reg_params
    ):
        np.testing.assert_allclose(
            joint_solution, solved(terms, [factors], [reg_param])[0], atol=1e-10
        )
