"""Exact non-negative ridge regression for a batch of small problems."""

from collections.abc import Callable

import numpy as np

_MAX_FULL_EXCHANGES = 3
_TOLERANCE = 1e-12


def _solve_by_block_pivoting(
    warm_start: np.ndarray,
    solve_subproblems: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Solve a batch of problems by block principal pivoting (Judice and Pires, 1994).

    Variables are split into a free set and an active set fixed at zero. Given problem indices and free masks,
    `solve_subproblems` returns each free variable's optimum and each active variable's scaled negative gradient.
    All infeasible variables are exchanged; once progress stalls only the last is, which guarantees termination.

    Negative entries of `warm_start` form the initial active set, which affects the work but not the solution.
    The array is overwritten with the final iterate, so it can warm-start similar problems.
    """
    (n_problems, rank), free_mask = warm_start.shape, ~(warm_start < 0)
    min_infeasible = np.full(n_problems, rank + 1)
    exchanges_left = np.zeros(n_problems, int)
    pending = np.arange(n_problems)
    tolerance = _TOLERANCE
    while len(pending):
        is_free = free_mask[pending]
        warm_start[pending] = iterates = solve_subproblems(pending, is_free)
        infeasible = (iterates > 0) != is_free
        unconverged = infeasible.any(axis=1)
        pending = pending[unconverged]
        magnitudes = np.abs(iterates[unconverged])
        infeasible = infeasible[unconverged] & (
            magnitudes > tolerance * magnitudes.max(axis=1, keepdims=True)
        )

        n_infeasible = infeasible.sum(axis=1)
        exchanges_left[pending] = np.where(
            n_infeasible < min_infeasible[pending],
            _MAX_FULL_EXCHANGES,
            exchanges_left[pending] - 1,
        )
        min_infeasible[pending] = np.minimum(min_infeasible[pending], n_infeasible)
        if len(stalled := np.flatnonzero(exchanges_left[pending] < 0)):
            infeasible[stalled] &= (
                np.cumsum(infeasible[stalled], axis=1) == n_infeasible[stalled, None]
            )
        free_mask[pending] ^= infeasible
        # Relax the tolerance on each iteration so that rounding error cannot cause infinite cycling.
        pending = pending[n_infeasible > 0]
        tolerance = tolerance * 1.01
    return np.maximum(warm_start, 0) * free_mask


def _select_problems(batch: np.ndarray, problem_indices: np.ndarray) -> np.ndarray:
    """Select problems, avoiding a copy for the full batch. Most converge in that first, full-batch iteration."""
    return batch if len(problem_indices) == len(batch) else batch[problem_indices]


def solve_from_systems(
    systems: np.ndarray, moments: np.ndarray, warm_start: np.ndarray | None = None
) -> np.ndarray:
    """Minimise x'Ax - 2b'x over x >= 0, for positive definite systems A."""

    def solve_subproblems(
        problem_indices: np.ndarray, is_free: np.ndarray
    ) -> np.ndarray:
        system = _select_problems(systems, problem_indices)
        rhs = moments[problem_indices]
        if is_free.all():
            return np.linalg.solve(system, rhs[:, :, None])[:, :, 0]
        reduced, (batch_indices, active_indices) = system.copy(), np.nonzero(~is_free)
        reduced[batch_indices, active_indices] = reduced[
            batch_indices, :, active_indices
        ] = 0
        reduced[batch_indices, active_indices, active_indices] = 1
        solution = np.linalg.solve(reduced, (rhs * is_free)[:, :, None])
        return np.where(
            is_free,
            solution[:, :, 0],
            (rhs - (system @ solution)[:, :, 0]) / np.einsum("nii->ni", system),
        )

    return _solve_by_block_pivoting(
        np.zeros(moments.shape) if warm_start is None else warm_start, solve_subproblems
    )


def solve_from_rows(
    design: np.ndarray,
    targets: np.ndarray,
    l2_penalties: np.ndarray,
    warm_start: np.ndarray | None = None,
) -> np.ndarray:
    """Minimise |Yx - r|^2 + l2_penalty |x|^2 over x >= 0, where Y has fewer rows than columns.

    The dual system has one equation per row. Most books have far fewer ratings than the model has
    dimensions, so the dual form is much cheaper for them.
    """

    def solve_subproblems(
        problem_indices: np.ndarray, is_free: np.ndarray
    ) -> np.ndarray:
        selected_design = _select_problems(design, problem_indices)
        free_columns = selected_design.transpose(0, 2, 1).copy()
        free_columns[~is_free] = 0
        dual_systems = selected_design @ free_columns
        np.einsum("nii->ni", dual_systems)[:] += l2_penalties[problem_indices, None]
        return (
            np.linalg.solve(dual_systems, targets[problem_indices, :, None]).transpose(
                0, 2, 1
            )
            @ selected_design
        )[:, 0]

    return _solve_by_block_pivoting(
        np.zeros((len(design), design.shape[2])) if warm_start is None else warm_start,
        solve_subproblems,
    )
