"""Batched ridge regression: one solve per user or book in a block, for each of several models.

A block has `terms`, one per (entity, partner) pair, and each model's factors for those partners. Each term stores
its `partner_block` on the opposite side, so each solution lists the `blocks` that need it in the next step.
"""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from latentshelf.kernels.arrays import (
    start_offsets,
    split_into_tiles,
    to_lists,
    to_matrix,
    to_vectors,
)
from latentshelf.kernels.nonnegative import solve_from_rows, solve_from_systems

# Rating histories are bucketed by length within this ratio. Each bucket is padded and solved in batches.
_LENGTH_BUCKET_RATIO = 1.25
_WORKING_COPIES = 8
# Number of previous models of the same rank used to predict which coefficients of the next are zero.
_WARM_START_HISTORY = 2

BlockArrays = dict[str, np.ndarray]
PartnerFactors = dict[int, np.ndarray]


class LeastSquaresProblem(NamedTuple):
    """Solver settings: per-model regularisation, the non-negativity constraint and an optional shared Gram matrix."""

    reg_params: Sequence[float]
    nonnegative: bool = True
    background: np.ndarray | None = None


class _PaddedHistories(NamedTuple):
    """Terms for a batch of entities, padded to equal length. The scale is sqrt(weight), or 0 for padding."""

    entity_id: np.ndarray
    n_ratings: np.ndarray
    squares: np.ndarray
    blocks: pa.ListArray
    partner_rows: np.ndarray
    scales: np.ndarray
    targets: np.ndarray


def _distinct_per_run(
    values: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate 32-bit values within consecutive runs of the given lengths, returning (counts, values)."""
    pairs = np.sort(
        np.repeat(np.arange(len(lengths)), lengths) << 32 | values.astype(np.uint32)
    )
    pairs = pairs[np.append(True, pairs[1:] != pairs[:-1])]
    return np.bincount(pairs >> 32), pairs.astype(np.int32)


def arrange(terms: pa.Table) -> BlockArrays:
    """Convert a block's terms to model-independent arrays with one contiguous run per entity."""
    order = np.lexsort([terms["partner_id"].to_numpy(), terms["entity_id"].to_numpy()])

    def get_sorted_column(name: str) -> np.ndarray:
        return terms[name].to_numpy()[order]

    entity_ids, lengths = np.unique(get_sorted_column("entity_id"), return_counts=True)
    partner_ids, partner_rows = np.unique(
        get_sorted_column("partner_id"), return_inverse=True
    )
    n_blocks, blocks = _distinct_per_run(get_sorted_column("partner_block"), lengths)
    scales = np.sqrt(get_sorted_column("weight"))
    return {
        "entity_ids": entity_ids,
        "lengths": lengths,
        "n_ratings": np.add.reduceat(get_sorted_column("n"), start_offsets(lengths)),
        "squares": np.add.reduceat(get_sorted_column("square"), start_offsets(lengths)),
        "n_blocks": n_blocks,
        "blocks": blocks,
        "partner_ids": partner_ids,
        "partner_rows": partner_rows.astype(np.int32),
        "scales": scales,
        "targets": get_sorted_column("target") / scales,
    }


def _group_by_length(terms: BlockArrays, rank: int) -> Iterator[_PaddedHistories]:
    entity_ids, lengths, n_ratings, squares = (
        terms[name] for name in ("entity_ids", "lengths", "n_ratings", "squares")
    )
    partner_rows = terms["partner_rows"]
    scales = terms["scales"]
    targets = terms["targets"]
    starts = start_offsets(lengths)
    blocks = to_lists(terms["n_blocks"], terms["blocks"])

    buckets = np.ceil(np.log(lengths) / np.log(_LENGTH_BUCKET_RATIO))
    for bucket in np.unique(buckets):
        offsets = np.arange(lengths[buckets == bucket].max())
        for group in split_into_tiles(
            np.flatnonzero(buckets == bucket), _WORKING_COPIES * len(offsets) * rank
        ):
            is_valid = offsets < lengths[group, None]
            rows = starts[group, None] + offsets * is_valid
            padded = (
                partner_rows[rows],
                scales[rows] * is_valid,
                targets[rows] * is_valid,
            )
            yield _PaddedHistories(
                entity_ids[group],
                n_ratings[group],
                squares[group],
                blocks.take(group),
                *padded,
            )


def _group_by_model(vectors: pa.Table, sort_key: str) -> Iterator[tuple[int, pa.Table]]:
    model_nos = vectors["model_no"].to_numpy()
    ids = vectors[sort_key].to_numpy()
    vectors = vectors.combine_chunks()
    for model_no in np.unique(model_nos):
        rows = np.flatnonzero(model_nos == model_no)
        yield model_no, vectors.take(rows[np.argsort(ids[rows])])


def _build_partner_matrices(partners: pa.Table) -> PartnerFactors:
    return {
        model_no: to_matrix(rows["features"], None)
        for model_no, rows in _group_by_model(partners, "partner_id")
    }


def _build_regressions(
    terms: BlockArrays, partners: PartnerFactors
) -> Iterator[tuple[int, _PaddedHistories, np.ndarray, np.ndarray]]:
    """Yield the design matrices Y (scaled partner factors) and moments Y'r for each history group and model.

    Each group is yielded consecutively for all models of the same rank, in model order.
    """
    for rank in sorted({vectors.shape[1] for vectors in partners.values()}):
        model_nos = sorted(
            model_no
            for model_no, vectors in partners.items()
            if vectors.shape[1] == rank
        )
        for group in _group_by_length(terms, rank):
            # Most terms have weight 1 and need no scaling.
            needs_scaling = group.scales != 1
            scale_index = (
                np.nonzero(needs_scaling) if needs_scaling.mean() < 1 / 3 else ...
            )
            for model_no in model_nos:
                design = (
                    partners[model_no]
                    .take(group.partner_rows, axis=0)
                    .astype(np.float64, copy=False)
                )
                design[scale_index] *= group.scales[scale_index][..., None]
                yield model_no, group, design, (group.targets[:, None, :] @ design)[
                    :, 0
                ]


def _extrapolate_warm_start(
    reg_path: dict[float, np.ndarray], reg_param: float, shape: tuple[int, int]
) -> np.ndarray:
    """Estimate the warm start at `reg_param` by Lagrange extrapolation along the regularisation path."""
    warm_start = np.zeros(shape)
    for reg_i, values in reg_path.items():
        warm_start += values * math.prod(
            (reg_param - reg_j) / (reg_i - reg_j)
            for reg_j in reg_path
            if reg_j != reg_i
        )
    return warm_start


def _solve_normal_equations(
    grams: np.ndarray,
    moments: np.ndarray,
    l2_penalties: np.ndarray,
    problem: LeastSquaresProblem,
    warm_start: np.ndarray | None = None,
) -> np.ndarray:
    systems = grams + (0 if problem.background is None else problem.background)
    np.einsum("nii->ni", systems)[:] += l2_penalties[:, None]
    if problem.nonnegative:
        return solve_from_systems(systems, moments, warm_start)
    return np.linalg.solve(systems, moments[:, :, None])[:, :, 0]


def _solve_dual_with_shared_gram(
    design: np.ndarray,
    targets: np.ndarray,
    l2_penalties: np.ndarray,
    eigvals: np.ndarray,
    eigvecs: np.ndarray,
) -> np.ndarray:
    """Minimise |Yx - r|^2 + x'Bx + l2_penalty |x|^2, where Y has fewer rows than columns.

    The shared Gram matrix B is diagonal in its eigenbasis, which gives a dual system with one equation per row.
    """
    rotated = (design.reshape(-1, len(eigvecs)) @ eigvecs).reshape(design.shape)
    scaled = rotated / (eigvals.clip(min=0) + l2_penalties[:, None])[:, None, :]
    dual_systems = scaled @ rotated.transpose(0, 2, 1)
    np.einsum("nii->ni", dual_systems)[:] += 1
    return (
        np.linalg.solve(dual_systems, targets[:, :, None]).transpose(0, 2, 1) @ scaled
    )[:, 0] @ eigvecs.T


def _build_solution_batch(
    model_no: int,
    entities: tuple[np.ndarray, np.ndarray, np.ndarray, pa.ListArray],
    factors: np.ndarray,
    moments: np.ndarray,
    partner_squared_norms: np.ndarray,
    reg_param: float,
) -> pa.RecordBatch:
    """Build a batch of factors and loss terms. At the optimum x, total loss is the sum of squared ratings minus x'Y'r."""
    entity_id, n_ratings, squares, blocks = entities
    penalty = reg_param * n_ratings * np.einsum("ni,ni->n", factors, factors)
    return pa.record_batch(
        {
            "entity_id": entity_id,
            "model_no": np.full(len(factors), model_no, np.int32),
            "n_ratings": n_ratings,
            "blocks": blocks,
            "features": to_vectors(factors),
            "squared_error": np.maximum(
                squares - np.einsum("ni,ni->n", factors, moments) - penalty, 0
            ),
            "penalty": penalty,
            "partner_penalty": reg_param * partner_squared_norms,
        }
    )


def solve_block(
    terms: pa.Table, partners: pa.Table, problem: LeastSquaresProblem
) -> Iterator[pa.RecordBatch]:
    """Solve for the factors of every entity whose full rating history is in this block."""
    return solve_arranged(arrange(terms), _build_partner_matrices(partners), problem)


def solve_arranged(
    terms: BlockArrays, partners: PartnerFactors, problem: LeastSquaresProblem
) -> Iterator[pa.RecordBatch]:
    """Solve a block from the output of `arrange` and per-model factor matrices aligned with its `partner_ids`.

    Models that differ only in reg_param have similar active sets, so each is warm-started from the previous ones.
    """
    is_plain_nnls = problem.nonnegative and problem.background is None
    eigenpairs = (
        None
        if problem.nonnegative or problem.background is None
        else np.linalg.eigh(problem.background)
    )
    reg_path, last_group = {}, None
    for model_no, group, design, moments in _build_regressions(terms, partners):
        reg_param = problem.reg_params[model_no]
        reg_path = (
            dict(list(reg_path.items())[-_WARM_START_HISTORY:])
            if group is last_group
            else {}
        )
        last_group = group
        reg_path[reg_param] = warm_start = _extrapolate_warm_start(
            reg_path, reg_param, moments.shape
        )
        if is_plain_nnls and design.shape[1] < design.shape[2]:
            factors = solve_from_rows(
                design, group.targets, reg_param * group.n_ratings, warm_start
            )
        elif eigenpairs and design.shape[1] < design.shape[2]:
            factors = _solve_dual_with_shared_gram(
                design, group.targets, reg_param * group.n_ratings, *eigenpairs
            )
        else:
            factors = _solve_normal_equations(
                design.transpose(0, 2, 1) @ design,
                moments,
                reg_param * group.n_ratings,
                problem,
                warm_start,
            )
        values = design.reshape(len(design), 1, -1)
        yield _build_solution_batch(
            model_no,
            group[:4],
            factors,
            moments,
            (values @ values.transpose(0, 2, 1)).ravel(),
            reg_param,
        )


def equation_shares(terms: pa.Table, partners: pa.Table) -> Iterator[pa.RecordBatch]:
    """Compute partial normal equations for the ratings in this block. They can be summed across blocks."""
    return arranged_shares(arrange(terms), _build_partner_matrices(partners))


def arranged_shares(
    terms: BlockArrays, partners: PartnerFactors
) -> Iterator[pa.RecordBatch]:
    """Compute partial normal equations from the output of `arrange` and the partner factor matrices."""
    for model_no, group, design, moments in _build_regressions(terms, partners):
        yield pa.record_batch(
            {
                "entity_id": group.entity_id,
                "model_no": np.full(len(design), model_no, np.int32),
                "n_ratings": group.n_ratings,
                "blocks": group.blocks,
                "squares": group.squares,
                "moments": to_vectors(moments),
                "gram": to_vectors(
                    (design.transpose(0, 2, 1) @ design).reshape(len(design), -1)
                ),
            }
        )


def add_shares(shares: pa.Table) -> pa.Table:
    """Sum partial normal equations for one entity and model into a single row."""
    return pa.table(
        {
            **{name: shares[name][:1] for name in ("entity_id", "model_no")},
            **{
                name: shares[name].to_numpy().sum(keepdims=True)
                for name in ("n_ratings", "squares")
            },
            "blocks": to_vectors(np.unique(pc.list_flatten(shares["blocks"]))[None]),
            **{
                name: to_vectors(to_matrix(shares[name]).sum(axis=0, keepdims=True))
                for name in ("moments", "gram")
            },
        }
    )


def solve_from_partial_sums(shares: pa.Table, problem: LeastSquaresProblem) -> pa.Table:
    """Sum all partial normal equations for one entity and model, then solve for its factors."""
    totals = add_shares(shares)
    model_no = totals["model_no"][0].as_py()
    moments = to_matrix(totals["moments"])
    grams = to_matrix(totals["gram"]).reshape(1, moments.size, moments.size)
    n_ratings, squares = (totals[name].to_numpy() for name in ("n_ratings", "squares"))
    reg_param = problem.reg_params[model_no]
    factors = _solve_normal_equations(grams, moments, reg_param * n_ratings, problem)
    entity = (
        shares["entity_id"].to_numpy()[:1],
        n_ratings,
        squares,
        totals["blocks"].combine_chunks(),
    )
    return pa.table(
        _build_solution_batch(
            model_no, entity, factors, moments, np.einsum("nii->n", grams), reg_param
        )
    )


def squared_errors(ratings: pa.Table, vectors: pa.Table) -> Iterator[pa.RecordBatch]:
    """Count a block's ratings that have both user and book factors, and sum their squared error, per model and split.

    Each row of `ratings` represents `n` identical ratings.
    """
    for model_no, model_vectors in _group_by_model(vectors, "entity_id"):
        matrix = to_matrix(model_vectors["features"])
        scorable = ratings
        for side in ("user", "book"):
            ids = pc.if_else(
                pc.equal(model_vectors["side"], side), model_vectors["entity_id"], None
            )
            scorable = scorable.append_column(
                side, pc.index_in(ratings[f"{side}_id"], ids, skip_nulls=True)
            )
        scorable = scorable.drop_null()
        user_indices = scorable["user"].to_numpy()
        book_indices = scorable["book"].to_numpy()
        errors = scorable["rating"].to_numpy().astype(float)
        for rows in split_into_tiles(
            np.arange(len(errors)), _WORKING_COPIES * matrix.shape[1]
        ):
            errors[rows] -= np.einsum(
                "ni,ni->n", matrix[user_indices[rows]], matrix[book_indices[rows]]
            )
        splits = scorable["split_name"].combine_chunks().dictionary_encode()
        counts = scorable["n"].to_numpy()
        yield pa.record_batch(
            {
                "model_no": np.full(len(splits.dictionary), model_no, np.int32),
                "split_name": splits.dictionary,
                "n_scored": np.bincount(splits.indices, counts).astype(np.int64),
                "squared_error": np.bincount(
                    splits.indices, counts * errors**2
                ).astype(float),
            }
        )
