"""Multi-output ridge regression on sparse features, for a vocabulary of any size."""

import logging
import math
from functools import partial, reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    lit,
    monotonically_increasing_id,
)

from latentshelf.functions.columns import sum_or_zero
from latentshelf.functions.vectors import elementwise
from latentshelf.kernels.parcels import unpack_all
from latentshelf.kernels.ridge import (
    SUMS_PARTITION,
    arrange_entries,
    arrange_features,
    block_products,
    first_residuals,
    next_residuals,
    summed_effects,
)
from latentshelf.operators.joins import join_dimension
from latentshelf.operators.racks import (
    MESSAGE_SCHEMA,
    kept_in_racks,
    materialize_messages,
    map_partitions_with_messages,
)
from latentshelf.session import choose_task_count
from latentshelf.sources.storage import (
    drop_intermediates,
    freeing_intermediates,
    materialize,
)

log = logging.getLogger(__name__)

TOLERANCE = 2e-3
MAX_STEPS = 200
MIN_ENTRIES_PER_BLOCK = 50_000
ENTRIES_PER_BLOCK = 1_000_000
VALUES_PER_SHARD = 1 << 21


def sum_effects(features: DataFrame, effects: DataFrame, rank: int) -> DataFrame:
    """Return (book_id, vector), summing `feature_value` times `effect` over each book's features."""
    weighted_sum = elementwise("sum(feature_value * effect[{i}])", rank)
    return (
        join_dimension(features, effects, "feature_name")
        .groupBy("book_id")
        .agg(weighted_sum.alias("vector"))
    )


def _sum_per_feature(
    features: DataFrame, vectors: DataFrame, rank: int, *extra_aggs: Column
) -> DataFrame:
    weighted_sum = elementwise("sum(feature_value * vector[{i}])", rank)
    return (
        join_dimension(features, vectors, "book_id")
        .groupBy("feature_name")
        .agg(weighted_sum.alias("sum"), *extra_aggs)
    )


def fit_ridge_effects(
    features: DataFrame,
    targets: DataFrame,
    rank: int,
    penalty: Column,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Fit (feature_name, effect) to minimise the squared error plus `penalty` times each effect's squared L2 norm.

    `features` has (book_id, feature_name, feature_value) for the books in `targets`, which has (book_id, vector).
    The normal equations are solved by Jacobi-preconditioned conjugate gradient until the relative residual reaches
    `tolerance`. Book blocks and feature shards are partitioned once. Each step writes one vector per feature, which
    every block reads, and one partial sum per feature per block. Effects are never collected or broadcast.
    """
    features = features.filter(isnotnull("feature_name") & isnotnull("feature_value"))
    with freeing_intermediates() as retain:
        diagonal = (F.sum(col("feature_value") ** 2) + penalty).alias("diagonal")
        feature_sums = _sum_per_feature(
            features, targets, rank, diagonal, count("*").alias("n_entries")
        )
        vocabulary = materialize(
            feature_sums.withColumns(
                {
                    "feature_no": monotonically_increasing_id(),
                    "penalty": penalty.cast("double"),
                }
            )
        )
        n_features, n_entries = vocabulary.agg(
            count("*"), sum_or_zero("n_entries")
        ).first()
        if not n_features:
            return retain(
                materialize(
                    vocabulary.select("feature_name", col("sum").alias("effect"))
                )
            )

        n_blocks = choose_task_count(
            features.sparkSession, n_entries, MIN_ENTRIES_PER_BLOCK, ENTRIES_PER_BLOCK
        )
        n_shards = math.ceil(n_features * rank / VALUES_PER_SHARD)
        feature_ids = vocabulary.select("feature_name", "feature_no")
        entries = join_dimension(features, feature_ids, "feature_name").selectExpr(
            "book_id",
            "feature_no",
            "feature_value",
            f"INT(pmod(xxhash64(book_id), {n_blocks})) AS block",
        )
        equations = vocabulary.selectExpr(
            "feature_no",
            "diagonal",
            "penalty",
            "sum AS moments",
            f"INT(feature_no % {n_shards}) AS block",
        )
        with (
            kept_in_racks(entries, n_blocks, n_blocks, arrange_entries) as blocks,
            kept_in_racks(equations, n_shards, 1, arrange_features) as shards,
        ):
            effects = _solve_conjugate_gradient(blocks, shards, rank, tolerance)
            return retain(
                materialize(
                    feature_ids.join(effects, "feature_no").select(
                        "feature_name", "effect"
                    )
                )
            )


def _solve_conjugate_gradient(
    blocks: list, shards: list, rank: int, tolerance: float
) -> DataFrame:
    """Solve for (feature_no, effect) using the step sizes of Chronopoulos and Gear (1989).

    Each residual is computed from the previous two. The search direction and effects are linear combinations of the
    preconditioned residuals, so only their weights are tracked between steps and the effects are summed once.
    """
    n_shards = len(shards)
    equations = reduce(DataFrame.union, (shard_df for _, shard_df in shards))
    residuals = [
        materialize_messages(
            equations.mapInArrow(
                partial(first_residuals, n_shards=n_shards), MESSAGE_SCHEMA
            )
        )
    ]
    multiply = partial(block_products, rank=rank, n_shards=n_shards)
    direction = np.zeros((0, rank))
    weights = np.zeros((1, rank))
    initial_sq_norm = None
    prev_sq_norm = np.zeros(rank)
    prev_step_size = np.zeros(rank)
    for step_no in range(MAX_STEPS):
        shared_residuals = (
            residuals[-1]
            .filter(col("rack") != SUMS_PARTITION)
            .withColumn("rack", lit(0))
        )
        products = materialize_messages(
            map_partitions_with_messages(
                blocks, shared_residuals, multiply, MESSAGE_SCHEMA
            )
        )
        sq_norm, curvature = _merge_partial_sums(residuals[-1].union(products))
        initial_sq_norm = initial_sq_norm or sq_norm.sum()
        if sq_norm.sum() <= tolerance**2 * initial_sq_norm:
            break
        beta = _safe_divide(sq_norm, prev_sq_norm)
        step_size = _safe_divide(
            sq_norm, curvature - _safe_divide(beta * sq_norm, prev_step_size)
        )
        momentum = _safe_divide(step_size * beta, prev_step_size)
        prev_sq_norm = sq_norm
        prev_step_size = step_size
        direction = np.vstack([beta * direction, np.ones(rank)])
        weights = np.vstack([weights + step_size * direction, np.zeros(rank)])

        update_residuals = partial(
            next_residuals,
            step_no=step_no,
            step=step_size,
            momentum=momentum,
            n_shards=n_shards,
        )
        residuals.append(
            materialize_messages(
                map_partitions_with_messages(
                    shards,
                    reduce(DataFrame.union, residuals[-2:], products),
                    update_residuals,
                    MESSAGE_SCHEMA,
                )
            )
        )
        drop_intermediates(products)
    else:
        log.warning(
            "the ridge fit has not reached its tolerance in %d steps", MAX_STEPS
        )
    compute_effects = partial(summed_effects, weights=weights)
    return map_partitions_with_messages(
        shards,
        reduce(DataFrame.union, residuals),
        compute_effects,
        "feature_no BIGINT, effect ARRAY<DOUBLE>",
    )


def _merge_partial_sums(messages: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Merge the tasks' partial sums into the residual's squared norm and the curvature along it, per dimension."""
    partial_sums = list(
        unpack_all(
            messages.filter(col("rack") == SUMS_PARTITION).toArrow().to_batches()
        )
    )
    return tuple(
        sum(batch[name].to_numpy() for batch in partial_sums)
        for name in ("size", "curvature")
    )


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    """Divide elementwise, returning 0 for non-positive denominators so that converged dimensions stop updating."""
    return np.divide(
        numerator, denominator, out=np.zeros(len(numerator)), where=denominator > 0
    )
