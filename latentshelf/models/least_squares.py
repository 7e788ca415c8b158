"""ALS half-step: solve for the user or book vectors while the other side is held fixed.

MLlib's ALS does this internally, but only for one model with random initialisation. Folding in new users,
refreshing a stored model and fitting a parameter grid in one run all need direct access to the step.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, ExitStack, contextmanager, nullcontext
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    count,
    isnull,
    lit,
    pmod,
    when,
    xxhash64,
)

from latentshelf.functions.columns import sum_or_zero
from latentshelf.kernels.least_squares import (
    LeastSquaresProblem,
    add_shares,
    arrange,
    arranged_shares,
    equation_shares,
    solve_arranged,
    solve_block,
    solve_from_partial_sums,
)
from latentshelf.kernels.parcels import unpack_all
from latentshelf.kernels.relay import GRAM_PARTITION, pack_vectors, with_partners
from latentshelf.operators.blocks import MATRIX_ENTRY_SCHEMA, Blocks, sum_matrix_entries
from latentshelf.operators.joins import join_dimension
from latentshelf.operators.racks import (
    MESSAGE_SCHEMA,
    held,
    kept_in_racks,
    materialize_messages,
    map_partitions_with_messages,
)
from latentshelf.session import run_concurrently, choose_task_count
from latentshelf.sources.schemas import USER_BOOK_KEY
from latentshelf.sources.storage import materialize

TERMS_PER_BLOCK = 2_000_000
ROWS_PER_BLOCK = 500_000
MIN_TERMS_PER_BLOCK = 5_000
BLOCKS_PER_BUCKET = 48
PARTIALS_PER_MERGE = 64

_ENTITY_SCHEMA = "entity_id BIGINT, model_no INT, n_ratings BIGINT, blocks ARRAY<INT>"
_SOLUTION_SCHEMA = f"{_ENTITY_SCHEMA}, features ARRAY<DOUBLE>, squared_error DOUBLE, penalty DOUBLE, partner_penalty DOUBLE"
_PARTIAL_SUMS_SCHEMA = (
    f"{_ENTITY_SCHEMA}, squares DOUBLE, moments ARRAY<DOUBLE>, gram ARRAY<DOUBLE>"
)


def build_explicit_terms(ratings: DataFrame, weight: Column | None = None) -> DataFrame:
    """Aggregate ratings, including duplicates, into one weighted squared-error term per (user, book)."""
    rating = col("rating").cast("double")
    weight = lit(1.0) if weight is None else weight.cast("double")
    return ratings.groupBy(*USER_BOOK_KEY).agg(
        count("*").alias("n"),
        F.sum(weight).alias("weight"),
        F.sum(weight * rating).alias("target"),
        F.sum(weight * rating * rating).alias("square"),
    )


def build_implicit_terms(interactions: DataFrame, alpha: float) -> DataFrame:
    """Build loss terms with confidence 1 + alpha * rating, as increments over the baseline for unobserved pairs."""
    extra_confidence = col("rating") * float(alpha)
    return interactions.groupBy(*USER_BOOK_KEY).agg(
        count("*").alias("n"),
        F.sum(extra_confidence).alias("weight"),
        F.sum(1 + extra_confidence).alias("target"),
        F.sum(1 + extra_confidence).alias("square"),
    )


class BlockCounts(NamedTuple):
    """Number of blocks and of lanes per block. A lane is a block replica that handles a subset of the models."""

    n_blocks: int
    n_lanes: int


def choose_block_counts(
    spark: SparkSession,
    n_rows: int,
    n_models: int,
    rows_per_block: int = ROWS_PER_BLOCK,
) -> BlockCounts:
    """Choose block and lane counts that bound the block size and use the available cores.

    Spare cores parallelise across models first, because each extra block needs its own copy of the vectors.
    """
    n_tasks = choose_task_count(
        spark, n_rows * n_models, MIN_TERMS_PER_BLOCK, rows_per_block * n_models
    )
    n_lanes = min(n_models, n_tasks // max(1, math.ceil(n_rows / rows_per_block)))
    return BlockCounts(n_tasks // n_lanes, n_lanes)


class _BlockLayout:
    """Partitioning of one side's terms. Unsalted keys use blocks 0, 1, ... and salted keys use blocks -1, -2, ..."""

    def __init__(
        self, terms: DataFrame, side: str, terms_per_block: int, n_models: int
    ):
        self.key, self.partner_key = (
            USER_BOOK_KEY if side == "user" else reversed(USER_BOOK_KEY)
        )
        terms_per_salt = math.ceil(terms_per_block / 8)
        key_counts = (
            terms.groupBy(self.key)
            .count()
            .withColumn("n_parts", ceil(col("count") / terms_per_salt))
        )
        is_skewed = col("n_parts") > 1
        n_unsalted, n_salted, n_salts, self.most_parts = key_counts.agg(
            sum_or_zero("count", ~is_skewed),
            sum_or_zero("count", is_skewed),
            sum_or_zero("n_parts", is_skewed),
            F.max("n_parts"),
        ).first()
        self.n_terms = n_unsalted + n_salted
        self.is_large = self.n_terms > terms_per_block / 4
        # Bucketed blocks share one copy of the vectors, so they do not benefit from lanes.
        n_models = 1 if self.is_large else n_models
        self.light = choose_block_counts(
            terms.sparkSession, n_unsalted, n_models, terms_per_block
        )
        salted_counts = choose_block_counts(
            terms.sparkSession, n_salted, n_models, terms_per_block
        )
        self.heavy = (
            BlockCounts(min(salted_counts.n_blocks, n_salts), salted_counts.n_lanes)
            if n_salted
            else None
        )
        self._heavy_entities = (
            materialize(key_counts.filter(is_skewed).drop("count"))
            if n_salted
            else None
        )

    def place(self, terms: DataFrame, output_col: str) -> DataFrame:
        """Add each term's block ID as `output_col`."""
        block = pmod(xxhash64(self.key), lit(self.light.n_blocks))
        if not self.heavy:
            return terms.withColumn(output_col, block.cast("int"))
        salt = pmod(xxhash64(self.partner_key), "n_parts")
        salted_block = -1 - pmod(xxhash64(self.key, salt), lit(self.heavy.n_blocks))
        block = when(isnull("n_parts"), block).otherwise(salted_block)
        return (
            join_dimension(terms, self._heavy_entities, self.key, "left")
            .withColumn(output_col, block.cast("int"))
            .drop("n_parts")
        )


class SideSolver:
    """Reusable least-squares solver for all user vectors or all book vectors in a set of loss terms.

    An entity's terms are normally solved within one block. An entity larger than an eighth of a block is
    salted across several; each emits partial sums of the normal equations, which are tree-aggregated.
    The terms are read more than once, as are the fixed side's vectors if `is_salted` is true.

    `addresses` is a routing table with one row per fixed vector, listing the distinct `blocks` that need it.
    Each solve shuffles a copy of the vector to each of those blocks, so iterative callers should use
    `in_racks` when `is_large` is true.
    """

    def __init__(
        self,
        terms: DataFrame,
        layout: _BlockLayout,
        partner_layout: _BlockLayout | None = None,
    ):
        self.key = layout.key
        self.n_terms = layout.n_terms
        self.is_salted = bool(layout.heavy)
        self._layout = layout
        terms = layout.place(terms, "block")
        self.addresses = terms.groupBy(layout.partner_key).agg(
            collect_set("block").alias("blocks")
        )
        if partner_layout:
            terms = partner_layout.place(terms, "partner_block")
        else:
            terms = terms.withColumn("partner_block", lit(0))
        terms = terms.withColumnsRenamed(
            {layout.key: "entity_id", layout.partner_key: "partner_id"}
        )
        self.is_large = layout.is_large
        self._terms = terms
        self._racked = None
        self._light = Blocks(terms.filter("block >= 0"), *layout.light)
        self._heavy = layout.heavy and Blocks(
            _select_salted_blocks(terms), *layout.heavy
        )

    @classmethod
    def of(
        cls,
        terms: DataFrame,
        side: str,
        terms_per_block: int = TERMS_PER_BLOCK,
        n_models: int = 1,
    ) -> "SideSolver":
        """Create a standalone solver for the `user` or `book` side."""
        return cls(terms, _BlockLayout(terms, side, terms_per_block, n_models))

    @classmethod
    def pair(
        cls, terms: DataFrame, terms_per_block: int = TERMS_PER_BLOCK, n_models: int = 1
    ) -> tuple["SideSolver", "SideSolver"]:
        """Create user and book solvers that route their solutions to each other's blocks."""
        layout_builders = (
            partial(_BlockLayout, terms, side, terms_per_block, n_models)
            for side in ("user", "book")
        )
        user_layout, book_layout = run_concurrently(
            terms.sparkSession, *layout_builders
        )
        return cls(terms, user_layout, book_layout), cls(
            terms, book_layout, user_layout
        )

    @contextmanager
    def kept_in_place(self) -> Iterator[None]:
        """Cache the partitioned terms so that repeated solves shuffle only vectors."""
        self.addresses.persist()
        try:
            with self._light.kept_in_place(), (
                self._heavy.kept_in_place() if self._heavy else nullcontext()
            ):
                yield
        finally:
            self.addresses.unpersist()

    @contextmanager
    def in_racks(self) -> Iterator["RackedSolver"]:
        """Persist the terms in buckets of blocks. Results must be materialized before the context exits.

        A nested context reuses the outer context's buckets.
        """
        if self._racked:
            yield self._racked
            return
        term_groups = [(self._terms.filter("block >= 0"), self._layout.light)]
        term_groups += (
            [(_select_salted_blocks(self._terms), self._layout.heavy)]
            if self.is_salted
            else []
        )
        with ExitStack() as stack:
            stack.callback(self.addresses.persist().unpersist)
            bucket_contexts = (
                kept_in_racks(terms, counts.n_blocks, BLOCKS_PER_BUCKET, arrange)
                for terms, counts in term_groups
            )
            self._racked = RackedSolver(
                self._layout, self.addresses, *map(stack.enter_context, bucket_contexts)
            )
            try:
                yield self._racked
            finally:
                self._racked = None

    def solve(self, fixed_vectors: DataFrame, reg_param: float) -> DataFrame:
        """Return each entity's non-negative vector that minimises `squared_error` + `penalty`, given all fixed vectors.

        The penalty is `reg_param` times `n_ratings` times the vector's squared L2 norm.
        `partner_penalty` is the same quantity for the fixed vectors of those ratings.
        """
        return self.solve_many(
            fixed_vectors.withColumn("model_no", lit(0)),
            LeastSquaresProblem([reg_param]),
        ).drop("model_no")

    def solve_many(
        self, fixed_vectors: DataFrame, problem: LeastSquaresProblem
    ) -> DataFrame:
        """Like `solve`, but for any `problem` and several models at once, identified by a zero-based `model_no`."""
        key = self._layout.partner_key
        routed_vectors = fixed_vectors.select(key, "model_no", "features").join(
            self.addresses, key
        )
        return self.solve_addressed(routed_vectors, problem).drop("blocks")

    def solve_addressed(
        self, fixed_vectors: DataFrame, problem: LeastSquaresProblem
    ) -> DataFrame:
        """Like `solve_many`, but for vectors that list their destination `blocks`. Uses one shuffle and no join.

        The output of either solver from `pair` can be passed directly to the other.
        """
        _validate_problem(problem)
        key = self._layout.partner_key
        block_vectors = fixed_vectors.selectExpr(
            f"{key} AS partner_id", "model_no", "features", "explode(blocks) AS block"
        )
        unsalted_vectors = (
            block_vectors.filter("block >= 0") if self._heavy else block_vectors
        )
        solutions = self._light.apply(
            unsalted_vectors,
            partial(solve_block, problem=problem),
            _SOLUTION_SCHEMA,
            "model_no",
        )
        if self._heavy:
            partial_sums = self._heavy.apply(
                _select_salted_blocks(block_vectors),
                equation_shares,
                _PARTIAL_SUMS_SCHEMA,
                "model_no",
            )
            solutions = solutions.union(
                _solve_from_partial_sums(partial_sums, self._layout.most_parts, problem)
            )
        return solutions.withColumnRenamed("entity_id", self.key)


class RackedSolver:
    """Bucketed `SideSolver` that sends each vector once per bucket instead of shuffling it once per block."""

    def __init__(
        self,
        layout: _BlockLayout,
        routing_table: DataFrame,
        unsalted_buckets: list,
        salted_buckets: list | None = None,
    ):
        self.key = layout.key
        self._layout = layout
        self._addresses = routing_table
        self._light = unsalted_buckets
        self._heavy = salted_buckets

    def pack(self, fixed_vectors: DataFrame, with_gram: bool = False) -> DataFrame:
        """Pack vectors that list their destination `blocks` into messages, ready to materialize or cache."""
        vectors = fixed_vectors.select(
            col(self._layout.partner_key).alias("entity_id"),
            "model_no",
            "features",
            "blocks",
        )
        return vectors.mapInArrow(
            partial(
                pack_vectors, blocks_per_rack=BLOCKS_PER_BUCKET, with_gram=with_gram
            ),
            MESSAGE_SCHEMA,
        )

    def holding(self, messages: DataFrame) -> AbstractContextManager[DataFrame]:
        """Cache messages for this solver's buckets, which read them like materialized messages."""
        n_buckets = max(len(self._light), len(self._heavy or ()))
        return held(
            messages, [GRAM_PARTITION, *range(n_buckets)] if n_buckets > 1 else ()
        )

    def solve(self, fixed_vectors: DataFrame, reg_param: float) -> DataFrame:
        """Run the bucketed equivalent of `SideSolver.solve`."""
        key = self._layout.partner_key
        routed_vectors = fixed_vectors.select(
            key, lit(0).alias("model_no"), "features"
        ).join(self._addresses, key)
        return self.solve_posted(
            materialize_messages(self.pack(routed_vectors)),
            LeastSquaresProblem([reg_param]),
        ).drop("model_no")

    def solve_posted(
        self, messages: DataFrame, problem: LeastSquaresProblem
    ) -> DataFrame:
        """Run the bucketed equivalent of `SideSolver.solve_addressed` on packed vectors."""
        solutions = _apply_kernel(
            self._light,
            messages,
            partial(solve_arranged, problem=problem),
            _SOLUTION_SCHEMA,
        )
        salted_solutions = self._solve_salted(messages, problem)
        return (
            solutions if salted_solutions is None else solutions.union(salted_solutions)
        ).withColumnRenamed("entity_id", self.key)

    def relay(self, messages: DataFrame, problem: LeastSquaresProblem) -> DataFrame:
        """Solve and, in the same tasks, pack the vectors as float32 messages for the paired solver."""
        with_gram = problem.background is not None
        pack = partial(
            pack_vectors,
            blocks_per_rack=BLOCKS_PER_BUCKET,
            dtype=np.float32,
            with_gram=with_gram,
        )
        packed = _apply_kernel(
            self._light,
            messages,
            lambda *block: pack(solve_arranged(*block, problem)),
            MESSAGE_SCHEMA,
        )
        salted_solutions = self._solve_salted(messages, problem)
        return (
            packed
            if salted_solutions is None
            else packed.union(salted_solutions.mapInArrow(pack, MESSAGE_SCHEMA))
        )

    def _solve_salted(
        self, messages: DataFrame, problem: LeastSquaresProblem
    ) -> DataFrame | None:
        _validate_problem(problem)
        if not self._heavy:
            return None
        partial_sums = _apply_kernel(
            self._heavy, messages, arranged_shares, _PARTIAL_SUMS_SCHEMA
        )
        return _solve_from_partial_sums(partial_sums, self._layout.most_parts, problem)


def read_gram_matrix(messages: DataFrame, rank: int) -> np.ndarray:
    """Read the Gram matrix X'X from messages packed with `with_gram=True`."""
    return sum_matrix_entries(
        messages.filter(col("rack") == GRAM_PARTITION).mapInArrow(
            unpack_all, MATRIX_ENTRY_SCHEMA
        ),
        rank,
    )


def _apply_kernel(
    buckets: list, messages: DataFrame, kernel: Callable, schema: str
) -> DataFrame:
    return map_partitions_with_messages(
        buckets, messages, partial(with_partners, kernel=kernel), schema
    )


def _validate_problem(problem: LeastSquaresProblem) -> None:
    if min(problem.reg_params) <= 0:
        raise ValueError(
            f"solutions are only unique for a positive reg_param, not {min(problem.reg_params)}"
        )


def _solve_from_partial_sums(
    partial_sums: DataFrame, n_partials: int, problem: LeastSquaresProblem
) -> DataFrame:
    """Tree-aggregate up to `n_partials` partial sums per salted entity, then solve the normal equations."""
    while n_partials > PARTIALS_PER_MERGE:
        n_partials = math.ceil(n_partials / PARTIALS_PER_MERGE)
        salted_sums = partial_sums.withColumn(
            "part", pmod(xxhash64("moments"), lit(n_partials))
        )
        partial_sums = salted_sums.groupBy(
            "entity_id", "model_no", "part"
        ).applyInArrow(add_shares, _PARTIAL_SUMS_SCHEMA)
    return partial_sums.groupBy("entity_id", "model_no").applyInArrow(
        lambda group: solve_from_partial_sums(group, problem), _SOLUTION_SCHEMA
    )


def _select_salted_blocks(df: DataFrame) -> DataFrame:
    """Select the rows in salted blocks (-1, -2, ...) and renumber those blocks from 0."""
    return df.filter("block < 0").withColumn("block", -1 - col("block"))
