"""Dense linear algebra on row blocks of bounded size."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, size
from pyspark.sql.types import StructType

from latentshelf.kernels.arrays import outer_product_sums
from latentshelf.sources.storage import drop_intermediates, materialize

MATRIX_ENTRY_SCHEMA = "place BIGINT, value DOUBLE"

BlockKernel = Callable[[pa.Table, pa.Table], Iterable[pa.RecordBatch]]


def _partition_by_block(df: DataFrame, n_blocks: int) -> DataFrame:
    """Repartition to one partition per block. Columns are re-aliased because both cogroup sides may share a source."""
    aliased_cols = (f"`{name}` AS `{name}`" for name in df.columns if name != "block")
    return df.selectExpr(*aliased_cols, "INT(block) AS block").repartitionById(
        max(n_blocks, 1), "block"
    )


class Blocks:
    """Rows partitioned by `block` (0 to `n_blocks` - 1), with one task per block.

    The caller must ensure that each block fits in memory. Each block is replicated `n_lanes` times so that
    the replicas (lanes) can process different subsets of the other input in parallel.
    """

    def __init__(self, rows: DataFrame, n_blocks: int, n_lanes: int = 1):
        if n_lanes > 1:
            replica_ids = expr(
                f"explode(sequence(block * {n_lanes}, (block + 1) * {n_lanes} - 1))"
            )
            rows = rows.withColumn("block", replica_ids)
        self._n_lanes = n_lanes
        self.n_tasks = n_blocks * n_lanes
        self._rows = _partition_by_block(rows, self.n_tasks).sortWithinPartitions(
            "block"
        )

    def apply(
        self,
        other_df: DataFrame,
        kernel: BlockKernel,
        schema: StructType | str,
        lane_expr: str = "0",
    ) -> DataFrame:
        """Cogroup with `other_df` by block and run `kernel` on each group. `lane_expr` selects the block replica."""

        def run_kernel(block_rows, other_rows):
            if not (len(block_rows) and len(other_rows)):
                return pa.table({})
            return pa.Table.from_batches(list(kernel(block_rows, other_rows)))

        if self._n_lanes > 1:
            other_df = other_df.withColumn(
                "block",
                expr(f"block * {self._n_lanes} + {lane_expr} % {self._n_lanes}"),
            )
        other_blocks = _partition_by_block(other_df, self.n_tasks).groupBy("block")
        return (
            self._rows.groupBy("block")
            .cogroup(other_blocks)
            .applyInArrow(run_kernel, schema)
        )

    @contextmanager
    def kept_in_place(self) -> Iterator[None]:
        """Cache the blocks so that each iteration shuffles only the other input. Lost blocks are recomputed."""
        self._rows.persist()
        try:
            yield
        finally:
            self._rows.unpersist()


class LinkedBlocks:
    """Blocks whose rows reference changing values, such as the vectors of the books that users rated.

    `join_keys` yields the keys that a row references, named to match the key columns of the values. Keys are
    deduplicated per block, so even a hot key joins few rows.
    """

    def __init__(
        self, rows: DataFrame, n_blocks: int, join_keys: Column | str, n_lanes: int = 1
    ):
        self._needs = materialize(rows.select(join_keys, "block").distinct())
        self._blocks = Blocks(rows, n_blocks, n_lanes)

    def apply(
        self, values: DataFrame, kernel: BlockKernel, schema: str, lane_expr: str = "0"
    ) -> DataFrame:
        """Send each value once to every block that references it and run `kernel`. `lane_expr` selects the replica."""
        return self._blocks.apply(
            self._needs.join(values, self._needs.columns[:-1]),
            kernel,
            schema,
            lane_expr,
        )

    @contextmanager
    def kept_in_place(self) -> Iterator[None]:
        """Cache the blocks and their routing table across iterations, and release both on exit."""
        routing_table = self._needs
        keys = self._needs.columns[:-1]
        n_partitions = int(
            routing_table.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        repartitioned = routing_table.repartition(
            min(n_partitions, self._blocks.n_tasks), *keys
        )
        self._needs = repartitioned.sortWithinPartitions(*keys).persist()
        try:
            with self._blocks.kept_in_place():
                yield
        finally:
            self._needs.unpersist()
            drop_intermediates(routing_table)


def compute_gram_matrix(rows: DataFrame, vector_col: Column, width: int) -> np.ndarray:
    """Compute the Gram matrix X'X, where `vector_col` holds the rows of X.

    Each task pre-aggregates its rows, so only `width` ** 2 sums are shuffled per task and collected.
    """
    vectors = rows.select(vector_col.alias("values"))
    return sum_matrix_entries(
        vectors.mapInArrow(
            lambda batches: outer_product_sums(batches, width), MATRIX_ENTRY_SCHEMA
        ),
        width,
    )


def sum_matrix_entries(entries: DataFrame, width: int) -> np.ndarray:
    """Sum `MATRIX_ENTRY_SCHEMA` rows into a dense square matrix."""
    sums = entries.groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    flat_matrix = np.zeros(width * width)
    flat_matrix[sums["place"].to_numpy()] = sums["value"].to_numpy()
    return flat_matrix.reshape(width, width)


def get_vector_shape(vectors: DataFrame) -> tuple[int, int]:
    """Return the row count and the dimension of `features`, or (0, 0) if there are no rows."""
    n_vectors, dim = vectors.agg(count("*"), F.max(size("features"))).first()
    return n_vectors, dim or 0


def get_vector_dim(vectors: DataFrame) -> int:
    """Return the dimension of `features` in the first row, or 0 if there are no rows."""
    row = vectors.select(size("features")).first()
    return row[0] if row else 0
