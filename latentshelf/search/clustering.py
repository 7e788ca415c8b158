"""K-means clustering of items into cells, which exact and approximate search use to prune candidates."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import get, lit, pmod, xxhash64

from latentshelf import defaults
from latentshelf.functions.columns import literal_array
from latentshelf.functions.draws import random_bits
from latentshelf.functions.vectors import elementwise
from latentshelf.kernels.arrays import (
    partition_by_widest_axis,
    start_offsets,
    to_matrix,
)
from latentshelf.kernels.cells import ITERATIONS, cell_sums, with_nearest_centre
from latentshelf.session import choose_task_count
from latentshelf.sources.storage import drop_intermediates, materialize

BROADCAST_CELLS = 16_384

_MIN_COMPARISONS_PER_TASK = 1 << 21
_MAX_COMPARISONS_PER_TASK = 1 << 30


def assign_cells(
    items: DataFrame,
    n_items: int,
    n_cells: int,
    max_cell_size: int,
    seed: int = defaults.SEED,
) -> DataFrame:
    """Add a contiguous, zero-based `cell` id to each item. Similar cells get nearby ids.

    `n_items` may be approximate. Cells larger than `max_cell_size` are split by a hash of the items' first column.
    """
    centroids = _train_centroids(items, n_items, n_cells, seed)
    clustered = repartition_by_comparisons(items, n_items * n_cells).mapInArrow(
        partial(with_nearest_centre, centres=centroids),
        items.withColumn("cell", lit(None).cast("int")).schema,
    )
    return _split_large_cells(materialize(clustered), max_cell_size)


def repartition_by_comparisons(df: DataFrame, n_comparisons: int) -> DataFrame:
    """Size partitions by the number of row-centroid comparisons, since byte size is a poor proxy for that cost."""
    n_tasks = choose_task_count(
        df.sparkSession,
        n_comparisons,
        _MIN_COMPARISONS_PER_TASK,
        _MAX_COMPARISONS_PER_TASK,
    )
    return df.repartition(n_tasks, df.columns[0]) if n_tasks > 1 else df


def _train_centroids(
    items: DataFrame, n_items: int, n_cells: int, seed: int
) -> np.ndarray:
    """Run Lloyd's algorithm on all distinct vectors, initialised by content hash to be independent of partitioning."""
    grouped_by_hash = items.groupBy(
        random_bits("cell centres", seed, "features").alias("draw")
    )
    points = materialize(grouped_by_hash.agg(F.min("features").alias("features")))
    centroids = to_matrix(
        points.orderBy("draw").limit(n_cells).toArrow()["features"]
    ).copy()
    mean = elementwise("sum(sums[{i}]) / sum(n)", centroids.shape[1]).alias("mean")
    for _ in range(ITERATIONS):
        partial_sums = repartition_by_comparisons(points, n_items * n_cells).mapInArrow(
            partial(cell_sums, centres=centroids),
            "cell BIGINT, n BIGINT, sums ARRAY<DOUBLE>",
        )
        cell_means = partial_sums.groupBy("cell").agg(mean).toArrow()
        centroids[cell_means["cell"].to_numpy()] = to_matrix(cell_means["mean"])
    drop_intermediates(points)
    # Keep similar centroids adjacent so that a query's cells span few shards.
    return centroids[np.concatenate(partition_by_widest_axis(centroids, 1))]


def _compute_cell_sizes(clustered: DataFrame) -> np.ndarray:
    counts = clustered.groupBy("cell").count().toArrow()
    return np.bincount(counts["cell"].to_numpy(), counts["count"].to_numpy()).astype(
        np.int64
    )


def _split_large_cells(clustered: DataFrame, max_cell_size: int) -> DataFrame:
    """Split and renumber cells so that none is empty or much larger than `max_cell_size`."""
    sizes = _compute_cell_sizes(clustered)
    n_splits = np.maximum(1, -(-sizes // max_cell_size))
    if (n_splits > 1).any():
        split_index = pmod(
            xxhash64(clustered.columns[0]),
            get(literal_array(n_splits.tolist(), "int"), "cell"),
        )
        split_offset = get(
            literal_array(start_offsets(n_splits).tolist(), "int"), "cell"
        )
        clustered = clustered.withColumn(
            "cell", (split_offset + split_index).cast("int")
        )
        sizes = _compute_cell_sizes(clustered)
    return clustered.withColumn(
        "cell", get(literal_array(start_offsets(sizes > 0).tolist(), "int"), "cell")
    )
