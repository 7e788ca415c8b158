"""Non-linear 2-D embedding of vectors that keeps nearest neighbours close.

The embedding is a force-directed layout of the k-nearest-neighbour graph, initialised with PCA.
Points are partitioned into regions of similar vectors. In each iteration, one task per region updates
that region's points, then a join supplies the new positions of its neighbours in other regions. Each
point is also hashed to a few regions as a negative sample, approximating repulsion from the rest of the map.
"""

import math
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    col,
    concat,
    explode,
    floor,
    inline,
    lit,
    pmod,
    sqrt,
    stddev_pop,
    transform,
    xxhash64,
)

from latentshelf import defaults
from latentshelf.functions.draws import random_bits
from latentshelf.functions.vectors import dot
from latentshelf.kernels.layout import relax
from latentshelf.models.geometry import build_pca_columns
from latentshelf.operators.blocks import LinkedBlocks, get_vector_shape
from latentshelf.operators.joins import join_dimension
from latentshelf.operators.numbering import number_rows
from latentshelf.search.approximate import CellIndex, index_members, without_self
from latentshelf.session import run_concurrently
from latentshelf.sources.storage import (
    drop_intermediates,
    freeing_intermediates,
    materialize,
)

N_NEIGHBOURS = 12
N_ITERATIONS = 20
POINTS_PER_REGION = 4_000

_NEGATIVE_SAMPLE_COPIES = 4
_STEPS_PER_ITERATION = 20
_INITIAL_STEP_SIZE = 4.0
# The initial standard deviation is this value times sqrt(n_points), which keeps the density constant.
_INITIAL_SPREAD = 0.25
_POSITION_SCHEMA = "point_id BIGINT, x DOUBLE, y DOUBLE"


def lay_out(
    vectors: DataFrame,
    n_neighbours: int = N_NEIGHBOURS,
    sweeps: int = N_ITERATIONS,
    seed: int = defaults.SEED,
    points_per_region: int = POINTS_PER_REGION,
) -> DataFrame:
    """Add embedding coordinates `x` and `y` to rows with `features`. Identical vectors map to the same point."""
    keyed_vectors = vectors.withColumn("point_id", xxhash64("features"))
    points = materialize(
        keyed_vectors.groupBy("point_id").agg(F.min("features").alias("features"))
    )
    n_points, dim = get_vector_shape(points)
    if n_points < 2:
        return vectors.withColumns({"x": lit(0.0), "y": lit(0.0)})

    with freeing_intermediates() as retain:
        graph, positions = run_concurrently(
            vectors.sparkSession,
            lambda: _build_knn_graph(points, dim, n_neighbours, seed),
            lambda: materialize(_init_positions(points, n_points)),
        )
        n_regions = math.ceil(n_points / points_per_region)
        graph = graph.withColumn(
            "block", floor((col("row_num") - 1) / math.ceil(n_points / n_regions))
        )
        regions = LinkedBlocks(
            materialize(_build_region_links(graph, n_regions, seed)),
            n_regions,
            "point_id",
        )

        step_schedule = (
            _INITIAL_STEP_SIZE
            * np.linspace(1, 0, sweeps * _STEPS_PER_ITERATION, endpoint=False) ** 2
        )
        with regions.kept_in_place():
            for iteration, step_sizes in enumerate(np.split(step_schedule, sweeps)):
                kernel = partial(
                    relax,
                    n_points=n_points,
                    step_sizes=step_sizes,
                    seed=seed + iteration,
                )
                positions, prev_positions = (
                    materialize(regions.apply(positions, kernel, _POSITION_SCHEMA)),
                    positions,
                )
                drop_intermediates(prev_positions)
        retain(positions)
    drop_intermediates(points)
    return join_dimension(keyed_vectors, positions, "point_id").drop("point_id")


def _build_region_links(graph: DataFrame, n_regions: int, seed: int) -> DataFrame:
    """Build the input for each region (`block`): its points, outgoing and incoming edges, and negative samples."""
    neighbour = inline(arrays_zip("neighbours", "strengths")).alias("other", "strength")
    edges = graph.select("point_id", "block", neighbour)
    self_loops = graph.select(
        "block", col("point_id").alias("own_id"), "point_id", lit(0.0).alias("strength")
    )
    outgoing = edges.select("block", "point_id", "other", "strength")
    point_blocks = graph.select(col("point_id").alias("other"), "block")
    incoming = join_dimension(edges.drop("block"), point_blocks, "other").select(
        "block", "other", "point_id", "strength"
    )
    sampled_regions = (
        pmod(random_bits("crowd", seed + i, "point_id"), lit(n_regions))
        for i in range(_NEGATIVE_SAMPLE_COPIES)
    )
    replicas = graph.withColumn(
        "visited", explode(array_distinct(array(*sampled_regions)))
    )
    negative_samples = replicas.filter(col("visited") != col("block")).select(
        "visited", lit(None), "point_id", lit(None)
    )
    return self_loops.union(outgoing).union(incoming).union(negative_samples)


def _build_knn_graph(
    points: DataFrame, dim: int, n_neighbours: int, seed: int
) -> DataFrame:
    """Return each point's `neighbours`, edge weights (`strengths`) and a `row_num` that keeps similar points together.

    The nearest point to q is the p that maximises q.p - p.p / 2, so appending one dimension to both
    queries and items turns the dot-product search into a Euclidean one.
    """
    queries = points.select(
        "point_id", concat("features", array(lit(1.0))).alias("features")
    )
    augmented_features = concat(
        "features", array(-dot("features", "features", dim) / 2)
    )
    items = points.select(
        col("point_id").alias("neighbour_id"), augmented_features.alias("features")
    )
    index = CellIndex(
        index_members(materialize(items), n_neighbours + 1, seed), n_neighbours + 1
    )
    adjacency = without_self(index.search(queries), n_neighbours).select(
        "point_id",
        col("matches.neighbour_id").alias("neighbours"),
        transform("matches", lambda _, i: 1 / sqrt(i + 1)).alias("strengths"),
    )
    cells = index.members.select(col("neighbour_id").alias("point_id"), "cell")
    return number_rows(adjacency.join(cells, "point_id"), ["cell", "point_id"]).drop(
        "cell"
    )


def _init_positions(points: DataFrame, n_points: int) -> DataFrame:
    projected = points.select("point_id", *build_pca_columns(points))
    scale = (
        _INITIAL_SPREAD
        * math.sqrt(n_points)
        / (projected.agg(stddev_pop("x")).first()[0] or 1.0)
    )
    return projected.withColumns({"x": col("x") * scale, "y": col("y") * scale})
