"""PCA projection and k-means clustering of latent vectors."""

from collections.abc import Sequence

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, broadcast, concat, lit

from latentshelf import defaults
from latentshelf.functions.vectors import distance, weighted_mean_vector, sum_of
from latentshelf.operators.blocks import compute_gram_matrix, get_vector_dim

N_CLUSTERS = 10

_MAX_ITERATIONS = 40


def build_pca_columns(
    vectors: DataFrame, output_cols: Sequence[str] = ("x", "y")
) -> list[Column]:
    """Build expressions that center `features` on the mean of `vectors` and project onto their top principal components.

    Each component is oriented so its largest-magnitude loading is positive. Coordinates are null if `vectors` is empty.
    """
    dim = get_vector_dim(vectors)
    if not dim:
        return [lit(None).cast("double").alias(name) for name in output_cols]
    gram = compute_gram_matrix(vectors, concat(array(lit(1.0)), "features"), dim + 1)
    moments = gram / gram[0, 0]
    mean = moments[0, 1:]
    _, components = np.linalg.eigh(moments[1:, 1:] - np.outer(mean, mean))
    components = np.vstack([components.T[::-1], np.zeros((len(output_cols), dim))])

    def project_onto(component: np.ndarray) -> Column:
        loadings = component * np.sign(component[np.abs(component).argmax()])
        return sum_of(
            [
                f"(features[{i}] - {mean[i]:.17e}) * {loadings[i]:.17e}"
                for i in range(dim)
            ]
        )

    return [
        project_onto(component).alias(name)
        for component, name in zip(components, output_cols)
    ]


def assign_clusters(
    vectors: DataFrame, n_clusters: int = N_CLUSTERS, seed: int = defaults.SEED
) -> DataFrame:
    """Add each vector's k-means `cluster_id` and its `centre_distance` from the cluster centroid."""
    dim = get_vector_dim(vectors)
    if dim:
        points = vectors.withColumn("point", array_to_vector("features"))
        model = KMeans(
            featuresCol="point", k=n_clusters, seed=seed, maxIter=_MAX_ITERATIONS
        ).fit(points)
        assignments = model.setPredictionCol("cluster_id").transform(points)
    else:
        assignments = vectors.withColumn("cluster_id", lit(0))
    centroids = assignments.groupBy("cluster_id").agg(
        weighted_mean_vector("features", dim).alias("centre")
    )
    return assignments.join(broadcast(centroids), "cluster_id").select(
        *vectors.columns,
        "cluster_id",
        distance("features", "centre", dim).alias("centre_distance"),
    )
