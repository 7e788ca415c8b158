"""Exact top-k search with pruning by vector norm and direction (Teflioudi, Gemulla and Mykytiuk, 2015).

The first shard holds the vectors with the largest norms. Every query searches it to get a threshold (`floor`): a lower
bound on its final k-th best score. The other shards hold k-means cells of similar vectors. A query is routed only
to shards with a cell that could reach its threshold, and scores only the vectors with a large enough norm.

Large shards are streamed in batches while partial results stay in the task, so only final top-k lists are emitted.
Vectors with the largest norms come first, which raises the thresholds early and lets most queries skip later batches.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    get,
    lit,
    struct,
)

from latentshelf.functions.columns import literal_array
from latentshelf.functions.vectors import elementwise, norm
from latentshelf.kernels.arrays import start_offsets
from latentshelf.kernels.cells import route_queries_to_shards
from latentshelf.kernels.top_k import exact_matches, streamed_matches
from latentshelf.operators.blocks import get_vector_shape
from latentshelf.operators.joins import join_dimension
from latentshelf.operators.numbering import number_rows
from latentshelf.search.clustering import BROADCAST_CELLS, assign_cells
from latentshelf.search.shards import (
    as_queries,
    limit_duplicate_vectors,
    should_stream_shard,
    items_per_streamed_shard,
    matches_type,
    merge_top_k,
    search_shards,
)
from latentshelf.sources.storage import materialize


def exact_top_k(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    exclude: DataFrame | None = None,
    shard_size: int | None = None,
) -> DataFrame:
    """Return the top k items for each query, or all items if there are fewer than k.

    `exclude` holds (query, item) pairs to omit, using the same id column names as the inputs. They are masked
    before top-k selection, so excluded items never take up a slot in the results.
    """
    query_id_col = queries.columns[0]
    item_id_col = items.columns[0]
    n_items, length = get_vector_shape(items)
    shard_size = shard_size or items_per_streamed_shard(length)
    max_copies = k if exclude is None else None
    # A single streamed shard drops excess duplicate vectors during its sort, which avoids a shuffle.
    if exclude is None and (
        n_items > shard_size or not should_stream_shard(n_items, length)
    ):
        items = limit_duplicate_vectors(items, k)
        if n_items > shard_size:
            # The remaining items may fit in one shard, making clustering unnecessary.
            items = materialize(items)
            n_items = items.count()
    packed_items = items.select(
        struct(*items.drop("features").columns).alias("item"), "features"
    )
    if not n_items:
        return queries.select(
            query_id_col, array().cast(matches_type(packed_items)).alias("matches")
        )
    if n_items <= shard_size:
        shards = packed_items.withColumn("shard", lit(0))
    else:
        shards, cells = _assign_shards(packed_items, n_items, length, shard_size)

    def search(requests: DataFrame) -> DataFrame:
        if exclude is None:
            requests = requests.withColumn("banned", array().cast("array<bigint>"))
        else:
            exclusions = _group_exclusions_by_shard(
                exclude.select(query_id_col, item_id_col), shards
            )
            requests = materialize(
                requests.join(exclusions, ["query_id", "shard"], "left")
            )
        streamed = should_stream_shard(min(n_items, shard_size), length)
        kernel = streamed_matches if streamed else exact_matches
        return search_shards(
            requests, shards, kernel, k, streamed, -norm("features", length), max_copies
        )

    results = search(
        as_queries(queries).withColumns({"shard": lit(0), "floor": lit(-math.inf)})
    )
    if n_items > shard_size:
        initial_results = materialize(results)
        follow_up_results = search(
            _build_follow_up_requests(as_queries(queries), initial_results, cells, k)
        )
        results = merge_top_k(
            initial_results.unionByName(follow_up_results),
            len(cells["shard"].unique()) + 1,
            k,
        )
    return results.select(col("query_id").alias(query_id_col), "matches")


def _group_exclusions_by_shard(
    excluded_pairs: DataFrame, shards: DataFrame
) -> DataFrame:
    """Collect excluded item ids per (query_id, shard), which bounds each array by the shard size."""
    query_id_col, item_id_col = excluded_pairs.columns
    item_shards = shards.select(col("item")[item_id_col].alias(item_id_col), "shard")
    return (
        join_dimension(excluded_pairs.distinct(), item_shards, item_id_col)
        .groupBy(col(query_id_col).alias("query_id"), "shard")
        .agg(collect_list(item_id_col).alias("banned"))
    )


def _assign_shards(
    items: DataFrame, n_items: int, length: int, shard_size: int
) -> tuple[DataFrame, pa.Table]:
    """Return the items with a `shard` column, and the bounds and shard of each cell outside the first shard.

    Cells are grouped into shards by similar norm, then by similar direction.
    """
    ranked_by_norm = number_rows(
        items.withColumn("norm", norm("features", length)), [desc("norm"), "item"]
    )
    in_first_shard = col("row_num") <= shard_size
    n_cells = min(BROADCAST_CELLS, math.ceil(2 * math.sqrt(n_items)))
    clustered = assign_cells(
        ranked_by_norm.filter(~in_first_shard), n_items, n_cells, shard_size
    )
    bounds = clustered.groupBy("cell").agg(
        count("*").alias("size"),
        F.max("norm").alias("longest"),
        elementwise("max(features[{i}])", length).alias("highest"),
        elementwise("min(features[{i}])", length).alias("lowest"),
    )
    cells = bounds.toArrow().sort_by("cell")
    norm_buckets = np.array_split(
        np.argsort(-cells["longest"].to_numpy()),
        math.ceil(math.sqrt(n_items / shard_size)),
    )
    cell_order = np.concatenate(list(map(np.sort, norm_buckets)))
    cell_shards = np.empty(len(cells), np.int64)
    cell_shards[cell_order] = (
        1 + start_offsets(cells["size"].to_numpy()[cell_order]) // shard_size
    )
    first_shard = ranked_by_norm.filter(in_first_shard).select(
        *items.columns, lit(0).alias("shard")
    )
    shards = first_shard.union(
        clustered.select(
            *items.columns, get(literal_array(cell_shards.tolist(), "int"), "cell")
        )
    )
    return shards, cells.append_column("shard", [cell_shards])


def _build_follow_up_requests(
    queries: DataFrame, initial_results: DataFrame, cells: pa.Table, k: int
) -> DataFrame:
    """Build a request for each remaining shard that could reach the query's score threshold."""
    threshold = coalesce(get("matches", k - 1)["score"], lit(-math.inf))
    with_threshold = queries.join(
        initial_results.select("query_id", threshold.alias("floor")), "query_id"
    )
    broadcast_cells = queries.sparkSession.sparkContext.broadcast(cells)
    schema = f"{with_threshold.schema.toDDL()}, shard INT"
    return materialize(
        with_threshold.mapInArrow(
            lambda batches: route_queries_to_shards(batches, broadcast_cells.value),
            schema,
        )
    )
