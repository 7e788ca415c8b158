"""Test helpers for building inputs and inspecting results."""

import uuid
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from latentshelf.sources.schemas import TABLE_SCHEMAS
from latentshelf.sources.tables import create_local_df, table_path
from tests.comparison import connect_duckdb

# Disable automatic broadcast joins and partition coalescing so that small tables are planned like large ones.
LARGE_TABLE_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def write_parquet(path, rows, ddl):
    """Write tuples to a single Parquet file."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_data_folder(folder, tables):
    """Write a data folder, creating an empty table for any that is missing from `tables`."""
    for name, ddl in TABLE_SCHEMAS.items():
        write_parquet(table_path(str(folder), name), tables.get(name, []), ddl)
    return str(folder)


def collect_multiset(df):
    """Collect a DataFrame's rows as a multiset of tuples."""
    return Counter(map(tuple, df.collect()))


def select(data_dir, query):
    """Run a DuckDB query against a data folder and return the rows as tuples."""
    return connect_duckdb(data_dir).sql(query).fetchall()


def load_rating_rows(data_dir, min_ratings=1):
    """Load rated (user, book, rating) rows with non-null ids, for users with at least `min_ratings` of them."""
    return select(
        data_dir,
        f"""
        SELECT user_id, book_id, rating FROM interactions
        WHERE user_id IS NOT NULL AND book_id IS NOT NULL AND rating <> 0
        QUALIFY count(*) OVER (PARTITION BY user_id) >= {min_ratings}
        """,
    )


def load_held_out_rows(data_dir):
    """Load rated (user, book, rating) rows with non-null ids from the deduplicated feed."""
    return select(
        data_dir,
        """
        SELECT user_id, book_id, rating FROM (SELECT DISTINCT * FROM interaction_feed)
        WHERE user_id IS NOT NULL AND book_id IS NOT NULL AND rating <> 0
        """,
    )


def load_stored_vectors(data_dir, entity):
    """Load the stored model's user or book vectors, keyed by id."""
    return {
        entity_id: np.array(features)
        for entity_id, features in select(data_dir, f"FROM {entity}_vectors")
    }


def collect_vectors_by_id(df):
    """Collect a DataFrame's `features` into a dict keyed by its first column."""
    return {row[0]: np.array(row.features) for row in df.collect()}


def create_vector_df(spark, id_column, vectors):
    """Create a DataFrame with an id column and `features` from a dict of vectors keyed by id."""
    rows = [
        (entity_id, [float(value) for value in vector])
        for entity_id, vector in vectors.items()
    ]
    return create_local_df(spark, rows, f"{id_column} BIGINT, features ARRAY<FLOAT>")


def brute_force_top_k(query, items, k, excluded_ids=()):
    """Return the top-k (item id, score) pairs by dot product with the query, summed in element order."""
    scored_items = [
        (item_id, float(np.cumsum(query * vector)[-1]))
        for item_id, vector in items.items()
        if item_id not in excluded_ids
    ]
    return sorted(scored_items, key=lambda match: (-match[1], match[0]))[:k]


def average_precision(ranked_ids, relevant_ids):
    """Return the sum of the precision at each hit, divided by the number of relevant items."""
    hit_ranks = [
        rank for rank, book_id in enumerate(ranked_ids, 1) if book_id in relevant_ids
    ]
    return sum(n_hits / rank for n_hits, rank in enumerate(hit_ranks, 1)) / len(
        relevant_ids
    )


def brute_force_map(model, held_out_rows):
    """Compute MAP@500 on held-out (user, book, ...) rows, skipping cold-start users."""
    user_vectors = collect_vectors_by_id(model.users)
    book_vectors = collect_vectors_by_id(model.books)
    relevant_by_user = {}
    for user_id, book_id, *_ in held_out_rows:
        relevant_by_user.setdefault(user_id, set()).add(book_id)
    book_ids = np.array(list(book_vectors))
    book_matrix = np.array(list(book_vectors.values()))
    scores = {
        user_id: np.cumsum(book_matrix * user_vectors[user_id], axis=1)[:, -1]
        for user_id in user_vectors.keys() & relevant_by_user
    }
    rankings = {
        user_id: book_ids[np.lexsort([book_ids, -user_scores])]
        for user_id, user_scores in scores.items()
    }
    return np.mean(
        [
            average_precision(ranked_ids[:500].tolist(), relevant_by_user[user_id])
            for user_id, ranked_ids in rankings.items()
        ]
    )


def solve_nnls_by_coordinate_descent(gram_matrix, rhs):
    """Minimise x'Ax - 2b'x over x >= 0 by coordinate descent, where A is `gram_matrix` and b is `rhs`."""
    solution = np.zeros(len(rhs))
    while True:
        previous_solution = solution.copy()
        for i in range(len(solution)):
            solution[i] = max(
                0.0,
                solution[i] + (rhs[i] - gram_matrix[i] @ solution) / gram_matrix[i, i],
            )
        if np.abs(solution - previous_solution).max() < 1e-11:
            return solution


def root_mean_square(errors):
    """Return the root mean square of `errors`."""
    return float(np.sqrt(np.mean(np.square(list(errors)))))


def get_executed_plan(df):
    """Execute a DataFrame and return its final physical plan as text, after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def collect_stage_metrics(spark, action):
    """Run an action and return the metrics for each stage of the Spark jobs it triggers."""
    sc, job_tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(job_tag)
    try:
        action()
    finally:
        sc.removeJobTag(job_tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(job_tag)
    )
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if sc.statusTracker().getStageInfo(stage_id)
    }
    assert stage_ids
    return [jvm_sc.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids]


def count_shuffled_rows(spark, action):
    """Run an action and return the number of shuffle records it writes."""
    return sum(
        stage.shuffleWriteRecords() for stage in collect_stage_metrics(spark, action)
    )


def count_bytes_written(spark, action):
    """Run an action and return its total shuffle write and file output bytes."""
    return sum(
        stage.shuffleWriteBytes() + stage.outputBytes()
        for stage in collect_stage_metrics(spark, action)
    )


def create_random_vector_df(spark, id_column, n_rows, rank):
    """Create a DataFrame of sequential ids from 0 and pseudorandom `features` that compress poorly."""
    features_expr = f"transform(sequence(1, {rank}), place -> FLOAT(xxhash64('{id_column}', id, place) / 1e19)) AS features"
    return spark.range(0, n_rows, 1, 2).selectExpr(f"id AS {id_column}", features_expr)


def simulate_executor_loss(spark):
    """Drop all shuffle outputs and cached partitions, as Spark does when an executor is lost."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    block_manager = spark_env.blockManager()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(
        block_manager.blockManagerId().executorId()
    )
    for rdd_id in spark._jsc.getPersistentRDDs():
        block_manager.master().removeRdd(rdd_id, True)
