"""K-core filtering and co-rating similarity on the bipartite user-book rating graph."""

import math
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    desc,
    explode,
    isnotnull,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    stack,
    struct,
    xxhash64,
)

from latentshelf import defaults
from latentshelf.kernels.co_rating import co_rated, pack_group
from latentshelf.kernels.parcels import run_on_stream
from latentshelf.kernels.peeling import peel
from latentshelf.operators.joins import join_dimension
from latentshelf.operators.racks import MESSAGE_SCHEMA, materialize_messages
from latentshelf.session import choose_task_count
from latentshelf.sources.schemas import USER_BOOK_KEY
from latentshelf.sources.storage import drop_intermediates, materialize

PAIRS_PER_TASK = 1_000_000
PAIRS_PER_GROUP = 2_000_000
GROUPS_PER_RACK = 32
BOOKS_PER_SALT = 256
N_NEIGHBOURS = 10

_MIN_PAIRS_PER_TASK = 50_000
_CANDIDATE_SCHEMA = (
    "book_id BIGINT, neighbour_id BIGINT, n_common BIGINT, similarity DOUBLE"
)


def compute_k_core(
    ratings: DataFrame,
    min_pairs: int = defaults.MIN_RATINGS,
    pairs_per_task: int = PAIRS_PER_TASK,
) -> DataFrame:
    """Compute the k-core: the largest set of rated pairs in which every user and book has degree >= `min_pairs`.

    Returns each pair's `n_ratings` and the degrees within the core, `n_user_books` and `n_book_users`. Each iteration
    computes global degrees, then each task prunes its own range partition until it converges. Cascading removals
    therefore need another iteration only when they cross partitions.
    """
    pairs = materialize(
        ratings.groupBy(*USER_BOOK_KEY).agg(count("*").alias("n_ratings"))
    )
    while True:
        with_degrees = pairs
        for key, degree_col in zip(USER_BOOK_KEY, ("n_user_books", "n_book_users")):
            with_degrees = join_dimension(
                with_degrees, pairs.groupBy(key).agg(count("*").alias(degree_col)), key
            )
        with_degrees = materialize(with_degrees)
        drop_intermediates(pairs)
        has_min_degree = least("n_user_books", "n_book_users") >= min_pairs
        n_pairs, n_qualifying = with_degrees.agg(
            count("*"), count_if(has_min_degree)
        ).first()
        if n_qualifying == n_pairs:
            return with_degrees
        n_tasks = choose_task_count(
            ratings.sparkSession, n_pairs, _MIN_PAIRS_PER_TASK, pairs_per_task
        )
        partitioned = with_degrees.repartitionByRange(n_tasks, *USER_BOOK_KEY)
        pairs = materialize(
            partitioned.mapInArrow(
                partial(peel, min_pairs=min_pairs), with_degrees.schema
            ).select(pairs.columns)
        )
        drop_intermediates(with_degrees)


def find_co_rated_pairs(
    ratings: DataFrame,
    books_per_salt: int = BOOKS_PER_SALT,
    pairs_per_group: int = PAIRS_PER_GROUP,
) -> DataFrame:
    """Return `n_common` and Jaccard `similarity` for each book pair (`low`, `high`) with at least two common raters."""
    directed_pairs = _generate_candidate_pairs(
        ratings, None, books_per_salt, pairs_per_group
    )
    return directed_pairs.toDF("low", "high", "n_common", "similarity").filter(
        col("low") < col("high")
    )


def find_jaccard_neighbours(
    ratings: DataFrame,
    k: int = N_NEIGHBOURS,
    books_per_salt: int = BOOKS_PER_SALT,
    pairs_per_group: int = PAIRS_PER_GROUP,
) -> DataFrame:
    """Return each book's top `k` neighbours by the similarity defined in `find_co_rated_pairs`.

    Ranks start at 1, and ties are broken by lowest `neighbour_id`.
    """
    rank = row_number().over(
        Window.partitionBy("book_id").orderBy(desc("similarity"), "neighbour_id")
    )
    candidates = _generate_candidate_pairs(ratings, k, books_per_salt, pairs_per_group)
    ranked = candidates.select(
        "book_id", rank.alias("list_rank"), "neighbour_id", "n_common", "similarity"
    )
    return ranked.filter(col("list_rank") <= k)


def _generate_candidate_pairs(
    ratings: DataFrame, k: int | None, books_per_salt: int, pairs_per_group: int
) -> DataFrame:
    """Generate book pairs with at least two common raters, in both directions.

    The result includes at least each book's top `k` pairs, or all pairs if `k` is None.

    Books are hash-partitioned into bounded groups. Each task holds one group and counts its co-ratings with a
    bucket of groups, so pairs that cannot reach the top `k` are pruned before the shuffle.

    A rater generates a pair unless they are the most active rater of both books, in which case they are added to the
    count later. No pair is lost, because it has a second rater, and a bulk account that is the most active rater of
    all its books generates no pairs.
    """
    pairs = materialize(
        ratings.select(*(col(key).cast("bigint") for key in USER_BOOK_KEY)).distinct()
    )
    with_user_degree = join_dimension(
        pairs, pairs.groupBy("user_id").agg(count("*").alias("n_books")), "user_id"
    )
    most_active_rater = F.max(struct("n_books", "user_id"))["user_id"]
    book_stats = with_user_degree.groupBy("book_id").agg(
        count("*").alias("n_raters"), most_active_rater.alias("busiest")
    )
    edges = materialize(
        join_dimension(
            with_user_degree, book_stats.filter(col("n_raters") > 1), "book_id"
        )
    )
    drop_intermediates(pairs)

    edges = edges.withColumn("fits", col("n_raters") <= pairs_per_group)
    n_edges, n_regular_edges = edges.agg(count("*"), count_if("fits")).first()
    n_groups = choose_task_count(
        ratings.sparkSession, n_regular_edges, _MIN_PAIRS_PER_TASK, pairs_per_group
    )
    n_buckets = math.ceil(n_groups / GROUPS_PER_RACK)
    group = pmod(xxhash64("book_id"), lit(n_groups)).cast("int")
    bucketed = edges.filter("fits").select(
        *USER_BOOK_KEY,
        "busiest",
        group.alias("group"),
        (group % n_buckets).alias("rack"),
    )
    by_group = bucketed.repartitionById(n_groups, "group").groupBy("group")
    groups = materialize_messages(
        by_group.applyInArrow(pack_group, f"{MESSAGE_SCHEMA}, group INT")
    )
    by_task = _pair_groups_with_buckets(groups, n_groups, n_buckets)
    candidates = by_task.mapInArrow(
        partial(run_on_stream, kernel=partial(co_rated, k=k)), _CANDIDATE_SCHEMA
    )
    return (
        candidates
        if n_regular_edges == n_edges
        else candidates.union(_find_hot_book_pairs(edges, books_per_salt))
    )


def _pair_groups_with_buckets(
    groups: DataFrame, n_groups: int, n_buckets: int
) -> DataFrame:
    """Build one partition per serialized group and bucket: the group as `resident`, then each `parcel` in the bucket."""
    n_tasks = n_groups * n_buckets
    first_task = col("group") * n_buckets
    local_tasks = sequence(first_task, first_task + n_buckets - 1)
    stream_tasks = sequence("rack", lit(n_tasks - 1), lit(n_buckets))
    local_side = groups.select(
        explode(local_tasks).alias("task"), struct("parcel").alias("resident")
    )
    task_inputs = local_side.unionByName(
        groups.select(explode(stream_tasks).alias("task"), "parcel"),
        allowMissingColumns=True,
    )
    return task_inputs.repartitionById(n_tasks, "task").sortWithinPartitions(
        isnotnull("parcel")
    )


def _find_hot_book_pairs(edges: DataFrame, books_per_salt: int) -> DataFrame:
    """Generate candidate pairs for the few books with too many raters for one group, using a salted self-join on user."""
    n_salts = ceil(col("n_books") / books_per_salt)
    book = struct("book_id", "n_raters", "fits")
    salted_edges = edges.select(
        "user_id", pmod(xxhash64("book_id"), n_salts).alias("salt"), book.alias("host")
    )
    all_salts = explode(sequence(lit(0), n_salts - 1)).alias("salt")
    hot_edges = edges.filter(~col("fits")).select(
        "user_id", all_salts, book.alias("guest")
    )

    left, right = col("host"), col("guest")
    co_ratings = salted_edges.join(hot_edges, ["user_id", "salt"]).filter(
        left.fits | (right.book_id < left.book_id)
    )
    counts = co_ratings.groupBy(
        left.book_id.alias("one"),
        right.book_id.alias("other"),
        (left.n_raters + right.n_raters).alias("n_raters"),
    ).agg(count("*").alias("n_common"))
    directed_pairs = stack(lit(2), "one", "other", "other", "one").alias(
        "book_id", "neighbour_id"
    )
    similarity = col("n_common") / (col("n_raters") - col("n_common"))
    return counts.filter(col("n_common") > 1).select(
        directed_pairs, "n_common", similarity.alias("similarity")
    )
