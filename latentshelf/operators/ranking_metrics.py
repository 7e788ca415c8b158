"""Ranking metrics for evaluating recommendations against held-out ratings.

Every metric is computed from two values per user: `n_relevant`, and `hit_ranks`, the ascending
ranks of the relevant books in the user's list. The relevant books themselves are only counted, so
each user's array is bounded by the list length.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    avg,
    col,
    collect_list,
    count,
    explode,
    floor,
    least,
    lit,
    log2,
    nullif,
    sequence,
    size,
    sort_array,
    transform,
)

from latentshelf import defaults
from latentshelf.kernels.runs import runs_of_entries
from latentshelf.operators.joins import fill_missing_groups, join_dimension
from latentshelf.operators.numbering import number_rows
from latentshelf.sources.schemas import USER_BOOK_KEY
from latentshelf.sources.tables import create_local_df

CUTOFFS = (10, 100, 500)


def relevant_pairs(
    held_out: DataFrame, *group_cols: str, min_rating: int | None = None
) -> DataFrame:
    """Return distinct held-out (user, book) pairs per group. Any rating is relevant unless `min_rating` is set."""
    relevant = (
        held_out if min_rating is None else held_out.filter(col("rating") >= min_rating)
    )
    return relevant.select(*group_cols, *USER_BOOK_KEY).distinct()


def collect_relevant_sets(relevant: DataFrame) -> DataFrame:
    """Return one row per user with their relevant `book_ids` in ascending order and the count `n_books`."""
    return relevant.groupBy("user_id").agg(
        sort_array(collect_list("book_id")).alias("book_ids"),
        count("*").alias("n_books"),
    )


def collect_relevant_chunks(
    relevant: DataFrame, chunk_size: int = defaults.NUM_RECOMMENDATIONS
) -> DataFrame:
    """Collect each user's sorted `relevant_ids` into rows of at most `chunk_size` ids.

    Each row has a 1-based `chunk_no` and the user's total `n_relevant`.
    """
    numbered = number_rows(relevant, USER_BOOK_KEY)
    user_stats = numbered.groupBy("user_id").agg(
        F.min("row_num").alias("first"), count("*").alias("n_relevant")
    )
    chunk_no = floor((col("row_num") - col("first")) / chunk_size) + 1
    chunks = join_dimension(numbered, user_stats, "user_id").groupBy(
        "user_id", chunk_no.alias("chunk_no"), "n_relevant"
    )
    return chunks.agg(sort_array(collect_list("book_id")).alias("relevant_ids"))


def collect_hits(ranked_pairs: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate relevant pairs into `n_relevant` and `hit_ranks` per group and user. A null `list_rank` is a miss."""
    return ranked_pairs.groupBy(*group_cols, "user_id").agg(
        count("*").alias("n_relevant"),
        sort_array(collect_list("list_rank")).alias("hit_ranks"),
    )


def find_hits_in_lists(
    relevant: DataFrame, recommendations: DataFrame, *group_cols: str
) -> DataFrame:
    """Find hits for users with both relevant books and recommendations, given one list per row."""
    joined = join_dimension(
        relevant,
        recommendations.select("user_id", col("matches.book_id").alias("listed")),
        "user_id",
    )
    rank = nullif(array_position("listed", col("book_id")), lit(0))
    return collect_hits(joined.withColumn("list_rank", rank), *group_cols)


def find_hits_in_entries(
    relevant: DataFrame, entries: DataFrame, *group_cols: str
) -> DataFrame:
    """Find hits as in `find_hits_in_lists`, given one row per (user_id, list_rank, book_id).

    Entries already in list order, as in saved lists, are shuffled as arrays instead of individual rows.
    """
    evaluable_pairs = join_dimension(
        relevant, entries.filter(col("list_rank") == 1), "user_id", "semi"
    )
    entries = entries.select(*USER_BOOK_KEY, "list_rank").dropna()
    schema = entries.select(
        "user_id", "list_rank", array("book_id").alias("listed")
    ).schema
    joined = join_dimension(
        relevant_pairs(relevant),
        entries.mapInArrow(runs_of_entries, schema.toNullable()),
        "user_id",
    )
    matched = joined.withColumn(
        "place", array_position("listed", col("book_id")).cast("int")
    ).filter("place > 0")
    hits = matched.select(
        *USER_BOOK_KEY, (col("list_rank") + col("place") - 1).alias("list_rank")
    )
    return collect_hits(
        evaluable_pairs.join(hits, list(USER_BOOK_KEY), "left"), *group_cols
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _precision_sum(ranks: Column) -> Column:
    return _array_sum(transform(ranks, lambda rank, hit_index: (hit_index + 1) / rank))


def _dcg(ranks: Column) -> Column:
    return _array_sum(transform(ranks, lambda rank: 1 / log2(rank + 1)))


def average_precision() -> Column:
    """Compute a user's average precision: the sum of precision at each hit, divided by `n_relevant`."""
    return _precision_sum(col("hit_ranks")) / col("n_relevant")


def compute_metrics_at_k(
    hits: DataFrame, cutoffs: Sequence[int] = CUTOFFS
) -> DataFrame:
    """Compute mean precision, recall, average precision and NDCG at each cutoff k."""
    hits_at_k = hits.withColumn("k", explode(lit(list(cutoffs)))).withColumns(
        {
            "ranks": F.filter("hit_ranks", lambda rank: rank <= col("k")),
            "reachable": least("n_relevant", "k"),
        }
    )
    ranks = col("ranks")
    metrics = hits_at_k.groupBy("k").agg(
        count("*").alias("n_users"),
        avg(size(ranks) / col("k")).alias("precision_at_k"),
        avg(size(ranks) / col("n_relevant")).alias("recall_at_k"),
        avg(_precision_sum(ranks) / col("reachable")).alias("map_at_k"),
        avg(_dcg(ranks) / _dcg(sequence(lit(1), "reachable"))).alias("ndcg_at_k"),
    )
    return fill_missing_groups(
        create_local_df(hits.sparkSession, zip(cutoffs), "k INT"), metrics
    )
