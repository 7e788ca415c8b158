"""Operators stay correct and partitions stay balanced when a hot key or duplicate row is a third of the table."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    input_file_name,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from latentshelf.operators.cleaning import keep_active_users
from latentshelf.operators.joins import join_dimension
from latentshelf.operators.merging import get_latest_per_key
from latentshelf.operators.numbering import number_duplicates, number_rows
from latentshelf.plans.evaluation.queries import relevant_books
from latentshelf.sources.tables import create_local_df
from tests.helpers import collect_multiset, get_executed_plan

N_ROWS = 30_000


@pytest.fixture
def spread_out(as_if_large, configure):
    """Lower the AQE partition size thresholds so the small test tables trigger skew handling."""
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )


@pytest.fixture
def bulk_account(spark):
    """Return a skewed DataFrame in which every third row belongs to user 7."""
    user_id = when(col("id") % 3 == 0, 7).otherwise(col("id") % 997)
    return spark.range(0, N_ROWS, 1, 16).select(
        user_id.alias("user_id"), xxhash64("id").alias("book_id")
    )


@pytest.fixture
def heap_of_copies(bulk_account):
    """Return a DataFrame in which every third row is a duplicate of the same record."""
    return bulk_account.withColumn("book_id", when(col("user_id") != 7, col("book_id")))


def max_partition_fraction(partition_ids):
    return max(Counter(partition_ids).values()) / len(partition_ids)


def test_skewed_join_to_per_key_counts_is_split(bulk_account, spread_out):
    rows = (
        keep_active_users(bulk_account)
        .select("book_id", spark_partition_id().alias("task"))
        .collect()
    )
    assert len(rows) == N_ROWS
    assert max_partition_fraction([row.task for row in rows]) < 0.1


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_skewed_join_is_split_when_followed_by_group_by_on_join_key(
    bulk_account, spread_out, how
):
    user_counts_df = bulk_account.groupBy("user_id").count().filter("count > 20")
    joined_df = join_dimension(bulk_account, user_counts_df, "user_id", how)
    summary_df = joined_df.groupBy("user_id").agg(F.max(struct(*joined_df.columns)))
    assert "skew=true" in get_executed_plan(summary_df)
    assert collect_multiset(joined_df) == collect_multiset(
        bulk_account.join(user_counts_df, "user_id", how)
    )


def test_null_join_keys_do_not_match(spark):
    keys_df = create_local_df(
        spark, [("a", 1), (None, 2), ("A", 3)], "key STRING, value INT"
    )
    joined_df = join_dimension(
        keys_df, keys_df.withColumnRenamed("value", "found"), "key", "left"
    )
    assert set(collect_multiset(joined_df)) == {
        ("a", 1, 1),
        (None, 2, None),
        ("A", 3, 3),
    }


def test_row_numbering_distributes_duplicates_across_range_partitions(
    heap_of_copies, spread_out
):
    numbered_df = number_rows(heap_of_copies, ["user_id", "book_id"]).withColumn(
        "range", input_file_name()
    )
    rows = sorted(numbered_df.collect(), key=lambda row: row.row_num)
    assert [row.row_num for row in rows] == list(range(1, N_ROWS + 1))
    assert [row[:2] for row in rows] == heap_of_copies.orderBy(
        "user_id", "book_id"
    ).collect()
    assert max_partition_fraction([row.range for row in rows]) < 0.1


def test_row_numbering_restarts_for_each_label(spark, spread_out):
    label = when(col("id") % 10 == 0, "rare").when(col("id") % 10 > 1, "common")
    numbered_rows = number_rows(
        spark.range(1000).withColumn("label", label), [desc("id")], within="label"
    ).collect()
    for value, size in [("rare", 100), (None, 100), ("common", 800)]:
        row_numbers = [
            row.row_num
            for row in sorted(numbered_rows, reverse=True)
            if row.label == value
        ]
        assert row_numbers == list(range(1, size + 1))


def test_duplicate_numbering_is_distributed_across_tasks(heap_of_copies, spread_out):
    numbered_rows = (
        number_duplicates(heap_of_copies, chunk=100)
        .withColumn("task", spark_partition_id())
        .collect()
    )
    duplicates = [row for row in numbered_rows if row.user_id == 7]
    assert Counter(row[:2] for row in numbered_rows) == collect_multiset(heap_of_copies)
    assert sorted(row.copy_no for row in duplicates) == list(
        range(1, len(duplicates) + 1)
    )
    assert max_partition_fraction([row.task for row in duplicates]) < 0.25


def test_latest_per_key_uses_partial_aggregation(bulk_account):
    plan = get_executed_plan(get_latest_per_key(bulk_account, ["user_id"], ["book_id"]))
    assert "partial_max" in plan
    assert "Window" not in plan


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, tiny_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_executed_plan(relevant_books(spark, tiny_dir))
    assert "Not(EqualTo(rating,0))" in plan
    assert "ReadSchema: struct<user_id:bigint,book_id:bigint,rating:int>" in plan
