"""Tests for finding hits in ranked lists stored as one row per entry."""

from latentshelf.operators.ranking_metrics import find_hits_in_entries
from tests.helpers import count_shuffled_rows


def test_sorted_entries_are_aggregated_before_shuffle(spark, as_if_large):
    entries = spark.range(0, 5000, 1, 3).selectExpr(
        "id DIV 500 AS user_id", "1 + id % 500 AS list_rank", "id book_id"
    )
    relevant = spark.range(0, 6000, 250).selectExpr(
        "id DIV 500 AS user_id", "id AS book_id"
    )
    expected = [(user_id, 2, [1, 251]) for user_id in range(10)]
    assert (
        count_shuffled_rows(spark, find_hits_in_entries(relevant, entries).collect)
        < 500
    )
    for df in (entries, entries.repartition(4), entries.filter("list_rank != 9")):
        assert sorted(find_hits_in_entries(relevant, df).collect()) == expected
