"""Test the k-core against brute-force pruning, and co-rated books under different salting settings."""

from collections import Counter
from itertools import product

import pytest

from latentshelf.operators import rating_graph
from latentshelf.operators.rating_graph import (
    find_jaccard_neighbours,
    find_co_rated_pairs,
    compute_k_core,
)
from latentshelf.plans import catalog
from latentshelf.plans.inputs import DataFolder
from latentshelf.plans.preparation.queries import prune_to_dense_core
from latentshelf.sources.tables import create_local_df
from tests.helpers import (
    collect_multiset,
    load_rating_rows,
    count_shuffled_rows,
    select,
)

PAIRS_SCHEMA = "user_id BIGINT, book_id BIGINT"


def brute_force_k_core(rows, min_degree):
    pairs = Counter(row[:2] for row in rows)
    while True:
        user_degrees, book_degrees = (
            Counter(pair[side] for pair in pairs) for side in (0, 1)
        )
        retained_pairs = {
            (user, book): n
            for (user, book), n in pairs.items()
            if min(user_degrees[user], book_degrees[book]) >= min_degree
        }
        if len(retained_pairs) == len(pairs):
            return Counter(
                (user, book, n, user_degrees[user], book_degrees[book])
                for (user, book), n in pairs.items()
            )
        pairs = retained_pairs


def test_k_core_is_saved_with_all_its_ratings(spark, small_dir, out):
    expected = brute_force_k_core(load_rating_rows(small_dir), 11)
    assert (
        expected
        and collect_multiset(prune_to_dense_core(spark, small_dir, out)) == expected
    )
    core_pairs = {row[:2] for row in expected}
    rating_rows = select(small_dir, "FROM interactions WHERE rating <> 0")
    assert collect_multiset(spark.read.parquet(f"{out}/core")) == Counter(
        row for row in rating_rows if row[:2] in core_pairs
    )


@pytest.mark.parametrize("pairs_per_task", [10_000, 250])
def test_k_core_converges_after_cascading_removals(spark, pairs_per_task):
    rows = [
        *product([0, 1], [0, 1]),
        (0, 0),
        *((user, book) for user in range(2, 300) for book in (user - 1, user)),
    ]
    assert collect_multiset(
        compute_k_core(create_local_df(spark, rows, PAIRS_SCHEMA), 2, pairs_per_task)
    ) == brute_force_k_core(rows, 2)
    assert len(brute_force_k_core(rows, 2)) == 4


def test_salting_does_not_change_neighbours(spark, tiny_dir):
    neighbours_df = find_jaccard_neighbours(
        DataFolder(spark, tiny_dir).training_ratings(), books_per_salt=4
    )
    assert collect_multiset(neighbours_df) == Counter(
        select(tiny_dir, catalog.load_sql_statements()["co_rated_books"])
    )


def test_skewed_user_is_counted_without_pair_explosion(spark):
    skewed_user_df = spark.range(100_000).selectExpr("0L AS user_id", "id AS book_id")
    other_users_df = create_local_df(
        spark, [(1, 5), (1, 6), (1, 6), (2, 6), (2, -1), (1, -1)], PAIRS_SCHEMA
    )
    assert sorted(
        find_co_rated_pairs(skewed_user_df.union(other_users_df)).collect()
    ) == [(-1, 6, 2, 2 / 3), (5, 6, 2, 2 / 3)]


@pytest.mark.parametrize("pairs_per_group", [20, 400])
def test_partitioning_and_skewed_books_do_not_change_neighbours(
    spark, monkeypatch, pairs_per_group
):
    monkeypatch.setattr(rating_graph, "GROUPS_PER_RACK", 4)
    raters_by_book = {
        book: {user for user in range(40) if user % (book // 2 + 1) == 0}
        for book in range(30)
    }
    pairs_df = create_local_df(
        spark,
        [(user, book) for book in raters_by_book for user in raters_by_book[book]],
        PAIRS_SCHEMA,
    )
    expected = Counter()
    for book, raters in raters_by_book.items():
        candidates = sorted(
            (
                -len(raters & other_raters) / len(raters | other_raters),
                other_book,
                len(raters & other_raters),
            )
            for other_book, other_raters in raters_by_book.items()
        )
        top_matches = [
            (other_book, n_common, -neg_jaccard)
            for neg_jaccard, other_book, n_common in candidates
            if other_book != book and n_common > 1
        ][:3]
        expected.update(
            (book, rank, *match) for rank, match in enumerate(top_matches, 1)
        )
    assert (
        collect_multiset(find_jaccard_neighbours(pairs_df, 3, 4, pairs_per_group))
        == expected
    )


def test_pairs_outside_top_k_are_not_shuffled(spark):
    pairs_df = spark.range(3000).selectExpr("id % 3 AS user_id", "id DIV 3 AS book_id")
    assert (
        count_shuffled_rows(spark, lambda: find_jaccard_neighbours(pairs_df).collect())
        < 50_000
    )
