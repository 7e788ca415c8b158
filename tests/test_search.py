"""Exact top-k search matches brute force regardless of sharding and prunes unnecessary work."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, sin, struct, when

from latentshelf.plans.exploration import queries
from latentshelf.plans.inputs import DataFolder
from latentshelf.search import exact, shards
from latentshelf.search.exact import exact_top_k
from latentshelf.sources.storage import Workspace, materialize
from latentshelf.sources.tables import create_local_df
from tests.helpers import (
    brute_force_top_k,
    count_shuffled_rows,
    load_stored_vectors,
    create_vector_df,
)


def random_vectors(seed, n, id_step=1):
    """Return signed vectors of varying norm, keyed by ID. A third are identical and one is the zero vector."""
    rng = np.random.default_rng(seed)
    matrix = (
        (rng.normal(size=(n, 6)) * rng.lognormal(size=(n, 1)))
        .astype(np.float32)
        .astype(float)
    )
    matrix[::3], matrix[1] = matrix[0], 0
    return {(index - 5) * id_step: vector for index, vector in enumerate(matrix)}


USERS = random_vectors(1, 300)
BOOKS = random_vectors(2, 400, id_step=10**10)


@pytest.fixture
def users(spark):
    return create_vector_df(spark, "user_id", USERS)


@pytest.fixture
def books(spark):
    return create_vector_df(spark, "book_id", BOOKS)


def collect_match_lists(result_df):
    return {row[0]: [match[:2] for match in row.matches] for row in result_df.collect()}


def validate_and_compute_recall(match_lists, queries_by_id, items, k, skip_self=False):
    """Assert that each list has k distinct, correctly scored items sorted by score, and return recall@k."""
    matrix = np.array(list(items.values()))
    index_by_id = {item_id: index for index, item_id in enumerate(items)}
    assert match_lists.keys() == queries_by_id.keys()
    hits = 0
    for query_id, matches in match_lists.items():
        scores = matrix @ queries_by_id[query_id]
        if skip_self:
            scores[index_by_id[query_id]] = -np.inf
        match_ids, match_scores = zip(*matches)
        assert len(set(match_ids)) == k
        assert list(match_scores) == sorted(match_scores, reverse=True)
        np.testing.assert_allclose(
            match_scores,
            scores[[index_by_id[item_id] for item_id in match_ids]],
            atol=1e-9,
        )
        hits += sum(np.array(match_scores) >= np.partition(scores, -k)[-k] - 1e-9)
    return hits / (k * len(match_lists))


def group_entries_into_lists(entries_df):
    match_lists = {}
    for query_id, list_rank, item_id, score in (
        entries_df.toPandas()
        .sort_values(entries_df.columns[:2])
        .itertuples(index=False)
    ):
        match_lists.setdefault(query_id, []).append((item_id, score))
        assert list_rank == len(match_lists[query_id])
    return match_lists


@pytest.mark.parametrize(
    "k, shard_size", [(7, None), (7, 50), (60, 25), (500, 150), (3, 5)]
)
def test_exact_search_equals_brute_force(users, books, k, shard_size):
    actual = collect_match_lists(exact_top_k(users, books, k, shard_size=shard_size))
    assert actual == {
        user: brute_force_top_k(vector, BOOKS, k) for user, vector in USERS.items()
    }


@pytest.mark.parametrize("shard_size", [None, 50])
def test_exclusions_are_applied_before_top_k_limit(spark, users, books, shard_size):
    excluded_by_user = {
        user: {
            book
            for book, _ in brute_force_top_k(
                vector, BOOKS, [0, 3, 200, 397, 400][user % 5]
            )
        }
        for user, vector in USERS.items()
    }
    pairs = [
        (user, book) for user, ids in excluded_by_user.items() for book in ids
    ] * 2 + [(0, 123), (None, 0), (0, None)]
    exclusions_df = create_local_df(spark, pairs, "user_id BIGINT, book_id BIGINT")
    actual = collect_match_lists(
        exact_top_k(users, books, 7, exclusions_df, shard_size)
    )
    assert actual == {
        user: brute_force_top_k(vector, BOOKS, 7, excluded_by_user[user])
        for user, vector in USERS.items()
    }


def test_dropping_excess_duplicate_vectors_preserves_results(users, books):
    actual = collect_match_lists(exact_top_k(users, books, 20, shard_size=100))
    assert actual == {
        user: brute_force_top_k(vector, BOOKS, 20) for user, vector in USERS.items()
    }


def test_search_is_exact_when_deduplication_leaves_one_shard(users, books):
    actual = collect_match_lists(
        exact_top_k(users, books, 7, shard_size=len(BOOKS) - 1)
    )
    assert actual == {
        user: brute_force_top_k(vector, BOOKS, 7) for user, vector in USERS.items()
    }


@pytest.fixture
def streamed(monkeypatch):
    monkeypatch.setattr(shards, "MIN_STREAMED_VALUES", 0)


def test_streamed_search_is_exact_and_applies_exclusions(spark, users, books, streamed):
    top_matches = {
        user: brute_force_top_k(vector, BOOKS, 8) for user, vector in USERS.items()
    }
    exclusions_df = create_local_df(
        spark,
        [(user, matches[0][0]) for user, matches in top_matches.items()],
        "user_id BIGINT, book_id BIGINT",
    )
    assert collect_match_lists(exact_top_k(users, books, 7, exclusions_df, 250)) == {
        user: matches[1:] for user, matches in top_matches.items()
    }
    assert collect_match_lists(exact_top_k(users.limit(0), books, 7)) == {}


def test_large_catalogue_is_not_replicated_per_task(spark, monkeypatch):
    monkeypatch.setattr(shards, "MAX_QUERIES_PER_TASK", 10)
    features = array(*(sin(col("id") * dim) for dim in range(1, 41))).alias("features")
    users_df, books_df = (
        spark.range(n).select(col("id").alias(id_col), features)
        for id_col, n in [("u", 60), ("b", 30_000)]
    )
    assert (
        count_shuffled_rows(spark, lambda: exact_top_k(users_df, books_df, 3).collect())
        < 2 * 30_000
    )


def test_multi_stage_hot_shard_replication_preserves_results(users, books, monkeypatch):
    monkeypatch.setattr(shards, "MAX_QUERIES_PER_TASK", 28)
    monkeypatch.setattr(shards, "BRANCHING", 3)
    actual = collect_match_lists(exact_top_k(users, books, 20, shard_size=100))
    assert actual == {
        user: brute_force_top_k(vector, BOOKS, 20) for user, vector in USERS.items()
    }


def test_most_low_norm_shards_are_pruned(users, books, monkeypatch):
    n_requests = []

    def counting_search_shards(requests_df, *args):
        n_requests.append(requests_df.count())
        return shards.search_shards(requests_df, *args)

    monkeypatch.setattr(exact, "search_shards", counting_search_shards)
    exact_top_k(users, books, 3, shard_size=20)
    assert sum(n_requests) < 0.2 * len(USERS) * 20


def test_cell_bounds_prune_more_pairs_than_norm_bounds(spark, medium_dir, monkeypatch):
    n_scored = []
    model = DataFolder(spark, medium_dir).model()

    def counting_search_shards(*args):
        result_df = materialize(shards.search_shards(*args))
        n_scored.append(result_df.agg(F.sum("n_scored")).first()[0])
        return result_df

    monkeypatch.setattr(exact, "search_shards", counting_search_shards)
    actual = collect_match_lists(
        exact_top_k(model.users, model.books, 3, shard_size=150)
    )
    user_vectors = load_stored_vectors(medium_dir, "user")
    book_matrix = np.array(list(load_stored_vectors(medium_dir, "book").values()))
    book_norms = np.linalg.norm(book_matrix, axis=1)
    n_norm_candidates = 0
    for user, vector in user_vectors.items():
        third_best = np.partition(book_matrix @ vector, -3)[-3]
        assert actual[user][2][1] == pytest.approx(third_best)
        n_norm_candidates += (book_norms * np.linalg.norm(vector) >= third_best).sum()
    assert sum(n_scored) < n_norm_candidates


def test_extra_item_columns_are_preserved(users, books):
    keyed_books_df = books.withColumn(
        "book_key", when(col("book_id") > 0, col("book_id").cast("string"))
    )
    for row in exact_top_k(users, keyed_books_df, 5, shard_size=100).collect():
        assert all(
            match.book_key == (str(match.book_id) if match.book_id > 0 else None)
            for match in row.matches
        )


@pytest.mark.parametrize("shard_size", [None, 200])
def test_extra_query_columns_are_preserved(users, books, streamed, shard_size):
    user_key = when(col("user_id") > 0, col("user_id").cast("string")).alias("user_key")
    keyed_users_df = users.select(struct("user_id", user_key).alias("user"), "features")
    actual = collect_match_lists(
        exact_top_k(keyed_users_df, books, 5, shard_size=shard_size)
    )
    expected_keys = {user: str(user) for user in USERS if user > 0}
    assert actual == {
        (user, expected_keys.get(user)): brute_force_top_k(vector, BOOKS, 5)
        for user, vector in USERS.items()
    }
