"""Tests that a streamed catalogue is shuffled once and written once, with excess duplicate vectors dropped."""

import pyarrow as pa

from latentshelf.kernels.parcels import pack, pack_in_order, unpack_all
from latentshelf.search import shards
from latentshelf.search.exact import exact_top_k
from tests.helpers import count_bytes_written, create_random_vector_df


def test_streamed_catalogue_has_bounded_write_amplification(spark, monkeypatch):
    monkeypatch.setattr(shards, "MIN_STREAMED_VALUES", 0)
    users = create_random_vector_df(spark, "user_id", 3, 50)
    books = create_random_vector_df(spark, "book_id", 10_000, 50)
    assert (
        count_bytes_written(spark, lambda: exact_top_k(users, books, 3).collect())
        < 3 * 10_000 * 50 * 4
    )


def test_sorting_keeps_lowest_ids_of_duplicate_vectors():
    vectors = {
        7: [1.0, 0.0],
        2: [0.0, 1.0],
        5: [1.0, 0.0],
        9: [0.0, 1.0],
        3: [1.0, 0.0],
        8: [2.0, 0.0],
    }
    rows = [
        {"item": {"id": item_id}, "features": vector, "rack": 0, "key": -sum(vector)}
        for item_id, vector in vectors.items()
    ]
    [result] = unpack_all(
        pack_in_order([pack(pa.Table.from_pylist(rows))], most_copies=2)
    )
    assert result["item"].field("id").to_pylist() == [8, 2, 5, 9, 3]


def test_duplicate_vectors_fill_top_k_when_lowest_ids_are_excluded(spark, monkeypatch):
    monkeypatch.setattr(shards, "MIN_STREAMED_VALUES", 0)
    users = spark.range(1).selectExpr("id AS user_id", "array(1F, 2F) AS features")
    books = spark.range(300).selectExpr("id AS book_id", "array(1F, 2F) AS features")
    rated = spark.range(200).selectExpr("0L AS user_id", "id AS book_id")
    for exclude, expected in [(None, [0, 1]), (rated, [200, 201])]:
        [row] = exact_top_k(users, books, 2, exclude).collect()
        assert [match.book_id for match in row.matches] == expected
