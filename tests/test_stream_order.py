"""Tests for the order in which a large catalogue is streamed to query partitions."""

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import array, col, sin

from latentshelf.kernels.arrays import to_matrix
from latentshelf.kernels.top_k import streamed_matches
from latentshelf.search import exact, shards


def test_vectors_are_streamed_in_descending_norm_order(spark, monkeypatch):
    def check_order_and_search(queries, messages, k):
        messages = list(messages)
        norms = np.abs(to_matrix(pa.concat_tables(messages)["features"])[:, 0])
        if (np.diff(norms) > 0).any():
            raise ValueError("a longer vector came after a shorter one")
        return streamed_matches(queries, messages, k)

    monkeypatch.setattr(shards, "MIN_STREAMED_VALUES", 0)
    monkeypatch.setattr(exact, "streamed_matches", check_order_and_search)
    books_df = spark.range(500).select(
        col("id").alias("book_id"), array(sin("id")).alias("features")
    )
    [row] = exact.exact_top_k(
        spark.range(1).selectExpr("id", "array(1D) AS features"), books_df, 3
    ).collect()
    assert [match.book_id for match in row.matches] == np.argsort(
        -np.sin(np.arange(500))
    )[:3].tolist()
