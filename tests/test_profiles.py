"""Tests for the rows saved by validation, dense ID assignment and merges."""

from collections import Counter

import pytest
from latentshelf.plans.ingestion.queries import (
    merge_feed_into_history,
    validate_interactions,
)
from latentshelf.plans.inputs import DataFolder
from latentshelf.plans.linking.queries import build_dense_ids
from latentshelf.sources.storage import Workspace
from tests.helpers import collect_multiset, select, write_data_folder
from tests.odd_rows import INTERACTIONS, EDGE_CASE_TABLES

FEEDBACK_FILTERS = {
    "shelved": "true",
    "read": "is_read = 1",
    "rated": "rating <> 0",
    "reviewed": "is_reviewed = 1",
}


def test_every_row_is_valid_or_quarantined_with_failed_checks(spark, odd_dir, out):
    validate_interactions(spark, odd_dir, out)
    valid_df, quarantined_df = map(Workspace(spark, out).load, ["valid", "quarantined"])
    assert collect_multiset(valid_df) + collect_multiset(
        quarantined_df.drop("failed_checks")
    ) == Counter(INTERACTIONS)
    failed_checks = {row[:5]: row.failed_checks for row in quarantined_df.collect()}
    assert failed_checks[(None,) * 5] == [
        "null_user",
        "null_book",
        "null_rating",
        "bad_flag",
    ]
    assert failed_checks[22000, 2, -1, -1, None] == ["rating_out_of_range", "bad_flag"]
    assert all(failed_checks.values())


def test_dense_ids_map_back_to_original_ids(spark, odd_dir, out):
    build_dense_ids(spark, odd_dir, out)
    workspace = Workspace(spark, out)
    user_id_map, book_id_map = (
        {row.dense_id: row[0] for row in workspace.load(name).collect()}
        for name in ("user_index", "book_index")
    )
    restored_rows = [
        (user_id_map.get(row[0]), book_id_map.get(row[1]), *row[2:])
        for row in workspace.load("interactions").collect()
    ]
    assert Counter(restored_rows) == Counter(INTERACTIONS)


@pytest.mark.parametrize("merge, table", [(merge_feed_into_history, "interactions")])
def test_merge_is_idempotent(spark, odd_dir, tmp_path, out, merge, table):
    merge(spark, odd_dir, out)
    first_merge_df = Workspace(spark, out).load(table).drop("origin")
    assert first_merge_df.dtypes == DataFolder(spark, odd_dir).table(table).dtypes
    first_rows = first_merge_df.collect()
    merged_rows = [tuple(row.asDict(recursive=True).values()) for row in first_rows]
    merge(
        spark,
        write_data_folder(tmp_path, {**EDGE_CASE_TABLES, table: merged_rows}),
        out,
    )
    second_merge_df = Workspace(spark, out).load(table).drop("origin")
    assert sorted(map(repr, second_merge_df.collect())) == sorted(map(repr, first_rows))
