"""Test that streaming results match batch results regardless of arrival order, batch boundaries and restarts."""

import os
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from latentshelf.jobs import streams
from latentshelf.plans.inputs import DataFolder
from latentshelf.sources import files, schemas
from latentshelf.sources.shelf_csv import read_shelf_csv
from latentshelf.sources.storage import Workspace
from latentshelf.sources.tables import create_local_df, table_path
from latentshelf.streaming import base
from latentshelf.streaming.sources import read_feed_stream, read_line_stream
from latentshelf.streaming.tables import (
    DailyError,
    RatedLines,
    ShelfStates,
    UserActivity,
)
from tests.helpers import (
    collect_multiset,
    root_mean_square,
    load_stored_vectors,
    write_parquet,
)
from tests.odd_rows import CSV_LINES, FEED, EDGE_CASE_TABLES, at

EVENTS = sorted(
    {event for event in FEED if None not in event[1:3]},
    key=lambda event: (event[6], event[0]),
)
RATINGS = [
    (user, book, rating, event_time)
    for _, user, book, _, rating, _, event_time in EVENTS
    if rating
]


def collect_sorted_tuples(df):
    return sorted(tuple(row.values()) for row in df.toArrow().to_pylist())


def assert_all_rated_lines(result_df, data_dir):
    batch_df = read_shelf_csv(
        result_df.sparkSession, table_path(data_dir, "interaction_lines")
    )
    assert collect_multiset(result_df) == collect_multiset(
        batch_df.filter("rating <> 0").drop("is_malformed")
    )


def assert_latest_events(result_df):
    latest_by_key = {event[1:3]: (*event[1:6], event[0], event[6]) for event in EVENTS}
    assert collect_sorted_tuples(result_df) == sorted(latest_by_key.values())


def assert_active_users(result_df):
    """Assert that only user 30 is active; user 20 has 14 records but only 10 events after deduplication."""
    assert collect_sorted_tuples(result_df) == [(30, 11, 31 / 11, at(0), at(70))]


def assert_daily_errors(result_df, data_dir):
    users = load_stored_vectors(data_dir, "user")
    books = load_stored_vectors(data_dir, "book")
    rows = collect_sorted_tuples(result_df.drop("squared_error"))
    assert [row[0] for row in rows] == sorted(
        {event_time.date() for *_, event_time in RATINGS}
    )
    for day, *metrics in rows:
        ratings = [row[:3] for row in RATINGS if row[3].date() == day]
        errors = [
            rating - users[user] @ books[book]
            for user, book, rating in ratings
            if user in users and book in books
        ]
        rmse = root_mean_square(errors) if errors else None
        assert metrics == pytest.approx(
            [len(ratings), len(errors), len(errors) / len(ratings), rmse]
        )


def write_shuffled_files(folder, rows, schema, n_files=4):
    """Shuffle rows across Parquet files so that late and duplicate events arrive in different micro-batches."""
    folder.mkdir()
    shuffled = random.Random(1).sample(rows, len(rows))
    for file_index in range(n_files):
        write_parquet(
            folder / f"{file_index}.parquet", shuffled[file_index::n_files], schema
        )
    return str(folder)


def run_stream_with_two_failures(table, stream_df, monkeypatch):
    """Fail once before and once just after publishing a batch directory, then run the stream to completion."""
    original_publish = files.TempFolder.publish
    calls = []

    def flaky_publish(*args):
        calls.append(args)
        if len(calls) != 2:
            original_publish(*args)
        if len(calls) in (2, 4):
            raise InterruptedError

    monkeypatch.setattr(files.TempFolder, "publish", flaky_publish)
    for _ in range(2):
        with pytest.raises(StreamingQueryException):
            table.follow(stream_df)
    return table.follow(stream_df)


@pytest.fixture
def feed(spark, tmp_path):
    return read_feed_stream(
        spark,
        write_shuffled_files(tmp_path / "feed", FEED, schemas.FEED_SCHEMA),
        files_per_batch=1,
    )


def test_lines_are_ingested_exactly_once(spark, odd_dir, tmp_path, out, monkeypatch):
    input_dir = write_shuffled_files(
        tmp_path / "lines.parquet",
        EDGE_CASE_TABLES["interaction_lines"],
        schemas.LINES_SCHEMA,
    )
    result_df = run_stream_with_two_failures(
        RatedLines(spark, out), read_line_stream(spark, input_dir, 1), monkeypatch
    )
    assert_all_rated_lines(result_df, odd_dir)


def test_shelf_states_match_latest_events(spark, feed, out, monkeypatch):
    result_df = run_stream_with_two_failures(ShelfStates(spark, out), feed, monkeypatch)
    assert_latest_events(result_df)


def test_activity_counts_each_event_once(spark, feed, out, monkeypatch):
    table = UserActivity(spark, out)
    run_stream_with_two_failures(table, feed, monkeypatch)
    assert_active_users(table.active_users())
    assert "RocksDB" in Path(table.checkpoint, "offsets", "0").read_text()


def test_daily_error_groups_by_utc_date(
    spark, odd_dir, feed, out, configure, monkeypatch
):
    configure({"spark.sql.session.timeZone": "Pacific/Auckland"})
    result_df = run_stream_with_two_failures(
        DailyError(DataFolder(spark, odd_dir).model(), out), feed, monkeypatch
    )
    assert_daily_errors(result_df, odd_dir)


def test_csv_files_are_ingested_incrementally(spark, odd_dir, tmp_path, out, configure):
    configure({"spark.sql.files.maxPartitionBytes": "200"})
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    assert streams.follow_csv(spark, str(input_dir), out).isEmpty()
    (input_dir / "a.csv").write_text("\n".join(CSV_LINES), encoding="utf-8")
    streams.follow_csv(spark, str(input_dir), out)
    (input_dir / "b.csv").write_text("100,50,1,5,0\n100,51,1,5,0\n")
    assert_all_rated_lines(streams.follow_csv(spark, str(input_dir), out), odd_dir)


def test_feed_jobs_share_an_output_folder(spark, odd_dir, tmp_path, out):
    input_dir = write_shuffled_files(tmp_path / "feed", FEED, schemas.FEED_SCHEMA)
    DataFolder(spark, odd_dir).model().save(Workspace(spark, out))
    assert_latest_events(streams.follow_shelves(spark, input_dir, out))
    assert_active_users(streams.follow_activity(spark, input_dir, out))
    errors_df = streams.follow_error(spark, input_dir, out, out)
    assert_daily_errors(errors_df, odd_dir)


def test_small_batches_do_not_rewrite_a_large_table(spark, out):
    table = ShelfStates(spark, out)

    def apply_batch_and_count_parts(batch_id, n_users):
        events = [
            (batch_id * 10_000 + user, user, 1, 1, batch_id, 0, at(batch_id))
            for user in range(n_users)
        ]
        table.apply_batch(create_local_df(spark, events, schemas.FEED_SCHEMA), batch_id)
        return len(table.parts())

    assert [
        apply_batch_and_count_parts(*batch)
        for batch in enumerate([5000, 1, 1, 6000, 1])
    ] == [1, 2, 3, 4, 1]
    assert dict(table.read().groupBy("rating").count().collect()) == {3: 5999, 4: 1}


def test_appended_batches_are_compacted_across_restarts(spark, out, monkeypatch):
    monkeypatch.setattr(base, "MERGED_AT_ONCE", 2)
    for batch_ids in (range(3), range(3, 11)):
        table = RatedLines(spark, out)
        for batch_id in batch_ids:
            table.apply_batch(
                create_local_df(
                    spark, [("a.csv", 2, f"{batch_id},1,1,5,0")], schemas.LINES_SCHEMA
                ),
                batch_id,
            )
    assert sorted(os.listdir(table.path)) == [
        "batches=0_to_7",
        "batches=10_to_10",
        "batches=8_to_9",
    ]
    assert sorted(pq.read_table(table.path)["user_id"].to_pylist()) == list(range(11))
    assert table.read().count() == spark.read.parquet(table.path).count() == 11
    assert sorted(os.listdir(f"{out}/_replaced/{table.name}")) == [
        "batches=0_to_1",
        "batches=2_to_2",
    ]


def test_compaction_limits_part_count_over_thousands_of_batches(spark, out):
    table, parts = RatedLines(spark, out), []
    for batch_id in range(5_000):
        compacted = table.absorbed_parts(parts, batch_id)
        parts[len(parts) - len(compacted) :] = [
            base.TablePart(compacted[0].first if compacted else batch_id, batch_id)
        ]
        assert (
            len(parts) <= 46
            and sum(part.last - part.first + 1 for part in parts) == batch_id + 1
        )


def test_error_stream_accepts_plain_vector_tables(spark, odd_dir, tmp_path, out):
    input_dir = write_shuffled_files(tmp_path / "feed", FEED, schemas.FEED_SCHEMA)
    assert_daily_errors(streams.follow_error(spark, input_dir, odd_dir, out), odd_dir)


def test_mismatched_table_and_checkpoint_are_rejected(spark, out):
    table = ShelfStates(spark, out)
    events_df = create_local_df(spark, FEED, schemas.FEED_SCHEMA)
    for batch_id in (0, 1, 1):
        table.apply_batch(events_df, batch_id)
    for batch_id in (0, 3):
        with pytest.raises(RuntimeError, match="ends at batch 1"):
            table.apply_batch(events_df, batch_id)
