"""Tests for WARC archive round trips and the sort order of the merged capture index."""

import gzip
import io
from collections import Counter
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr, timestamp_seconds

from latentshelf.llm import queries
from latentshelf.llm.capture_index import (
    SORT_KEY,
    merge_index,
    merge_runs,
    build_sorted_runs,
)
from latentshelf.llm.warc import read_archives, write_archives
from latentshelf.llm.warc_records import (
    iter_gzip_members,
    page_record,
    parse_capture,
    url_key,
)
from latentshelf.sources.tables import table_path
from tests.comparison import assert_same_rows, connect_duckdb
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, with_clashing_columns

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"


@given(st.lists(st.lists(st.integers(0, 20)).map(sorted), max_size=11))
def test_loser_tree_merges_sorted_runs(runs):
    assert list(merge_runs(runs)) == sorted(sum(runs, []))


@pytest.mark.parametrize(
    ("url", "key"),
    [
        ("https://WWW.Example.com:443/A/?b=2&a=1#top", "com,example)/a?a=1&b=2"),
        ("http://user@blog.example.org:8080", "org,example,blog:8080)/"),
        ("http://[broken", "http://[broken"),
        ("about:blank", "about:blank"),
    ],
)
def test_url_key_canonicalises_urls(url, key):
    assert url_key(url) == key


def test_edge_case_pages_round_trip(spark, tmp_path):
    # Synthetic page body that mimics a WARC record boundary.
    fake_boundary = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n" * 5
    bodies = [
        *EDGE_CASE_TEXTS,
        fake_boundary,
        generate_text(1, 200_000),
        "x" * 99,
        "x" * 99,
    ]
    rows = [(100 + i, f"http://example.com/{i}", html) for i, html in enumerate(bodies)]
    duplicate_body = "é" * 50
    rows += [
        (5, None, duplicate_body),
        (5, None, duplicate_body),
        (9, "http://e.com/a b\r\nWARC-Type: x", duplicate_body),
        (None, "", duplicate_body),
    ]
    pages = with_clashing_columns(
        spark.createDataFrame(rows, PAGES_SCHEMA), "digest", "payload", "date"
    )
    archive_dir = str(tmp_path / "my archives")
    assert write_archives(pages, archive_dir, archive_bytes=1_000) == len(rows)

    captures = read_archives(spark, archive_dir).collect()
    expected = [
        (page_id, "response", None, (html or "").encode())
        for page_id, _, html in rows
        if page_id != 9
    ]
    assert Counter(
        (row.page_id, row.record_type, row.refers_to, row.payload) for row in captures
    ) == Counter([*expected, (9, "revisit", 5, None)])
    assert {
        (row.url, row.payload_bytes) for row in captures if row.page_id in (5, 9)
    } == {
        ("about:blank", 100),
        ("http://e.com/a%20b%0D%0AWARC-Type:%20x", 100),
    }
    for row in captures:
        record = gzip.decompress(
            Path(archive_dir, row.archive).read_bytes()[
                row.offset : row.offset + row.length
            ]
        )
        assert record.startswith(b"WARC/1.1\r\n") and row.record_id.encode() in record
    with pytest.raises(FileExistsError):
        write_archives(pages, archive_dir)


def test_capture_numbering_continues_across_runs_and_ranges(spark, out, configure):
    configure({"spark.sql.session.timeZone": "Asia/Tokyo"})
    rows = [
        (
            page_id,
            (
                "http://hot.example.com"
                if page_id % 2
                else f"http://é{page_id % 23}.example.org"
            ),
            "",
        )
        for page_id in range(600)
    ]
    write_archives(
        spark.createDataFrame(rows, PAGES_SCHEMA),
        out,
        timestamp_seconds(col("page_id") * 7 % 50),
    )
    index = merge_index(
        build_sorted_runs(spark, out, captures_per_run=17), captures_per_range=40
    ).collect()
    capture_counts = Counter()
    for position, row in enumerate(
        sorted(index, key=lambda row: [row[name] for name in SORT_KEY])
    ):
        capture_counts[row.url_key] += 1
        assert (row.position, row.capture_no) == (position, capture_counts[row.url_key])
        assert row.timestamp == f"197001010000{row.page_id * 7 % 50:02d}"
    assert len(index) == 600 and capture_counts["com,example,hot)/"] == 300


def test_rejects_corrupt_and_truncated_records():
    # The digest deliberately does not match the payload.
    page = {
        "page_id": 1,
        "url": "u",
        "date": "2020",
        "payload": b"x",
        "digest": "0" * 64,
        "original": None,
    }
    with pytest.raises(ValueError, match="digest"):
        parse_capture(gzip.decompress(page_record(page)))
    with pytest.raises(EOFError):
        list(iter_gzip_members(io.BytesIO(page_record(page)[:-3])))


def test_stored_pages_match_reference_sql(spark, small_dir, tmp_path):
    pages = spark.read.parquet(table_path(small_dir, "pages"))
    duplicates = pages.filter("page_id % 3 = 0").withColumn(
        "page_id", expr("(page_id % 2 * 2 - 1) * (page_id + 9000)")
    )
    pages.union(duplicates).write.parquet(table_path(str(tmp_path), "pages"))
    connection = connect_duckdb(small_dir)
    connection.read_parquet(f"{tmp_path}/pages.parquet/*.parquet").create_view("pages")
    expected = connection.sql(
        queries.get_reference_sql("capture_records")
    ).to_arrow_table()
    assert_same_rows(
        queries.archived_captures(spark, str(tmp_path))
        .select(expected.column_names)
        .toArrow(),
        expected,
    )


def test_empty_input_writes_no_records(spark, out):
    assert write_archives(spark.createDataFrame([], PAGES_SCHEMA), out) == 0
    assert (
        read_archives(spark, out).collect()
        == merge_index(build_sorted_runs(spark, out)).collect()
        == []
    )
