"""Tests for reading raw source files. The malformed lines are synthetic test data."""

import gzip
from collections import Counter

import pytest
from latentshelf.sources import schemas
from latentshelf.sources.shelf_csv import (
    parse_shelf_lines,
    read_shelf_csv,
    read_shelf_rows,
)
from latentshelf.sources.storage import Workspace
from latentshelf.sources.tables import create_local_df, read_id_map, read_interactions
from tests.helpers import collect_multiset, get_executed_plan, write_parquet
from tests.odd_rows import CSV_LINES, make_line_rows

CSV_CASES = {
    "1,2,1,5,0": (1, 2, 1, 5, 0, False),
    "+4,004,-0,,": (4, 4, 0, None, None, False),
    "1, 2,true,4.0,0": (1, None, None, None, 0, True),
    "1,2": (1, 2, None, None, None, True),
    "1,2,1,5,0,7,8": (1, 2, 1, 5, 0, True),
    "5000000000,9223372036854775808,1,2147483648,0": (
        5_000_000_000,
        None,
        1,
        None,
        0,
        True,
    ),
    "٤,2,1,5,0": (None, 2, 1, 5, 0, True),
    "user_id,book_id,is_read,rating,is_reviewed": (None, None, None, None, None, True),
}


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_csv_fields_are_cast_independently(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    parsed_df = parse_shelf_lines(
        create_local_df(
            spark, make_line_rows("a.csv", CSV_CASES), schemas.LINES_SCHEMA
        ),
        header=False,
    )
    assert [row[2:] for row in sorted(parsed_df.collect())] == list(CSV_CASES.values())


def test_parquet_int_ids_are_widened_to_bigint(spark, tmp_path):
    write_parquet(
        tmp_path / "old.parquet",
        [(1, 2, 1, 5, 0)],
        schemas.INTERACTIONS_SCHEMA.replace("BIGINT", "INT"),
    )
    interactions_df = read_interactions(spark, str(tmp_path / "old.parquet"))
    assert dict(interactions_df.dtypes)["user_id"] == "bigint"
    assert collect_multiset(interactions_df) == {(1, 2, 1, 5, 0): 1}


def test_csv_id_map_keys_are_read_as_strings(spark, tmp_path):
    (tmp_path / "map.csv").write_text("number,key\n0,0042\n1,b7\n")
    id_map_df = read_id_map(spark, str(tmp_path / "map.csv"), "book")
    assert id_map_df.columns == ["book_id", "book_key"]
    assert set(collect_multiset(id_map_df)) == {(0, "0042"), (1, "b7")}


def test_scan_without_line_numbers_returns_same_rows(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "200"})
    lines = [*CSV_LINES, '"1",2,1,5,0', "#1,2,1,5,0", "1\\,2,1,5,0"]
    (tmp_path / "a.csv").write_text("\n".join(lines), encoding="utf-8")
    (tmp_path / "b.csv").write_text("100,50,1,5,0\r\n100,51,1,5,0\r\n")
    unnumbered_df = read_shelf_rows(spark, str(tmp_path))
    tab_only_row = Counter([(None,) * 5])
    assert collect_multiset(unnumbered_df) + tab_only_row == collect_multiset(
        read_shelf_csv(spark, str(tmp_path)).select(unnumbered_df.columns)
    )
    assert "Exchange" not in get_executed_plan(unnumbered_df)
