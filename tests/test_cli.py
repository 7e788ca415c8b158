"""Tests for the command-line interface."""

import pytest

from latentshelf.cli import COMMANDS, build_parser, main
from latentshelf.sources.storage import Workspace
from latentshelf.sources.tables import table_path


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        build_parser().parse_args([command, "--help"])
    assert exc_info.value.code == 0
    assert f"latentshelf {command}" in capsys.readouterr().out


def test_options_parse_to_expected_types():
    parse = build_parser().parse_args
    args = parse(["tune", "splits", "out", "--ranks", "5", "10", "--reg-params", "0.1"])
    assert (args.splits_dir, args.output_dir, args.ranks, args.reg_params) == (
        "splits",
        "out",
        [5, 10],
        [0.1],
    )
    assert (
        parse(["split-users", "in", "out", "--keep-unseen-books"]).keep_unseen_books
        is True
    )
    assert parse(["follow-csv", "in", "out", "--every", "1 minute"]).every == "1 minute"


def test_prepared_splits_can_be_evaluated_and_shown(spark, odd_dir, out, capsys):
    main(
        [
            "prepare",
            table_path(odd_dir, "interaction_lines"),
            out,
            "--modulus",
            "1",
            "--seed",
            "3",
        ]
    )
    main(["evaluate", out, out, "--rank", "2", "--reg-param", "0.2"])
    capsys.readouterr()
    main(["show", f"{out}/reports/metrics"])
    assert "validation" in capsys.readouterr().out


def test_query_saves_result_alongside_output_tables(spark, odd_dir, out):
    main(["query", "drop_unseen_books", odd_dir, out])
    assert [
        Workspace(spark, out).load(name).count() for name in ("result", "removed")
    ] == [27, 3]


def test_sql_can_query_tables_in_data_directory(spark, odd_dir, capsys):
    main(
        [
            "sql",
            odd_dir,
            "SELECT max(user_key) FROM interactions JOIN user_id_map USING (user_id)",
        ]
    )
    assert "uh|" in capsys.readouterr().out
