"""Command-line interface. Each command's arguments are derived from its job function's signature."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from latentshelf.jobs import (
    cold_start,
    end_to_end,
    experiment,
    ingestion,
    preparation,
    retraining,
    search,
    streams,
)
from latentshelf.plans import catalog
from latentshelf.session import start_session
from latentshelf.sources import storage
from latentshelf.sources.tables import register_views

Commands = Mapping[str, Callable[..., DataFrame]]


def run_query(
    spark: SparkSession, query_name: str, data_dir: str, output_dir: str
) -> DataFrame:
    """Run a predefined query on a data directory and save its output as `result`."""
    query = catalog.queries()[query_name]
    options = (
        {"output_dir": output_dir}
        if "output_dir" in inspect.signature(query).parameters
        else {}
    )
    return storage.Workspace(spark, output_dir).save(
        "result", query(spark, data_dir, **options)
    )


def run_sql(spark: SparkSession, data_dir: str, statement: str) -> DataFrame:
    """Run a Spark SQL statement against the tables in a data directory."""
    register_views(spark, data_dir)
    return spark.sql(statement)


COMMANDS: Commands = {
    "ingest-csv": ingestion.convert_shelf_csv,
    "ingest-genres": ingestion.convert_genre_json,
    "ingest-supplements": ingestion.convert_supplementary_files,
    "prepare": preparation.prepare_from_csv,
    "split-sample": preparation.split_saved_sample,
    "split-rows": preparation.save_row_splits,
    "split-users": preparation.save_user_splits,
    "evaluate": experiment.evaluate_settings,
    "tune": experiment.tune_by_error,
    "tune-ranking": experiment.tune_by_ranking,
    "cold-start": cold_start.tune_and_enrich,
    "recommend": end_to_end.recommend_from_csv,
    "recommend-approx": search.recommend_from_index,
    "promote": retraining.challenge_stored_model,
    "follow-csv": streams.follow_csv,
    "follow-shelves": streams.follow_shelves,
    "follow-activity": streams.follow_activity,
    "follow-error": streams.follow_error,
    "query": run_query,
    "sql": run_sql,
    "show": storage.load,
}


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    """Add a job parameter to the parser: positional if it is required or is `output_dir`, otherwise an option."""
    option = f"--{parameter.name.replace('_', '-')}"
    annotation = parameter.annotation
    if parameter.name == "query_name":
        parser.add_argument(
            parameter.name,
            choices=sorted(catalog.queries()),
            metavar="query",
            help="%(choices)s",
        )
    elif parameter.default is parameter.empty or parameter.name == "output_dir":
        parser.add_argument(parameter.name)
    elif annotation is bool:
        parser.add_argument(
            option, action=argparse.BooleanOptionalAction, default=parameter.default
        )
    else:
        parser.add_argument(
            option,
            type=next(iter(get_args(annotation)), annotation),
            nargs="+" if get_origin(annotation) is Sequence else None,
            default=parameter.default,
            help="default: %(default)s",
        )


def build_command_parser(
    commands: Commands, program: str, description: str
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog=program, description=description)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, job in commands.items():
        job_doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=job_doc.splitlines()[0], description=job_doc
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_argument(subparser, parameter)
    return parser


def run_command(commands: Commands, args: argparse.Namespace) -> None:
    """Run the selected job and print the first rows of its result."""
    job_kwargs = dict(vars(args))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    job = commands[job_kwargs.pop("command")]
    job(start_session(), **job_kwargs).show(truncate=40)


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser with one subcommand per entry in COMMANDS."""
    return build_command_parser(
        COMMANDS, "latentshelf", "Book recommendation analytics on Spark."
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    run_command(COMMANDS, build_parser().parse_args(argv))
