"""Readers for the CSV export of users' shelves."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, isnull, size, split, when

from latentshelf.functions.columns import any_of, with_pushdown_barrier
from latentshelf.sources.lines import drop_blank, read_body_lines, read_lines
from latentshelf.sources.schemas import SHELF_COLUMNS

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"


def parse_shelf_lines(lines: DataFrame, header: bool = True) -> DataFrame:
    """Parse numbered CSV lines into the five typed shelf columns without failing on malformed input.

    A field is null unless it consists of ASCII digits with an optional sign and fits its type; the line's other
    fields are kept. `is_malformed` flags lines that do not have exactly five fields or have a non-empty field
    that fails to parse. Spark's built-in CSV parser is not used because it also accepts non-ASCII digits.
    """
    n_columns = len(SHELF_COLUMNS)
    data_lines = drop_blank(lines.filter(col("line_no") != 1) if header else lines)
    raw_fields = [get("fields", i) for i in range(n_columns)]
    parsed_fields = [
        when(field.rlike(_INTEGER_PATTERN), field.try_cast(data_type)).alias(name)
        for field, (name, data_type) in zip(raw_fields, SHELF_COLUMNS.items())
    ]
    has_parse_error = any_of(
        (field != "") & isnull(name) for field, name in zip(raw_fields, SHELF_COLUMNS)
    )
    return (
        data_lines.withColumn("fields", split("raw_line", ",", n_columns + 1))
        .select(
            *lines.drop("raw_line").columns,
            "fields",
            with_pushdown_barrier(*parsed_fields)
        )
        .withColumn("is_malformed", (size("fields") != n_columns) | has_parse_error)
        .drop("fields")
    )


def read_shelf_csv(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """Read and parse the export from CSV files or from a table of raw lines."""
    return parse_shelf_lines(read_lines(spark, path), header)


def read_shelf_rows(spark: SparkSession, path: str) -> DataFrame:
    """Read only the five typed columns, for jobs that do not need file names or line numbers."""
    return parse_shelf_lines(read_body_lines(spark, path), header=False).select(
        *SHELF_COLUMNS
    )
