"""Helpers to read Parquet tables and id maps with explicit types, and to create small local DataFrames."""

from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_count
from pyspark.sql.types import StructType

from latentshelf.sources import files, schemas, storage


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in a data folder."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, which avoids inferring one from the Parquet footers."""
    return spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(
        table_path(data_dir, name)
    )


def register_views(spark: SparkSession, data_dir: str) -> None:
    """Register each known table in a data folder as a temporary view of the same name."""
    file_names = files.list_names(spark, data_dir)
    for name in schemas.TABLE_SCHEMAS:
        if f"{name}.parquet" in file_names:
            read_table(spark, data_dir, name).createOrReplaceTempView(name)


def read_interactions(spark: SparkSession, path: str) -> DataFrame:
    """Read shelf interactions from plain Parquet or a saved table, widening 32-bit ids to BIGINT."""
    return (
        spark.read.schema(schemas.INTERACTIONS_SCHEMA)
        .parquet(path)
        .select(*schemas.SHELF_COLUMNS)
    )


def read_ratings(spark: SparkSession, path: str, *extra_columns: str) -> DataFrame:
    """Read (user_id, book_id, rating) and any `extra_columns` from a Parquet table, casting the ids to BIGINT."""
    return storage.load(spark, path).select(
        *(col(key).cast("bigint") for key in schemas.USER_BOOK_KEY),
        "rating",
        *extra_columns,
    )


def find_table(spark: SparkSession, folder: str, name: str) -> str | None:
    """Return the path of the table `NAME` or `NAME.parquet` in a folder, or None if neither exists."""
    paths = f"{folder}/{name}", table_path(folder, name)
    return next(
        (
            path
            for path in paths
            if files.exists(spark, path) or storage.get_current_version(spark, path)
        ),
        None,
    )


def is_parquet(path: str) -> bool:
    """Return whether the path has a `.parquet` extension."""
    return path.rstrip("/").endswith(".parquet")


def read_id_map(spark: SparkSession, path: str, entity: str) -> DataFrame:
    """Read the user or book id map from a `.parquet` table, or from (id, key) CSV files with a header.

    Keys are preserved verbatim. CSV files are split across tasks unless a quoted key requires multiline mode.
    """
    reader = spark.read.schema(schemas.TABLE_SCHEMAS[f"{entity}_id_map"])
    if is_parquet(path):
        return reader.parquet(path)
    unbalanced_quotes_df = spark.read.text(path).filter(
        regexp_count("value", lit('"')) % 2 == 1
    )
    return reader.csv(
        path,
        header=True,
        escape='"',
        multiLine=not unbalanced_quotes_df.isEmpty(),
        mode="FAILFAST",
    ).fillna("")


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame backed by a local relation, so reading it launches no Spark tasks."""
    struct_type = StructType.fromDDL(schema)
    rows = list(rows)
    columns = {
        name: [row[index] for row in rows]
        for index, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)
