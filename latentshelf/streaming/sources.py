"""Streaming file sources with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession

from latentshelf.sources import schemas
from latentshelf.sources.lines import with_origin
from latentshelf.sources.tables import is_parquet

FILES_PER_BATCH = 1000


def read_feed_stream(
    spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream shelf change events from a folder of Parquet files."""
    return (
        spark.readStream.schema(schemas.FEED_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def read_line_stream(
    spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream pre-numbered lines from a `.parquet` folder, or raw lines from a folder of text files."""
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    return (
        reader.schema(schemas.LINES_SCHEMA).parquet(folder)
        if is_parquet(folder)
        else with_origin(reader.text(folder))
    )
