"""Write web pages to WARC archives with payload deduplication, and read the archives back.

Tasks access the files directly through PyArrow file systems: local or mounted, HDFS, S3, GCS or Azure.
"""

import itertools
import re
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from typing import Any

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_format,
    isnotnull,
    lit,
    sha2,
    struct,
    timestamp_add,
    unix_seconds,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from latentshelf.functions.columns import sum_or_zero
from latentshelf.llm.arrays import byte_lengths, weighted_slices
from latentshelf.llm.frames import ROW_BYTES, SLICE_BYTES, materialize_and_clean_shuffle
from latentshelf.llm.warc_records import iter_gzip_members, page_record, parse_capture
from latentshelf.operators.joins import join_dimension
from latentshelf.sources import files
from latentshelf.sources.storage import drop_intermediates

MIN_SHARED_BYTES = 100
ARCHIVE_BYTES = 1 << 30

CAPTURE_COLUMNS = (
    "url_key STRING, timestamp STRING, record_id STRING, archive STRING, offset BIGINT, length BIGINT, url STRING, "
    "page_id BIGINT, record_type STRING, refers_to BIGINT, payload_bytes BIGINT, payload_digest STRING"
)

_BUFFER_BYTES = 1 << 20


def _resolve_file_system(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:"):
        return fs.LocalFileSystem(), re.sub("^file:/+", "/", path)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))


def _iter_warc_records(batches: Iterable[pa.RecordBatch]) -> Iterator[bytes]:
    for batch in batches:
        for row_slice in weighted_slices(
            byte_lengths(batch["payload"]) + ROW_BYTES, SLICE_BYTES
        ):
            yield from map(page_record, batch[row_slice].to_pylist())


def _write_partition(
    batches: Iterable[pa.RecordBatch], folder: str, archive_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Write each archive to a temporary file and rename it once complete. Task retries are idempotent."""
    file_system, root = _resolve_file_system(folder)
    records = _iter_warc_records(batches)
    n_records = 0
    for archive_index, first_record in enumerate(records):
        temp_path = f"{root}/.{uuid.uuid4().hex}.open"
        with file_system.open_output_stream(
            temp_path, compression=None, buffer_size=_BUFFER_BYTES
        ) as archive:
            for record in itertools.chain([first_record], records):
                archive.write(record)
                n_records += 1
                if archive.tell() >= archive_bytes:
                    break
        file_system.move(
            temp_path,
            f"{root}/crawl-{TaskContext.get().partitionId():06d}-{archive_index:04d}.warc.gz",
        )
    yield pa.record_batch({"n_records": [n_records]})


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: Column | str | None = None,
    min_shared_bytes: int = MIN_SHARED_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> int:
    """Write one WARC record per (`page_id`, `url`, `html`) row to an empty folder and return the record count.

    Payloads of at least `min_shared_bytes` are deduplicated: the lowest `page_id` is written as a response and the
    rest as revisits that refer to it. `captured_at` is a timestamp column; if omitted or null, the date is 1970-01-01.

    A null `html` becomes an empty payload, and a null or empty `url` becomes `about:blank`. Spaces and control
    characters in URLs are percent-encoded. Rows tied for the lowest id and rows with a null id are all written as
    responses. Pages are never truncated or split. Other columns are ignored, and empty input leaves an empty folder.
    """
    spark = pages.sparkSession
    if files.list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    epoch_seconds = (
        lit(0) if captured_at is None else coalesce(unix_seconds(captured_at), lit(0))
    )
    utc_time = timestamp_add(
        "SECOND", epoch_seconds, lit("1970-01-01").cast("timestamp_ntz")
    )
    payload = coalesce(col("html"), lit("")).cast("binary")
    hashed = pages.select(
        col("page_id").cast("long").alias("page_id"),
        "url",
        date_format(utc_time, "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"),
        payload.alias("payload"),
        sha2(payload, 256).alias("digest"),
    )
    dedup_candidates = hashed.where(
        isnotnull("page_id") & (F.length("payload") >= min_shared_bytes)
    )
    original_page = F.min(struct("page_id", "url", "date")).alias("original")
    digest_groups = dedup_candidates.groupBy("digest").agg(
        original_page, count("*").alias("n")
    )
    originals = materialize_and_clean_shuffle(
        digest_groups.where(col("n") > 1).drop("n")
    )
    is_revisit = col("page_id") > col("original.page_id")
    records = join_dimension(hashed, originals, "digest", "left").withColumn(
        "original", when(is_revisit, col("original"))
    )

    write_partition = partial(
        _write_partition,
        folder=files.make_folder(spark, folder),
        archive_bytes=archive_bytes,
    )
    sorted_records = records.sortWithinPartitions("page_id", "digest", "url", "date")
    partition_counts = materialize_and_clean_shuffle(
        sorted_records.mapInArrow(write_partition, "n_records BIGINT")
    )
    n_records = partition_counts.agg(sum_or_zero("n_records")).first()[0]
    drop_intermediates(originals, partition_counts)
    return n_records


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Return the `path` of each archive in a folder, distributed across partitions by file size."""
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(folder)
        .select("path")
    )


def captures_in(path: str) -> Iterator[dict[str, Any]]:
    """Stream an archive's response and revisit records, holding one record in memory at a time."""
    file_system, file_path = _resolve_file_system(path)
    with file_system.open_input_stream(
        file_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as archive:
        for offset, length, record in iter_gzip_members(archive):
            if capture := parse_capture(record):
                yield capture | {
                    "archive": file_path.rpartition("/")[2],
                    "offset": offset,
                    "length": length,
                }


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read all captures in a folder's archives, including each response's `payload`. A corrupt record fails the job."""
    schema = StructType.fromDDL(f"{CAPTURE_COLUMNS}, payload BINARY")
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            for capture in captures_in(path):
                buffer.append(capture)
                buffered_bytes += capture["length"] + len(capture["payload"] or b"")
                if buffered_bytes >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                    buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return list_archives(spark, folder).mapInArrow(read_partition, schema)
