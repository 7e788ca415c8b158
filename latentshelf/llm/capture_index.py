"""Build a single sorted index over many WARC archives with an external merge sort.

Each archive's captures are sorted into bounded-size runs by the task that reads them. The runs are range-partitioned
into bounded-size partitions, and each partition does a k-way merge with a loser tree (Knuth, volume 3, 5.4.1).
Partitioning uses the full sort key, so the captures of a frequently crawled URL may span many tasks.
"""

import itertools
from collections.abc import Iterable, Iterator, Sequence
from operator import itemgetter
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, spark_partition_id, struct, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from latentshelf.functions.columns import literal_array
from latentshelf.llm import arrays
from latentshelf.llm.frames import materialize_and_clean_shuffle
from latentshelf.llm.warc import CAPTURE_COLUMNS, captures_in, list_archives
from latentshelf.session import choose_task_count
from latentshelf.sources.storage import drop_intermediates

SORT_KEY = ("url_key", "timestamp", "record_id", "archive", "offset")
CAPTURES_PER_RUN = 50_000
CAPTURES_PER_RANGE = 200_000

_MIN_CAPTURES_PER_RANGE = 2_000

Item = TypeVar("Item")


def merge_runs(runs: Sequence[Iterable[Item]]) -> Iterator[Item]:
    """Merge sorted runs with a loser tree, using one comparison per tree level for each item.

    Each internal node stores the run that lost its comparison, so a new item replays only its leaf-to-root path.
    """
    readers = [iter(run) for run in runs]
    heads = [next(reader, None) for reader in readers]
    n_runs = len(readers)

    def sorts_before(run: int, other: int) -> bool:
        return heads[run] is not None and (
            heads[other] is None or heads[run] < heads[other]
        )

    losers = [0] * n_runs
    winners = [0] * n_runs + list(range(n_runs))
    for node in range(n_runs - 1, 0, -1):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (right, left) if sorts_before(right, left) else (left, right)
        )

    winner = winners[1] if n_runs else None
    while n_runs and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(readers[winner], None)
        node = (winner + n_runs) // 2
        while node:
            if sorts_before(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2


def build_sorted_runs(
    spark: SparkSession, folder: str, captures_per_run: int = CAPTURES_PER_RUN
) -> DataFrame:
    """Read the captures in `folder` into sorted runs, without payloads. `place` is a capture's index in its `run`."""
    schema = StructType.fromDDL(f"{CAPTURE_COLUMNS}, run STRING, place BIGINT")
    arrow_schema = to_arrow_schema(schema)

    def read_archives(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            captures = (capture | {"payload": None} for capture in captures_in(path))
            while run := sorted(
                itertools.islice(captures, captures_per_run), key=itemgetter(*SORT_KEY)
            ):
                run_id = f"{path}@{run[0]['offset']}"
                records = [
                    capture | {"run": run_id, "place": index}
                    for index, capture in enumerate(run)
                ]
                yield pa.RecordBatch.from_pylist(records, arrow_schema)

    return list_archives(spark, folder).mapInArrow(read_archives, schema)


def _merge_range(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if not (batches := list(batches)):
        return
    captures = pa.Table.from_batches(batches)
    keys = list(
        zip(*(captures[name].to_pylist() for name in SORT_KEY), itertools.count())
    )
    runs = [
        keys[start : start + length]
        for start, length in zip(*arrays.find_runs(np.asarray(captures["run"])))
    ]
    merged = captures.drop_columns(["run", "place"]).take(
        [key[-1] for key in merge_runs(runs)]
    )
    positions = np.arange(len(merged))
    starts, lengths = arrays.find_runs(np.asarray(merged["url_key"]))
    merged = merged.append_column("position", [positions])
    yield from merged.append_column(
        "capture_no", [positions - np.repeat(starts, lengths) + 1]
    ).to_batches()


def merge_index(
    runs: DataFrame, captures_per_range: int = CAPTURES_PER_RANGE
) -> DataFrame:
    """Merge `build_sorted_runs` output from any number of folders into one index, ordered by URL key and timestamp.

    Each capture gets a contiguous 0-based `position` in the index and a 1-based `capture_no` within its URL key.
    Ties within the same second are broken by record id, then by archive and offset. Empty input gives an empty
    index. Only one summary row per range is collected to the driver.
    """
    runs = materialize_and_clean_shuffle(runs)
    n_ranges = choose_task_count(
        runs.sparkSession, runs.count(), _MIN_CAPTURES_PER_RANGE, captures_per_range
    )
    partitioned = runs.repartitionByRange(n_ranges, *SORT_KEY).sortWithinPartitions(
        "run", "place"
    )
    merged = partitioned.mapInArrow(
        _merge_range, f"{CAPTURE_COLUMNS}, position BIGINT, capture_no BIGINT"
    )
    merged = materialize_and_clean_shuffle(
        merged.withColumn("range", spark_partition_id())
    )
    drop_intermediates(runs)

    last_capture = max_by(struct("url_key", "capture_no"), "position")
    summaries = sorted(
        merged.groupBy("range")
        .agg(count("*"), F.min("url_key"), last_capture)
        .collect()
    )
    n_partitions = summaries[-1][0] + 1 if summaries else 1
    row_offsets = [0] * n_partitions
    capture_offsets = [0] * n_partitions
    n_rows, prev_key, prev_count = 0, None, 0
    for partition_id, size, first_key, (last_key, last_count) in summaries:
        row_offsets[partition_id], n_rows = n_rows, n_rows + size
        capture_offsets[partition_id] = prev_count if first_key == prev_key else 0
        prev_key, prev_count = last_key, last_count + (
            prev_count if last_key == prev_key else 0
        )

    is_first_key = col("capture_no") == col("position") + 1
    capture_offset = when(
        is_first_key, literal_array(capture_offsets, "bigint")[col("range")]
    ).otherwise(0)
    position = col("position") + literal_array(row_offsets, "bigint")[col("range")]
    return merged.withColumns(
        {"position": position, "capture_no": col("capture_no") + capture_offset}
    ).drop("range")
