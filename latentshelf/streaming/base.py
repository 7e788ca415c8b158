"""Base classes for tables updated incrementally by streaming micro-batches."""

import re
from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from latentshelf.session import STATE_STORE_CONFIG
from latentshelf.sources import files, storage
from latentshelf.sources.tables import create_local_df

MERGED_AT_ONCE = 16

_PART_NAME_PATTERN = re.compile(r"batches=(\d+)_to_(\d+)")


class TablePart(NamedTuple):
    """A Parquet folder containing micro-batches `first` through `last`, inclusive."""

    first: int
    last: int

    @property
    def name(self) -> str:
        """The folder name, which external readers treat as a Hive-style partition."""
        return f"batches={self.first}_to_{self.last}"


class StreamedTable(ABC):
    """A streaming Parquet sink, stored in the same output folder as its checkpoint.

    A micro-batch is committed by renaming its folder to include the batch id, so batches replayed after a restart
    are skipped. Every sixteen parts spanning the same number of batches are compacted into one, so the folder count
    grows logarithmically with the batch count. Subclasses set `name` and `schema`, and implement `changes`.
    """

    name: str
    schema: str

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        workspace = storage.Workspace(spark, output_dir)
        self.spark = spark
        self.path = workspace.path(self.name)
        self.checkpoint = workspace.path(f"checkpoints/{self.name}")
        self._replaced = workspace.path(f"{storage.BACKUP_FOLDER}/{self.name}")
        self._written: dict[TablePart, files.TempFolder] = {}

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply streaming transformations before the sink. Stateful operations belong here."""
        return stream_df

    @abstractmethod
    def changes(self, batch_df: DataFrame) -> DataFrame:
        """Return the rows to write for a micro-batch."""

    def merge(self, rows: DataFrame) -> DataFrame:
        """Merge rows from multiple batches. The result must not depend on batch boundaries."""
        return rows

    def parts(self) -> list[TablePart]:
        """Return the active parts, oldest first, excluding those superseded by compaction."""
        active_parts = []
        for part in sorted(self._stored_parts(), key=lambda part: -part.last):
            if not active_parts or part.last < active_parts[0].first:
                active_parts.insert(0, part)
        return active_parts

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        return self.merge(self._rows_of(self.parts()))

    def absorbed_parts(
        self, parts: Sequence[TablePart], batch_id: int
    ) -> Sequence[TablePart]:
        """Return the most recent parts that should be compacted with this batch."""
        batch_span = 1
        while (batch_id + 1) % (batch_span * MERGED_AT_ONCE) == 0:
            batch_span *= MERGED_AT_ONCE
        return [part for part in parts if part.first > batch_id - batch_span]

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Commit a batch idempotently. A replayed batch is still fully evaluated so that the state store commits."""
        parts = self.parts()
        last_batch_id = parts[-1].last if parts else -1
        if batch_id not in (last_batch_id, last_batch_id + 1):
            raise RuntimeError(
                f"{self.path} ends at batch {last_batch_id}, but its checkpoint is at batch {batch_id}"
            )
        if batch_id == last_batch_id:
            batch_df.write.format("noop").mode("append").save()
        else:
            # AQE is disabled in a stateful stream's session; the union rebinds the batch to our session.
            rebound_df = create_local_df(self.spark, [], batch_df.schema.toDDL()).union(
                batch_df
            )
            self._commit(
                self.changes(rebound_df), batch_id, self.absorbed_parts(parts, batch_id)
            )
        self._retire_covered_parts()

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with the trigger interval `every` (e.g. "1 minute"), or with `availableNow` if omitted.

        Uses the RocksDB state store unless the session configures another provider.
        """
        for key, value in STATE_STORE_CONFIG.items():
            stream_df.sparkSession.conf.set(
                key, stream_df.sparkSession.conf.get(key, value)
            )
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(self.apply_batch)
        )
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            writer.option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )

    def follow(self, stream_df: DataFrame, every: str | None = None) -> DataFrame:
        """Run the streaming query until it terminates, then return the table."""
        self.start(stream_df, every).awaitTermination()
        return self.read()

    def _stored_parts(self) -> list[TablePart]:
        matches = map(
            _PART_NAME_PATTERN.fullmatch, files.list_names(self.spark, self.path)
        )
        return [TablePart(*map(int, match.groups())) for match in matches if match]

    def _rows_of(self, parts: Sequence[TablePart]) -> DataFrame:
        if not parts:
            return create_local_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *(f"{self.path}/{part.name}" for part in parts)
        )

    def _commit(
        self,
        changes_df: DataFrame,
        batch_id: int,
        parts_to_compact: Sequence[TablePart],
    ) -> None:
        df = (
            self.merge(changes_df.unionByName(self._rows_of(parts_to_compact)))
            if parts_to_compact
            else changes_df
        )
        typed_df = df.select(
            *(
                df[field.name].cast(field.dataType)
                for field in StructType.fromDDL(self.schema)
            )
        )
        part = TablePart(
            parts_to_compact[0].first if parts_to_compact else batch_id, batch_id
        )
        staging_folder = files.TempFolder(self.spark, self._replaced)
        typed_df.write.parquet(staging_folder.path, "append")
        staging_folder.publish(f"{self.path}/{part.name}")
        self._written[part] = staging_folder

    def _retire_covered_parts(self) -> None:
        """Delete superseded parts written by this run, and move those from earlier runs to the backup folder."""
        for part in set(self._stored_parts()) - set(self.parts()):
            if part in self._written:
                self._written.pop(part).remove()
            else:
                files.move(
                    self.spark,
                    f"{self.path}/{part.name}",
                    f"{self._replaced}/{part.name}",
                )


class UpsertTable(StreamedTable):
    """A streamed table with one row per key, into which each batch is upserted.

    Uses merge-on-read: batches are appended, and rows with the same key are merged at read time. Full compaction
    waits until the appended parts together reach the size of the base part, which limits write amplification.
    """

    @abstractmethod
    def merge(self, rows: DataFrame) -> DataFrame:
        """Merge the input into one row per key."""

    def absorbed_parts(
        self, parts: Sequence[TablePart], batch_id: int
    ) -> Sequence[TablePart]:
        sizes = [
            files.size_in_bytes(self.spark, f"{self.path}/{part.name}")
            for part in parts
        ]
        return (
            parts
            if sum(sizes[1:]) >= sum(sizes[:1])
            else super().absorbed_parts(parts, batch_id)
        )
