"""Storage for intermediate and saved tables.

Intermediate tables are written under the cluster's `spark.checkpoint.dir`, so they survive executor loss.

A saved table is a standard Spark output folder that any reader can open, plus a commit marker with its schema. It is
written to a staging folder and renamed once complete, so an interrupted write leaves the previous version intact.
Previous versions are moved to a sibling `_replaced/` folder that readers ignore; saved data is never deleted.
"""

import logging
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from latentshelf.sources import files

log = logging.getLogger(__name__)

BACKUP_FOLDER = "_replaced"

_COMMIT_MARKER = "_FINISHED"
_LOGGED_REPORT_ROWS = 100

_temp_folder_by_df: WeakKeyDictionary[DataFrame, files.TempFolder] = WeakKeyDictionary()
_scoped_temp_folders: ContextVar[list[files.TempFolder]] = ContextVar("intermediates")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all nodes. Only local sessions fall back to a temporary folder."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        folder = files.TempFolder(spark, tempfile.gettempdir()).path
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def materialize(
    rows: DataFrame,
    partition_by: Sequence[str] = (),
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Write `rows` to Parquet in the shared folder and read them back to truncate lineage and avoid recomputation."""
    spark = rows.sparkSession
    temp_folder = files.TempFolder(spark, get_shared_folder(spark))
    _scoped_temp_folders.get([]).append(temp_folder)
    rows.write.options(**options or {}).parquet(
        temp_folder.path, "append", list(partition_by) or None
    )
    materialized_df = spark.read.schema(rows.schema).parquet(temp_folder.path)
    _temp_folder_by_df[materialized_df] = temp_folder
    return materialized_df


def drop_intermediates(*intermediates: DataFrame) -> None:
    """Delete the files backing DataFrames returned by `materialize`. They must not be read afterwards."""
    for df in intermediates:
        _temp_folder_by_df.pop(df).remove()


@contextmanager
def freeing_intermediates() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete all intermediate tables created in a `with` block or decorated function when it exits.

    Any result used after exit must be a saved table, or an intermediate passed to the yielded function.
    """
    temp_folders = []
    parent_temp_folders = _scoped_temp_folders.get([])

    def retain(rows: DataFrame) -> DataFrame:
        temp_folders.remove(_temp_folder_by_df[rows])
        parent_temp_folders.append(_temp_folder_by_df[rows])
        return rows

    token = _scoped_temp_folders.set(temp_folders)
    try:
        yield retain
    finally:
        _scoped_temp_folders.reset(token)
        for temp_folder in temp_folders:
            temp_folder.remove()


@dataclass(frozen=True)
class TableVersion:
    """A committed version of a saved table."""

    folder: str
    number: int
    schema: dict[str, Any]
    file_format: str
    note: dict[str, Any]

    @property
    def name(self) -> str:
        """The version name, zero-padded so that names sort chronologically."""
        return f"v{self.number:06d}"

    def read(self, spark: SparkSession) -> DataFrame:
        """Read this version using its stored schema."""
        schema = StructType.fromJson(self.schema)
        return spark.read.load(self.folder, self.file_format, schema).select(
            *schema.names
        )


def _get_backup_folder(table: str) -> str:
    return re.sub(r"([^/]+)/*$", rf"{BACKUP_FOLDER}/\1", table, count=1)


def get_current_version(spark: SparkSession, table: str) -> TableVersion | None:
    """Return the latest committed version, using the newest backup if a save was interrupted between renames."""
    folder = table
    if not files.exists(spark, table) and (
        backup_names := files.list_names(spark, _get_backup_folder(table))
    ):
        folder = f"{_get_backup_folder(table)}/{max(backup_names)}"
    metadata = files.read_json_file(spark, f"{folder}/{_COMMIT_MARKER}")
    return metadata and TableVersion(folder, **metadata)


def save(
    rows: DataFrame,
    table: str,
    *,
    partition_by: Sequence[str] = (),
    file_format: str = "parquet",
    note: dict[str, Any] | None = None,
) -> DataFrame:
    """Overwrite the table with `rows` and return a DataFrame that reads the saved data.

    Only tables written by this function can be overwritten.
    """
    spark = rows.sparkSession
    previous_version = get_current_version(spark, table)
    if previous_version is None and files.exists(spark, table):
        raise FileExistsError(f"{table} exists and is not a saved table")
    metadata = {
        "number": previous_version.number + 1 if previous_version else 1,
        "schema": rows.schema.jsonValue(),
        "file_format": file_format,
        "note": note or {},
    }
    staging_folder = files.TempFolder(spark, _get_backup_folder(table))
    try:
        rows.write.save(
            staging_folder.path, file_format, "append", list(partition_by) or None
        )
        files.write_json_atomically(
            spark, f"{staging_folder.path}/{_COMMIT_MARKER}", metadata
        )
        if previous_version and previous_version.folder == table:
            files.move(
                spark, table, f"{_get_backup_folder(table)}/{previous_version.name}"
            )
        files.move(spark, staging_folder.path, table)
    finally:
        staging_folder.remove()
    return TableVersion(table, **metadata).read(spark)


def load(spark: SparkSession, table: str) -> DataFrame:
    """Read a table written by `save`, or an external Parquet table."""
    if version := get_current_version(spark, table):
        return version.read(spark)
    if not files.exists(spark, table):
        raise FileNotFoundError(f"{table} holds no finished table")
    return spark.read.parquet(table)


class Workspace:
    """A job's output folder. Defaults to a new folder under the shared folder."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = (
            folder.rstrip("/")
            if folder
            else f"{get_shared_folder(spark)}/output-{uuid.uuid4().hex}"
        )

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.folder}/{name}"

    def within(self, name: str) -> "Workspace":
        """Return a workspace in the named subfolder, for one part of the job."""
        return Workspace(self.spark, self.path(name))

    def save(self, name: str, rows: DataFrame, **options: Any) -> DataFrame:
        """Save the named table and return a DataFrame that reads the saved data."""
        log.info("writing %s", self.path(name))
        return save(rows, self.path(name), **options)

    def load(self, name: str) -> DataFrame:
        """Read the named table."""
        return load(self.spark, self.path(name))

    def note(self, name: str) -> dict[str, Any] | None:
        """Return the `note` metadata of the table's latest version, or None if no version has been committed."""
        version = get_current_version(self.spark, self.path(name))
        return version and version.note

    def version(self, name: str) -> str:
        """Return the table's latest version name, which downstream stages can list in their inputs."""
        return get_current_version(self.spark, self.path(name)).name

    def stage(
        self,
        name: str,
        inputs: dict[str, Any],
        build: Callable[[], DataFrame],
        **options: Any,
    ) -> DataFrame:
        """Build and save a table, or reuse it if a previous run committed it with the same `inputs`.

        `inputs` is the cache key and must list all of the table's dependencies as JSON values: settings,
        input file fingerprints and upstream stage versions.
        """
        if self.note(name) == inputs:
            log.info("reusing %s", self.path(name))
            return self.load(name)
        return self.save(name, build(), note=inputs, **options)

    def report(self, name: str, rows: DataFrame) -> DataFrame:
        """Save a small summary table as a single file under `reports/` and log it."""
        report_df = self.save(f"reports/{name}", rows.repartition(1))
        if log.isEnabledFor(logging.INFO):
            log.info(
                "%s\n%s",
                name,
                report_df.limit(_LOGGED_REPORT_ROWS).toPandas().to_string(index=False),
            )
        return report_df
