"""Queries that map between ids and keys and join supplementary data."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from latentshelf.operators.genres import attach_genres
from latentshelf.operators.ids import (
    SIDES,
    add_keys,
    audit_join_coverage,
    assign_dense_ids,
    select_side,
    remap_to_dense_ids,
)
from latentshelf.plans.inputs import DataFolder
from latentshelf.session import run_concurrently
from latentshelf.sources.storage import Workspace

# Foreign keys into the id maps, as (table, join key, id map).
ID_MAP_JOINS = (
    ("interactions", "user_id", "user_id_map"),
    ("interactions", "book_id", "book_id_map"),
    ("reviews", "user_key", "user_id_map"),
    ("reviews", "book_key", "book_id_map"),
    ("book_genres", "book_key", "book_id_map"),
    ("books", "book_key", "book_id_map"),
)


def audit_id_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unmatched rows and unused map entries for each id map join."""
    data = DataFolder(spark, data_dir)
    return audit_join_coverage(
        {
            f"{table}.{join_key}": (data.table(table), data.table(id_map), join_key)
            for table, join_key, id_map in ID_MAP_JOINS
        }
    )


def map_ids_to_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the string keys used by the supplementary tables to each interaction."""
    data = DataFolder(spark, data_dir)
    return add_keys(data.history(), *data.id_maps())


def build_dense_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Map sparse 64-bit ids to contiguous indexes, preserving order; save the maps and remapped interactions."""
    history = DataFolder(spark, data_dir).history()
    workspace = Workspace(spark, output_dir)
    dense_ids = assign_dense_ids(history)
    id_maps = run_concurrently(
        spark,
        *(
            partial(workspace.save, f"{side}_index", select_side(dense_ids, side))
            for side in SIDES
        ),
    )
    workspace.save("interactions", remap_to_dense_ids(history, *id_maps))
    return dense_ids


def join_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each interaction to its book's genre records through the book id map."""
    data = DataFolder(spark, data_dir)
    return attach_genres(
        data.history(), data.table("book_genres"), data.table("book_id_map")
    )
