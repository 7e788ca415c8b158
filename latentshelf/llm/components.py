"""Connected components of a graph of document ids."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from latentshelf.llm.frames import materialize_and_clean_shuffle
from latentshelf.operators.joins import join_dimension
from latentshelf.sources.storage import drop_intermediates


def _orient_edges(edges: DataFrame, src: Column | str, dst: Column | str) -> DataFrame:
    oriented = edges.select(
        greatest(src, dst).alias("high"), least(src, dst).alias("low")
    )
    return oriented.filter(col("high") != col("low")).distinct()


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every node with a lower-id neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("degree")
    )
    return degrees.filter((col("is_high") == 1) & (col("degree") > 1)).count() == 0


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return a materialized star forest that maps each non-root id (`high`) to its component's minimum id (`low`).

    `input_edges` has the columns `left` and `right`. In each iteration, a node takes its minimum neighbour as its
    parent, shortcuts to its grandparent, and rewires its other edges to their endpoints' parents (Liu and Tarjan, 2019).
    The edge count never grows, the iteration count is polylogarithmic, and adjacency lists are never collected.
    """
    edges = materialize_and_clean_shuffle(_orient_edges(input_edges, "left", "right"))
    while not _is_forest_of_stars(edges):
        parents = edges.groupBy("high").agg(F.min("low").alias("high_parent"))
        with_parents = join_dimension(
            join_dimension(edges, parents, "high"),
            parents.toDF("low", "low_parent"),
            "low",
            "left",
        )
        new_src = when(col("low") == col("high_parent"), col("high")).otherwise(
            col("high_parent")
        )
        edges, previous = (
            materialize_and_clean_shuffle(
                _orient_edges(with_parents, new_src, coalesce("low_parent", "low"))
            ),
            edges,
        )
        drop_intermediates(previous)
    return edges


def relabel(df: DataFrame, components: DataFrame, id_column: str) -> DataFrame:
    """Replace each id in `id_column` with the minimum id of its component."""
    labelled = join_dimension(
        df, components.toDF(id_column, "_lowest"), id_column, "left"
    )
    return labelled.withColumn(id_column, coalesce("_lowest", id_column)).drop(
        "_lowest"
    )
