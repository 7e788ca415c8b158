"""Mappings between numeric ids, the string keys of supplementary data, and dense indexes."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count, count_if, isnotnull, isnull, lit

from latentshelf.functions.columns import sum_or_zero
from latentshelf.functions.ratings import explode_user_and_book
from latentshelf.operators.joins import fill_missing_groups, join_dimension
from latentshelf.operators.numbering import number_rows
from latentshelf.sources.tables import create_local_df

SIDES = ("user", "book")


def add_keys(df: DataFrame, user_map: DataFrame, book_map: DataFrame) -> DataFrame:
    """Add user_key and book_key, null where the id is null or unmapped."""
    return join_dimension(
        join_dimension(df, user_map, "user_id", "left"), book_map, "book_id", "left"
    )


def add_ids(
    df: DataFrame, user_map: DataFrame, book_map: DataFrame, how: str = "left"
) -> DataFrame:
    """Add user_id and book_id by exact match on the string keys. An inner join drops unmatched rows."""
    return join_dimension(
        join_dimension(df, user_map, "user_key", how), book_map, "book_key", how
    )


def count_per_entity(df: DataFrame, output_col: str = "n_rows") -> DataFrame:
    """Return (side, entity_id, count) for every non-null user and book in a single scan."""
    entities = df.select(explode_user_and_book()).filter(isnotnull("entity_id"))
    return entities.groupBy("side", "entity_id").agg(count("*").alias(output_col))


def select_side(entities: DataFrame, side: str) -> DataFrame:
    """Filter a table keyed by (side, entity_id) to one side, renaming entity_id to user_id or book_id."""
    return (
        entities.filter(col("side") == side)
        .drop("side")
        .withColumnRenamed("entity_id", f"{side}_id")
    )


def union_sides(users: DataFrame, books: DataFrame) -> DataFrame:
    """Union user and book tables with matching schemas into one table keyed by (side, entity_id)."""
    users, books = (
        df.select(lit(side).alias("side"), "*").withColumnsRenamed(
            {f"{side}_id": "entity_id", f"{side}_key": "entity_key"}
        )
        for side, df in zip(SIDES, (users, books))
    )
    return users.unionByName(books)


def assign_dense_ids(df: DataFrame) -> DataFrame:
    """Return (side, entity_id, dense_id, n_rows), where dense_id is the id's zero-based rank within its side."""
    numbered = number_rows(count_per_entity(df), ["entity_id"], within="side")
    return numbered.select(
        "side",
        "entity_id",
        (col("row_num") - 1).cast("int").alias("dense_id"),
        "n_rows",
    )


def remap_to_dense_ids(
    df: DataFrame, user_index: DataFrame, book_index: DataFrame
) -> DataFrame:
    """Replace user_id and book_id with their dense ids. Null ids stay null."""
    for key, index in (("user_id", user_index), ("book_id", book_index)):
        joined = join_dimension(df, index.select(key, "dense_id"), key, "left")
        df = joined.withColumn(key, col("dense_id")).drop("dense_id")
    return df


def audit_join_coverage(
    join_specs: Mapping[str, tuple[DataFrame, DataFrame, str]],
) -> DataFrame:
    """Count null, unmatched and unused keys for each named join, given as (table, id map, join key).

    Rows and map entries are counted per key in one aggregation, so no join is needed and a hot
    key is reduced to partial counts before the shuffle.
    """
    key_dfs = [
        df.select(
            lit(name).alias("link_name"),
            col(join_key).cast("string").alias("value"),
            lit(is_map_entry).alias("is_entry"),
        )
        for name, (table, id_map, join_key) in join_specs.items()
        for df, is_map_entry in ((table, False), (id_map, True))
    ]
    key_counts = (
        reduce(DataFrame.unionByName, key_dfs)
        .groupBy("link_name", "value")
        .agg(
            count_if(~col("is_entry")).alias("uses"),
            bool_or("is_entry").alias("is_mapped"),
        )
    )
    is_unmatched = isnotnull("value") & ~col("is_mapped")
    coverage = key_counts.groupBy("link_name").agg(
        sum_or_zero("uses").alias("n_rows"),
        sum_or_zero("uses", isnull("value")).alias("n_null"),
        sum_or_zero("uses", is_unmatched).alias("n_unmatched_rows"),
        count_if(is_unmatched).alias("n_unmatched_values"),
        count_if(col("uses") == 0).alias("n_unused"),
    )
    return fill_missing_groups(
        create_local_df(key_counts.sparkSession, zip(join_specs), "link_name STRING"),
        coverage,
    )
