"""Latent-factor model backed by user and book vector tables, which may be trained, loaded or inferred."""

import logging
import uuid
from collections.abc import Callable
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from latentshelf import defaults
from latentshelf.functions.vectors import dot
from latentshelf.operators.blocks import get_vector_dim
from latentshelf.operators.ids import union_sides
from latentshelf.operators.joins import join_dimension
from latentshelf.search.exact import exact_top_k
from latentshelf.session import run_concurrently
from latentshelf.sources.storage import Workspace, load, materialize
from latentshelf.sources.tables import find_table

log = logging.getLogger(__name__)

_TABLES = ("user_vectors", "book_vectors")


class FactorModel:
    """Model that scores by the dot product of vectors in `users` (user_id, features) and `books` (book_id, features)."""

    def __init__(self, users: DataFrame, books: DataFrame, rank: int | None = None):
        self.users = users
        self.books = books
        self._rank = rank

    @property
    def rank(self) -> int:
        """The vector dimension, inferred from a book vector on first access if not provided."""
        if self._rank is None:
            self._rank = get_vector_dim(self.books)
        return self._rank

    def predict(self, pairs: DataFrame, keep_cold: bool = False) -> DataFrame:
        """Add an unclipped `prediction` for each user-book pair.

        Rows missing either vector are dropped. With `keep_cold`, they are kept with a null prediction,
        and `cold_side` indicates which vector is missing: none, user, book or both.
        """
        how = "left" if keep_cold else "inner"
        users = self.users.select("user_id", col("features").alias("_user"))
        books = self.books.select("book_id", col("features").alias("_book"))
        scored = join_dimension(
            join_dimension(pairs, users, "user_id", how), books, "book_id", how
        )
        scored = scored.withColumn("prediction", dot("_user", "_book", self.rank))
        if keep_cold:
            is_cold_user = isnull("_user")
            is_cold_book = isnull("_book")
            cold_side = (
                when(is_cold_user & is_cold_book, "both")
                .when(is_cold_user, "user")
                .when(is_cold_book, "book")
            )
            scored = scored.withColumn("cold_side", cold_side.otherwise("none"))
        return scored.drop("_user", "_book")

    def for_users(self, target_users: DataFrame) -> "FactorModel":
        """Return a model restricted to `target_users`, so that searches skip all other users."""
        users = self.users.join(
            target_users.select("user_id").distinct(), "user_id", "semi"
        )
        return FactorModel(materialize(users), self.books, self._rank)

    def recommend(
        self, k: int = defaults.NUM_RECOMMENDATIONS, exclude: DataFrame | None = None
    ) -> DataFrame:
        """Return each user's exact top-k books as (user_id, matches), omitting the pairs in `exclude`."""
        users = self.users.select("user_id", "features")
        books = self.books.select("book_id", "features")
        return exact_top_k(users, books, k, exclude)

    def as_table(self) -> DataFrame:
        """Union the user and book vectors into one table keyed by (side, entity_id)."""
        return union_sides(self.users, self.books)

    def save(
        self, workspace: Workspace, inputs: dict[str, Any] | None = None
    ) -> "FactorModel":
        """Save the user_vectors and book_vectors tables and return the reloaded model.

        Both tables are tagged with the same model id because vectors from different fits are incompatible.
        """
        metadata = {"model_id": uuid.uuid4().hex, "inputs": inputs}
        writes = (
            partial(workspace.save, *table, note=metadata)
            for table in zip(_TABLES, (self.users, self.books))
        )
        return FactorModel(*run_concurrently(workspace.spark, *writes), self._rank)

    @classmethod
    def read(
        cls, spark: SparkSession, users_path: str, books_path: str
    ) -> "FactorModel":
        """Read a model from any two Parquet tables of `features`. The id columns may be named `id`, as in MLlib."""

        def read_vectors(path: str, id_col: str) -> DataFrame:
            df = load(spark, path)
            return df.select(
                col(id_col if id_col in df.columns else "id")
                .cast("bigint")
                .alias(id_col),
                "features",
            )

        return cls(
            read_vectors(users_path, "user_id"), read_vectors(books_path, "book_id")
        )

    @classmethod
    def load(cls, workspace: Workspace) -> "FactorModel":
        """Load a workspace's user_vectors and book_vectors, either saved by a job or stored as plain Parquet.

        Raises ValueError if the tables come from different fits, as can happen after an interrupted save.
        """
        user_metadata, book_metadata = map(workspace.note, _TABLES)
        if user_metadata != book_metadata:
            raise ValueError(
                f"the user and book vectors in {workspace.folder} come from different fits"
            )
        if user_metadata is not None:
            return cls(*map(workspace.load, _TABLES))
        spark = workspace.spark
        return cls.read(
            spark,
            *(
                find_table(spark, workspace.folder, name) or workspace.path(name)
                for name in _TABLES
            ),
        )

    @classmethod
    def stage(
        cls,
        workspace: Workspace,
        inputs: dict[str, Any],
        fit: Callable[[], "FactorModel"],
    ) -> "FactorModel":
        """Reuse the saved model if both its tables were built from the same `inputs`; otherwise fit and save one."""
        user_metadata, book_metadata = map(workspace.note, _TABLES)
        if (
            user_metadata
            and user_metadata == book_metadata
            and user_metadata["inputs"] == inputs
        ):
            log.info("reusing the model in %s", workspace.folder)
            return cls.load(workspace)
        return fit().save(workspace, inputs)
