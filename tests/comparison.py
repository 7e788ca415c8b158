"""Helpers for comparing Spark results against DuckDB reference results."""

import os

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from latentshelf.sources.schemas import TABLE_SCHEMAS
from latentshelf.sources.tables import table_path

TOLERANCE = 1e-9


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in a data folder."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = table_path(data_dir, name)
        connection.read_parquet(
            f"{path}/*.parquet" if os.path.isdir(path) else path
        ).create_view(name)
    return connection


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same schema and rows, ignoring row order and rounding error in doubles."""
    connection = duckdb.connect()
    left, right = connection.from_arrow(actual), connection.from_arrow(expected)
    column_types = dict(zip(left.columns, map(str, left.types)))
    assert list(column_types.items()) == list(zip(right.columns, map(str, right.types)))
    assert len(actual) == len(expected)
    double_columns = [
        name for name, dtype in column_types.items() if dtype.startswith("DOUBLE")
    ]
    order_by = ", ".join(
        [
            *(name for name in column_types if name not in double_columns),
            *double_columns,
        ]
    )
    left, right = (
        left.order(order_by).to_arrow_table(),
        right.order(order_by).to_arrow_table(),
    )
    for name, dtype in column_types.items():
        if name in double_columns:
            assert left[name].is_null().equals(right[name].is_null()), name
            arrays = (
                pc.list_flatten(table[name]) if dtype.endswith("[]") else table[name]
                for table in (left, right)
            )
            np.testing.assert_allclose(
                *(np.asarray(array) for array in arrays),
                TOLERANCE,
                TOLERANCE,
                err_msg=name,
            )
        elif not left[name].equals(right[name]):
            row_pairs = zip(left.to_pylist(), right.to_pylist())
            actual_row, expected_row = next(
                pair for pair in row_pairs if pair[0][name] != pair[1][name]
            )
            raise AssertionError(
                f"{name} differs: {actual_row} instead of {expected_row}"
            )
