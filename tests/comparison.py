"""Helpers for comparing Spark results against equivalent DuckDB queries."""

import inspect
from collections.abc import Callable
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def equivalent_sql(query: Callable[..., DataFrame]) -> str | None:
    """Return the DuckDB SQL defined alongside a query, or None if it has no SQL equivalent."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        file_pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.read_parquet(str(file_pattern)).create_view(table_path.stem)
    return connection


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same schema and rows as the SQL result, in any row order."""
    assert_same_table(result_df.toArrow(), connect(data_dir).sql(sql).to_arrow_table())


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables are equal, ignoring row order and floating-point rounding error."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    fields = sorted(actual.schema, key=lambda field: pa.types.is_floating(field.type))
    sort_keys = [(field.name, "ascending") for field in fields]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in fields:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-12, atol=1e-12, err_msg=field.name
            )
        else:
            assert actual_col.equals(expected_col), field.name
