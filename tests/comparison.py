"""Compare Spark results with DuckDB query results over the same Parquet tables."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory connection with a view for each table in `data_dir`."""
    connection = duckdb.connect(config={"memory_limit": "6GB", "temp_directory": ""})
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(path.stem)
    return connection


def run_duckdb_query(data_dir: str, query: str) -> pa.Table:
    return connect_duckdb(data_dir).sql(query).to_arrow_table()


def assert_matches_sql(result_df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that columns and rows match the DuckDB result, ignoring row order and with a float tolerance."""
    actual, expected = result_df.toArrow(), run_duckdb_query(data_dir, query)
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=float_columns.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if name in float_columns:
            pairs = zip(
                actual[name].to_pylist(), expected[name].to_pylist(), strict=True
            )
            assert [pair for pair in pairs if not _is_close(*pair)] == [], name
        elif not actual[name].equals(expected[name].cast(actual[name].type)):
            assert actual[name].to_pylist() == expected[name].to_pylist(), name


def _is_close(a: float | None, b: float | None) -> bool:
    if a is None or b is None:
        return a is b
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
