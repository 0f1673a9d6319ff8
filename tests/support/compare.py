"""Helpers for order-independent result comparison and querying a data directory with DuckDB."""

from collections import Counter
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cabledger.definitions import with_shared_views

SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        file_pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.read_parquet(str(file_pattern)).create_view(table_path.stem)
    return connection


def query_duckdb(data_dir: str, sql: str) -> list[tuple]:
    """Return the rows of a query, which may use shared views like ``trips`` and ``zoned_trips``."""
    with connect(data_dir) as connection:
        return connection.sql(with_shared_views(sql)).fetchall()


def to_multiset(df: DataFrame) -> Counter:
    """Collect a DataFrame into a multiset of rows, preserving duplicates and ignoring order."""
    return Counter(tuple(row) for row in df.collect())


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> int:
    """Assert that schema and rows match DuckDB's, within float tolerance; return the row count."""
    with connect(data_dir) as connection:
        relation = connection.sql(sql)
        expected_types = [
            SPARK_TYPES.get(str(dtype), str(dtype)) for dtype in relation.types
        ]
        assert result_df.dtypes == list(zip(relation.columns, expected_types))
        expected = _sort_table(relation.to_arrow_table())
    actual = _sort_table(result_df.toArrow())
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            assert (
                actual[name].null_count == expected[name].null_count
            ), f"nulls of {name} differ"
            np.testing.assert_allclose(
                actual[name], expected[name], 1e-10, 1e-9, err_msg=name
            )
        else:
            assert actual[name].equals(
                expected[name].cast(actual[name].type)
            ), f"{name} differs"
    return actual.num_rows


def _sort_table(table: pa.Table) -> pa.Table:
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in fields_floats_last])


def get_file_mtimes(directory: str) -> dict[str, int]:
    """Map each Parquet file under ``directory`` to its mtime, to detect which files a job wrote."""
    return {
        str(path): path.stat().st_mtime_ns
        for path in Path(directory).rglob("*.parquet")
    }


def get_physical_plan(df: DataFrame) -> str:
    """Return the initial physical plan as formatted text."""
    with redirect_stdout(StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()
