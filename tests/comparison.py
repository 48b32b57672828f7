"""Helpers for comparing Spark results with DuckDB results on the same files."""

import contextlib
import io
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from shelfcast.queries.sql import load_statement
from shelfcast.sources.tables import TABLE_SCHEMAS, table_path


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in a data directory."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(table_path(data_dir, name))
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def run_reference_query(data_dir: str, name: str) -> pa.Table:
    """Run one of the library's named SQL statements in DuckDB."""
    return run_sql(data_dir, load_statement(name))


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table, ordered: bool = False
) -> None:
    """Assert that column names, types and rows match, with a small tolerance for floats."""
    result = _to_arrow(actual)
    expected = _to_arrow(expected)
    assert _columns(result) == _columns(
        expected
    ), f"{_columns(result)} != {_columns(expected)}"
    assert len(result) == len(
        expected
    ), f"{len(result)} rows instead of {len(expected)}"
    if not ordered:
        result = _sort_table(result)
        expected = _sort_table(expected)
    for name in result.column_names:
        first_mismatch = np.flatnonzero(
            ~_compare_values(result[name], expected[name].cast(result[name].type))
        )[:1]
        result_rows = result.take(first_mismatch).to_pylist()
        expected_rows = expected.take(first_mismatch).to_pylist()
        assert (
            not first_mismatch.size
        ), f"{name} differs: {result_rows} != {expected_rows}"


def get_query_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def _to_arrow(data: DataFrame | pa.Table) -> pa.Table:
    return data.toArrow() if isinstance(data, DataFrame) else data


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by non-float columns first so that rounding errors do not reorder rows."""
    non_float_columns = [
        column for column in table.columns if not pa.types.is_floating(column.type)
    ]
    float_columns = [
        column.cast(pa.float32(), safe=False)
        for column in table.columns
        if pa.types.is_floating(column.type)
    ]
    sort_keys = pa.table(
        {str(i): column for i, column in enumerate(non_float_columns + float_columns)}
    )
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )


def _compare_values(actual: pa.ChunkedArray, expected: pa.ChunkedArray) -> np.ndarray:
    nulls_match = pc.equal(actual.is_null(), expected.is_null()).to_numpy()
    if pa.types.is_floating(actual.type):
        is_close = np.isclose(
            actual.to_numpy(), expected.to_numpy(), 1e-9, 1e-9, equal_nan=True
        )
        return nulls_match & is_close
    return nulls_match & pc.equal(actual, expected).fill_null(True).to_numpy()
