"""Helpers for comparing Spark results against DuckDB."""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame

from tillbook.expected import with_shared_ctes


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the raw tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                file_pattern = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(file_pattern)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    """Return a query's rows as tuples. The query may reference the CTEs in ``shared.sql``."""
    table = run_sql(with_shared_ctes(sql), data_dir)
    return list(zip(*(column.to_pylist() for column in table.columns)))


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def watching_writes(on_plan: Callable[[str], object]) -> Iterator[None]:
    """Call ``on_plan`` with the physical plan of every Parquet write, including scratch tables."""
    original_write = DataFrameWriter.parquet

    def write_spy(writer: DataFrameWriter, *args, **kwargs) -> None:
        on_plan(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", write_spy):
        yield


@contextmanager
def watching_collects(on_plan: Callable[[str], object]) -> Iterator[None]:
    """Call ``on_plan`` with the physical plan of every collected DataFrame."""
    original_collect = ClassicDataFrame.collect

    def collect_spy(df: DataFrame) -> list:
        on_plan(get_physical_plan(df))
        return original_collect(df)

    with patch.object(ClassicDataFrame, "collect", collect_spy):
        yield


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point error."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Sort by non-float columns first, so that floating-point error cannot reorder rows."""
    float_mask = [pa.types.is_floating(field.type) for field in table.schema]

    def sort_key(row: tuple) -> tuple:
        exact_values = [
            str(value) for value, is_float in zip(row, float_mask) if not is_float
        ]
        return exact_values, [
            (v is None, v or 0) for v, is_float in zip(row, float_mask) if is_float
        ]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _values_match(actual: object, wanted: object) -> bool:
    if isinstance(actual, float) and isinstance(wanted, float):
        return math.isclose(actual, wanted, rel_tol=1e-9, abs_tol=1e-8)
    return actual == wanted
