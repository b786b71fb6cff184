"""Small helpers for building column expressions."""

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column or column name to a Column, as Spark's built-in functions do."""
    return col(column) if isinstance(column, str) else column


def quoted(name: str) -> str:
    """Quote an identifier derived from data so that dots and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name not used by any of the DataFrames (case-insensitive)."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND, returning a true literal if there are none."""
    return reduce(and_, conditions, lit(True))


def all_not_null(*columns: ColumnOrName) -> Column:
    """Return a predicate that is true when all of the columns are non-null."""
    return all_of(as_column(column).isNotNull() for column in columns)
