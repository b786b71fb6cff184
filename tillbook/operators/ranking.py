"""Top-N, first and last row selection per group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, row_number

from tillbook.functions.columns import ColumnOrName


def top_per_group(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[ColumnOrName],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``rank_col``.

    Spark applies the limit within each task before the shuffle, so a skewed group shuffles at most
    ``n`` rows per task.
    """
    window = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(rank_col, row_number().over(window)).filter(col(rank_col) <= n)


def first_per_group(
    df: DataFrame, by: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row of each group; null keys form a group like any other."""
    return top_per_group(df, by, order, 1, "_position").drop("_position")


def last_per_group(df: DataFrame, by: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the row of each group with the greatest values in the ``order`` columns."""
    return first_per_group(df, by, [desc(name) for name in order])
