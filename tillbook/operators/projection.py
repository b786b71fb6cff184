"""Operators for selecting, renaming and computing columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, inline, struct


def select_paths(
    df: DataFrame, paths: Mapping[str, str], *extra_cols: str
) -> DataFrame:
    """Flatten nested fields into columns, given ``{column: dotted path}``, and keep ``extra_cols``.

    A null parent struct anywhere along the path yields null.
    """
    return df.selectExpr(
        *(f"{path} AS {name}" for name, path in paths.items()), *extra_cols
    )


def conform_columns(
    df: DataFrame, renames: Mapping[str, str], columns: Sequence[str]
) -> DataFrame:
    """Rename columns, then select only ``columns``, in the given order."""
    return df.withColumnsRenamed(dict(renames)).select(*columns)


def compute_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column, evaluating an expensive expression once even if later filters or joins use it.

    With a plain ``withColumn``, the optimizer inlines the expression into every filter on it, so a
    parse can run three or four times per row. Generator output is not inlined, and filters on
    other columns are still pushed down to the scan.
    """
    return df.withColumn(name, explode(array(expr)))


def compute_all_once(df: DataFrame) -> DataFrame:
    """Split a long projection chain over a wide table, like :func:`compute_once` for all columns.

    Spark generates one method per chain of projections, and the JVM does not JIT-compile methods
    over 8,000 bytes. The steps before and after this one get separate methods; no row is copied.
    """
    return df.select(struct("*").alias("row")).select(inline(array("row")))
