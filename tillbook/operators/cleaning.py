"""Data cleaning transformations. None of them adds or drops rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, month, when, year

from tillbook.functions.columns import quoted
from tillbook.functions.dates import parse_timestamp
from tillbook.functions.numbers import money_mean
from tillbook.functions.text import MISSING_MARKERS, marker_to_null
from tillbook.operators.joins import Lookup
from tillbook.operators.projection import compute_once
from tillbook.operators.validation import require_parsed


def nullify_markers(
    df: DataFrame, markers: Sequence[str] = MISSING_MARKERS
) -> DataFrame:
    """Replace missing-value markers such as ``NA`` with null in every string column."""
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    return df.withColumns(
        {name: marker_to_null(quoted(name), markers) for name in string_cols}
    )


def canonicalize_values(
    df: DataFrame, column: str, mapping: Mapping[str, str]
) -> DataFrame:
    """Replace whole values that match exactly; replacements are not chained."""
    return df.replace(dict(mapping), subset=[column])


def fill_nulls_from_lookup(
    df: DataFrame, column: str, key: str, lookup_df: DataFrame
) -> DataFrame:
    """Fill nulls in ``column`` from the same column of ``lookup_df``, joined on ``key``.

    ``lookup_df`` must have one row per key. Rows with a null or unmatched key are unchanged.
    """
    lookup = Lookup(lookup_df.select(key, col(column).alias("_filler")))
    filled = lookup.join_to(df, [key], "left").withColumn(
        column, coalesce(column, "_filler")
    )
    return filled.selectExpr(*map(quoted, df.columns))


def impute_group_mean(df: DataFrame, column: str, key: str) -> DataFrame:
    """Fill nulls in ``column`` with the unweighted mean of the row's group.

    The means are aggregated and joined back; a window would shuffle every row and send all rows
    of a hot key to one task.
    """
    return fill_nulls_from_lookup(
        df, column, key, df.groupBy(key).agg(money_mean(column).alias(column))
    )


def flag_outliers(
    df: DataFrame, column: str, threshold: float, flag_col: str
) -> DataFrame:
    """Add ``flag_col``: 1 if the value is at least ``threshold``, else 0 (including for null)."""
    return df.withColumn(flag_col, when(col(column) >= threshold, 1).otherwise(0))


def add_calendar(
    df: DataFrame, column: str, year_col: str, month_col: str, strict: bool = False
) -> DataFrame:
    """Parse ISO strings to timezone-naive timestamps in whole seconds, and add year and month.

    Unparseable values become null, or fail the job if ``strict``. Nulls are preserved.
    """
    timestamp = parse_timestamp(column, whole_seconds=True)
    parsed = compute_once(
        df, column, require_parsed(timestamp, column) if strict else timestamp
    )
    return parsed.withColumns({year_col: year(column), month_col: month(column)})
