"""Column profiling operators, each requiring a single table scan."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, inline, lit, when, zeroifnull

from tillbook.functions.columns import quoted

# The sketch's count error is at most 3.5 / _SKETCH_COUNTERS of the total row count.
_SKETCH_COUNTERS = 10_000


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's row count, missing count, exact distinct count and top value count.

    NaN counts as missing. The result has one row per column, even if the table is empty.
    """
    distinct_types = list(dict.fromkeys(dtype for _, dtype in df.dtypes))
    value_cols = [f"_value_{i}" for i in range(len(distinct_types))]

    def build_stack_row(index: int, name: str, dtype: str) -> str:
        value = (
            f"nanvl({quoted(name)}, NULL)"
            if dtype in ("double", "float")
            else quoted(name)
        )
        # One value column per data type keeps the shuffled rows narrow without casting to string.
        casts = (
            f"CAST({value if t == dtype else 'NULL'} AS {t})" for t in distinct_types
        )
        return ", ".join([str(index), f"{value} IS NOT NULL", *casts])

    stack_args = ", ".join(
        build_stack_row(i, name, dtype) for i, (name, dtype) in enumerate(df.dtypes)
    )
    stacked_df = df.selectExpr(
        f"stack({len(df.columns)}, {stack_args}) AS (_column, _present, {', '.join(value_cols)})"
    )
    column_ids_df = df.sparkSession.range(len(df.columns)).selectExpr(
        "int(id) AS _column"
    )
    counts_df = stacked_df.groupBy(*stacked_df.columns).count()
    count = col("count")
    is_present = col("_present")
    return (
        counts_df.unionByName(column_ids_df, allowMissingColumns=True)
        .groupBy("_column")
        .agg(
            zeroifnull(F.sum(count)).alias("n_rows"),
            zeroifnull(F.sum(when(~is_present, count))).alias("n_missing"),
            count_if(is_present).alias("n_distinct"),
            zeroifnull(F.max(when(is_present, count))).alias("top_count"),
        )
        .withColumn("_column", lit(df.columns)[col("_column")])
        .withColumnRenamed("_column", "column_name")
    )


def frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Return string column values found in at least ``min_share`` of rows, with estimated counts.

    Each task keeps a fixed-size sketch, so no raw values are shuffled. The threshold is 25% below
    ``min_share`` so that estimation error cannot exclude a qualifying value.
    """
    threshold = 0.75 * min_share
    # Request one more item than can reach the threshold, because null may be among the top k.
    top_k = math.floor(1 / threshold) + 1
    num_counters = max(_SKETCH_COUNTERS, 20 * top_k)
    top_k_df = df.selectExpr(
        "count(*) AS _total",
        *(
            f"approx_top_k({quoted(c)}, {top_k}, {num_counters}) AS {quoted(c)}"
            for c in columns
        ),
    )
    return (
        top_k_df.unpivot("_total", None, "column_name", "_top")
        .select("column_name", "_total", inline("_top").alias("value", "n_rows"))
        .filter(col("value").isNotNull() & (col("n_rows") >= threshold * col("_total")))
        .drop("_total")
    )
