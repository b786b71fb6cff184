"""Row numbers, running totals and lag/lead values over groups of any size.

A regular window sorts an entire group in one task. Here the rows are range-partitioned by group
and sort key into evenly sized slices, so a skewed group spans as many slices as it needs. Windows
run within each slice, and a table of at most two rows per slice carries state across boundaries.
"""

from collections.abc import Mapping, Sequence
from types import MappingProxyType

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from tillbook.functions.numbers import null_safe_add, money_sum
from tillbook.storage import materialize

_EMPTY_MAPPING: Mapping[str, str] = MappingProxyType({})


def scan_groups(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    number: str = "number",
    running: Mapping[str, str] = _EMPTY_MAPPING,
    total: Mapping[str, str] = _EMPTY_MAPPING,
    previous: Mapping[str, str] = _EMPTY_MAPPING,
    following: Mapping[str, str] = _EMPTY_MAPPING,
) -> DataFrame:
    """Add window columns over each ``by`` group (all rows, if empty) in ascending ``order``.

    The sort key must be unique within a group. ``number`` names the 1-based row number column.
    The other arguments map output columns to source columns: ``running`` sums up to and including
    the current row, ``total`` sums the entire group, and ``previous`` and ``following`` give the
    lag and lead values.
    """
    partitioned_df = df.repartitionByRange(*by, *order).withColumn(
        "_slice", spark_partition_id()
    )
    # Range boundaries are sampled, so both uses below must read the same materialized copy.
    sliced_df = materialize(partitioned_df, "slices").withColumn(
        "_group", struct(*by or [lit(0)])
    )
    boundary_df = _slice_boundary_state(
        sliced_df, by, order, running, total, previous, following
    )

    slice_window = Window.partitionBy("_slice", *by).orderBy(*order)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    slice_cols = {number: row_number().over(slice_window)}
    slice_cols |= {
        name: money_sum(source, running_window) for name, source in running.items()
    }
    slice_cols |= {
        name: money_sum(source, full_window) for name, source in total.items()
    }
    slice_cols |= {
        name: lag(source).over(slice_window) for name, source in previous.items()
    }
    slice_cols |= {
        name: lead(source).over(slice_window) for name, source in following.items()
    }
    slice_cols["_closes_slice"] = lead(lit(False), 1, True).over(slice_window)

    output_cols = {number: col(number) + coalesce("_rows_before", lit(0))}
    output_cols |= {
        name: null_safe_add(col(f"_carried_{name}"), col(name)) for name in running
    }
    output_cols |= {name: coalesce(f"_carried_{name}", name) for name in total}
    for names, at_boundary in (
        (previous, col(number) == 1),
        (following, col("_closes_slice")),
    ):
        output_cols |= {
            n: when(at_boundary, col(f"_carried_{n}")).otherwise(col(n)) for n in names
        }

    return (
        sliced_df.withColumns(slice_cols)
        .join(broadcast(boundary_df), ["_slice", "_group"], "left")
        .withColumns(output_cols)
        .select(*df.columns, *output_cols)
    )


def _slice_boundary_state(
    sliced_df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    running: Mapping[str, str],
    total: Mapping[str, str],
    previous: Mapping[str, str],
    following: Mapping[str, str],
) -> DataFrame:
    """Compute the carry-over state for groups that span slices, at most two rows per slice."""
    if by:
        # Only the last group of a slice can continue into the next slice.
        last_groups_df = sliced_df.groupBy("_slice").agg(
            F.max("_group").alias("_group")
        )
        sliced_df = sliced_df.join(
            broadcast(last_groups_df.drop("_slice")), "_group", "left_semi"
        )
    sort_key = struct(*order)
    partials_df = sliced_df.groupBy("_group", "_slice").agg(
        count("*").alias("_rows"),
        *(
            money_sum(source).alias(name)
            for name, source in {**running, **total}.items()
        ),
        *(max_by(source, sort_key).alias(name) for name, source in previous.items()),
        *(min_by(source, sort_key).alias(name) for name, source in following.items()),
    )
    group_window = Window.partitionBy("_group").orderBy("_slice")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Accumulate totals exactly like the running sums, so the two are equal on the last row.
    partials_df = partials_df.withColumns(
        {n: null_safe_add(money_sum(n, preceding_window), col(n)) for n in total}
    )
    state_cols = {name: money_sum(name, preceding_window) for name in running}
    state_cols |= {name: last(name).over(full_window) for name in total}
    state_cols |= {name: lag(name).over(group_window) for name in previous}
    state_cols |= {name: lead(name).over(group_window) for name in following}
    return partials_df.select(
        "_group",
        "_slice",
        F.sum("_rows").over(preceding_window).alias("_rows_before"),
        *(value.alias(f"_carried_{name}") for name, value in state_cols.items()),
    )
