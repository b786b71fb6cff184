"""Cube aggregation over a few dimensions, with exact distinct counts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bit_get,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    get,
    grouping_id,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
)

from tillbook.functions.numbers import money_sum
from tillbook.operators.projection import compute_once
from tillbook.storage import materialize


def cube_with_distinct(
    df: DataFrame,
    dimensions: Sequence[str],
    distinct: Mapping[str, str],
    sums: Sequence[str],
) -> DataFrame:
    """Build a cube with ``n_rows``, distinct counts (``{name: column}``) and sums of amounts.

    ``rolled_up`` is the grouping ID: a bit is set for each rolled-up dimension, the first being
    the most significant. A plain ``cube`` shuffles each row once per grouping set and distinct
    count. Here rows are pre-aggregated, and only the aggregates are expanded. The dimensions
    should have low cardinality, as is typical for dashboards.
    """
    df = materialize(df.select(*{*dimensions, *distinct.values(), *sums}), "cube")
    amounts = [money_sum(name).alias(name) for name in sums]
    base_cells = df.groupBy(*dimensions).agg(count("*").alias("n_rows"), *amounts)
    partials = base_cells.cube(*dimensions).agg(
        grouping_id().alias("rolled_up"), F.sum("n_rows").alias("n_rows"), *amounts
    )
    for name, column in distinct.items():
        distinct_counts = _count_distinct_by_cell_set(df, dimensions, column, name)
        partials = partials.unionByName(distinct_counts, allowMissingColumns=True)
    return partials.groupBy(
        col("rolled_up").cast("int").alias("rolled_up"), *dimensions
    ).agg(
        *(coalesce(F.sum(name), lit(0)).alias(name) for name in ("n_rows", *distinct)),
        *amounts
    )


def _count_distinct_by_cell_set(
    df: DataFrame, dimensions: Sequence[str], column: str, output_col: str
) -> DataFrame:
    """Return partial counts in ``output_col`` that sum to each cube cell's distinct count.

    A value's cell set holds the finest-grained cells it occurs in, and is bounded by the cube size
    regardless of row count. Values with the same cell set contribute to the same subtotals, so
    each set is expanded once, weighted by its number of values. A set's subtotals are deduplicated
    within its own row, so no task has to hold the expanded rows in memory.
    """
    cell_sets = (
        df.filter(col(column).isNotNull())
        .groupBy(column)
        .agg(sort_array(collect_set(struct(*dimensions))).alias("_cells"))
        .groupBy("_cells")
        .agg(count("*").alias(output_col))
    )
    # ``arrays_zip`` pads a rolled-up dimension's single null to the length of the other arrays.
    masked = (
        when(bit_get("rolled_up", lit(bit)) == 0, col("_cells")[dimension])
        .otherwise(array(lit(None)))
        .alias(dimension)
        for bit, dimension in enumerate(reversed(dimensions))
    )
    grouping_ids = explode(sequence(lit(0), lit(2 ** len(dimensions) - 1)))
    expanded = cell_sets.withColumn("rolled_up", grouping_ids)
    # Sort and drop adjacent duplicates; ``array_distinct`` would compare all pairs of structs.
    return (
        compute_once(expanded, "_subtotals", sort_array(arrays_zip(*masked)))
        .select("*", posexplode("_subtotals").alias("_place", "_subtotal"))
        .filter(~col("_subtotal").eqNullSafe(get("_subtotals", col("_place") - 1)))
        .select("rolled_up", output_col, "_subtotal.*")
    )
