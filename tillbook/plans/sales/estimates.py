"""Sketch- and sample-based estimates of metrics that need a large shuffle to compute exactly."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    xxhash64,
)

from tillbook.functions.columns import all_not_null
from tillbook.functions.dates import month_label
from tillbook.functions.numbers import safe_divide
from tillbook.operators.profiling import frequent_values
from tillbook.plans.sales.prepare import exclude_outliers, filter_online, revenue_by
from tillbook.plans.sales.reports import has_single_order

# 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Oversampling factor to allow for error in the approximate customer count.
_SAMPLE_MARGIN = 1.5


def customer_sketches(sales: DataFrame) -> DataFrame:
    """Build a storable HyperLogLog sketch of the customers in each month and channel."""
    return (
        exclude_outliers(sales)
        .filter(all_not_null("id_cliente", "canal", "data"))
        .groupBy("ano", "mes", "canal")
        .agg(hll_sketch_agg(xxhash64("id_cliente"), _SKETCH_BITS).alias("sketch"))
        .select(month_label("ano", "mes").alias("ano_mes"), "canal", "sketch")
    )


def active_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers over a month and channel cube by merging stored sketches."""
    estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    return sketches.cube("ano_mes", "canal").agg(estimate.alias("n_customers"))


def order_value_quantiles(sales: DataFrame) -> DataFrame:
    """Estimate the median and upper percentiles of order value by state and channel."""
    order_keys = ["estado", "canal", "id_venda"]
    quantiles = percentile_approx(
        "receita", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        revenue_by(sales.filter(all_not_null(*order_keys)), *order_keys)
        .filter(col("receita").isNotNull())
        .groupBy("estado", "canal")
        .agg(
            count("*").alias("n_orders"),
            *(quantiles[i].alias(name) for i, name in enumerate(_QUANTILES)),
        )
    )


def frequent_keys(raw: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find customers, products, partners and cities that occur in at least ``min_share`` of rows."""
    return frequent_values(
        raw, ["id_cliente", "produto", "id_parceiro", "cidade"], min_share
    )


def sampled_single_order_share(
    sales: DataFrame, sample_size: int = 20_000
) -> DataFrame:
    """Estimate the share of online customers with a single order, using hash-based sampling.

    The sample is the ``sample_size`` customers with the lowest hashes. An approximate distinct
    count sets the hash cutoff, so rows above it are filtered out before the shuffle.
    """
    online_sales = filter_online(sales).filter(col("id_cliente").isNotNull())
    n_customers = online_sales.agg(approx_count_distinct("id_cliente")).first()[0]
    normalized_hash = xxhash64("id_cliente") / 2.0**64 + 0.5
    return (
        online_sales.filter(
            normalized_hash <= _SAMPLE_MARGIN * sample_size / max(n_customers, 1)
        )
        .groupBy("id_cliente")
        .agg(has_single_order().alias("single"))
        .orderBy(normalized_hash, "id_cliente")
        .limit(sample_size)
        .agg(
            count("*").alias("n_sampled"),
            safe_divide(count_if("single"), count("*")).alias("pct_pedido_unico"),
        )
    )
