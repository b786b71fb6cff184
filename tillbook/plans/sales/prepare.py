"""Transformations from exported sales to the ``vendas`` table, plus shared report filters.

:func:`clean_sales` runs the full pipeline. Its steps are public so that reports on raw rows can
skip the ones they don't need; date parsing and price imputation are the expensive ones.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, when

from tillbook.functions.columns import all_not_null
from tillbook.functions.numbers import (
    null_safe_add,
    money_sum,
    nan_to_null,
    safe_divide,
)
from tillbook.operators.cleaning import (
    add_calendar,
    canonicalize_values,
    fill_nulls_from_lookup,
    flag_outliers,
    impute_group_mean,
)
from tillbook.plans.sales import rules


def correct_cities(
    sales: DataFrame, corrections: Mapping[str, str] = rules.CITY_CORRECTIONS
) -> DataFrame:
    """Replace the known misspellings in ``cidade``."""
    return canonicalize_values(sales, "cidade", corrections)


def flag_quantities(
    sales: DataFrame, threshold: int = rules.OUTLIER_QUANTITY
) -> DataFrame:
    """Add ``flag_outlier_qtd`` to mark quantities that are likely data entry errors."""
    return flag_outliers(sales, "quantidade", threshold, "flag_outlier_qtd")


def parse_dates(sales: DataFrame, strict: bool = False) -> DataFrame:
    """Parse ``data`` as a timestamp and add ``ano`` and ``mes``."""
    return add_calendar(sales, "data", "ano", "mes", strict)


def add_financials(sales: DataFrame) -> DataFrame:
    """Add unrounded ``receita``, ``custo`` and ``margem``; nulls propagate."""
    revenue = col("quantidade") * col("valor_unitario")
    cost = col("quantidade") * col("custo_unitario")
    return sales.withColumns(
        {"receita": revenue, "custo": cost, "margem": revenue - cost}
    )


def price_sales(sales: DataFrame, mean_prices: DataFrame | None = None) -> DataFrame:
    """Impute missing prices with the product mean and add the financial columns.

    Means are computed over all input rows, including outliers, unless a ``mean_prices`` lookup
    table (``produto``, ``valor_unitario``) is provided.
    """
    sales = sales.withColumns(
        {c: nan_to_null(c) for c in ("valor_unitario", "custo_unitario")}
    )
    if mean_prices is None:
        return add_financials(impute_group_mean(sales, "valor_unitario", "produto"))
    return add_financials(
        fill_nulls_from_lookup(sales, "valor_unitario", "produto", mean_prices)
    )


def aggregate_before_imputation(sales: DataFrame, *keys: str) -> DataFrame:
    """Aggregate sales by ``keys``, product and outlier flag, summing unpriced units separately.

    :func:`add_aggregate_financials` then imputes their prices. Together they produce the same
    totals as :func:`price_sales` in one scan instead of two, which is faster for low-cardinality
    keys.
    """
    price = nan_to_null("valor_unitario")
    units = col("quantidade")
    revenue = units * price
    cost = units * nan_to_null("custo_unitario")
    is_unpriced = price.isNull()
    return sales.groupBy(*keys, "produto", "flag_outlier_qtd").agg(
        count("*").alias("n_rows"),
        count(price).alias("n_prices"),
        money_sum(price).alias("price_total"),
        money_sum(revenue).alias("priced_revenue"),
        money_sum(revenue - cost).alias("priced_margin"),
        F.sum(when(is_unpriced, units)).alias("unpriced_units"),
        F.sum(when(is_unpriced & cost.isNotNull(), units)).alias(
            "unpriced_units_with_cost"
        ),
        money_sum(when(is_unpriced, cost)).alias("unpriced_cost"),
    )


def add_aggregate_financials(aggregates: DataFrame) -> DataFrame:
    """Add ``receita`` and ``margem`` to the output of :func:`aggregate_before_imputation`.

    Reports can then sum these columns as they would for row-level sales.
    """
    window = Window.partitionBy("produto")
    mean = safe_divide(money_sum("price_total", window), F.sum("n_prices").over(window))
    imputed_revenue = expr("unpriced_units * mean_price")
    imputed_margin = expr("unpriced_units_with_cost * mean_price - unpriced_cost")
    return aggregates.withColumn(
        "mean_price", when(col("produto").isNotNull(), mean)
    ).withColumns(
        {
            "receita": null_safe_add(col("priced_revenue"), imputed_revenue),
            "margem": null_safe_add(col("priced_margin"), imputed_margin),
        }
    )


def clean_sales(
    raw: DataFrame, mean_prices: DataFrame | None = None, strict: bool = False
) -> DataFrame:
    """Correct cities, flag outliers, impute prices, and add financial and calendar columns."""
    return parse_dates(
        price_sales(flag_quantities(correct_cities(raw)), mean_prices), strict
    )


def exclude_outliers(sales: DataFrame) -> DataFrame:
    """Filter out quantity outliers, which are excluded from reports."""
    return sales.filter(col("flag_outlier_qtd") == 0)


def filter_online(
    sales: DataFrame, channels: Sequence[str] = rules.ONLINE_CHANNELS
) -> DataFrame:
    """Return sales from the online channels, excluding outliers."""
    return exclude_outliers(sales).filter(col("canal").isin(*channels))


def filter_deliveries(
    sales: DataFrame, channels: Sequence[str] = rules.ONLINE_CHANNELS
) -> DataFrame:
    """Return online sales that have a delivery status, excluding outliers."""
    return filter_online(sales, channels).filter(col("status_entrega").isNotNull())


def is_complaint(phrases: Sequence[str] = rules.NEGATIVE_FEEDBACK) -> Column:
    """Return whether the feedback exactly matches a negative phrase; false if it is null."""
    return coalesce(col("feedback_cliente").isin(*phrases), lit(False))


def revenue_in(*years: int) -> Column:
    """Return ``receita`` for rows in the given years, otherwise null."""
    return when(col("ano").isin(*years), col("receita"))


def revenue_by(sales: DataFrame, *keys: str) -> DataFrame:
    """Sum unrounded ``receita`` by ``keys``, excluding outliers. Null keys form their own group."""
    return (
        exclude_outliers(sales)
        .groupBy(*keys)
        .agg(money_sum("receita").alias("receita"))
    )


def monthly_revenue(sales: DataFrame, *keys: str) -> DataFrame:
    """Apply :func:`revenue_by` to ``keys``, ``ano`` and ``mes``, dropping rows where any is null."""
    return revenue_by(
        sales.filter(all_not_null(*keys, "ano", "mes")), *keys, "ano", "mes"
    )


def target_by(targets: DataFrame, *keys: str) -> DataFrame:
    """Sum targets by ``keys`` as unrounded ``meta``, including duplicate rows and ignoring NaN."""
    amount = nan_to_null("meta_faturamento_mensal")
    return targets.groupBy(*keys).agg(money_sum(amount).alias("meta"))
