"""Revenue and margin analysis by product, state and channel. Results are unrounded."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, least, when

from tillbook.functions.columns import all_not_null
from tillbook.functions.dates import month_label, month_index
from tillbook.functions.numbers import money_sum, safe_divide, round_half_up
from tillbook.operators.baskets import frequent_pairs
from tillbook.operators.cube import cube_with_distinct
from tillbook.operators.ranking import top_per_group
from tillbook.plans.sales.prepare import exclude_outliers, monthly_revenue
from tillbook.plans.sales.rules import BASE_YEAR, CURRENT_YEAR


def _revenue_and_margin() -> list[Column]:
    return [money_sum(name).alias(name) for name in ("receita", "margem")]


def sales_cube(sales: DataFrame) -> DataFrame:
    """Cube row, order and customer counts, revenue and margin over four dashboard dimensions."""
    return cube_with_distinct(
        exclude_outliers(sales),
        ["ano", "estado", "canal", "categoria_produto"],
        distinct={"n_orders": "id_venda", "n_customers": "id_cliente"},
        sums=["receita", "margem"],
    )


def monthly_category_growth(sales: DataFrame) -> DataFrame:
    """Compute month-over-month and year-over-year growth; null if the prior period is missing."""
    keys = ["categoria_produto", "canal"]
    window = Window.partitionBy(*keys).orderBy("month")

    def growth_rate(lag_months: int) -> Column:
        prior_revenue = F.max("receita").over(
            window.rangeBetween(-lag_months, -lag_months)
        )
        return safe_divide("receita", prior_revenue) - 1

    return (
        monthly_revenue(sales, *keys)
        .withColumn("month", month_index("ano", "mes"))
        .select(
            *keys,
            month_label("ano", "mes").alias("ano_mes"),
            "receita",
            growth_rate(1).alias("growth_month"),
            growth_rate(12).alias("growth_year"),
        )
    )


def growth_bridge(
    sales: DataFrame,
    group_col: str = "categoria_produto",
    base: int = BASE_YEAR,
    current: int = CURRENT_YEAR,
) -> DataFrame:
    """Decompose each group's revenue change between two years into three additive effects.

    For products with units sold in both years, ``volume_effect`` is the change in units valued at
    the base-year mean price and ``price_effect`` is the remainder. ``range_effect`` covers all
    other rows.
    """

    def value_in_year(year: int, column: str) -> Column:
        return when(col("ano") == year, col(column)).otherwise(0)

    base_revenue = col("base_revenue")
    current_revenue = col("current_revenue")
    is_comparable = col("produto").isNotNull() & (
        least("base_units", "current_units") > 0
    )
    revenue_at_base_price = col("current_units") * safe_divide(
        base_revenue, "base_units"
    )
    effects = {
        "base_revenue": base_revenue,
        "volume_effect": when(
            is_comparable, revenue_at_base_price - base_revenue
        ).otherwise(0),
        "price_effect": when(
            is_comparable, current_revenue - revenue_at_base_price
        ).otherwise(0),
        "range_effect": when(~is_comparable, current_revenue - base_revenue).otherwise(
            0
        ),
        "current_revenue": current_revenue,
    }
    return (
        exclude_outliers(sales)
        .filter(col("ano").isin(base, current) & all_not_null(group_col, "receita"))
        .groupBy(group_col, "produto")
        .agg(
            money_sum(value_in_year(base, "receita")).alias("base_revenue"),
            money_sum(value_in_year(current, "receita")).alias("current_revenue"),
            F.sum(value_in_year(base, "quantidade")).alias("base_units"),
            F.sum(value_in_year(current, "quantidade")).alias("current_units"),
        )
        .groupBy(group_col)
        .agg(*(money_sum(effect).alias(name) for name, effect in effects.items()))
    )


def top_products_by_state(sales: DataFrame, n: int = 5) -> DataFrame:
    """Return the top ``n`` products by revenue per state and year, with their revenue share."""
    keys = ["ano", "estado"]
    products = (
        exclude_outliers(sales)
        .filter(all_not_null(*keys))
        .groupBy(*keys, "produto")
        .agg(*_revenue_and_margin())
        .withColumn(
            "share",
            safe_divide("receita", money_sum("receita", Window.partitionBy(*keys))),
        )
        .filter(all_not_null("produto", "receita"))
    )
    order_by = [round_half_up("receita", 4).desc(), "produto"]
    top_products = top_per_group(products, keys, order_by, n, "position")
    return top_products.select(
        *keys, "produto", "position", "receita", "margem", "share"
    )


def coupon_margin(sales: DataFrame) -> DataFrame:
    """Compute the margin per channel and coupon, alongside the channel's no-coupon baseline."""
    baseline_margin = when(col("cupom_utilizado").isNull(), col("pct_margem"))
    return (
        exclude_outliers(sales)
        .groupBy("canal", "cupom_utilizado")
        .agg(count_distinct("id_venda").alias("n_orders"), *_revenue_and_margin())
        .withColumn("pct_margem", safe_divide("margem", "receita"))
        .withColumn(
            "pct_margem_plain", F.max(baseline_margin).over(Window.partitionBy("canal"))
        )
    )


def product_pairs(sales: DataFrame, min_orders: int = 3) -> DataFrame:
    """Find product pairs that co-occur in at least ``min_orders`` orders, with support and lift."""
    pairs = frequent_pairs(exclude_outliers(sales), "id_venda", "produto", min_orders)
    return pairs.withColumnsRenamed({"item_a": "produto_a", "item_b": "produto_b"})
