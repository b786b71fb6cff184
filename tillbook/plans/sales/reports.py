"""Published sales reports on the ``vendas`` (``sales``) and ``metas`` (``targets``) tables.

Amounts are rounded to 2 decimal places and ratios to 4, always from unrounded sums. Ratios are
fractions, even in columns prefixed with ``pct_``. Totals use window functions over the small
aggregated result, so each report scans sales once. Monetary reports return the same result on
the output of :func:`money_summary`, which lets them share a single scan.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    lit,
    when,
)

from tillbook.functions.dates import month_label, start_of_day
from tillbook.functions.numbers import money_sum, safe_divide, round_half_up
from tillbook.plans.sales import rules
from tillbook.plans.sales.prepare import (
    filter_deliveries,
    is_complaint,
    exclude_outliers,
    monthly_revenue,
    filter_online,
    revenue_by,
    revenue_in,
    target_by,
)

YearMonth = tuple[int, int]


def _round_money(name: str) -> Column:
    return round_half_up(name, 2).alias(name)


def _attainment() -> Column:
    return round_half_up(safe_divide("receita", "meta"), 4)


def _months_with_targets(sales: DataFrame, targets: DataFrame) -> DataFrame:
    return monthly_revenue(sales).join(target_by(targets, "ano", "mes"), ["ano", "mes"])


def coarsen_time(
    sales: DataFrame,
    sales_from: date = rules.RECENT_SALES_FROM,
    sales_before: date | None = None,
) -> DataFrame:
    """Set ``data`` to ``sales_from`` within the twelve-month ranking period, and null otherwise."""
    is_recent = col("data") >= start_of_day(sales_from)
    if sales_before is not None:
        is_recent &= col("data") < start_of_day(sales_before)
    return sales.withColumn("data", when(is_recent, start_of_day(sales_from)))


def money_summary(
    sales: DataFrame,
    sales_from: date = rules.RECENT_SALES_FROM,
    sales_before: date | None = None,
) -> DataFrame:
    """Pre-aggregate revenue and margin by every column the monetary reports group or filter on."""
    return (
        coarsen_time(exclude_outliers(sales), sales_from, sales_before)
        .groupBy(
            "ano",
            "mes",
            "data",
            "estado",
            "canal",
            "categoria_produto",
            "flag_outlier_qtd",
        )
        .agg(money_sum("receita").alias("receita"), money_sum("margem").alias("margem"))
    )


def revenue_vs_target(sales: DataFrame, targets: DataFrame) -> DataFrame:
    """Compare revenue with the total state target for each month with both, ordered by month."""
    return (
        _months_with_targets(sales, targets)
        .select(
            month_label("ano", "mes").alias("ano_mes"),
            _round_money("receita"),
            _round_money("meta"),
            _attainment().alias("pct_atingimento"),
        )
        .orderBy("ano_mes")
    )


def total_revenue(sales: DataFrame) -> DataFrame:
    """Return total revenue as a single row, including undated sales."""
    return revenue_by(sales).select(_round_money("receita"))


def total_target(targets: DataFrame) -> DataFrame:
    """Return the sum of all targets as a single row."""
    return target_by(targets).select(round_half_up("meta", 2).alias("meta_total"))


def best_month(sales: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the month with the highest attainment (earliest if tied), e.g. ``2024-7``."""
    return (
        _months_with_targets(sales, targets)
        .withColumn("atingimento", _attainment())
        .orderBy(desc("atingimento"), "ano", "mes")
        .limit(1)
        .select(concat_ws("-", "ano", "mes").alias("periodo"), "atingimento")
    )


def state_ranking(
    sales: DataFrame, targets: DataFrame, n: int = rules.RANKED_STATES
) -> DataFrame:
    """Compute attainment and signed gap to target for the top ``n`` states by revenue.

    Rows are sorted by descending attainment. The limit is applied before the join to targets,
    so a state without targets is dropped and not replaced.
    """
    top_states = revenue_by(sales, "estado").orderBy(desc("receita"), "estado").limit(n)
    return (
        top_states.join(target_by(targets, "estado"), "estado")
        .select(
            "estado",
            _round_money("receita"),
            _round_money("meta"),
            _attainment().alias("pct_atingimento"),
            round_half_up(col("meta") - col("receita"), 2).alias("gap_absoluto"),
        )
        .orderBy(desc("pct_atingimento"), "estado")
    )


def state_ranking_12m(
    sales: DataFrame,
    targets: DataFrame,
    sales_from: date = rules.RECENT_SALES_FROM,
    target_months: tuple[YearMonth, YearMonth] = rules.RECENT_TARGET_MONTHS,
    n: int = rules.RANKED_STATES,
    sales_before: date | None = None,
) -> DataFrame:
    """Run :func:`state_ranking` on the given sales date range and target month range."""
    # The year filter enables partition pruning when reading a stored table.
    recent_sales = sales.filter(col("ano") >= sales_from.year)
    recent_sales = recent_sales.filter(col("data") >= start_of_day(sales_from))
    if sales_before is not None:
        recent_sales = recent_sales.filter(col("data") < start_of_day(sales_before))
    start_month, end_month = (lit(list(month)) for month in target_months)
    in_range = (
        array("ano", "mes").between(start_month, end_month) & col("mes").isNotNull()
    )
    return state_ranking(recent_sales, targets.filter(in_range), n)


def growth_by(
    sales: DataFrame,
    key: str,
    base: int = rules.BASE_YEAR,
    current: int = rules.CURRENT_YEAR,
) -> DataFrame:
    """Compute revenue growth between two years for each ``key`` value present in both."""
    filtered_sales = sales.filter(col("ano").isin(base, current) & col(key).isNotNull())
    base_revenue = money_sum(revenue_in(base))
    current_revenue = money_sum(revenue_in(current))
    return (
        exclude_outliers(filtered_sales)
        .groupBy(key)
        .agg(
            round_half_up(safe_divide(current_revenue, base_revenue) - 1, 4).alias(
                "crescimento_anual"
            ),
            (F.min("ano") < F.max("ano")).alias("in_both_years"),
        )
        .filter("in_both_years")
        .drop("in_both_years")
        .orderBy(desc("crescimento_anual"), key)
    )


def growth_by_category(
    sales: DataFrame, base: int = rules.BASE_YEAR, current: int = rules.CURRENT_YEAR
) -> DataFrame:
    """Compute annual revenue growth by product category, in descending order."""
    return growth_by(sales, "categoria_produto", base, current)


def growth_by_channel(
    sales: DataFrame, base: int = rules.BASE_YEAR, current: int = rules.CURRENT_YEAR
) -> DataFrame:
    """Compute annual revenue growth by sales channel, in descending order."""
    return growth_by(sales, "canal", base, current)


def category_margin(sales: DataFrame) -> DataFrame:
    """Compute revenue, margin and revenue share by category. Rows with null cost add no margin."""
    return (
        exclude_outliers(sales)
        .groupBy("categoria_produto")
        .agg(money_sum("receita").alias("receita"), money_sum("margem").alias("margem"))
        .withColumn("all_revenue", money_sum("receita", Window.partitionBy()))
        .select(
            "categoria_produto",
            _round_money("receita"),
            _round_money("margem"),
            round_half_up(safe_divide("margem", "receita"), 4).alias("pct_margem"),
            round_half_up(safe_divide("receita", "all_revenue"), 4).alias(
                "pct_receita_total"
            ),
        )
        .orderBy(desc("receita"), "categoria_produto")
    )


def has_single_order() -> Column:
    """Return an aggregate expression that checks for exactly one distinct ``id_venda``.

    Comparing the min and max IDs avoids a distinct count and its extra shuffle.
    """
    return coalesce(F.min("id_venda") == F.max("id_venda"), lit(False))


def single_order_share(
    sales: DataFrame, channels: Sequence[str] = rules.ONLINE_CHANNELS
) -> DataFrame:
    """Compute the overall share of identified online customers with exactly one online order."""
    return (
        filter_online(sales, channels)
        .filter(col("id_cliente").isNotNull())
        .groupBy("id_cliente")
        .agg(has_single_order().alias("single"))
        .agg(
            round_half_up(safe_divide(count_if("single"), count("*")), 4).alias(
                "pct_pedido_unico"
            )
        )
    )


def delivery_counts(
    deliveries: DataFrame, *keys: str, phrases: Sequence[str] = rules.NEGATIVE_FEEDBACK
) -> DataFrame:
    """Count rows (``pedidos``) and complaints (``feedbacks_negativos``) by ``keys`` and status."""
    return deliveries.groupBy(*keys, "status_entrega").agg(
        count("*").alias("pedidos"),
        count_if(is_complaint(phrases)).alias("feedbacks_negativos"),
    )


def delivery_status_share(
    sales: DataFrame, channels: Sequence[str] = rules.ONLINE_CHANNELS
) -> DataFrame:
    """Count online sales rows by delivery status, with shares rounded to 2 decimal places."""
    share = safe_divide("pedidos", F.sum("pedidos").over(Window.partitionBy()))
    counts = delivery_counts(filter_deliveries(sales, channels))
    return counts.select(
        "status_entrega", "pedidos", round_half_up(share, 2).alias("pct_do_total")
    )


def negative_feedback_rate(
    sales: DataFrame,
    channels: Sequence[str] = rules.ONLINE_CHANNELS,
    phrases: Sequence[str] = rules.NEGATIVE_FEEDBACK,
) -> DataFrame:
    """Compute the share of online sales rows with a complaint, by delivery status."""
    rate = round_half_up(safe_divide("feedbacks_negativos", "pedidos"), 4)
    counts = delivery_counts(filter_deliveries(sales, channels), phrases=phrases)
    return counts.withColumn("pct_feedback_negativo", rate)
