"""Sales target attainment by state. Results are unrounded.

Sales are aggregated first, so window functions only run over state, month or day totals.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, explode, lit, sequence, to_date, when

from tillbook.functions.columns import all_not_null
from tillbook.functions.dates import month_index, month_index_label
from tillbook.functions.numbers import money_sum, safe_divide, round_half_up
from tillbook.operators.ranking import top_per_group
from tillbook.plans.sales import rules
from tillbook.plans.sales.prepare import monthly_revenue, revenue_by, target_by

STATE_MONTH = ["ano", "mes", "estado"]


def state_month_targets(targets: DataFrame) -> DataFrame:
    """Sum targets by year, month and state, excluding rows with a null key."""
    return target_by(targets.filter(all_not_null(*STATE_MONTH)), *STATE_MONTH)


def state_month_attainment(sales: DataFrame, targets: DataFrame) -> DataFrame:
    """Compute monthly and YTD attainment, including months with only sales or only a target."""
    ytd_window = Window.partitionBy("estado", "ano").orderBy("mes")
    return (
        monthly_revenue(sales, "estado")
        .join(state_month_targets(targets), STATE_MONTH, "full")
        .withColumns(
            {
                "atingimento": safe_divide("receita", "meta"),
                "receita_ytd": money_sum("receita", ytd_window),
                "meta_ytd": money_sum("meta", ytd_window),
            }
        )
        .withColumn("atingimento_ytd", safe_divide("receita_ytd", "meta_ytd"))
    )


def rolling_state_ranking(
    sales: DataFrame, targets: DataFrame, months: int = 12, n: int = rules.RANKED_STATES
) -> DataFrame:
    """For each month with sales, rank the top ``n`` states by trailing ``months`` of revenue."""
    revenue = revenue_by(sales.filter(col("ano").isNotNull()), *STATE_MONTH)
    monthly_targets = state_month_targets(targets).filter(col("mes").between(1, 12))
    # Explode each month's totals into every rolling window that includes that month.
    rolling_totals = (
        revenue.withColumn("is_sales", lit(True))
        .unionByName(monthly_targets, allowMissingColumns=True)
        .withColumn("ahead", explode(sequence(lit(0), lit(months - 1))))
        .withColumn("end", month_index(col("ano").cast("long"), "mes") + col("ahead"))
        .groupBy("end", "estado")
        .agg(
            money_sum("receita").alias("receita"),
            money_sum("meta").alias("meta"),
            bool_or(col("is_sales") & (col("ahead") == 0)).alias("sold_at_end"),
        )
        .withColumn(
            "sold_at_end", bool_or("sold_at_end").over(Window.partitionBy("end"))
        )
        .filter(col("sold_at_end") & all_not_null("estado", "receita"))
    )
    order_by = [round_half_up("receita", 4).desc(), "estado"]
    return top_per_group(rolling_totals, ["end"], order_by, n, "position").select(
        month_index_label("end").alias("ano_mes"),
        "estado",
        "position",
        "receita",
        "meta",
        safe_divide("receita", "meta").alias("atingimento"),
    )


def target_hit_day(sales: DataFrame, targets: DataFrame) -> DataFrame:
    """Find the first day on which month-to-date revenue reached each positive target."""
    mtd_window = Window.partitionBy(*STATE_MONTH).orderBy("day")
    daily_revenue = revenue_by(
        sales.withColumn("day", to_date("data")), *STATE_MONTH, "day"
    )
    daily_revenue = daily_revenue.withColumn("so_far", money_sum("receita", mtd_window))
    target_reached = round_half_up("so_far", 4) >= round_half_up("meta", 4)
    return (
        state_month_targets(targets)
        .filter(col("meta") > 0)
        .join(daily_revenue, STATE_MONTH, "left")
        .groupBy(*STATE_MONTH, "meta")
        .agg(
            money_sum("receita").alias("receita"),
            F.min(when(target_reached, col("day"))).alias("hit_day"),
        )
    )
