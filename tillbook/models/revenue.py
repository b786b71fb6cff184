"""Forecast next year's monthly revenue per state from trend and seasonality.

Two years are too few to estimate a small state's seasonality, so all states share the national
pattern. Each state's growth is shrunk towards the national rate, more strongly for smaller states.
The model is multiplicative, so its parameters are estimated as ratios of sums.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    greatest,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from tillbook.functions.dates import month_label
from tillbook.functions.numbers import null_safe_add, money_sum, safe_divide
from tillbook.plans.sales.forecast import pivot_revenue_by_year
from tillbook.plans.sales.rules import BASE_YEAR, CURRENT_YEAR

# A state with this share of total revenue has its growth shrunk halfway to the national rate.
_POOLING_SHARE = 0.2


def forecast_states(
    sales: DataFrame, base_year: int = BASE_YEAR, current_year: int = CURRENT_YEAR
) -> DataFrame:
    """Return 12 monthly forecasts per state, with any known ``actual`` and a flat ``baseline``."""
    revenues = struct("base", "current", "actual")
    revenue_by_month = map_from_entries(collect_list(struct("mes", revenues)))
    state_months = (
        pivot_revenue_by_year(sales, ["estado"], base_year, current_year)
        .groupBy("estado")
        .agg(
            (money_sum(null_safe_add(col("base"), col("current"))) / 24).alias(
                "baseline"
            ),
            revenue_by_month.alias("months"),
        )
        .filter(col("baseline").isNotNull())
        .withColumn("mes", explode(sequence(lit(1), lit(12))))
        .withColumn("month", try_element_at("months", col("mes")))
    )

    def sum_over(*keys: str) -> list[Column]:
        amounts = (greatest(f"month.{year}", lit(0.0)) for year in ("base", "current"))
        return [F.sum(amount).over(Window.partitionBy(*keys)) for amount in amounts]

    (total_base, total_current), (state_base, state_current), month_totals = (
        sum_over(),
        sum_over("estado"),
        sum_over("mes"),
    )
    has_both_years = (total_base > 0) & (total_current > 0)
    growth = safe_divide(
        state_current + _POOLING_SHARE * total_current,
        state_base + _POOLING_SHARE * total_base,
    )
    # With growth factor g the years are in the ratio 1 : g : g^2; scale the two-year sum to match.
    next_year_total = (state_base + state_current) * when(
        has_both_years, growth * growth / (1 + growth)
    ).otherwise(1.0)
    seasonal_share = zeroifnull(
        safe_divide(month_totals[0] + month_totals[1], total_base + total_current)
    )
    return state_months.select(
        "estado",
        month_label(lit(current_year + 1), "mes").alias("periodo"),
        "month.actual",
        "baseline",
        (next_year_total * seasonal_share).alias("forecast"),
    )
