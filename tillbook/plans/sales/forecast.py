"""Seasonal revenue forecast: each calendar month's two-year mean, scaled by year-over-year growth.

The steps run on the small ``monthly_revenue`` aggregate, so sales are scanned only once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, lit, when

from tillbook.functions.columns import all_not_null
from tillbook.functions.dates import month_label
from tillbook.functions.numbers import money_mean, money_sum, safe_divide, round_half_up
from tillbook.plans.sales.prepare import exclude_outliers, monthly_revenue, revenue_in
from tillbook.plans.sales.rules import BASE_YEAR, CURRENT_YEAR, FORECAST_MONTHS
from tillbook.storage import materialize


def _null_if_negligible(amount: Column) -> Column:
    """Return null if the amount rounds to 0.00, to avoid dividing by a near-zero value."""
    return when(round_half_up(amount, 2) != 0, amount)


def annual_growth(
    monthly: DataFrame, base: int = BASE_YEAR, current: int = CURRENT_YEAR
) -> DataFrame:
    """Return one row with ``taxa``, the unrounded revenue growth rate; null if a year is missing."""
    growth_factor = safe_divide(
        money_sum(revenue_in(current)), money_sum(revenue_in(base))
    )
    return monthly.agg((growth_factor - 1).alias("taxa"))


def seasonal_mean(
    monthly: DataFrame, years: Sequence[int] = (BASE_YEAR, CURRENT_YEAR)
) -> DataFrame:
    """Average each calendar month's revenue across ``years``, skipping years that lack the month."""
    return (
        monthly.groupBy("mes")
        .agg(
            count(revenue_in(*years)).cast("int").alias("n_years"),
            money_mean(revenue_in(*years)).alias("media_historica"),
            bool_or(col("ano").isin(*years)).alias("has_rows"),
        )
        .filter("has_rows")
        .drop("has_rows")
    )


def revenue_history(monthly: DataFrame) -> DataFrame:
    """Return unrounded monthly revenue. The last month also starts the forecast series."""
    history = monthly.select(
        month_label("ano", "mes").alias("periodo"),
        col("receita").alias("receita_realizada"),
    )
    is_last = col("periodo") == F.max("periodo").over(Window.partitionBy())
    return history.withColumn(
        "receita_projetada", when(is_last, col("receita_realizada"))
    )


def seasonal_projection(
    seasonal_means: DataFrame,
    growth: DataFrame,
    year: int,
    months: Sequence[int] = FORECAST_MONTHS,
) -> DataFrame:
    """Forecast the ``months`` that have a seasonal mean, using the same schema as the history."""
    return seasonal_means.filter(col("mes").isin(*months)).select(
        month_label(lit(year), "mes").alias("periodo"),
        lit(None).cast("double").alias("receita_realizada"),
        round_half_up(col("media_historica") * (1 + growth.scalar()), 2).alias(
            "receita_projetada"
        ),
    )


def revenue_forecast(
    sales: DataFrame,
    base: int = BASE_YEAR,
    current: int = CURRENT_YEAR,
    months: Sequence[int] = FORECAST_MONTHS,
) -> DataFrame:
    """Return the history and the forecast for ``months`` of ``current + 1`` as one time series."""
    monthly = materialize(monthly_revenue(sales), "monthly-revenue")
    forecast = seasonal_projection(
        seasonal_mean(monthly, (base, current)),
        annual_growth(monthly, base, current),
        current + 1,
        months,
    )
    series = revenue_history(monthly).unionByName(forecast)
    return series.orderBy("periodo", col("receita_realizada").isNull())


def seasonal_profile(
    sales: DataFrame, base: int = BASE_YEAR, current: int = CURRENT_YEAR
) -> DataFrame:
    """Return the seasonal means and growth rate used by the forecast."""
    monthly = monthly_revenue(sales.filter(col("ano").isin(base, current)))
    growth = annual_growth(monthly, base, current)
    return seasonal_mean(monthly, (base, current)).withColumn("taxa", growth.scalar())


def pivot_revenue_by_year(
    sales: DataFrame, keys: Sequence[str], base: int, current: int
) -> DataFrame:
    """Pivot revenue per segment and month into ``base``, ``current`` and next year's ``actual``."""
    return (
        exclude_outliers(sales)
        .filter(col("ano").isin(base, current, current + 1) & all_not_null(*keys))
        .groupBy(*keys, "mes")
        .agg(
            money_sum(revenue_in(base)).alias("base"),
            money_sum(revenue_in(current)).alias("current"),
            money_sum(revenue_in(current + 1)).alias("actual"),
        )
    )


def _project_segments(
    sales: DataFrame, keys: Sequence[str], base: int, current: int
) -> DataFrame:
    window = Window.partitionBy(*keys)
    historical_mean = coalesce((col("base") + col("current")) / 2, "base", "current")
    growth_factor = safe_divide(
        money_sum("current", window), _null_if_negligible(money_sum("base", window))
    )
    return (
        pivot_revenue_by_year(sales, keys, base, current)
        .withColumns(
            {"media_historica": historical_mean, "growth_factor": growth_factor}
        )
        .withColumn("projected", col("media_historica") * col("growth_factor"))
    )


def forecast_by_segment(
    sales: DataFrame,
    keys: Sequence[str] = ("estado", "produto"),
    base: int = BASE_YEAR,
    current: int = CURRENT_YEAR,
    months: Sequence[int] = FORECAST_MONTHS,
) -> DataFrame:
    """Forecast unrounded revenue for each segment from its own seasonal means and growth."""
    history = sales.filter(col("ano").isin(base, current))
    return (
        _project_segments(history, keys, base, current)
        .filter(col("mes").isin(*months) & col("media_historica").isNotNull())
        .select(
            *keys,
            month_label(lit(current + 1), "mes").alias("periodo"),
            "media_historica",
            "growth_factor",
            col("projected").alias("receita_projetada"),
        )
    )


def forecast_backtest(
    sales: DataFrame,
    keys: Sequence[str] = ("estado",),
    base: int = BASE_YEAR,
    current: int = CURRENT_YEAR,
    months: Sequence[int] = (1, 2, 3, 4, 5, 6),
) -> DataFrame:
    """Compare the forecast with actual revenue for the year after ``current``."""
    error = safe_divide(
        col("projected") - col("actual"), _null_if_negligible(col("actual"))
    )
    return (
        _project_segments(sales, keys, base, current)
        .filter(col("mes").isin(*months) & col("actual").isNotNull())
        .select(*keys, "mes", "actual", "projected", error.alias("relative_error"))
    )
