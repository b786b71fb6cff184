"""Sales queries that run directly on a directory of raw Parquet tables, with no load step."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date

from tillbook.operators.profiling import profile_columns
from tillbook.plans.sales import (
    attainment,
    audits,
    customers,
    estimates,
    forecast,
    products,
    reports,
)
from tillbook.plans.sales.inputs import (
    read_dated_sales,
    read_dated_priced_sales,
    read_flagged_sales,
    read_priced_sales,
    aggregate_sales,
)
from tillbook.sources.tables import read_raw


def _read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "raw_sales")


def _read_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "raw_targets")


def _sales_by_month(spark: SparkSession, data_dir: str, *keys: str) -> DataFrame:
    return aggregate_sales(read_dated_sales(spark, data_dir), *keys, "ano", "mes")


def _sales_by_year(spark: SparkSession, data_dir: str, *keys: str) -> DataFrame:
    return aggregate_sales(read_dated_sales(spark, data_dir), *keys, "ano")


def revenue_vs_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly revenue with the total target across all states."""
    return reports.revenue_vs_target(
        _sales_by_month(spark, data_dir), _read_targets(spark, data_dir)
    )


def total_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total revenue, excluding quantity outliers."""
    return reports.total_revenue(aggregate_sales(read_flagged_sales(spark, data_dir)))


def total_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum all monthly state targets."""
    return reports.total_target(_read_targets(spark, data_dir))


def best_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month with the highest target attainment."""
    return reports.best_month(
        _sales_by_month(spark, data_dir), _read_targets(spark, data_dir)
    )


def state_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute attainment and gap to target for the top ten states by revenue."""
    sales = aggregate_sales(read_flagged_sales(spark, data_dir), "estado")
    return reports.state_ranking(sales, _read_targets(spark, data_dir))


def state_ranking_12m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing twelve-month attainment and gap for the top ten states by revenue."""
    sales = aggregate_sales(
        reports.coarsen_time(read_dated_sales(spark, data_dir)), "estado", "ano", "data"
    )
    return reports.state_ranking_12m(sales, _read_targets(spark, data_dir))


def growth_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute annual revenue growth by product category."""
    return reports.growth_by_category(
        _sales_by_year(spark, data_dir, "categoria_produto")
    )


def growth_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute annual revenue growth by sales channel."""
    return reports.growth_by_channel(_sales_by_year(spark, data_dir, "canal"))


def category_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, margin and share of total revenue by product category."""
    return reports.category_margin(
        aggregate_sales(read_flagged_sales(spark, data_dir), "categoria_produto")
    )


def single_order_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of identified online customers who ordered only once."""
    return reports.single_order_share(read_flagged_sales(spark, data_dir))


def delivery_status_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and share of online sales rows by delivery status."""
    return reports.delivery_status_share(read_flagged_sales(spark, data_dir))


def negative_feedback_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the complaint rate of online sales by delivery status."""
    return reports.negative_feedback_rate(read_flagged_sales(spark, data_dir))


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue history followed by its seasonal forecast."""
    return forecast.revenue_forecast(_sales_by_month(spark, data_dir))


def seasonal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seasonal means and growth rate used by the forecast."""
    return forecast.seasonal_profile(_sales_by_month(spark, data_dir))


def forecast_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seasonal forecast for each state and product."""
    return forecast.forecast_by_segment(_sales_by_month(spark, data_dir, "estado"))


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each state's forecast against actual revenue for the first half of the year."""
    return forecast.forecast_backtest(_sales_by_month(spark, data_dir, "estado"))


def state_month_attainment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly and year-to-date attainment by state."""
    return attainment.state_month_attainment(
        _sales_by_month(spark, data_dir, "estado"), _read_targets(spark, data_dir)
    )


def rolling_state_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank states over a rolling twelve-month window at each month end."""
    return attainment.rolling_state_ranking(
        _sales_by_month(spark, data_dir, "estado"), _read_targets(spark, data_dir)
    )


def target_hit_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the day on which each state first reached its monthly target."""
    daily_sales = read_dated_sales(spark, data_dir).withColumn("data", to_date("data"))
    sales = aggregate_sales(daily_sales, "estado", "ano", "mes", "data")
    return attainment.target_hit_day(sales, _read_targets(spark, data_dir))


def monthly_category_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month and year-over-year growth by category and channel."""
    sales = _sales_by_month(spark, data_dir, "categoria_produto", "canal")
    return products.monthly_category_growth(sales)


def revenue_growth_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each category's annual growth into volume, price and assortment effects."""
    return products.growth_bridge(read_dated_priced_sales(spark, data_dir))


def top_products_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five best-selling products for each state and year."""
    return products.top_products_by_state(_sales_by_year(spark, data_dir, "estado"))


def coupon_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each coupon's margin with that of non-coupon sales in the same channel."""
    return products.coupon_margin(read_priced_sales(spark, data_dir))


def product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of products bought together, with support and lift."""
    return products.product_pairs(read_flagged_sales(spark, data_dir))


def order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales to one row per order."""
    return customers.order_summary(read_dated_priced_sales(spark, data_dir))


def customer_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by revenue and compute the cumulative revenue share."""
    return customers.customer_revenue_concentration(read_priced_sales(spark, data_dir))


def partner_delivery_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize delivery statuses and complaint rates by partner."""
    return customers.partner_delivery_scorecard(read_flagged_sales(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer retention for each monthly first-purchase cohort."""
    return customers.cohort_retention(read_dated_sales(spark, data_dir))


def repurchase_by_first_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the single-order share by the outcome of each customer's first delivery."""
    return customers.repurchase_by_first_delivery(read_dated_sales(spark, data_dir))


def first_purchase_flag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orders whose first-purchase flag contradicts the customer's order history."""
    return customers.first_purchase_flag_audit(read_dated_sales(spark, data_dir))


def city_revenue_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue by city after correcting known misspellings."""
    return audits.city_revenue_corrected(_read_sales(spark, data_dir))


def city_spelling_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rare city spellings that closely match a common spelling."""
    return audits.city_spelling_suggestions(_read_sales(spark, data_dir))


def price_imputation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report imputed prices and the affected revenue by product."""
    return audits.price_imputation_audit(_read_sales(spark, data_dir))


def price_fill_last_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing prices from the product's most recent sale date."""
    return audits.price_fill_last_known(_read_sales(spark, data_dir))


def quantity_outlier_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report quantity outliers and the excluded revenue by channel."""
    return audits.quantity_outlier_audit(_read_sales(spark, data_dir))


def quantity_outliers_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the fixed quantity threshold with per-product outlier thresholds."""
    return audits.quantity_outliers_by_product(_read_sales(spark, data_dir))


def sales_targets_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report incomplete, duplicate and unmatched keys in sales and targets."""
    return audits.sales_targets_integrity(
        _read_sales(spark, data_dir), _read_targets(spark, data_dir)
    )


def sales_late_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each month's revenue was exported after month-end close."""
    return audits.late_exports(_read_sales(spark, data_dir))


def sales_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values, cardinality and skew for each raw sales column."""
    return profile_columns(_read_sales(spark, data_dir))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate order value percentiles by state and channel."""
    return estimates.order_value_quantiles(read_priced_sales(spark, data_dir))


def approx_frequent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent customers, products, partners and cities."""
    return estimates.frequent_keys(_read_sales(spark, data_dir))


def approx_single_order_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the single-order share from a bounded sample of customers."""
    return estimates.sampled_single_order_share(read_flagged_sales(spark, data_dir))
