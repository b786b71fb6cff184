"""Readers for the raw sales table that apply only the preparation steps a query needs."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.plans.sales.prepare import (
    flag_quantities,
    parse_dates,
    price_sales,
    add_aggregate_financials,
    aggregate_before_imputation,
)
from tillbook.sources.tables import read_raw


def read_flagged_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read sales with the outlier flag."""
    return flag_quantities(read_raw(spark, data_dir, "raw_sales"))


def read_dated_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read sales with the outlier flag and calendar columns; unparseable dates become null."""
    return parse_dates(read_flagged_sales(spark, data_dir))


def read_priced_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read sales with the outlier flag, imputed prices and financial columns."""
    return price_sales(read_flagged_sales(spark, data_dir))


def read_dated_priced_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read sales with the outlier flag, imputed prices, and financial and calendar columns.

    Prices are imputed first so that the scan that computes their means does not parse dates.
    """
    return parse_dates(read_priced_sales(spark, data_dir))


def aggregate_sales(sales: DataFrame, *keys: str) -> DataFrame:
    """Aggregate revenue and margin by ``keys``, product and outlier flag.

    Expects the output of :func:`read_flagged_sales` or :func:`read_dated_sales`.
    """
    return add_aggregate_financials(aggregate_before_imputation(sales, *keys))
