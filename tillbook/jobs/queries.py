"""Trial runs of jobs against a directory of raw Parquet tables.

Each writes to a new scratch directory and returns the stored result, so jobs can be tested on
real data without modifying production tables.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from tillbook.functions.dates import start_of_day
from tillbook.functions.numbers import money_sum
from tillbook.jobs import exports
from tillbook.jobs.ledger import Ledger
from tillbook.jobs.sales import SalesStore
from tillbook.jobs.users import UserStore, run_users
from tillbook.operators.cleaning import nullify_markers
from tillbook.plans.sales import audits, estimates, inputs
from tillbook.plans.users.flatten import join_tables
from tillbook.sources.paged_api import (
    REQUEST_KEYS,
    RecordedPageSource,
    fetch_extractions,
)
from tillbook.sources.tables import read_raw
from tillbook.storage import create_scratch_folder


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard cube with all subtotals by year, state, channel and category."""
    sales = inputs.read_dated_priced_sales(spark, data_dir)
    return exports.publish_cube(sales, create_scratch_folder(spark, "cube"))


def sales_repeated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deduplicated sales and return the rows that had duplicates."""
    raw_df = read_raw(spark, data_dir, "raw_sales")
    return audits.duplicated_rows(
        exports.publish_distinct_sales(raw_df, create_scratch_folder(spark, "sales"))
    )


def sales_incremental_load(
    spark: SparkSession, data_dir: str, increment_from: date = date(2026, 6, 1)
) -> DataFrame:
    """Run an initial and an incremental load, then aggregate ``vendas`` by month and product."""
    raw_df = nullify_markers(read_raw(spark, data_dir, "raw_sales"))
    is_incremental = coalesce(
        col("exportado_em") >= start_of_day(increment_from), lit(False)
    )
    store = SalesStore(spark, create_scratch_folder(spark, "sales"))
    store.replace(sales=raw_df.filter(~is_incremental))
    store.add_export(raw_df.filter(is_incremental), increment_from.isoformat())

    is_outlier = col("flag_outlier_qtd") == 1
    amount_aggs = (
        money_sum(when(~is_outlier, col(c))).alias(c) for c in ("receita", "margem")
    )
    return (
        store.sales()
        .groupBy("ano", "mes", "produto")
        .agg(
            count("*").alias("n_rows"),
            count_if(is_outlier).alias("n_outliers"),
            *amount_aggs
        )
    )


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers by month and channel, including totals, from stored sketches."""
    sales = inputs.read_dated_sales(spark, data_dir)
    out = create_scratch_folder(spark, "sketches")
    return estimates.active_customers(exports.publish_customer_sketches(sales, out))


def payments_ledger_merge(
    spark: SparkSession, data_dir: str, increment_from: date = date(2026, 12, 1)
) -> DataFrame:
    """Build the ledger from run dates before ``increment_from``, upsert the rest and return it."""
    raw_df = read_raw(spark, data_dir, "raw_payments")
    ledger = Ledger(spark, create_scratch_folder(spark, "ledger"))
    ledger.merge(raw_df.filter(col("run_date") < increment_from))
    ledger.merge(raw_df.filter(col("run_date") >= increment_from))
    return ledger.entries()


def user_api_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate through the recorded API and return each request's outcome and user count."""
    api = RecordedPageSource(read_raw(spark, data_dir, "user_pages"))
    fetched_pages = fetch_extractions(
        api, api.extractions(), create_scratch_folder(spark, "pages")
    )
    return fetched_pages.select(*REQUEST_KEYS, "outcome", "n_users")


def user_pages_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all readable pages into typed, nested records."""
    pages = read_raw(spark, data_dir, "user_pages")
    return exports.publish_decoded_pages(pages, create_scratch_folder(spark, "pages"))


def users_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each source's latest valid extraction and return the four user tables joined."""
    store = UserStore(spark, create_scratch_folder(spark, "users"))
    store.load(read_raw(spark, data_dir, "user_pages"))
    return join_tables(store.tables())


def users_pages_to_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the user job end to end and return the four KPIs for each source."""
    pages = read_raw(spark, data_dir, "user_pages")
    return run_users(pages, create_scratch_folder(spark, "users"), by_source=True)


def user_kpis_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the exported records into the four user tables and refresh the KPIs."""
    store = UserStore(spark, create_scratch_folder(spark, "users"))
    store.replace(read_raw(spark, data_dir, "user_docs"))
    return store.refresh_indicators()


def users_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the exported records, upsert the fetched pages and return users with their merge action."""
    store = UserStore(spark, create_scratch_folder(spark, "users"))
    store.replace(read_raw(spark, data_dir, "user_docs"))
    store.merge(read_raw(spark, data_dir, "user_pages"))
    users = join_tables(store.tables("action")).withColumnRenamed(
        "company_title", "title"
    )
    return users.select(
        "id",
        "first_name",
        "last_name",
        "age",
        "email",
        "city",
        "title",
        "card_type",
        "action",
    )


def campaign_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the users counted in each KPI as campaign audiences."""
    records = read_raw(spark, data_dir, "user_docs")
    return exports.publish_audiences(records, create_scratch_folder(spark, "audiences"))
