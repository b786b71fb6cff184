"""One-off runs of the streams over a directory of raw Parquet tables, each in a new scratch folder."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.sources.tables import read_raw
from tillbook.storage import create_scratch_folder
from tillbook.streaming.payments import BalanceStream
from tillbook.streaming.runner import stream_raw
from tillbook.streaming.sales import CustomerOrdersStream, FeedbackStream, RevenueStream
from tillbook.streaming.users import IndicatorStream


def _run_stream_to_completion(
    kind: type, source: DataFrame, *static_dfs: DataFrame
) -> DataFrame:
    output_dir = create_scratch_folder(source.sparkSession, "stream")
    stream = kind(source.sparkSession, output_dir)
    stream.start(source, *static_dfs, f"{output_dir}/progress").awaitTermination()
    return stream.result()


def stream_revenue_vs_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all sales and return each state's monthly revenue and target attainment."""
    targets = read_raw(spark, data_dir, "raw_targets")
    return _run_stream_to_completion(
        RevenueStream, stream_raw(spark, data_dir, "raw_sales"), targets
    )


def stream_feedback_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complaint rate of online deliveries over sliding seven-day windows."""
    return _run_stream_to_completion(
        FeedbackStream, stream_raw(spark, data_dir, "raw_sales")
    )


def stream_customer_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all sales and return each online customer's order count."""
    return _run_stream_to_completion(
        CustomerOrdersStream, stream_raw(spark, data_dir, "raw_sales")
    )


def stream_contract_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all payments and return the total paid for each contract."""
    return _run_stream_to_completion(
        BalanceStream, stream_raw(spark, data_dir, "raw_payments")
    )


def stream_user_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all API pages and return the four audience indicators."""
    return _run_stream_to_completion(
        IndicatorStream, stream_raw(spark, data_dir, "user_pages")
    )
