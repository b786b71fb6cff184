"""Registry of models that are trained once, saved to a folder, and later used to score new rows.

Each reads a folder of raw Parquet tables. ``as_of`` is the cutoff date: training uses data before
it, and scoring covers data on or after it.
"""

from collections.abc import Callable
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillbook.functions.dates import start_of_day
from tillbook.functions.numbers import nan_to_null
from tillbook.models import complaints, lateness, prices, repurchase
from tillbook.plans.payments.contracts import next_instalments
from tillbook.plans.payments.validation import valid_payments
from tillbook.plans.sales.inputs import read_dated_sales
from tillbook.sources.tables import read_raw
from tillbook.storage import materialize


class SavedModel(NamedTuple):
    """Callables to load a model's input, and to ``train`` and ``score`` as of a given date."""

    rows: Callable[[SparkSession, str], DataFrame]
    train: Callable[[DataFrame, date, str], None]
    score: Callable[[DataFrame, date, str], DataFrame]


def _online_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        complaints.online_orders(read_dated_sales(spark, data_dir)), "orders"
    )


def _train_complaints(orders: DataFrame, as_of: date, model_dir: str) -> None:
    complaints.train(orders.filter(col("ordered_at") < start_of_day(as_of)), model_dir)


def _score_new_orders(orders: DataFrame, as_of: date, model_dir: str) -> DataFrame:
    scored = complaints.score(
        orders.filter(col("ordered_at") >= start_of_day(as_of)), model_dir
    )
    return scored.select("id_venda", "complained", "probability")


def _customer_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        repurchase.customer_days(read_dated_sales(spark, data_dir)), "customer-days"
    )


def _instalments(spark: SparkSession, data_dir: str) -> DataFrame:
    payments = valid_payments(read_raw(spark, data_dir, "raw_payments"))
    return materialize(lateness.instalments(payments), "instalments")


def _score_coming_instalments(
    paid: DataFrame, as_of: date, model_dir: str
) -> DataFrame:
    upcoming = next_instalments(paid, as_of).filter(col("due_date") >= as_of)
    return lateness.score(upcoming, as_of, model_dir)


def _sales_with_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "raw_sales").filter(col("produto").isNotNull())


def _train_prices(sales: DataFrame, as_of: date, model_dir: str) -> None:
    """Train on all known prices, ignoring ``as_of`` because the prices to impute are historical."""
    prices.train(sales, model_dir)


def _score_missing_prices(sales: DataFrame, as_of: date, model_dir: str) -> DataFrame:
    return prices.predict(
        sales.filter(nan_to_null("valor_unitario").isNull()), model_dir
    )


MODELS = {
    "complaints": SavedModel(_online_orders, _train_complaints, _score_new_orders),
    "repurchase": SavedModel(_customer_days, repurchase.train, repurchase.score),
    "lateness": SavedModel(_instalments, lateness.train, _score_coming_instalments),
    "prices": SavedModel(_sales_with_product, _train_prices, _score_missing_prices),
}
