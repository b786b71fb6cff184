"""Queries that train and evaluate each model on a folder of raw Parquet tables.

Predictive models return their predictions alongside the held-out actual values.
Models are saved to a new scratch folder and loaded from there for scoring.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, dayofmonth, lit

from tillbook.functions.dates import parse_timestamp, start_of_day
from tillbook.functions.numbers import nan_to_null
from tillbook.models import (
    feedback,
    lateness,
    prices,
    recommendations,
    revenue,
    segments,
)
from tillbook.models.saved import MODELS, SavedModel
from tillbook.plans.payments.files import last_run_date
from tillbook.plans.sales.inputs import (
    read_dated_sales,
    read_dated_priced_sales,
    aggregate_sales,
)
from tillbook.sources.tables import read_raw
from tillbook.storage import create_scratch_folder

# Models are trained on data from before these dates.
SALES_CUTOFF = date(2026, 1, 1)
PAYMENTS_CUTOFF = date(2026, 12, 1)
# Days of the month held out from training to evaluate the price model.
HELD_OUT_DAYS = (10, 20, 30)


def _train_and_score(
    model: SavedModel, spark: SparkSession, data_dir: str, cutoff: date
) -> DataFrame:
    df = model.rows(spark, data_dir)
    model_dir = create_scratch_folder(spark, "model")
    model.train(df, cutoff, model_dir)
    return model.score(df, cutoff, model_dir)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, order count and revenue."""
    return segments.customer_segments(read_dated_priced_sales(spark, data_dir))


def revenue_model_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each state's monthly revenue for the year after the two training years."""
    return revenue.forecast_states(
        aggregate_sales(read_dated_sales(spark, data_dir), "estado", "ano", "mes")
    )


def negative_feedback_model(
    spark: SparkSession, data_dir: str, cutoff: date = SALES_CUTOFF
) -> DataFrame:
    """Predict the complaint probability of each online order placed on or after the cutoff."""
    return _train_and_score(MODELS["complaints"], spark, data_dir, cutoff)


def repeat_purchase_model(
    spark: SparkSession, data_dir: str, cutoff: date = SALES_CUTOFF
) -> DataFrame:
    """Predict each customer's repurchase probability for the six months after the cutoff."""
    return _train_and_score(MODELS["repurchase"], spark, data_dir, cutoff)


def late_payment_model(
    spark: SparkSession, data_dir: str, cutoff: date = PAYMENTS_CUTOFF
) -> DataFrame:
    """Predict the late-payment probability of each instalment delivered on or after the cutoff."""
    paid = MODELS["lateness"].rows(spark, data_dir)
    model_dir = create_scratch_folder(spark, "model")
    lateness.train(paid, cutoff, model_dir)
    scored = lateness.score(paid.filter(col("run_date") >= cutoff), cutoff, model_dir)
    return scored.select("row_id", "late", "probability")


def next_instalment_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the late-payment risk of instalments due after the last run date, for reminders."""
    cutoff = last_run_date(read_raw(spark, data_dir, "raw_payments")) + timedelta(
        days=1
    )
    return _train_and_score(MODELS["lateness"], spark, data_dir, cutoff)


def price_imputation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict prices for rows with a missing price and for the held-out days."""
    sales = MODELS["prices"].rows(spark, data_dir)
    held_out = coalesce(
        dayofmonth(parse_timestamp("data")).isin(*HELD_OUT_DAYS), lit(False)
    )
    actual = nan_to_null("valor_unitario")
    model_dir = create_scratch_folder(spark, "model")
    prices.train(sales.filter(~held_out), model_dir)
    predicted = prices.predict(sales.filter(actual.isNull() | held_out), model_dir)
    return predicted.select(
        "id_venda", "data", "produto", actual.alias("actual"), "predicted"
    )


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = SALES_CUTOFF
) -> DataFrame:
    """Recommend five unpurchased products per customer, based on purchases before the cutoff."""
    return recommendations.recommend(
        read_dated_sales(spark, data_dir).filter(col("data") < start_of_day(cutoff))
    )


def feedback_complaint_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the statements in free-text feedback by theme and flag the complaints."""
    return feedback.discover_complaints(read_raw(spark, data_dir, "raw_sales"))


def feedback_discovery_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare complaint discovery with the fixed negative phrases on hand-labelled feedback."""
    labels = read_raw(spark, data_dir, "feedback_labels")
    return feedback.accuracy(feedback_complaint_discovery(spark, data_dir), labels)
