"""Predict which customers will buy again within six months.

The model is trained at an earlier cutoff whose six-month outcome is known, then applied to the same
customer features computed at the requested cutoff.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    col,
    count_if,
    datediff,
    lit,
    log1p,
    to_date,
    when,
)

from tillbook.functions.columns import all_not_null
from tillbook.models.linear import fit_classifier, with_probability
from tillbook.plans.sales.prepare import is_complaint, exclude_outliers

HORIZON_MONTHS = 6
FEATURES = ("visits", "recent_visits", "idle_days", "known_days", "complained")


def customer_days(sales: DataFrame) -> DataFrame:
    """Aggregate sales to one row per customer and purchase date."""
    return (
        exclude_outliers(sales)
        .filter(all_not_null("id_cliente", "data"))
        .groupBy("id_cliente", to_date("data").alias("day"))
        .agg(bool_or(is_complaint()).alias("complained"))
    )


def train(days: DataFrame, cutoff: date, model_dir: str) -> None:
    """Train on the :func:`customer_days` before ``cutoff``; later rows are ignored."""
    train_df = _customer_features_as_of(
        days, add_months(lit(cutoff), -HORIZON_MONTHS), lit(cutoff)
    )
    fit_classifier(train_df, FEATURES, "bought_again", f"{model_dir}/classifier")


def score(days: DataFrame, cutoff: date, model_dir: str) -> DataFrame:
    """Return the repurchase ``probability`` of each customer seen before ``cutoff``.

    ``bought_again`` is the observed outcome, limited to the period that ``days`` covers.
    """
    customers = _customer_features_as_of(
        days, lit(cutoff), add_months(lit(cutoff), HORIZON_MONTHS)
    )
    scored = with_probability(customers, f"{model_dir}/classifier")
    return scored.select("id_cliente", "bought_again", "probability")


def _customer_features_as_of(
    days: DataFrame, cutoff: Column, horizon_end: Column
) -> DataFrame:
    def to_log_bucket(value: Column) -> Column:
        return F.round(log1p(value), 1)

    before_cutoff = col("day") < cutoff
    days_ago = when(before_cutoff, datediff(cutoff, "day"))
    is_recent = before_cutoff & (col("day") >= add_months(cutoff, -HORIZON_MONTHS))
    return (
        days.filter(col("day") < horizon_end)
        .groupBy("id_cliente")
        .agg(
            to_log_bucket(count_if(before_cutoff)).alias("visits"),
            to_log_bucket(count_if(is_recent)).alias("recent_visits"),
            to_log_bucket(F.min(days_ago)).alias("idle_days"),
            to_log_bucket(F.max(days_ago)).alias("known_days"),
            bool_or(before_cutoff & col("complained")).alias("complained"),
            bool_or(~before_cutoff).alias("bought_again"),
        )
        .filter(col("visits") > 0)
    )
