"""Predict complaints about online orders using only delivery and order features."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count, log, lower, trim

from tillbook.functions.columns import all_not_null
from tillbook.models.linear import fit_classifier, with_probability
from tillbook.plans.sales.prepare import is_complaint, filter_online

FEATURES = (
    "first_status",
    "last_status",
    "channel",
    "payment",
    "by_partner",
    "coupon",
    "size",
)


def online_orders(sales: DataFrame) -> DataFrame:
    """Return one row per dated online order, with its features and ``complained`` label."""
    status = lower(trim("status_entrega"))
    return (
        filter_online(sales)
        .filter(all_not_null("id_venda", "data"))
        .groupBy("id_venda")
        .agg(
            F.min("data").alias("ordered_at"),
            bool_or(is_complaint()).alias("complained"),
            # An order's rows may differ in status; min and max capture up to two distinct values.
            F.min(status).alias("first_status"),
            F.max(status).alias("last_status"),
            F.min("canal").alias("channel"),
            F.min("tipo_pagamento").alias("payment"),
            (count("id_parceiro") > 0).alias("by_partner"),
            (count("cupom_utilizado") > 0).alias("coupon"),
            F.round(log(count("*")), 1).alias("size"),
        )
    )


def train(orders: DataFrame, model_dir: str) -> None:
    """Train the classifier on :func:`online_orders` rows whose feedback is already available."""
    fit_classifier(orders, FEATURES, "complained", f"{model_dir}/classifier")


def score(orders: DataFrame, model_dir: str) -> DataFrame:
    """Add the complaint ``probability`` to the output of :func:`online_orders`."""
    return with_probability(orders, f"{model_dir}/classifier")
