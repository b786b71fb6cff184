"""Reconciliation of payments against the billing system's instalment schedule."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when, zeroifnull

from tillbook.functions.columns import all_not_null
from tillbook.functions.dates import (
    month_index_label,
    month_index_from_date,
    parse_date,
)
from tillbook.functions.numbers import money_sum, round_half_up
from tillbook.operators.ranking import last_per_group


def effective_instalments(schedule_df: DataFrame) -> DataFrame:
    """Return each contract's latest instalment per ``due_month``, unless due after its end date."""
    instalments_df = schedule_df.filter(all_not_null("id_contrato", "data_vencimento"))
    instalments_df = instalments_df.withColumn(
        "due_month", month_index_from_date("data_vencimento")
    )
    latest_df = last_per_group(
        instalments_df, ["id_contrato", "due_month"], ["instalment_id"]
    )
    return latest_df.filter("data_fim IS NULL OR data_vencimento <= data_fim")


def reconcile_instalments(
    schedule_df: DataFrame, ledger_df: DataFrame, as_of: date | None
) -> DataFrame:
    """Return the amount due, amount paid and ``status`` for each contract and due month.

    Payments with no matching instalment are ``unscheduled``, including those without a contract
    or a parseable due date. An open instalment due on or after ``as_of`` is ``not_due``. Both
    sides are combined in one aggregation, so a skewed contract cannot overload a task.
    """
    finite_amount_due = when(F.abs("valor_devido") < float("inf"), col("valor_devido"))
    due_df = effective_instalments(schedule_df).select(
        "id_contrato",
        "due_month",
        col("data_vencimento").alias("due_date"),
        finite_amount_due.alias("owed"),
    )
    due_month = month_index_from_date(parse_date("data_vencimento")).alias("due_month")
    paid_df = ledger_df.select("id_contrato", due_month, "valor_pago")
    status = (
        when(col("due_date").isNull(), "unscheduled")
        .when(col("balance") == 0, "settled")
        .when(col("balance") < 0, "overpaid")
        .when(col("due_date") >= lit(as_of), "not_due")
        .when(col("amount_paid") > 0, "partial")
        .otherwise("unpaid")
    )
    return (
        due_df.unionByName(paid_df, allowMissingColumns=True)
        .groupBy("id_contrato", "due_month")
        .agg(
            count_if(col("due_date").isNull()).alias("n_payments"),
            zeroifnull(F.max("owed")).alias("amount_due"),
            zeroifnull(money_sum("valor_pago")).alias("amount_paid"),
            F.max("due_date").alias("due_date"),
        )
        .withColumn("balance", round_half_up(col("amount_due") - col("amount_paid"), 2))
        .withColumns({"status": status, "due_month": month_index_label("due_month")})
        .drop("due_date")
    )
