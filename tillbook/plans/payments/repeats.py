"""Cross-file checks for duplicates that daily validation misses and for payments never loaded.

``valid_df`` is the output of ``valid_payments``, which is already deduplicated within each file.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, struct

from tillbook.functions.columns import all_of
from tillbook.functions.text import digits
from tillbook.plans.payments.files import is_weekday, filter_to_valid_files
from tillbook.plans.payments.validation import (
    PAYMENT_KEY,
    parse_payments,
    valid_payments,
)


def cross_day_duplicates(valid_df: DataFrame) -> DataFrame:
    """Return valid rows that duplicate an earlier day's payment, each linked to the original."""
    payment_window = Window.partitionBy(*PAYMENT_KEY).orderBy("run_date", "row_id")
    original_cols = {
        f"original_{c}": first(c).over(payment_window) for c in ("row_id", "run_date")
    }
    amount_changed = col("valor_pago") != first("valor_pago").over(payment_window)
    return (
        valid_df.withColumns({**original_cols, "amount_changed": amount_changed})
        .filter(col("run_date") > col("original_run_date"))
        .select("row_id", "run_date", *original_cols, "amount_changed")
    )


def weekend_only_payments(raw_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Return valid weekend payments that are in no weekday file, and so were only archived."""
    payments_df = filter_to_valid_files(files_df, raw_df)
    archived_df = valid_payments(payments_df.filter(~is_weekday()))
    loaded_keys_df = (
        parse_payments(payments_df.filter(is_weekday()))
        .withColumn("cpf", digits("cpf_cliente"))
        .select(*(col(name).alias(f"loaded_{name}") for name in PAYMENT_KEY))
        .distinct()
    )
    join_condition = all_of(
        col(name).eqNullSafe(col(f"loaded_{name}")) for name in PAYMENT_KEY
    )
    return archived_df.join(
        loaded_keys_df.hint("merge"), join_condition, "left_anti"
    ).select(
        "row_id",
        "run_date",
        "cpf_cliente",
        "id_contrato",
        "data_pagamento",
        "valor_pago",
    )


def as_ledger_entries(valid_df: DataFrame) -> DataFrame:
    """Project valid rows to the ledger schema, treating each as a single delivery of a payment."""
    return valid_df.select(
        *PAYMENT_KEY,
        "data_vencimento",
        "valor_pago",
        col("run_date").alias("first_run_date"),
        col("run_date").alias("last_run_date"),
        col("row_id").alias("last_row_id"),
    )


def combine_ledger_entries(entries_df: DataFrame) -> DataFrame:
    """Deduplicate to one entry per payment, keeping the values from its latest delivery.

    The result is unaffected by entry order or duplicates, which makes merging a day's entries
    idempotent.
    """
    latest = F.max(
        struct("last_run_date", "last_row_id", "data_vencimento", "valor_pago")
    )
    return (
        entries_df.groupBy(*PAYMENT_KEY)
        .agg(F.min("first_run_date").alias("first_run_date"), latest.alias("latest"))
        .select(*PAYMENT_KEY, "first_run_date", "latest.*")
    )
