"""Contract reports for collections: aging, statements, missed months and shared payers.

``valid_df`` is the output of ``valid_payments``. Results are not rounded.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    lag,
    lit,
    regexp_substr,
    struct,
    to_date,
    upper,
    when,
)

from tillbook.functions.columns import all_not_null
from tillbook.functions.dates import (
    month_index_label,
    month_index_from_date,
    parse_date,
)
from tillbook.functions.numbers import money_sum, safe_divide
from tillbook.functions.text import digits, marker_to_null
from tillbook.operators.graph import with_component_aggregates
from tillbook.operators.joins import Lookup
from tillbook.operators.ordered import scan_groups
from tillbook.operators.ranking import last_per_group
from tillbook.operators.validation import PENDING, STATUS
from tillbook.plans.payments.validation import (
    CPF_DIGITS,
    valid_payments,
    validate_payments,
)
from tillbook.storage import materialize

# Lateness bands with their inclusive upper bounds in days, and the final open-ended band.
LATENESS_BANDS = {"on_time": 0, "1_7": 7, "8_30": 30, "31_60": 60}
LAST_BAND = "over_60"
# Placeholder band for an instalment with no payment.
UNPAID = "unpaid"


def days_late() -> Column:
    """Return the calendar days from the due date to the payment date; negative if paid early."""
    return datediff(to_date("data_pagamento"), "due_date")


def lateness_band(days: Column) -> Column:
    """Map a number of days late to its lateness band."""
    bands = (when(days <= max_days, band) for band, max_days in LATENESS_BANDS.items())
    return coalesce(*bands, lit(LAST_BAND))


def _instalment_payments(valid_df: DataFrame) -> DataFrame:
    """Filter to payments with a contract id, a due date and a positive amount."""
    return valid_df.filter(
        all_not_null("id_contrato", "due_date") & (col("valor_pago") > 0)
    )


def lateness_aging(valid_df: DataFrame) -> DataFrame:
    """Aggregate payment counts, contract counts and amounts by due month and lateness band."""
    month_total = money_sum("amount", Window.partitionBy("due_month"))
    return (
        valid_df.filter(col("due_date").isNotNull())
        .groupBy(
            month_index_from_date("due_date").alias("due_month"),
            lateness_band(days_late()).alias("band"),
        )
        .agg(
            count("*").alias("n_payments"),
            count_distinct("id_contrato").alias("n_contracts"),
            money_sum("valor_pago").alias("amount"),
        )
        .withColumn("amount_share", safe_divide("amount", month_total))
        .withColumn("due_month", month_index_label("due_month"))
    )


def contract_statement(valid_df: DataFrame) -> DataFrame:
    """Number each contract's payments, adding a running total and days since the previous payment.

    Rows with the same contract and payment timestamp are deduplicated to the latest delivery.
    """
    dedup_keys = ["id_contrato", "data_pagamento"]
    payments_df = last_per_group(
        valid_df.filter(col("id_contrato").isNotNull()),
        dedup_keys,
        ["run_date", "row_id"],
    )
    statement_df = scan_groups(
        payments_df.select(*dedup_keys, "valor_pago"),
        by=["id_contrato"],
        order=["data_pagamento"],
        number="payment_no",
        running={"paid_to_date": "valor_pago"},
        previous={"paid_before": "data_pagamento"},
    )
    gap_days = datediff(to_date("data_pagamento"), to_date("paid_before"))
    return statement_df.withColumn("days_since_previous", gap_days).drop("paid_before")


def contract_missed_months(valid_df: DataFrame) -> DataFrame:
    """Find gaps of consecutive unpaid due months between two paid months of a contract."""
    month = col("month")
    prev_month = col("earlier")
    return (
        _instalment_payments(valid_df)
        .select("id_contrato", month_index_from_date("due_date").alias("month"))
        .distinct()
        .withColumn(
            "earlier", lag(month).over(Window.partitionBy("id_contrato").orderBy(month))
        )
        .filter(month - prev_month > 1)
        .select(
            "id_contrato",
            month_index_label(prev_month + 1).alias("first_month"),
            month_index_label(month - 1).alias("last_month"),
            (month - prev_month - 1).alias("n_months"),
        )
    )


def roll_rates(valid_df: DataFrame, since: date, as_of: date) -> DataFrame:
    """Compute month-over-month contract transitions between lateness bands.

    An instalment takes the band of its least late payment. ``share`` is relative to the contracts
    in ``band`` in ``due_month``. The files only cover outcomes for instalments due in
    ``[since, as_of)``, so transitions to any other instalment are excluded, whether paid or not.
    """
    next_month_window = (
        Window.partitionBy("id_contrato").orderBy("due_month").rangeBetween(1, 1)
    )
    band_total = F.sum("n_contracts").over(Window.partitionBy("due_month", "band"))
    return (
        _instalment_payments(valid_df)
        .groupBy("id_contrato", month_index_from_date("due_date").alias("due_month"))
        .agg(
            lateness_band(F.min(days_late())).alias("band"),
            add_months(F.max("due_date"), 1).alias("next_due"),
        )
        .withColumn(
            "next_band", coalesce(F.max("band").over(next_month_window), lit(UNPAID))
        )
        .filter((col("next_due") >= since) & (col("next_due") < as_of))
        .groupBy("due_month", "band", "next_band")
        .agg(count("*").alias("n_contracts"))
        .withColumn("share", safe_divide("n_contracts", band_total))
        .withColumn("due_month", month_index_label("due_month"))
    )


def next_instalments(valid_df: DataFrame, as_of: date) -> DataFrame:
    """Return each contract's next ``due_date``, based on the files delivered up to ``as_of``.

    The date is one month after the latest paid instalment, whose payer and amount are included.
    """
    latest = F.max(struct("due_date", "run_date", "row_id", "cpf", "valor_pago"))
    return (
        _instalment_payments(valid_df.filter(col("run_date") <= as_of))
        .groupBy("id_contrato")
        .agg(
            latest["cpf"].alias("cpf"),
            latest["valor_pago"].alias("last_amount"),
            add_months(latest["due_date"], 1).alias("due_date"),
        )
    )


def overdue_contracts(
    raw_df: DataFrame, schedule_df: DataFrame, as_of: date
) -> DataFrame:
    """Return the contracts whose next instalment was due before ``as_of``.

    Three flags mark contracts to review before collection. ``has_pending_payment``: a payment for
    that month's instalment was received but is pending. ``has_current_twin``: a contract whose id
    differs only by case is not overdue. ``has_ended``: the scheduled end precedes the due date.
    """
    days_overdue = datediff(lit(as_of), "next_due")
    due_month = month_index_from_date("next_due")
    pending_df = (
        validate_payments(raw_df.filter(col("run_date") <= as_of))
        .filter(col(STATUS) == PENDING)
        .groupBy(
            "id_contrato",
            month_index_from_date(parse_date("data_vencimento")).alias("month"),
        )
        .agg(count("*").alias("n_pending"))
    )
    end_dates_df = schedule_df.groupBy("id_contrato").agg(
        F.min("data_fim").alias("end")
    )
    next_due_df = next_instalments(valid_payments(raw_df), as_of).withColumnRenamed(
        "due_date", "next_due"
    )
    return (
        next_due_df.withColumn(
            "least", F.min(days_overdue).over(Window.partitionBy(upper("id_contrato")))
        )
        .filter(days_overdue > 0)
        .withColumn("month", due_month)
        .join(pending_df, ["id_contrato", "month"], "left")
        .join(end_dates_df, "id_contrato", "left")
        .select(
            *next_due_df.columns,
            days_overdue.alias("days_overdue"),
            lateness_band(days_overdue).alias("band"),
            col("n_pending").isNotNull().alias("has_pending_payment"),
            (col("least") <= 0).alias("has_current_twin"),
            (col("end") < col("next_due")).eqNullSafe(True).alias("has_ended"),
        )
    )


def payer_contract_groups(raw_df: DataFrame) -> DataFrame:
    """Group contracts into connected components by shared payer, one per collection case.

    Both valid and invalid rows are used. A CPF of one repeated digit is a placeholder and creates
    no edges. Each payer's contracts are linked to a hub, the one with the lowest id, so the edge
    count grows linearly rather than quadratically.
    """
    cpf_pattern = rf"^(\d)(?!\1*\z)\d{{{CPF_DIGITS - 1}}}\z"
    payers_df = raw_df.select(
        marker_to_null("id_contrato").alias("id_contrato"),
        regexp_substr(digits("cpf_cliente"), lit(cpf_pattern)).alias("payer"),
    )
    payers_df = materialize(
        payers_df.filter(col("id_contrato").isNotNull()).distinct(), "payers"
    )
    hub_lookup = Lookup(
        payers_df.dropna().groupBy("payer").agg(F.min("id_contrato").alias("hub"))
    )
    edges_df = (
        hub_lookup.join_to(payers_df, ["payer"])
        .select("hub", "id_contrato")
        .toDF("a", "b")
    )
    # Count each payer only at their hub contract so they are counted once per group.
    contracts_df = (
        payers_df.select("id_contrato", lit(0).alias("payers"))
        .union(hub_lookup.rows.select("hub", lit(1)))
        .groupBy("id_contrato")
        .agg(F.sum("payers").alias("payers"))
    )
    return with_component_aggregates(
        contracts_df,
        "id_contrato",
        edges_df,
        group_id=F.min("id_contrato"),
        n_contracts=count("*"),
        n_payers=F.sum("payers"),
    ).drop("payers")
