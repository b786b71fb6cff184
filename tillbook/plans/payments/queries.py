"""Payment queries that read directly from a directory of raw Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.plans.payments import (
    contracts,
    files,
    recovery,
    repeats,
    schedule,
    validation,
)
from tillbook.sources.tables import read_raw


def _read_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "raw_payments")


def _read_payment_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "payment_files")


def _read_valid_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.valid_payments(_read_payments(spark, data_dir))


def payments_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every payment row, marked valid or pending, with all its failure reasons."""
    return validation.validate_payments(_read_payments(spark, data_dir))


def payments_validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of valid and pending payments and of each failure reason."""
    return validation.daily_summary(_read_payments(spark, data_dir))


def payments_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically sample ten valid and ten pending payments per day for manual audit."""
    return validation.audit_sample(payments_validate(spark, data_dir))


def payments_recoverable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pending rows that become valid after normalizing date, amount and CPF formats."""
    return recovery.recoverable_payments(_read_payments(spark, data_dir))


def payment_file_gates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each calendar day's file was delivered and valid, and its route."""
    return files.validate_daily_files(
        _read_payment_files(spark, data_dir), _read_payments(spark, data_dir)
    )


def payments_resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each daily file's overlap with the previous delivery."""
    return files.resent_files(_read_payments(spark, data_dir))


def payments_cross_day_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid payments that were already delivered on an earlier day."""
    return repeats.cross_day_duplicates(_read_valid_payments(spark, data_dir))


def payments_never_loaded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid payments that appear only in weekend files."""
    return repeats.weekend_only_payments(
        _read_payments(spark, data_dir), _read_payment_files(spark, data_dir)
    )


def payments_lateness_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payments by due month and lateness band."""
    return contracts.lateness_aging(_read_valid_payments(spark, data_dir))


def payments_roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month contract transitions between lateness bands."""
    date_range = files.run_date_range(_read_payments(spark, data_dir))
    return contracts.roll_rates(_read_valid_payments(spark, data_dir), *date_range)


def contract_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contract's payments, numbered chronologically, with a running total."""
    return contracts.contract_statement(_read_valid_payments(spark, data_dir))


def contract_missed_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutive monthly instalments for which a contract has no valid payment."""
    return contracts.contract_missed_months(_read_valid_payments(spark, data_dir))


def contracts_overdue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contracts whose next instalment is overdue, with flags to review before collection."""
    raw_df = _read_payments(spark, data_dir)
    schedule_df = read_raw(spark, data_dir, "contract_schedule")
    return contracts.overdue_contracts(raw_df, schedule_df, files.last_run_date(raw_df))


def instalment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report settled, partially paid, overpaid and unpaid instalments, and unmatched payments."""
    ledger_df = repeats.combine_ledger_entries(
        repeats.as_ledger_entries(_read_valid_payments(spark, data_dir))
    )
    as_of = _read_payments(spark, data_dir).agg(F.max("run_date")).first()[0]
    schedule_df = read_raw(spark, data_dir, "contract_schedule")
    return schedule.reconcile_instalments(schedule_df, ledger_df, as_of)


def payer_contract_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group contracts that are connected through shared payers."""
    return contracts.payer_contract_groups(_read_payments(spark, data_dir))
