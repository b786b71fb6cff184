"""A payments ledger, deduplicated across deliveries.

``ledger`` is partitioned by payment month, which is part of the payment key, so a daily upsert
rewrites only the few affected partitions. ``quarantine`` stores pending rows by run date, with
their failure reasons and the raw text that could not be parsed.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, year

from tillbook.functions.dates import month_label
from tillbook.functions.text import digits
from tillbook.jobs.payments import validate_files
from tillbook.operators.validation import REASONS, STATUS, VALID
from tillbook.plans.payments.repeats import as_ledger_entries, combine_ledger_entries
from tillbook.plans.payments.validation import validate_payments
from tillbook.session import run_concurrently
from tillbook.sources.daily_files import list_daily_files
from tillbook.sources.schemas import (
    DATE,
    DOUBLE,
    LONG,
    PAYMENTS_SCHEMA,
    TEXT,
    TIMESTAMP,
    extend_schema,
    build_schema,
)
from tillbook.sources.tables import Table
from tillbook.storage import materialize, temporary_scratch

_LEDGER_SCHEMA = build_schema(
    cpf=TEXT,
    id_contrato=TEXT,
    data_pagamento=TIMESTAMP,
    data_vencimento=TEXT,
    valor_pago=DOUBLE,
    first_run_date=DATE,
    last_run_date=DATE,
)
_RAW_TEXT_COLUMNS = {
    "data_pagamento_text": "data_pagamento",
    "valor_pago_text": "valor_pago",
}
_QUARANTINE_SCHEMA = extend_schema(
    PAYMENTS_SCHEMA,
    **dict.fromkeys([*_RAW_TEXT_COLUMNS, REASONS], TEXT),
    row_id=LONG,
    run_date=DATE,
)


class Ledger:
    """The ledger and quarantine tables under one output directory."""

    def __init__(self, spark: SparkSession, out: str, date_format: str | None = None):
        self.spark, self.date_format = spark, date_format
        storage_schema = extend_schema(_LEDGER_SCHEMA, last_row_id=LONG, month=TEXT)
        self._entries = Table(spark, f"{out}/ledger", storage_schema, ("month",))
        self._quarantine = Table(
            spark, f"{out}/quarantine", _QUARANTINE_SCHEMA, ("run_date",)
        )

    def entries(self) -> DataFrame:
        """Return one row per payment, with the values from its latest delivery."""
        return self._entries.read_or_empty().select(*_LEDGER_SCHEMA.names)

    def quarantine(self) -> DataFrame:
        """Return the pending rows for all merged run dates."""
        return self._quarantine.read_or_empty()

    def merge_files(
        self, landing: str, run_dates: Collection[date] | None = None
    ) -> None:
        """Merge the landed CSV files for the run dates, skipping those that fail file validation."""
        files = list_daily_files(self.spark, landing, run_dates)
        with temporary_scratch(self.spark):
            raw_df, _ = validate_files(self.spark, files)
            self.merge(raw_df)

    def merge(self, raw_df: DataFrame) -> None:
        """Upsert complete daily batches. Run dates can be merged in any order and replayed."""
        self._entries.recover()
        with temporary_scratch(self.spark):
            source_df = raw_df.withColumns(
                {alias: col(name) for alias, name in _RAW_TEXT_COLUMNS.items()}
            )
            validated_df = validate_payments(source_df, date_format=self.date_format)
            validated_df = materialize(
                validated_df.select(*_QUARANTINE_SCHEMA.names, STATUS), "validated"
            )
            is_valid = col(STATUS) == VALID
            pending_df = validated_df.filter(~is_valid).hint("rebalance", "run_date")
            daily_validity = (
                validated_df.groupBy("run_date").agg(bool_and(is_valid)).collect()
            )
            self._quarantine.empty_partitions(
                str(day) for day, all_valid in daily_validity if all_valid
            )
            run_concurrently(
                self.spark,
                [
                    lambda: self._merge_valid(validated_df.filter(is_valid)),
                    lambda: self._quarantine.replace_partitions(pending_df),
                ],
            )

    def _merge_valid(self, valid_df: DataFrame) -> None:
        month = month_label(year("data_pagamento"), F.month("data_pagamento"))
        entries = as_ledger_entries(valid_df.withColumn("cpf", digits("cpf_cliente")))
        write = self._entries.replace_partitions
        if self._entries.exists():
            affected_months = [
                row[0] for row in entries.select(month).distinct().collect()
            ]
            existing_df = self._entries.read().filter(
                col("month").isin(affected_months)
            )
            entries = entries.unionByName(existing_df.drop("month"))
            write = self._entries.rewrite_partitions
        write(combine_ledger_entries(entries).withColumn("month", month))
