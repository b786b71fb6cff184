"""Streaming ingestion of payment files and incremental updates of contract balances."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.streaming import StreamingQuery

from tillbook.functions.numbers import money_sum
from tillbook.jobs.payments import PaymentsJob
from tillbook.plans.payments.validation import valid_payments
from tillbook.sources.daily_files import stream_file_arrivals
from tillbook.sources.schemas import DATE, DOUBLE, LONG, TEXT, TIMESTAMP, build_schema
from tillbook.streaming.keyed_table import KeyedTable
from tillbook.streaming.runner import start


def ingest_on_arrival(
    job: PaymentsJob,
    checkpoint_dir: str,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Watch the landing directory and run the job for each new file's run date.

    The stream carries only run dates, so every file is validated as in a batch run, and an invalid
    file is reported without stopping the stream. Each run overwrites its dates, so a replay after a
    restart is idempotent. Files must be delivered atomically, by a rename.
    """

    def process_batch(arrivals: DataFrame, batch_id: int) -> None:
        # A zero-byte file triggers a batch but yields no rows, so it must be detected separately.
        job.run(
            {row.run_date for row in arrivals.distinct().collect()}
            | job.unreported_blanks()
        )

    return start(
        stream_file_arrivals(job.spark, job.landing, files_per_batch),
        process_batch,
        checkpoint_dir,
        interval,
    )


class BalanceStream:
    """Maintains ``contracts``: each contract's total of deduplicated payments.

    ``payments`` stores the earliest record of each payment, partitioned by payment week. If an even
    earlier record arrives late, the contract's total is adjusted by the difference.
    """

    def __init__(self, spark: SparkSession, out: str):
        payments_schema = build_schema(
            id_contrato=TEXT,
            data_pagamento=TIMESTAMP,
            n_rows=LONG,
            earliest=build_schema(run_date=DATE, row_id=LONG, valor_pago=DOUBLE),
        )
        contracts_schema = build_schema(
            id_contrato=TEXT,
            n_payments=LONG,
            n_repeats=LONG,
            total_paid=DOUBLE,
            last_payment=TIMESTAMP,
        )
        self._payments = KeyedTable(
            spark,
            f"{out}/payments",
            payments_schema,
            ("id_contrato", "data_pagamento"),
            {"n_rows": F.sum("n_rows"), "earliest": F.min("earliest")},
            part="unix_date(date(data_pagamento)) div 7",
        )
        aggs = {
            "n_payments": F.sum("n_payments"),
            "n_repeats": F.sum("n_repeats"),
            "total_paid": money_sum("total_paid"),
            "last_payment": F.max("last_payment"),
        }
        self._contracts = KeyedTable(
            spark, f"{out}/contracts", contracts_schema, ("id_contrato",), aggs
        )

    def start(
        self, raw_df: DataFrame, checkpoint_dir: str, interval: str | None = None
    ) -> StreamingQuery:
        """Start consuming raw payments. Run dates may arrive in any order, but each must be complete."""
        return start(raw_df.drop("observacao"), self._update, checkpoint_dir, interval)

    def result(self) -> DataFrame:
        """Return the contract balances as of the last batch."""
        return self._contracts.read()

    def _update(self, raw_df: DataFrame, batch_id: int) -> None:
        payments = valid_payments(raw_df).filter(col("id_contrato").isNotNull())
        payments = payments.withColumns(
            {"n_rows": lit(1), "earliest": struct("run_date", "row_id", "valor_pago")}
        )
        balance_deltas = self._payments.merge(batch_id, payments).selectExpr(
            "id_contrato",
            "sign AS n_payments",
            "sign * (n_rows - 1) AS n_repeats",
            "sign * earliest.valor_pago AS total_paid",
            "data_pagamento AS last_payment",
        )
        self._contracts.add(batch_id, balance_deltas)
