"""The daily payments job: validate each file and its rows, then load or archive it.

Files land in ``<landing>/run_date=YYYY-MM-DD/``. Small daily inputs are batched into one set of
Spark jobs. Every output is partitioned by run date, so a rerun overwrites only its own partitions:

- ``validated``: CSV files with a header, containing all rows with their failure reasons and status.
- ``regua_cobranca``: the collections table, loaded from weekday files.
- ``archive``: the raw text of weekend files.
- ``runs``: the validation result of the latest file and the stored row counts for each run date.
  If that file was rejected, any rows from an earlier file are retained and flagged by
  ``kept_earlier``. ``runs`` is written last, so it lists only completed run dates.
"""

import logging
from collections import defaultdict
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial
from itertools import groupby

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit
from pyspark.sql.types import BooleanType, MapType

from tillbook.functions.columns import quoted
from tillbook.functions.numbers import money_sum
from tillbook.functions.text import marker_to_null
from tillbook.operators.validation import (
    REASONS,
    STATUS,
    VALID,
    RejectedInput,
    validation_summary,
)
from tillbook.plans.payments.files import (
    ARCHIVE,
    EMPTY,
    MISSING_COLUMNS,
    OK,
    SATURDAY,
    SURPLUS_FIELDS,
    judge_files,
    route_by_weekday,
)
from tillbook.plans.payments.validation import validate_payments
from tillbook.session import run_concurrently
from tillbook.sources.csv_files import Header
from tillbook.sources.daily_files import (
    ROWS_PER_DAY,
    DailyFile,
    list_daily_files,
    list_days,
    read_daily_files,
    read_payments_csv,
    get_common_headers,
    deduplicate_column_names,
    write_daily_files,
)
from tillbook.sources.jdbc import JdbcTable, replace_days
from tillbook.sources.schemas import (
    DATE,
    LONG,
    PAYMENT_COLUMNS,
    PAYMENTS_SCHEMA,
    TEXT,
    extend_schema,
    build_schema,
)
from tillbook.sources.tables import Table, create_local_dataframe
from tillbook.storage import size_in_bytes, temporary_scratch

log = logging.getLogger(__name__)

COLLECTIONS_TABLE = "regua_cobranca"

_PARTITION_COLUMNS = ("run_date",)
_ARCHIVE_SCHEMA = build_schema(
    run_date=DATE,
    **dict.fromkeys(PAYMENT_COLUMNS, TEXT),
    extra=MapType(TEXT, TEXT),
    row_id=LONG,
)
_FILE_CHECKS_SCHEMA = build_schema(
    run_date=DATE, n_rows=LONG, outcome=TEXT, missing=TEXT, route=TEXT
)
_RUNS_SCHEMA = extend_schema(
    _FILE_CHECKS_SCHEMA, n_valid=LONG, n_pending=LONG, kept_earlier=BooleanType()
)
_RESERVED_COLUMNS = (*PAYMENT_COLUMNS, REASONS, STATUS, "row_id", "run_date")

# Row counts per run date, grouped by the extra columns in that date's files.
DayCountsByLayout = dict[tuple[str, ...], dict[date, int]]


@dataclass(frozen=True)
class PaymentsJob:
    """The payments job and its outputs under ``out``.

    If ``database`` is set, weekday rows are written there instead of to the Parquet table.
    Pending rows are also loaded unless ``only_valid`` is set. Run dates are batched up to
    ``batch_bytes``; a date exceeding that size gets its own batch. Each validated file has at
    most ``rows_per_file`` rows.
    """

    spark: SparkSession
    landing: str
    out: str
    database: JdbcTable | None = None
    only_valid: bool = False
    date_format: str | None = None
    batch_bytes: int = 4 * 2**30
    rows_per_file: int = 2_000_000

    def run(self, run_dates: Collection[date] | None = None) -> list[Row]:
        """Process the files for the run dates (all by default) and return their ``runs`` rows.

        A date that fails file validation is reported and writes no data, without blocking the
        others. Dates with no file are skipped.
        """
        files = list_daily_files(self.spark, self.landing, run_dates)
        return [
            run
            for batch in _batch_files(files, self.batch_bytes)
            for run in self._process(batch)
        ]

    def archive_weekends(self, run_dates: Collection[date] | None = None) -> list[Row]:
        """Validate and archive only the weekend files, and return their validation results."""
        run_dates = (
            list_days(self.spark, self.landing) if run_dates is None else run_dates
        )
        weekends = [day for day in run_dates if day.weekday() >= SATURDAY]
        with temporary_scratch(self.spark):
            files = list_daily_files(self.spark, self.landing, weekends)
            raw_df, file_checks = validate_files(self.spark, files)
            self.archive_raw(raw_df)
        return file_checks

    def run_day(self, run_date: date) -> Row:
        """Process one run date for a scheduler, raising if its file is missing or invalid."""
        runs = self.run([run_date])
        if not runs:
            raise FileNotFoundError(
                f"No payments file for {run_date} under {self.landing}."
            )
        if runs[0].outcome != OK:
            raise RejectedInput(describe_failure(runs[0]))
        return runs[0]

    def unreported_blanks(self) -> set[date]:
        """Return the run dates with a zero-byte landing directory and no entry in ``runs``."""
        unreported_dates = list_days(self.spark, self.landing) - list_days(
            self.spark, self._runs.path
        )
        return {
            d
            for d in unreported_dates
            if not size_in_bytes(self.spark, f"{self.landing}/run_date={d}")
        }

    def write_validated_csv(
        self,
        validated_df: DataFrame,
        row_counts: Mapping[date, int],
        extra_cols: Sequence[str],
    ) -> Header:
        """Overwrite the validated files for run dates that share the same extra columns.

        Reading a date's files in filename order preserves the source row order. Returns the
        header of the written files.
        """
        rows_per_partition = (
            sum(row_counts.values()) / self.spark.sparkContext.defaultParallelism
        )
        # Pack small run dates into a shared partition and split large ones across consecutive partitions.
        start_partitions = []
        partition_id = 0
        packed_rows = 0
        for day, count in row_counts.items():
            if packed_rows >= min(rows_per_partition, self.rows_per_file):
                partition_id, packed_rows = partition_id + 1, 0
            start_partitions.append(f"DATE '{day}', {partition_id}")
            partition_id = partition_id + (count - 1) // self.rows_per_file
            packed_rows = packed_rows + count
        offset_sql = f"pmod(row_id - 1, {ROWS_PER_DAY}) div {self.rows_per_file}"
        partition_expr = expr(
            f"int(map({', '.join(start_partitions)})[run_date] + {offset_sql})"
        )

        aliases = deduplicate_column_names(extra_cols, taken=_RESERVED_COLUMNS)
        partitioned_df = _filter_by_run_dates(validated_df, row_counts).repartitionById(
            partition_id + 1, partition_expr
        )
        sorted_df = partitioned_df.sortWithinPartitions("run_date", "row_id").select(
            "run_date",
            *PAYMENT_COLUMNS,
            *(
                marker_to_null(col("extra")[c]).alias(alias)
                for c, alias in zip(extra_cols, aliases)
            ),
            REASONS,
            STATUS,
        )
        output_df = sorted_df.withColumn(
            "data_pagamento", col("data_pagamento").cast(TEXT)
        )
        write_daily_files(output_df, f"{self.out}/validated")
        return Header(tuple(sorted_df.columns[1:]))

    def validated(
        self,
        run_dates: Collection[date] | None = None,
        extra_cols: Sequence[str] = (),
        headers: Mapping[date, Header] | None = None,
    ) -> DataFrame:
        """Read the validated files, cast to the payments schema, with any requested extra columns."""
        files = list_daily_files(
            self.spark, f"{self.out}/validated", run_dates, headers
        )
        csv_df = read_daily_files(
            self.spark, files, [*PAYMENT_COLUMNS, *extra_cols, REASONS, STATUS]
        )
        return csv_df.select(
            "run_date",
            *(col(field.name).cast(field.dataType) for field in PAYMENTS_SCHEMA),
            *map(quoted, extra_cols),
            coalesce(REASONS, lit("")).alias(REASONS),
            STATUS,
        )

    def load(self, validated_df: DataFrame, run_dates: Collection[date]) -> None:
        """Load the rows for weekday run dates, overwriting any previous load of those dates."""
        weekdays = {day for day in run_dates if day.weekday() < SATURDAY}
        weekday_df = _filter_by_run_dates(validated_df, weekdays)
        if self.only_valid:
            weekday_df = weekday_df.filter(col(STATUS) == VALID)
        if self.database:
            replace_days(weekday_df, weekdays, self.database, PAYMENT_COLUMNS)
            return
        table = collections_table(self.spark, self.out)
        table.replace_partitions(weekday_df)
        if self.only_valid:
            loaded_dates = {
                row.run_date
                for row in weekday_df.select("run_date").distinct().collect()
            }
            table.empty_partitions(map(str, weekdays - loaded_dates))

    def archive_raw(self, raw_df: DataFrame) -> None:
        """Write the raw rows to the archive unchanged."""
        self._archive.replace_partitions(raw_df)

    def collections(self) -> DataFrame:
        """Read the Parquet collections table, including each row's run date."""
        return collections_table(self.spark, self.out).read_or_empty()

    def archive(self, extra_cols: Sequence[str] = ()) -> DataFrame:
        """Read the archived rows, extracting the requested columns from the ``extra`` map."""
        return self._archive.read_or_empty().withColumns(
            {c: col("extra")[c] for c in extra_cols}
        )

    def runs(self) -> DataFrame:
        """Return the validation result and row counts for every processed run date."""
        return self._runs.read_or_empty()

    def reconcile(self, *additional_cols: str) -> DataFrame:
        """Compare the counts in ``runs`` with the Parquet outputs for each date with stored rows.

        ``additional_cols`` can include any column of ``runs``, or ``amount_loaded``.
        """
        stored_runs = route_by_weekday(
            self.runs().filter((col("outcome") == OK) | col("kept_earlier"))
        )
        amount = money_sum("valor_pago").alias("amount_loaded")
        loaded_totals = (
            self.collections()
            .groupBy("run_date")
            .agg(F.count("*").alias("n_loaded"), amount)
        )
        archived_counts = (
            self.archive().groupBy("run_date").agg(F.count("*").alias("n_archived"))
        )
        return (
            stored_runs.join(loaded_totals, "run_date", "left")
            .join(archived_counts, "run_date", "left")
            .fillna(0, ["n_loaded", "n_archived"])
            .select(
                "run_date",
                "route",
                "n_valid",
                "n_pending",
                "n_loaded",
                "n_archived",
                *additional_cols,
            )
        )

    def stored_days(self) -> DataFrame:
        """Return the :meth:`reconcile` counts with each date's latest outcome and amount loaded."""
        metric_cols = "n_valid", "n_pending", "n_loaded", "n_archived", "amount_loaded"
        reconciled_df = self.reconcile("outcome", "amount_loaded")
        return reconciled_df.select(
            "run_date", col("outcome").alias("last_outcome"), *metric_cols
        )

    def _process(self, files: Sequence[DailyFile]) -> list[Row]:
        with temporary_scratch(self.spark):
            raw_df, file_checks = validate_files(self.spark, files)
            accepted_counts = {
                check.run_date: check.n_rows
                for check in file_checks
                if check.outcome == OK
            }
            weekend_df = _filter_by_run_dates(
                raw_df,
                [check.run_date for check in file_checks if check.route == ARCHIVE],
            )
            validate_task = partial(
                self._validate,
                raw_df,
                _group_days_by_extra_columns(files, accepted_counts),
            )
            headers, _ = run_concurrently(
                self.spark, [validate_task, partial(self.archive_raw, weekend_df)]
            )

        stored_df = self.validated(
            [check.run_date for check in file_checks], headers=headers
        ).persist()
        try:
            count_task = validation_summary(stored_df, _PARTITION_COLUMNS).collect
            counts, _ = run_concurrently(
                self.spark, [count_task, partial(self.load, stored_df, accepted_counts)]
            )
        finally:
            stored_df.unpersist()
        return self._report(file_checks, counts)

    def _validate(
        self, raw_df: DataFrame, layouts: DayCountsByLayout
    ) -> dict[date, Header]:
        validated_df = validate_payments(raw_df, date_format=self.date_format)
        write_tasks = [
            partial(self.write_validated_csv, validated_df, counts, cols)
            for cols, counts in layouts.items()
        ]
        headers = run_concurrently(self.spark, write_tasks)
        return {
            day: header
            for header, run_dates in zip(headers, layouts.values())
            for day in run_dates
        }

    def _report(self, file_checks: list[Row], counts: list[Row]) -> list[Row]:
        counts_by_date = {row.run_date: (row.valid, row.pending) for row in counts}
        retained_dates = counts_by_date.keys() - {
            check.run_date for check in file_checks if check.outcome == OK
        }
        for row in sorted(counts):
            if row.run_date in retained_dates:
                log.warning(
                    "%s: the %d rows of an earlier file are kept.",
                    row.run_date,
                    row.total,
                )
            else:
                log.info("%s: %d rows, %d valid, %d pending", *row)
        make_run = Row(*_RUNS_SCHEMA.names)
        runs = [
            make_run(
                *c,
                *counts_by_date.get(c.run_date, (0, 0)),
                c.run_date in retained_dates,
            )
            for c in file_checks
        ]
        self._runs.replace_partitions(
            create_local_dataframe(self.spark, runs, _RUNS_SCHEMA)
        )
        return runs

    @property
    def _archive(self) -> Table:
        return Table(
            self.spark, f"{self.out}/archive", _ARCHIVE_SCHEMA, _PARTITION_COLUMNS
        )

    @property
    def _runs(self) -> Table:
        return Table(self.spark, f"{self.out}/runs", _RUNS_SCHEMA, _PARTITION_COLUMNS)


def collections_table(spark: SparkSession, out: str) -> Table:
    """Return the Parquet collections table under an output directory."""
    return Table(
        spark,
        f"{out}/{COLLECTIONS_TABLE}",
        extend_schema(PAYMENTS_SCHEMA, run_date=DATE),
        _PARTITION_COLUMNS,
    )


def validate_files(
    spark: SparkSession, files: Sequence[DailyFile]
) -> tuple[DataFrame, list[Row]]:
    """Return the rows for run dates that pass file validation, and the result for every date."""
    raw_df, counts = read_payments_csv(spark, files)
    file_checks = sorted(
        judge_files(get_common_headers(spark, files), counts).collect()
    )
    for check in file_checks:
        if check.outcome != OK:
            log.warning(describe_failure(check))
    return (
        _filter_by_run_dates(
            raw_df, [check.run_date for check in file_checks if check.outcome == OK]
        ),
        file_checks,
    )


def describe_failure(run: Row) -> str:
    """Build the error message for a ``runs`` row whose file was rejected."""
    messages = {
        EMPTY: "is empty",
        MISSING_COLUMNS: f"lacks the columns {run.missing}",
        SURPLUS_FIELDS: "has rows with more fields than its header",
    }
    return f"The payments file of {run.run_date} {messages[run.outcome]}."


def _batch_files(
    files: Sequence[DailyFile], max_bytes: int
) -> Iterator[list[DailyFile]]:
    """Batch files by size without splitting a run date. ``files`` must be sorted by run date."""
    batch: list[DailyFile] = []
    for _, group in groupby(files, lambda file: file.run_date):
        day_files = list(group)
        if batch and sum(file.size for file in batch + day_files) > max_bytes:
            yield batch
            batch = []
        batch = batch + day_files
    if batch:
        yield batch


def _filter_by_run_dates(df: DataFrame, run_dates: Collection[date]) -> DataFrame:
    date_literals = ", ".join(f"DATE '{day}'" for day in run_dates)
    return df.filter(f"run_date IN ({date_literals})" if run_dates else "false")


def _group_days_by_extra_columns(
    files: Sequence[DailyFile], row_counts: Mapping[date, int]
) -> DayCountsByLayout:
    extra_cols_by_date = defaultdict(set)
    for file in files:
        extra_cols_by_date[file.run_date] |= set(file.header.names) - set(
            PAYMENT_COLUMNS
        )
    counts_by_layout = defaultdict(dict)
    for day, count in row_counts.items():
        counts_by_layout[tuple(sorted(extra_cols_by_date[day]))][day] = count
    return counts_by_layout
