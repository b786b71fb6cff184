"""File-level delivery checks, validation and routing for daily payment files."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    bool_and,
    broadcast,
    coalesce,
    col,
    explode,
    lag,
    lit,
    sequence,
    size,
    struct,
    weekday,
    when,
    zeroifnull,
)

from tillbook.sources.schemas import PAYMENT_COLUMNS

# File routes: load into the collections table on weekdays, archive on weekends.
LOAD, ARCHIVE = "carregar_banco", "arquivar_log"
# Validation outcomes for a daily file, in evaluation order.
ABSENT = "absent"
EMPTY = "empty"
MISSING_COLUMNS = "missing_columns"
SURPLUS_FIELDS, OK = "surplus_fields", "ok"
# The first day of the weekend, with Monday as 0.
SATURDAY = 5


def is_weekday(date_col: str = "run_date") -> Column:
    """Return true for Monday to Friday, including holidays."""
    return weekday(date_col) < SATURDAY


def route_by_weekday(df: DataFrame, date_col: str = "run_date") -> DataFrame:
    """Add ``route`` based on the file's run date rather than the payment date."""
    return df.withColumn("route", when(is_weekday(date_col), LOAD).otherwise(ARCHIVE))


def run_date_range(df: DataFrame) -> tuple[date, date]:
    """Return the earliest and latest ``run_date``; both are 1970-01-01 if there are no rows."""
    min_date, max_date = df.agg(F.min("run_date"), F.max("run_date")).first()
    return min_date or date(1970, 1, 1), max_date or date(1970, 1, 1)


def last_run_date(df: DataFrame) -> date:
    """Return the end date of :func:`run_date_range`."""
    return run_date_range(df)[1]


def judge_files(files_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Return the validation outcome for each file in ``files_df`` (``run_date``, ``header``).

    For each day with rows, ``counts_df`` holds the row ``count`` and a ``surplus`` flag, set if any
    row has extra fields, which fails the file. In the result, ``missing`` lists the missing
    columns, and only files that pass have a ``route``.
    """
    return _with_file_outcome(files_df.withColumn("delivered", lit(True)), counts_df)


def validate_daily_files(files_df: DataFrame, payments_df: DataFrame) -> DataFrame:
    """Return :func:`judge_files` outcomes for each calendar day from the first file to the last."""
    calendar_df = files_df.agg(
        sequence(F.min("run_date"), F.max("run_date")).alias("days")
    ).select(explode("days").alias("run_date"))
    delivered_df = files_df.withColumn("delivered", lit(True))
    counts_df = (
        payments_df.groupBy("run_date").count().withColumn("surplus", lit(False))
    )
    return _with_file_outcome(
        calendar_df.join(delivered_df, "run_date", "left"), counts_df
    )


def _with_file_outcome(days_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    missing_cols = array_except(
        lit(sorted(PAYMENT_COLUMNS)), coalesce("header", array())
    )
    outcome = (
        when(col("delivered").isNull(), ABSENT)
        .when(col("count").isNull(), EMPTY)
        .when(size(missing_cols) > 0, MISSING_COLUMNS)
        .when(col("surplus"), SURPLUS_FIELDS)
        .otherwise(OK)
    )
    return route_by_weekday(days_df.join(counts_df, "run_date", "left")).select(
        "run_date",
        zeroifnull("count").alias("n_rows"),
        outcome.alias("outcome"),
        when(outcome == MISSING_COLUMNS, array_join(missing_cols, ",")).alias(
            "missing"
        ),
        when(outcome == OK, col("route")).alias("route"),
    )


def filter_to_valid_files(files_df: DataFrame, payments_df: DataFrame) -> DataFrame:
    """Keep the rows whose file was delivered with all required columns."""
    has_all_cols = size(array_except(lit(list(PAYMENT_COLUMNS)), "header")) == 0
    # Safe to broadcast: there is at most one file per calendar day.
    return payments_df.join(
        broadcast(files_df.filter(has_all_cols).select("run_date")),
        "run_date",
        "left_semi",
    )


def resent_files(raw_df: DataFrame) -> DataFrame:
    """Measure each daily file's overlap with the previous delivery, comparing rows as raw text.

    Identical rows are counted per day first, which keeps each row's window partition small.
    """
    data_cols = [name for name in raw_df.columns if name not in ("row_id", "run_date")]
    row_window = Window.partitionBy(*data_cols).orderBy("run_date")
    date_window = Window.orderBy("run_date")
    row_count = col("count")
    last_seen_df = (
        raw_df.groupBy(*data_cols, "run_date")
        .count()
        .withColumns(
            {
                "last_seen": lag("run_date").over(row_window),
                "same_copies": lag(row_count).over(row_window) == row_count,
            }
        )
        .groupBy("run_date", "last_seen")
        .agg(F.sum(row_count).alias("n"), bool_and("same_copies").alias("same_copies"))
    )
    # If any row appeared in the previous delivery, the maximum last_seen is that delivery's date.
    has_overlap = col("latest.last_seen") == col("previous_run_date")
    overlap_count = when(has_overlap, col("latest.n")).otherwise(0)
    is_same_size = col("n_rows") == lag("n_rows").over(date_window)
    return (
        last_seen_df.groupBy("run_date")
        .agg(
            F.sum("n").alias("n_rows"),
            F.max(struct("last_seen", "n", "same_copies")).alias("latest"),
        )
        .withColumn("previous_run_date", lag("run_date").over(date_window))
        .select(
            "run_date",
            "previous_run_date",
            "n_rows",
            overlap_count.alias("n_seen_before"),
            (
                (overlap_count == col("n_rows"))
                & is_same_size
                & col("latest.same_copies")
            ).alias("is_resent"),
        )
    )
