"""Write DataFrames to relational database tables over JDBC."""

from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, to_json

from tillbook.operators.validation import RejectedInput
from tillbook.sources.schemas import DATE, LONG, build_schema
from tillbook.sources.tables import create_local_dataframe
from tillbook.storage import get_java_class

_DAY_SUMMARY_SCHEMA = build_schema(run_date=DATE, n_rows=LONG, checksum=LONG)


@dataclass(frozen=True)
class JdbcTable:
    """A JDBC target. ``properties`` holds connection settings such as ``user`` and ``password``."""

    url: str
    table: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    batch_size: int = 10_000

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table over a single connection."""
        return spark.read.jdbc(self.url, self.table, properties=dict(self.properties))


def append_jdbc(df: DataFrame, target: JdbcTable, columns: Sequence[str]) -> None:
    """Insert the selected columns in batches over a bounded number of connections.

    Each connection commits independently, so a failed job can leave a partial write and a retry
    then inserts duplicates. Use :func:`replace_days` for idempotent loads.
    """
    _write(df.select(*columns), target, "append")


def replace_days(
    df: DataFrame,
    run_dates: Collection[date],
    target: JdbcTable,
    columns: Sequence[str],
) -> None:
    """Idempotently replace the table's rows for ``run_dates`` with ``df``.

    Executors write to ``<table>_stage`` in parallel. A single transaction then deletes the existing
    rows for those dates and inserts the staged rows. This relies on a ``run_date`` column, which is
    included if the table has to be created. Concurrent calls are not supported.

    If the table has no ``run_date`` column, rows cannot be replaced by date. Loaded dates are then
    tracked in ``<table>_days``; reloading one is a no-op, or raises if its rows have changed.
    """
    spark = df.sparkSession
    staging, load_log = (
        replace(target, table=f"{target.table}_{suffix}")
        for suffix in ("stage", "days")
    )
    # "ignore" mode creates missing tables and leaves existing ones unchanged.
    _write(create_local_dataframe(spark, [], _DAY_SUMMARY_SCHEMA), load_log, "ignore")
    _write(df.select(*columns, "run_date").filter(lit(False)), target, "ignore")

    checksum_expr = F.sum(F.hash(to_json(struct(*columns))))
    daily_stats = dict.fromkeys(run_dates, (0, 0))
    daily_stats |= {
        row[0]: row[1:]
        for row in df.groupBy("run_date").agg(F.count("*"), checksum_expr).collect()
    }
    for day, *loaded_stats in load_log.read(spark).collect():
        if day in daily_stats and daily_stats.pop(day) != tuple(loaded_stats):
            raise RejectedInput(
                f"The rows of {day} have changed, but {target.table} has no run_date for that day "
                "by which to replace them."
            )
    df = df.filter(col("run_date").isin(*daily_stats))
    _write(df.select(*columns, "run_date"), staging, "overwrite")

    dialects = get_java_class(spark, "org.apache.spark.sql.jdbc.JdbcDialects")
    quote = dialects.get(target.url).quoteIdentifier
    quoted_names = {name.lower(): quote(name) for name in target.read(spark).columns}
    insert_columns = [*columns, "run_date"] if "run_date" in quoted_names else columns
    insert_list = ", ".join(quoted_names[c.lower()] for c in insert_columns)
    select_list = ", ".join(map(quote, insert_columns))
    expected_count = sum(count for count, _ in daily_stats.values())

    with _transaction(spark, target) as statement:
        # A task that fails just after committing is retried and stages duplicate rows.
        if _count_rows(statement, staging.table) != expected_count:
            raise RuntimeError(
                f"{staging.table} should hold {expected_count} rows; run the job again."
            )
        for day, (count, checksum) in daily_stats.items():
            statement.executeUpdate(
                f"DELETE FROM {target.table} WHERE {quoted_names['run_date']} = {{d '{day}'}}"
                if "run_date" in quoted_names
                else f"INSERT INTO {load_log.table} VALUES ({{d '{day}'}}, {count}, {checksum})"
            )
        insert_sql = f"INSERT INTO {target.table} ({insert_list}) SELECT {select_list} FROM {staging.table}"
        statement.executeUpdate(insert_sql)


def _write(df: DataFrame, target: JdbcTable, mode: str) -> None:
    writer = df.write.options(
        batchsize=target.batch_size, numPartitions=target.connections
    )
    writer.jdbc(target.url, target.table, mode=mode, properties=dict(target.properties))


@contextmanager
def _transaction(spark: SparkSession, target: JdbcTable) -> Iterator:
    """Yield a JDBC statement, committing on success and rolling back on error."""
    properties = get_java_class(spark, "java.util.Properties")()
    for name, value in target.properties.items():
        properties.setProperty(name, value)
    connection = get_java_class(spark, "java.sql.DriverManager").getConnection(
        target.url, properties
    )
    connection.setAutoCommit(False)
    try:
        yield connection.createStatement()
        connection.commit()
    finally:
        connection.rollback()
        connection.close()


def _count_rows(statement, table: str) -> int:
    result = statement.executeQuery(f"SELECT COUNT(*) FROM {table}")
    result.next()
    return result.getLong(1)
