"""The command line: one command per job, for a scheduler or a person to call."""

import argparse
import logging
import os
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tillbook.catalog import QUERIES
from tillbook.jobs.ledger import Ledger
from tillbook.jobs.payments import COLLECTIONS_TABLE, PaymentsJob, describe_failure
from tillbook.jobs.sales import SalesStore, load_sales, load_targets, run_sales
from tillbook.jobs.users import UserStore, run_users
from tillbook.jobs.views import summarize_published_tables, register_views
from tillbook.models.saved import MODELS
from tillbook.operators.validation import RejectedInput
from tillbook.plans.payments.files import OK
from tillbook.plans.sales.rules import DEFAULT_PERIOD, ReportPeriod
from tillbook.session import build_session
from tillbook.sources.csv_files import ExportFormat, read_sales_csv
from tillbook.sources.jdbc import JdbcTable
from tillbook.sources.paged_api import HttpPages, read_paged_json
from tillbook.sources.pages import read_page_files
from tillbook.sources.schemas import USER_PAGES_SCHEMA
from tillbook.sources.tables import Table, read_raw, overwrite_table
from tillbook.streaming.payments import BalanceStream, ingest_on_arrival
from tillbook.streaming.runner import stream_raw
from tillbook.streaming.sales import CustomerOrdersStream, FeedbackStream, RevenueStream
from tillbook.streaming.users import IndicatorStream

log = logging.getLogger(__name__)

Options = argparse.Namespace
AddCommand = Callable[..., argparse.ArgumentParser]

# Each stream with the raw table that it follows and any that it reads as they are.
STREAMS = {
    "revenue": (RevenueStream, "raw_sales", "raw_targets"),
    "feedback": (FeedbackStream, "raw_sales"),
    "customer-orders": (CustomerOrdersStream, "raw_sales"),
    "contract-balances": (BalanceStream, "raw_payments"),
    "indicators": (IndicatorStream, "user_pages"),
}
# The environment variables that hold the database login, which has no place on a command line.
DB_CREDENTIAL_ENV_VARS = {
    "user": "TILLBOOK_DB_USER",
    "password": "TILLBOOK_DB_PASSWORD",
}

_PATH_HELP = {
    "sales": "the sales CSV file, or a folder of them",
    "targets": "the targets CSV file",
    "landing": "the folder whose run_date=YYYY-MM-DD subfolders hold the payment files",
    "data": "the folder of raw Parquet tables",
    "progress": "a shared folder in which the stream records how far it got",
    "model": "the folder of the saved model",
    "out": "the folder of the output tables",
}
_DATE_FORMAT_HELP = "a Spark pattern such as dd/MM/yyyy, accepted besides ISO dates"
_INTERVAL_HELP = 'keep watching at an interval such as "5 minutes"'


def sales_load(spark: SparkSession, options: Options) -> None:
    """Replace tables vendas and metas from their CSV files."""
    load_sales(
        spark,
        options.sales,
        options.targets,
        options.out,
        _build_export_format(options),
    )


def targets_load(spark: SparkSession, options: Options) -> None:
    """Replace table metas alone."""
    load_targets(spark, options.targets, options.out)


def sales_add(spark: SparkSession, options: Options) -> None:
    """Add one more export to table vendas."""
    sales = read_sales_csv(spark, options.sales, _build_export_format(options))
    SalesStore(spark, options.out).add_export(sales, options.name)


def sales_publish(spark: SparkSession, options: Options) -> None:
    """Replace the thirteen report tables from the loaded tables."""
    SalesStore(spark, options.out).publish_reports(options.period)


def sales_run(spark: SparkSession, options: Options) -> None:
    """Load sales and targets, then publish the reports."""
    run_sales(
        spark,
        options.sales,
        options.targets,
        options.out,
        options.period,
        _build_export_format(options),
    )


def users_load(spark: SparkSession, options: Options) -> None:
    """Replace the four user tables from API pages."""
    UserStore(spark, options.out).load(
        _load_pages(spark, options), strict=not options.pages
    )


def users_merge(spark: SparkSession, options: Options) -> None:
    """Merge API pages into the four user tables."""
    UserStore(spark, options.out).merge(_load_pages(spark, options))


def users_compact(spark: SparkSession, options: Options) -> None:
    """Fold the merges into a new load, which makes the user tables faster to read."""
    UserStore(spark, options.out).compact()


def users_indicators(spark: SparkSession, options: Options) -> None:
    """Replace table indicadores from the user tables."""
    UserStore(spark, options.out).refresh_indicators(options.by_source)


def users_run(spark: SparkSession, options: Options) -> None:
    """Load the users, then rebuild the indicators."""
    run_users(
        _load_pages(spark, options),
        options.out,
        options.by_source,
        strict=not options.pages,
    )


def payments_run(spark: SparkSession, options: Options) -> None:
    """Check, validate and load or archive the payments of a day or a range of days."""
    job = _build_payments_job(spark, options)
    if not options.until:
        job.run_day(options.date)
    elif failed := [run for run in job.run(_days(options)) if run.outcome != OK]:
        raise RejectedInput(" ".join(map(describe_failure, failed)))


def payments_archive(spark: SparkSession, options: Options) -> None:
    """Only check and archive the weekend files of a day or a range of days."""
    PaymentsJob(spark, options.landing, options.out).archive_weekends(_days(options))


def payments_watch(spark: SparkSession, options: Options) -> None:
    """Process each payment file when it arrives."""
    job = _build_payments_job(spark, options)
    ingest_on_arrival(job, options.progress, options.every).awaitTermination()


def ledger_merge(spark: SparkSession, options: Options) -> None:
    """Merge the valid payments of a day or a range of days into the ledger."""
    Ledger(spark, options.out, options.date_format).merge_files(
        options.landing, _days(options)
    )


def stream(spark: SparkSession, options: Options) -> None:
    """Keep a table current as files are added to a raw table."""
    kind, followed, *static = STREAMS[options.name]
    if options.files_per_batch and kind is BalanceStream:
        raise RejectedInput(
            "Payments are validated by whole days, which --files-per-batch splits."
        )
    source = stream_raw(spark, options.data, followed, options.files_per_batch)
    tables = [read_raw(spark, options.data, name) for name in static]
    running = kind(spark, options.out).start(
        source, *tables, options.progress, options.every
    )
    running.awaitTermination()


def model_train(spark: SparkSession, options: Options) -> None:
    """Train a model on what happened before a day, and save it."""
    model = MODELS[options.name]
    model.train(model.rows(spark, options.data), options.as_of, options.model)


def model_score(spark: SparkSession, options: Options) -> None:
    """Apply a saved model to what happens from a day on, and store the scores."""
    model = MODELS[options.name]
    scores = model.score(model.rows(spark, options.data), options.as_of, options.model)
    overwrite_table(scores, f"{options.out}/{options.name}_scores")


def query(spark: SparkSession, options: Options) -> None:
    """Run a query on raw Parquet tables; print its first rows or store all of them."""
    result = QUERIES[options.name](spark, options.data)
    if options.out:
        overwrite_table(result, f"{options.out}/{options.name}")
    else:
        result.show(options.rows, truncate=False)


def sql(spark: SparkSession, options: Options) -> None:
    """Print the first rows of a Spark SQL statement over the stored tables."""
    register_views(spark, options.out)
    spark.sql(options.statement).show(options.rows, truncate=False)


def figures(spark: SparkSession, options: Options) -> None:
    """Print the row counts, totals and indicators of the published sales and user loads."""
    summarize_published_tables(spark, options.out).show(truncate=False, vertical=True)


def _load_pages(spark: SparkSession, options: Options) -> DataFrame:
    if options.url:
        return read_paged_json(spark, HttpPages(options.url), f"{options.out}/landing")
    if options.page_files:
        return read_page_files(spark, options.page_files)
    return Table(spark, options.pages, USER_PAGES_SCHEMA).read()


def _build_export_format(options: Options) -> ExportFormat:
    return ExportFormat(options.date_format, options.line_breaks)


def _period(closed_month: str) -> ReportPeriod:
    closed = datetime.strptime(closed_month, "%Y-%m")
    return ReportPeriod.closing(closed.year, closed.month)


def _days(options: Options) -> list[date]:
    span = (options.until or options.date) - options.date
    if span.days < 0:
        raise RejectedInput("--until lies before --date.")
    return [options.date + timedelta(days=offset) for offset in range(span.days + 1)]


def _build_payments_job(spark: SparkSession, options: Options) -> PaymentsJob:
    login = {
        key: os.environ[name]
        for key, name in DB_CREDENTIAL_ENV_VARS.items()
        if name in os.environ
    }
    database = (
        JdbcTable(options.jdbc_url, options.jdbc_table, login)
        if options.jdbc_url
        else None
    )
    return PaymentsJob(
        spark,
        options.landing,
        options.out,
        database,
        options.only_valid,
        options.date_format,
    )


def _add_sales_commands(command: AddCommand) -> None:
    running = command(sales_run, "sales", "targets", "out")
    adding = command(sales_add, "sales", "out")
    adding.add_argument(
        "--name", required=True, help="names the export, such as by its date"
    )
    for reading in (running, command(sales_load, "sales", "targets", "out"), adding):
        reading.add_argument("--date-format", help=_DATE_FORMAT_HELP)
        reading.add_argument(
            "--no-line-breaks",
            dest="line_breaks",
            action="store_false",
            help="promises that no field spans lines, which makes very large files faster to read",
        )
    for reporting in (running, command(sales_publish, "out")):
        reporting.add_argument(
            "--closed-month",
            dest="period",
            metavar="YYYY-MM",
            type=_period,
            default=DEFAULT_PERIOD,
            help="the last month of actuals, from which the reports' years follow (2026-06)",
        )
    command(targets_load, "targets", "out")


def _add_user_commands(command: AddCommand) -> None:
    whole = command(users_run, "out")
    for reading in (whole, command(users_load, "out"), command(users_merge, "out")):
        source = reading.add_mutually_exclusive_group(required=True)
        source.add_argument("--url", help="the API, which is paged with limit and skip")
        source.add_argument("--page-files", help="a folder with one JSON file per page")
        source.add_argument(
            "--pages", help="a Parquet table of recorded pages of many sources"
        )
    for counting in (whole, command(users_indicators, "out")):
        counting.add_argument(
            "--by-source", action="store_true", help="indicators per source"
        )
    command(users_compact, "out")


def _add_payment_commands(command: AddCommand) -> None:
    daily = command(payments_run, "landing", "out")
    merging = command(ledger_merge, "landing", "out")
    watching = command(payments_watch, "landing", "progress", "out")
    watching.add_argument("--every", help=_INTERVAL_HELP)
    for loading in (daily, watching):
        loading.add_argument(
            "--jdbc-url", help="load into this database instead of Parquet"
        )
        loading.add_argument("--jdbc-table", default=COLLECTIONS_TABLE)
        loading.add_argument(
            "--only-valid", action="store_true", help="do not load pending rows"
        )
    for validating in (daily, watching, merging):
        validating.add_argument("--date-format", help=_DATE_FORMAT_HELP)
    for dated in (daily, merging, command(payments_archive, "landing", "out")):
        dated.add_argument(
            "--date", required=True, type=date.fromisoformat, help="the run date"
        )
        dated.add_argument(
            "--until", type=date.fromisoformat, help="the last run date of a range"
        )


def _add_analysis_commands(command: AddCommand) -> None:
    following = command(stream, "data", "progress", "out")
    following.add_argument("name", choices=STREAMS)
    following.add_argument("--every", help=_INTERVAL_HELP)
    following.add_argument("--files-per-batch", type=int)

    training = command(model_train, "data", "model")
    for modelling in (training, command(model_score, "data", "model", "out")):
        modelling.add_argument("name", choices=MODELS)
        modelling.add_argument("--as-of", type=date.fromisoformat, default=date.today())

    asking = command(query, "data")
    asking.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="one of the queries below"
    )
    asking.formatter_class = argparse.RawDescriptionHelpFormatter
    asking.epilog = "\n".join(
        f"{name}: {run.__doc__}" for name, run in sorted(QUERIES.items())
    )
    asking.add_argument("--out", help="store the result as a table in this folder")
    command(figures, "out")
    stating = command(sql, "out")
    stating.add_argument("statement", help='such as "SELECT count(*) FROM vendas"')
    for printing in (asking, stating):
        printing.add_argument(
            "--rows", type=int, default=50, help="how many rows to print"
        )


def build_parser() -> argparse.ArgumentParser:
    """The parser of all commands."""
    parser = argparse.ArgumentParser(prog="tillbook", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(action: Callable, *locations: str) -> argparse.ArgumentParser:
        name = action.__name__.replace("_", "-")
        summary = action.__doc__
        added = commands.add_parser(name, help=summary, description=summary)
        added.set_defaults(action=action)
        for location in locations:
            added.add_argument(
                f"--{location}", required=True, help=_PATH_HELP[location]
            )
        return added

    _add_sales_commands(command)
    _add_payment_commands(command)
    _add_user_commands(command)
    _add_analysis_commands(command)
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if its input was missing or refused."""
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillbook").setLevel(logging.INFO)
    try:
        options.action(build_session(f"tillbook {options.action.__name__}"), options)
    except (RejectedInput, FileNotFoundError, AnalysisException) as refusal:
        log.error("%s", refusal)
        return 1
    return 0
