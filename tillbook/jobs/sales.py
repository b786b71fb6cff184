"""The sales job: load the exports into ``vendas`` and ``metas``, and publish the reports.

Each load is a directory under ``<out>/sales`` whose tables are published atomically:

- ``vendas`` is partitioned by source export, missing-price flag and year. A new export changes
  the mean prices, and this layout limits the rewrite to the few rows with an imputed price.
- ``price_totals`` stores the sum and count of prices per export and product, so mean prices can
  be recomputed without rescanning earlier exports.
- ``metas`` stores the sales targets.

Reports are written as tables under ``<out>/reports``.
"""

import posixpath
from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tillbook.functions.numbers import money_sum, nan_to_null, safe_divide
from tillbook.operators.validation import RejectedInput, rejecting_unreadable
from tillbook.plans.sales import reports
from tillbook.plans.sales.forecast import revenue_forecast
from tillbook.plans.sales.prepare import (
    add_financials,
    correct_cities,
    flag_quantities,
    parse_dates,
    price_sales,
)
from tillbook.plans.sales.rules import DEFAULT_PERIOD, ReportPeriod
from tillbook.session import run_concurrently
from tillbook.sources.csv_files import (
    DEFAULT_FORMAT,
    ExportFormat,
    read_sales_csv,
    read_targets_csv,
)
from tillbook.sources.loads import Loads, log_write
from tillbook.sources.schemas import (
    DOUBLE,
    INT,
    LONG,
    SALES_SCHEMA,
    TARGETS_SCHEMA,
    TEXT,
    extend_schema,
    build_schema,
)
from tillbook.sources.tables import Table, overwrite_table
from tillbook.storage import materialize, temporary_scratch

INITIAL_EXPORT = "initial"

# The schema and partition columns of each table.
_TABLE_SPECS = {
    "vendas": (
        extend_schema(SALES_SCHEMA, export=TEXT, price_missing=INT),
        ("export", "price_missing", "ano"),
    ),
    "price_totals": (
        build_schema(produto=TEXT, price_total=DOUBLE, n_prices=LONG, export=TEXT),
        ("export",),
    ),
    "metas": (TARGETS_SCHEMA, ()),
}


class SalesStore:
    """The sales tables under one output directory.

    The ``on_write`` callback is invoked for each table that a load writes.
    """

    def __init__(
        self, spark: SparkSession, out: str, on_write: Callable[[str], None] = log_write
    ):
        self.spark, self.out = spark, out
        self._loads = Loads(spark, f"{out}/sales", on_write)

    def tables(self) -> dict[str, DataFrame]:
        """Return a consistent snapshot of ``vendas`` and ``metas``, omitting any not yet loaded."""
        columns = {"vendas": SALES_SCHEMA.names, "metas": TARGETS_SCHEMA.names}
        table_paths = zip(columns, self._loads.current(*columns))
        return {
            name: self._table(name, path).read().select(*columns[name])
            for name, path in table_paths
            if path
        }

    def sales(self) -> DataFrame:
        """Read the ``vendas`` table."""
        return self._current("vendas")[0].read().select(*SALES_SCHEMA.names)

    def targets(self) -> DataFrame:
        """Read the ``metas`` table."""
        return self._current("metas")[0].read()

    def replace(
        self, sales: DataFrame | None = None, targets: DataFrame | None = None
    ) -> None:
        """Atomically replace one or both tables. On failure, readers still see the previous data."""
        writers = {}
        if targets is not None:
            writers["metas"] = partial(self._write_targets, targets)
        if sales is not None:
            writers["vendas"] = partial(self._write_sales, sales)
        with temporary_scratch(self.spark), rejecting_unreadable():
            self._loads.publish(writers)

    def add_export(self, sales: DataFrame, export_name: str) -> None:
        """Load an export incrementally, with the same result as a full load of all exports.

        Reusing an export name overwrites that export's partition, so the call is idempotent and
        safe to retry after an interruption.
        """
        if export_name.lower() == INITIAL_EXPORT:
            raise RejectedInput(
                f"The name {INITIAL_EXPORT!r} is that of the full load."
            )
        sales_table, totals_table = self._current("vendas", "price_totals")
        sales_table.recover()
        with temporary_scratch(self.spark):
            with rejecting_unreadable():
                sales = materialize(_clean_without_imputation(sales), "export")
            totals_table.partition(export_name).replace(_aggregate_price_totals(sales))
            mean_prices = _compute_mean_prices(totals_table.read())
            sales_table.partition(export_name).replace(price_sales(sales, mean_prices))
            was_imputed = (col("price_missing") == 1) & (col("export") != export_name)
            unpriced_df = sales_table.read().filter(was_imputed)
            unpriced_df = unpriced_df.withColumn(
                "valor_unitario", lit(None).cast(DOUBLE)
            )
            sales_table.rewrite_partitions(price_sales(unpriced_df, mean_prices))

    def publish_reports(
        self, period: ReportPeriod = DEFAULT_PERIOD
    ) -> dict[str, DataFrame]:
        """Compute the thirteen reports from the stored data and overwrite the report tables."""

        def publish(
            report_fn: Callable[..., DataFrame], *args
        ) -> tuple[str, DataFrame]:
            name = report_fn.__name__
            return name, overwrite_table(report_fn(*args), f"{self.out}/reports/{name}")

        sales, targets = (table.read() for table in self._current("vendas", "metas"))
        years = period.base_year, period.current_year
        last_twelve_months = period.recent_sales_from, period.recent_target_months
        with temporary_scratch(self.spark):
            recent_range = period.recent_sales_from, period.recent_sales_before
            summary_df = materialize(
                reports.money_summary(sales, *recent_range), "money"
            )
            report_specs = [
                (reports.single_order_share, sales),
                (reports.delivery_status_share, sales),
                (reports.negative_feedback_rate, sales),
                (revenue_forecast, summary_df, *years, period.forecast_months),
                (reports.revenue_vs_target, summary_df, targets),
                (reports.total_revenue, summary_df),
                (reports.total_target, targets),
                (reports.best_month, summary_df, targets),
                (reports.state_ranking, summary_df, targets),
                (reports.state_ranking_12m, summary_df, targets, *last_twelve_months),
                (reports.growth_by_category, summary_df, *years),
                (reports.growth_by_channel, summary_df, *years),
                (reports.category_margin, summary_df),
            ]
            return dict(
                run_concurrently(
                    self.spark, [partial(publish, *spec) for spec in report_specs]
                )
            )

    def _write_targets(self, targets: DataFrame, path: str) -> None:
        amount_col = "meta_faturamento_mensal"
        self._table("metas", path).replace(
            targets.withColumn(amount_col, nan_to_null(amount_col))
        )

    def _write_sales(self, sales: DataFrame, path: str) -> None:
        """Parse and write the export once, then rewrite only the rows that need an imputed price."""
        sales_table = self._table("vendas", path)
        export_col = lit(INITIAL_EXPORT)
        sales_table.replace(
            _clean_without_imputation(sales).withColumn("export", export_col)
        )
        totals = _aggregate_price_totals(sales_table.read()).withColumn(
            "export", export_col
        )
        totals_table = self._table(
            "price_totals", f"{posixpath.dirname(path)}/price_totals"
        )
        materialize_task = partial(
            materialize, sales_table.read().filter("price_missing = 1"), "unpriced"
        )
        unpriced_df, _ = run_concurrently(
            self.spark, [materialize_task, partial(totals_table.replace, totals)]
        )
        sales_table.replace_partitions(
            price_sales(unpriced_df, _compute_mean_prices(totals_table.read()))
        )

    def _table(self, name: str, path: str) -> Table:
        return Table(self.spark, path, *_TABLE_SPECS[name])

    def _current(self, *names: str) -> list[Table]:
        paths = self._loads.current(*names)
        if None in paths:
            raise FileNotFoundError(
                f"No {names[paths.index(None)]} is loaded under {self.out}."
            )
        return list(map(self._table, names, paths))


def load_sales(
    spark: SparkSession,
    sales_csv: str,
    targets_csv: str,
    out: str,
    export_format: ExportFormat = DEFAULT_FORMAT,
    on_write: Callable[[str], None] = log_write,
) -> SalesStore:
    """Atomically replace ``vendas`` and ``metas`` from their CSV files."""
    store = SalesStore(spark, out, on_write)
    store.replace(
        read_sales_csv(spark, sales_csv, export_format),
        read_targets_csv(spark, targets_csv),
    )
    return store


def load_targets(spark: SparkSession, targets_csv: str, out: str) -> SalesStore:
    """Replace only ``metas``, after the planners revise the targets."""
    store = SalesStore(spark, out)
    store.replace(targets=read_targets_csv(spark, targets_csv))
    return store


def run_sales(
    spark: SparkSession,
    sales_csv: str,
    targets_csv: str,
    out: str,
    period: ReportPeriod = DEFAULT_PERIOD,
    export_format: ExportFormat = DEFAULT_FORMAT,
) -> dict[str, DataFrame]:
    """Run the sales job end to end: load the CSV files and publish the reports."""
    return load_sales(
        spark, sales_csv, targets_csv, out, export_format
    ).publish_reports(period)


def unpivot_reports(report_dfs: dict[str, DataFrame]) -> DataFrame:
    """Unpivot the published reports into one long table, labelled by report, row and measure."""

    def unpivot_report(name: str, df: DataFrame) -> DataFrame:
        label_expr = next(
            (column for column, dtype in df.dtypes if dtype == "string"), "string(NULL)"
        )
        measure_exprs = (
            f"double({column}) AS {column}"
            for column in df.columns
            if column != label_expr
        )
        labelled_df = df.selectExpr(
            f"'{name}' AS report", f"{label_expr} AS row_label", *measure_exprs
        )
        return labelled_df.unpivot(["report", "row_label"], None, "measure", "value")

    return reduce(
        DataFrame.union, (unpivot_report(name, df) for name, df in report_dfs.items())
    )


def _aggregate_price_totals(sales: DataFrame) -> DataFrame:
    price = nan_to_null("valor_unitario")
    price_aggs = money_sum(price).alias("price_total"), count(price).alias("n_prices")
    return sales.groupBy("produto").agg(*price_aggs)


def _compute_mean_prices(totals: DataFrame) -> DataFrame:
    mean_price = safe_divide(money_sum("price_total"), F.sum("n_prices"))
    return totals.groupBy("produto").agg(mean_price.alias("valor_unitario"))


def _clean_without_imputation(sales: DataFrame) -> DataFrame:
    """Clean the sales rows and flag missing prices without imputing them."""
    sales = sales.withColumns(
        {c: nan_to_null(c) for c in ("valor_unitario", "custo_unitario")}
    )
    cleaned_df = parse_dates(
        add_financials(flag_quantities(correct_cities(sales))), strict=True
    )
    return cleaned_df.withColumn(
        "price_missing", col("valor_unitario").isNull().cast(INT)
    )
