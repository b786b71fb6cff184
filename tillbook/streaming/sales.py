"""Streaming aggregations of sales metrics.

Exports can arrive months late and must still be counted, so there is no watermark. The revenue and
feedback streams need none: their state grows with months, states and products, not with row count.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_sub, explode, lit, sequence, to_date
from pyspark.sql.streaming import StreamingQuery

from tillbook.functions.columns import all_not_null
from tillbook.functions.dates import month_label
from tillbook.functions.numbers import safe_divide
from tillbook.plans.sales.attainment import STATE_MONTH, state_month_targets
from tillbook.plans.sales.prepare import (
    filter_deliveries,
    flag_quantities,
    monthly_revenue,
    filter_online,
    parse_dates,
    add_aggregate_financials,
    aggregate_before_imputation,
)
from tillbook.plans.sales.reports import delivery_counts
from tillbook.session import defaulting
from tillbook.sources.schemas import DATE, DOUBLE, LONG, TEXT, build_schema
from tillbook.sources.tables import Table
from tillbook.streaming.keyed_table import KeyedTable
from tillbook.streaming.runner import LARGE_STATE_CONF, start


def _prepare_sales(raw_df: DataFrame) -> DataFrame:
    return parse_dates(flag_quantities(raw_df)).withColumn("day", to_date("data"))


class RevenueStream:
    """Maintains ``state_revenue``: each state's monthly revenue and target attainment.

    Missing prices are imputed with the product's mean, which changes as sales arrive. The streaming
    state therefore tracks unpriced units separately, and each batch redoes the imputation.
    """

    def __init__(self, spark: SparkSession, out: str):
        schema = build_schema(
            ano_mes=TEXT, estado=TEXT, receita=DOUBLE, meta=DOUBLE, atingimento=DOUBLE
        )
        self._table = Table(spark, f"{out}/state_revenue", schema)

    def start(
        self,
        raw_df: DataFrame,
        targets: DataFrame,
        checkpoint_dir: str,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start consuming raw sales, comparing revenue with static targets."""
        totals = aggregate_before_imputation(_prepare_sales(raw_df), *STATE_MONTH)
        return start(
            totals,
            partial(self._publish, targets),
            checkpoint_dir,
            interval,
            "complete",
        )

    def result(self) -> DataFrame:
        """Return the table as of the last batch."""
        return self._table.read_or_empty()

    def _publish(self, targets: DataFrame, totals: DataFrame, batch_id: int) -> None:
        self._table.replace(
            monthly_revenue(add_aggregate_financials(totals), "estado")
            .join(state_month_targets(targets), STATE_MONTH, "left")
            .withColumn("ano_mes", month_label("ano", "mes"))
            .withColumn("atingimento", safe_divide("receita", "meta"))
        )


class FeedbackStream:
    """Maintains ``feedback_windows``: the delivery complaint rate over sliding windows of ``days`` days.

    The streaming state holds daily counts, which are rolled up into windows. ``F.window`` would
    duplicate every row for each overlapping window before aggregating.
    """

    def __init__(self, spark: SparkSession, out: str, days: int = 7):
        schema = build_schema(
            window_start=DATE,
            status_entrega=TEXT,
            pedidos=LONG,
            feedbacks_negativos=LONG,
            negative_rate=DOUBLE,
        )
        self._table = Table(spark, f"{out}/feedback_windows", schema)
        self._days = days

    def start(
        self, raw_df: DataFrame, checkpoint_dir: str, interval: str | None = None
    ) -> StreamingQuery:
        """Start consuming raw sales."""
        daily_counts = delivery_counts(
            filter_deliveries(_prepare_sales(raw_df)).filter(all_not_null("day")), "day"
        )
        return start(daily_counts, self._publish, checkpoint_dir, interval, "complete")

    def result(self) -> DataFrame:
        """Return the table as of the last batch."""
        return self._table.read_or_empty()

    def _publish(self, daily_counts: DataFrame, batch_id: int) -> None:
        self._table.replace(
            daily_counts.withColumn(
                "back", explode(sequence(lit(0), lit(self._days - 1)))
            )
            .groupBy(
                date_sub("day", col("back")).alias("window_start"), "status_entrega"
            )
            .agg(
                *(
                    F.sum(name).alias(name)
                    for name in ("pedidos", "feedbacks_negativos")
                )
            )
            .withColumn("negative_rate", safe_divide("feedbacks_negativos", "pedidos"))
        )


class CustomerOrdersStream:
    """Maintains ``customers``: each online customer's exact order count and first and last order date.

    Orders are deduplicated in Spark's state store with one row each, so even a customer with
    millions of orders creates no oversized state entry. Each batch looks up only its own keys
    and appends the customers it updated.
    """

    def __init__(self, spark: SparkSession, out: str):
        date_aggs = {"first_day": F.min("first_day"), "last_day": F.max("last_day")}
        schema = build_schema(
            id_cliente=TEXT, n_orders=LONG, first_day=DATE, last_day=DATE
        )
        aggs = {"n_orders": F.max("n_orders"), **date_aggs}
        self._customers = KeyedTable(
            spark, f"{out}/customers", schema, ("id_cliente",), aggs
        )

    def start(
        self, raw_df: DataFrame, checkpoint_dir: str, interval: str | None = None
    ) -> StreamingQuery:
        """Start consuming raw sales."""
        # Deduplicate order ids and dates as separate rows, since either may have been seen before.
        stack_expr = "stack(2, id_venda, date(NULL), NULL, day) AS (id_venda, day)"
        customer_updates = (
            filter_online(_prepare_sales(raw_df))
            .filter(all_not_null("id_cliente"))
            .selectExpr("id_cliente", stack_expr)
            .dropDuplicates()
            .groupBy("id_cliente")
            .agg(count("id_venda"), F.min("day"), F.max("day"))
            .toDF(*self._customers.schema.names)
        )
        with defaulting(raw_df.sparkSession, LARGE_STATE_CONF):
            return start(
                customer_updates, self._append, checkpoint_dir, interval, "update"
            )

    def result(self) -> DataFrame:
        """Return each customer's order summary as of the last batch."""
        is_single_order = (col("n_orders") == 1).alias("single_order")
        customers = self._customers.read()
        return customers.select(
            "id_cliente", "n_orders", is_single_order, "first_day", "last_day"
        )

    def _append(self, customer_updates: DataFrame, batch_id: int) -> None:
        self._customers.add(batch_id, customer_updates)
