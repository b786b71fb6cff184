"""Order, customer and partner metrics. Results are unrounded.

A catch-all account can heavily skew the data, so these queries avoid sorting a customer's rows
in a single task: they either aggregate first or use ``scan_groups``.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    struct,
    when,
)

from tillbook.functions.columns import all_not_null
from tillbook.functions.dates import month_index, month_index_label
from tillbook.functions.numbers import money_sum, safe_divide, round_half_up
from tillbook.operators.joins import broadcast_if_small
from tillbook.operators.ordered import scan_groups
from tillbook.plans.sales.prepare import (
    filter_deliveries,
    is_complaint,
    exclude_outliers,
    filter_online,
    revenue_by,
)
from tillbook.plans.sales.reports import delivery_counts, has_single_order
from tillbook.storage import materialize

# Values of the first-purchase flag recorded at the point of sale.
FIRST_PURCHASE, LATER_PURCHASE = "Sim", "Não"


def order_summary(sales: DataFrame) -> DataFrame:
    """Return one row per order with its timestamp, size, revenue, margin and complaint flag."""
    return (
        exclude_outliers(sales)
        .filter(col("id_venda").isNotNull())
        .groupBy("id_venda")
        .agg(
            F.min("data").alias("ordered_at"),
            count("*").alias("n_rows"),
            count_distinct("produto").alias("n_products"),
            F.sum("quantidade").alias("units"),
            money_sum("receita").alias("receita"),
            money_sum("margem").alias("margem"),
            bool_or(is_complaint()).alias("complained"),
        )
    )


def customer_revenue_concentration(sales: DataFrame) -> DataFrame:
    """Rank all customers with positive revenue and compute their cumulative revenue share."""
    customers = (
        revenue_by(sales.filter(col("id_cliente").isNotNull()), "id_cliente")
        .withColumn("descending", -round_half_up("receita", 4))
        .filter(col("descending") < 0)
    )
    ranked = scan_groups(
        customers,
        by=[],
        order=["descending", "id_cliente"],
        number="position",
        running={"so_far": "receita"},
        total={"overall": "receita"},
    )
    share = safe_divide("so_far", "overall").alias("cumulative_share")
    return ranked.select("id_cliente", "receita", "position", share)


def partner_delivery_scorecard(sales: DataFrame) -> DataFrame:
    """Compute delivery status shares and complaint rates by partner, plus overall status shares."""
    counts = materialize(
        delivery_counts(filter_deliveries(sales), "id_parceiro"), "deliveries"
    )
    share = safe_divide(
        F.sum("pedidos"), F.sum(F.sum("pedidos")).over(Window.partitionBy())
    )
    overall_shares = counts.groupBy("status_entrega").agg(share.alias("overall_share"))
    partner_total = F.sum("pedidos").over(Window.partitionBy("id_parceiro"))
    return (
        counts.filter(col("id_parceiro").isNotNull())
        .join(broadcast_if_small(overall_shares), "status_entrega")
        .select(
            "id_parceiro",
            "status_entrega",
            "pedidos",
            safe_divide("pedidos", partner_total).alias("partner_share"),
            "overall_share",
            "feedbacks_negativos",
            safe_divide("feedbacks_negativos", "pedidos").alias("negative_rate"),
        )
    )


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Compute monthly customer retention for cohorts defined by first-purchase month."""
    active_months = (
        exclude_outliers(sales)
        .filter(all_not_null("id_cliente", "data"))
        .select("id_cliente", month_index("ano", "mes").alias("month"))
        .distinct()
    )
    # Every customer is active in their cohort's first month, so the max count is the cohort size.
    cohort_size = F.max("n_active").over(Window.partitionBy("cohort"))
    return (
        active_months.withColumn(
            "cohort", F.min("month").over(Window.partitionBy("id_cliente"))
        )
        .groupBy("cohort", (col("month") - col("cohort")).alias("months_since"))
        .agg(count("*").alias("n_active"))
        .withColumn("cohort_size", cohort_size)
        .withColumns(
            {
                "cohort": month_index_label("cohort"),
                "retention": safe_divide("n_active", "cohort_size"),
            }
        )
    )


def repurchase_by_first_delivery(sales: DataFrame) -> DataFrame:
    """Compute the share of online customers with a single order, by first delivery status."""
    status = col("status_entrega")
    first_row = F.min(struct("data", "id_venda", status.isNull(), status))
    return (
        filter_online(sales)
        .filter(all_not_null("id_cliente", "id_venda", "data"))
        .groupBy("id_cliente")
        .agg(
            first_row["status_entrega"].alias("first_status"),
            has_single_order().alias("single"),
        )
        .groupBy("first_status")
        .agg(count("*").alias("n_customers"), count_if("single").alias("n_single"))
        .withColumn("single_share", safe_divide("n_single", "n_customers"))
    )


def first_purchase_flag_audit(sales: DataFrame) -> DataFrame:
    """Find orders whose first-purchase flag contradicts customer history, including outliers."""
    flag = col("flag_primeira_compra")
    # max() ignores nulls and ranks true above false, so one flagged row flags the whole order.
    is_flagged_first = when(flag == FIRST_PURCHASE, True).when(
        flag == LATER_PURCHASE, False
    )
    orders = (
        sales.filter(all_not_null("id_cliente", "id_venda", "data"))
        .groupBy("id_cliente", "id_venda")
        .agg(F.min("data").alias("ordered_at"), F.max(is_flagged_first).alias("claims"))
    )
    mismatch_type = when(col("claims"), "false_first").otherwise("missed_first")
    return (
        scan_groups(
            orders, ["id_cliente"], ["ordered_at", "id_venda"], number="order_no"
        )
        .filter(col("claims") != (col("order_no") == 1))
        .select(
            "id_cliente",
            "id_venda",
            "ordered_at",
            "order_no",
            mismatch_type.alias("problem"),
        )
    )
