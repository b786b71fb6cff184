"""Data quality audits of exported sales: the effects of cleaning and the issues it misses.

All audits take raw rows as input. Results are unrounded.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    col,
    count,
    count_if,
    date_add,
    datediff,
    desc,
    greatest,
    last,
    last_day,
    lit,
    struct,
    to_date,
    when,
    zeroifnull,
)

from tillbook.functions.columns import all_not_null
from tillbook.functions.numbers import money_mean, money_sum, nan_to_null, safe_divide
from tillbook.functions.text import plain_form
from tillbook.operators.constraints import unpivot_violation_counts
from tillbook.operators.fuzzy import edit_distance_join
from tillbook.operators.joins import broadcast_if_small
from tillbook.operators.ranking import first_per_group
from tillbook.plans.sales import rules
from tillbook.plans.sales.attainment import STATE_MONTH
from tillbook.plans.sales.prepare import (
    correct_cities,
    flag_quantities,
    exclude_outliers,
    parse_dates,
    price_sales,
    add_aggregate_financials,
    aggregate_before_imputation,
)
from tillbook.sources.schemas import SALES_EXPORT_SCHEMA
from tillbook.storage import materialize


def city_revenue_corrected(raw: DataFrame) -> DataFrame:
    """Sum revenue by state and corrected city, and count the rows whose city was corrected."""
    sales = correct_cities(raw.withColumn("as_typed", col("cidade")))
    return (
        exclude_outliers(price_sales(flag_quantities(sales)))
        .groupBy("estado", "cidade")
        .agg(
            count("*").alias("n_rows"),
            count_if(col("cidade") != col("as_typed")).alias("n_corrected"),
            money_sum("receita").alias("receita"),
        )
    )


def city_spelling_suggestions(
    raw: DataFrame, min_frequency_ratio: int = 5, max_distance: int = 2
) -> DataFrame:
    """Suggest city corrections by fuzzy matching to much more frequent spellings in the same state.

    Matching ignores case, accents and surrounding spaces. The most frequent candidate is selected.
    """
    city_counts = (
        raw.filter(all_not_null("estado", "cidade"))
        .groupBy("estado", "cidade")
        .agg(count("*").alias("n_rows"))
    )
    spellings = materialize(
        city_counts.withColumn("plain", plain_form("cidade")), "spellings"
    )
    candidates = spellings.filter(col("n_rows") >= min_frequency_ratio).toDF(
        "estado", "suggestion", "suggestion_rows", "suggestion_plain"
    )
    meets_ratio = col("suggestion_rows") >= min_frequency_ratio * col("n_rows")
    matches = edit_distance_join(
        spellings,
        candidates,
        ["estado"],
        "plain",
        "suggestion_plain",
        max_distance,
        meets_ratio,
    )
    best_matches = first_per_group(
        matches, ["estado", "cidade"], [desc("suggestion_rows"), "suggestion"]
    )
    return best_matches.drop("plain", "suggestion_plain")


def price_imputation_audit(raw: DataFrame) -> DataFrame:
    """Report the number of mean-imputed prices and the resulting revenue for each product."""
    price = col("valor_unitario")
    is_unpriced_non_outlier = price.isNull() & (col("flag_outlier_qtd") == 0)
    return (
        flag_quantities(raw)
        .withColumn("valor_unitario", nan_to_null(price))
        .groupBy("produto")
        .agg(
            count("*").alias("n_rows"),
            count_if(price.isNull()).alias("n_missing"),
            when(col("produto").isNotNull(), money_mean(price)).alias("mean_price"),
            F.sum(when(is_unpriced_non_outlier, col("quantidade"))).alias(
                "filled_units"
            ),
        )
        .withColumns(
            {
                "n_filled": when(col("mean_price").isNull(), 0).otherwise(
                    col("n_missing")
                ),
                "filled_revenue": zeroifnull(col("filled_units") * col("mean_price")),
            }
        )
        .drop("filled_units")
    )


def price_fill_last_known(raw: DataFrame) -> DataFrame:
    """For each row with no price, look up the product's latest daily mean price as of that day.

    The forward fill runs over one row per product and day, then is equi-joined back to the sales.
    """
    price = col("valor_unitario")
    sales = parse_dates(raw.withColumn("valor_unitario", nan_to_null(price)))
    sales = sales.withColumn("sale_day", to_date("data"))
    daily_price = when(
        count(price) > 0,
        struct(
            col("sale_day").alias("price_day"), money_mean(price).alias("filled_price")
        ),
    )
    as_of_window = Window.partitionBy("produto").orderBy("sale_day")
    last_known_prices = (
        sales.filter(all_not_null("produto", "sale_day"))
        .groupBy("produto", "sale_day")
        .agg(daily_price.alias("known"), bool_or(price.isNull()).alias("has_gaps"))
        .withColumn("known", last("known", ignorenulls=True).over(as_of_window))
        .filter("has_gaps")
        .select("produto", "sale_day", "known.*")
    )
    return (
        sales.filter(price.isNull())
        .join(broadcast_if_small(last_known_prices), ["produto", "sale_day"], "left")
        .select("id_venda", "produto", "sale_day", "price_day", "filled_price")
    )


def quantity_outlier_audit(raw: DataFrame) -> DataFrame:
    """Report the quantity outlier rate and the revenue excluded as a result, per channel."""
    is_outlier = col("flag_outlier_qtd") == 1
    n_outliers = F.sum(col("n_rows") * col("flag_outlier_qtd"))
    return (
        add_aggregate_financials(
            aggregate_before_imputation(flag_quantities(raw), "canal")
        )
        .groupBy("canal")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            n_outliers.alias("n_outliers"),
            safe_divide(n_outliers, F.sum("n_rows")).alias("outlier_share"),
            zeroifnull(money_sum(when(is_outlier, col("receita")))).alias(
                "outlier_revenue"
            ),
            zeroifnull(money_sum(when(~is_outlier, col("receita")))).alias(
                "kept_revenue"
            ),
        )
    )


def quantity_outliers_by_product(
    raw: DataFrame, threshold: int = rules.OUTLIER_QUANTITY, iqr_multiplier: int = 3
) -> DataFrame:
    """Compare the fixed threshold with each product's upper fence, ``Q3 + iqr_multiplier * IQR``.

    Quartiles are exact, computed from a histogram of the product's distinct quantities.
    """
    quantity = col("quantidade")
    product_window = Window.partitionBy("produto")

    def quantile(probability: float) -> Column:
        reaches_rank = col("rows_up_to") >= ceil(col("n_rows") * probability)
        return F.min(when(reaches_rank, quantity)).over(product_window)

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    iqr = greatest(col("q3").cast("long") - col("q1"), lit(1))
    is_above_fence = quantity > col("fence")
    is_flagged = quantity >= threshold
    return (
        raw.filter(all_not_null("produto", "quantidade"))
        .groupBy("produto", "quantidade")
        .count()
        .withColumns(
            {
                "n_rows": F.sum("count").over(product_window),
                "rows_up_to": F.sum("count").over(product_window.orderBy(quantity)),
            }
        )
        .withColumns({"q1": quantile(0.25), "q3": quantile(0.75)})
        .withColumn("fence", col("q3") + iqr_multiplier * iqr)
        .groupBy("produto", "n_rows", "q1", "q3", "fence")
        .agg(
            count_rows_where(is_above_fence).alias("n_above_fence"),
            count_rows_where(is_flagged).alias("n_flagged"),
            count_rows_where(is_above_fence & ~is_flagged).alias("n_missed"),
        )
    )


def sales_targets_integrity(raw: DataFrame, targets: DataFrame) -> DataFrame:
    """Count violations of seven null, uniqueness and referential checks on sales and targets."""
    sales_counts = parse_dates(raw).groupBy(*STATE_MONTH).agg(count("*").alias("sales"))
    target_counts = targets.groupBy(*STATE_MONTH).agg(
        count("*").alias("targets"),
        count_if(nan_to_null("meta_faturamento_mensal").isNull()).alias(
            "blank_targets"
        ),
    )
    key_counts = sales_counts.join(target_counts, STATE_MONTH, "full")
    key_complete = all_not_null(*STATE_MONTH)
    n_sales = col("sales")
    n_targets = col("targets")
    order_violations = (
        raw.filter(all_not_null("id_venda", "id_cliente"))
        .groupBy("id_venda")
        .agg((F.min("id_cliente") != F.max("id_cliente")).alias("shared"))
        .agg(count_if("shared").alias("orders_with_many_customers"))
    )
    key_checks = {
        "targets_null_key": F.sum(when(~key_complete, n_targets)),
        "targets_repeated_key": count_if(key_complete & (n_targets > 1)),
        "targets_null_value": F.sum("blank_targets"),
        "targets_without_sales": F.sum(
            when(key_complete & n_sales.isNull(), n_targets)
        ),
        "sales_null_key": F.sum(when(~key_complete, n_sales)),
        "sales_without_target": F.sum(when(key_complete & n_targets.isNull(), n_sales)),
    }
    key_violations = key_counts.agg(
        *(zeroifnull(n).alias(name) for name, n in key_checks.items())
    )
    return unpivot_violation_counts(key_violations).union(
        unpivot_violation_counts(order_violations)
    )


def late_exports(raw: DataFrame, closing_days: int = 5) -> DataFrame:
    """Report how much of each month's revenue was exported after the month-end close.

    A month closes ``closing_days`` after its last day. Rows with no export time count as on time.
    """
    sale_date = to_date("data")
    export_date = to_date("exportado_em")
    is_late = export_date > date_add(last_day(sale_date), closing_days)
    return (
        exclude_outliers(parse_dates(price_sales(flag_quantities(raw))))
        .filter(col("data").isNotNull())
        .groupBy("ano", "mes")
        .agg(
            count("*").alias("n_rows"),
            count_if(is_late).alias("n_late"),
            F.max(datediff(export_date, sale_date)).alias("longest_delay_days"),
            money_sum("receita").alias("receita"),
            zeroifnull(money_sum(when(is_late, col("receita")))).alias("late_revenue"),
        )
        .withColumn("late_share", safe_divide("late_revenue", "receita"))
    )


def deduplicate_sales(raw: DataFrame) -> DataFrame:
    """Deduplicate rows, keeping the earliest export and adding ``n_copies`` and ``last_exported``.

    Partial aggregation combines duplicates before the shuffle, so heavily duplicated rows do not
    cause skew.
    """
    return raw.groupBy(*SALES_EXPORT_SCHEMA.names).agg(
        F.min("exportado_em").alias("exportado_em"),
        count("*").alias("n_copies"),
        F.max("exportado_em").alias("last_exported"),
    )


def duplicated_rows(deduplicated: DataFrame) -> DataFrame:
    """Return the rows from :func:`deduplicate_sales` that were exported more than once."""
    return deduplicated.filter(col("n_copies") > 1).select(
        "id_venda",
        "data",
        "produto",
        "quantidade",
        "n_copies",
        col("exportado_em").alias("first_exported"),
        "last_exported",
    )
