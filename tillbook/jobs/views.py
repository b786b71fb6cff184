"""SQL views and control totals over the published tables."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, zeroifnull

from tillbook import storage
from tillbook.functions.numbers import money_sum
from tillbook.jobs.ledger import Ledger
from tillbook.jobs.payments import COLLECTIONS_TABLE, collections_table
from tillbook.jobs.sales import SalesStore
from tillbook.jobs.users import UserStore
from tillbook.plans.sales.reports import total_revenue, total_target
from tillbook.plans.users.kpis import INDICATOR_NAMES, kpi_table
from tillbook.sources.tables import create_local_dataframe


def register_views(spark: SparkSession, out: str) -> list[str]:
    """Register a temporary view for each main table under ``out`` and return the view names."""
    user_store = UserStore(spark, out)
    tables = SalesStore(spark, out).tables()
    if user_store.is_loaded():
        tables |= user_store.tables()._asdict()
    readers = {
        "indicadores": lambda: spark.read.parquet(f"{out}/indicadores"),
        COLLECTIONS_TABLE: collections_table(spark, out).read,
        "ledger": Ledger(spark, out).entries,
    }
    tables |= {
        name: read()
        for name, read in readers.items()
        if storage.exists(spark, f"{out}/{name}")
    }
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return list(tables)


def summarize_published_tables(spark: SparkSession, out: str) -> DataFrame:
    """Return one row of table row counts, totals and KPIs for reconciling the current loads."""
    user_tables = UserStore(spark, out).tables()
    sales_tables = SalesStore(spark, out).tables()
    row_counts = {
        name: df.agg(count("*"))
        for name, df in (sales_tables | user_tables._asdict()).items()
    }
    if "vendas" in sales_tables:
        sales_tables["vendas"] = _sums_by_outlier_flag(sales_tables["vendas"])
        row_counts["vendas"] = sales_tables["vendas"].agg(zeroifnull(F.sum("n_rows")))
    metric_dfs = [count_df.toDF(f"n_{name}") for name, count_df in row_counts.items()]
    total_funcs = {"vendas": total_revenue, "metas": total_target}
    metric_dfs += [total_funcs[name](df) for name, df in sales_tables.items()]
    kpi_pivot = (
        kpi_table(user_tables)
        .groupBy()
        .pivot("nm_indicador", list(INDICATOR_NAMES.values()))
    )
    metric_dfs.append(kpi_pivot.agg(F.max("vlr_indicador")))
    union_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), metric_dfs
    )
    return union_df.agg(*(F.max(name).alias(name) for name in union_df.columns))


def _sums_by_outlier_flag(sales_df: DataFrame) -> DataFrame:
    """Aggregate row count and revenue by outlier flag in one scan, returning at most two rows."""
    totals_df = sales_df.groupBy("flag_outlier_qtd").agg(
        count("*").alias("n_rows"), money_sum("receita").alias("receita")
    )
    return create_local_dataframe(
        sales_df.sparkSession, totals_df.collect(), totals_df.schema
    ).coalesce(1)
