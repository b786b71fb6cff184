"""Impute unit prices from product, date, channel and coupon, improving on the product mean.

A price is a per-product base level times channel, coupon and time factors shared by all products.
This is a linear model in log space. Prices are transformed with ``log1p`` so that zero prices are
included.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    avg,
    coalesce,
    col,
    count,
    expm1,
    greatest,
    lit,
    log1p,
    signum,
    zeroifnull,
)

from tillbook.functions.dates import month_index_from_date, parse_timestamp
from tillbook.models.linear import fit_regression, with_prediction
from tillbook.operators.joins import Lookup
from tillbook.operators.projection import compute_once
from tillbook.sources.tables import overwrite_table
from tillbook.storage import materialize

FEATURES = ("canal", "cupom_utilizado", "years")


def train(raw_sales: DataFrame, model_dir: str) -> None:
    """Train on the raw sales rows that have a product and a finite price."""
    price = col("valor_unitario")
    log_price = signum(price) * log1p(F.abs(price))
    price_stats = (
        _with_month(
            raw_sales.filter(col("produto").isNotNull() & (F.abs(price) < math.inf))
        )
        .groupBy("produto", "month", "canal", "cupom_utilizado")
        .agg(avg(log_price).alias("log_price"), count("*").alias("weight"))
    )
    window = Window.partitionBy("produto")
    weight = col("weight")
    mean_log_price = F.sum(weight * col("log_price")).over(window) / F.sum(weight).over(
        window
    )
    price_stats = price_stats.withColumns(
        {
            "label": col("log_price") - mean_log_price,
            "middle_month": avg("month").over(window),
        }
    )
    price_stats = materialize(_with_years(price_stats), "price-cells")
    fit_regression(price_stats, FEATURES, f"{model_dir}/factors")

    level = F.sum(weight * (col("log_price") - col("prediction"))) / F.sum(weight)
    scored = with_prediction(price_stats, f"{model_dir}/factors")
    levels = scored.groupBy("produto", "middle_month").agg(level.alias("level"))
    overwrite_table(levels, f"{model_dir}/levels")


def predict(raw_sales: DataFrame, model_dir: str) -> DataFrame:
    """Add a non-negative ``predicted`` price; unseen products use the mean base level."""
    levels = raw_sales.sparkSession.read.parquet(f"{model_dir}/levels")
    level = coalesce("level", levels.agg(avg("level")).scalar(), lit(0.0))
    features_df = _with_years(
        Lookup(levels).join_to(_with_month(raw_sales), ["produto"], "left")
    )
    scored = with_prediction(features_df, f"{model_dir}/factors")
    price = greatest(expm1(level + col("prediction")), lit(0.0))
    return scored.select(*raw_sales.columns, price.alias("predicted"))


def _with_month(raw_sales: DataFrame) -> DataFrame:
    parsed = compute_once(raw_sales, "month", parse_timestamp("data"))
    return parsed.withColumn("month", month_index_from_date("month"))


def _with_years(df: DataFrame) -> DataFrame:
    """Add ``years`` since the product's mean sales month, asinh-scaled to dampen large offsets."""
    years = zeroifnull((col("month") - col("middle_month")) / 12)
    return df.withColumn("years", asinh(years))
