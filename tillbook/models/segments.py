"""K-means customer segmentation on recency, order count and revenue (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_distinct,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
    to_date,
    unix_date,
    zeroifnull,
)

from tillbook.functions.columns import all_not_null
from tillbook.functions.numbers import money_sum
from tillbook.plans.sales.prepare import exclude_outliers
from tillbook.storage import materialize


def customer_segments(
    sales: DataFrame, n_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Return each customer's RFM metrics and ``segment``, numbered by ascending spend."""
    customers = materialize(
        exclude_outliers(sales)
        .filter(all_not_null("id_cliente", "data"))
        .groupBy("id_cliente")
        .agg(
            unix_date(to_date(F.max("data"))).alias("last_day"),
            count_distinct("id_venda").alias("n_orders"),
            zeroifnull(money_sum("receita")).alias("receita"),
        ),
        "customers",
    )
    features = [
        -col("last_day"),
        log1p("n_orders"),
        log1p(greatest("receita", lit(0.0))),
    ]
    latest_day, *feature_stats = customers.agg(
        F.max("last_day"), *(struct(avg(f), stddev_pop(f)) for f in features)
    ).first()
    recency = (lit(latest_day).cast("int") - col("last_day")).alias("recency_days")
    output_cols = ["id_cliente", recency, "n_orders", "receita"]
    if latest_day is None:
        return customers.select(*output_cols, lit(0).alias("segment"))

    scaled = (
        (f - mean) / (stddev or 1.0)
        for f, (mean, stddev) in zip(features, feature_stats)
    )
    features_df = customers.withColumn("features", array_to_vector(array(*scaled)))
    model = KMeans(k=n_segments, seed=seed, tol=1e-2).fit(features_df)
    spending = [
        (centre[-1], cluster) for cluster, centre in enumerate(model.clusterCenters())
    ]
    segment_ids = [sorted(spending).index(entry) for entry in spending]
    segment = lit(segment_ids)[col("prediction")]
    return model.transform(features_df).select(*output_cols, segment.alias("segment"))
