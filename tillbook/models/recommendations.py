"""Product recommendations from a mixture model of customer purchases.

Each cluster (``taste`` in column names) is a probability distribution over products, and every
customer is assumed to belong to one. Expectation maximisation fits the clusters in a few iterations
without generating product pairs. Customers are recommended the most probable products of their most
probable cluster. The model has one row per product and is joined to the purchases, never collected.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_max,
    array_position,
    col,
    collect_list,
    desc,
    explode,
    expr,
    lit,
    log,
    posexplode,
    sequence,
    size,
    transform,
    when,
    zip_with,
)

from tillbook.functions.columns import all_not_null
from tillbook.operators.joins import Lookup
from tillbook.operators.ordered import scan_groups
from tillbook.operators.projection import compute_once
from tillbook.operators.ranking import top_per_group
from tillbook.plans.sales.prepare import exclude_outliers
from tillbook.storage import materialize

# Smoothing pseudo-counts added to each cluster, in proportion to global popularity.
_PRIOR_PURCHASES = 200
# Each cluster is initialized to global popularity, with one best seller boosted by this factor.
_SEED_BOOST = 8
# A purchase has half weight when its customer has this many products, and less beyond that, so
# that a catch-all account cannot dominate a cluster.
_HALF_WEIGHT_COUNT = 30
# Within a task each purchase gains one value per cluster, so shuffle size understates task size.
_PURCHASES_PER_TASK = 250_000


def recommend(
    sales: DataFrame, n: int = 5, n_clusters: int = 32, n_iter: int = 3
) -> DataFrame:
    """Return the top ``n`` unpurchased products per customer; fewer only if fewer exist."""
    valid_sales = exclude_outliers(sales).filter(
        all_not_null("id_cliente", "produto", "data")
    )
    purchases = materialize(
        valid_sales.select("id_cliente", "produto").distinct(), "purchases"
    )
    model = _initialize_model(purchases, n_clusters)
    # Repartition by customer before joining the model, so only narrow purchase rows are shuffled.
    cores = sales.sparkSession.sparkContext.defaultParallelism
    n_partitions = cores * (purchases.count() // (cores * _PURCHASES_PER_TASK) + 1)
    purchases = purchases.repartition(n_partitions, "id_cliente")
    for _ in range(n_iter):
        model = _with_prior(
            _aggregate_buyer_weights(
                _with_cluster_probabilities(purchases, model, n_clusters), n_clusters
            )
        )
    customers = materialize(
        _with_cluster_probabilities(purchases, model, n_clusters), "tastes"
    )

    scores = _aggregate_buyer_weights(customers, n_clusters).select(
        "produto", posexplode("buyers")
    )
    scores = scores.selectExpr("produto", "pos AS taste", "-round(col, 6) AS rarity")
    rankings = Lookup(scan_groups(scores, ["taste"], ["rarity", "produto"], "place"))
    candidates = rankings.join_to(
        _unpurchased_ranks(customers, rankings, n), ["taste", "place"]
    )
    recommendations = top_per_group(
        candidates, ["id_cliente"], ["place"], n, "position"
    )
    return recommendations.select("id_cliente", "position", "produto")


def _unpurchased_ranks(customers: DataFrame, rankings: Lookup, n: int) -> DataFrame:
    """Return at least ``n`` top unpurchased ranks in each customer's most probable cluster."""
    cluster = (array_position("tastes", array_max("tastes")) - 1).alias("taste")
    purchases = customers.select("id_cliente", "products", cluster)
    purchases = purchases.select(
        "id_cliente", "taste", explode("products").alias("produto")
    )
    # A customer with k products has at least n unpurchased ones in the top k + n of any ranking.
    top_ranks = sequence(lit(1).cast("long"), size("taken") + n)
    return (
        rankings.join_to(purchases, ["taste", "produto"])
        .groupBy("id_cliente")
        .agg(F.max("taste").alias("taste"), collect_list("place").alias("taken"))
        .select(
            "id_cliente",
            "taste",
            explode(array_except(top_ranks, "taken")).alias("place"),
        )
    )


def _per_cluster_array_sql(template: str, n_clusters: int) -> str:
    """Build a SQL array expression by formatting ``template`` with each cluster index."""
    return f"array({', '.join(map(template.format, range(n_clusters)))})"


def _initialize_model(purchases: DataFrame, n_clusters: int) -> DataFrame:
    """Build the initial model, with each product's per-cluster weights in ``buyers``."""
    popularity = materialize(purchases.groupBy("produto").count(), "popularity")
    top_products = [
        row[0] for row in popularity.orderBy(desc("count"), "produto").take(n_clusters)
    ]
    seeds = array(
        *map(lit, top_products + [None] * (n_clusters - len(top_products)))
    ).cast("array<string>")

    def boost_seed(seed):
        return col("count") * when(
            seed == col("produto"), float(_SEED_BOOST)
        ).otherwise(1.0)

    return popularity.select("produto", transform(seeds, boost_seed).alias("buyers"))


def _with_cluster_probabilities(
    purchases: DataFrame, model: DataFrame, n_clusters: int
) -> DataFrame:
    """Return each customer's ``products`` and posterior cluster probabilities (``tastes``)."""
    totals = model.agg(
        expr(_per_cluster_array_sql("sum(buyers[{}])", n_clusters))
    ).first()[0]
    log_probs = zip_with(
        "buyers", lit(totals).cast("array<double>"), lambda b, t: log(b / t)
    )
    joined = Lookup(model.select("produto", log_probs.alias("logs"))).join_to(
        purchases, ["produto"]
    )
    customers = joined.groupBy("id_cliente").agg(
        collect_list("produto").alias("products"),
        expr(_per_cluster_array_sql("round(sum(logs[{}]), 9)", n_clusters)).alias(
            "fit"
        ),
    )
    customers = compute_once(customers, "best", array_max("fit"))
    customers = customers.withColumn("odds", expr("transform(fit, x -> exp(x - best))"))
    customers = compute_once(
        customers, "total", expr("aggregate(odds, 0D, (a, b) -> a + b)")
    )
    return customers.selectExpr(
        "id_cliente", "products", "transform(odds, x -> x / total) tastes"
    )


def _aggregate_buyer_weights(customers: DataFrame, n_clusters: int) -> DataFrame:
    """Sum each product's customer weights per cluster into ``buyers``."""
    weight = _HALF_WEIGHT_COUNT / (_HALF_WEIGHT_COUNT + size("products"))
    weights = (
        customers.withColumn("weight", weight)
        .select("weight", "tastes", explode("products").alias("produto"))
        .groupBy("produto")
        .agg(
            expr(_per_cluster_array_sql("sum(weight * tastes[{}])", n_clusters)),
            F.sum("weight"),
        )
    )
    return materialize(weights.toDF("produto", "buyers", "popularity"), "buyers")


def _with_prior(weights: DataFrame) -> DataFrame:
    total_popularity = weights.agg(F.sum("popularity")).first()[0] or 1
    prior = col("popularity") * (_PRIOR_PURCHASES / total_popularity)
    return weights.select(
        "produto", transform("buyers", lambda x: x + prior).alias("buyers")
    )
