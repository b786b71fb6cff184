"""Exact item co-occurrence counts for market basket analysis."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    when,
    xxhash64,
)

from tillbook.functions.columns import all_not_null
from tillbook.operators.joins import broadcast_if_small
from tillbook.storage import materialize

TILE_SIZE = 64
# Each unexpanded basket uses one bit of a bitmask stored as a long.
_MAX_UNTILED_BASKET_SIZE = 63


def frequent_pairs(
    df: DataFrame,
    basket_col: str,
    item_col: str,
    min_support: int,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Find item pairs that share at least ``min_support`` baskets, with counts and lift.

    Returns ``item_a < item_b``, ``n_both``, ``n_a``, ``n_b`` and ``lift``. Items are deduplicated
    per basket, so a basket is never larger than the catalogue. Pairs are partially aggregated in
    the task that generates them. No basket is capped or skipped; skew is handled in two ways:

    - The ``min_support - 1`` largest baskets cannot make a pair frequent on their own. They are
      not expanded; their counts are added from a bitmask to the pairs found in other baskets.
    - Any other large basket is pruned of items below ``min_support`` and split into tiles that
      separate tasks expand.
    """
    baskets = materialize(
        df.filter(all_not_null(basket_col, item_col))
        .groupBy(col(basket_col).alias("basket"))
        .agg(sort_array(collect_set(item_col)).alias("items"))
        .withColumn("size", size("items")),
        "baskets",
    )
    by_size = baskets.orderBy(desc("size"), "basket").select("basket")
    largest = by_size.take(min(min_support - 1, _MAX_UNTILED_BASKET_SIZE))
    bits = (when(col("basket") == row.basket, 1 << i) for i, row in enumerate(largest))
    baskets = baskets.withColumn("bit", coalesce(*bits, lit(0)))
    basket_items = baskets.select(
        "basket", "size", "bit", explode("items").alias("item")
    )
    frequent_items = broadcast_if_small(
        basket_items.groupBy("item")
        .agg(count("*").alias("n"), bit_or("bit").alias("bits"))
        .filter(col("n") >= min_support)
    )

    should_expand = col("bit") == 0
    is_small = col("size") <= tile_size
    large_basket_items = basket_items.filter(should_expand & ~is_small).join(
        frequent_items, "item", "left_semi"
    )
    pairs = _pairs_in_row(baskets.filter(should_expand & is_small))
    n_both = col("count") + bit_count(col("bits_a").bitwiseAND(col("bits_b")))
    return (
        pairs.union(_pairs_by_tile(large_basket_items, tile_size))
        .groupBy("item_a", "item_b")
        .count()
        .join(frequent_items.toDF("item_a", "n_a", "bits_a"), "item_a")
        .join(frequent_items.toDF("item_b", "n_b", "bits_b"), "item_b")
        .select("item_a", "item_b", n_both.alias("n_both"), "n_a", "n_b")
        .filter(col("n_both") >= min_support)
        .withColumn(
            "lift", col("n_both") * float(baskets.count()) / col("n_a") / col("n_b")
        )
    )


def _pairs_in_row(baskets: DataFrame) -> DataFrame:
    exploded = baskets.select(
        "items", "size", posexplode("items").alias("place", "item_a")
    )
    return exploded.selectExpr(
        "item_a", "explode(slice(items, place + 2, size)) AS item_b"
    )


def _pairs_by_tile(basket_items: DataFrame, tile_size: int) -> DataFrame:
    n_tiles = ceil(col("size") / tile_size)
    salted = basket_items.select(
        "basket",
        col("item").alias("item_a"),
        pmod(xxhash64("item"), n_tiles).alias("tile"),
    )
    replicated = basket_items.select(
        "basket",
        col("item").alias("item_b"),
        explode(sequence(lit(0), n_tiles - 1)).alias("tile"),
    )
    # A broadcast join would leave all tiles of a basket in the task that read it.
    pairs = salted.join(replicated.hint("merge"), ["basket", "tile"])
    return pairs.filter(col("item_a") < col("item_b")).select("item_a", "item_b")
