"""What is bought together: product pairs in the same basket, related products and products to try.

Pairs come from each basket's list of products. A basket of many
products is cut into slices that meet the whole basket one by one, so its
pairs, whose number grows with the square of its size, come from many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketrec.operators.history import prior_orders
from basketrec.operators.ranking import recommendation_lists
from basketrec.session import materialize

# Products of one basket that a task pairs with all others of it.
BASKET_SLICE = 200
RELATED = 10
# Two numbers each for so many products take about 300 MB of memory, and spare all pairs of products two shuffles.
BROADCAST_PRODUCTS = 4_000_000
NEW_PRODUCTS = 3
# Purchases that a task spreads out to their related products, about ten times as many rows.
PURCHASES_AT_ONCE = 200_000


def basket_products(orders: DataFrame, order_product: DataFrame) -> DataFrame:
    """``(order_id, product_id)``: the distinct products of every prior order."""
    ids = prior_orders(orders).select("order_id").distinct()
    lines = order_product.where(F.col("product_id").isNotNull()).select("order_id", "product_id")
    return lines.join(ids, "order_id", "left_semi").distinct()


def pair_counts(baskets: DataFrame, slice_size: int = BASKET_SLICE) -> DataFrame:
    """``(a, b, n_together)`` with a < b: how many baskets hold both products.

    The products of a basket are gathered once. A basket of at most ``slice_size`` gives its pairs on the spot.
    """
    gathered = baskets.groupBy("order_id").agg(F.array_sort(F.collect_list("product_id")).alias("products"))
    size = F.size("products")
    ordinary = (gathered.where(size <= slice_size).select("products", F.posexplode("products").alias("place", "a"))
                .select("a", F.explode(F.slice("products", F.col("place") + 2, size)).alias("b")))
    large = gathered.where(size > slice_size).select(
        "order_id", F.ceil(size / slice_size).alias("slices"), F.explode("products").alias("product_id"))
    a = large.select("order_id", F.pmod(F.xxhash64("product_id"), "slices").alias("slice"), F.col("product_id").alias("a"))
    b = large.select("order_id", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)).alias("slice"),
                     F.col("product_id").alias("b"))
    pairs = ordinary.unionByName(a.join(b, ["order_id", "slice"]).where("a < b").select("a", "b"))
    return pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n_together"))


def related_products(baskets: DataFrame, k: int = RELATED, slice_size: int = BASKET_SLICE) -> DataFrame:
    """For each product the ``k`` products with the highest cosine similarity of their baskets.

    The similarity of two products is the number of baskets with both over
    the geometric mean of the numbers with each. ``baskets`` is read three times, so pass a stored table.
    """
    n = materialize(baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")), "product-baskets")
    if n.count() <= BROADCAST_PRODUCTS:
        n = F.broadcast(n)
    counted = (pair_counts(baskets, slice_size)
               .join(n.select(F.col("product_id").alias("a"), F.col("n").alias("n_a")), "a")
               .join(n.select(F.col("product_id").alias("b"), F.col("n").alias("n_b")), "b"))
    similarity = F.col("n_together") / F.sqrt(F.col("n_a").cast("double") * F.col("n_b"))
    both_ways = F.explode(F.array(F.struct(F.col("a").alias("product_id"), F.col("b").alias("related_product_id")),
                                  F.struct(F.col("b").alias("product_id"), F.col("a").alias("related_product_id"))))
    pairs = (counted.select(both_ways.alias("pair"), "n_together", similarity.alias("similarity"))
             .select("pair.*", "n_together", "similarity"))
    order = Window.partitionBy("product_id").orderBy(F.round("similarity", 9).desc(), "related_product_id")
    return (pairs.withColumn("position", F.row_number().over(order)).where(F.col("position") <= k)
            .select("product_id", "position", "related_product_id", "n_together", "similarity"))


def new_products(purchases: DataFrame, related: DataFrame, k: int = NEW_PRODUCTS) -> DataFrame:
    """``(user_id, products)``: up to ``k`` products related to what each user bought, without those already bought.

    ``purchases`` holds distinct ``(user_id, product_id)``. Each goes to its
    user once, with the list of related products, and is spread out only there.
    It takes part in the sums as a row of its own that marks the product as
    bought, so scoring and leaving out need one grouping and no further join.
    """
    entry = F.struct(F.col("related_product_id").alias("product_id"), "similarity")
    lists = related.groupBy("product_id").agg(F.collect_list(entry).alias("related"))
    bought = F.array(F.struct("product_id", F.lit(None).cast("double").alias("similarity")))
    parts = purchases.count() // PURCHASES_AT_ONCE + 1
    # The merge join leaves a product's buyers side by side, so that their equal lists compress well on the way.
    scores = (purchases.join(lists.hint("merge"), "product_id", "left").repartition(parts, "user_id")
              .select("user_id", F.inline(F.concat(bought, F.coalesce("related", F.array()))))
              .groupBy("user_id", "product_id")
              .agg(F.sum("similarity").alias("score"), F.bool_or(F.col("similarity").isNull()).alias("bought"))
              .where(~F.col("bought")))
    order = Window.partitionBy("user_id").orderBy(F.round("score", 9).desc(), "product_id")
    best = scores.withColumn("position", F.row_number().over(order)).where(F.col("position") <= k)
    return recommendation_lists(best)


def user_purchases(orders: DataFrame, order_product: DataFrame) -> DataFrame:
    """Distinct ``(user_id, product_id)`` of the prior orders."""
    return (prior_orders(orders).select("order_id", "user_id")
            .join(order_product.where(F.col("product_id").isNotNull()).select("order_id", "product_id"), "order_id")
            .select("user_id", "product_id").distinct())
