"""Which product to suggest with what a basket already holds, from every set of products common in past baskets."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketrec.session import materialize

# A set is common if at least one basket in this many holds all of it.
ONE_IN = 100


def common_sets(baskets: DataFrame, n_baskets: int, one_in: int = ONE_IN) -> DataFrame:
    """``(products, n_baskets)``: every set of products held by at least one basket in ``one_in``, ascending inside.

    ``baskets`` holds the distinct ``(order_id, product_id)`` of ``n_baskets``
    baskets. Only common products are gathered per basket. There are at most
    ``one_in`` times as many of them as products in a mean basket, so neither
    a huge basket nor a huge catalog makes a large row.
    """
    least = max(1, -(-n_baskets // one_in))
    single = materialize(baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("n_baskets"))
                         .where(F.col("n_baskets") >= least), "common-products")
    held = materialize(baskets.join(single.select("product_id"), "product_id", "left_semi")
                       .groupBy("order_id").agg(F.collect_list("product_id").alias("products"))
                       .where(F.size("products") > 1).select("products"), "common-baskets")
    sets = single.select(F.array("product_id").alias("products"), "n_baskets")
    rows = held.count()
    if rows < least:
        return sets
    # Half a basket less than needed, so that rounding can't shift the bound.
    spread = int(baskets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = FPGrowth(itemsCol="products", minSupport=(least - 0.5) / rows, numPartitions=spread).fit(held).freqItemsets
    larger = found.where(F.size("items") > 1).select(F.array_sort("items").alias("products"), F.col("freq").alias("n_baskets"))
    return sets.unionByName(larger)


def suggestion_rules(sets: DataFrame, n_baskets: int) -> DataFrame:
    """One rule per common set of two or more products and product in it: suggest that product with the others.

    ``sets`` is read three times, so pass a stored table. Every part of a
    common set is common too, so all counts a rule needs are found in ``sets``.
    """
    given = sets.select(F.col("products").alias("basket_products"), F.col("n_baskets").alias("n_given"))
    alone = sets.where(F.size("products") == 1).select(F.col("products")[0].alias("suggested_product_id"),
                                                       F.col("n_baskets").alias("n_suggested"))
    rules = (sets.where(F.size("products") > 1)
             .select("products", "n_baskets", F.explode("products").alias("suggested_product_id"))
             .withColumn("basket_products", F.array_remove("products", F.col("suggested_product_id"))))
    confidence = F.col("n_baskets") / F.col("n_given")
    return (rules.join(given, "basket_products").join(alone, "suggested_product_id")
            .select("basket_products", "suggested_product_id", "n_baskets", confidence.alias("confidence"),
                    (confidence / (F.col("n_suggested") / F.lit(n_baskets))).alias("lift")))
