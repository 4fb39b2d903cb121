"""How soon buyers come back for a product, allowing for histories that end before they could."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketrec.operators.history import GAP_TYPE, prior_orders
from basketrec.operators.ordering import running_totals
from basketrec.session import materialize


def dated_orders(orders: DataFrame) -> DataFrame:
    """Distinct orders with ``day``: the summed gaps up to and including each, whose differences count within a user.

    The days run on from one user to the next, so that a user with a very
    long history needs no task of their own.
    """
    gap = F.coalesce(F.col("days_since_prior_order"), F.lit(0)).cast(GAP_TYPE)
    distinct = orders.dropDuplicates(["order_id"]).select("order_id", "user_id", "eval_set", "order_number", gap.alias("gap"))
    totals = running_totals(distinct, [F.col("user_id").asc(), F.col("order_number").asc(), F.col("order_id").asc()],
                            F.col("gap"))
    return totals.select("order_id", "user_id", "eval_set", "order_number", (F.col("before") + F.col("gap")).alias("day"))


def waits(orders: DataFrame, baskets: DataFrame) -> DataFrame:
    """``(product_id, days, bought)``: from each purchase to the same user's next one of that product, in whole days.

    Without a next one the wait ends at the user's last prior order and
    ``bought`` is false. ``orders`` are the prior ones of ``dated_orders``,
    ``baskets`` their distinct products. The orders carry the days left until
    their user's last one, so the purchases, many times as many, are only
    joined by order and then dealt by user. The products of an order stay side
    by side on the way, which compresses well.
    """
    last = orders.groupBy("user_id").agg(F.max_by("day", F.struct("order_number", "order_id")).alias("last_day"))
    until_last = orders.join(last, "user_id").select(
        "order_id", "user_id", "order_number", (F.col("last_day") - F.col("day")).cast(GAP_TYPE).alias("days_left"))
    purchases = (until_last.join(baskets, "order_id").select("user_id", "order_number", "order_id", "days_left", "product_id")
                 .repartition("user_id"))
    in_order = Window.partitionBy("user_id", "product_id").orderBy("order_number", "order_id")
    left_at_next = F.lead("days_left").over(in_order)
    return purchases.select("product_id", "days_left", left_at_next.alias("left_at_next")).select(
        "product_id", F.round(F.col("days_left") - F.coalesce("left_at_next", F.lit(0))).cast("int").alias("days"),
        F.col("left_at_next").isNotNull().alias("bought"))


def repurchase_curves(orders: DataFrame, baskets: DataFrame) -> DataFrame:
    """Per product and number of days after which someone bought it again, the share who did so by then (Kaplan-Meier).

    Waits are counted per product and length first, so the windows hold one row per length.
    """
    counted = waits(orders, baskets).groupBy("product_id", "days").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("bought").alias("n_bought"))
    longest_first = Window.partitionBy("product_id").orderBy(F.desc("days"))
    shortest_first = Window.partitionBy("product_id").orderBy("days")
    waiting = counted.withColumn("n_waiting", F.sum("n").over(longest_first)).where("n_bought > 0")
    still_waiting = F.product(1 - F.col("n_bought") / F.col("n_waiting")).over(shortest_first)
    return waiting.select("product_id", "days", "n_waiting", "n_bought", (1 - still_waiting).alias("share_bought"))


def prior_dated_orders(orders: DataFrame) -> DataFrame:
    """The prior orders of ``dated_orders``, stored, as the curves read them twice."""
    return materialize(prior_orders(dated_orders(orders)), "dated-orders")
