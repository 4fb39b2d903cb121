"""Order history: prior orders, their lines, and the per-user / per-product feature groups.

Shuffle plan of the feature table at scale:

1. ``prior_order_lines``: prior orders left-join order lines on ``order_id``
   (both sides hash-partitioned on the order key; the catalog is not touched).
2. ``order_counts``: the joined lines are still dealt by order, so copies
   collapse there without a shuffle. One shuffle by user then serves the
   purchase-rank window, which runs over each pair's distinct order numbers,
   and ``pair_summary``. The lines of an order stay side by side on the way,
   which halves their compressed size against a shuffle by (user, product).
3. User and product statistics are re-aggregations of the pair summary, each
   with a map-side partial aggregate, so the skewed product (about a tenth of
   all lines) reaches its reducer as one row per map task.
4. The feature job stores the pair summary once: its three consumers
   are pruned to different plans, so nothing else would share that work.
5. ``feature_table``: the stored pairs lie in buckets by user and meet broadcast
   product statistics, so only the user features are shuffled to them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketrec.session import broadcast_stored, materialize, store_bucketed

PRIOR = "prior"

ORDER_COLUMNS = ["order_id", "user_id", "eval_set", "order_number", "order_dow", "order_hour_of_day",
                 "days_since_prior_order"]
LINE_COLUMNS = ["product_id", "add_to_cart_order", "reordered"]


def prior_orders(orders: DataFrame, eval_set: str = PRIOR) -> DataFrame:
    """Orders labelled exactly ``eval_set`` (case and blanks matter, NULL excluded); copies are kept."""
    return orders.where(F.col("eval_set") == F.lit(eval_set))


def prior_order_lines(orders: DataFrame, order_product: DataFrame, eval_set: str = PRIOR) -> DataFrame:
    """Prior orders with their lines.

    An order without lines yields one row with NULL line columns; lines of
    other or unknown orders drop out; repeated rows on either side multiply.
    Columns: the seven order columns, then product_id, add_to_cart_order, reordered.
    """
    lines = order_product.select("order_id", *LINE_COLUMNS)
    return prior_orders(orders, eval_set).select(*ORDER_COLUMNS).join(lines, "order_id", "left")


ORDERS_VIEW, PRIOR_LINES_VIEW = "orders_view", "order_products_prior"


def register_views(orders: DataFrame, order_product: DataFrame) -> None:
    """Expose all orders and the prior lines to ``spark.sql`` (CTE queries included) as temp views.

    The views are lazy plans, so SQL over them is optimized together with
    the scans like any DataFrame query.
    """
    orders.createOrReplaceTempView(ORDERS_VIEW)
    prior_order_lines(orders, order_product).createOrReplaceTempView(PRIOR_LINES_VIEW)


def user_order_stats(orders: DataFrame) -> DataFrame:
    """Per user over every order row (all labels): last order number, total and mean gap in days."""
    return orders.groupBy("user_id").agg(
        F.max("order_number").alias("max_order_number"),
        F.sum("days_since_prior_order").alias("sum_days_since_prior_order"),
        F.avg("days_since_prior_order").alias("avg_days_since_prior_order"),
    )


def order_counts(lines: DataFrame) -> DataFrame:
    """Per (user, product, order number) of the prior lines: copies and additive sums, NULL product included.

    Copies of a line belong to one order, by which ``prior_order_lines`` deals
    its rows, so they are collapsed before the only shuffle, the one by user.
    ``before`` is the number of the pair's rows with a smaller order number,
    a running sum over the pair's distinct order numbers only.
    """
    sums = ["s_reordered", "s_add_to_cart", "c", "n_add_to_cart"]
    per_line = lines.groupBy("order_id", "user_id", "order_number", "product_id").agg(
        F.sum("reordered").alias("s_reordered"),
        F.sum("add_to_cart_order").alias("s_add_to_cart"),
        F.count(F.lit(1)).alias("c"),
        F.count("add_to_cart_order").alias("n_add_to_cart"))
    per_order = (per_line.select("user_id", "order_number", "product_id", *sums).repartition("user_id")
                 .groupBy("user_id", "product_id", "order_number").agg(*[F.sum(c).alias(c) for c in sums]))
    earlier = (Window.partitionBy("user_id", "product_id").orderBy("order_number")
               .rowsBetween(Window.unboundedPreceding, -1))
    return per_order.withColumn("before", F.coalesce(F.sum("c").over(earlier), F.lit(0)))


COPIES_AT_ONCE = 4096


def repeat_rows(df: DataFrame, copies: str) -> DataFrame:
    """Every row as often as its count ``copies`` (long) says, without that column; none for 0.

    Rows are repeated in blocks, so no task ever holds a large group of copies.
    """
    columns = [c for c in df.columns if c != copies]
    starts = F.sequence(F.lit(0).cast("long"), F.col(copies) - 1, F.lit(COPIES_AT_ONCE).cast("long"))
    in_block = F.least(F.col(copies) - F.col("_start"), F.lit(COPIES_AT_ONCE)).cast("int")
    return (df.where(F.col(copies) > 0).select("*", F.explode(starts).alias("_start"))
            .select(*columns, F.explode(F.array_repeat(F.lit(True), in_block)).alias("_copy")).select(*columns))


def purchase_sequence(lines: DataFrame) -> DataFrame:
    """Rank each prior line within its (user, product) by order number.

    ``product_seq_time`` is SQL ``rank``: equal order numbers share a rank and
    leave a gap (1, 1, 2 rank 1, 1, 3). NULL products of a user form one group.
    Equal lines are counted before the shuffle and ranked as one row, which is
    then repeated by its count: the lines are read once, and a large group of
    copies is never sorted.
    """
    kept = ["user_id", "order_id", "order_number", "product_id", "reordered"]
    counted = lines.groupBy(*kept).agg(F.count(F.lit(1)).alias("copies"))
    earlier = (Window.partitionBy("user_id", "product_id").orderBy("order_number")
               .rangeBetween(Window.unboundedPreceding, -1))
    rank = (F.coalesce(F.sum("copies").over(earlier), F.lit(0)) + 1).cast("int").alias("product_seq_time")
    return repeat_rows(counted.select(*kept, "copies", rank), "copies")


def pair_summary(lines: DataFrame) -> DataFrame:
    """One row per (user_id, product_id) of the prior lines, NULL product included.

    Carries every additive quantity the user, pair and product statistics
    need, plus how many of the pair's rows rank first and second by order
    number, so the later groupings never revisit the lines. It is built from
    ``order_counts``, so copies are collapsed before any shuffle.
    """
    counts = order_counts(lines)
    return counts.groupBy("user_id", "product_id").agg(
        F.sum("c").alias("n_rows"),
        F.sum(F.when(F.col("product_id").isNotNull(), F.col("c")).otherwise(0)).alias("n_product_rows"),
        F.sum("s_reordered").alias("sum_reordered"),
        F.min("order_number").alias("min_order_number"),
        F.max("order_number").alias("max_order_number"),
        F.sum("s_add_to_cart").alias("sum_add_to_cart"),
        F.sum("n_add_to_cart").alias("n_add_to_cart"),
        # Rows ranked first: those with no earlier row; ranked second: those with exactly one.
        F.coalesce(F.sum(F.when(F.col("before") == 0, F.col("c"))), F.lit(0)).alias("n_seq_1"),
        F.coalesce(F.sum(F.when(F.col("before") == 1, F.col("c"))), F.lit(0)).alias("n_seq_2"),
        F.count(F.lit(1)).alias("n_order_numbers"),
    )


def user_product_stats(pairs: DataFrame, kept: list[str] | None = None) -> DataFrame:
    """Per (user, product): rows bought, first and last order number, mean basket position; and the columns ``kept``."""
    return pairs.select(
        "user_id", "product_id", *(kept or []),
        F.col("n_rows").alias("total_orders_by_userprod"),
        F.col("min_order_number").alias("min_ordernumber_byuserprod"),
        F.col("max_order_number").alias("max_ordernumber_byuserprod"),
        F.try_divide(F.col("sum_add_to_cart").cast("double"), F.col("n_add_to_cart"))
        .alias("avg_addtocart_byuserprod"),
    )


def user_reorder_ratio(sum_reordered: Column, n_rows: Column) -> Column:
    """Reordered lines over all of the user's prior line rows (first-order and padded rows included)."""
    return F.try_divide(sum_reordered.cast("double"), n_rows)


def user_basket_stats(pairs: DataFrame) -> DataFrame:
    """Per user with prior line rows: lines bought, exact distinct products, reorder ratio."""
    return pairs.groupBy("user_id").agg(
        F.sum("n_product_rows").alias("total_products_by_userid"),
        F.count("product_id").alias("total_distinct_products_by_userid"),
        user_reorder_ratio(F.sum("sum_reordered"), F.sum("n_rows")).alias("user_reorder_ratio"),
    )


def user_product_reorder_share(pairs: DataFrame) -> DataFrame:
    """Per bought (user, product): orders holding it over the user's prior orders since its first purchase.

    Orders are counted by order number: distinct order numbers with the
    product, over the span from its first order number to the user's last
    prior order number.
    """
    last = pairs.groupBy("user_id").agg(F.max("max_order_number").alias("last_order_number"))
    since = F.col("last_order_number") - F.col("min_order_number") + 1
    return (pairs.where(F.col("product_id").isNotNull()).join(last, "user_id")
            .select("user_id", "product_id", F.col("n_order_numbers").cast("long").alias("n_orders"),
                    since.cast("long").alias("orders_since_first"),
                    F.try_divide(F.col("n_order_numbers").cast("double"), since).alias("reorder_share")))


HELD_BACK_LABELS = ["train", "test"]
# Gaps are whole or fractional days; six decimals keep their sums exact.
GAP_TYPE = "decimal(18,6)"


def days_since_last_purchase(orders: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per bought (user, product): days from the last prior order holding it to the user's held-back order.

    The days are the gaps ``days_since_prior_order`` of the orders after that
    order up to the held-back one (NULL gaps count 0). Rather than a running
    sum per user, which would put a heavy user's whole history in one task,
    one distributed running total over (user, order number) is taken and
    differenced; the other users' totals cancel.
    """
    from basketrec.operators.ordering import running_totals

    distinct_orders = orders.dropDuplicates(["order_id"]).select(
        "user_id", "order_number", "eval_set",
        F.coalesce(F.col("days_since_prior_order"), F.lit(0)).cast(GAP_TYPE).alias("gap"))
    totals = running_totals(distinct_orders, [F.col("user_id").asc(), F.col("order_number").asc()], F.col("gap"),
                            out="before")
    through = (totals.groupBy("user_id", "order_number")
               .agg(F.max(F.col("before") + F.col("gap")).alias("through")))
    target = (distinct_orders.where(F.col("eval_set").isin(*HELD_BACK_LABELS))
              .groupBy("user_id").agg(F.max("order_number").alias("target_order_number")))
    at_target = through.select("user_id", F.col("order_number").alias("target_order_number"),
                               F.col("through").alias("through_target"))
    at_last = through.select("user_id", F.col("order_number").alias("last_order_number"),
                             F.col("through").alias("through_last"))
    bought = pairs.where(F.col("product_id").isNotNull()).select(
        "user_id", "product_id", F.col("max_order_number").alias("last_order_number"))
    joined = (bought.join(target, "user_id").join(at_target, ["user_id", "target_order_number"])
              .join(at_last, ["user_id", "last_order_number"], "left"))
    days = F.when(F.col("last_order_number") < F.col("target_order_number"),
                  (F.col("through_target") - F.col("through_last")).cast("double"))
    return joined.select("user_id", "product_id", "last_order_number", "target_order_number",
                         days.alias("days_since_last_purchase"))


def basket_position_drift(lines: DataFrame) -> DataFrame:
    """Per (user, product) bought in two or more prior orders: basket position at the first and last one.

    A position is the mean add-to-cart position of the product's lines in an
    order; first and last are taken over the orders whose position is known.
    Drift is last minus first, negative when the product moves to the front
    of the basket, as habitual items do.
    """
    counts = order_counts(lines).where(F.col("product_id").isNotNull())
    position = F.try_divide(F.col("s_add_to_cart").cast("double"), F.col("n_add_to_cart"))
    known = F.when(position.isNotNull(), F.col("order_number"))
    per_pair = counts.groupBy("user_id", "product_id").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.min_by(position, known).alias("first_position"),
        F.max_by(position, known).alias("last_position"))
    return (per_pair.where(F.col("n_orders") >= 2)
            .withColumn("drift", F.col("last_position") - F.col("first_position")))


def user_reorder_ratio_excluding_first(lines: DataFrame) -> DataFrame:
    """Reorder ratio over real lines after the first order only; NULL when the user has none."""
    counted = (F.col("order_number") > 1) & F.col("product_id").isNotNull()
    return lines.groupBy("user_id").agg(
        F.try_divide(F.sum(F.when(counted, F.col("reordered"))).cast("double"),
                     F.count(F.when(counted, F.lit(1)))).alias("user_reorder_ratio"))


def product_stats(pairs: DataFrame) -> DataFrame:
    """Per product (NULL one group): lines, reorders, buyers ranked first and second."""
    return pairs.groupBy("product_id").agg(
        F.sum("n_product_rows").alias("total_products_by_productid"),
        F.sum("sum_reordered").alias("total_reordered"),
        F.sum("n_seq_1").alias("product_seq_time_1"),
        F.sum("n_seq_2").alias("product_seq_time_2"),
    )


USER_FEATURE_COLUMNS = ["max_order_number", "sum_days_since_prior_order", "avg_days_since_prior_order",
                        "total_products_by_userid", "total_distinct_products_by_userid", "user_reorder_ratio"]
PAIR_FEATURE_COLUMNS = ["total_orders_by_userprod", "min_ordernumber_byuserprod", "max_ordernumber_byuserprod",
                        "avg_addtocart_byuserprod"]
PRODUCT_FEATURE_COLUMNS = ["total_products_by_productid", "total_reordered", "product_seq_time_1",
                           "product_seq_time_2"]


def user_features(order_stats: DataFrame, basket_stats: DataFrame) -> DataFrame:
    """Every user of the orders with whole-history order stats and prior-basket stats (NULL if none)."""
    return order_stats.join(basket_stats, "user_id", "left").select("user_id", *USER_FEATURE_COLUMNS)


def user_product_features(users: DataFrame, pair_stats: DataFrame) -> DataFrame:
    """Fan user features out to one row per bought (user, product); a user without pairs keeps one row."""
    return (users.join(pair_stats, "user_id", "left")
            .select("user_id", "product_id", *USER_FEATURE_COLUMNS, *PAIR_FEATURE_COLUMNS))


def feature_table(users: DataFrame, pairs: DataFrame) -> DataFrame:
    """The 16 feature columns, product_id first, from the user features and the pair summary.

    A user without pairs keeps one row. The NULL-product group of the product
    statistics never matches (plain equi-join), so rows without a product
    carry NULL product columns. The product statistics are stored and, unless
    there are very many, broadcast. Pairs stored in buckets by user then stay in
    place in both joins.
    """
    products = broadcast_stored(materialize(product_stats(pairs), "product-stats"))
    bought = user_product_stats(pairs).join(products, "product_id", "left")
    return (users.join(bought, "user_id", "left")
            .select("product_id", "user_id", *USER_FEATURE_COLUMNS, *PAIR_FEATURE_COLUMNS,
                    *PRODUCT_FEATURE_COLUMNS))


def complete_features(purchases: DataFrame) -> DataFrame:
    """The same 16 columns from stored pairs that carry their user's features as ``user_features``.

    Only the product statistics are missing in them, so no purchase is shuffled.
    """
    products = broadcast_stored(materialize(product_stats(purchases), "product-stats"))
    return (user_product_stats(purchases, ["user_features"]).join(products, "product_id", "left")
            .select("product_id", "user_id", "user_features.*", *PAIR_FEATURE_COLUMNS, *PRODUCT_FEATURE_COLUMNS))


def build_features(orders: DataFrame, order_product: DataFrame, store_pairs: bool = True) -> DataFrame:
    """The whole feature computation: orders and lines to the 16-column table.

    The pair summary feeds three groupings (user, pair and product), and
    Catalyst prunes each consumer to a different plan, so without
    ``store_pairs`` the lines would be joined and shuffled three times. With
    it, the summary is computed once and stored in the shared folder, which
    also cuts the lineage a lost executor would otherwise have to recompute.
    It is stored as it was dealt, by user, so the table needs no further shuffle
    of the pairs.
    """
    lines = prior_order_lines(orders, order_product)
    pairs = pair_summary(lines)
    if store_pairs:
        pairs = store_bucketed(pairs, "user_id", "pair-summary")
    users = user_features(user_order_stats(orders), user_basket_stats(pairs))
    return feature_table(users, pairs)
