"""Checks on the source tables and the request log before they feed the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketrec.functions.text import strict_decimal_id
from basketrec.session import materialize

ORDER_COLUMNS = ["order_id", "user_id", "eval_set", "order_number", "order_dow", "order_hour_of_day",
                 "days_since_prior_order"]
LINE_COLUMNS = ["order_id", "product_id", "add_to_cart_order", "reordered"]


def duplicate_orders_report(orders: DataFrame) -> DataFrame:
    """Order ids on more than one row, with their copy count and whether all copies are identical.

    Identity is tested as min(row) <=> max(row) over the whole-row struct, in
    one partial aggregate per order id (NULL fields compare equal).
    """
    row = F.struct(*ORDER_COLUMNS)
    return (orders.groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("copies"), F.min(row).alias("lo"), F.max(row).alias("hi"))
            .where(F.col("copies") > 1)
            .select("order_id", "copies", F.col("lo").eqNullSafe(F.col("hi")).alias("identical")))


def order_history_checks(orders: DataFrame, eval_set: str = "prior") -> DataFrame:
    """Per user: rows, orders, last order number, gap-free numbering, prior orders, last label.

    Rows sharing an order id are copies, so the first pass collapses them to
    one row per order (map-side), and the second works on orders only.
    """
    per_order = orders.groupBy("user_id", "order_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.max("order_number").alias("order_number"),
        F.bool_or(F.col("eval_set") == eval_set).alias("is_prior"),
        F.min("eval_set").alias("eval_set"))
    # Latest order first; among equals a non-NULL label first, then the smallest label.
    last = F.min(F.struct(-F.col("order_number"), F.col("eval_set").isNull(), F.col("eval_set")))
    stats = per_order.groupBy("user_id").agg(
        F.sum("n_rows").alias("n_rows"),
        F.count(F.lit(1)).alias("n_orders"),
        F.max("order_number").alias("max_order_number"),
        F.min("order_number").alias("min_order_number"),
        F.count_distinct("order_number").alias("n_numbers"),
        F.count_if(F.col("is_prior")).alias("n_prior_orders"),
        last.alias("last"))
    numbering_ok = (F.col("min_order_number") == 1) & (F.col("n_numbers") == F.col("max_order_number"))
    return stats.select("user_id", "n_rows", "n_orders", "max_order_number", numbering_ok.alias("numbering_ok"),
                        "n_prior_orders", F.col("last")["eval_set"].alias("last_eval_set"))


NULL_PRODUCT, UNKNOWN_ORDER, UNKNOWN_PRODUCT, DUPLICATE = "null_product", "unknown_order", "unknown_product", "duplicate"


COPIES_PER_TASK_ROW = 10_000


def quarantine_order_lines(order_product: DataFrame, orders: DataFrame,
                           products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the lines into (accepted, quarantined).

    Accepted rows are the distinct lines passing every check; quarantined rows
    carry their reason, one per rejected input row: the first failed check, or
    ``duplicate`` for every copy beyond the first of a passing line.

    Identical lines are counted before anything else, so a large group of
    copies is one row from then on. The checked lines are stored once and
    nothing is grouped after the joins, which leaves Spark free to split the
    lines of a very common product over several tasks.
    """
    known_orders = orders.select("order_id").distinct().withColumn("known_order", F.lit(True))
    known_products = products.select("product_id").distinct().withColumn("known_product", F.lit(True))
    counted = order_product.groupBy(*LINE_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    reason = (F.when(F.col("product_id").isNull(), F.lit(NULL_PRODUCT))
              .when(F.col("known_order").isNull(), F.lit(UNKNOWN_ORDER))
              .when(F.col("known_product").isNull(), F.lit(UNKNOWN_PRODUCT)))
    checked = materialize(counted.join(known_orders, "order_id", "left").join(known_products, "product_id", "left")
                          .select(*LINE_COLUMNS, reason.alias("reason"), "n"), "checked-lines")
    accepted = checked.where(F.col("reason").isNull()).select(*LINE_COLUMNS)
    rejected = checked.select(*LINE_COLUMNS, F.coalesce("reason", F.lit(DUPLICATE)).alias("reason"),
                              (F.col("n") - F.col("reason").isNull().cast("long")).alias("n")).where(F.col("n") > 0)
    # Rejected lines are repeated in runs, spread over the tasks, so that no task writes all copies of one line.
    runs = (rejected.withColumn("run", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("n") - 1) / COPIES_PER_TASK_ROW))))
            .repartition(*LINE_COLUMNS, "run"))
    copies = F.least(F.lit(COPIES_PER_TASK_ROW), F.col("n") - F.col("run") * COPIES_PER_TASK_ROW).cast("int")
    return accepted, runs.withColumn("copy", F.explode(F.array_repeat(F.lit(True), copies))).select(*LINE_COLUMNS, "reason")


MISSING, MALFORMED, UNKNOWN_USER, KNOWN_USER = "missing", "malformed", "unknown_user", "known_user"


def lookup_request_validation(requests: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per request id with the status of its raw user header."""
    users = orders.select("user_id").distinct().select(F.col("user_id").alias("known_id"))
    distinct_requests = requests.dropDuplicates(["request_id"]).select("request_id", "user_id")
    well_formed = strict_decimal_id(F.col("user_id"))
    parsed = distinct_requests.withColumn("as_id", F.when(well_formed, F.col("user_id").try_cast("long")))
    joined = parsed.join(users, parsed["as_id"] == users["known_id"], "left")
    status = (F.when(F.col("user_id").isNull(), F.lit(MISSING))
              .when(~well_formed, F.lit(MALFORMED))
              .when(F.col("known_id").isNull(), F.lit(UNKNOWN_USER))
              .otherwise(F.lit(KNOWN_USER)))
    return joined.select("request_id", "user_id", status.alias("status"))
