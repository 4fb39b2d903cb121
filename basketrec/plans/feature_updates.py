"""Keeping the feature table up to date from captured changes of the orders.

Recomputing every user's history for a few changed orders wastes most of the
work. Here the job keeps, beside the feature snapshots, a state of two tables
from which the feature table follows: the orders, and the purchase pairs with
their user's features. Applying changes recomputes the pairs and features of
the users whose orders changed and takes everyone else's as stored.

A change log has one row per distinct row of a changed order, with the order's
columns, ``change_id`` (greater is later) and ``copies``: how often the order
has that row after the change, 0 if the order was deleted. The state keeps the
last change of every order, deleted ones included. An order is only ever
replaced by a later change, so changes may arrive in any order, repeatedly, or
again after a restart.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketrec.operators import history as ops
from basketrec.session import broadcast_stored, completed_folders, discard, materialize, store_bucketed
from basketrec.sources.feature_store import write_features_csv

CHANGE_COLUMNS = ["change_id", *ops.ORDER_COLUMNS, "copies"]
# Written in this order; a version counts once the last one is complete.
STATE_TABLES = ["orders", "purchases"]


def order_images(orders: DataFrame, change_id: int) -> DataFrame:
    """The given order rows as rows of a change log: copies counted, all under one change."""
    return (orders.groupBy(*ops.ORDER_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .select(F.lit(change_id).cast("long").alias("change_id"), *ops.ORDER_COLUMNS, "copies"))


def _purchases(orders: DataFrame, pairs: DataFrame) -> DataFrame:
    """Every pair with its user's features; a user without pairs keeps one row."""
    users = ops.user_features(ops.user_order_stats(orders), ops.user_basket_stats(pairs))
    return users.select("user_id", F.struct(*ops.USER_FEATURE_COLUMNS).alias("user_features")).join(pairs, "user_id", "left")


def _pairs(orders: DataFrame, order_product: DataFrame) -> DataFrame:
    """The pair summary, stored as it was dealt, by user, so that it stays in place when the users' features join it."""
    return store_bucketed(ops.pair_summary(ops.prior_order_lines(orders, order_product)), "user_id", "pair-summary")


def _versions(spark: SparkSession, state_root: str) -> list[str]:
    return sorted(completed_folders(spark, state_root, f"{STATE_TABLES[-1]}/_SUCCESS"))


def read_state(spark: SparkSession, state_root: str) -> dict[str, DataFrame]:
    """The newest complete version of the state; one whose writing was cut short is passed over."""
    versions = _versions(spark, state_root)
    if not versions:
        raise FileNotFoundError(f"no complete feature state under {state_root}")
    return {name: spark.read.parquet(f"{state_root.rstrip('/')}/{versions[-1]}/{name}") for name in STATE_TABLES}


def _write_state(spark: SparkSession, state_root: str, tables: dict[str, DataFrame]) -> None:
    """Write a new version after the newest one, in a folder of its own: an attempt that failed is never touched."""
    versions = _versions(spark, state_root)
    number = int(versions[-1].split("-")[0]) + 1 if versions else 1
    folder = f"{state_root.rstrip('/')}/{number:08d}-{uuid.uuid4().hex[:8]}"
    for name in STATE_TABLES:
        tables[name].write.parquet(f"{folder}/{name}")


def start_state(orders: DataFrame, order_product: DataFrame, state_root: str) -> None:
    """Compute the first version of the state from all orders and their lines."""
    pairs = _pairs(orders, order_product)
    _write_state(orders.sparkSession, state_root, {"orders": order_images(orders, 0), "purchases": _purchases(orders, pairs)})
    discard(pairs)


def apply_changes(spark: SparkSession, changes: DataFrame, order_product: DataFrame, state_root: str) -> int:
    """Bring the state up to date with a change log; return how many order rows were new to it (0: nothing was written)."""
    state = read_state(spark, state_root)
    newest = F.max("change_id").over(Window.partitionBy("order_id"))
    latest = (changes.select(*CHANGE_COLUMNS).dropDuplicates().withColumn("newest", newest)
              .where(F.col("change_id") == F.col("newest")).drop("newest"))
    applied = (state["orders"].join(changes.select("order_id"), "order_id", "left_semi")
               .groupBy("order_id").agg(F.max("change_id").alias("applied")))
    images = materialize(latest.join(applied, "order_id", "left")
                         .where(F.col("applied").isNull() | (F.col("change_id") > F.col("applied")))
                         .select(*CHANGE_COLUMNS), "order-changes")
    n_images = images.count()
    if n_images == 0:
        return 0

    changed = broadcast_stored(images.select("order_id"))
    replaced = state["orders"].join(changed, "order_id", "left_semi")
    users = materialize(images.unionByName(replaced).select("user_id").where("user_id IS NOT NULL").distinct(),
                        "changed-users")
    changed_users = broadcast_stored(users)
    orders = state["orders"].join(changed, "order_id", "left_anti").unionByName(images)
    theirs = materialize(ops.repeat_rows(orders.join(changed_users, "user_id", "left_semi"), "copies"), "changed-histories")
    # Only the lines of these users' orders are shuffled.
    lines = order_product.join(broadcast_stored(theirs.select("order_id")), "order_id", "left_semi")
    pairs = _pairs(theirs, lines)
    others = state["purchases"].join(changed_users, "user_id", "left_anti")
    _write_state(spark, state_root, {"orders": orders, "purchases": others.unionByName(_purchases(theirs, pairs))})
    for table in (images, users, theirs, pairs):
        discard(table)
    return n_images


def write_snapshot(spark: SparkSession, state_root: str, store_root: str, run_ts: dt.datetime) -> str:
    """Write the feature table that follows from the state as a new snapshot of the store; return its folder.

    The product-wide columns of every buyer's row follow any sale, so they are joined anew to the
    stored purchases; no order or order line is read for it.
    """
    purchases = read_state(spark, state_root)["purchases"]
    return write_features_csv(ops.complete_features(purchases), store_root, run_ts)
