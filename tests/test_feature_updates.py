"""Updating the feature table from order changes, and comparing snapshots. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from basketrec import schemas
from basketrec.operators import history as ops
from basketrec.operators.snapshots import changed_products, snapshot_changes
from basketrec.plans import feature_updates as updates
from basketrec.plans.feature_job import read_snapshot
from tests.conftest import assert_same_rows, spark_rows

# order_id, user_id, eval_set, order_number, days_since_prior_order; order 2 is held twice
ORDERS = [(1, 1, "prior", 1, None), (2, 1, "prior", 2, 10.0), (2, 1, "prior", 2, 10.0), (3, 1, "train", 3, 20.0),
          (4, 2, "prior", 1, None), (5, 2, None, 2, 7.0), (6, 3, "prior", 1, None), (7, 4, "prior", 1, 3.0)]
LINES = [(1, 10, 1, 0), (1, 20, 2, 0), (2, 10, 1, 1), (3, 20, 1, 1), (4, 10, 1, 0), (4, 10, 1, 0), (5, 30, 1, 0),
         (6, 20, 1, 0), (6, None, 2, 0), (8, 30, 1, 0), (8, 10, None, 1)]
AT = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def _orders(spark, rows):
    return spark.createDataFrame([(o, u, e, n, 0, 0, d) for o, u, e, n, d in rows], schemas.USER_ORDERS)


@pytest.fixture()
def lines(spark):
    return spark.createDataFrame(LINES, schemas.ORDER_PRODUCT)


@pytest.fixture()
def changes(spark):
    """User 1's last order becomes prior, user 3 loses the only order, user 2 gets order 8 twice, and
    order 4 is deleted and then put back."""
    def image(rows, change_id, deleted=False):
        images = updates.order_images(_orders(spark, rows), change_id)
        return images.withColumn("copies", F.lit(0).cast("long")) if deleted else images

    return [image([(3, 1, "prior", 3, 20.0)], 1), image([(6, 3, "prior", 1, None)], 2, deleted=True),
            image([(8, 2, "prior", 3, 4.0)] * 2, 3), image([(4, 2, "prior", 1, None)], 4, deleted=True),
            image([(4, 2, "prior", 1, None)], 5)]


CHANGED = [(1, 1, "prior", 1, None), (2, 1, "prior", 2, 10.0), (2, 1, "prior", 2, 10.0), (3, 1, "prior", 3, 20.0),
           (4, 2, "prior", 1, None), (5, 2, None, 2, 7.0), (8, 2, "prior", 3, 4.0), (8, 2, "prior", 3, 4.0),
           (7, 4, "prior", 1, 3.0)]


def _snapshot(spark, path, n=0):
    folder = updates.write_snapshot(spark, f"{path}/state", f"{path}/store", AT + dt.timedelta(days=n))
    return read_snapshot(spark, f"{path}/store", folder)


@pytest.mark.parametrize("batches", [[[0, 1, 2, 3, 4]], [[4], [3, 2], [1, 0, 2], [4]]], ids=["at once", "late and repeated"])
def test_changes_give_the_features_of_the_changed_orders(spark, lines, changes, tmp_path, batches):
    updates.start_state(_orders(spark, ORDERS), lines, f"{tmp_path}/state")
    assert_same_rows(spark_rows(_snapshot(spark, tmp_path)), spark_rows(ops.build_features(_orders(spark, ORDERS), lines)))
    for batch in batches:
        log = changes[batch[0]]
        for i in batch[1:]:
            log = log.unionByName(changes[i])
        updates.apply_changes(spark, log.unionByName(log), lines, f"{tmp_path}/state")
    assert_same_rows(spark_rows(_snapshot(spark, tmp_path, 1)), spark_rows(ops.build_features(_orders(spark, CHANGED), lines)))
    assert updates.apply_changes(spark, changes[2], lines, f"{tmp_path}/state") == 0


def test_a_version_cut_short_is_passed_over(spark, lines, changes, tmp_path):
    state = f"{tmp_path}/state"
    updates.start_state(_orders(spark, ORDERS), lines, state)
    expected = spark_rows(_snapshot(spark, tmp_path))
    changes[1].write.parquet(f"{state}/00000002-stopped/orders")  # the other tables were never written
    assert_same_rows(spark_rows(_snapshot(spark, tmp_path, 1)), expected)
    assert updates.apply_changes(spark, changes[1], lines, state) == 1
    assert 3 not in [r["user_id"] for r in _snapshot(spark, tmp_path, 2).collect()]


def test_snapshot_changes_of_known_rows(spark):
    features = ops.build_features(_orders(spark, ORDERS), spark.createDataFrame(LINES, schemas.ORDER_PRODUCT))
    before = features.where("user_id <> 4")
    after = (features.where("NOT (user_id = 1 AND product_id = 20)")
             .withColumn("avg_addtocart_byuserprod", F.col("avg_addtocart_byuserprod") * (1 + 1e-12))
             .withColumn("max_order_number", F.expr("IF(user_id = 3 AND product_id IS NULL, NULL, max_order_number)"))
             .withColumn("user_reorder_ratio", F.expr("IF(user_id = 3 AND product_id IS NULL, 0.5, user_reorder_ratio)"))
             .withColumn("total_reordered", F.expr("IF(product_id = 10, 99, total_reordered)")))
    got = {(r["user_id"], r["product_id"]): (r["change"], r["changed_columns"]) for r in snapshot_changes(before, after).collect()}
    names = ["max_order_number", "user_reorder_ratio"]
    assert got == {(1, 20): ("removed", None), (3, None): ("changed", names), (4, None): ("added", None)}
    back = {(r["user_id"], r["product_id"]): (r["change"], r["changed_columns"]) for r in snapshot_changes(after, before).collect()}
    assert back == {(1, 20): ("added", None), (3, None): ("changed", names), (4, None): ("removed", None)}
    assert snapshot_changes(before, before).count() == 0
    assert [r["product_id"] for r in changed_products(before, after).collect()] == [10]


def test_a_snapshot_of_the_state_moves_no_purchases(spark, lines, tmp_path):
    updates.start_state(_orders(spark, ORDERS), lines, f"{tmp_path}/state")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables of any size
    try:
        table = ops.complete_features(updates.read_state(spark, f"{tmp_path}/state")["purchases"])
        assert "Exchange hashpartitioning" not in table._jdf.queryExecution().executedPlan().toString()
        assert_same_rows(spark_rows(table), spark_rows(ops.build_features(_orders(spark, ORDERS), lines)))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
