"""Laws of the feature table and independence of results from the partition count."""

from __future__ import annotations

from pyspark.sql import functions as F

from basketrec.plans import history, modelling
from basketrec.sources.tables import read_table
from tests.conftest import assert_same_rows, spark_rows


def test_feature_keys_are_unique_and_cover_every_user(spark, odd_root):
    feats = history.features(spark, odd_root)
    keys = feats.select("user_id", "product_id")
    assert keys.count() == keys.distinct().count()
    users = read_table(spark, odd_root, "user_orders").select("user_id").distinct()
    assert users.join(keys, "user_id", "left_anti").count() == 0
    absent = feats.where(F.col("product_id").isNotNull()).join(
        read_table(spark, odd_root, "products"), "product_id", "left_anti")
    assert absent.count() > 0, "product ids missing from the catalog still appear"


def test_second_purchases_never_exceed_first_without_repeated_lines(spark, small_root):
    lines = read_table(spark, small_root, "order_product").dropDuplicates()
    from basketrec.operators import history as ops

    stats = ops.product_stats(ops.pair_summary(ops.prior_order_lines(
        read_table(spark, small_root, "user_orders").dropDuplicates(), lines)))
    assert stats.where(F.col("product_seq_time_2") > F.col("product_seq_time_1")).count() == 0


def test_results_do_not_depend_on_the_partition_count(spark, odd_root):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for partitions in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            results.append((spark_rows(history.features(spark, odd_root)),
                            spark_rows(modelling.top_k_per_user(spark, odd_root))))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    (f3, k3), (f11, k11) = results
    assert_same_rows(f3, f11)
    assert_same_rows(k3, k11)
