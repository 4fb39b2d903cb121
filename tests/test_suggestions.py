"""Related and new products, next-order prediction, parameter tuning; the small tables are made up for the tests."""

from __future__ import annotations

import math
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketrec import schemas
from basketrec.operators import baskets, next_order
from basketrec.operators.history import build_features
from basketrec.plans import modelling, suggestions
from tests.conftest import assert_matches_sql


@pytest.mark.parametrize("root_name", ["small_root", "odd_root"])
@pytest.mark.parametrize("query,reference", [(suggestions.related_products, suggestions.RELATED_PRODUCTS_SQL),
                                             (suggestions.recommend_new_products, suggestions.RECOMMEND_NEW_PRODUCTS_SQL)])
def test_query_matches_reference_sql(spark, request, root_name, query, reference):
    root = request.getfixturevalue(root_name)
    assert_matches_sql(query(spark, root), root, reference)


def test_a_very_large_basket_is_counted_in_slices(spark):
    held = {1: range(300), 2: range(0, 300, 7), 3: [5]}
    rows = spark.createDataFrame([(o, p) for o, products in held.items() for p in products], "order_id long, product_id long")
    expected = Counter(pair for products in held.values() for pair in combinations(products, 2))
    got = {(r["a"], r["b"]): r["n_together"] for r in baskets.pair_counts(rows, slice_size=20).collect()}
    assert got == expected


def test_empty_tables_suggest_nothing(spark):
    orders, lines = (spark.createDataFrame([], schema) for schema in (schemas.USER_ORDERS, schemas.ORDER_PRODUCT))
    related = baskets.related_products(baskets.basket_products(orders, lines))
    assert baskets.new_products(baskets.user_purchases(orders, lines), related).count() == related.count() == 0


def test_next_order_predictions_beat_the_mean(spark, small_root):
    rows = modelling.predict_next_order(spark, small_root).collect()
    assert len({(r["user_id"], r["product_id"]) for r in rows}) == len(rows)
    assert all(0 <= r["probability"] <= 1 and (r["bought"] is None) == (r["target"] == "test") for r in rows)
    known = [r for r in rows if r["bought"] is not None]
    mean = sum(r["bought"] for r in known) / len(known)

    def loss(pairs):
        return -sum(math.log(p if bought else 1 - p) for bought, p in pairs) / len(known)
    clipped = [(r["bought"], min(max(r["probability"], 1e-6), 1 - 1e-6)) for r in known]
    assert loss(clipped) <= 0.9 * loss([(r["bought"], mean) for r in known])


def test_feature_rows_stay_with_their_user_when_labelled(spark):
    orders = spark.createDataFrame([(1, 1, "prior", 1, 0, 0, None), (2, 1, "train", 2, 0, 0, 3.0), (3, 2, "prior", 1, 0, 0, None),
                                    (4, 2, "test", 2, 0, 0, 3.0), (5, 3, "prior", 1, 0, 0, None), (6, 3, "train", 2, 0, 0, 3.0)],
                                   schemas.USER_ORDERS)
    lines = spark.createDataFrame([(1, 7, 1, 0), (1, 8, 2, 0), (2, 8, 1, 1), (2, 8, 1, 1), (2, None, 2, 0), (3, 7, 1, 0), (4, 7, 1, 1),
                                   (5, 7, 1, 0)], schemas.ORDER_PRODUCT)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables of any size
    try:
        labelled = next_order.labelled_candidates(build_features(orders, lines), orders, lines)
        assert "product_id" not in "".join(re.findall(r"hashpartitioning\(.*?\)", labelled._jdf.queryExecution().executedPlan().toString()))
        rows = labelled.select("user_id", "product_id", "target", "bought").collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert sorted(tuple(r) for r in rows) == [(1, 7, "train", 0), (1, 8, "train", 1), (2, 7, "test", None), (3, 7, "train", 0)]


def test_no_user_is_scored_by_a_model_that_saw_them(spark):
    names = list(next_order.predictors())
    rows = spark.range(600).select(
        F.col("id").alias("user_id"), F.lit(1).cast("long").alias("product_id"), F.lit("train").alias("target"),
        next_order.user_fold("id").alias("fold"), *[F.lit(0.0).alias(name) for name in names])
    # Without any evidence a model can only learn the share of the users it was fitted on: here 1 or 0 by fold.
    labelled = rows.withColumn("bought", (F.col("fold") == 0).cast("int"))
    models = next_order.fit_next_order_models(labelled)
    assert models[0] == 0.0
    counts = Counter(r["fold"] for r in rows.select("fold").collect())
    for r in next_order.score_next_order(labelled, models).join(rows.select("user_id", "fold"), "user_id").collect():
        others = sum(n for fold, n in counts.items() if fold != r["fold"])
        share = 0 if r["fold"] == 0 else counts[0] / others
        assert r["probability"] == pytest.approx(share, abs=1e-4)


def test_suggested_products_are_spread_out_only_at_their_user(spark):
    purchases = spark.createDataFrame([(1, 10), (1, 20), (2, 10), (3, 40)], "user_id long, product_id long")
    related = spark.createDataFrame([(10, 20, 0.5), (10, 30, 0.4), (20, 10, 0.5), (20, 30, 0.3)],
                                    "product_id long, related_product_id long, similarity double")
    found = baskets.new_products(purchases, related)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert {r["user_id"]: r["products"] for r in found.collect()} == {"1": [30], "2": [20, 30]}
    # So few purchases go to one task, and nothing is dealt out again after it.
    assert "Exchange SinglePartition" in plan and "hashpartitioning(user_id" not in plan
