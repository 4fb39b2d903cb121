"""Suggestion rules, repurchase curves and user segments; the small tables are made up for the tests."""

from __future__ import annotations

import math
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from basketrec import schemas
from basketrec.operators import repurchase, segments, suggestion_rules
from basketrec.operators.history import USER_FEATURE_COLUMNS
from basketrec.plans import behaviour, history, suggestions
from tests.conftest import assert_matches_sql, table_root


@pytest.mark.parametrize("root_name", ["small_root", "odd_root"])
@pytest.mark.parametrize("query,reference", [
    (suggestions.basket_suggestion_rules, suggestions.BASKET_SUGGESTION_RULES_SQL),
    (behaviour.repurchase_curves, behaviour.REPURCHASE_CURVES_SQL)])
def test_query_matches_reference_sql(spark, request, root_name, query, reference):
    root = request.getfixturevalue(root_name)
    assert_matches_sql(query(spark, root), root, reference)


def test_sets_in_exactly_one_basket_of_a_hundred_are_common(spark):
    # 700 baskets: seven hold products 1, 2 and 3, six hold 4 and 5, the others one product each.
    held = [(1, 2, 3)] * 7 + [(4, 5)] * 6 + [(6,)] * 687
    baskets = spark.createDataFrame([(i, p) for i, products in enumerate(held) for p in products], "order_id long, product_id long")
    expected = Counter(part for products in held for n in range(1, len(products) + 1) for part in combinations(products, n))
    sets = suggestion_rules.common_sets(baskets, len(held)).cache()
    assert {tuple(r["products"]): r["n_baskets"] for r in sets.collect()} == {s: n for s, n in expected.items() if n >= 7}
    rules = suggestion_rules.suggestion_rules(sets, len(held)).collect()
    assert len(rules) == 3 * 2 + 3
    assert all(r["n_baskets"] == 7 and r["confidence"] == 1 and math.isclose(r["lift"], 100) for r in rules)


def _orders(spark, rows):
    return spark.createDataFrame([(i, u, label, number, 0, 0, gap) for i, u, label, number, gap in rows], schemas.USER_ORDERS)


def test_waits_end_with_the_next_purchase_or_the_last_prior_order(spark):
    orders = _orders(spark, [(1, 1, "prior", 1, None), (2, 1, "prior", 2, 5.0), (3, 1, "prior", 3, 7.0), (4, 1, "train", 4, 9.0),
                             (5, 2, "prior", 1, None), (6, 2, "prior", 2, 30.0)])
    baskets = spark.createDataFrame([(1, 8), (2, 8), (5, 8), (3, 9)], "order_id long, product_id long")
    dated = repurchase.prior_dated_orders(orders)
    waits = sorted(tuple(r) for r in repurchase.waits(dated, baskets).collect())
    assert waits == [(8, 5, True), (8, 7, False), (8, 30, False), (9, 0, False)]
    curve = [tuple(r) for r in repurchase.repurchase_curves(dated, baskets).collect()]
    assert curve == [(8, 5, 3, 1, pytest.approx(1 / 3))]


def test_purchases_are_dealt_by_user_once_and_not_stored(spark):
    orders = _orders(spark, [(1, 1, "prior", 1, None), (2, 1, "prior", 2, 5.0)])
    baskets = spark.createDataFrame([(1, 8), (2, 8)], "order_id long, product_id long")
    waits = repurchase.waits(repurchase.prior_dated_orders(orders), baskets)
    assert waits.inputFiles() and all("/dated-orders-" in path for path in waits.inputFiles())
    assert waits._jdf.queryExecution().executedPlan().toString().count("REPARTITION_BY_COL") == 1


def test_empty_tables_give_no_rules_curves_or_segments(spark, tmp_path):
    baskets = spark.createDataFrame([], "order_id long, product_id long")
    sets = suggestion_rules.common_sets(baskets, 0)
    assert suggestion_rules.suggestion_rules(sets, 0).count() == 0
    assert repurchase.repurchase_curves(repurchase.prior_dated_orders(_orders(spark, [])), baskets).count() == 0
    users = spark.createDataFrame([], "user_id long, " + ", ".join(f"{name} double" for name in USER_FEATURE_COLUMNS))
    assert segments.segment_users(users)[0].count() == 0


def test_segments_are_close_groups_and_place_new_users(spark, tmp_path):
    root, kept = table_root("sf0.01"), str(tmp_path / "segments")
    rows = behaviour.user_segments(spark, root, kept).cache()
    sizes = [r["count"] for r in rows.groupBy("segment").count().orderBy("segment").collect()]
    assert len(sizes) == 5 and sizes == sorted(sizes, reverse=True)

    found = segments.Segments.read(spark, kept)
    users = history.user_features(spark, root)
    values = users.select("user_id", found.scaled().alias("scaled")).join(rows, "user_id").collect()
    assert len(values) == sum(sizes) == users.count()
    for number in range(1, 6):
        members = [r for r in values if r["segment"] == number]
        mean = [sum(r["scaled"][i] for r in members) / len(members) for i in range(6)]
        assert mean == pytest.approx(found.means[number - 1])
        assert all(math.isclose(r["distance"], math.dist(r["scaled"], mean), abs_tol=1e-9) for r in members)
    assert sum(r["distance"] ** 2 for r in values) <= 0.4 * sum(x * x for r in values for x in r["scaled"])

    placed = segments.place_users(users, found).select("user_id", F.col("segment").alias("nearest"))
    assert placed.join(rows, "user_id").where("nearest <> segment").count() <= 0.05 * len(values)


def test_missing_and_constant_features_count_as_average(spark):
    schema = "user_id long, " + ", ".join(f"{name} double" for name in USER_FEATURE_COLUMNS)
    users = spark.createDataFrame([(u, float(u % 2), 3.0, None, None, None, None) for u in range(5)] + [(9, *[None] * 6)], schema)
    rows, found = segments.segment_users(users)
    assert [r["distance"] for r in rows.collect()] == pytest.approx([0] * 6, abs=1e-9)
    assert len(found.means) == 3  # fewer different users than segments
