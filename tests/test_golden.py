"""Hand-derived cases on tiny tables built here: features, ratings, ranks, top three, loads and lookups.

All rows are made up for the tests; each case states the expected result worked out by hand.
"""

from __future__ import annotations

import json
import math

import pytest
from pyspark.sql import functions as F

from basketrec import schemas
from basketrec.operators import history as ops
from basketrec.operators import publishing as pub
from basketrec.operators import ranking
from basketrec.operators.ratings import rating_triples
from basketrec.functions.columns import rating_bucket

ORDERS = [  # order_id, user_id, eval_set, order_number, days_since_prior_order
    (1, 1, "prior", 1, None), (2, 1, "prior", 2, 10.0), (3, 1, "prior", 3, 20.0), (4, 1, "train", 4, 30.0),
    (5, 2, "prior", 1, None), (6, 2, "prior", 2, 7.0), (7, 2, "prior", 3, 5.0),   # order 7 has no lines
    (8, 3, "test", 1, None),                                                       # user 3: no prior order
]
LINES = [  # order_id, product_id, add_to_cart_order, reordered
    (1, 10, 1, 0), (1, 20, 2, 0), (2, 10, 1, 1), (2, 30, 2, 0), (3, 20, 1, 1), (3, 10, 2, 1), (3, 40, 3, 0),
    (4, 30, 1, 1),   # a train line: counts in no prior feature
    (5, 10, 1, 0), (5, 20, 2, 0), (6, 10, 1, 1),
    (99, 50, 1, 0),  # no such order
]


@pytest.fixture()
def tables(spark):
    orders = spark.createDataFrame([(o, u, e, n, 0, 0, d) for o, u, e, n, d in ORDERS], schemas.USER_ORDERS)
    lines = spark.createDataFrame(LINES, schemas.ORDER_PRODUCT)
    return orders, lines


def _features(orders, lines):
    rows = ops.build_features(orders, lines, store_pairs=False).collect()
    return {(r["user_id"], r["product_id"]): r for r in rows}


def test_golden_feature_table(tables):
    got = _features(*tables)
    u1 = (4, 60.0, 20.0, 7, 4, 3 / 7)
    u2 = (3, 12.0, 6.0, 3, 2, 1 / 4)
    expected = {
        (1, 10): u1 + (3, 1, 3, 4 / 3) + (5, 3, 2, 2),
        (1, 20): u1 + (2, 1, 3, 3 / 2) + (3, 1, 2, 1),
        (1, 30): u1 + (1, 2, 2, 2.0) + (1, 0, 1, 0),
        (1, 40): u1 + (1, 3, 3, 3.0) + (1, 0, 1, 0),
        (2, 10): u2 + (2, 1, 2, 1.0) + (5, 3, 2, 2),
        (2, 20): u2 + (1, 1, 1, 2.0) + (3, 1, 2, 1),
        (2, None): u2 + (1, 3, 3, None) + (None, None, None, None),
        (3, None): (1, None, None, None, None, None) + (None,) * 8,
    }
    assert set(got) == set(expected)
    cols = schemas.FEATURES.fieldNames()[2:]
    for key, values in expected.items():
        row = got[key]
        for col, want in zip(cols, values):
            have = row[col]
            assert (have is None and want is None) or math.isclose(have, want), (key, col, have, want)


def test_product_stats_keep_an_unmatched_null_group(tables):
    orders, lines = tables
    stats = {r["product_id"]: tuple(r)[1:] for r in
             ops.product_stats(ops.pair_summary(ops.prior_order_lines(orders, lines))).collect()}
    assert stats[None] == (0, None, 1, 0)


def test_reorder_ratio_excluding_first_order(tables):
    orders, lines = tables
    got = {r["user_id"]: r["user_reorder_ratio"] for r in
           ops.user_reorder_ratio_excluding_first(ops.prior_order_lines(orders, lines)).collect()}
    assert math.isclose(got[1], 3 / 5) and math.isclose(got[2], 1.0)


def test_ratings_of_the_golden_products(tables):
    triples = {(r["user_id"], r["product_id"]): r["rating"] for r in
               rating_triples(ops.build_features(*tables, store_pairs=False)).collect()}
    assert triples == {(1, 10): 1.0, (1, 20): 3.0, (1, 30): 1.0, (1, 40): 1.0, (2, 10): 1.0, (2, 20): 3.0}


def test_rating_bucket_boundaries(spark):
    ps = [0.0, 0.2, 0.21, 0.4, 0.41, 0.6, 0.61, 0.8, 0.81, 0.99, 1.0, 1.5, None]
    default = [1, 1, 2, 2, 3, 3, 4, 4, 5, 5, 1, 1.5, None]
    closed = [1, 1, 2, 2, 3, 3, 4, 4, 5, 5, 5, 5, None]
    df = spark.createDataFrame([(p,) for p in ps], "p double")
    rows = df.select(rating_bucket("p").alias("d"), rating_bucket("p", closed_top=True).alias("c")).collect()
    assert [r["d"] for r in rows] == default
    assert [r["c"] for r in rows] == closed


@pytest.mark.parametrize("numbers,first,second", [([1, 1, 2], 2, 0), ([1, 2, 2], 1, 2)])
def test_repeated_lines_share_a_rank(spark, numbers, first, second):
    """One user buys one product on lines with these order numbers (repeated lines included)."""
    orders = spark.createDataFrame([(n, 1, "prior", n, 0, 0, None) for n in sorted(set(numbers))],
                                   schemas.USER_ORDERS)
    lines = spark.createDataFrame([(n, 10, 1, 0) for n in numbers], schemas.ORDER_PRODUCT)
    lined = ops.prior_order_lines(orders, lines)
    ranks = sorted(r["product_seq_time"] for r in ops.purchase_sequence(lined).collect())
    assert ranks == ([1, 1, 3] if numbers == [1, 1, 2] else [1, 2, 2])
    stats = ops.product_stats(ops.pair_summary(lined)).first()
    assert (stats["product_seq_time_1"], stats["product_seq_time_2"]) == (first, second)


def _injected_lists(spark):
    triples = spark.createDataFrame([(1, 10, 1.0), (1, 20, 3.0), (1, 30, 1.0), (1, 40, 1.0), (2, 10, 1.0),
                                     (2, 20, 3.0)], schemas.RATINGS)
    scores = spark.createDataFrame([(10, 1.2), (20, 2.9), (30, 1.0), (40, 1.0)], "product_id long, estimate_score double")
    return ranking.recommendation_lists(ranking.top_k_per_user(ranking.score_by_product(triples, scores)))


def test_top_three_with_injected_scores_and_tie_break(spark):
    lists = {r["user_id"]: list(r["products"]) for r in _injected_lists(spark).collect()}
    assert lists == {"1": [20, 10, 30], "2": [20, 10]}


def test_flatten_and_insert_if_absent(spark):
    flat = pub.flatten_recommendations(_injected_lists(spark))
    assert sorted(tuple(r) for r in flat.collect()) == [(1, 10, 0), (1, 20, 0), (1, 30, 0), (2, 10, 0), (2, 20, 0)]
    table = spark.createDataFrame([(1, 20, 7), (1, 99, 2)], schemas.RECOMMENDATION)
    added = pub.insert_if_absent(flat, table)
    assert added.count() == 4
    after = pub.load_result(table, flat)
    assert after.count() == 6
    assert sorted(tuple(r) for r in after.where(F.col("recommendation_count") > 0).collect()) == [(1, 20, 7),
                                                                                                 (1, 99, 2)]
    assert pub.insert_if_absent(flat, after).count() == 0


def test_lookup_hit_and_misses(spark):
    requests = spark.createDataFrame([(1, "2"), (2, "999"), (3, "01")], "request_id long, user_id string")
    got = {r["request_id"]: (r["status_code"], json.loads(r["body"])) for r in
           pub.lookup_responses(requests, _injected_lists(spark)).collect()}
    assert got == {1: (200, {"products": [20, 10]}), 2: (200, {"products": None}), 3: (200, {"products": None})}


@pytest.mark.parametrize("n", [0, 1, 4, 5, 7, 100])
def test_first_rows_by_key_matches_sort_and_limit(spark, n):
    """Made-up rows with uneven keys and NULL second keys: the cap equals a plain sort and limit."""
    from basketrec.operators.ordering import first_rows_by_key

    rows = [(3, 2), (1, None), (1, 5), (2, 1), (3, None), (3, 1), (1, 2), (5, 9)]
    df = spark.createDataFrame(rows, "k long, v long").repartition(3)
    def key(row):
        return row[0], -1 if row[1] is None else row[1]

    got = sorted((tuple(r) for r in first_rows_by_key(df, "k", [F.col("v").asc_nulls_first()], n).collect()),
                 key=key)
    assert got == sorted(rows, key=key)[:n]


def test_number_in_order_is_one_to_n(spark):
    from basketrec.operators.ordering import number_in_order

    df = spark.range(0, 1000).select((F.col("id") * 7919 % 1000).alias("x")).repartition(7)
    got = sorted((r["position"], r["x"]) for r in number_in_order(df, [F.col("x").desc()]).collect())
    assert got == [(i + 1, 999 - i) for i in range(1000)]


def test_basket_position_drift_of_the_golden_history(tables):
    orders, lines = tables
    got = {(r["user_id"], r["product_id"]): (r["n_orders"], r["first_position"], r["last_position"], r["drift"])
           for r in ops.basket_position_drift(ops.prior_order_lines(orders, lines)).collect()}
    assert got == {(1, 10): (3, 1.0, 2.0, 1.0), (1, 20): (2, 2.0, 1.0, -1.0), (2, 10): (2, 1.0, 1.0, 0.0)}
