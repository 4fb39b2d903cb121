"""History and feature queries against their reference SQL, on clean and on dirty tables."""

from __future__ import annotations

import pytest

from basketrec.operators import history as ops
from basketrec.plans import history as h
from basketrec.sources.tables import read_table
from tests.conftest import assert_matches_sql

CASES = [
    (h.prior_orders, h.PRIOR_ORDERS_SQL),
    (h.prior_order_lines, h.PRIOR_ORDER_LINES_SQL),
    (h.user_order_stats, h.USER_ORDER_STATS_SQL),
    (h.user_basket_stats, h.USER_BASKET_STATS_SQL),
    (h.user_reorder_ratio_excluding_first, h.USER_REORDER_RATIO_EXCLUDING_FIRST_SQL),
    (h.user_product_stats, h.USER_PRODUCT_STATS_SQL),
    (h.user_product_reorder_share, h.USER_PRODUCT_REORDER_SHARE_SQL),
    (h.days_since_last_purchase, h.DAYS_SINCE_LAST_PURCHASE_SQL),
    (h.basket_position_drift, h.BASKET_POSITION_DRIFT_SQL),
    (h.purchase_sequence, h.PURCHASE_SEQUENCE_SQL),
    (h.product_stats, h.PRODUCT_STATS_SQL),
    (h.user_features, h.USER_FEATURES_SQL),
    (h.user_product_features, h.USER_PRODUCT_FEATURES_SQL),
    (h.build_feature_table, h.FEATURE_TABLE_SQL),
    (h.capped_modelling_input, h.CAPPED_MODELLING_INPUT_SQL),
    (h.product_reorder_ratings, h.PRODUCT_REORDER_RATINGS_SQL),
    (h.rating_inputs, h.RATING_INPUTS_SQL),
    (h.rating_triples, h.RATING_TRIPLES_SQL),
    (h.rating_triples_closed_top, h.RATING_TRIPLES_CLOSED_TOP_SQL),
    (h.distinct_rated_users, h.DISTINCT_RATED_USERS_SQL),
    (h.load_source_tables, h.LOAD_SOURCE_TABLES_SQL),
]


@pytest.mark.parametrize("query,reference", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("root_name", ["small_root", "odd_root"])
def test_query_matches_reference_sql(spark, request, root_name, query, reference):
    root = request.getfixturevalue(root_name)
    assert_matches_sql(query(spark, root), root, reference)


def test_orders_preview_is_the_twenty_smallest_ids(spark, odd_root):
    rows = h.orders_preview(spark, odd_root).collect()
    assert len(rows) == 20
    ids = [r["order_id"] for r in rows]
    assert ids == sorted(ids)
    from tests.conftest import duck_rows
    _, expected = duck_rows(odd_root, "SELECT order_id FROM user_orders ORDER BY order_id LIMIT 20")
    assert ids == [r[0] for r in expected]


def test_registered_views_answer_cte_queries(spark, odd_root):
    """SQL over the registered views gives the same product statistics as the DataFrame plan."""
    from basketrec.operators import history as ops
    from basketrec.sources.tables import read_table
    from tests.conftest import assert_same_rows, spark_rows

    orders, lines = read_table(spark, odd_root, "user_orders"), read_table(spark, odd_root, "order_product")
    ops.register_views(orders, lines)
    by_sql = spark.sql(f"""
        WITH ranked AS (
          SELECT product_id, reordered,
                 rank() OVER (PARTITION BY user_id, product_id ORDER BY order_number) AS seq
          FROM {ops.PRIOR_LINES_VIEW})
        SELECT product_id, count(product_id) AS total_products_by_productid, sum(reordered) AS total_reordered,
               count_if(seq = 1) AS product_seq_time_1, count_if(seq = 2) AS product_seq_time_2
        FROM ranked GROUP BY product_id""")
    by_frames = ops.product_stats(ops.pair_summary(ops.prior_order_lines(orders, lines)))
    assert_same_rows(spark_rows(by_sql), spark_rows(by_frames))
    assert spark.table(ops.ORDERS_VIEW).count() == orders.count()


def _shuffles(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_pairs_need_one_shuffle_after_the_lines_have_met_their_orders(spark, small_root):
    lines = ops.prior_order_lines(read_table(spark, small_root, "user_orders"),
                                  read_table(spark, small_root, "order_product").hint("merge"))
    assert _shuffles(ops.pair_summary(lines)) == _shuffles(lines) + 1


def test_stored_pairs_stay_in_place_for_the_feature_table(spark, small_root):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables of any size
    try:
        orders = read_table(spark, small_root, "user_orders")
        table = ops.build_features(orders, read_table(spark, small_root, "order_product"))
        assert _shuffles(table) == _shuffles(ops.user_order_stats(orders)) == 1
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
