"""Named queries over the order history and the feature table, each taking ``(spark, root)``.

``root`` is the folder holding the source tables as ``<name>.parquet``.
Each query has its reference SQL (DuckDB, over views named like the tables)
as a constant next to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketrec.operators import history as ops
from basketrec.operators import ratings as rops
from basketrec.plans import sql
from basketrec.sources.tables import load_source_tables as _load_source_tables
from basketrec.sources.tables import read_table
from basketrec.session import materialize, new_run_dir


def _orders(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "user_orders")


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return ops.prior_order_lines(_orders(spark, root), read_table(spark, root, "order_product"))


def features(spark: SparkSession, root: str) -> DataFrame:
    """The 16-column feature table computed from the tables under ``root`` (lazy, not stored)."""
    return ops.build_features(_orders(spark, root), read_table(spark, root, "order_product"))


def rating_triples_of(spark: SparkSession, root: str, closed_top: bool = False) -> DataFrame:
    """Rating triples from the pair summary, without the feature table, of which they need nothing else."""
    pairs = materialize(ops.pair_summary(_lines(spark, root)), "pair-summary")
    return rops.pair_ratings(pairs, ops.product_stats(pairs), closed_top)


PRIOR_ORDERS_SQL = "SELECT * FROM user_orders WHERE eval_set = 'prior'"


def prior_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders labelled exactly 'prior', every copy kept."""
    return ops.prior_orders(_orders(spark, root))


PRIOR_ORDER_LINES_SQL = sql.with_ctes([sql.PRIOR_LINES], "SELECT * FROM prior_lines")


def prior_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Prior orders with their lines; an empty prior order keeps one padded row."""
    return _lines(spark, root)


USER_ORDER_STATS_SQL = sql.with_ctes([sql.USER_ORDER_STATS], "SELECT * FROM user_order_stats")


def user_order_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per user over all orders: last order number, total and mean gap in days."""
    return ops.user_order_stats(_orders(spark, root))


USER_BASKET_STATS_SQL = sql.with_ctes([sql.PRIOR_LINES, sql.USER_BASKET_STATS], "SELECT * FROM user_basket_stats")


def user_basket_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per user over prior lines: lines, distinct products, reorder ratio."""
    return ops.user_basket_stats(ops.pair_summary(_lines(spark, root)))


USER_REORDER_RATIO_EXCLUDING_FIRST_SQL = sql.with_ctes([sql.PRIOR_LINES], """
SELECT user_id,
       CAST(sum(CASE WHEN order_number > 1 AND product_id IS NOT NULL THEN reordered END) AS DOUBLE)
       / NULLIF(count(CASE WHEN order_number > 1 AND product_id IS NOT NULL THEN 1 END), 0) AS user_reorder_ratio
FROM prior_lines GROUP BY user_id""")


def user_reorder_ratio_excluding_first(spark: SparkSession, root: str) -> DataFrame:
    """Reorder ratio counting only real lines after each user's first order."""
    return ops.user_reorder_ratio_excluding_first(_lines(spark, root))


USER_PRODUCT_REORDER_SHARE_SQL = sql.with_ctes([sql.PRIOR_LINES], """
, pairs AS (SELECT user_id, product_id, count(DISTINCT order_number) AS n, min(order_number) AS first_number
            FROM prior_lines WHERE product_id IS NOT NULL GROUP BY user_id, product_id)
, last AS (SELECT user_id, max(order_number) AS last_number FROM prior_lines GROUP BY user_id)
SELECT p.user_id, p.product_id, CAST(p.n AS BIGINT) AS n_orders,
       CAST(l.last_number - p.first_number + 1 AS BIGINT) AS orders_since_first,
       p.n / (l.last_number - p.first_number + 1) AS reorder_share
FROM pairs p JOIN last l ON l.user_id = p.user_id""")


def user_product_reorder_share(spark: SparkSession, root: str) -> DataFrame:
    """Per bought (user, product): how many of the user's orders since the first purchase hold it."""
    return ops.user_product_reorder_share(ops.pair_summary(_lines(spark, root)))


DAYS_SINCE_LAST_PURCHASE_SQL = sql.with_ctes([sql.PRIOR_LINES], """
, o AS (SELECT DISTINCT order_id, user_id, eval_set, order_number, days_since_prior_order FROM user_orders)
, target AS (SELECT user_id, max(order_number) AS t FROM o WHERE eval_set IN ('train', 'test') GROUP BY user_id)
, pairs AS (SELECT user_id, product_id, max(order_number) AS m FROM prior_lines
            WHERE product_id IS NOT NULL GROUP BY user_id, product_id)
SELECT p.user_id, p.product_id, p.m AS last_order_number, t.t AS target_order_number,
       CAST((SELECT sum(coalesce(o.days_since_prior_order, 0)) FROM o
             WHERE o.user_id = p.user_id AND o.order_number > p.m AND o.order_number <= t.t) AS DOUBLE)
       AS days_since_last_purchase
FROM pairs p JOIN target t ON t.user_id = p.user_id""")


def days_since_last_purchase(spark: SparkSession, root: str) -> DataFrame:
    """Per bought (user, product): days from its last prior purchase to the user's held-back order."""
    orders = _orders(spark, root)
    pairs = ops.pair_summary(ops.prior_order_lines(orders, read_table(spark, root, "order_product")))
    return ops.days_since_last_purchase(orders, pairs)


BASKET_POSITION_DRIFT_SQL = sql.with_ctes([sql.PRIOR_LINES], """
, per_order AS (SELECT user_id, product_id, order_number, avg(add_to_cart_order) AS position
                FROM prior_lines WHERE product_id IS NOT NULL GROUP BY user_id, product_id, order_number)
SELECT user_id, product_id, CAST(count(*) AS BIGINT) AS n_orders,
       arg_min(position, order_number) FILTER (WHERE position IS NOT NULL) AS first_position,
       arg_max(position, order_number) FILTER (WHERE position IS NOT NULL) AS last_position,
       arg_max(position, order_number) FILTER (WHERE position IS NOT NULL)
       - arg_min(position, order_number) FILTER (WHERE position IS NOT NULL) AS drift
FROM per_order GROUP BY user_id, product_id HAVING count(*) >= 2""")


def basket_position_drift(spark: SparkSession, root: str) -> DataFrame:
    """How a repeatedly bought product's basket position moves from its first to its last prior order."""
    return ops.basket_position_drift(_lines(spark, root))


USER_PRODUCT_STATS_SQL = sql.with_ctes([sql.PRIOR_LINES, sql.USER_PRODUCT_STATS], "SELECT * FROM user_product_stats")


def user_product_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per (user, product) of the prior lines: rows, first and last order number, mean cart position."""
    return ops.user_product_stats(ops.pair_summary(_lines(spark, root)))


PURCHASE_SEQUENCE_SQL = sql.with_ctes([sql.PRIOR_LINES, sql.PURCHASE_SEQUENCE], "SELECT * FROM purchase_sequence")


def purchase_sequence(spark: SparkSession, root: str) -> DataFrame:
    """Every prior line with its purchase rank within (user, product)."""
    return ops.purchase_sequence(_lines(spark, root))


PRODUCT_STATS_SQL = sql.with_ctes([sql.PRIOR_LINES, sql.PURCHASE_SEQUENCE, sql.PRODUCT_STATS],
                                  "SELECT * FROM product_stats")


def product_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per product: prior lines, reorders, first- and second-time buyers."""
    return ops.product_stats(ops.pair_summary(_lines(spark, root)))


USER_FEATURES_SQL = sql.with_ctes([sql.PRIOR_LINES, sql.USER_ORDER_STATS, sql.USER_BASKET_STATS, sql.USER_FEATURES],
                                  "SELECT * FROM user_features")


def user_features(spark: SparkSession, root: str) -> DataFrame:
    """Every user with order statistics and (possibly NULL) basket statistics."""
    orders = _orders(spark, root)
    pairs = ops.pair_summary(ops.prior_order_lines(orders, read_table(spark, root, "order_product")))
    return ops.user_features(ops.user_order_stats(orders), ops.user_basket_stats(pairs))


USER_PRODUCT_FEATURES_SQL = sql.with_ctes(
    [sql.PRIOR_LINES, sql.USER_ORDER_STATS, sql.USER_BASKET_STATS, sql.USER_FEATURES, sql.USER_PRODUCT_STATS], """
SELECT u.user_id, p.product_id, u.max_order_number, u.sum_days_since_prior_order, u.avg_days_since_prior_order,
       u.total_products_by_userid, u.total_distinct_products_by_userid, u.user_reorder_ratio,
       p.total_orders_by_userprod, p.min_ordernumber_byuserprod, p.max_ordernumber_byuserprod,
       p.avg_addtocart_byuserprod
FROM user_features u LEFT JOIN user_product_stats p ON p.user_id = u.user_id""")


def user_product_features(spark: SparkSession, root: str) -> DataFrame:
    """User features fanned out to each bought (user, product)."""
    orders = _orders(spark, root)
    pairs = materialize(ops.pair_summary(ops.prior_order_lines(orders, read_table(spark, root, "order_product"))),
                        "pair-summary")
    users = ops.user_features(ops.user_order_stats(orders), ops.user_basket_stats(pairs))
    return ops.user_product_features(users, ops.user_product_stats(pairs))


FEATURE_TABLE_SQL = sql.with_ctes(sql.FEATURE_CHAIN, "SELECT * FROM features")


def build_feature_table(spark: SparkSession, root: str) -> DataFrame:
    """Run the feature job into a fresh store and read the stored snapshot back."""
    from basketrec.plans.feature_job import read_snapshot, run_feature_job

    store = new_run_dir(spark, "feature-store")
    folder = run_feature_job(spark, root, store)
    return read_snapshot(spark, store, folder)


ORDERS_PREVIEW_SQL = "SELECT * FROM user_orders ORDER BY order_id LIMIT 20"


def orders_preview(spark: SparkSession, root: str) -> DataFrame:
    """The 20 order rows with the smallest ids, to eyeball a load."""
    return rops.cap_rows(_orders(spark, root), 20, [F.col("order_id").asc()])


CAPPED_MODELLING_INPUT_SQL = sql.with_ctes(sql.FEATURE_CHAIN, """
SELECT user_id, product_id, user_reorder_ratio, product_seq_time_1, product_seq_time_2 FROM features
ORDER BY user_id, product_id NULLS FIRST LIMIT 2000000""")


def capped_modelling_input(spark: SparkSession, root: str) -> DataFrame:
    """The first 2,000,000 feature rows in (user, product) order, five modelling columns."""
    return rops.capped_modelling_input(features(spark, root))


PRODUCT_REORDER_RATINGS_SQL = sql.with_ctes([sql.PRIOR_LINES, sql.PURCHASE_SEQUENCE, sql.PRODUCT_STATS], f"""
SELECT product_id, p AS reorder_prob, CAST({sql.rating_case('p')} AS DOUBLE) AS rating FROM (
  SELECT product_id, CASE WHEN product_seq_time_1 = 0 THEN NULL
                          ELSE CAST(product_seq_time_2 AS DOUBLE) / product_seq_time_1 END AS p
  FROM product_stats WHERE product_id IS NOT NULL)""")


def product_reorder_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Each product's repeat-buyer share and its 1-5 rating."""
    return rops.product_reorder_ratings(ops.product_stats(ops.pair_summary(_lines(spark, root))))


RATING_INPUTS_SQL = sql.with_ctes(sql.FEATURE_CHAIN + [sql.RATING_TRIPLES], "SELECT * FROM rating_inputs")


def rating_inputs(spark: SparkSession, root: str) -> DataFrame:
    """Feature rows narrowed to user, product and reorder probability."""
    return rops.rating_inputs(features(spark, root))


RATING_TRIPLES_SQL = sql.with_ctes(sql.FEATURE_CHAIN + [sql.RATING_TRIPLES], "SELECT * FROM rating_triples")


def rating_triples(spark: SparkSession, root: str) -> DataFrame:
    """The model's full training set of (user, product, rating)."""
    return rating_triples_of(spark, root)


RATING_TRIPLES_CLOSED_TOP_SQL = sql.with_ctes(sql.FEATURE_CHAIN + [sql.rating_triples_cte(closed_top=True)],
                                              "SELECT * FROM rating_triples")


def rating_triples_closed_top(spark: SparkSession, root: str) -> DataFrame:
    """Training set with every reorder probability above 0.8 rated 5."""
    return rating_triples_of(spark, root, closed_top=True)


DISTINCT_RATED_USERS_SQL = sql.with_ctes(sql.FEATURE_CHAIN + [sql.RATING_TRIPLES],
                                         "SELECT DISTINCT user_id FROM rating_triples")


def distinct_rated_users(spark: SparkSession, root: str) -> DataFrame:
    """Users with at least one rating triple: those who get a list."""
    return rops.distinct_users(rating_triples_of(spark, root))


LOAD_SOURCE_TABLES_SQL = """
SELECT 'departments' AS table_name, count(*) AS n_rows FROM departments
UNION ALL SELECT 'aisles', count(*) FROM aisles
UNION ALL SELECT 'products', count(*) FROM products
UNION ALL SELECT 'user_orders', count(*) FROM user_orders
UNION ALL SELECT 'order_product', count(*) FROM order_product"""


def load_source_tables(spark: SparkSession, root: str) -> DataFrame:
    """Read the five feature-job tables with declared schemas and keep typed copies."""
    return _load_source_tables(spark, root, new_run_dir(spark, "typed-sources"))
