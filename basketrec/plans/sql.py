"""Shared SQL building blocks for the reference SQL of the queries (DuckDB dialect).

Each query module states its own reference SQL as a top-level constant built
from these common table expressions, so a query and the SQL that states what
it returns sit side by side.
"""

from __future__ import annotations

PRIOR_LINES = """
prior_lines AS (
  SELECT o.order_id, o.user_id, o.eval_set, o.order_number, o.order_dow, o.order_hour_of_day,
         o.days_since_prior_order, l.product_id, l.add_to_cart_order, l.reordered
  FROM user_orders o LEFT JOIN order_product l ON o.order_id = l.order_id
  WHERE o.eval_set = 'prior'
)"""

USER_ORDER_STATS = """
user_order_stats AS (
  SELECT user_id, max(order_number) AS max_order_number,
         sum(days_since_prior_order) AS sum_days_since_prior_order,
         avg(days_since_prior_order) AS avg_days_since_prior_order
  FROM user_orders GROUP BY user_id
)"""

USER_BASKET_STATS = """
user_basket_stats AS (
  SELECT user_id, CAST(count(product_id) AS BIGINT) AS total_products_by_userid,
         CAST(count(DISTINCT product_id) AS BIGINT) AS total_distinct_products_by_userid,
         CAST(sum(reordered) AS DOUBLE) / count(*) AS user_reorder_ratio
  FROM prior_lines GROUP BY user_id
)"""

USER_PRODUCT_STATS = """
user_product_stats AS (
  SELECT user_id, product_id, CAST(count(*) AS BIGINT) AS total_orders_by_userprod,
         min(order_number) AS min_ordernumber_byuserprod, max(order_number) AS max_ordernumber_byuserprod,
         avg(add_to_cart_order) AS avg_addtocart_byuserprod
  FROM prior_lines GROUP BY user_id, product_id
)"""

PURCHASE_SEQUENCE = """
purchase_sequence AS (
  SELECT user_id, order_id, order_number, product_id, reordered,
         CAST(rank() OVER (PARTITION BY user_id, product_id ORDER BY order_number) AS INTEGER) AS product_seq_time
  FROM prior_lines
)"""

PRODUCT_STATS = """
product_stats AS (
  SELECT product_id, CAST(count(product_id) AS BIGINT) AS total_products_by_productid,
         CAST(sum(reordered) AS BIGINT) AS total_reordered,
         CAST(sum(CASE WHEN product_seq_time = 1 THEN 1 ELSE 0 END) AS BIGINT) AS product_seq_time_1,
         CAST(sum(CASE WHEN product_seq_time = 2 THEN 1 ELSE 0 END) AS BIGINT) AS product_seq_time_2
  FROM purchase_sequence GROUP BY product_id
)"""

USER_FEATURES = """
user_features AS (
  SELECT s.user_id, s.max_order_number, s.sum_days_since_prior_order, s.avg_days_since_prior_order,
         b.total_products_by_userid, b.total_distinct_products_by_userid, b.user_reorder_ratio
  FROM user_order_stats s LEFT JOIN user_basket_stats b ON s.user_id = b.user_id
)"""

FEATURES = """
features AS (
  SELECT p.product_id, u.user_id, u.max_order_number, u.sum_days_since_prior_order,
         u.avg_days_since_prior_order, u.total_products_by_userid, u.total_distinct_products_by_userid,
         u.user_reorder_ratio, p.total_orders_by_userprod, p.min_ordernumber_byuserprod,
         p.max_ordernumber_byuserprod, p.avg_addtocart_byuserprod, ps.total_products_by_productid,
         ps.total_reordered, ps.product_seq_time_1, ps.product_seq_time_2
  FROM user_features u
  LEFT JOIN user_product_stats p ON p.user_id = u.user_id
  LEFT JOIN product_stats ps ON ps.product_id = p.product_id
)"""

# p <= 0.2 rates 1, <= 0.4 rates 2, <= 0.6 rates 3, <= 0.8 rates 4, < 1 rates 5, else p itself
# (with closed_top: otherwise 5).
def rating_case(p: str, closed_top: bool = False) -> str:
    top = f"WHEN {p} IS NOT NULL THEN 5.0 END" if closed_top else f"WHEN {p} < 1.0 THEN 5.0 ELSE {p} END"
    return (f"CASE WHEN {p} <= 0.2 THEN 1.0 WHEN {p} <= 0.4 THEN 2.0 WHEN {p} <= 0.6 THEN 3.0 "
            f"WHEN {p} <= 0.8 THEN 4.0 {top}")


def rating_triples_cte(closed_top: bool = False) -> str:
    return f"""
rating_inputs AS (
  SELECT user_id, product_id,
         CASE WHEN product_seq_time_1 = 0 THEN NULL
              ELSE CAST(product_seq_time_2 AS DOUBLE) / product_seq_time_1 END AS reorder_prob
  FROM features
),
rating_triples AS (
  SELECT user_id, product_id, rating FROM (
    SELECT user_id, product_id, CAST({rating_case('reorder_prob', closed_top)} AS DOUBLE) AS rating
    FROM rating_inputs WHERE product_id IS NOT NULL
  ) WHERE rating IS NOT NULL
)"""


RATING_TRIPLES = rating_triples_cte()

FEATURE_CHAIN = [PRIOR_LINES, USER_ORDER_STATS, USER_BASKET_STATS, USER_PRODUCT_STATS, PURCHASE_SEQUENCE,
                 PRODUCT_STATS, USER_FEATURES, FEATURES]


def with_ctes(ctes: list[str], body: str) -> str:
    """``WITH`` the given common table expressions, then ``body``."""
    return "WITH " + ",".join(ctes) + "\n" + body
