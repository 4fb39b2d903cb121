"""Named descriptive and data-quality queries, each taking ``(spark, root)``, with reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketrec.operators import analytics as ops
from basketrec.operators import history
from basketrec.operators import quality
from basketrec.plans import sql
from basketrec.session import new_run_dir
from basketrec.sources.tables import read_table


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return history.prior_order_lines(read_table(spark, root, "user_orders"), read_table(spark, root, "order_product"))


def _rates_sql(key: str, name: str, table: str) -> str:
    return sql.with_ctes([sql.PRIOR_LINES], f"""
SELECT p.{key}, n.{name}, CAST(count(*) AS BIGINT) AS n_lines, CAST(sum(l.reordered) AS BIGINT) AS n_reordered,
       CAST(sum(l.reordered) AS DOUBLE) / count(*) AS reorder_rate
FROM prior_lines l LEFT JOIN products p ON p.product_id = l.product_id
LEFT JOIN {table} n ON n.{key} = p.{key}
WHERE l.product_id IS NOT NULL
GROUP BY p.{key}, n.{name}""")


DEPARTMENT_REORDER_RATES_SQL = _rates_sql("department_id", "department", "departments")


def department_reorder_rates(spark: SparkSession, root: str) -> DataFrame:
    """Share of each department's prior-order lines that are reorders."""
    return ops.reorder_rates_by(_lines(spark, root), read_table(spark, root, "products"),
                                read_table(spark, root, "departments"), "department_id", "department")


AISLE_REORDER_RATES_SQL = _rates_sql("aisle_id", "aisle", "aisles")


def aisle_reorder_rates(spark: SparkSession, root: str) -> DataFrame:
    """Share of each aisle's prior-order lines that are reorders."""
    return ops.reorder_rates_by(_lines(spark, root), read_table(spark, root, "products"),
                                read_table(spark, root, "aisles"), "aisle_id", "aisle")


REORDER_RATES_ROLLUP_SQL = sql.with_ctes([sql.PRIOR_LINES], """
SELECT CASE GROUPING(department_id, aisle_id, l.product_id) WHEN 7 THEN 'all' WHEN 3 THEN 'department' WHEN 1 THEN 'aisle'
       ELSE 'product' END AS level, department_id, aisle_id, l.product_id, CAST(count(*) AS BIGINT) AS n_lines,
       CAST(sum(reordered) AS BIGINT) AS n_reordered, CAST(sum(reordered) AS DOUBLE) / count(*) AS reorder_rate
FROM prior_lines l LEFT JOIN products p ON p.product_id = l.product_id WHERE l.product_id IS NOT NULL
GROUP BY ROLLUP (department_id, aisle_id, l.product_id)""")


def reorder_rates_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Reorder rates at every level of the catalog in one report."""
    return ops.reorder_rates_rollup(_lines(spark, root), read_table(spark, root, "products"))


PRODUCT_POPULARITY_TOP10_SQL = sql.with_ctes([sql.PRIOR_LINES], """
SELECT CAST(row_number() OVER (ORDER BY c.n_lines DESC, c.product_id) AS INTEGER) AS position,
       c.product_id, p.product_name, c.n_lines
FROM (SELECT product_id, CAST(count(*) AS BIGINT) AS n_lines FROM prior_lines
      WHERE product_id IS NOT NULL GROUP BY product_id ORDER BY n_lines DESC, product_id LIMIT 10) c
LEFT JOIN products p ON p.product_id = c.product_id""")


def product_popularity_top10(spark: SparkSession, root: str) -> DataFrame:
    """The ten products on the most prior-order lines, with names."""
    return ops.product_popularity_top(_lines(spark, root), read_table(spark, root, "products"), 10)


REORDER_RATE_BY_WEEKDAY_HOUR_SQL = sql.with_ctes([sql.PRIOR_LINES], """
SELECT order_dow, order_hour_of_day, CAST(count(*) AS BIGINT) AS n_lines,
       CAST(sum(reordered) AS BIGINT) AS n_reordered, CAST(sum(reordered) AS DOUBLE) / count(*) AS reorder_rate
FROM prior_lines WHERE product_id IS NOT NULL GROUP BY order_dow, order_hour_of_day""")


def reorder_rate_by_weekday_hour(spark: SparkSession, root: str) -> DataFrame:
    """Reorder rate of prior lines per day of week and hour of day."""
    return ops.reorder_rate_by_weekday_hour(_lines(spark, root))


DAYS_BETWEEN_ORDERS_DISTRIBUTION_SQL = """
SELECT days_since_prior_order, CAST(count(*) AS BIGINT) AS n_orders,
       count(*) / (SELECT count(*) FROM user_orders) AS share
FROM user_orders GROUP BY days_since_prior_order"""


def days_between_orders_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Distribution of the gap in days between consecutive orders, over all order rows."""
    return ops.days_between_orders_distribution(read_table(spark, root, "user_orders"))


EXACT_DISTINCT_BUYERS_SQL = sql.with_ctes([sql.PRIOR_LINES], """
SELECT product_id, CAST(count(DISTINCT user_id) AS BIGINT) AS buyers
FROM prior_lines WHERE product_id IS NOT NULL GROUP BY product_id""")


def approx_distinct_buyers_per_product(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct prior buyers per product (HLL sketch)."""
    return ops.approx_distinct_buyers(_lines(spark, root))


BASKET_SIZES_SQL = """
SELECT l.order_id, count(*) AS basket_size FROM order_product l
WHERE l.order_id IN (SELECT order_id FROM user_orders WHERE eval_set = 'prior') GROUP BY l.order_id"""


def approx_basket_size_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of prior basket size."""
    sizes = ops.basket_sizes(read_table(spark, root, "user_orders"), read_table(spark, root, "order_product"))
    return ops.approx_basket_size_percentiles(sizes)


APPROX_TOP_PRODUCTS_SQL = sql.with_ctes([sql.PRIOR_LINES], """
SELECT product_id, n_lines_est FROM (
  SELECT product_id, CAST(count(*) AS BIGINT) AS n_lines_est, sum(count(*)) OVER () AS total
  FROM prior_lines WHERE product_id IS NOT NULL GROUP BY product_id)
WHERE n_lines_est >= 0.01 * total""")


def approx_top_products(spark: SparkSession, root: str) -> DataFrame:
    """Products on at least 1% of prior-order lines, with their line counts."""
    return ops.heavy_hitter_products(_lines(spark, root), 0.01)


NAME_NORM_SQL = "lower(trim(regexp_replace(nfc_normalize(p.product_name), '\\s+', ' ', 'g')))"

CATALOG_ENRICHMENT_SQL = f"""
SELECT p.product_id, p.product_name, {NAME_NORM_SQL} AS name_norm, a.aisle, d.department
FROM products p LEFT JOIN aisles a ON a.aisle_id = p.aisle_id
LEFT JOIN departments d ON d.department_id = p.department_id"""


def catalog_enrichment(spark: SparkSession, root: str) -> DataFrame:
    """Products with aisle and department names and a normalized name."""
    return ops.catalog_enrichment(read_table(spark, root, "products"), read_table(spark, root, "aisles"),
                                  read_table(spark, root, "departments"))


SIMILAR_NAME_PRODUCTS_SQL = f"""
SELECT name_norm, list_sort(list(product_id)) AS product_ids, CAST(count(*) AS BIGINT) AS n FROM (
  SELECT p.product_id, {NAME_NORM_SQL} AS name_norm FROM products p) WHERE name_norm IS NOT NULL
GROUP BY name_norm HAVING count(*) >= 2"""


def similar_name_products(spark: SparkSession, root: str) -> DataFrame:
    """Products whose names coincide once case and spacing are ignored."""
    return ops.similar_name_products(read_table(spark, root, "products"))


DUPLICATE_ORDERS_REPORT_SQL = """
SELECT order_id, CAST(count(*) AS BIGINT) AS copies,
       count(DISTINCT (order_id, user_id, eval_set, order_number, order_dow, order_hour_of_day,
                       days_since_prior_order)) = 1 AS identical
FROM user_orders GROUP BY order_id HAVING count(*) > 1"""


def duplicate_orders_report(spark: SparkSession, root: str) -> DataFrame:
    """Order ids on several rows, and whether their copies are identical."""
    return quality.duplicate_orders_report(read_table(spark, root, "user_orders"))


ORDER_HISTORY_CHECKS_SQL = """
SELECT user_id, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT order_id) AS BIGINT) AS n_orders,
       max(order_number) AS max_order_number,
       (min(order_number) = 1 AND count(DISTINCT order_number) = max(order_number)) AS numbering_ok,
       CAST(count(DISTINCT CASE WHEN eval_set = 'prior' THEN order_id END) AS BIGINT) AS n_prior_orders,
       min(eval_set) FILTER (WHERE order_number = mx) AS last_eval_set
FROM (SELECT *, max(order_number) OVER (PARTITION BY user_id) AS mx FROM user_orders)
GROUP BY user_id"""


def order_history_checks(spark: SparkSession, root: str) -> DataFrame:
    """Per user: counts, gap-free numbering, prior orders and the label of the last order."""
    return quality.order_history_checks(read_table(spark, root, "user_orders"))


ORDER_LINE_QUARANTINE_SQL = """
WITH checked AS (
  SELECT l.*, CASE WHEN l.product_id IS NULL THEN 'null_product'
                   WHEN l.order_id NOT IN (SELECT order_id FROM user_orders) THEN 'unknown_order'
                   WHEN l.product_id NOT IN (SELECT product_id FROM products) THEN 'unknown_product' END AS reason
  FROM order_product l
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY order_id, product_id, add_to_cart_order, reordered) AS copy
  FROM checked WHERE reason IS NULL
)
SELECT order_id, product_id, add_to_cart_order, reordered, reason FROM checked WHERE reason IS NOT NULL
UNION ALL
SELECT order_id, product_id, add_to_cart_order, reordered, 'duplicate' FROM numbered WHERE copy > 1"""


def order_line_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Validate order lines; store accepted and quarantined rows; return the quarantined ones."""
    accepted, quarantined = quality.quarantine_order_lines(
        read_table(spark, root, "order_product"), read_table(spark, root, "user_orders"),
        read_table(spark, root, "products"))
    out = new_run_dir(spark, "order-line-checks")
    accepted.write.parquet(f"{out}/accepted")
    quarantined.write.parquet(f"{out}/quarantined")
    return spark.read.parquet(f"{out}/quarantined")


LOOKUP_REQUEST_VALIDATION_SQL = """
SELECT r.request_id, r.user_id,
       CASE WHEN r.user_id IS NULL THEN 'missing'
            WHEN NOT regexp_full_match(r.user_id, '0|[1-9][0-9]*') THEN 'malformed'
            WHEN NOT EXISTS (SELECT 1 FROM user_orders o WHERE CAST(o.user_id AS VARCHAR) = r.user_id)
                 THEN 'unknown_user'
            ELSE 'known_user' END AS status
FROM (SELECT DISTINCT request_id, user_id FROM lookup_requests) r"""


def lookup_request_validation(spark: SparkSession, root: str) -> DataFrame:
    """Classify each logged request by its user header; store the ones not for a known user."""
    checked = quality.lookup_request_validation(read_table(spark, root, "lookup_requests"),
                                                read_table(spark, root, "user_orders"))
    out = new_run_dir(spark, "request-checks")
    checked.write.parquet(f"{out}/checked")
    stored = spark.read.parquet(f"{out}/checked")
    stored.where(stored["status"] != quality.KNOWN_USER).write.parquet(f"{out}/quarantine")
    return stored


DEPARTMENT_SHARE_BY_USER_SQL = sql.with_ctes([sql.PRIOR_LINES], """
, per_dept AS (SELECT l.user_id, p.department_id, count(*) AS n
               FROM prior_lines l LEFT JOIN products p ON p.product_id = l.product_id
               WHERE l.product_id IS NOT NULL GROUP BY l.user_id, p.department_id)
SELECT x.user_id, x.department_id, d.department, CAST(x.n AS BIGINT) AS n_lines,
       x.n / sum(x.n) OVER (PARTITION BY x.user_id) AS share
FROM per_dept x LEFT JOIN departments d ON d.department_id = x.department_id""")


def department_share_by_user(spark: SparkSession, root: str) -> DataFrame:
    """Each user's prior lines per department and their share of the user's lines."""
    pairs = history.pair_summary(_lines(spark, root))
    return ops.department_share_by_user(pairs, read_table(spark, root, "products"),
                                        read_table(spark, root, "departments"))
