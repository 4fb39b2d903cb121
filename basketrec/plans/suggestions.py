"""Named queries on what is bought together, each taking ``(spark, root)``, with reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketrec.operators import baskets as ops
from basketrec.operators import suggestion_rules as rules
from basketrec.session import materialize
from basketrec.sources.tables import read_table

RELATED_PRODUCTS = """
WITH baskets AS (SELECT DISTINCT order_id, product_id FROM order_product
                 WHERE product_id IS NOT NULL AND order_id IN (SELECT order_id FROM user_orders WHERE eval_set = 'prior')),
n AS (SELECT product_id, count(*) AS n FROM baskets GROUP BY product_id),
pairs AS (SELECT x.product_id AS i, y.product_id AS j, count(*) AS n_together
          FROM baskets x JOIN baskets y ON x.order_id = y.order_id AND x.product_id <> y.product_id GROUP BY ALL),
similar_pairs AS (SELECT i, j, n_together, n_together / sqrt(a.n::DOUBLE * b.n) AS similarity
                  FROM pairs JOIN n a ON a.product_id = i JOIN n b ON b.product_id = j),
related AS (SELECT i AS product_id, CAST(row_number() OVER (PARTITION BY i ORDER BY round(similarity, 9) DESC, j) AS INTEGER)
                   AS position, j AS related_product_id, CAST(n_together AS BIGINT) AS n_together, similarity
            FROM similar_pairs QUALIFY position <= 10)"""

RELATED_PRODUCTS_SQL = RELATED_PRODUCTS + "\nSELECT * FROM related"


def related_products(spark: SparkSession, root: str) -> DataFrame:
    """For each product, the ten products found most often in the same baskets, relative to how common both are."""
    baskets = ops.basket_products(read_table(spark, root, "user_orders"), read_table(spark, root, "order_product"))
    return ops.related_products(materialize(baskets, "baskets"))


RECOMMEND_NEW_PRODUCTS_SQL = RELATED_PRODUCTS + """
, bought AS (SELECT DISTINCT user_id, product_id FROM user_orders JOIN order_product USING (order_id)
             WHERE eval_set = 'prior' AND product_id IS NOT NULL),
scores AS (SELECT b.user_id, r.related_product_id AS product_id, sum(r.similarity) AS score
           FROM bought b JOIN related r ON r.product_id = b.product_id GROUP BY ALL),
best AS (SELECT user_id, product_id, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, product_id)
                AS position
         FROM scores ANTI JOIN bought USING (user_id, product_id) QUALIFY position <= 3)
SELECT CAST(user_id AS VARCHAR) AS user_id, list(product_id ORDER BY position) AS products FROM best GROUP BY user_id"""


def recommend_new_products(spark: SparkSession, root: str) -> DataFrame:
    """Up to three products each user has not bought yet, from what is bought together with their purchases."""
    purchases = ops.user_purchases(read_table(spark, root, "user_orders"), read_table(spark, root, "order_product"))
    related = materialize(related_products(spark, root), "related-products")
    return ops.new_products(materialize(purchases, "purchases"), related)


BASKET_SUGGESTION_RULES_SQL = """
WITH RECURSIVE baskets AS (SELECT DISTINCT order_id, product_id FROM order_product
                           WHERE product_id IS NOT NULL AND order_id IN (SELECT order_id FROM user_orders WHERE eval_set = 'prior')),
total AS (SELECT count(DISTINCT order_id) AS n FROM baskets),
common AS (SELECT product_id, list(order_id) AS orders FROM baskets GROUP BY product_id
           HAVING 100 * count(*) >= (SELECT n FROM total)),
sets AS (SELECT [product_id] AS products, orders FROM common
         UNION ALL
         SELECT list_append(s.products, c.product_id), list_intersect(s.orders, c.orders)
         FROM sets s JOIN common c ON c.product_id > s.products[-1]
         WHERE 100 * len(list_intersect(s.orders, c.orders)) >= (SELECT n FROM total)),
counted AS (SELECT products, len(orders) AS n_baskets FROM sets),
rules AS (SELECT list_filter(products, lambda p: p <> suggested) AS basket_products, suggested AS suggested_product_id, n_baskets
          FROM (SELECT *, unnest(products) AS suggested FROM counted WHERE len(products) > 1))
SELECT r.basket_products, r.suggested_product_id, CAST(r.n_baskets AS BIGINT) AS n_baskets,
       r.n_baskets / given.n_baskets AS confidence,
       r.n_baskets / given.n_baskets / (alone.n_baskets / (SELECT n FROM total)) AS lift
FROM rules r JOIN counted given ON given.products = r.basket_products
JOIN counted alone ON alone.products = [r.suggested_product_id]"""


def basket_suggestion_rules(spark: SparkSession, root: str) -> DataFrame:
    """Which product to suggest with the products already in a basket, from all sets in at least 1% of past baskets."""
    lines = ops.basket_products(read_table(spark, root, "user_orders"), read_table(spark, root, "order_product"))
    baskets = materialize(lines, "baskets")
    n_baskets = baskets.select("order_id").distinct().count()
    return rules.suggestion_rules(materialize(rules.common_sets(baskets, n_baskets), "common-sets"), n_baskets)
