"""Named queries on how users shop: segments and repurchases, each taking ``(spark, root)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketrec.operators import repurchase
from basketrec.operators.baskets import basket_products
from basketrec.operators.segments import segment_users
from basketrec.plans.history import user_features
from basketrec.session import materialize, new_run_dir
from basketrec.sources.tables import read_table


def user_segments(spark: SparkSession, root: str, keep_at: str | None = None) -> DataFrame:
    """Every user's segment of similar shopping behaviour, 1 (most users) to 5, and distance from its mean.

    The scaling and the segment means are stored in the folder ``keep_at``,
    or a new one under the shared folder, for placing new users later.
    """
    users, segments = segment_users(materialize(user_features(spark, root), "user-features"))
    segments.write(spark, keep_at or new_run_dir(spark, "user-segments"))
    return users


REPURCHASE_CURVES_SQL = """
WITH o AS (SELECT DISTINCT order_id, user_id, eval_set, order_number, days_since_prior_order FROM user_orders),
dated AS (SELECT *, sum(coalesce(days_since_prior_order, 0)) OVER (PARTITION BY user_id ORDER BY order_number, order_id) AS day
          FROM o),
prior AS (SELECT *, last_value(day) OVER (PARTITION BY user_id ORDER BY order_number, order_id
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS last_day
          FROM dated WHERE eval_set = 'prior'),
bought AS (SELECT DISTINCT order_id, product_id FROM order_product WHERE product_id IS NOT NULL),
waits AS (SELECT product_id, day, last_day,
                 lead(day) OVER (PARTITION BY user_id, product_id ORDER BY order_number, order_id) AS next_day
          FROM prior JOIN bought USING (order_id)),
lengths AS (SELECT product_id, CAST(round(coalesce(next_day, last_day) - day) AS INTEGER) AS days, count(*) AS n,
                   count(next_day) AS n_bought FROM waits GROUP BY ALL),
waiting AS (SELECT product_id, days, CAST(sum(n) OVER (PARTITION BY product_id ORDER BY days DESC) AS BIGINT) AS n_waiting, n_bought
            FROM lengths)
SELECT *, 1 - product(1 - n_bought / n_waiting) OVER (PARTITION BY product_id ORDER BY days) AS share_bought
FROM waiting WHERE n_bought > 0"""


def repurchase_curves(spark: SparkSession, root: str) -> DataFrame:
    """Per product, the share of buyers who bought it again within so many days."""
    orders = read_table(spark, root, "user_orders")
    baskets = basket_products(orders, read_table(spark, root, "order_product"))
    return repurchase.repurchase_curves(repurchase.prior_dated_orders(orders), baskets)
