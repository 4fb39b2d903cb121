"""Descriptive statistics over prior purchases and the catalog.

Line-level work is aggregated by product first (map-side partial
aggregates collapse the heavy product per task) and only the per-product
totals meet the catalog, which is small and broadcast by Spark's own size
check. Global totals are scalar subqueries, not cross joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketrec.functions.columns import normalized_name


def product_lines(lines: DataFrame) -> DataFrame:
    """Prior lines that name a product."""
    return lines.where(F.col("product_id").isNotNull())


def per_product_counts(lines: DataFrame) -> DataFrame:
    """Per product of the prior lines: lines and reorders."""
    return product_lines(lines).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("reordered").alias("n_reordered"))


def _rates(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(F.sum("n_lines").alias("n_lines"), F.sum("n_reordered").alias("n_reordered")) \
        .withColumn("reorder_rate", F.try_divide(F.col("n_reordered").cast("double"), F.col("n_lines")))


def reorder_rates_by(lines: DataFrame, products: DataFrame, names: DataFrame, key: str, name: str) -> DataFrame:
    """Reorder rate per catalog group (aisle or department) of the prior lines.

    A product missing from the catalog, or without that group, falls in the
    NULL group.
    """
    counts = per_product_counts(lines).join(products.select("product_id", key), "product_id", "left")
    rated = _rates(counts, [key])
    return (rated.join(names.select(key, name), key, "left")
            .select(key, name, "n_lines", "n_reordered", "reorder_rate"))


CATALOG_LEVELS = ["all", "department", "aisle", "product"]


def reorder_rates_rollup(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Reorder rates of the prior lines overall, per department, per aisle within it and per product.

    ``level`` tells a total from a group of lines without a department or
    aisle, whose ids are NULL as well. The lines are counted per product
    first, so only one row a product is repeated for the four levels.
    """
    keys = ["department_id", "aisle_id", "product_id"]
    counts = per_product_counts(lines).join(products.select(*keys), "product_id", "left")
    # One bit per id that is left out, the last id's lowest: 7 for all, 3, 1 and 0 for a product.
    level = F.element_at(F.array(*map(F.lit, CATALOG_LEVELS)), (4 - F.bit_count(F.grouping_id())).cast("int"))
    rates = counts.rollup(*keys).agg(level.alias("level"), F.sum("n_lines").alias("n_lines"),
                                     F.sum("n_reordered").alias("n_reordered"))
    return rates.select("level", *keys, "n_lines", "n_reordered",
                        F.try_divide(F.col("n_reordered").cast("double"), F.col("n_lines")).alias("reorder_rate"))


def product_popularity_top(lines: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products on the most prior lines (ties to the lower id), with names and positions."""
    top = per_product_counts(lines).orderBy(F.col("n_lines").desc(), F.col("product_id").asc()).limit(k)
    named = top.join(products.select("product_id", "product_name"), "product_id", "left")
    w = Window.orderBy(F.col("n_lines").desc(), F.col("product_id").asc())
    return named.select(F.row_number().over(w).cast("int").alias("position"), "product_id", "product_name",
                        "n_lines")


def reorder_rate_by_weekday_hour(lines: DataFrame) -> DataFrame:
    """Reorder rate per (day of week, hour of day) of the prior lines' orders."""
    per_slot = product_lines(lines).groupBy("order_dow", "order_hour_of_day").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("reordered").alias("n_reordered"))
    return per_slot.withColumn("reorder_rate", F.try_divide(F.col("n_reordered").cast("double"), F.col("n_lines")))


def days_between_orders_distribution(orders: DataFrame) -> DataFrame:
    """Rows per gap value (NULL its own row) and their share of all order rows."""
    total = orders.select(F.count(F.lit(1))).scalar()
    return (orders.groupBy("days_since_prior_order").agg(F.count(F.lit(1)).alias("n_orders"))
            .withColumn("share", F.col("n_orders") / total))


# HLL sketches with 2^14 buckets: about 0.8% relative standard error on large
# counts and exact-like answers on small ones, in a few kilobytes per group.
DISTINCT_SKETCH_LG_K = 14


def approx_distinct_buyers(lines: DataFrame, lg_k: int = DISTINCT_SKETCH_LG_K) -> DataFrame:
    """Estimated distinct buyers per product, from mergeable HLL sketches."""
    return product_lines(lines).groupBy("product_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).cast("long").alias("buyers"))


def basket_sizes(orders: DataFrame, order_product: DataFrame, eval_set: str = "prior") -> DataFrame:
    """Lines per prior order that has lines, repeated lines included; each order counted once."""
    prior_ids = orders.where(F.col("eval_set") == eval_set).select("order_id")
    return (order_product.select("order_id").join(prior_ids, "order_id", "left_semi")
            .groupBy("order_id").agg(F.count(F.lit(1)).alias("basket_size")))


def approx_basket_size_percentiles(sizes: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of basket size (rank error about 1/accuracy)."""
    q = F.percentile_approx("basket_size", [0.5, 0.9, 0.99], accuracy)
    return sizes.agg(q.alias("q")).select(*[F.col("q")[i].cast("int").alias(n)
                                            for i, n in enumerate(["p50", "p90", "p99"])])


def heavy_hitter_products(lines: DataFrame, share: float = 0.01) -> DataFrame:
    """Products on at least ``share`` of the prior lines, with their line counts.

    Counting is a map-side combined aggregate, so it stays one row per product
    per task however skewed; the counts are exact, well inside any sketch bound.
    """
    counts = per_product_counts(lines)
    total = counts.select(F.sum("n_lines")).scalar()
    return (counts.where(F.col("n_lines") >= F.lit(share) * total)
            .select("product_id", F.col("n_lines").alias("n_lines_est")))


def catalog_enrichment(products: DataFrame, aisles: DataFrame, departments: DataFrame) -> DataFrame:
    """Products with aisle and department names and a normalized name for matching."""
    return (products.join(aisles, "aisle_id", "left").join(departments, "department_id", "left")
            .select("product_id", "product_name", normalized_name(F.col("product_name")).alias("name_norm"),
                    "aisle", "department"))


def similar_name_products(products: DataFrame) -> DataFrame:
    """Normalized names shared by two or more products, with their ids ascending."""
    named = products.select("product_id", normalized_name(F.col("product_name")).alias("name_norm"))
    return (named.where(F.col("name_norm").isNotNull()).groupBy("name_norm")
            .agg(F.array_sort(F.collect_list("product_id")).alias("product_ids"), F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= 2))


def department_share_by_user(pairs: DataFrame, products: DataFrame, departments: DataFrame) -> DataFrame:
    """Per user and department (NULL for products without one): prior lines and their share of the user's lines.

    Starts from the per-pair summary (lines already summed per user and
    product); the per-user total is a window over at most one row per
    department of that user.
    """
    per_dept = (pairs.where(F.col("product_id").isNotNull())
                .join(products.select("product_id", "department_id"), "product_id", "left")
                .groupBy("user_id", "department_id").agg(F.sum("n_product_rows").alias("n_lines")))
    user_total = F.sum("n_lines").over(Window.partitionBy("user_id"))
    return (per_dept.join(departments.select("department_id", "department"), "department_id", "left")
            .select("user_id", "department_id", "department", "n_lines",
                    (F.col("n_lines") / user_total).alias("share")))
