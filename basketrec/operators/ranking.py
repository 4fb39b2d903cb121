"""Scoring candidates and keeping each user's best products.

Candidates are the user's own rating triples: only products a user already
bought are recommended. With an anchor user every candidate is scored as if
that one user had bought it, so the score is per product: it is computed
once per product and joined back, not once per row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketrec.operators.ordering import number_in_order
from basketrec.session import broadcast_stored

SCORE_DECIMALS = 9
ANCHOR_USER = 2712
TOP_K = 3


def _rounded_score() -> F.Column:
    return F.round(F.col("estimate_score"), SCORE_DECIMALS)


def score_by_product(triples: DataFrame, product_scores: DataFrame) -> DataFrame:
    """Attach a per-product ``estimate_score`` to every triple."""
    return triples.select("user_id", "product_id", "rating").join(broadcast_stored(product_scores), "product_id", "left") \
        .select("user_id", "product_id", "rating", "estimate_score")


def top_k_per_user(scored: DataFrame, k: int = TOP_K) -> DataFrame:
    """Each user's best ``k`` rows by rounded score, ties to the lower product id, with 1-based position.

    The filter on ``row_number`` lets Spark cut every user's group to ``k``
    rows on the map side before the shuffle, so a user with very many
    candidates never reaches one task whole.
    """
    w = Window.partitionBy("user_id").orderBy(_rounded_score().desc(), F.col("product_id").asc())
    ranked = scored.withColumn("position", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("position") <= k).select("user_id", "position", "product_id", "estimate_score")


def recommendation_lists(top: DataFrame) -> DataFrame:
    """One best-first product list per user, keyed by the user id as text (at most k entries each)."""
    ordered = F.array_sort(F.collect_list(F.struct("position", "product_id")))
    return top.groupBy("user_id").agg(ordered.alias("entries")).select(
        F.col("user_id").cast("string").alias("user_id"), F.col("entries.product_id").alias("products"))


def sorted_candidates(scored: DataFrame) -> DataFrame:
    """All candidates in one total order (rounded score desc, user, product) numbered 1..N.

    The sort is a distributed range sort; positions are then numbered
    without any single task seeing every row (see ``number_in_order``).
    """
    order = [_rounded_score().desc(), F.col("user_id").asc(), F.col("product_id").asc()]
    numbered = number_in_order(scored.select("user_id", "product_id", "estimate_score"), order)
    return numbered.select("position", "user_id", "product_id", "estimate_score")


def inspected_user(triples: DataFrame, preferred: int = ANCHOR_USER) -> F.Column:
    """``preferred`` if that user has triples, else the smallest user id with triples."""
    return triples.select(F.coalesce(F.max(F.when(F.col("user_id") == preferred, F.col("user_id"))),
                                     F.min("user_id"))).scalar()


def user_scored_rows(scored: DataFrame, triples: DataFrame, preferred: int = ANCHOR_USER) -> DataFrame:
    """One user's scored candidates, for inspection."""
    return scored.where(F.col("user_id") == inspected_user(triples, preferred))


def listed_with_hits(lists: DataFrame, orders: DataFrame, order_product: DataFrame,
                     eval_set: str = "train") -> DataFrame:
    """List entries of users with a held-back order, each flagged ``hit`` when bought in it.

    Further columns of ``lists`` are kept.

    Held-back purchases are the distinct (user, product) pairs of the user's
    lines in orders labelled ``eval_set``; repeated lines count once.
    """
    held_back = (orders.where(F.col("eval_set") == eval_set).select("order_id", "user_id")
                 .join(order_product.where(F.col("product_id").isNotNull()).select("order_id", "product_id"),
                       "order_id")
                 .select("user_id", "product_id").distinct())
    further = [c for c in lists.columns if c not in ("user_id", "products")]
    listed = lists.select(F.col("user_id").cast("long").alias("user_id"), F.explode("products").alias("product_id"), *further)
    flagged = listed.join(held_back.withColumn("hit", F.lit(True)), ["user_id", "product_id"], "left")
    return flagged.join(held_back.select("user_id").distinct(), "user_id", "left_semi") \
        .select("user_id", "product_id", F.coalesce(F.col("hit"), F.lit(False)).alias("hit"), *further)


def train_order_hits(lists: DataFrame, orders: DataFrame, order_product: DataFrame,
                     eval_set: str = "train") -> DataFrame:
    """Per user with a list and a held-back order: list length and listed products bought in it."""
    return listed_with_hits(lists, orders, order_product, eval_set).groupBy("user_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_recommended"), F.count_if("hit").cast("int").alias("n_hits"))


def compare_train_order_hits(rankings: dict[str, DataFrame], orders: DataFrame, order_product: DataFrame) -> DataFrame:
    """Per user with lists and a held-back order: list length, and each ranking's hits as ``hits_<name>``."""
    lists = reduce(DataFrame.unionByName, [lists.withColumn("ranking", F.lit(name)) for name, lists in rankings.items()])
    entries = listed_with_hits(lists, orders, order_product)
    return entries.groupBy("user_id").agg(
        F.count_if(F.col("ranking") == next(iter(rankings))).cast("int").alias("n_recommended"),
        *[F.count_if((F.col("ranking") == name) & F.col("hit")).cast("int").alias(f"hits_{name}") for name in rankings])


def held_out_list_hits(predicted: DataFrame, k: int = TOP_K) -> DataFrame:
    """One row: users with more than ``k`` held-out triples, and how many of their ``k`` best predicted ones are best rated.

    A triple is a hit if fewer than ``k`` of its user's triples have a higher
    rating, that is, if its rating reaches the user's k-th highest.
    """
    by_rating = Window.partitionBy("user_id").orderBy(F.col("rating").desc())
    bars = (predicted.select("user_id", "rating", F.row_number().over(by_rating).alias("place")).where(F.col("place") <= k + 1)
            .groupBy("user_id").agg(F.max(F.when(F.col("place") == k, F.col("rating"))).alias("bar"), F.max("place").alias("places"))
            .where(F.col("places") > k).select("user_id", "bar"))
    by_prediction = Window.partitionBy("user_id").orderBy(F.round("prediction", 9).desc(), F.col("product_id").asc())
    listed = (predicted.select("user_id", "rating", F.row_number().over(by_prediction).alias("position"))
              .where(F.col("position") <= k))
    return listed.join(bars, "user_id").agg(F.count_if(F.col("position") == 1).alias("n_users"),
                                            F.count_if(F.col("rating") >= F.col("bar")).alias("n_hits"))


def hit_rate_by_department(lists: DataFrame, orders: DataFrame, order_product: DataFrame, products: DataFrame,
                           departments: DataFrame, eval_set: str = "train") -> DataFrame:
    """Held-back hits of the list entries per department of the listed product (NULL when unknown)."""
    entries = listed_with_hits(lists, orders, order_product, eval_set)
    per_product = entries.groupBy("product_id").agg(F.count(F.lit(1)).alias("n_recommended"),
                                                    F.count_if("hit").alias("n_hits"))
    by_department = (per_product.join(products.select("product_id", "department_id"), "product_id", "left")
                     .groupBy("department_id").agg(F.sum("n_recommended").alias("n_recommended"),
                                                   F.sum("n_hits").alias("n_hits")))
    return (by_department.join(departments.select("department_id", "department"), "department_id", "left")
            .select("department_id", "department", "n_recommended", "n_hits",
                    (F.col("n_hits") / F.col("n_recommended")).alias("hit_rate")))


def recommendation_coverage(lists: DataFrame, products: DataFrame, departments: DataFrame) -> DataFrame:
    """Per department: catalog products, how many appear in at least one list, and that share."""
    recommended = lists.select(F.explode("products").alias("product_id")).distinct().withColumn("listed", F.lit(1))
    flagged = products.select("product_id", "department_id").join(recommended, "product_id", "left")
    counts = flagged.groupBy("department_id").agg(F.count(F.lit(1)).alias("n_catalog_products"),
                                                  F.count("listed").alias("n_recommended_products"))
    return (counts.join(departments.select("department_id", "department"), "department_id", "left")
            .select("department_id", "department", "n_catalog_products", "n_recommended_products",
                    (F.col("n_recommended_products") / F.col("n_catalog_products")).alias("coverage")))
