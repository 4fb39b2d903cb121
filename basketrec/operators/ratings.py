"""From the feature table to the model's (user, product, rating) training set."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketrec.functions.columns import rating_bucket, reorder_probability
from basketrec.operators.ordering import first_rows_by_key
from basketrec.session import materialize

MODELLING_ROW_CAP = 2_000_000


def rating_inputs(features: DataFrame) -> DataFrame:
    """User, product and the product's reorder probability (second-time over first-time buyers)."""
    return features.select("user_id", "product_id",
                           reorder_probability("product_seq_time_1", "product_seq_time_2").alias("reorder_prob"))


def rating_triples(features: DataFrame, closed_top: bool = False) -> DataFrame:
    """One (user_id, product_id, rating) per feature row with a product and a rating; no row cap."""
    rated = rating_inputs(features).where(F.col("product_id").isNotNull())
    return (rated.select("user_id", "product_id", rating_bucket("reorder_prob", closed_top).alias("rating"))
            .where(F.col("rating").isNotNull()))


def pair_ratings(pairs: DataFrame, product_stats: DataFrame, closed_top: bool = False) -> DataFrame:
    """The same triples straight from the purchase pairs: each pair takes its product's rating, in one join."""
    rated = product_reorder_ratings(product_stats, closed_top).where(F.col("rating").isNotNull())
    return (pairs.where(F.col("product_id").isNotNull()).select("user_id", "product_id")
            .join(rated.select("product_id", "rating"), "product_id").select("user_id", "product_id", "rating"))


def product_reorder_ratings(product_stats: DataFrame, closed_top: bool = False) -> DataFrame:
    """Per product: repeat-buyer share and the rating it implies (shared by all its buyers)."""
    p = reorder_probability("product_seq_time_1", "product_seq_time_2")
    return (product_stats.where(F.col("product_id").isNotNull())
            .select("product_id", p.alias("reorder_prob"), rating_bucket(p, closed_top).alias("rating")))


def cap_rows(df: DataFrame, n: int, order_by: list) -> DataFrame:
    """The first ``n`` rows in a total order, for small ``n`` such as a preview.

    Spark keeps ``n`` rows per task and merges them in one task, so this is
    meant for a bounded handful of rows; large caps use ``first_rows_by_key``.
    """
    return df.orderBy(*order_by).limit(n)


def capped_modelling_input(features: DataFrame, n: int = MODELLING_ROW_CAP) -> DataFrame:
    """The modelling job's bounded read: first ``n`` feature rows by user, then product (NULL first).

    A plain ``orderBy().limit(n)`` would merge up to ``n`` rows from every
    task in one final task; instead only per-user row counts are ordered, and
    whole users are kept by a semi join (see ``first_rows_by_key``). The five
    columns are stored first, since counting and both parts of the result read them.
    """
    cols = ["user_id", "product_id", "user_reorder_ratio", "product_seq_time_1", "product_seq_time_2"]
    rows = materialize(features.select(*cols), "modelling-rows")
    return first_rows_by_key(rows, "user_id", [F.col("product_id").asc_nulls_first()], n)


def distinct_users(ratings: DataFrame) -> DataFrame:
    """The users who get a recommendation list."""
    return ratings.select("user_id").distinct()
