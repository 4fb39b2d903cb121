"""Differences between two feature snapshots."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketrec.operators.history import PAIR_FEATURE_COLUMNS, PRODUCT_FEATURE_COLUMNS, USER_FEATURE_COLUMNS
from basketrec.session import broadcast_stored, materialize

COMPARED = USER_FEATURE_COLUMNS + PAIR_FEATURE_COLUMNS
TOLERANCE = 1e-9


def _differs(df: DataFrame, name: str) -> Column:
    """Whether ``old.name`` and ``new.name`` differ: NULL equals NULL, doubles may be off by the relative tolerance."""
    old, new = F.col(f"old.{name}"), F.col(f"new.{name}")
    same = old.eqNullSafe(new)
    if dict(df.dtypes)[name] == "double":
        close = F.abs(old - new) <= TOLERANCE * F.greatest(F.abs(old), F.abs(new))
        same = same | F.coalesce(close, F.lit(False))
    return ~same


def _differing_users(before: DataFrame, after: DataFrame) -> DataFrame:
    """The users whose rows are not all the same in both snapshots, told by a digest of the rows."""
    def digests(rows: DataFrame, name: str) -> DataFrame:
        digest = F.struct(F.count(F.lit(1)), F.bit_xor(F.xxhash64("user_id", "product_id", *_marked_nulls(rows))))
        return rows.groupBy("user_id").agg(digest.alias(name))

    both = digests(before, "old").join(digests(after, "new"), "user_id", "full")
    return both.where(~F.col("old").eqNullSafe(F.col("new"))).select("user_id")


def _marked_nulls(rows: DataFrame) -> list[Column]:
    """The compared columns and which of them are NULL: the hash function skips NULLs, so they are hashed as flags."""
    flags = [F.col(c).isNull() for c in ["product_id", *COMPARED]]
    return [F.col(c) for c in COMPARED] + flags


def snapshot_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """The (user_id, product_id) rows that were added, removed or changed from ``before`` to ``after``.

    ``changed_columns`` names the differing user and pair columns of a changed
    row in the table's order. Product-wide columns are left out, as any sale
    changes them for all buyers (see ``changed_products``). One digest per user is
    compared first, so only the rows of users that differ are shuffled and
    compared one by one.
    """
    old, new = (s.select("user_id", "product_id", *COMPARED) for s in (before, after))
    users = broadcast_stored(materialize(_differing_users(old, new), "differing-users"))
    old, new = (s.join(users, "user_id", "left_semi").withColumn("held", F.lit(True)) for s in (old, new))
    on = (F.col("old.user_id") == F.col("new.user_id")) & F.col("old.product_id").eqNullSafe(F.col("new.product_id"))
    change = (F.when(F.col("old.held").isNull(), "added").when(F.col("new.held").isNull(), "removed")
              .otherwise("changed"))
    names = F.array_compact(F.array(*[F.when(_differs(before, c), F.lit(c)) for c in COMPARED]))
    rows = old.alias("old").join(new.alias("new"), on, "full").select(
        F.coalesce("old.user_id", "new.user_id").alias("user_id"),
        F.coalesce("old.product_id", "new.product_id").alias("product_id"), change.alias("change"),
        F.when(change == "changed", names).alias("changed_columns"))
    return rows.where((F.col("change") != "changed") | (F.size("changed_columns") > 0))


def changed_products(before: DataFrame, after: DataFrame) -> DataFrame:
    """Products whose product-wide columns differ between the snapshots, or that only one of them has."""
    def per_product(rows: DataFrame) -> DataFrame:
        # All buyers' rows carry the same values.
        return (rows.where(F.col("product_id").isNotNull()).groupBy("product_id")
                .agg(*[F.max(c).alias(c) for c in PRODUCT_FEATURE_COLUMNS]))

    both = per_product(before).alias("old").join(per_product(after).alias("new"), "product_id", "full")
    return both.where(reduce(Column.__or__, [_differs(before, c) for c in PRODUCT_FEATURE_COLUMNS])).select("product_id")
