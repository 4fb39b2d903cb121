"""Global running totals and row numbers in a total order, computed without a single-task pass.

A global ``row_number()`` or running sum over an unpartitioned window pulls
every row into one task. Here the rows are range-sorted, each row records
its partition and its place in it, and the sorted rows are stored so both
stay fixed. Per-partition totals (one row per partition, a bounded
broadcast) give each partition's offset, and a window per sorted partition
gives the running total inside it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketrec.session import materialize


def running_totals(df: DataFrame, order: list[Column], weight: Column | None = None,
                   out: str = "before") -> DataFrame:
    """Add ``out``: the sum of ``weight`` (default 1) over all rows strictly before each row in ``order``.

    The weight keeps its type; pass an exact type (integer or decimal) when
    differences of totals must be exact.
    """
    w = F.lit(1).cast("long") if weight is None else weight
    marked = df.orderBy(*order).select("*", w.alias("_w"), F.spark_partition_id().alias("_part"),
                                       F.monotonically_increasing_id().alias("_id"))
    marked = materialize(marked, "sorted")
    sizes = marked.groupBy("_part").agg(F.sum("_w").alias("_total"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy("_part").orderBy("_id").rowsBetween(Window.unboundedPreceding, -1)
    return (marked.join(F.broadcast(offsets), "_part")
            .select(*df.columns, (F.col("_offset") + F.coalesce(F.sum("_w").over(inside), F.lit(0))).alias(out)))


# The low bits of ``monotonically_increasing_id`` count the rows of a partition from 0.
ROW_BITS = (1 << 33) - 1


def number_in_order(df: DataFrame, order: list[Column]) -> DataFrame:
    """Add ``position`` 1..N in the total order ``order``.

    The sorted rows carry their place within their partition, so only the
    partitions' row counts are added up and no second sort is needed.
    """
    sort = df.orderBy(*order).select("*", F.spark_partition_id().alias("_part"),
                                     F.monotonically_increasing_id().bitwiseAND(F.lit(ROW_BITS)).alias("_place"))
    placed = materialize(sort, "sorted")
    sizes = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"))
    return (placed.join(F.broadcast(offsets), "_part")
            .select((F.col("_offset") + F.col("_place") + 1).alias("position"), *df.columns))


def first_rows_by_key(df: DataFrame, key: str, within: list[Column], n: int) -> DataFrame:
    """The first ``n`` rows of ``df`` ordered by ``key`` ascending, then ``within``.

    Only per-key row counts are ordered globally. Keys whose rows all fall in
    the first ``n`` are kept whole with a semi join; only the one key cut by
    the bound is numbered row by row.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    placed = running_totals(counts, [F.col(key).asc()], F.col("_rows"), out="_before")
    whole = placed.where(F.col("_before") + F.col("_rows") <= n).select(key)
    cut = placed.where((F.col("_before") < n) & (F.col("_before") + F.col("_rows") > n)).select(key, "_before")
    kept = df.join(whole, key, "left_semi")
    # At most one key straddles the bound, so ``cut`` has at most one row.
    rank = F.row_number().over(Window.partitionBy(key).orderBy(*within))
    partial = (df.join(F.broadcast(cut), key)
               .withColumn("_n", rank)
               .where(F.col("_before") + F.col("_n") <= n)
               .select(*df.columns))
    return kept.unionByName(partial)


def running_maximum(df: DataFrame, order: list[Column], value: str, out: str) -> DataFrame:
    """Add ``out``: the greatest ``value`` up to and including each row in ``order``; NULL before the first one."""
    marked = materialize(df.orderBy(*order).select("*", F.spark_partition_id().alias("_part"),
                                                   F.monotonically_increasing_id().alias("_id")), "sorted")
    # One row per partition of the sorted rows.
    parts = marked.groupBy("_part").agg(F.max(value).alias("_greatest"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = parts.select("_part", F.max("_greatest").over(earlier).alias("_before"))
    inside = Window.partitionBy("_part").orderBy("_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (marked.join(F.broadcast(before), "_part")
            .select(*df.columns, F.greatest(F.col("_before"), F.max(value).over(inside)).alias(out)))
