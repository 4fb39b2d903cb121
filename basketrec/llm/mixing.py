"""Mixing sources to target weights by Sainte-Laguë apportionment of equal-token blocks.

Every source has a weight; together the targets are a given share of all
words, and no source is used more often than a given number of times. Each
source's documents are spread over shards of bounded size. Blocks of equal
numbers of words go one by one to the shard with the highest quotient of its
target and twice its blocks plus one, which gives whole quotas that follow the
targets. In each shard, documents stand in a seeded random order and the
blocks are taken from its start, after as many full passes as the quota holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketrec.operators.ordering import number_in_order
from basketrec.session import materialize

BLOCK_WORDS = 16
SHARD_DOCUMENTS = 20_000
MOST_PASSES = 2


def word_count(text: Column) -> Column:
    """Runs of characters other than blank, tab and line ends; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[int], share: float) -> DataFrame:
    """``(source, source_size, n_documents, target)``; ``sizes`` has ``source`` and ``size``.

    Weights repeat over the sources by code point, NULL last. A target stops
    at ``MOST_PASSES`` times its source's size; the excess is shared out again
    by weight among the others until no target is above.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_documents"))
    placed = number_in_order(sources, [F.col("source").asc_nulls_last()])
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.col("position") - 1) % len(weights) + 1).cast("int"))
    weighed = materialize(placed.withColumn("weight", weight), "weighed-sources")
    total = share * (weighed.agg(F.sum("source_size")).first()[0] or 0)
    limit, level, before = MOST_PASSES * F.col("source_size"), 0.0, None
    while level != before:  # the words per unit of weight only rise, each time as more sources reach their limit
        full = limit <= F.lit(level) * F.col("weight")
        used, open_weight = weighed.agg(F.sum(F.when(full, limit).otherwise(0)), F.sum(F.when(full, 0).otherwise(F.col("weight")))).first()
        before, level = level, (total - used) / open_weight if open_weight else level
    return weighed.select("source", "source_size", "n_documents",
                          F.least(limit.cast("double"), F.lit(level) * F.col("weight")).alias("target"))


def apportion(cells: DataFrame, key: str) -> DataFrame:
    """Add ``quota``: whole blocks per cell by highest quotients ``votes / (2 quota + 1)``.

    ``cells`` has ``key``, ``votes`` (blocks wanted, a double) and ``most``.
    Rounding the votes gives quotas that are right for a slightly different
    total; the few blocks over or short go to, or come from, the next quotients
    in line. Only those quotients are ranked; of equal ones, the smaller key's comes first.
    """
    rounded = materialize(cells.withColumn("base", F.least(F.round("votes").cast("long"), "most")), "cells")
    wanted, given, n = rounded.agg(F.round(F.sum("votes")).cast("long"), F.sum("base"), F.count(F.lit(1))).first()
    change = (wanted or 0) - (given or 0)
    if not change:
        return rounded.withColumn("quota", F.col("base"))
    # As the total moves by n at most, a cell's quota moves by its share of that and one.
    reach = F.ceil(F.col("votes") * n / max(1, wanted)).cast("long") + 1
    if change > 0:
        steps = rounded.select(key, "votes", F.explode(F.sequence(F.col("base"), F.least(F.col("base") + reach, "most"))).alias("seat"), "most")
        line = steps.where("seat < most").select(key, (F.col("votes") / (2 * F.col("seat") + 1)).alias("quotient"), "seat")
        order = [F.desc("quotient"), F.asc(key), F.asc("seat")]
    else:
        steps = rounded.where("base > 0").select(key, "votes", F.explode(F.sequence(F.greatest(F.col("base") - reach, F.lit(1)), F.col("base"))).alias("seat"))
        line = steps.select(key, (F.col("votes") / (2 * F.col("seat") - 1)).alias("quotient"), "seat")
        order = [F.asc("quotient"), F.desc(key), F.desc("seat")]
    moved = line.orderBy(*order).limit(abs(change)).groupBy(key).agg(F.count(F.lit(1)).alias("moved"))
    return rounded.join(moved, key, "left").withColumn(
        "quota", F.col("base") + F.coalesce("moved", F.lit(0)) * (1 if change > 0 else -1))


def mix_sources(documents: DataFrame, weights: list[int], share: float, seed: int = 11) -> DataFrame:
    """``(doc_id, size, source, source_size, target, taken)`` for every row of ``documents``.

    ``taken`` is how many words of the document the mix takes, repeats
    counted: full passes of its size, plus, for the documents at the start of
    a shard, their words up to the shard's last block. Rows with equal ids and
    sizes may stand for each other.
    """
    sizes = materialize(documents.select("doc_id", F.col("source").cast("string"), word_count(F.col("text")).alias("size")), "sizes")
    targets = source_targets(sizes, weights, share)
    shards = F.ceil(F.col("n_documents") / SHARD_DOCUMENTS)
    targets = materialize(targets.withColumn("shards", shards), "targets")
    same = sizes["source"].eqNullSafe(targets["source"])
    rows = (sizes.join(targets, same).select("doc_id", "size", sizes["source"], "source_size", "target", "shards")
            .withColumn("cell", F.xxhash64(F.coalesce("source", F.lit("")), F.col("source").isNull(),
                                           F.pmod(F.xxhash64("doc_id", F.lit(seed)), "shards"))))
    rows = materialize(rows, "sharded-sizes")
    votes = F.sum("size") * F.first("target") / F.greatest(F.first("source_size"), F.lit(1)) / BLOCK_WORDS
    cells = rows.groupBy("cell").agg(votes.alias("votes"), F.sum("size").alias("words"))
    cells = cells.withColumn("most", F.floor(MOST_PASSES * F.col("words") / BLOCK_WORDS))
    quotas = materialize(apportion(cells, "cell").select("cell", "words", (F.col("quota") * BLOCK_WORDS).alias("take")), "quotas")
    order = Window.partitionBy("cell").orderBy(F.xxhash64("doc_id", F.lit(seed + 1)), "doc_id", "size")
    placed = rows.withColumn("before", F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
    passes = F.floor(F.col("take") / F.greatest("words", F.lit(1)))
    rest = F.col("take") - passes * F.col("words")
    part = F.greatest(F.least(rest - F.col("before"), F.col("size")), F.lit(0))
    return placed.join(quotas, "cell").select("doc_id", "size", "source", "source_size", "target",
                                              (passes * F.col("size") + part).cast("long").alias("taken"))


def first_words(text: Column, n: Column) -> Column:
    """The text up to the end of its ``n``-th word, white space kept."""
    return F.concat_ws("", F.slice(F.split(text, r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"), F.lit(1), n.cast("int")))
