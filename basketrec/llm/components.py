"""Distributed connected components over an edge table, in DataFrame operations only.

The edges are rewritten in alternating steps until every component is a
star around its smallest id: the large-star step ties each node's larger
neighbours to its smallest neighbour, the small-star step does the same
with its smaller ones. No step gathers a component: the smallest neighbour
is a partial aggregate, and it is stored before it is joined back, so that
adaptive execution can split the rows of a hub over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketrec.session import discard, materialize


def _smallest(edges: DataFrame) -> DataFrame:
    """Per node ``u``, the smallest id among itself and its neighbours ``v``."""
    lowest = edges.groupBy("u").agg(F.min("v").alias("v"))
    return materialize(lowest.select("u", F.least("u", "v").alias("low")), "lowest")


def _fingerprint(edges: DataFrame) -> tuple:
    row = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    return tuple(row)


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``(id, component_id)`` for every id on an edge between two different ids.

    ``component_id`` is the smallest id that can be reached. Edges with a NULL
    end and edges from an id to itself are ignored; ids without another edge
    have no row, so an empty edge table gives an empty result.
    """
    ends = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"), F.col(a).alias("_a"), F.col(b).alias("_b"))
    current = materialize(ends.where("_a <> _b").select("u", "v").distinct(), "edges")
    before = _fingerprint(current)
    while before[0]:
        both = current.unionByName(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = _smallest(both)
        larger = both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        large = materialize(larger.distinct(), "edges")
        low_again = _smallest(large)
        joined = large.join(low_again, "u")
        smaller = (joined.select(F.explode(F.array(F.struct("u", F.col("low").alias("v")),
                                                   F.struct(F.col("v").alias("u"), F.col("low").alias("v")))).alias("e"))
                   .select("e.u", "e.v").where("u <> v"))
        following = materialize(smaller.distinct(), "edges")
        after = _fingerprint(following)
        for done in (current, low, large, low_again):
            discard(done)
        current = following
        if after == before:
            break
        before = after
    nodes = current.select(F.col("u").alias("id"), F.col("v").alias("component_id"))
    return nodes.unionByName(current.select(F.col("v").alias("id"), F.col("v").alias("component_id")).distinct())
