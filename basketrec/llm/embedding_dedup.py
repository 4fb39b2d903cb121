"""Embedding near-duplicates: random-hyperplane signatures in several tables, then exact cosines.

Vectors of one label meet in a table if they lie on the same side of each of
its hyperplanes. The number of hyperplanes follows the number of vectors, so
that buckets keep their size, and the number of tables follows from it: a
pair right at the threshold is missed with a chance below one in a thousand.
Large buckets are cut into slices that are compared two by two. Each pair is
counted in the first table in which it meets, and tasks return each vector's
number of links and a spanning forest, not the pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketrec.llm.components import connected_components
from basketrec.session import materialize

THRESHOLD = 0.93
BUCKET_VECTORS = 256
SLICE_VECTORS = 500
CHUNK_ROWS = 20_000


def _matrix(column: pa.Array, width: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Vectors as rows of doubles, filled up with zeros, and their lengths."""
    lists = column.to_pylist()
    sizes = np.array([len(v) if v else 0 for v in lists], dtype=np.int64)
    matrix = np.zeros((len(lists), max(width, int(sizes.max(initial=0)))))
    for row, vector in enumerate(lists):
        if vector:
            matrix[row, :len(vector)] = [np.nan if x is None else x for x in vector]
    return matrix, sizes


def _codes(matrix: np.ndarray, tables: int, bits: int) -> np.ndarray:
    """A number of ``bits`` bits for each vector and table."""
    planes = np.random.default_rng(5).standard_normal((matrix.shape[1], tables * bits))
    sides = (matrix @ planes > 0).reshape(len(matrix), tables, bits)
    return (sides * (1 << np.arange(bits, dtype=np.int64))).sum(axis=2)


def _forest(a: np.ndarray, b: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Edges that connect what the pairs ``(a, b)`` of 0..n-1 connect, at most one for each number."""
    low = np.arange(n)
    while True:
        least = np.minimum(low[a], low[b])
        new = low.copy()
        np.minimum.at(new, low[a], least)
        np.minimum.at(new, low[b], least)
        new = new[new[new]]
        new = np.minimum(new, new[low])
        if (new == low).all():
            return np.flatnonzero(low != np.arange(n)), low[low != np.arange(n)]
        low = new


def _links(chunk: pa.Table, tables: int, bits: int, threshold: float) -> pa.RecordBatch:
    matrix, _ = _matrix(chunk.column("embedding").combine_chunks())
    ids, copies = chunk.column("vec_id").to_numpy(), chunk.column("copies").to_numpy()
    cell = np.cumsum(np.concatenate([[0], np.any([np.diff(chunk.column(c).to_numpy()) != 0 for c in ("bucket", "low", "high")], axis=0)]))
    part, across = chunk.column("slice").to_numpy(), chunk.column("low").to_numpy() != chunk.column("high").to_numpy()
    table, codes, norms = chunk.column("table").to_numpy(), _codes(matrix, tables, bits), np.sqrt((matrix * matrix).sum(axis=1))
    left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    rows = np.arange(len(ids))
    for step in range(1, len(ids)):
        rows = rows[rows + step < len(ids)]
        rows = rows[cell[rows] == cell[rows + step]]
        if not len(rows):
            break
        a = rows[~across[rows] | (part[rows] != part[rows + step])]
        b = a + step
        near = np.einsum("ij,ij->i", matrix[a], matrix[b]) / (norms[a] * norms[b]) >= threshold
        a, b = a[near], b[near]
        first = (codes[a] == codes[b]).argmax(axis=1) == table[a]
        left.append(a[first])
        right.append(b[first])
    a, b = np.concatenate(left), np.concatenate(right)
    found = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
    linked = np.flatnonzero(found)
    known, place = np.unique(ids, return_inverse=True)
    u, v = _forest(place[a], place[b], len(known))
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate([ids[linked], known[u]])), pa.array(np.concatenate([ids[linked], known[v]])),
                                       pa.array(np.concatenate([found[linked].astype(np.int64), np.zeros(len(u), np.int64)]))], ["a", "b", "links"])


def near_duplicate_vectors(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``vectors`` (``vec_id``, ``embedding``, ``label``).

    Two vectors are linked if their labels are equal and their cosine is at
    least ``threshold``. A vector that is NULL, all zeros or holds a NULL or an
    infinite component, one without a label and one without an id are
    linked with nothing. ``component_id`` is the smallest id that links reach;
    ``kept`` marks the vectors that have it.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("string"), F.col("embedding").cast("array<double>"))
    total = rows.count()
    bits = min(40, max(4, math.ceil(math.log2(max(1, total) / BUCKET_VECTORS))))
    tables = math.ceil(math.log(0.001) / math.log(1 - (1 - math.acos(threshold) / math.pi) ** bits))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix, sizes = _matrix(batch.column("embedding"))
            usable = np.flatnonzero(np.isfinite(matrix).all(axis=1) & (matrix != 0).any(axis=1) & (sizes > 0))
            codes = _codes(matrix[usable], tables, bits)
            yield pa.RecordBatch.from_arrays([*batch.take(pa.array(usable)).columns, pa.array(list(codes), pa.list_(pa.int64()))],
                                             [*batch.schema.names, "codes"])

    named = rows.where("vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL")
    distinct = materialize(named.groupBy("label", "embedding").agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies")), "vectors")
    signed = materialize(distinct.select("vec_id", "copies", "label", "embedding").mapInArrow(
        sign, "vec_id long, copies long, label string, embedding array<double>, codes array<long>"), "signed-vectors")
    placed = (signed.select("vec_id", "copies", "embedding", "label", F.posexplode("codes").alias("table", "code"))
              .withColumn("bucket", F.xxhash64("label", F.size("embedding"), "table", "code")))
    buckets = materialize(placed.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
                          .select("bucket", F.ceil(F.col("n") / SLICE_VECTORS).alias("slices")), "buckets")
    sliced = (placed.join(buckets, "bucket").withColumn("slice", F.pmod(F.xxhash64("vec_id"), "slices"))
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)))
              .select("vec_id", "copies", "embedding", "table", "bucket", "slice", F.least("slice", "other").alias("low"),
                      F.greatest("slice", "other").alias("high")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None
        for batch in batches:
            waiting = pa.concat_tables([waiting, pa.table(batch)]) if waiting else pa.table(batch)
            if waiting.num_rows >= CHUNK_ROWS:  # all but the last cell is complete
                keys = np.stack([waiting.column(c).to_numpy() for c in ("bucket", "low", "high")], axis=1)
                whole = int(np.flatnonzero((keys != keys[-1]).any(axis=1)).max(initial=-1)) + 1
                if whole:
                    yield _links(waiting.slice(0, whole), tables, bits, threshold)
                    waiting = waiting.slice(whole)
        if waiting:
            yield _links(waiting, tables, bits, threshold)

    tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = materialize(sliced.repartition(tasks, "bucket", "low", "high").sortWithinPartitions("bucket", "low", "high", "vec_id")
                        .mapInArrow(compare, "a long, b long, links long"), "vector-links")
    counts = found.where("a = b").groupBy(F.col("a").alias("vec_id")).agg(F.sum("links").alias("links"))
    components = connected_components(found.where("a <> b"), "a", "b").withColumnRenamed("id", "vec_id")
    classes = materialize(distinct.join(counts, "vec_id", "left").join(components, "vec_id", "left")
                          .join(signed.select("vec_id", F.lit(True).alias("usable")), "vec_id", "left")
                          .select("label", "embedding", "usable", F.coalesce("component_id", "vec_id").alias("component_id"),
                                  (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")).where("usable"), "vector-classes")
    joined = rows.join(classes, ["label", "embedding"], "left")
    component = F.when(F.col("vec_id").isNotNull(), F.coalesce("component_id", "vec_id"))
    return joined.select("vec_id", F.when(F.col("vec_id").isNotNull(), F.coalesce("links", F.lit(0))).otherwise(0).cast("long").alias("n_links"),
                         component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))
