"""Vector compression: every vector becomes one code a part, the number of the nearest entry in that part's codebook.

Components are whole numbers (256 to the unit), so codebooks and errors are
exact and do not depend on how rows are dealt over tasks.

The nearest entry is found by slicing and intersecting bit masks. Per
dimension the coordinates of a codebook's 64 entries are sorted, and each
place in that order carries the mask of all entries before it. The entry
nearest in the first dimension gives an initial radius; the entries within it are
one range per dimension, whose mask is the difference of two prefix masks.
The masks of all dimensions, ANDed, leave the few entries that can be as near,
and only their distances are computed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTS = 16
ENTRIES = 64
ROUNDS = 2
UNIT = 256
# Larger components count as this much, so that no squared distance leaves 64 bits.
LARGEST = 1 << 26
ROWS = 8192


class Codebook:
    """The entries of one part with their sorted coordinates and prefix masks."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        orders = np.argsort(entries, axis=0, kind="stable").T
        self.sorted = [entries[order, d] for d, order in enumerate(orders)]
        self.first = orders[0]
        bits = np.uint64(1) << orders.astype(np.uint64)
        self.before = [np.concatenate([[np.uint64(0)], np.bitwise_or.accumulate(b)]) for b in bits]

    def _distance(self, points: np.ndarray, entry: np.ndarray) -> np.ndarray:
        return ((points - self.entries[entry]) ** 2).sum(axis=1)

    def candidates(self, points: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """Per point, the mask of the entries within ``radius`` of it in every dimension."""
        masks = np.full(len(points), ~np.uint64(0))
        for d, coordinates in enumerate(self.sorted):
            low = np.searchsorted(coordinates, points[:, d] - radius)
            high = np.searchsorted(coordinates, points[:, d] + radius, "right")
            masks &= self.before[d][high] ^ self.before[d][low]
        return masks

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each point's nearest entry, the lowest of equally near ones, and its squared distance."""
        at = np.searchsorted(self.sorted[0], points[:, 0]).clip(max=len(self.entries) - 1)
        best = self.first[at].copy()
        distance = self._distance(points, best)
        masks = self.candidates(points, np.ceil(np.sqrt(distance.astype(float))).astype(np.int64) + 1)
        left = np.arange(len(points))
        while len(left):
            mask = masks[left]
            lowest = mask & (~mask + np.uint64(1))
            entry = np.frexp(lowest.astype(float))[1].astype(np.int64) - 1
            found = self._distance(points[left], entry)
            nearer = (found < distance[left]) | ((found == distance[left]) & (entry < best[left]))
            best[left[nearer]], distance[left[nearer]] = entry[nearer], found[nearer]
            masks[left] = mask ^ lowest
            left = left[masks[left] != 0]
        return best, distance


def _whole(column: pa.Array, length: int) -> np.ndarray:
    """The vectors as rows of whole numbers."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, length)
    return np.floor(values * UNIT).clip(-LARGEST, LARGEST).astype(np.int64)


def _over_batches(length: int, books: list[Codebook], handle: Callable) -> Callable:
    """A function over Arrow batches that gives ``handle`` each slice of rows with its codes and distances."""
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                rows = batch.slice(start, ROWS)
                parts = np.split(_whole(rows.column("vector"), length), PARTS, axis=1)
                found = [book.nearest(part) for book, part in zip(books, parts)]
                yield from handle(rows, parts, np.stack([f[0] for f in found], 1), np.stack([f[1] for f in found], 1))
    return assign


def _refined(vectors: DataFrame, length: int, codebooks: np.ndarray) -> np.ndarray:
    """Codebooks whose entries are the means, rounded down, of the parts assigned to them; unused ones stay."""
    width = length // PARTS

    def sums(rows, parts, codes, distances):
        for i, part in enumerate(parts):
            used, places = np.unique(codes[:, i], return_inverse=True)
            totals = np.zeros((len(used), width), np.int64)
            np.add.at(totals, places, part)
            yield pa.RecordBatch.from_pydict({
                "part": pa.array(np.full(len(used), i), pa.int32()), "entry": pa.array(used, pa.int32()),
                "n": np.bincount(places), "total": pa.array(list(totals), pa.list_(pa.int64()))})

    books = [Codebook(entries) for entries in codebooks]
    totals = vectors.select("vector").mapInArrow(_over_batches(length, books, sums),
                                                 "part int, entry int, n long, total array<long>")
    means = totals.groupBy("part", "entry").agg(
        F.sum("n").alias("n"), F.array(*[F.sum(F.col("total")[d]) for d in range(width)]).alias("total"))
    refined = codebooks.copy()
    for row in means.collect():  # one row an entry, however many vectors there are
        refined[row["part"], row["entry"]] = [total // row["n"] for total in row["total"]]
    return refined


def _usable(embeddings: DataFrame, vector: str) -> DataFrame:
    """Vectors of finite components as doubles."""
    doubles = F.col(vector).cast("array<double>")
    finite = F.forall(doubles, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return (embeddings.where(F.col(vector).isNotNull() & finite)
            .select("vec_id", "label", doubles.alias("vector")))


def compress_vectors(embeddings: DataFrame, vector: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """``(vec_id, label, codes, error)`` for every usable vector, and the codebooks by part, entry and place.

    ``codes`` has one entry number a part, ``error`` is the sum of the squared distances to these entries. Left out are
    vectors that are NULL or hold a NULL or non-finite component, and those
    that have another length than the vector of the smallest id. That length must be a
    multiple of 16. Codebooks start as the parts of the 64 smallest ids and
    are refined twice. Repeated rows are rows like any other; an empty table
    gives no rows and empty codebooks.
    """
    usable = _usable(embeddings, vector)
    first = usable.orderBy("vec_id", "vector").select("vector").limit(1).collect()
    length = len(first[0]["vector"]) if first else 0
    if length % PARTS:
        raise ValueError(f"vectors of {length} components cannot be cut into {PARTS} equal parts")
    vectors = usable.where(F.size("vector") == length)
    start = vectors.orderBy("vec_id", "vector").select("vector").limit(ENTRIES).toArrow()["vector"].combine_chunks()
    if not length:
        return (vectors.select("vec_id", "label", F.array().cast("array<int>").alias("codes"),
                               F.lit(0).cast("long").alias("error")), np.zeros((PARTS, len(start), 0), np.int64))
    codebooks = np.stack(np.split(_whole(start, length), PARTS, axis=1))
    for _ in range(ROUNDS):
        codebooks = _refined(vectors, length, codebooks)

    def coded(rows, parts, codes, distances):
        yield pa.RecordBatch.from_arrays(
            [rows.column("vec_id"), rows.column("label"), pa.array(list(codes), pa.list_(pa.int32())),
             pa.array(distances.sum(axis=1))], ["vec_id", "label", "codes", "error"])

    label = dict(vectors.dtypes)["label"]
    books = [Codebook(entries) for entries in codebooks]
    return (vectors.mapInArrow(_over_batches(length, books, coded),
                               f"vec_id {dict(vectors.dtypes)['vec_id']}, label {label}, codes array<int>, error long"),
            codebooks)


def codebook_digest(codebooks: np.ndarray) -> str:
    """The SHA-256 of all components in order, in decimal and joined by commas."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
