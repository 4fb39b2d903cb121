"""Near-duplicate join: documents whose word-shingle sets have a Jaccard similarity of 0.75 or more.

Method: every shingle hash is XORed into one block of a parity sketch, so
two sketches differ in at most as many blocks as the sets have elements in
their symmetric difference. Linked documents differ in at most a seventh of
the sum of their set sizes, so they agree in many blocks, and a join on equal
blocks within a size band finds them. Every candidate is verified on the
exact sets.

* Shingles that very many documents share (licence lines, quoted passages)
  are left out of the sketches of all documents: that never adds to a
  symmetric difference, and documents that share nothing else are not
  compared. Documents that hold little besides such shingles are sketched a
  second time with them, and compared with each other.
* Sets of up to ``SMALL`` shingles use each shingle as a block of its own:
  no linked pair can be missed.
* Larger sets are spread over 2^level blocks (one to 2.7 shingles in each), of
  which the first ``BLOCKS`` are kept, and up to three times as many where shared
  shingles were left out. A pair at exactly 0.75 agrees in each with a chance
  of at least 0.42 if no shingles were left out, so the chance to miss it in all
  of them is below one in ten million.
* Where more than a fifth of the shingles were left out, too few blocks may be left to agree. Such a set also
  has its lowest shingle hashes as blocks, a quarter of the set and one more:
  as the other set of a linked pair lacks a quarter at most, the lowest hash they share is among them in both.
  So a pair can only be missed if one of its sets keeps four fifths of its
  shingles, with a chance of about three in a million at worst.
* ``exact`` uses the lowest hashes for all sets. Then no linked pair can be
  missed, but near copies that are not linked are compared far more often.

Groups of any size are handled without listing their pairs. Equal sets are
one document from the start. Then each document of a block group is compared
only with the group's most typical one, that with the fewest shingles of its
own, which ties near copies of one original together. Only documents that are still in different components are compared
with each other, if their sketches agree enough.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketrec.llm.components import connected_components
from basketrec.llm.hashing import mix, shingle_sets, text_slices
from basketrec.session import discard, materialize

SMALL = 43
BLOCKS = 32
# Below this share of shingles that are not frequent, single shingles are blocks as well.
FEW_OWN = 0.8
LANES = 126  # 7 bits each, 7 in a long
# Rows of one block value or one compared document that a single task takes at most.
SLICE_ROWS = 2000
GROUP_SLICE = 500

# Shingles in this many documents are frequent if each stretch that counts has at least a few of them.
FREQUENT, SEVERAL, STRETCH = 50, 4, 4_000_000
MOST_FREQUENT = 1 << 20


def _frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingles found in several documents of one stretch of the input, with their numbers of documents."""
    def counted(sets: list[np.ndarray]) -> pa.RecordBatch:
        shingles, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *sets]), return_counts=True)
        several = counts >= SEVERAL
        return pa.RecordBatch.from_arrays([pa.array(shingles[several].view(np.int64)), pa.array(counts[several])],
                                          ["shingle", "documents"])

    waiting, size = [], 0
    for batch in text_slices(batches):
        sets = shingle_sets(batch.column("text"))
        waiting += sets
        size += sum(map(len, sets))
        if size > STRETCH:
            yield counted(waiting)
            waiting, size = [], 0
    yield counted(waiting)


def frequent_shingles(documents: DataFrame) -> np.ndarray:
    """The sorted hashes of shingles that very many documents share, ``MOST_FREQUENT`` at most.

    Any choice of shingles gives the same links; this one keeps groups of
    documents small that share a passage and nothing else. So it may miss
    some, and its size has a fixed bound.
    """
    counts = documents.select("text").mapInArrow(_frequent, "shingle long, documents long")
    rows = (counts.groupBy("shingle").agg(F.sum("documents").alias("documents")).where(F.col("documents") >= FREQUENT)
            .orderBy(F.desc("documents"), "shingle").limit(MOST_FREQUENT).select("shingle").toArrow())
    return np.sort(rows["shingle"].to_numpy().view(np.uint64))


def _levels(n: int) -> list[int]:
    """The block levels of a set of ``n`` shingles; sets within a factor of 4/3 share one. 0: a block each."""
    level = n.bit_length() - 1
    levels = [level] if n > 32 else []
    if n > SMALL and 3 * n < 4 << level:
        levels.append(level - 1)
    return levels + [0] * (n <= SMALL)


def _band(shingles: np.ndarray, level: int, blocks: int, family: int) -> dict:
    """Filled blocks as 64-bit values with their place mixed in, and 126 lanes of 7 bits from at least 128 blocks.

    At level 0 the first ``blocks`` shingles are the blocks.
    """
    spread = shingles * np.uint64(0x9FB21C651E98DF25)

    def sums(width: int, kept: int) -> np.ndarray:
        place = spread >> np.uint64(64 - width)
        near = place < kept
        total = np.zeros(kept, np.uint64)
        np.bitwise_xor.at(total, place[near].astype(np.int64), shingles[near])
        return total

    values = shingles[:blocks]
    if level:
        filled = np.flatnonzero(values := sums(level, blocks))
        values = values[filled] + filled.astype(np.uint64)
    width = max(level, 7)
    lanes = (sums(width, LANES) >> np.uint64(57)).reshape(-1, 7) << _PLACES
    return {"width": 1 << width, "blocks": mix(values + np.uint64((2 * level + family) << 40)).view(np.int64),
            "lanes": lanes.sum(axis=1, dtype=np.uint64).view(np.int64)}


def _without(shingles: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    if not len(frequent):
        return shingles
    return shingles[frequent[np.minimum(np.searchsorted(frequent, shingles), len(frequent) - 1)] != shingles]


def _bands(shingles: np.ndarray, own: np.ndarray, exact: bool) -> list[dict]:
    n = len(shingles)
    lowest = n if n <= SMALL else n // 4 + 1
    levels = [level for level in _levels(n) if level and not exact]
    bands = [_band(own, level, min(3 * BLOCKS, BLOCKS * n // max(1, len(own))), 0) for level in levels]
    if exact or n <= SMALL or len(own) < FEW_OWN * n:
        bands.append(_band(own, 0, lowest, 0))
    if 3 * len(own) <= n:
        bands += [_band(shingles, level, BLOCKS, 1) for level in levels]
        if exact or n <= SMALL:
            bands.append(_band(shingles, 0, lowest, 1))
    return bands


_PLACES = np.arange(0, 56, 8, dtype=np.uint64)
_BANDS = pa.list_(pa.struct([("width", pa.int32()), ("blocks", pa.list_(pa.int64())), ("lanes", pa.list_(pa.int64()))]))


def sketches(documents: DataFrame, frequent: np.ndarray, exact: bool = False) -> DataFrame:
    """One row per document: set size, a digest that equal sets share, and the parity sketches of its size bands."""
    known = documents.sparkSession.sparkContext.broadcast(frequent)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sets = shingle_sets(batch.column("text"))
            digests = [f"{np.bitwise_xor.reduce(s):016x}{mix(s).sum():016x}" if len(s) else None for s in sets]
            own = [_without(s, known.value) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([len(s) for s in own], pa.int64()), pa.array(digests, pa.string()),
                 pa.array([_bands(s, o, exact) if len(s) else [] for s, o in zip(sets, own)], _BANDS)],
                ["doc_id", "n_shingles", "n_own", "digest", "bands"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sketch, "doc_id long, n_shingles long, n_own long, digest string, "
                "bands array<struct<width:int,blocks:array<long>,lanes:array<long>>>")


def _may_link(x: str, y: str, exact: bool) -> Column:
    """Whether sizes and sketches of two rows allow a similarity of 0.75.

    Linked sets differ in at most ``limit`` shingles and so in as many blocks.
    Where only the first of many more blocks are kept, these hold their share
    of the differing ones, plus five standard deviations at most (not used if ``exact``).
    """
    different = F.lit(0)
    for i in range(LANES // 7):
        bits = F.col(f"{x}.lanes")[i].bitwiseXOR(F.col(f"{y}.lanes")[i])
        # The top bit of each byte stays set where the seven bits below it are not all equal.
        marked = bits.bitwiseOR(F.lit(0x0080808080808080)) - F.lit(0x0001010101010101)
        different = different + F.bit_count(marked.bitwiseAND(F.lit(0x0080808080808080)))
    n, m = F.col(f"{x}.n"), F.col(f"{y}.n")
    limit = (n + m) / 7
    kept = F.exp(-limit / F.col(f"{x}.width"))
    share = LANES * (1 - kept) + 5 * F.sqrt(LANES * kept * (1 - kept))
    return (4 * F.least(n, m) >= 3 * F.greatest(n, m)) & (different <= (limit if exact else F.least(limit, share)))


def _first_shared() -> Column:
    """Whether a joined row is for the first block that both sketches have, so that each pair comes once.

    The higher-order function also keeps the join out of whole-stage code
    generation, whose single method would be too long for the JVM to compile.
    """
    both = F.filter("x.codes", lambda code: F.array_contains("y.codes", code))
    return F.try_element_at(both, F.lit(1)) == F.col("x.block").bitwiseAND(F.lit(0x7FFFFFFF)).cast("int")


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by (left, slice, kind): the left document itself, then those to compare with it."""
    left_id, left = None, np.zeros(0, np.uint64)
    for batch in text_slices(batches):
        sets = shingle_sets(batch.column("text"))
        found = []
        for left_of, other, shingles in zip(batch.column("left").to_pylist(), batch.column("doc_id").to_pylist(), sets):
            if other == left_of:
                left_id, left = other, shingles
                continue
            assert left_id == left_of, "a document came without the one to compare it with"
            shared = len(np.intersect1d(left, shingles, assume_unique=True))
            if 100 * shared >= 75 * (len(left) + len(shingles) - shared):
                found.append((left_of, other))
        yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], ["a", "b"])


def verified(pairs: DataFrame, documents: DataFrame) -> DataFrame:
    """Of the candidate pairs ``(a, b)``, those with a Jaccard similarity of 0.75 or more.

    Pairs are grouped by ``a``, in slices of bounded size, so a document
    compared with a million others is read once per slice and not per pair.
    """
    slices = materialize(pairs.groupBy("a").agg(F.ceil(F.count(F.lit(1)) / SLICE_ROWS).alias("n")), "slices")
    others = (pairs.join(slices, "a")
              .select(F.col("b").alias("doc_id"), F.col("a").alias("left"), F.pmod(F.xxhash64("b"), "n").alias("slice")))
    lefts = slices.select(F.col("a").alias("doc_id"), F.col("a").alias("left"),
                          F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1)).alias("slice"))
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    rows = lefts.unionByName(others).join(texts, "doc_id")
    ordered = (rows.repartition("left", "slice")
               .sortWithinPartitions("left", "slice", (F.col("doc_id") != F.col("left")).cast("int")))
    return ordered.select("left", "doc_id", "text").mapInArrow(_compare, "a long, b long")


def near_duplicates(documents: DataFrame, exact: bool = False) -> DataFrame:
    """``(doc_id, n_shingles, component_id)``: the near-duplicate component of every row of ``documents``.

    ``component_id`` is the smallest ``doc_id`` that links reach, the document
    itself included. A NULL or wordless text has an empty set and links with
    nothing. Rows without a ``doc_id`` have a NULL component. Rows that repeat
    a ``doc_id`` are expected to repeat its text too.
    """
    sketched = materialize(sketches(documents, frequent_shingles(documents), exact), "sketches")
    distinct = materialize(sketched.where("doc_id IS NOT NULL AND digest IS NOT NULL")
                           .groupBy("digest").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"),
                                                  F.first("n_own").alias("n_own"), F.first("bands").alias("bands")),
                           "distinct-sets")
    stored = materialize(sketched.select("doc_id", "n_shingles", "digest"), "documents")
    discard(sketched)
    texts = documents.join(distinct.select("doc_id"), "doc_id", "left_semi")
    bands = distinct.select("doc_id", "n", "n_own", F.posexplode("bands").alias("band", "sketch"))
    blocks = bands.select("doc_id", "n_own", "band", F.explode("sketch.blocks").alias("block"))
    shared = materialize(blocks.groupBy("block").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1").select("block"),
                         "shared-blocks")
    members = materialize(blocks.join(shared, "block"), "block-members")

    typical = materialize(members.groupBy("block").agg(F.min(F.struct("n_own", "doc_id")).alias("typical"))
                          .select("block", F.col("typical.doc_id").alias("a")), "typical-members")
    discard(shared)
    with_typical = members.join(typical, "block").where("doc_id <> a").select("a", F.col("doc_id").alias("b")).distinct()
    links = materialize(verified(materialize(with_typical, "pairs"), texts), "links")
    tied = materialize(connected_components(links, "a", "b"), "components")

    # What is still apart: in block groups of several components, all documents outside the largest one are compared
    # with the others, in slices that are joined one by one.
    placed = materialize(members.join(tied.withColumnRenamed("id", "doc_id"), "doc_id", "left")
                         .withColumn("component_id", F.coalesce("component_id", "doc_id")), "placed-members")
    discard(members)
    discard(typical)
    sizes = placed.groupBy("block", "component_id").agg(F.count(F.lit(1)).alias("n"))
    apart = materialize(sizes.groupBy("block").agg(F.max(F.struct("n", "component_id")).alias("largest"), F.sum("n").alias("rows"))
                        .where("rows > largest.n")
                        .select("block", F.col("largest.component_id").alias("main"),
                                F.ceil((F.col("rows") - F.col("largest.n")) / GROUP_SLICE).alias("slices")), "open-blocks")
    codes = F.transform("sketch.blocks", lambda block: block.bitwiseAND(F.lit(0x7FFFFFFF)).cast("int"))
    sketched = bands.select("doc_id", "band", "n", "sketch.width", "sketch.lanes", codes.alias("codes"))
    rest = materialize(placed.join(apart, "block").select("block", "main", "slices", "doc_id", "band", "component_id")
                       .join(sketched, ["doc_id", "band"]), "open-members")
    discard(placed)
    discard(apart)
    tasks = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    x = (rest.where("component_id <> main").withColumn("slice", F.pmod(F.xxhash64("doc_id"), "slices"))
         .repartition(tasks, "block", "slice").alias("x"))
    y = (rest.withColumn("slice", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)))
         .repartition(tasks, "block", "slice").alias("y"))
    once = (F.col("x.component_id") < F.col("y.component_id")) | (F.col("y.component_id") == F.col("y.main"))
    pairs = (x.join(y, (F.col("x.block") == F.col("y.block")) & (F.col("x.slice") == F.col("y.slice")) & once
                    & (F.col("x.component_id") != F.col("y.component_id")) & _may_link("x", "y", exact) & _first_shared())
             .select(F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b")).distinct())
    candidates = materialize(pairs.join(links, ["a", "b"], "left_anti"), "pairs")
    discard(rest)
    more = materialize(verified(candidates, texts), "links")
    components = materialize(connected_components(links.unionByName(more), "a", "b"), "components")

    named = materialize(distinct.select("digest", F.col("doc_id").alias("id"))
                        .join(components, "id", "left")
                        .select("digest", F.coalesce("component_id", "id").alias("component_id")), "set-components")
    return (stored.select("doc_id", "n_shingles", "digest").join(named, "digest", "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
                    .alias("component_id")))
