"""Document fingerprints by locally consistent parsing.

A text's characters are grouped into phrases of a few characters, phrases into
phrases of phrases, and so on. Where a phrase begins depends only on the few
symbols around that place: deterministic coin tossing turns each symbol into
the lowest bit in which it differs from its left neighbour, which leaves six
labels after four rounds, and phrases begin at their local maxima. So equal
passages get equal phrases inside, wherever they stand. The names of all
phrases from the second level up are summarised by the smallest hash in each
of 64 slots; the share of equal slots estimates how much two texts have in common.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketrec.llm.hashing import mix, text_slices

SLOTS = 64
LEVELS = 5
PIECE_CHARACTERS = 1 << 20
RANGE_DOCUMENTS = 10_000
MOST_RANGES = 4096
_EMPTY = np.uint16(0xFFFF)
_LAST_ID = (1 << 63) - 1
_PLACES = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)


def _toss(symbols: np.ndarray, left: np.ndarray) -> np.ndarray:
    """Twice the place of the lowest bit in which a symbol differs from the one to its left, plus that bit."""
    lowest = (symbols ^ left) & (~(symbols ^ left) + np.ones(1, symbols.dtype))
    return 2 * np.bitwise_count(lowest - np.ones(1, symbols.dtype)) + ((symbols & lowest) != 0)


_LABELS = np.arange(256, dtype=np.uint8)
_TOSS = _toss(np.repeat(_LABELS, 256), np.tile(_LABELS, 256)).astype(np.uint8)


def _parse(names: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One level up: phrase names, and which of them begin a text."""
    changed = first.copy()
    changed[1:] |= names[1:] != names[:-1]
    heads = np.flatnonzero(changed)  # a run of one symbol becomes one symbol, named by its length too
    runs = np.diff(heads, append=len(names))
    names, first = names[heads], first[heads]
    names = np.where(runs > 1, mix(names + runs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), names)
    labels = _toss(names, np.concatenate([~names[:1], names[:-1]])).astype(np.uint8)
    labels[first] = 0
    for _ in range(3):
        pair = labels.astype(np.uint16) << np.uint16(8)
        pair[1:] |= labels[:-1]
        labels = _TOSS[pair]
        labels[first] = 0
    begins = first.copy()
    begins[1:-1] |= (labels[1:-1] > labels[:-2]) & (labels[1:-1] >= labels[2:])
    starts = np.flatnonzero(begins)
    lengths = np.diff(starts, append=len(names))
    place = np.arange(len(names)) - np.repeat(starts, lengths)
    return mix(np.add.reduceat(mix(names) * _PLACES[place % 256], starts) + lengths.astype(np.uint64)), first[starts]


def signatures(texts: list[str]) -> np.ndarray:
    """64 slots of 16 bits per text; an empty text has only empty slots."""
    slots = np.full(len(texts) * SLOTS, _EMPTY)
    pieces = [(row, text[at:at + PIECE_CHARACTERS]) for row, text in enumerate(texts)
              for at in range(0, len(text), PIECE_CHARACTERS)]
    if pieces:
        rows = np.array([row for row, _ in pieces])
        codes = np.frombuffer("".join(p for _, p in pieces).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        names, first = codes.astype(np.uint64), np.zeros(len(codes), dtype=bool)
        first[np.cumsum([0] + [len(p) for _, p in pieces[:-1]])] = True
        for level in range(1, LEVELS + 1):
            names, first = _parse(names, first)
            if level > 1:
                owner = rows[np.cumsum(first) - 1]
                slot = (names & np.uint64(SLOTS - 1)).astype(np.int64)
                values = np.minimum(names >> np.uint64(48), np.uint64(0xFFFE)).astype(np.uint16)
                np.minimum.at(slots, owner * SLOTS + slot, values)
    return slots.reshape(-1, SLOTS)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Row by row, the share of slots filled in either signature that are equal; 1 for two empty texts."""
    filled = ((a != _EMPTY) | (b != _EMPTY)).sum(axis=1)
    equal = ((a == b) & (a != _EMPTY)).sum(axis=1)
    return np.where(filled > 0, equal / np.maximum(filled, 1), 1.0)


def _with_next(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come in order; the last of each range is the first of the next one and only serves its neighbour."""
    carried = None
    for batch in text_slices(batches):
        texts = [text or "" for text in batch.column("text").to_pylist()]
        ids, ranges = batch.column("doc_id").to_pylist(), batch.column("range").to_pylist()
        ahead, marks = batch.column("ahead").to_pylist(), signatures(texts)
        if carried:
            texts, ids, ranges, ahead = [carried[0], *texts], [carried[1], *ids], [carried[2], *ranges], [carried[3], *ahead]
            marks = np.concatenate([carried[4], marks])
        carried = texts[-1], ids[-1], ranges[-1], ahead[-1], marks[-1:]
        rows = [i for i in range(len(ids) - 1) if not ahead[i]]
        edited = []
        for i in rows:
            changed = len(texts[i]) // 4
            edited.append(texts[i][:len(texts[i]) - changed] + texts[i + 1][:changed])
        edited_marks = signatures(edited)
        following = [i + 1 for i in rows]
        yield pa.RecordBatch.from_arrays([
            pa.array([ids[i] for i in rows], pa.int64()), pa.array([len(texts[i]) for i in rows], pa.int64()),
            pa.array([hashlib.sha256(t.encode("utf-8", "surrogatepass")).hexdigest() for t in edited], pa.string()),
            pa.array([marks[i].tobytes().hex() for i in rows], pa.string()),
            pa.array([m.tobytes().hex() for m in edited_marks], pa.string()),
            pa.array(likeness(marks[rows], edited_marks), pa.float64()),
            pa.array(likeness(marks[rows], marks[following]), pa.float64()),
        ], ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])


def fingerprints_with_edits(documents: DataFrame) -> DataFrame:
    """Fingerprints of all texts and of edited copies that end with a quarter from the next document.

    The next document has the next ``doc_id``; the first one follows the last.
    Rows without an id come last, rows with equal ids in a fixed order. NULL
    texts count as empty. The documents are dealt out in ranges of ids, each
    with the first document of the following range, so a text moves once.
    """
    rows = documents.select("doc_id", "text", F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST_ID)).alias("key"))
    ranges = max(1, min(MOST_RANGES, -(-rows.count() // RANGE_DOCUMENTS)))
    shares = [i / ranges for i in range(1, ranges)] or [0.5]
    cuts = rows.agg(F.percentile_approx("key", shares)).first()[0] or [0]
    splits = [float("-inf"), *sorted({float(cut) for cut in cuts}), float("inf")]
    ranged = Bucketizer(splits=splits, inputCol="as_double", outputCol="range").transform(
        rows.withColumn("as_double", F.col("key").cast("double"))).drop("as_double")
    firsts = sorted((r["range"], r["key"]) for r in ranged.groupBy("range").agg(F.min("key").alias("key")).collect())
    before = [(key, firsts[i - 1][0]) for i, (_, key) in enumerate(firsts)]
    ahead_of = documents.sparkSession.createDataFrame(before, "key long, before double")
    copies = F.array(F.struct("range", F.lit(False).alias("ahead")), F.struct(F.col("before").alias("range"), F.lit(True).alias("ahead")))
    placed = (ranged.join(F.broadcast(ahead_of), "key", "left")
              .select("doc_id", "text", "key", F.explode(F.when(F.col("before").isNull(), F.slice(copies, 1, 1)).otherwise(copies)).alias("at"))
              .select("doc_id", "text", "key", "at.range", "at.ahead"))
    ordered = (placed.repartition(len(firsts) or 1, "range")
               .sortWithinPartitions("range", "ahead", "key", F.xxhash64("text"), "text"))
    return ordered.select("doc_id", "text", "range", "ahead").mapInArrow(
        _with_next, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                    "near_edited double, near_next double")
