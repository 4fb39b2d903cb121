"""Quality classifier: ordinal cumulative-link regression of graded ratings on hashed text features.

One weight vector is shared by all grades and ordered thresholds cut its
score: P(grade >= k) = logistic(score - threshold_k). A text's features are its
distinct words, the beginnings of its words and the relative frequencies of its byte pairs, which
tell shouting, markup debris and symbol noise from prose in any language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from basketrec.llm.hashing import mix, text_bytes, text_slices, word_hashes
from basketrec.session import discard, materialize

WORD_BUCKETS = 1 << 18  # half for whole words, half for their first four bytes
PAIR_BUCKETS = 1 << 12
# At most this many rated documents are used for fitting, chosen by a hash of their ids.
TRAINING_DOCUMENTS = 20_000
# Features of fewer rated documents keep weight 0: they would only be learned by heart.
LEAST_DOCUMENTS = 10
# At most this many features of a rated text are used for fitting, chosen by a hash. With eight bytes each,
# the driver never receives more than 330 MB, however long the texts are.
TRAINING_FEATURES = 2048
# Pull of every weight towards 0, so that no few words of the fitted documents decide alone.
WEIGHT_DECAY = 3e-3

# Shorter texts say less about their byte pairs, which count for less accordingly.
SHORT_BYTES = 400

_BYTES = np.arange(256)
# Words end at white space and at ASCII signs that are neither letters nor digits.
_GAPS = (_BYTES < 48) | ((_BYTES > 57) & (_BYTES < 65)) | ((_BYTES > 90) & (_BYTES < 97)) | ((_BYTES > 122) & (_BYTES < 128))

_LOWER = np.where((_BYTES > 64) & (_BYTES < 91), _BYTES + 32, _BYTES).astype(np.uint32)


@dataclass
class QualityModel:
    """``weights`` for all buckets, words first; ``thresholds[k - 1]`` is the score at which grade k is as likely as not."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, scores: np.ndarray) -> np.ndarray:
        """P(grade >= k) for each score, one column for each k from 1."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - scores[:, None], -50, 50)))


def _beginnings(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A bucket for the first four bytes of every word, in the order of the words."""
    text = np.concatenate([data[offsets[0]:offsets[-1]], np.zeros(3, np.uint8)])
    inside = ~_GAPS[text]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    begins = offsets[:-1] - offsets[0]
    first[begins] = inside[begins]
    places = np.flatnonzero(first)
    mixed = np.zeros(len(places), np.uint32)
    for i in range(4):
        mixed = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x85EBCA77) + _LOWER[text[places + i]]
    return ((mixed * np.uint32(0xC2B2AE3D)) >> np.uint32(15)).astype(np.int32)


def features(column: pa.Array) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Each text's sorted buckets and their values."""
    words, counts = word_hashes(column, _GAPS)
    ends = np.cumsum(counts)
    data, offsets = text_bytes(column)
    words = ((words >> np.uint64(47)).astype(np.int32), _beginnings(data, offsets) + np.int32(WORD_BUCKETS // 2))
    buckets, values = [], []
    for n, end, start, stop in zip(counts.tolist(), ends.tolist(), offsets[:-1].tolist(), offsets[1:].tolist()):
        distinct = np.concatenate([np.unique(kind[end - n:end]) for kind in words])
        text = data[start:stop].astype(np.uint16)
        pairs = np.bincount((text[:-1] * np.uint16(40503) + text[1:] * np.uint16(30011)) >> np.uint16(4), minlength=PAIR_BUCKETS)
        used = np.flatnonzero(pairs)
        buckets.append(np.concatenate([distinct, (used + WORD_BUCKETS).astype(np.int32)]))
        shares = 2 * min(1.0, len(text) / SHORT_BYTES) * np.sqrt(pairs[used] / max(1, len(text) - 1))
        values.append(np.concatenate([np.ones(len(distinct), np.float32), shares.astype(np.float32)]))
    return buckets, values


def _training_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        buckets, values = features(batch.column("text"))
        yield pa.RecordBatch.from_arrays([batch.column("grade"), pa.array(buckets, pa.list_(pa.int32())),
                                          pa.array(values, pa.list_(pa.float32()))], ["grade", "buckets", "values"])


def _chosen(common: np.ndarray):
    """Of each training row, the features that ``common`` marks, a bounded number of them."""
    rank = np.argsort(np.argsort(mix(np.arange(1, len(common) + 1, dtype=np.uint64))))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets, values = [], []
            for b, v in zip(batch.column("buckets"), batch.column("values")):
                b, v = b.values.to_numpy(), v.values.to_numpy()
                kept = np.flatnonzero(common[b])
                if len(kept) > TRAINING_FEATURES:
                    kept = np.sort(kept[np.argsort(rank[b[kept]])[:TRAINING_FEATURES]])
                buckets.append(b[kept])
                values.append(v[kept])
            yield pa.RecordBatch.from_arrays([batch.column("grade"), pa.array(buckets, pa.list_(pa.int32())),
                                              pa.array(values, pa.list_(pa.float32()))], ["grade", "buckets", "values"])
    return choose


def training_features(texts: DataFrame) -> pa.Table:
    """``(grade, buckets, values)`` of rated texts, with the features that enough of them have.

    The documents behind each feature are counted in Spark, so that the many
    features of few documents never reach the driver.
    """
    schema = "grade int, buckets array<int>, values array<float>"
    rows = materialize(texts.select("grade", "text").mapInArrow(_training_rows, schema), "rated-features")
    counts = rows.select(F.explode("buckets").alias("bucket")).groupBy("bucket").agg(F.count(F.lit(1)).alias("n"))
    common = np.zeros(WORD_BUCKETS + PAIR_BUCKETS, bool)
    common[counts.where(F.col("n") >= LEAST_DOCUMENTS).select("bucket").toArrow()["bucket"].to_numpy()] = True
    chosen = rows.mapInArrow(_chosen(common), schema).toArrow()
    discard(rows)
    return chosen


def fit_quality_model(documents: DataFrame, ratings: DataFrame, epochs: int = 12, seed: int = 7) -> QualityModel:
    """Fit on ``documents`` (``doc_id``, ``text``) rated by ``ratings`` (``doc_id``, ``grade`` from 0).

    At most ``TRAINING_DOCUMENTS`` ratings are used, and ``TRAINING_FEATURES``
    features of each text. Rows without an id, text or grade are left out. Without any rated text,
    and where all have one grade, all scores are 0 and the highest grade is certain.
    """
    rated = ratings.select("doc_id", F.col("grade").cast("int")).where("doc_id IS NOT NULL AND grade IS NOT NULL")
    chosen = rated.orderBy(F.xxhash64("doc_id"), "doc_id", "grade").limit(TRAINING_DOCUMENTS)
    texts = documents.select("doc_id", "text").where("text IS NOT NULL").join(F.broadcast(chosen), "doc_id")
    rows = training_features(texts)
    weights = np.zeros(WORD_BUCKETS + PAIR_BUCKETS)
    grades = rows["grade"].to_numpy()
    if len(np.unique(grades)) < 2:
        return QualityModel(weights, np.array([-50.0]))

    lengths = pc.list_value_length(rows["buckets"]).to_numpy()
    all_buckets, all_values = (pc.list_flatten(rows[name]).to_numpy() for name in ("buckets", "values"))
    del rows
    ends = np.cumsum(lengths)
    top = int(grades.max())
    at_least = (grades[:, None] >= np.arange(1, top + 1)).astype(float)
    shares = np.clip(at_least.mean(axis=0), 1e-4, 1 - 1e-4)
    thresholds = -np.log(shares / (1 - shares))
    squares, threshold_squares = np.full(len(weights), 1e-3), np.full(top, 1e-3)
    # Rows are put in a defined order, so that reruns give the same model.
    sums = np.bincount(np.repeat(np.arange(len(grades)), lengths), weights=all_buckets, minlength=len(grades))
    order = np.lexsort((sums, lengths, grades))
    draw = np.random.default_rng(seed)
    for _ in range(epochs):
        for batch in np.array_split(draw.permutation(order), max(1, len(order) // 64)):
            places = np.concatenate([np.arange(ends[i] - lengths[i], ends[i]) for i in batch])
            buckets, values = all_buckets[places], all_values[places]
            owner = np.repeat(np.arange(len(batch)), lengths[batch])
            scores = np.bincount(owner, weights=weights[buckets] * values, minlength=len(batch))
            error = QualityModel(weights, thresholds).tails(scores) - at_least[batch]
            used, place = np.unique(buckets, return_inverse=True)
            slope = np.bincount(place, weights=error.sum(axis=1)[owner] * values) / len(batch) + WEIGHT_DECAY * weights[used]
            squares[used] += slope ** 2
            weights[used] -= 0.1 * slope / np.sqrt(squares[used])
            threshold_slope = -error.mean(axis=0)
            threshold_squares += threshold_slope ** 2
            thresholds = np.maximum.accumulate(thresholds - 0.1 * threshold_slope / np.sqrt(threshold_squares))
    return QualityModel(weights, thresholds)


def grade_documents(documents: DataFrame, model: QualityModel) -> DataFrame:
    """``documents`` with ``expected_grade`` and ``top_probability`` (that of the highest grade) added.

    Only ``text`` is read for it; NULL counts as empty. Columns of these two
    names are replaced.
    """
    known = documents.sparkSession.sparkContext.broadcast(model)
    kept = documents.drop("expected_grade", "top_probability")

    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            buckets, values = features(batch.column("text"))
            scores = np.array([known.value.weights[b] @ v for b, v in zip(buckets, values)])
            tails = known.value.tails(scores)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(tails.sum(axis=1)), pa.array(tails[:, -1])],
                                             [*batch.schema.names, "expected_grade", "top_probability"])

    return kept.mapInArrow(grade, StructType(list(kept.schema)).add("expected_grade", "double").add("top_probability", "double"))
