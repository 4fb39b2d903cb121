"""Language identification by multinomial naive Bayes over hashed character trigrams.

Texts are lower-cased and everything but letters counts as a blank, so only
letters and word ends decide. Trigram counts of all labelled texts are summed
per language; the resulting log-probabilities are broadcast to the tasks that
score, in matrices of a fixed width and a bounded number of languages each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from basketrec.llm.hashing import text_slices
from basketrec.session import discard, materialize

BUCKETS = 1 << 15
# Languages of one matrix; texts are scored once for each matrix.
LANGUAGES_AT_ONCE = 200
# A text of more trigrams is scored as one of this many: neighbouring trigrams are no independent evidence.
EVIDENCE = 50
PIECE_CHARACTERS = 1 << 20
UNDETERMINED = "und"


@dataclass
class LanguageModel:
    """Some of the languages. ``log_probability[i, j]``: of trigram bucket j in ``languages[i]``; ``log_prior[i]``: of the language."""

    languages: list[str]
    log_prior: np.ndarray
    log_probability: np.ndarray


@cache
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


def trigrams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Trigram buckets of all texts, and for each the row of its text.

    Long texts are taken in pieces of about a million characters. A trigram
    has a letter in its middle, so texts without letters have none.
    """
    pieces, rows = [], []
    for row, text in enumerate(texts):
        for at in range(0, len(text or ""), PIECE_CHARACTERS):
            pieces.append(" " + text[at:at + PIECE_CHARACTERS].lower())
            rows.append(row)
    codes = np.frombuffer(("".join(pieces) + "  ").encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    codes = np.where(_is_letter()[codes], codes, np.uint32(32))
    middle = np.flatnonzero(codes[1:-1] != 32)
    mixed = (codes[middle] * np.uint32(0x9E3779B1) + codes[middle + 1] * np.uint32(0x85EBCA77)
             + codes[middle + 2] * np.uint32(0xC2B2AE3D))
    mixed = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
    ends = np.cumsum([len(p) for p in pieces], dtype=np.int64)
    owner = np.array(rows, dtype=np.int64)[np.searchsorted(ends, middle, "right")] if len(middle) else middle
    return mixed >> np.uint32(17), owner


def fit_language_model(documents: DataFrame) -> list[LanguageModel]:
    """Learn every language from the rows of ``documents`` (``text``, ``lang``) that have a text and a language.

    The result has a part for each ``LANGUAGES_AT_ONCE`` languages, and none if no row has a language.
    """
    labelled = documents.select(F.col("text"), F.col("lang").cast("string")).where("text IS NOT NULL AND lang IS NOT NULL")
    rows = sorted((r["lang"], r["n"]) for r in labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect())
    total = sum(n for _, n in rows)
    return [_fit_part(labelled, rows[at:at + LANGUAGES_AT_ONCE], total) for at in range(0, len(rows), LANGUAGES_AT_ONCE)]


def _fit_part(labelled: DataFrame, rows: list[tuple[str, int]], total: int) -> LanguageModel:
    """The languages of ``rows``, neighbours in sorted order, with their numbers of the ``total`` texts."""
    languages = [lang for lang, _ in rows]
    place = {lang: i for i, lang in enumerate(languages)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(languages) * BUCKETS, np.int64)
        for batch in text_slices(batches):
            owners = np.array([place.get(lang, -1) for lang in batch.column("lang").to_pylist()])
            buckets, rows_of = trigrams(batch.column("text").to_pylist())
            cells = owners[rows_of] * BUCKETS + buckets
            totals += np.bincount(cells[cells >= 0], minlength=len(totals))
        filled = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(totals[filled])], ["cell", "n"])

    counts = np.zeros((len(languages), BUCKETS))
    own = labelled.where(F.col("lang").between(languages[0], languages[-1]))
    cells = own.mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    counts.reshape(-1)[cells["cell"].to_numpy(np.int64)] = cells["n"].to_numpy(np.float64)
    smooth = counts + 0.5
    return LanguageModel(languages, np.log(np.array([n for _, n in rows], dtype=float) / total),
                         np.log(smooth / smooth.sum(axis=1, keepdims=True)).astype(np.float32))


def _score(model: LanguageModel, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Each text's best language, its log-probability, and the log of the sum over all languages of ``model``."""
    buckets, rows = trigrams(texts)
    n = np.bincount(rows, minlength=len(texts))
    logs = np.stack([np.bincount(rows, weights=column[buckets], minlength=len(texts)) for column in model.log_probability], 1)
    logs = logs * np.minimum(1, EVIDENCE / np.maximum(n, 1))[:, None] + model.log_prior
    best = logs.max(axis=1)
    languages = [model.languages[b] if k else UNDETERMINED for b, k in zip(logs.argmax(axis=1).tolist(), n.tolist())]
    return languages, np.where(n > 0, best, -np.inf), best + np.log(np.exp(logs - best[:, None]).sum(axis=1))


def predict_language(documents: DataFrame, model: list[LanguageModel]) -> DataFrame:
    """``documents`` with ``lang_pred`` and ``score`` (0 to 1, the probability of ``lang_pred``) added.

    Only ``text`` is read for it. A text that is NULL or has no letter gets
    ``und`` and score 0, and so does every text if the model has no language;
    columns of these two names are replaced.
    """
    kept = documents.drop("lang_pred", "score")
    scored = kept.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    for number, part in enumerate(model):
        before = scored
        scored = _with_part(kept if number == 0 else before, part, number == 0)
        if number + 1 < len(model):
            # Stored, so that no task holds more than one part.
            scored = materialize(scored, "scored-languages")
            discard(before)
    return scored.withColumn("score", F.exp(F.col("score.best") - F.col("score.total"))) if model else scored


def _with_part(documents: DataFrame, part: LanguageModel, first: bool) -> DataFrame:
    """``documents`` with the best language so far, and as ``score`` its log-probability and the log of the sum so far."""
    known = documents.sparkSession.sparkContext.broadcast(part)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            languages, best, total = _score(known.value, batch.column("text").to_pylist())
            columns = dict(zip(batch.schema.names, batch.columns))
            if not first:
                earlier = columns["score"].field("best").to_numpy(zero_copy_only=False)
                languages = [old if keep else new for old, new, keep in zip(columns["lang_pred"].to_pylist(), languages, earlier >= best)]
                best = np.maximum(best, earlier)
                total = np.logaddexp(total, columns["score"].field("total").to_numpy(zero_copy_only=False))
            columns["lang_pred"] = pa.array(languages, pa.string())
            columns["score"] = pa.StructArray.from_arrays([pa.array(best), pa.array(total)], ["best", "total"])
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    fields = [f for f in documents.schema if f.name not in ("lang_pred", "score")]
    schema = StructType(fields).add("lang_pred", "string").add("score", StructType().add("best", "double").add("total", "double"))
    return documents.mapInArrow(predict, schema)
