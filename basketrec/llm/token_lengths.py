"""Exact totals of token counts for every context limit, from one histogram of encoded lengths.

Texts are encoded once and only ``(length, documents)`` counts leave the tasks.
Sums over all longer documents then answer, for any limit, how many tokens
remain when documents are cut there, and which share of documents fits.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketrec.llm.hashing import text_slices
from basketrec.llm.tokens import document_ids
from basketrec.operators.ordering import running_totals
from basketrec.session import materialize


def length_histogram(documents: DataFrame, tokenizer_dir: str) -> DataFrame:
    """``(length, documents)``: documents by number of tokens, the end mark included. NULL texts count as empty."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths: Counter = Counter()
        for batch in text_slices(batches):
            lengths.update(len(document_ids(text, tokenizer_dir)) for text in batch.column("text").to_pylist())
        yield pa.RecordBatch.from_arrays([pa.array(lengths.keys(), pa.int64()), pa.array(lengths.values(), pa.int64())],
                                         ["length", "documents"])

    counted = documents.select(F.col("text").cast("string")).mapInArrow(count, "length long, documents long")
    return counted.groupBy("length").agg(F.sum("documents").alias("documents"))


def suffix_sums(histogram: DataFrame) -> DataFrame:
    """For each length that occurs: its documents, and documents and tokens of all documents at least as long.

    With ``length`` as context limit, ``truncated_tokens`` is the exact number
    of tokens left when every document is cut there, and ``share_within`` the
    share of documents that fit, so its first row at or above q is the q-quantile.
    """
    stored = materialize(histogram, "lengths")
    pair = F.struct(F.col("documents"), (F.col("length") * F.col("documents")).alias("tokens"))
    longer = running_totals(stored.withColumn("pair", pair), [F.desc("length")], F.col("documents"), "documents_longer")
    sums = running_totals(longer, [F.desc("length")], F.col("pair.tokens"), "tokens_longer")
    totals = stored.agg(F.sum("documents").alias("n"), F.sum(F.col("length") * F.col("documents")).alias("total_tokens"))
    return sums.crossJoin(F.broadcast(totals)).select(
        "length", "documents", (F.col("documents_longer") + F.col("documents")).alias("documents_at_least"),
        (F.col("tokens_longer") + F.col("pair.tokens")).alias("tokens_at_least"),
        (F.col("total_tokens") - F.col("tokens_longer") + F.col("length") * F.col("documents_longer")).alias("truncated_tokens"),
        (1 - F.col("documents_longer") / F.col("n")).alias("share_within"))


def truncated_total(sums: DataFrame, limit: int) -> int:
    """Tokens left when every document is cut at ``limit``, for any limit: one row of ``suffix_sums`` answers it."""
    row = sums.where(F.col("length") > limit).orderBy("length").select("documents_at_least", "tokens_at_least").first()
    total = sums.agg(F.max("tokens_at_least")).first()[0] or 0
    return total - row["tokens_at_least"] + limit * row["documents_at_least"] if row else total
