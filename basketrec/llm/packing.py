"""Best-two-fit packing of tokenised documents into sequences of a fixed length.

A sequence starts with the longest unpacked piece and is filled greedily with
the longest piece that still fits. If a gap remains, its smallest piece is
swapped for two unpacked pieces that fit the widened gap more tightly.
Documents longer than a sequence are cut into full pieces, which are
sequences of their own, and a first piece that holds the rest. Only lengths
and ids are packed, in groups of bounded size that each lose
less than one sequence; texts are read once, to count their tokens.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketrec.llm.hashing import text_slices
from basketrec.llm.tokens import document_ids
from basketrec.session import materialize

SEQUENCE_TOKENS = 1024
GROUP_PIECES = 50_000


def token_pieces(documents: DataFrame, tokenizer_dir: str, limit: int = SEQUENCE_TOKENS) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32)``: the pieces of at most ``limit`` tokens of every document."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = document_ids(text, tokenizer_dir)
                start, end = 0, (len(ids) - 1) % limit + 1
                while start < len(ids):
                    rows.append((doc_id, (start + limit - 1) // limit, start, end - start, zlib.crc32(ids[start:end])))
                    start, end = end, end + limit
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*rows), _PIECE_TYPES)], _PIECE_NAMES)

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


_PIECE_NAMES = ["doc_id", "piece", "start", "length", "ids_crc32"]
_PIECE_TYPES = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]


def best_two_fit(lengths: np.ndarray, limit: int = SEQUENCE_TOKENS) -> list[list[int]]:
    """Sequences as lists of lengths; each length from 1 to ``limit`` is used as often as it is given."""
    left = np.bincount(lengths, minlength=limit + 1).tolist()
    # Bit n is set while a piece of length n is left: the longest that fits is the highest bit up to the gap.
    waiting = sum(1 << n for n, count in enumerate(left) if count)
    masks = [(2 << n) - 1 for n in range(limit + 1)]
    sequences = []

    def take(n: int) -> None:
        nonlocal waiting
        left[n] -= 1
        if not left[n]:
            waiting ^= 1 << n

    while waiting:
        gap, sequence = limit, []
        while fitting := waiting & masks[gap]:
            longest = fitting.bit_length() - 1
            take(longest)
            sequence.append(longest)
            gap -= longest
        if gap and len(sequence) > 1:
            smallest = sequence[-1]
            room = gap + smallest
            best, pair = smallest, None
            first = (waiting & masks[room - 1]).bit_length() - 1
            while 2 * first > best and best < room:
                second = (waiting & masks[min(first, room - first)]).bit_length() - 1
                if second == first and left[first] < 2:
                    second = (waiting & masks[first - 1]).bit_length() - 1
                if second > 0 and first + second > best:
                    best, pair = first + second, (first, second)
                first = (waiting & masks[first - 1]).bit_length() - 1
            if pair:
                take(pair[0])
                take(pair[1])
                sequence[-1:] = pair
                left[smallest] += 1
                waiting |= 1 << smallest
        sequences.append(sequence)
    return sequences


def _pack_group(pieces: pd.DataFrame) -> pd.DataFrame:
    pieces = pieces.sort_values(["length", "doc_id", "piece", "ids_crc32"], ignore_index=True)
    lengths = pieces["length"].to_numpy()
    following = np.searchsorted(lengths, np.arange(SEQUENCE_TOKENS + 1)).tolist()
    sequence_ids, offsets = np.zeros(len(pieces), np.int64), np.zeros(len(pieces), np.int64)
    first_id = int(pieces["group"].iloc[0]) << 32
    for number, sequence in enumerate(best_two_fit(lengths)):
        offset = 0
        for length in sequence:
            row = following[length]
            following[length] += 1
            sequence_ids[row], offsets[row] = first_id + number, offset
            offset += length
    return pieces.assign(sequence_id=sequence_ids, offset=offsets)[[*_PIECE_NAMES, "sequence_id", "offset"]]


def pack_documents(documents: DataFrame, tokenizer_dir: str) -> DataFrame:
    """One row per piece of every document, with its sequence and its place there.

    A NULL text counts as empty: its only token is the end mark. Repeated rows
    are packed as often as they occur. Full pieces have negative sequence ids.
    """
    pieces = materialize(token_pieces(documents, tokenizer_dir), "pieces")
    partial = pieces.where(F.col("length") < SEQUENCE_TOKENS)
    groups = -(-partial.count() // GROUP_PIECES) or 1
    packed = (partial.withColumn("group", F.pmod(F.xxhash64("doc_id", "length", "ids_crc32"), F.lit(groups)))
              .groupBy("group").applyInPandas(_pack_group, "doc_id long, piece int, start long, length long, "
                                              "ids_crc32 long, sequence_id long, offset long"))
    whole = (pieces.where(F.col("length") == SEQUENCE_TOKENS)
             .select("*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset")))
    return packed.unionByName(whole)
