"""Byte-level BPE over Arrow batches: texts to token ids with character offsets, and ids back to bytes.

A byte-level vocabulary writes each of the 256 byte values as one printable
character, so every text can be encoded without an unknown token, and a
token may hold only a part of a character. Encoding cuts texts by the
vocabulary's pattern, writes every piece in those characters and has the
``tokenizers`` library merge it; pieces that were met before are not merged
again. Decoding looks up the bytes behind the ids.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from basketrec.llm.hashing import text_slices
from basketrec.llm.tokens import PATTERN

PIECES = regex.compile(PATTERN)
# Encoded pieces that a process remembers at most, and the characters of the longest one.
KNOWN_PIECES, LONGEST_KNOWN = 1 << 18, 64


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte value: printable ones for themselves, the others from U+0100 on."""
    printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(others)}


class Vocabulary(dict):
    """One vocabulary file with the bytes of every token and, as a dictionary, the ids of the pieces met so far."""

    def __init__(self, path: str):
        super().__init__()
        tokenizer = Tokenizer.from_file(path)
        self.model = tokenizer.model
        byte_of = byte_characters()
        self.characters = {byte: character for character, byte in byte_of.items()}
        special = {token.content for token in tokenizer.get_added_tokens_decoder().values()}
        vocabulary = tokenizer.get_vocab()
        tokens = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            tokens[i] = token.encode() if token in special else bytes(map(byte_of.__getitem__, token))
        self.lengths = np.array([len(token) for token in tokens], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)

    def __missing__(self, piece: str) -> bytes:
        """The ids of a new piece, four bytes each, remembered unless it is long."""
        written = piece.encode().decode("latin-1").translate(self.characters)
        ids = array("i", [token.id for token in self.model.tokenize(written)]).tobytes()
        if len(piece) <= LONGEST_KNOWN:
            self[piece] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text. Names of special tokens in it are ordinary text."""
        if len(self) > KNOWN_PIECES:
            self.clear()
        return np.frombuffer(b"".join(map(self.__getitem__, PIECES.findall(text))), np.int32)

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes behind ``ids``, one after another."""
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        places = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.starts[ids] - ends + lengths, lengths)
        return self.bytes[places]

    def offsets(self, text: bytes, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The first character each token touches, and the one after its last: tokens of a split character share it."""
        character = np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80) - 1
        ends = np.cumsum(self.lengths[ids])
        return character[ends - self.lengths[ids]], character[ends - 1] + 1


@cache
def vocabulary(path: str) -> Vocabulary:
    """The vocabulary of a ``tokenizers`` file, loaded once per process."""
    return Vocabulary(path)


def _lists(values: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, values)])
    flat = np.concatenate([np.zeros(0, np.int32), *values], dtype=np.int32, casting="same_kind")
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))


def encode_texts(documents: DataFrame, path: str, offsets: bool = True) -> DataFrame:
    """``(doc_id, ids, first, beyond)``: every text's token ids and the characters ``first`` to ``beyond`` - 1 of each.

    ``path`` is the vocabulary's file, to be found on every machine. A NULL or
    empty text has no tokens. Every row gives one row, repeated ones included;
    columns other than ``doc_id`` and ``text`` play no part. Without ``offsets`` the last two columns are left out.
    """
    columns = ["ids", "first", "beyond"] if offsets else ["ids"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(path)
        for batch in text_slices(batches):
            texts = [text or "" for text in batch.column("text").to_pylist()]
            found = [(words.encode(text),) for text in texts]
            if offsets:
                found = [(ids, *words.offsets(text.encode(), ids)) for text, (ids,) in zip(texts, found)]
            lists = [_lists([row[i] for row in found]) for i in range(len(columns))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *lists], ["doc_id", *columns])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        encode, ", ".join(["doc_id long", *[f"{name} array<int>" for name in columns]]))


def decode_ids(encoded: DataFrame, path: str) -> DataFrame:
    """``(doc_id, ids, decoded)``: the bytes that the ``ids`` of each row stand for; none for NULL.

    Ids may be cut anywhere, so the bytes may begin or end within a
    character; ``readable`` turns them into text.
    """
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(path)
        for batch in batches:
            column = batch.column("ids")
            flat, ends = column.flatten().to_numpy(), np.cumsum(column.value_lengths().fill_null(0).to_numpy())
            rows = [words.decode(ids) for ids in np.split(flat, ends[:-1])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("ids"),
                                              pa.array([row.tobytes() for row in rows], pa.binary())],
                                             ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, decoded binary")


def readable(decoded: str) -> Column:
    """Decoded bytes as text, with U+FFFD in place of a character of which only a part is there."""
    return F.make_valid_utf8(F.col(decoded).cast("string"))
