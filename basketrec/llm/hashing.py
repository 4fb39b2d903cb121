"""Vectorised hashing of words and word shingles in Arrow text columns.

A word is a run of bytes other than blank, tab, line feed, vertical tab,
form feed and carriage return, with A-Z lower-cased. All words of a batch
are hashed together with array operations on its UTF-8 bytes, a few
megabytes at a time, so memory is bounded whatever the length of a text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2 << 20
SHINGLE_WORDS = 5

_BASE = pow(0x9E3779B97F4A7C15, 1, 1 << 64) | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_WHITE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(29))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_BYTE_CODES[65:91] = _BYTE_CODES[97:123]
_BYTE_CODES[_WHITE] = 0


def _powers(base: int, n: int) -> np.ndarray:
    return np.concatenate([[np.uint64(1)], np.full(n - 1, base, dtype=np.uint64)]).cumprod(dtype=np.uint64)


_POWERS, _INVERSES = _powers(_BASE, BLOCK_BYTES), _powers(_BASE_INVERSE, BLOCK_BYTES)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, one after another, and the n + 1 places where texts begin and end."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    return np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8), offsets


def _block_end(data: np.ndarray, offsets: np.ndarray, start: int) -> int:
    """Where a block from ``start`` ends: after the last text that fits, or at white space in a longer text."""
    limit = start + BLOCK_BYTES
    if limit >= offsets[-1]:
        return int(offsets[-1])
    whole = int(offsets[np.searchsorted(offsets, limit, "right") - 1])
    if whole > start:
        return whole
    stop = int(offsets[np.searchsorted(offsets, start, "right")])
    white = np.flatnonzero(_WHITE[data[start:limit]])
    if len(white) and white[-1] > 0:
        return start + int(white[-1])
    for at in range(limit, stop, BLOCK_BYTES):  # one word longer than a block
        white = np.flatnonzero(_WHITE[data[at:min(stop, at + BLOCK_BYTES)]])
        if len(white):
            return at + int(white[0])
    return stop


def word_hashes(column: pa.Array, gaps: np.ndarray = _WHITE) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit hash of every word, in order, and the number of words of each text (0 for NULL).

    ``gaps`` marks the byte values that end a word; white space must be among them.
    """
    codes = np.where(gaps, np.uint64(0), _BYTE_CODES)
    data, offsets = text_bytes(column)
    hashes, counts = [np.zeros(0, np.uint64)], np.zeros(len(column), dtype=np.int64)
    start = int(offsets[0])
    while start < offsets[-1]:
        end = _block_end(data, offsets, start)
        block = data[start:end]
        inside = ~gaps[block]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        begins = offsets[np.searchsorted(offsets, start):np.searchsorted(offsets, end)] - start
        first[begins] = inside[begins]
        places = np.flatnonzero(first)
        if len(places):
            long_word = len(block) > BLOCK_BYTES
            powers = _powers(_BASE, len(block)) if long_word else _POWERS[:len(block)]
            inverses = _powers(_BASE_INVERSE, len(block)) if long_word else _INVERSES
            sums = np.add.reduceat(codes[block] * powers, places)
            hashes.append(mix(sums * inverses[places]))
            owner = np.searchsorted(offsets, places + start, "right") - 1
            counts += np.bincount(owner, minlength=len(counts))
        start = end
    return np.concatenate(hashes), counts


def shingle_sets(column: pa.Array) -> list[np.ndarray]:
    """Each text's set of word shingles as sorted distinct 64-bit hashes.

    A text with fewer words than a shingle has one element, its whole word
    sequence; a NULL text and one without words have the empty set.
    """
    words, counts = word_hashes(column)
    ends = np.cumsum(counts)
    padded = np.concatenate([words, np.zeros(SHINGLE_WORDS, np.uint64)])
    joined = _chain(padded, len(words))
    sets = []
    for n, end in zip(counts.tolist(), ends.tolist()):
        if n >= SHINGLE_WORDS:
            sets.append(np.unique(joined[end - n:end - SHINGLE_WORDS + 1]))
        else:
            sets.append(_chain(words[end - n:end], 1, n) if n else words[:0])
    return sets


def _chain(words: np.ndarray, n: int, length: int = SHINGLE_WORDS) -> np.ndarray:
    """The hashes of the first ``n`` runs of ``length`` words."""
    joined = np.full(n, length, np.uint64)
    for i in range(length):
        joined = joined * np.uint64(0xD6E8FEB86659FD93) + words[i:i + n]
    return mix(joined)


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds at most a few megabytes of ``column``, or one row."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(column))
        row = 0
        while row < batch.num_rows:
            end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + 2 * BLOCK_BYTES, "right")) - 1)
            yield batch.slice(row, end - row)
            row = end
