"""Byte-level BPE, source divergence and vector codes against brute force and other libraries; all texts are made up."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketrec.llm import source_divergence, vector_codes
from basketrec.llm.byte_bpe import decode_ids, encode_texts, readable, vocabulary
from basketrec.llm.source_divergence import compare_sources, share
from basketrec.llm.tokens import encoding, tokenizer_dir
from basketrec.llm.vector_codes import Codebook, codebook_digest, compress_vectors

DOCUMENT = "doc_id long, text string, lang string, source string, ids string, term string, value string"


@pytest.fixture(scope="module")
def vocabulary_file():
    return f"{tokenizer_dir()}/byte_bpe_50k.json"


def test_ids_equal_those_of_another_library(vocabulary_file):
    draw, letters = random.Random(5), "a'sStT .,\n\t   é😀1٣क्’ \x1c\x85  <|endoftext|>"
    texts = ["".join(draw.choices(letters, k=draw.randint(0, 16))) for _ in range(5000)]
    texts += [" " * 300_000 + "x", "\n" * 300_000, "word" * 50_000]
    words = vocabulary(vocabulary_file)
    for text in texts:
        ids = words.encode(text)
        assert ids.tolist() == encoding(tokenizer_dir()).encode_ordinary(text)
        assert words.decode(ids).tobytes() == text.encode()


def test_offsets_cover_split_characters(spark, vocabulary_file):
    texts = ["A smile: 😀!", None, "", "plain words"]
    documents = spark.createDataFrame([(i, t, "en", "s", "x", "x", "x") for i, t in enumerate(texts)], DOCUMENT)
    rows = {r["doc_id"]: r for r in encode_texts(documents, vocabulary_file).collect()}
    assert rows[1]["ids"] == rows[2]["ids"] == []
    smile = [(a, b) for a, b in zip(rows[0]["first"], rows[0]["beyond"]) if a <= 9 < b]
    assert len(smile) > 1 and all(b == 10 for _, b in smile)
    assert [texts[3][a:b] for a, b in zip(rows[3]["first"], rows[3]["beyond"])] == ["plain", " words"]
    # Cut within the character: its first bytes are there, but it cannot be read.
    cut = encode_texts(documents.where("doc_id = 0"), vocabulary_file, offsets=False).withColumn("ids", F.slice("ids", 1, len(rows[0]["ids"]) - 2))
    row = decode_ids(cut, vocabulary_file).withColumn("text", readable("decoded")).first()
    assert texts[0].encode().startswith(bytes(row["decoded"])) and row["text"].startswith("A smile: ") and "�" in row["text"]


def _shares(counts: Counter, kept: set) -> dict:
    total = sum(counts[term] for term in kept)
    return {term: 1 + 10**9 * (counts[term] + 1) // (total + len(kept)) for term in kept}


def _expected(rows) -> set:
    """The whole report by the definitions, one language and pair after another."""
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    documents, groups, result = defaultdict(Counter), defaultdict(Counter), set()
    for text, lang, source in rows:
        found = Counter(re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(lower)))
        documents[lang or ""].update(found.keys())
        groups[lang or "", source or ""].update(found)
    for lang in {group[0] for group in groups}:
        kept = {term for term, n in documents[lang].items() if n >= 3}
        sources = {source: counts for (of, source), counts in groups.items() if of == lang}
        p, q = {source: _shares(counts, kept) for source, counts in sources.items()}, _shares(sum(sources.values(), Counter()), kept)
        for source in sources:
            pairs = [(-sum((p[source][t] - p[o][t]) ** 2 // p[o][t] for t in kept), o.encode()) for o in sources if o != source]
            terms = [(-((p[source][t] - q[t]) ** 2 // q[t]), t.encode()) for t in kept if sources[source][t] and p[source][t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:200])):
                result |= {(lang, source, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(found)}
    return result


@pytest.mark.parametrize("block", [600_000, 5])
def test_divergence_equals_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(source_divergence, "BLOCK_POSTINGS", block)
    monkeypatch.setattr(source_divergence, "CORRECTED", 40 if block == 5 else 1 << 20)
    draw = random.Random(6)
    names = ["alpha", "Beta", "gamma-ray", "été", "ÉTÉ", "x1y", "delta", "猫"]
    rows = [(" ".join(draw.choices(names, k=draw.randint(0, 12))), draw.choice(["en", "fr", None]), draw.choice(["a", "b", "ç", None]))
            for _ in range(120)] + [(None, "en", "silent"), ("", "xx", "only"), ("alpha " * 9, "en", "a"), ("alpha " * 9, "en", "a")]
    documents = spark.createDataFrame([(i, *row, "x", "x", "x") for i, row in enumerate(rows)], DOCUMENT).repartition(3)
    got = [tuple(row) for row in compare_sources(documents).collect()]
    assert len(got) == len(set(got)) and set(got) == _expected(rows)
    assert compare_sources(documents.limit(0)).count() == 0


def test_long_texts_are_cut_between_terms(monkeypatch):
    monkeypatch.setattr(source_divergence, "STRETCH", 10)
    text = "one two-three FOUR " * 20 + "a" * 50
    assert [w for part in source_divergence.terms(text) for w in part] == re.findall(rb"[a-z]+", text.lower().encode())


def test_shares_are_exact_for_large_counts():
    counts, totals = np.array([1, 7 * 10**14, 10**15]), np.array([10**15, 9 * 10**14, 10**15])
    assert share(counts, totals).tolist() == [1 + 10**9 * int(c) // int(t) for c, t in zip(counts, totals)]


def test_nearest_entries_equal_brute_force():
    draw = np.random.default_rng(7)
    for size in (1, 3, 64):
        entries, points = draw.integers(-9, 9, (size, 4)), draw.integers(-12, 12, (3000, 4))
        distances = ((points[:, None] - entries[None]) ** 2).sum(axis=2)
        codes, found = Codebook(entries).nearest(points)
        assert (codes == distances.argmin(axis=1)).all() and (found == distances.min(axis=1)).all()


def test_vector_codes_equal_brute_force(spark):
    draw = np.random.default_rng(8)
    vectors = draw.normal(size=(300, 32)).astype(np.float32)
    vectors[50:60] = vectors[40]
    rows = [(i, v.tolist(), i % 3 or None, "x") for i, v in enumerate(vectors)]
    odd = [(900, None, 1, "x"), (901, [None] + [0.0] * 31, 1, "x"), (902, [float("nan")] * 32, 1, "x"), (903, [float("inf")] * 32, 1, "x"), (904, [0.5], 1, "x")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int, codes string").repartition(4)
    codes, codebooks = compress_vectors(table)
    got = {r["vec_id"]: (r["codes"], r["error"]) for r in codes.collect()}

    parts = np.floor(vectors.astype(float) * 256).astype(int).reshape(300, 16, 2)
    books = parts[:64].transpose(1, 0, 2).copy()
    for step in range(3):
        distances = ((parts[:, :, None] - books[None]) ** 2).sum(axis=3)
        nearest = distances.argmin(axis=2)
        for part in range(16 if step < 2 else 0):
            for entry in set(nearest[:, part]):
                mine = parts[nearest[:, part] == entry, part]
                books[part, entry] = mine.sum(axis=0) // len(mine)
    assert (codebooks == books).all()
    assert codebook_digest(codebooks) == hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    assert got == {i: (nearest[i].tolist(), distances[i].min(axis=1).sum()) for i in range(300)}


def test_few_or_no_vectors(spark):
    schema = "vec_id long, embedding array<float>, label int"
    codes, codebooks = compress_vectors(spark.createDataFrame([(3, [1.0] * 16, None), (3, [1.0] * 16, None)], schema))
    assert codebooks.shape == (16, 2, 1) and [(r["codes"], r["error"]) for r in codes.collect()] == [([0] * 16, 0)] * 2
    codes, codebooks = compress_vectors(spark.createDataFrame([], schema))
    assert codes.count() == 0 and codebooks.size == 0
    assert vector_codes.codebook_digest(codebooks) == hashlib.sha256(b"").hexdigest()
