"""The corpus operators against brute force, round trips and defined results for odd rows; all texts are made up."""

from __future__ import annotations

import hashlib
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketrec.llm import language, quality, queries
from basketrec.llm.embedding_dedup import near_duplicate_vectors
from basketrec.llm.fingerprints import fingerprints_with_edits, likeness, signatures
from basketrec.llm.language import fit_language_model, predict_language
from basketrec.llm.mixing import mix_sources
from basketrec.llm.ngram_join import _bands, near_duplicates
from basketrec.llm.packing import best_two_fit, pack_documents
from basketrec.llm.preference import preference_pairs
from basketrec.llm.quality import fit_quality_model, grade_documents
from basketrec.llm.token_lengths import length_histogram, suffix_sums, truncated_total
from basketrec.llm.tokens import document_ids, tokenizer_dir
from basketrec.llm.url_blocking import judge_pages, link_targets
from corpus_pipeline import select_language

DOCUMENT = "doc_id long, text string, lang string, source string, rep string, size string"


def words(seed: int, n: int) -> list[str]:
    return [f"w{x}" for x in np.random.default_rng(seed).integers(0, 10_000, n)]


@pytest.fixture(scope="module")
def documents(spark):
    base = words(1, 300)
    near = base[:150] + ["changed"] + base[151:]
    far = base[:100] + words(2, 200)
    short = "One two three"
    texts = [" ".join(base), " ".join(near), " ".join(far), " ".join(base), short, short.upper(), None, "", " \n", "x" * 50_000,
             "12 345 !!", "a b c d e f g h i j", "a b c d e f g h i k", " ".join(words(3, 9000))]
    rows = [(i, text, "en" if i % 2 else None, None if i % 5 == 0 else f"s{i % 3}", "r", "z") for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, "no id", "en", "s1", "r", "z")], DOCUMENT)


def shingles(text: str | None) -> set:
    found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def test_near_duplicates_equal_brute_force(documents):
    rows = {r["doc_id"]: shingles(r["text"]) for r in documents.where("doc_id IS NOT NULL").collect()}
    component = {i: i for i in rows}
    for _ in rows:
        for a, b in combinations(rows, 2):
            if rows[a] and rows[b] and 100 * len(rows[a] & rows[b]) >= 75 * len(rows[a] | rows[b]):
                component[a] = component[b] = min(component[a], component[b])
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates(documents).collect()}
    assert got.pop(None) == (1, None)
    assert got == {i: (len(rows[i]), component[i]) for i in rows}
    assert component[1] == component[3] == 0 and component[5] == 4


def test_short_documents_of_shared_passages_have_a_common_block():
    draw = np.random.default_rng(4)
    for trial in range(6000):
        n = 58 + trial % 24
        larger = draw.integers(1, 1 << 63, n).astype(np.uint64)
        # The smaller set is contained in the larger one, of which 65 % are frequent shingles.
        smaller, frequent = larger[:-(-3 * n // 4)], int(0.65 * n)
        one, other = ({b for band in _bands(np.sort(s), np.sort(s[frequent:]), False) for b in band["blocks"].tolist()} for s in (larger, smaller))
        assert one & other, n


def test_exact_blocks_miss_no_linked_pair():
    draw = np.random.default_rng(5)
    for trial in range(1500):
        n = int(draw.integers(1, 60 if trial % 2 else 1500))
        union = draw.integers(1, 1 << 63, n).astype(np.uint64)
        # Of all shingles, a quarter at most are in one of the two sets only.
        apart = int(draw.integers(0, n // 4 + 1))
        cut = int(draw.integers(0, apart + 1))
        one, other = union[cut:], np.concatenate([union[:cut], union[apart:]])
        frequent = union[draw.random(n) < draw.random()]
        codes = [{b for band in _bands(np.sort(s), np.sort(np.setdiff1d(s, frequent)), True) for b in band["blocks"].tolist()}
                 for s in (one, other)]
        assert codes[0] & codes[1], (n, apart, cut)


def test_exact_mode_equals_the_default(documents):
    assert set(near_duplicates(documents, exact=True).collect()) == set(near_duplicates(documents).collect())


def test_a_last_slash_does_not_carry_a_block(spark):
    pages = spark.createDataFrame([(1, "http://example.com/de/", None), (2, "http://example.com/de", None), (3, "http://example.com/de?a=1", None),
                                   (4, "http://a.org/x", '<link rel="canonical" href="http://example.com/de/">')],
                                  "page_id long, url string, html string")
    got = {r["page_id"]: r["verdict"] for r in judge_pages(pages, {"example.com/de/": "block"}).collect()}
    assert got == {1: "block", 2: "allow", 3: "allow", 4: "block"}


def test_packing_is_a_gapless_round_trip(documents):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(f"{tokenizer_dir()}/byte_bpe_50k.json")
    pieces = pack_documents(documents, tokenizer_dir()).toPandas()
    for row in documents.where("doc_id IS NOT NULL").collect():
        ids = plain.encode(row["text"] or "", add_special_tokens=False).ids + [2]
        assert document_ids(row["text"], tokenizer_dir()).tolist() == ids
        own = pieces[pieces.doc_id == row["doc_id"]].sort_values("piece")
        assert own.length.sum() == len(ids) and (own.start == own.length.cumsum() - own.length).all()
        assert (own.length.iloc[1:] == 1024).all() and (own.piece == range(len(own))).all()
    placed = pieces.sort_values(["sequence_id", "offset"])
    before = placed.groupby("sequence_id").length.cumsum() - placed.length
    assert (placed.offset == before).all() and placed.groupby("sequence_id").length.sum().max() <= 1024


def test_ids_of_long_white_space_and_of_special_names():
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(f"{tokenizer_dir()}/byte_bpe_50k.json")
    plain.encode_special_tokens = True
    long = 1_000_000
    for text in ("a" + " " * long + "word", "\n" * long + "word", "one\t" + "\n" * long + "x " + "\u3000 " * long + "\x1c.", "end" + " " * long,
                 "a  <|endoftext|> b"):
        assert document_ids(text, tokenizer_dir()).tolist() == plain.encode(text, add_special_tokens=False).ids + [2]


def test_best_two_fit_uses_every_length_once():
    lengths = np.random.default_rng(0).integers(1, 1025, 3000)
    sequences = best_two_fit(lengths)
    assert sorted(x for s in sequences for x in s) == sorted(lengths.tolist())
    # No two pieces of more than half a sequence share one.
    least = max(-(-lengths.sum() // 1024), (lengths > 512).sum())
    assert max(map(sum, sequences)) <= 1024 and len(sequences) <= 1.01 * least
    assert best_two_fit(np.array([600, 300, 220, 200])) == [[600, 220, 200], [300]]


def test_mix_follows_targets_and_never_exceeds_two_passes(spark):
    rows = [(i, " ".join(words(i, 50 + i % 60)), None, ("a", "b", "c", None)[i % 7 % 4], "", "") for i in range(600)]
    mixed = mix_sources(spark.createDataFrame(rows, DOCUMENT), [3, 1, 2], 1.5).toPandas()
    assert (mixed.taken <= 2 * mixed["size"]).all() and len(mixed) == 600
    by_source = mixed.groupby("source", dropna=False).agg({"taken": "sum", "target": "first", "size": "sum"})
    assert (abs(by_source.taken - by_source.target) <= 32).all() and (by_source.target <= 2 * by_source["size"] + 1e-6).all()
    assert by_source.target.sum() == pytest.approx(1.5 * mixed["size"].sum())


def test_languages_and_odd_texts(spark, documents):
    rows = [(i, ("the cat and the dog that was there", "der hund und die katze die nicht da war")[i % 2], ("en", "de")[i % 2], "", "", "")
            for i in range(40)]
    model = fit_language_model(spark.createDataFrame(rows, DOCUMENT))
    got = {r["doc_id"]: r for r in predict_language(documents, model).collect()}
    assert {i for i, r in got.items() if r["lang_pred"] == "und"} == {6, 7, 8, 10} and len(got) == documents.count()
    assert all(0 <= r["score"] <= 1 for r in got.values())
    text = spark.createDataFrame([(1, "und die nicht", None, "", "", "")], DOCUMENT)
    assert predict_language(text, model).first()["lang_pred"] == "de"


def test_every_language_is_learned(spark, documents, monkeypatch):
    rows = [(i, " ".join(w.translate(str.maketrans("0123456789", "abcdefghij")) for w in words(i % 5, 20)), f"l{i % 5}", "", "", "") for i in range(25)]
    table = spark.createDataFrame(rows, DOCUMENT)
    whole = predict_language(table.unionByName(documents), fit_language_model(table)).select("doc_id", "text", "lang_pred", "score").collect()
    monkeypatch.setattr(language, "LANGUAGES_AT_ONCE", 2)
    model = fit_language_model(table)
    assert [part.languages for part in model] == [["l0", "l1"], ["l2", "l3"], ["l4"]]
    parts = predict_language(table.unionByName(documents), model).select("doc_id", "text", "lang_pred", "score").collect()

    def key(row) -> tuple:
        return str(row["doc_id"]), row["text"] or ""

    for a, b in zip(sorted(whole, key=key), sorted(parts, key=key), strict=True):
        assert a[:3] == b[:3] and a["score"] == pytest.approx(b["score"])
    assert all(r["lang_pred"] == f"l{r['doc_id'] % 5}" for r in predict_language(table, model).collect())


def test_documents_with_letters_stay_if_no_language_is_known(spark, documents):
    unlabelled = documents.withColumn("lang", F.lit(None).cast("string"))
    kept = select_language(spark, unlabelled, "")
    assert kept.columns == documents.columns
    assert {r["doc_id"] for r in kept.collect()} == {None, *range(14)} - {6, 7, 8, 10}


def test_held_out_accuracy(spark, table_root_01):
    languages = queries.document_languages(spark, table_root_01).where("held_out")
    truth = spark.read.parquet(f"{table_root_01}/documents.parquet").select("doc_id", "lang")
    right = languages.join(truth, "doc_id").selectExpr("avg(int(lang = lang_pred))").first()[0]
    assert right >= 0.97


@pytest.fixture(scope="module")
def table_root_01():
    from tests.conftest import table_root

    return table_root("sf0.01")


def test_quality_orders_grades(spark, documents):
    grades = [(i, i % 3) for i in range(300)]
    texts = [(i, " ".join([*words(i, 30), ("junk", "mean", "fine")[g]]), None, "", "", "") for i, g in grades]
    table = spark.createDataFrame(texts, DOCUMENT)
    model = fit_quality_model(table, spark.createDataFrame(grades, "doc_id long, grade int"))
    assert (np.diff(model.thresholds) >= 0).all()
    means = grade_documents(table, model).selectExpr("doc_id % 3 AS g", "expected_grade").groupBy("g").avg("expected_grade").orderBy("g").collect()
    assert means[0][1] < means[1][1] < means[2][1]
    assert grade_documents(documents, model).where("top_probability BETWEEN 0 AND 1").count() == documents.count()


def test_long_rated_texts_send_a_bounded_number_of_features(spark, monkeypatch):
    monkeypatch.setattr(quality, "TRAINING_FEATURES", 50)
    long = " ".join(f"word{i}" for i in range(5000))
    texts = spark.createDataFrame([(i % 2, long) for i in range(12)] + [(1, "seldom seen")], "grade int, text string")
    rows = quality.training_features(texts)
    assert sorted(len(b) for b in rows["buckets"].to_pylist())[1:] == [50] * 12


def test_grades_put_toxic_texts_lowest(spark):
    marks = [(1, 1, 0), (2, 0, 0), (3, 1, 1), (4, 0, 1), (5, None, 1), (6, None, 0), (7, None, None), (8, 1, None)]
    labels = spark.createDataFrame(marks, "doc_id long, quality int, toxic int")
    assert {r["doc_id"]: r["grade"] for r in queries.graded_ratings(labels).collect()} == {1: 2, 2: 1, 3: 0, 4: 0, 5: 0, 8: 2}


def test_held_out_good_texts_stay_and_poor_and_toxic_ones_go(spark):
    from tests.conftest import table_root

    root = table_root("sf0.1")
    graded = queries.document_quality(spark, root).where("held_out")
    labels = queries.graded_ratings(spark.read.parquet(f"{root}/labels.parquet"))
    kept = {r["grade"]: r["kept"] for r in graded.join(labels, "doc_id").groupBy("grade").agg(F.avg(F.col("accepted").cast("int")).alias("kept")).collect()}
    # The small tables hold about a hundred rated toxic texts in four languages to learn from.
    assert kept[2] >= 0.95 and kept[1] <= 0.4 and kept[0] <= 0.4, kept


def test_vector_links_equal_brute_force(spark):
    draw = np.random.default_rng(3)
    centres = draw.standard_normal((30, 16))
    vectors = [(i, (centres[i % 30] + 0.2 * draw.standard_normal(16)).tolist(), i % 2) for i in range(400)]
    vectors += [(400 + i, vectors[0][1], 0) for i in range(20)]
    odd = [(500, None, 1), (501, [0.0] * 16, 1), (502, [None] * 16, 1), (503, [float("inf")] * 16, 1), (504, vectors[1][1], None)]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>, label int")
    got = {r["vec_id"]: r["n_links"] for r in near_duplicate_vectors(table).collect()}
    matrix, labels = np.array([v for _, v, _ in vectors]), np.array([label for _, _, label in vectors])
    matrix /= np.linalg.norm(matrix, axis=1)[:, None]
    linked = ((matrix @ matrix.T >= 0.93) & (labels[:, None] == labels)).sum(axis=1) - 1
    assert sum(got.values()) >= 0.99 * linked.sum() and all(got[v[0]] <= n for v, n in zip(vectors, linked))
    assert all(got[row[0]] == 0 for row in odd)


def test_fingerprints_find_shifted_passages(documents):
    text = " ".join(words(5, 2000))
    same, shifted, other = signatures([text, text, "An added start. " + text, " ".join(words(6, 2000))])[1:]
    first = signatures([text])
    assert likeness(first, same[None])[0] == 1 and likeness(first, shifted[None])[0] > 0.9 and likeness(first, other[None])[0] < 0.1
    rows = sorted(fingerprints_with_edits(documents.where("doc_id IS NOT NULL")).collect())
    assert [r["doc_id"] for r in rows] == list(range(14))
    assert rows[0]["fingerprint"] == rows[3]["fingerprint"] and 0.3 < rows[0]["near_edited"] < 1


def test_edited_texts_continue_with_the_next_document(spark, monkeypatch):
    """Made-up texts over several ranges; the first document follows the last one."""
    monkeypatch.setattr("basketrec.llm.fingerprints.RANGE_DOCUMENTS", 5)
    texts = {3 * i: " ".join(words(i, 5 + 7 * i % 40)) + "é" * (i % 3) for i in range(23)} | {12: None, 30: ""}
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)
    got = {r["doc_id"]: (r["n_chars"], r["edited_sha256"]) for r in fingerprints_with_edits(rows).collect()}
    ids, expected = sorted(texts), {}
    for i, doc_id in enumerate(ids):
        text, following = texts[doc_id] or "", texts[ids[(i + 1) % len(ids)]] or ""
        kept = len(text) - len(text) // 4
        edited = text[:kept] + following[:len(text) // 4]
        expected[doc_id] = (len(text), hashlib.sha256(edited.encode()).hexdigest())
    assert got == expected


def test_token_totals_for_every_limit(documents):
    lengths = [len(document_ids(r["text"], tokenizer_dir())) for r in documents.collect()]
    sums = suffix_sums(length_histogram(documents, tokenizer_dir()))
    for limit in (0, 1, 7, 500, 10**6):
        assert truncated_total(sums, limit) == sum(min(n, limit) for n in lengths)
    for row in sums.collect():
        assert row["truncated_tokens"] == sum(min(n, row["length"]) for n in lengths)


def test_blocks_reach_aliases_but_not_allowed_pages(spark):
    link = '<link rel="canonical" href="{}">'
    pages = [(1, "http://bad.net/a", ""), (2, "http://x.org/b", link.format("http://bad.net/a")),
             (3, "http://y.org/fr/c", link.format("http://bad.net/a")), (4, "http://z.org/d", None), (5, None, None), (6, "HTTP://A.NET?x", ""),
             (7, "http://q.org/e", '<meta http-equiv="refresh" content="0; url=http://x.org/b">')]
    got = {r["page_id"]: (r["host"], r["rule"], r["verdict"]) for r in
           judge_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), queries.URL_RULES).collect()}
    assert got == {1: ("bad.net", "net/", "block"), 2: ("x.org", None, "block"), 3: ("y.org", "org/fr/", "allow"), 4: ("z.org", None, "allow"),
                   5: ("", None, "allow"), 6: ("a.net", None, "allow"), 7: ("q.org", None, "block")}


def page_verdicts(spark, pages: list[tuple]) -> dict:
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    return {r["page_id"]: r["verdict"] for r in judge_pages(table, queries.URL_RULES).collect()}


def test_blocked_targets_without_a_row_block_their_aliases(spark):
    link = '<link rel="canonical" href="{}">'
    pages = [(1, "http://x.org/b", link.format("http://bad.net/a")), (2, "http://y.org/c", link.format("http://x.org/b")),
             (3, "http://y.org/fr/c", link.format("http://bad.net/b")), (4, "http://z.org/d", link.format("http://fine.org/a")),
             (None, "http://q.org/e", '<meta http-equiv="refresh" content="0; url=http://bad.net/c">')]
    assert page_verdicts(spark, pages) == {1: "block", 2: "block", 3: "allow", 4: "allow", None: "block"}


def test_link_targets_in_every_notation(spark):
    refresh, link = '<META content={} http-equiv="refresh">', "<link href={} rel=canonical>"
    cases = [(refresh.format('"0; url=http://bad.net/a"'), ["http://bad.net/a"]), (refresh.format("\"0;URL='//bad.net/a b'\""), ["https://bad.net/a b"]),
             (refresh.format('"30"'), []), (refresh.format('"5; 2.html"'), ["https://x.org/en/2.html"]), (link.format("page2.html"), ["https://x.org/en/page2.html"]),
             (link.format('"../a"'), ["https://x.org/a"]), (link.format("'../../../b/./c/..'"), ["https://x.org/b/"]), (link.format("/d?a=1&amp;b&#x3D;2"), ["https://x.org/d?a=1&b=2"]),
             (link.format('"?p=2"'), ["https://x.org/en/1.html?p=2"]), (link.format('"/go?u=http://bad.net/"'), ["https://x.org/go?u=http://bad.net/"]),
             ('<base href="/fr/"><meta name="a" content="x > y">' + link.format("e"), ["https://x.org/fr/e"]), (link.format('"mailto:a@x.org"'), []),
             ('<link rel="stylesheet" href="a.css"><link rel="icon" href="b">' + "<p>" * 9, []), ('<meta content="' + "a=b " * 50_000 + '">' + link.format("f"), ["https://x.org/en/f"]),
             (None, [])]
    table = spark.createDataFrame([(i, "https://x.org/en/1.html?p=1#top", html) for i, (html, _) in enumerate(cases)], "id int, url string, html string")
    got = {r["id"]: r["targets"] for r in table.select("id", link_targets(F.col("url"), F.col("html")).alias("targets")).collect()}
    assert got == {i: targets for i, (_, targets) in enumerate(cases)}
    pages = [(1, "http://x.org/en/b", refresh.format('"0; url=//bad.net/a"')), (2, "http://y.org/c?a=1&b=2", link.format("http://bad.net/")),
             (3, "http://y.org/d/e", link.format('"../c?a=1&amp;b=2"'))]
    assert page_verdicts(spark, pages) == {1: "block", 2: "block", 3: "block"}


def test_preference_prompt_is_the_common_prefix(spark):
    schema = "conv_id long, turn int, role string, text string"
    start = [(1, 0, "user", "Hi"), (1, 1, "assistant", "Hello"), (1, 2, "user", "Why?")]
    chosen = spark.createDataFrame([*start, (1, 3, "assistant", "Because."), (2, 0, None, None)], schema)
    rejected = spark.createDataFrame([*start, (1, 3, "assistant", "No."), (2, 0, None, None)], schema)
    one, two = sorted(preference_pairs(chosen, rejected).collect())
    assert one["prompt_turns"] == 3 and one["prompt"].endswith("Why?\n")
    for side, answer in (("chosen", "Because."), ("rejected", "No.")):
        assert [one[side][s["start"]:s["end"]] for s in one[f"{side}_trained"]] == [answer]
    assert two["chosen"] == two["rejected"] == "" and two["prompt_turns"] == 1


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCUMENT)
    model = fit_quality_model(none, spark.createDataFrame([], "doc_id long, grade int"))
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    for result in (near_duplicates(none), pack_documents(none, tokenizer_dir()), mix_sources(none, [1], 1.5), grade_documents(none, model),
                   predict_language(none, fit_language_model(none)), fingerprints_with_edits(none), judge_pages(pages, queries.URL_RULES),
                   near_duplicate_vectors(vectors), suffix_sums(length_histogram(none, tokenizer_dir()))):
        assert result.count() == 0
