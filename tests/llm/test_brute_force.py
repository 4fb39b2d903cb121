"""Corpus operators against plain versions of the same work, and every pipeline stage on odd rows; all rows are made up."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from basketrec.llm import embedding_dedup, mixing, ngram_join
from basketrec.llm.preference import preference_pairs
from basketrec.llm.url_blocking import judge_pages
from tests.llm.test_operators import DOCUMENT, shingles, words


def components(nodes, edges) -> dict:
    """The smallest node that edges reach, for every node."""
    low = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            least = min(low[a], low[b])
            changed |= low[a] != low[b]
            low[a] = low[b] = least
    return low


def test_page_verdicts_equal_brute_force(spark):
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
    pick = random.Random(3)
    urls = [f"http://{host}/{folder}/{n}" for host in ("a.net", "example.net", "www.example.com", "b.org", "c.info", "notexample.com")
            for folder in ("en", "de", "fr") for n in range(8)]
    links = {i: pick.randrange(len(urls)) for i in range(len(urls)) if pick.random() < 0.3}
    pages = [(i, url, f'<link rel="canonical" href="{urls[links[i]]}">' if i in links else None) for i, url in enumerate(urls)]

    def rule(url: str) -> str | None:
        host, _, path = url.removeprefix("http://").partition("/")
        fits = [r for r in rules if f".{host}".endswith("." + r.split("/", 1)[0]) and f"/{path}".startswith("/" + r.split("/", 1)[1])]
        return max(fits, key=len, default=None)

    low = components(range(len(urls)), links.items())
    blocked = {low[i] for i, url in enumerate(urls) if rules.get(rule(url)) == "block"}
    expected = {i: (rule(url), rules.get(rule(url)) or ("block" if low[i] in blocked else "allow")) for i, url in enumerate(urls)}
    got = judge_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), rules).collect()
    assert {r["page_id"]: (r["rule"], r["verdict"]) for r in got} == expected and len(got) == len(urls)
    assert Counter(verdict for r, verdict in expected.values() if r is None).keys() == {"allow", "block"}


@pytest.mark.parametrize("seed", range(4))
def test_apportionment_gives_blocks_to_the_highest_quotients(spark, seed):
    pick = random.Random(seed)
    cells = [(key, pick.choice([0.0, 0.5, 1.5, pick.random() * 40])) for key in range(30)]
    cells = [(key, votes, int(votes) + pick.randrange(3)) for key, votes in cells]
    quota = [0] * len(cells)
    for _ in range(round(sum(votes for _, votes, _ in cells))):
        free = [key for key, votes, most in cells if quota[key] < most and votes]
        if free:
            quota[max(free, key=lambda key: (cells[key][1] / (2 * quota[key] + 1), -key))] += 1
    got = mixing.apportion(spark.createDataFrame(cells, "cell long, votes double, most long"), "cell").collect()
    assert [r["quota"] for r in sorted(got, key=lambda r: r["cell"])] == quota


def test_mix_over_many_shards_follows_its_targets(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SHARD_DOCUMENTS", 40)
    rows = [(i, " ".join(words(i, 20 + i % 60)), None, ("a", "b", None)[i % 5 % 3], "", "") for i in range(600)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, DOCUMENT), [3, 1, 2], 1.5).toPandas()
    by_source = mixed.groupby("source", dropna=False).agg({"taken": "sum", "target": "first"})
    assert len(mixed) == 600 and (mixed.taken <= 2 * mixed["size"]).all()
    assert (abs(by_source.taken - by_source.target) <= 0.02 * by_source.target).all()


def test_preferences_equal_brute_force(spark):
    pick = random.Random(5)
    sides = [{c: [(pick.choice(["user", "assistant"]), pick.choice("xy")) for _ in range(pick.randrange(1, 6))] for c in range(60)}
             for _ in range(2)]
    tables = [spark.createDataFrame([(c, n, *turn) for c, turns in side.items() for n, turn in enumerate(turns) for _ in range(1 + c % 2)],
                                    "conv_id long, turn int, role string, text string") for side in sides]
    got = {r["conv_id"]: r for r in preference_pairs(*tables).collect()}
    assert len(got) == 60
    for c, row in got.items():
        chosen, rejected = (side[c] for side in sides)
        n = next((i for i, (x, y) in enumerate(zip(chosen, rejected)) if x != y), min(len(chosen), len(rejected)))
        text = ["".join(f"<|{role}|>\n{said}\n" for role, said in turns) for turns in (chosen[:n], chosen[n:], rejected[n:])]
        assert (row["prompt_turns"], row["prompt"], row["chosen"], row["rejected"]) == (n, *text)
        for side, turns in (("chosen", chosen[n:]), ("rejected", rejected[n:])):
            assert [row[side][s["start"]:s["end"]] for s in row[f"{side}_trained"]] == [said for role, said in turns if role == "assistant"]


def test_vector_components_equal_brute_force_over_slices(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "SLICE_VECTORS", 20)
    monkeypatch.setattr(embedding_dedup, "CHUNK_ROWS", 100)
    random_numbers = np.random.default_rng(2)
    centres = random_numbers.standard_normal((12, 16))
    vectors = np.round(centres[np.arange(240) % 12] + 0.27 * random_numbers.standard_normal((240, 16)), 3)
    labels = np.arange(240) % 12 % 3
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(near, False)
    low = components(range(240), np.argwhere(near).tolist())
    table = spark.createDataFrame([(i, v.tolist(), int(label)) for i, (v, label) in enumerate(zip(vectors, labels))],
                                  "vec_id long, embedding array<double>, label int")
    got = {r["vec_id"]: tuple(r)[1:] for r in embedding_dedup.near_duplicate_vectors(table).collect()}
    assert {i: row[1:] for i, row in got.items()} == {i: (low[i], low[i] == i) for i in range(240)}
    # A pair right at the threshold may be missed with a small chance, but nothing else is linked.
    assert all(row[0] <= near[i].sum() for i, row in got.items()) and sum(row[0] for row in got.values()) >= 0.99 * near.sum()
    assert 12 < len(set(low.values())) < 240


def test_near_duplicates_over_slices_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "SLICE_ROWS", 7)
    monkeypatch.setattr(ngram_join, "GROUP_SLICE", 5)
    pick, texts = random.Random(9), []
    for i in range(90):
        text = words(i % 3, 90)
        for _ in range(pick.randrange(6)):
            text[pick.randrange(90)] = f"changed{pick.randrange(40)}"
        texts.append(" ".join(text))
    sets = [shingles(text) for text in texts]
    edges = [(i, j) for i in range(90) for j in range(i) if 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])]
    table = spark.createDataFrame([(i, text, None, "", "", "") for i, text in enumerate(texts)], DOCUMENT)
    got = {r["doc_id"]: r["component_id"] for r in ngram_join.near_duplicates(table).collect()}
    assert got == components(range(90), edges)


CLASHING = ["row", "number", "new_text", "size", "taken", "component_id", "lang_pred", "score", "top_probability", "digest"]


@pytest.fixture(scope="module")
def odd_documents(spark, small_root):
    """Real documents, some of them repeated, with rows of NULLs and empty texts and columns of names that stages use themselves."""
    docs = spark.read.parquet(f"{small_root}/documents.parquet")
    nothing = spark.createDataFrame([tuple([None] * len(docs.columns))] * 3, docs.schema.simpleString()[7:-1])
    empty = docs.limit(2).withColumn("text", F.lit(""))
    rows = docs.unionByName(docs.limit(20)).unionByName(nothing).unionByName(empty)
    return rows.select("*", *[F.lit("kept").alias(name) for name in CLASHING]).cache()


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES)
def test_stages_take_odd_rows_and_empty_tables(spark, small_root, odd_documents, name, stage):
    kept = stage(spark, odd_documents, small_root).cache()
    assert kept.count() > 0
    if name != "packing":
        assert kept.columns == odd_documents.columns
        assert kept.where(" OR ".join(f"{c} IS NULL OR {c} <> 'kept'" for c in CLASHING)).count() == 0
    if name in ("quality", "language"):
        assert kept.exceptAll(odd_documents).count() == 0
    if name == "near duplicates":
        assert kept.where("text <> ''").groupBy("text").count().where("count > 1").count() == 0
    assert stage(spark, odd_documents.where("false"), small_root).count() == 0
