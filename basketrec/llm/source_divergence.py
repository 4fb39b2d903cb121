"""How the sources of each language differ in their words, from exact term frequencies.

Terms are indexed in a single pass. Every task builds postings, the
occurrences per source behind each term, until its block of memory is full,
and hands the block on as a run sorted by term. Spark deals the runs over hash
shards of the terms and merges them in term order, so a shard reads one term
after another and adds up its postings without holding more than one term.

Two sources are compared over all kept terms of their language, most of which
neither of them has. Such terms all add the same, so the sum starts from
that value times the number of terms, and every posting then streams by and
corrects the pairs that its source takes part in.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketrec.llm.hashing import text_slices
from basketrec.session import materialize

LEAST_DOCUMENTS = 3
TOP_TERMS = 200
# Postings (one per term and source) and bytes of text that a block takes in before it is handed on.
BLOCK_POSTINGS, BLOCK_BYTES = 600_000, 128 << 20
# Bytes of a text that are cut into terms at once, and pairs of sources corrected at once.
STRETCH, CORRECTED = 4 << 20, 1 << 20
ROWS = 20_000  # in a record batch

_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
_POSTINGS = "lang string, term string, documents long, sources array<string>, counts array<long>"


def terms(text: str) -> Iterator[list[bytes]]:
    """The runs of letters A-Z and non-ASCII characters, in UTF-8, with only A-Z lower-cased, a few megabytes at a time."""
    letters, start = text.encode().translate(_LETTERS), 0
    while start < len(letters):
        end = letters.find(b" ", start + STRETCH)
        end = len(letters) if end < 0 else end
        yield letters[start:end].split()
        start = end


def _lists(ends: np.ndarray, values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)


def _added_up(rows: pa.Table) -> pa.Table:
    """One row for each run of rows with equal terms, with their postings added up."""
    if not len(rows):
        return rows
    lang, term, documents, sources, counts = (column.combine_chunks() for column in rows.columns)
    new = np.ones(len(rows), bool)
    new[1:] = pc.or_(pc.not_equal(lang[1:], lang[:-1]), pc.not_equal(term[1:], term[:-1])).to_numpy(zero_copy_only=False)
    firsts = np.flatnonzero(new)
    names = sources.flatten().dictionary_encode()
    key = np.repeat(np.cumsum(new) - 1, sources.value_lengths()) * len(names.dictionary) + names.indices.to_numpy()
    order = np.argsort(key, kind="stable")
    key = key[order]
    postings = np.flatnonzero(np.diff(key, prepend=-1))
    row, name = np.divmod(key[postings], len(names.dictionary))
    ends = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=len(firsts)))])
    return pa.table([lang.take(pa.array(firsts)), term.take(pa.array(firsts)), np.add.reduceat(documents.to_numpy(), firsts),
                     _lists(ends, names.dictionary.take(pa.array(name))),
                     _lists(ends, pa.array(np.add.reduceat(counts.flatten().to_numpy()[order], postings)))], rows.column_names)


class Block:
    """Occurrences and documents of every term by language and source, until memory is full."""

    def __init__(self):
        self.counts, self.documents = defaultdict(Counter), defaultdict(Counter)
        self.postings = self.bytes = 0

    def add(self, lang: str, source: str, text: str) -> None:
        counts, found = self.counts[lang, source], set()
        self.postings -= len(counts)
        for words in terms(text):
            counts.update(words)
            found.update(words)
        self.documents[lang, source].update(found)
        self.postings += len(counts)
        self.bytes += len(text)

    def full(self) -> bool:
        return self.postings >= BLOCK_POSTINGS or self.bytes >= BLOCK_BYTES

    def run(self) -> Iterator[pa.RecordBatch]:
        """The block's postings in the order of their terms."""
        tables = []
        for (lang, source), counts in self.counts.items():
            n, documents = len(counts), self.documents[lang, source]
            ends = np.arange(n + 1)
            tables.append(pa.table({
                "lang": pa.array([lang] * n, pa.string()), "term": pa.array(list(counts), pa.binary()).cast(pa.string()),
                "documents": pa.array([documents[term] for term in counts], pa.int64()),
                "sources": _lists(ends, pa.array([source] * n, pa.string())),
                "counts": _lists(ends, pa.array(list(counts.values()), pa.int64()))}))
        if tables:
            rows = pa.concat_tables(tables)
            yield from _added_up(rows.sort_by([("lang", "ascending"), ("term", "ascending")])).to_batches(ROWS)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    block = Block()
    for batch in text_slices(batches):
        for lang, source, text in zip(*(batch.column(name).to_pylist() for name in ("lang", "source", "text"))):
            block.add(lang, source, text)
            if block.full():
                yield from block.run()
                block = Block()
    yield from block.run()


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the postings of equal terms, which come one after another, and keep those of enough documents."""
    def kept(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        return iter(rows.filter(pc.greater_equal(rows["documents"], LEAST_DOCUMENTS)).to_batches())

    last = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = _added_up(pa.concat_tables([last, rows]) if last else rows)
        yield from kept(rows[:-1])
        last = rows[-1:]
    if last:
        yield from kept(last)


def term_frequencies(documents: DataFrame) -> DataFrame:
    """``(lang, term, documents, sources, counts)`` of every term in at least three documents of its language.

    ``counts`` are the term's occurrences in each of ``sources``. NULL texts,
    languages and sources count as empty ones.
    """
    filled = documents.select(*[F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
                                for name in ("lang", "source", "text")])
    runs = filled.mapInArrow(_runs, _POSTINGS)
    return runs.repartition("lang", "term").sortWithinPartitions("lang", "term").mapInArrow(_merged, _POSTINGS)


def share(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(10^9 * count / total) for 0 < count <= total, in three exact steps of three digits each."""
    result, rest = np.divmod(count, total)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, total)
        result = result * 1000 + digits
    return result + 1


def _divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


class Language:
    """The sources of one language with the smoothed number of terms in each and in all."""

    def __init__(self, sizes: dict[str, int], n_terms: int):
        self.names, self.n_terms = sorted(sizes), n_terms
        self.place = {name: i for i, name in enumerate(self.names)}
        self.totals = np.array([max(1, sizes[name] + n_terms) for name in self.names], np.int64)
        self.total = np.int64(sum(sizes.values()) + n_terms)
        self.absent = share(np.ones(len(sizes), np.int64), self.totals)


def _flat(batch: pa.RecordBatch, lang: str, language: Language) -> tuple[np.ndarray, ...]:
    """The batch's postings of one language: row of the term, place of the source, count."""
    mine = np.flatnonzero(np.array(batch.column("lang").to_pylist(), object) == lang)
    rows = batch.take(pa.array(mine))
    row = np.repeat(mine, rows.column("sources").value_lengths().to_numpy())
    source = np.array([language.place[name] for name in rows.column("sources").flatten().to_pylist()], np.int64)
    return row, source, rows.column("counts").flatten().to_numpy()


def _corrections(languages: dict[str, Language]):
    """What the postings add to the sums over all pairs of sources, beyond terms that neither source has."""
    def correct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for lang in set(batch.column("lang").to_pylist()):
                language = languages[lang]
                n = len(language.names)
                total = sums.setdefault(lang, np.zeros((n, n), np.int64))
                neither = _divergence(language.absent[:, None], language.absent[None])
                rows, sources, counts = _flat(batch, lang, language)
                starts = np.flatnonzero(np.diff(rows, prepend=-1))  # of each term's postings
                bounds, at = np.append(starts, len(rows)), 0
                while at < len(starts):
                    # Whole terms, as many as fit.
                    end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + CORRECTED // n, "right")) - 1)
                    low, high = bounds[at], bounds[end]
                    term = np.repeat(np.arange(end - at), np.diff(bounds[at:end + 1]))
                    source, p = sources[low:high], share(counts[low:high] + 1, language.totals[sources[low:high]])
                    shares = np.tile(language.absent, (end - at, 1))
                    shares[term, source] = p
                    absent = np.ones(shares.shape, bool)
                    absent[term, source] = False
                    np.add.at(total, source, _divergence(p[:, None], shares[term]) - neither[source])
                    against = (_divergence(language.absent[None], p[:, None]) - neither.T[source]) * absent[term]
                    np.add.at(total.T, source, against)
                    at = end
        for lang, total in sums.items():
            for i, name in enumerate(languages[lang].names):
                found = np.flatnonzero(total[i])
                yield pa.RecordBatch.from_pydict({
                    "lang": pa.array([lang] * len(found), pa.string()), "source": pa.array([name] * len(found), pa.string()),
                    "item": pa.array([languages[lang].names[j] for j in found], pa.string()), "value": total[i][found]})
    return correct


def _surpluses(languages: dict[str, Language]):
    """Per source the terms that it has more often than its language, and how far they stand out."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = np.array(batch.column("term").to_pylist(), object)
            for lang in set(batch.column("lang").to_pylist()):
                language = languages[lang]
                rows, sources, counts = _flat(batch, lang, language)
                all_counts = np.zeros(batch.num_rows, np.int64)
                np.add.at(all_counts, rows, counts)
                p = share(counts + 1, language.totals[sources])
                q = share(all_counts[rows] + 1, np.full(len(rows), language.total))
                above = np.flatnonzero(p > q)
                yield pa.RecordBatch.from_pydict({
                    "lang": pa.array([lang] * len(above), pa.string()),
                    "source": pa.array([language.names[i] for i in sources[above]], pa.string()),
                    "item": pa.array(words[rows[above]], pa.string()), "value": _divergence(p[above], q[above])})
    return compare


def _languages(documents: DataFrame, frequencies: DataFrame) -> dict[str, Language]:
    """All languages by name. The report has a row for each pair of sources, so the sources themselves are few."""
    groups = documents.select(*[F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
                                for name in ("lang", "source")]).distinct()
    sizes = (frequencies.select("lang", F.explode(F.arrays_zip("sources", "counts")).alias("posting"))
             .groupBy("lang", F.col("posting.sources").alias("source")).agg(F.sum("posting.counts").alias("size")))
    found = defaultdict(dict)
    for lang, source, size in groups.join(sizes, ["lang", "source"], "left").collect():
        found[lang][source] = size or 0
    n_terms = dict(frequencies.groupBy("lang").count().collect())
    return {lang: Language(sizes, n_terms.get(lang, 0)) for lang, sizes in found.items()}


def compare_sources(documents: DataFrame) -> DataFrame:
    """``(lang, source, part, item, value, rank)``: how each source differs from the others and from its language.

    A term's share is 1 + floor(10^9 * (n + 1) / (N + V)), with ``n`` its
    occurrences and ``N`` those of all V kept terms. Part ``pair`` has every
    other source of the language with the sum of floor((p - q)^2 / q) over
    all kept terms, part ``term`` the 200 terms that stand out most among
    those the source uses more than its language does. Ranks go down by
    value, then up by item. A source without terms is compared like any
    other; repeated rows count as often as they come, and an empty table
    gives no rows.
    """
    frequencies = materialize(term_frequencies(documents), "term-frequencies")
    languages = _languages(documents, frequencies)
    schema = "lang string, source string, item string, value long"

    groups = documents.sparkSession.createDataFrame(
        [(lang, name, int(absent), language.n_terms) for lang, language in languages.items()
         for name, absent in zip(language.names, language.absent)], "lang string, source string, share long, n_terms long")
    x, y = groups.alias("x"), groups.alias("y")
    neither = F.expr("n_terms * ((x.share - y.share) * (x.share - y.share) div y.share)")
    start = (x.join(y.drop("n_terms"), (F.col("x.lang") == F.col("y.lang")) & (F.col("x.source") != F.col("y.source")))
             .select("x.lang", "x.source", F.col("y.source").alias("item"), neither.alias("value")))
    corrections = frequencies.mapInArrow(_corrections(languages), schema).where("source <> item")
    pairs = start.unionByName(corrections).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    parts = [(pairs, "pair", None), (frequencies.mapInArrow(_surpluses(languages), schema), "term", TOP_TERMS)]
    ranked = []
    for rows, part, most in parts:
        numbered = rows.withColumn("rank", F.row_number().over(order)).withColumn("part", F.lit(part))
        ranked.append(numbered.where(F.col("rank") <= most) if most else numbered)
    return ranked[0].unionByName(ranked[1]).select("lang", "source", "part", "item", "value", "rank")
