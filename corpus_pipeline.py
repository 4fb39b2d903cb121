"""Prepares a training corpus: quality, language, near duplicates, source mix, packed sequences.

Each stage takes ``(spark, docs, root)``, works on all that the stage before
kept and returns what it keeps in the columns of ``docs``; the last one
returns the packed pieces. ``root`` holds the other tables. Rows are told apart
by their place in the stage's input, so missing and repeated ids do no harm.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketrec.llm.language import UNDETERMINED, fit_language_model, predict_language
from basketrec.llm.mixing import first_words, mix_sources
from basketrec.llm.ngram_join import near_duplicates
from basketrec.llm.packing import pack_documents
from basketrec.llm.quality import fit_quality_model, grade_documents
from basketrec.llm.queries import MIX_SHARE, SOURCE_WEIGHTS, graded_ratings
from basketrec.llm.tokens import tokenizer_dir
from basketrec.session import discard, materialize
from basketrec.sources.tables import table_path

LEAST_TOP_PROBABILITY = 0.5
LEAST_LANGUAGE_SCORE = 0.5


def _wrapped(docs: DataFrame) -> DataFrame:
    """The text beside the whole row, so that no added column can clash with one of the row's."""
    return docs.select(F.struct("*").alias("row"), F.col("text").cast("string").alias("text"))


def _numbered(docs: DataFrame) -> DataFrame:
    """Stored rows with a number each, in the order of the input."""
    return materialize(docs.select(F.monotonically_increasing_id().alias("number"), F.struct("*").alias("row")), "numbered")


def _texts(numbered: DataFrame) -> DataFrame:
    return numbered.select(F.col("number").alias("doc_id"), F.col("row.text").cast("string").alias("text"), "row.source")


def select_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep documents that are more likely than not of the best grade."""
    ratings = graded_ratings(spark.read.parquet(table_path(root, "labels")))
    graded = grade_documents(_wrapped(docs), fit_quality_model(docs, ratings))
    return graded.where(F.col("top_probability") >= LEAST_TOP_PROBABILITY).select("row.*")


def select_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep documents in a known language; those without letters or of an unclear language go.

    If no document names its language, none can be learned, and all documents with letters stay.
    """
    model = fit_language_model(docs)
    if not model:
        return docs.where(F.col("text").cast("string").rlike(r"\p{L}"))
    predicted = predict_language(_wrapped(docs), model)
    clear = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SCORE)
    return predicted.where(clear).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the first document of every near-duplicate component."""
    numbered = _numbered(docs)
    classes = near_duplicates(_texts(numbered)).where("doc_id = component_id")
    return numbered.join(classes, F.col("number") == F.col("doc_id"), "left_semi").select("row.*")


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat, cut or drop documents so that every source gets its share of the words.

    A document is given as often as the mix takes it whole; what is taken beyond
    that is its beginning, with ``n_chars`` counted anew if there is such a column.
    """
    numbered = _numbered(docs)
    taken = mix_sources(_texts(numbered), SOURCE_WEIGHTS, MIX_SHARE).where("taken > 0").select("doc_id", "size", "taken")
    copies = F.sequence(F.lit(0).cast("long"), F.ceil(F.col("taken") / F.col("size")) - 1)
    rows = (numbered.join(taken, F.col("number") == F.col("doc_id"))
            .select("row", "size", "taken", F.explode(copies).alias("copy")))
    words = F.col("taken") - F.col("copy") * F.col("size")
    text = F.when(words < F.col("size"), first_words(F.col("row.text"), words)).otherwise(F.col("row.text"))
    changed = rows.select("row", text.alias("new_text"))
    values = {"text": F.col("new_text"), "n_chars": F.length("new_text")}
    return changed.select([values[f.name].cast(f.dataType).alias(f.name) if f.name in values else F.col("row")[f.name].alias(f.name)
                           for f in docs.schema])


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Place all documents' tokens in sequences of 1,024."""
    return pack_documents(docs, tokenizer_dir())


STAGES = [
    ("quality", select_quality),
    ("language", select_language),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the ``documents`` of ``root``, each stored before the next one reads it."""
    docs = spark.read.parquet(table_path(root, "documents"))
    for name, stage in STAGES:
        kept = materialize(stage(spark, docs, root), name.replace(" ", "-"))
        discard(docs)
        docs = kept
    return docs
