"""The corpus operators with production parameters, applied to whole tables: functions of ``(spark, root)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketrec.llm.byte_bpe import decode_ids, encode_texts
from basketrec.llm.embedding_dedup import near_duplicate_vectors
from basketrec.llm.fingerprints import fingerprints_with_edits
from basketrec.llm.language import fit_language_model, predict_language
from basketrec.llm.mixing import mix_sources
from basketrec.llm.ngram_join import near_duplicates
from basketrec.llm.packing import pack_documents
from basketrec.llm.quality import fit_quality_model, grade_documents
from basketrec.llm.source_divergence import compare_sources
from basketrec.llm.token_lengths import length_histogram, suffix_sums
from basketrec.llm.tokens import tokenizer_dir
from basketrec.llm.url_blocking import judge_pages
from basketrec.llm.vector_codes import codebook_digest, compress_vectors
from basketrec.session import materialize
from basketrec.sources.tables import table_path


URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
SOURCE_WEIGHTS = [3, 1, 2]
MIX_SHARE = 1.5


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def held_out() -> Column:
    """Whether a document is kept out of all training: a quarter of them, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's number of word shingles and near-duplicate component."""
    return near_duplicates(_table(spark, root, "documents"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Every document's predicted language, by a model that has not seen the held-out quarter."""
    documents = _table(spark, root, "documents")
    model = fit_language_model(documents.where(~held_out()))
    return (predict_language(documents.select("doc_id", "text"), model)
            .select("doc_id", held_out().alias("held_out"), "lang_pred", "score"))


def graded_ratings(labels: DataFrame) -> DataFrame:
    """Grades from the two marks of a rated document: 0 toxic, 1 poor, 2 good.

    Toxic texts are the lowest grade, not the middle one: a text may hold any
    number of insults, so their evidence must not be bounded from below.
    A toxic text needs no quality mark, any other text without one has no
    grade; without a toxicity mark a text counts as not toxic.
    """
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality").isNotNull(), 2)
    return labels.select("doc_id", grade.alias("grade")).where("grade IS NOT NULL")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document's expected grade and chance of the best grade, by a model without the held-out quarter."""
    documents = _table(spark, root, "documents")
    ratings = graded_ratings(_table(spark, root, "labels")).where(~held_out())
    graded = grade_documents(documents.select("doc_id", "text"), fit_quality_model(documents, ratings))
    return graded.select("doc_id", held_out().alias("held_out"), "expected_grade", "top_probability",
                         (F.col("top_probability") >= 0.5).alias("accepted"))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mix of one and a half times all words takes."""
    mixed = mix_sources(_table(spark, root, "documents"), SOURCE_WEIGHTS, MIX_SHARE)
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's pieces and their places in sequences of 1,024 tokens."""
    return pack_documents(_table(spark, root, "documents"), tokenizer_dir())


def judged_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page's fitting rule and verdict, its aliases considered."""
    return judge_pages(_table(spark, root, "pages"), URL_RULES)


def token_totals(spark: SparkSession, root: str) -> DataFrame:
    """Document and token totals for every context limit."""
    return suffix_sums(length_histogram(_table(spark, root, "documents"), tokenizer_dir()))


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every vector's number of near-duplicate links and its component."""
    return near_duplicate_vectors(_table(spark, root, "embeddings"))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint, beside those of an edited copy and of the next document."""
    return fingerprints_with_edits(_table(spark, root, "documents"))


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes decoded from them."""
    path = f"{tokenizer_dir()}/byte_bpe_50k.json"
    decoded = decode_ids(encode_texts(_table(spark, root, "documents"), path, offsets=False), path)
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def compressed_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every vector's code with its error, beside the error of all vectors of its label."""
    codes, codebooks = compress_vectors(_table(spark, root, "embeddings"))
    stored = materialize(codes, "vector-codes")
    per_label = stored.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    code = F.array_join(F.transform("codes", lambda entry: F.lpad(F.lower(F.hex(entry)), 2, "0")), "")
    return (stored.join(per_label, F.col("label").eqNullSafe(F.col("of")))
            .select("vec_id", code.alias("code"), "error", "label_error",
                    F.lit(codebook_digest(codebooks)).alias("codebooks_sha256")))


def source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """How the sources of every language differ from each other, and the words that mark each."""
    return compare_sources(_table(spark, root, "documents"))
