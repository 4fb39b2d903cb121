"""Sinks and scans of published recommendations: JSON records, one JSON document, CSV and JDBC.

Every writer is a parallel Spark write. The single-document layout (one
JSON object mapping user id text to its list) is written as a sorted run of
part files whose concatenation in name order is that one object: a ``{``
line, one ``"user": [ids]`` line per user with a leading comma on all but
the first, and a ``}`` line. No task or driver ever holds the whole map,
and the reader parses the entry lines in parallel.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketrec import schemas
from basketrec.operators.publishing import insert_if_absent
from basketrec.session import materialize

RESULT_TIME_FORMAT = "%Y-%m-%d-%H-%M-%S"
RESULT_PREFIX = "recommendations-"
JDBC_PAGE_ROWS = 10_000


def result_name(run_ts: dt.datetime, suffix: str = ".json") -> str:
    """``recommendations-yyyy-MM-dd-HH-mm-ss`` (UTC) plus ``suffix``."""
    return RESULT_PREFIX + run_ts.astimezone(dt.timezone.utc).strftime(RESULT_TIME_FORMAT) + suffix


def write_lists_json(lists: DataFrame, out_root: str, run_ts: dt.datetime) -> str:
    """JSON Lines, one ``{"user_id": "...", "products": [...]}`` record per user; returns the folder."""
    path = f"{out_root.rstrip('/')}/{result_name(run_ts, '')}"
    lists.select("user_id", "products").write.mode("errorifexists").json(path)
    return path


def read_lists_json(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.LISTS).option("mode", "FAILFAST").json(path)


HEADER, FOOTER = "{", "}"


def write_lists_document(lists: DataFrame, out_root: str, run_ts: dt.datetime, mode: str = "errorifexists") -> str:
    """The lists as one JSON object ``{"<user_id>": [ids], ...}``; returns the document's folder.

    ``mode="overwrite"`` lets a replayed run, named after its input, replace its own output.
    """
    path = f"{out_root.rstrip('/')}/{result_name(run_ts)}"
    spark = lists.sparkSession
    lists = materialize(lists.select("user_id", "products"), "published-lists")  # read twice below
    first_user = lists.select(F.min("user_id")).scalar()
    entry = F.to_json(F.create_map(F.col("user_id"), F.col("products")))
    body = F.substring(entry, F.lit(2), F.length(entry) - 2)
    entries = lists.select(F.lit(1).alias("section"), F.col("user_id").alias("sort_key"),
                           F.concat(F.when(F.col("user_id") == first_user, F.lit("")).otherwise(F.lit(",")),
                                    body).alias("value"))
    frame = spark.createDataFrame([(0, "", HEADER), (2, "", FOOTER)], "section int, sort_key string, value string")
    lines = frame.unionByName(entries).orderBy("section", "sort_key").select("value")
    lines.write.mode(mode).text(path)
    return path


DOCUMENT_ENTRY = T.MapType(T.StringType(), T.ArrayType(T.LongType(), True), True)


def read_lists_document(spark: SparkSession, path: str) -> DataFrame:
    """Parse a written document back into (user_id, products) rows, failing on any malformed entry."""
    lines = spark.read.text(path)
    # The frame lines parse as an empty object, so the expression is safe on every line whatever
    # order the optimizer evaluates predicates in; explode then drops them.
    value = F.col("value")
    text = F.when(value.isin(HEADER, FOOTER), F.lit("{}")).otherwise(
        F.concat(F.lit("{"), F.regexp_replace(value, r"\A,", ""), F.lit("}")))
    parsed = lines.select(F.from_json(text, DOCUMENT_ENTRY, {"mode": "FAILFAST"}).alias("entry"))
    return parsed.select(F.explode("entry").alias("user_id", "products"))


RECOMMENDATION_CSV_HEADER = ["user_id", "product_id", "recommendation_count"]


def write_recommendations_csv(rows: DataFrame, path: str) -> str:
    """Headed CSV ``user_id,product_id,recommendation_count``, one part per task."""
    rows.select(*RECOMMENDATION_CSV_HEADER).write.mode("errorifexists").option("header", True).csv(path)
    return path


def read_recommendations_csv(spark: SparkSession, path: str) -> DataFrame:
    """Typed read by position, header line skipped, failing on malformed rows."""
    return (spark.read.schema(schemas.RECOMMENDATION).option("header", True).option("mode", "FAILFAST")
            .csv(path))


def write_recommendations_jdbc(rows: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                               page_rows: int = JDBC_PAGE_ROWS, connections: int = 8) -> DataFrame:
    """Append to a relational table only the (user_id, product_id) pairs it does not hold yet.

    The existing keys are read over ``connections`` connections, each taking a
    range of user ids, the new rows computed with an anti join, and appended
    in ``page_rows``-row batches over at most as many connections. Each task
    commits its own rows, so a task that is retried after its commit inserts
    them twice unless the table has a unique key. Returns the rows that were loaded.
    """
    props = dict(properties or {})
    spark = rows.sparkSession
    rows = materialize(rows, "jdbc-rows")
    first, last = rows.agg(F.min("user_id"), F.max("user_id")).first()
    if first is None:
        return rows
    # The bounds only place the ranges; the outer ranges also take all keys beyond them.
    existing = (spark.read.jdbc(url, table, column="user_id", lowerBound=first, upperBound=last + 1,
                                numPartitions=connections, properties=props).select("user_id", "product_id"))
    # Materialized before the append, so the anti join sees the table as it was before the load.
    new_rows = materialize(insert_if_absent(rows, existing), "jdbc-new-rows")
    (new_rows.coalesce(connections).write.option("batchsize", page_rows).option("isolationLevel", "READ_COMMITTED")
     .jdbc(url, table, mode="append", properties=props))
    return new_rows
