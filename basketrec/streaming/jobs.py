"""Structured Streaming jobs: lookups, traffic windows, sessions, product counts, snapshot refresh.

Every job keeps its progress in a checkpoint, so a stop and restart neither
repeats nor skips input. Sinks are either Spark's exactly-once file sink
(append output) or a versioned table written from ``foreachBatch``: each
micro-batch overwrites its own ``batch_id=N`` folder, so a replayed batch
replaces what it wrote before, and the current value of a key is its row
from the highest batch id.

The ``(spark, root)`` functions run a job to completion over the given
tables (``trigger(availableNow=True)``) and return its final result.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketrec import schemas
from basketrec.operators import store
from basketrec.operators.publishing import flatten_recommendations, lookup_responses
from basketrec.session import is_folder, materialize, new_run_dir, path_exists, store_bucketed
from basketrec.sources.tables import read_table, table_path

LATE_TRAFFIC = "2 hours"
TRAFFIC_WINDOW = "1 hour"
SESSION_GAP = "30 minutes"
SESSION_LATENESS = "48 hours"


def table_stream(spark: SparkSession, folder: str, name: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files that arrive in ``folder``, or those of its table ``name`` if given.

    A table is a folder ``<name>.parquet`` of part files, or one file of that
    name; a file can only be streamed through its parent folder.
    """
    schema = schemas.SOURCE_TABLES[name] if name in schemas.SOURCE_TABLES else None
    reader = spark.readStream
    if schema is not None:
        reader = reader.schema(schema)
    if name is not None and is_folder(spark, table_path(folder, name)):
        folder = table_path(folder, name)
    elif name is not None:
        reader = reader.option("pathGlobFilter", f"{name}.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def versioned_writer(out: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` writer: batch N replaces ``out/batch_id=N``, so replays are idempotent."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")
    return write


def latest_versions(spark: SparkSession, out: str, keys: list[str], columns: list[str]) -> DataFrame:
    """Current value of every key of a versioned table: its row from the highest batch id."""
    table = spark.read.parquet(out)
    latest = F.max_by(F.struct(*columns), F.col("batch_id"))
    return table.groupBy(*keys).agg(latest.alias("v")).select(*keys, *[F.col(f"v.{c}").alias(c) for c in columns])


# --- answering lookups -----------------------------------------------------------------------

# A requester's lookups are spread over this many keys, as one requester may send a large share of them.
LOOKUP_SALTS = 16


def _salted(user_id: Column, salt: Column) -> Column:
    return F.concat(user_id, F.lit("/"), salt.cast("string"))


def bucketed_lists(lists: DataFrame) -> DataFrame:
    """The published lists as a static join side, once per salt and bucketed by salted user id.

    A stream-static join re-plans its static side on every micro-batch; with
    a sort-merge join an unbucketed side would be recomputed and shuffled
    again each time. Bucketed, only the micro-batch's own rows move.
    """
    salted = lists.select("user_id", "products", F.explode(F.sequence(F.lit(0), F.lit(LOOKUP_SALTS - 1))).alias("salt"))
    return store_bucketed(salted.select(_salted(F.col("user_id"), F.col("salt")).alias("user_id"), "products"), "user_id",
                          "published-lists")


def serve_lookups(requests: DataFrame, lists: DataFrame, out: str, checkpoint: str,
                  available_now: bool = True, interval: str = "10 seconds") -> StreamingQuery:
    """Answer a request stream from published lists into an exactly-once Parquet sink."""
    salt = F.pmod(F.xxhash64("request_id"), F.lit(LOOKUP_SALTS))
    answers = lookup_responses(requests.withColumn("user_id", _salted(F.col("user_id"), salt)), bucketed_lists(lists))
    writer = answers.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start(out)


def answer_lookup_stream(spark: SparkSession, root: str) -> DataFrame:
    """Serve the whole request log as a stream from the newest published bias-only lists."""
    from basketrec.plans.modelling import recommend_and_publish
    from basketrec.plans.modelling_job import read_newest_published

    run = new_run_dir(spark, "lookup-stream")
    lists = read_newest_published(spark, recommend_and_publish(spark, root, factors=False))
    _run(serve_lookups(table_stream(spark, root, "lookup_requests"), lists, f"{run}/answers", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/answers")


# --- hourly traffic ------------------------------------------------------------------------

def traffic_windows(requests: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Distinct requests per hour of client time, tolerating two hours of lateness."""
    counted = (requests.withWatermark("sent_at", LATE_TRAFFIC)
               .dropDuplicatesWithinWatermark(["request_id"])
               .groupBy(F.window("sent_at", TRAFFIC_WINDOW).alias("w"))
               .agg(F.count(F.lit(1)).alias("n_requests"))
               .select(F.col("w.start").alias("window_start"), "n_requests"))
    writer = (counted.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(versioned_writer(out)))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


LATEST_ARRIVAL = "struct<received_at: timestamp, sent_at: timestamp, newest_before: timestamp>"
WINDOW_ARRIVALS = f"window_start timestamp, on_time boolean, latest {LATEST_ARRIVAL}"


def window_arrivals(arrivals: DataFrame) -> DataFrame:
    """Per hour of ``sent_at``: whether some request was on time, and the latest arrival.

    A request is on time if its ``sent_at`` is at most two hours behind the
    greatest one received strictly before it. That running maximum is taken
    within each minute of arrival, and over one row per minute before it, so
    no task sorts all requests.
    """
    cells = (arrivals.groupBy("received_at", F.window("sent_at", TRAFFIC_WINDOW).alias("w")).agg(F.max("sent_at").alias("sent_at"))
             .select("received_at", "sent_at", F.col("w.start").alias("window_start"),
                     F.date_trunc("minute", "received_at").alias("minute")))
    minutes = cells.groupBy("minute").agg(F.max("sent_at").alias("newest")).select(
        "minute", F.max("newest").over(Window.orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)).alias("newest_earlier"))
    earlier = (Window.partitionBy("minute").orderBy(F.unix_micros("received_at"))
               .rangeBetween(Window.unboundedPreceding, -1))
    known = (cells.withColumn("newest_within", F.max("sent_at").over(earlier)).join(minutes, "minute")
             .withColumn("newest_before", F.greatest("newest_within", "newest_earlier")))
    on_time = F.col("newest_before").isNull() | (F.col("sent_at") >= F.col("newest_before") - F.expr(f"INTERVAL {LATE_TRAFFIC}"))
    return known.groupBy("window_start").agg(F.bool_or(on_time).alias("on_time"),
                                             F.max(F.struct("received_at", "sent_at", "newest_before")).alias("latest"))


def punctual_windows(requests: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Record for every micro-batch which hours got an on-time request; requests arrive in ``received_at`` order.

    The latest arrival of a batch, and the greatest ``sent_at`` before it, are
    all that the next batch needs to know of the requests so far.
    """
    spark = requests.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        arrivals = batch.select("received_at", "sent_at")
        if batch_id > 0:
            last = (spark.read.schema(WINDOW_ARRIVALS).parquet(f"{out}/batch_id={batch_id - 1}")
                    .agg(F.max("latest").alias("latest")).select("latest.*"))
            before = last.select(F.expr("received_at - INTERVAL 1 MICROSECOND").alias("received_at"),
                                 F.col("newest_before").alias("sent_at"))
            arrivals = arrivals.unionByName(last.select("received_at", "sent_at")).unionByName(before).dropna()
        window_arrivals(arrivals).write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    writer = requests.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def punctual_traffic(spark: SparkSession, counts: str, arrivals: str) -> DataFrame:
    """Current request counts of the hours that have an on-time request."""
    punctual = spark.read.parquet(arrivals).where("on_time").select("window_start").distinct()
    return latest_versions(spark, counts, ["window_start"], ["n_requests"]).join(punctual, "window_start", "left_semi")


def lookup_traffic_windows(spark: SparkSession, root: str) -> DataFrame:
    """Hourly request counts of the request log, computed as a stream; hours with late requests only are left out."""
    run = new_run_dir(spark, "traffic")
    _run(traffic_windows(table_stream(spark, root, "lookup_requests"), f"{run}/windows", f"{run}/checkpoint"))
    _run(punctual_windows(table_stream(spark, root, "lookup_requests"), f"{run}/arrivals", f"{run}/arrivals-checkpoint"))
    return punctual_traffic(spark, f"{run}/windows", f"{run}/arrivals")


# --- sessions ----------------------------------------------------------------------------

SESSION_COLUMNS = ["user_id", "session_start", "session_end", "n_requests"]
SESSIONS = "user_id string, session_start timestamp, session_end timestamp, n_requests long"


def _sessions(events: DataFrame) -> DataFrame:
    return (events.groupBy("user_id", F.session_window("sent_at", SESSION_GAP).alias("s"))
            .agg(F.min("sent_at").alias("session_start"), F.max("sent_at").alias("session_end"),
                 F.count(F.lit(1)).alias("n_requests"))
            .select(*SESSION_COLUMNS))


def closed_sessions(requests: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Sessions of each raw user header, emitted once closed (no event within 30 min, 48 h late allowed).

    Each partition merges its sessions before the shuffle, so a requester
    behind a large share of all requests reaches its task already merged.
    """
    conf, merge = requests.sparkSession.conf, "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
    before = conf.get(merge)
    events = (requests.where(F.col("user_id").isNotNull())
              .withWatermark("sent_at", SESSION_LATENESS)
              .dropDuplicatesWithinWatermark(["request_id"]))
    writer = (_sessions(events).writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    conf.set(merge, "true")
    try:
        return writer.start(out)  # the stream runs with a copy of the settings at its start
    finally:
        conf.set(merge, before)


def final_sessions(spark: SparkSession, closed: DataFrame, requests: DataFrame) -> DataFrame:
    """Closed sessions plus the sessions still open when a bounded stream ends.

    A closed session ends before every event the stream still holds open, so
    the open sessions are exactly the sessions of each user's events after
    their last closed session; only that recent tail is sessionized again.
    """
    last_closed = closed.groupBy("user_id").agg(F.max("session_end").alias("closed_until"))
    # Copies of a request share its header and time, so they fall on the same side of the cut.
    tail = (requests.where(F.col("user_id").isNotNull()).select("request_id", "user_id", "sent_at")
            .join(last_closed, "user_id", "left")
            .where(F.col("closed_until").isNull() | (F.col("sent_at") > F.col("closed_until")))
            .dropDuplicates(["request_id"]))
    return closed.select(*SESSION_COLUMNS).unionByName(_sessions(tail))


def lookup_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Sessions of every requester over the request log, computed as a stream."""
    run = new_run_dir(spark, "sessions")
    _run(closed_sessions(table_stream(spark, root, "lookup_requests"), f"{run}/closed", f"{run}/checkpoint"))
    closed = spark.read.schema(SESSIONS).parquet(f"{run}/closed")
    return final_sessions(spark, closed, read_table(spark, root, "lookup_requests"))


LOOKUP_SESSIONS_SQL = """
WITH r AS (SELECT DISTINCT request_id, user_id, sent_at FROM lookup_requests WHERE user_id IS NOT NULL),
g AS (SELECT *, CASE WHEN sent_at - lag(sent_at) OVER (PARTITION BY user_id ORDER BY sent_at, request_id)
                          <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS brk FROM r),
s AS (SELECT *, sum(brk) OVER (PARTITION BY user_id ORDER BY sent_at, request_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT user_id, min(sent_at) AS session_start, max(sent_at) AS session_end, CAST(count(*) AS BIGINT) AS n_requests
FROM s GROUP BY user_id, sid"""


# --- product counts ------------------------------------------------------------------------

def prior_order_ids(orders: DataFrame, eval_set: str = "prior") -> DataFrame:
    """Distinct ids of the orders labelled ``eval_set``, stored as a static side bucketed by order id."""
    return store_bucketed(orders.where(F.col("eval_set") == eval_set).select("order_id").distinct(), "order_id",
                          "prior-order-ids")


def product_counts(lines: DataFrame, prior_ids: DataFrame, out: str, checkpoint: str,
                   available_now: bool = True) -> StreamingQuery:
    """Running per-product counts of prior-order lines and reorders as lines arrive.

    ``prior_ids`` holds the distinct prior order ids (see ``prior_order_ids``).
    """
    counts = (lines.where(F.col("product_id").isNotNull()).join(prior_ids, "order_id")
              .groupBy("product_id").agg(F.count(F.lit(1)).alias("n_lines"), F.sum("reordered").alias("n_reordered")))
    writer = (counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(versioned_writer(out)))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def streaming_product_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per-product prior-line and reorder counts over the order lines, computed as a stream."""
    run = new_run_dir(spark, "product-counts")
    prior_ids = prior_order_ids(read_table(spark, root, "user_orders"))
    _run(product_counts(table_stream(spark, root, "order_product"), prior_ids, f"{run}/counts", f"{run}/checkpoint"))
    return latest_versions(spark, f"{run}/counts", ["product_id"], ["n_lines", "n_reordered"])


STREAMING_PRODUCT_COUNTS_SQL = """
SELECT product_id, CAST(count(*) AS BIGINT) AS n_lines, CAST(sum(reordered) AS BIGINT) AS n_reordered
FROM order_product WHERE product_id IS NOT NULL
  AND order_id IN (SELECT order_id FROM user_orders WHERE eval_set = 'prior')
GROUP BY product_id"""


# --- refreshing on snapshot arrival -----------------------------------------------------------

Refresh = Callable[[str, dt.datetime], None]


def record_only(folder: str, completed_at: dt.datetime) -> None:
    """A refresh that only marks the snapshot as published (the listing names no readable data)."""


def modelling_refresh(spark: SparkSession, store_root: str, out_root: str, factors: bool = True,
                      table: str | None = None) -> Refresh:
    """A refresh that retrains on the completed snapshot and publishes lists named after it.

    With ``table``, the path of a recommendation table, the pairs of the lists
    just published that it lacks are then added to it. A refresh that is
    repeated after a failure replaces its lists and adds no pair twice.
    """
    from basketrec.plans.modelling_job import recommend
    from basketrec.plans.feature_job import read_snapshot
    from basketrec.plans.publishing import load_into
    from basketrec.sources.published import read_lists_document, write_lists_document

    def refresh(folder: str, completed_at: dt.datetime) -> None:
        features = read_snapshot(spark, store_root, folder, columns=schemas.MODELLING_COLUMNS)
        published = write_lists_document(recommend(features, factors=factors), out_root, completed_at, mode="overwrite")
        if table is not None:
            load_into(spark, flatten_recommendations(read_lists_document(spark, published)), table)
    return refresh


def refresh_on_arrivals(objects: DataFrame, state: str, checkpoint: str, on_snapshot: Refresh = record_only,
                        available_now: bool = True) -> StreamingQuery:
    """Refresh once for every snapshot folder that becomes complete in a stream of created objects.

    Each micro-batch adds its objects to a seen-objects table, finds the
    folders complete now but not yet published, refreshes them oldest marker
    first, and records them as published. A failing refresh fails the batch,
    which is replayed on restart; the batch's own records are overwritten.
    """
    spark = objects.sparkSession
    seen, published = f"{state}/seen", f"{state}/published"

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.select("object_key", "size_bytes", "last_modified").write.mode("overwrite").parquet(
            f"{seen}/batch_id={batch_id}")
        listing = spark.read.parquet(seen).where(F.col("batch_id") <= batch_id)
        complete = store.complete_snapshots(listing).select("folder", "completed_at")
        if path_exists(spark, published):
            done = spark.read.parquet(published).where(F.col("batch_id") < batch_id).select("folder")
            fresh = complete.join(done, "folder", "left_anti")
        else:
            fresh = complete
        fresh = materialize(fresh, "fresh-snapshots")
        for row in fresh.orderBy("completed_at", "folder").collect():
            on_snapshot(row["folder"], row["completed_at"])
        fresh.write.mode("overwrite").parquet(f"{published}/batch_id={batch_id}")

    writer = objects.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def published_snapshot(spark: SparkSession, state: str) -> DataFrame:
    """The snapshot that stays published: newest marker among refreshed folders, ties to the greater name."""
    published = spark.read.parquet(f"{state}/published")
    return published.orderBy(F.col("completed_at").desc(), F.col("folder").desc()).limit(1).select(
        "folder", "completed_at")


def refresh_on_arrival(spark: SparkSession, root: str) -> DataFrame:
    """Stream the feature-store listing as object arrivals and report the snapshot left published."""
    run = new_run_dir(spark, "refresh")
    _run(refresh_on_arrivals(table_stream(spark, root, "feature_objects"), f"{run}/state", f"{run}/checkpoint"))
    return published_snapshot(spark, f"{run}/state")


REFRESH_ON_ARRIVAL_SQL = """
WITH k AS (SELECT *, split_part(object_key, '/', 1) AS folder,
                  CASE WHEN strpos(object_key, '/') > 0 THEN substr(object_key, strpos(object_key, '/') + 1) END AS rest
           FROM feature_objects),
f AS (SELECT folder, max(CASE WHEN rest = '_SUCCESS' THEN last_modified END) AS completed_at,
             count(*) FILTER (WHERE rest LIKE 'part-%.csv' AND strpos(rest, '/') = 0
                              AND object_key NOT LIKE '%.tmp') AS n_parts
      FROM k WHERE rest IS NOT NULL GROUP BY folder)
SELECT folder, completed_at FROM f WHERE completed_at IS NOT NULL AND n_parts > 0
ORDER BY completed_at DESC, folder DESC LIMIT 1"""
