"""Streams over each requester's lookups: repeats of a request just made, and long silences."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketrec.session import new_run_dir, path_exists, remove_folder
from basketrec.streaming.jobs import latest_versions, table_stream

RETRY_MINUTES = 5
SILENCE_DAYS = 30
_DAY = 86_400_000_000  # microseconds

REPEAT_COLUMNS = ["user_id", "sent_at", "previous_request_id", "previous_sent_at"]


def _start(writer, available_now: bool, interval: str = "1 minute") -> StreamingQuery:
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()


def repeated_requests(requests: DataFrame) -> DataFrame:
    """Requests whose requester sent another one at most five minutes earlier, with that one.

    Requests are looked at in slots of five minutes, each together with the
    slot before it, so a requester behind a large share of all requests is spread over
    many tasks.
    """
    slot = F.floor(F.unix_micros("sent_at") / (RETRY_MINUTES * 60_000_000))
    placed = (requests.where(F.col("user_id").isNotNull()).dropDuplicates(["request_id"])
              .select("request_id", "user_id", "sent_at", slot.alias("own")).withColumn("slot", F.explode(F.array("own", F.col("own") + 1))))
    order = Window.partitionBy("user_id", "slot").orderBy("sent_at", "request_id")
    found = (placed.withColumn("previous_request_id", F.lag("request_id").over(order))
             .withColumn("previous_sent_at", F.lag("sent_at").over(order)))
    near = F.col("previous_sent_at") >= F.col("sent_at") - F.expr(f"INTERVAL {RETRY_MINUTES} MINUTES")
    return found.where((F.col("slot") == F.col("own")) & near).select("request_id", *REPEAT_COLUMNS)


def repeats(requests: DataFrame, log: str, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Record for every micro-batch the repeats it adds or changes.

    A request may arrive after the ones that follow it. So each batch is kept
    in ``log`` and looked at together with the logged requests sent about the
    same time; a repeat whose previous request turns out to be a later one is
    written again, and its row of the highest batch counts. Both folders hold
    one part per batch, which a replayed batch replaces.
    """
    spark = requests.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        columns = ["request_id", "user_id", "sent_at"]
        batch.select(*columns).write.mode("overwrite").parquet(f"{log}/batch_id={batch_id}")
        new = spark.read.parquet(f"{log}/batch_id={batch_id}")
        first, last = new.agg(F.min("sent_at"), F.max("sent_at")).first()
        if first is None:
            return
        reach = F.expr(f"INTERVAL {RETRY_MINUTES} MINUTES")
        near = spark.read.parquet(log).where((F.col("batch_id") <= batch_id) & (F.col("sent_at") >= F.lit(first) - reach)
                                             & (F.col("sent_at") <= F.lit(last) + reach))
        repeated_requests(near.select(*columns)).write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    return _start(requests.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write), available_now)


def final_repeats(spark: SparkSession, out: str) -> DataFrame:
    """Every repeat once, with the previous request as known after the last batch."""
    return latest_versions(spark, out, ["request_id"], REPEAT_COLUMNS)


RETRIED_LOOKUPS_SQL = """
WITH r AS (SELECT DISTINCT request_id, user_id, sent_at FROM lookup_requests WHERE user_id IS NOT NULL),
p AS (SELECT *, lag(request_id) OVER w AS previous_request_id, lag(sent_at) OVER w AS previous_sent_at FROM r
      WINDOW w AS (PARTITION BY user_id ORDER BY sent_at, request_id))
SELECT * FROM p WHERE sent_at - previous_sent_at <= INTERVAL 5 MINUTE"""


def retried_lookups(spark: SparkSession, root: str) -> DataFrame:
    """Lookups that repeat the same requester's previous one within five minutes, found as a stream."""
    run = new_run_dir(spark, "retries")
    repeats(table_stream(spark, root, "lookup_requests"), f"{run}/log", f"{run}/repeats", f"{run}/checkpoint").awaitTermination()
    return final_repeats(spark, f"{run}/repeats")


REPORTS = "user_id string, last_received_at timestamp, n_requests long"
STATE = ("user_id string, received_at timestamp, ids array<long>, n_requests long, silent boolean, reported boolean, "
         "following timestamp")


def requesters_after(batch: DataFrame, before: DataFrame, clock: dt.datetime) -> DataFrame:
    """Each requester's last request of every stretch of 30 days, after a batch.

    ``before`` holds the result of the batch before, of which each
    requester's last row is taken up, and ``clock`` is the latest arrival of any request so far.
    Within a stretch no silence can be long enough, so one row per stretch
    tells all: a requester behind a large share of all requests is counted in many tasks.
    ``ids`` are the requests at that time, by which a repeated delivery is known.
    """
    known = before.where("following IS NULL").select(
        "user_id", "received_at", "ids", (F.col("n_requests") - F.size("ids")).alias("earlier"), (F.col("silent") | F.col("reported")).alias("reported"))
    new = batch.groupBy("user_id", "received_at").agg(F.collect_set("request_id").alias("ids")).select(
        "user_id", "received_at", "ids", F.lit(0).cast("long").alias("earlier"), F.lit(False).alias("reported"))
    moments = known.unionByName(new).groupBy("user_id", "received_at").agg(
        F.array_distinct(F.flatten(F.collect_list("ids"))).alias("ids"), F.sum("earlier").alias("earlier"),
        F.bool_or("reported").alias("reported"))
    stretch = F.floor(F.unix_micros("received_at") / (SILENCE_DAYS * _DAY))
    stretches = moments.groupBy("user_id", stretch.alias("stretch")).agg(
        F.min("received_at").alias("first"), F.max(F.struct("received_at", "ids", "reported")).alias("last"),
        F.sum(F.col("earlier") + F.size("ids")).alias("n"))
    in_order = Window.partitionBy("user_id").orderBy("stretch")
    following = F.lead("first").over(in_order)
    silent = F.coalesce(following, F.lit(clock)) > F.col("last.received_at") + F.expr(f"INTERVAL {SILENCE_DAYS * 24} HOURS")
    return stretches.select("user_id", "last.received_at", "last.ids", F.sum("n").over(in_order).alias("n_requests"),
                            (silent & ~F.col("last.reported")).alias("silent"), "last.reported", following.alias("following"))


def silences(requests: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Report each requester's silence of more than 30 days once, as soon as it has lasted that long.

    Requests arrive in ``received_at`` order. Time runs on the arrival of all
    requests, those without a header included. What is known of the requesters
    after each batch is kept beside the stream's progress; a replayed batch
    starts from the one before it and adds only the reports that are missing.
    """
    spark = requests.sparkSession
    kept: list[str] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        folder = f"{checkpoint}/requesters"
        before = (spark.read.schema(STATE).parquet(f"{folder}/{batch_id - 1}") if batch_id > 0
                  else spark.createDataFrame([], STATE))
        clock = batch.select("received_at").unionByName(before.select("received_at")).agg(F.max("received_at")).first()[0]
        after = requesters_after(batch, before, clock)
        after.write.mode("overwrite").parquet(f"{folder}/{batch_id}")
        found = (spark.read.schema(STATE).parquet(f"{folder}/{batch_id}").where("silent AND user_id IS NOT NULL")
                 .select("user_id", F.col("received_at").alias("last_received_at"), "n_requests"))
        if path_exists(spark, out):
            found = found.join(spark.read.schema(REPORTS).parquet(out), ["user_id", "last_received_at"], "left_anti")
        found.write.mode("append").parquet(out)
        kept.append(f"{folder}/{batch_id}")
        if len(kept) > 2:
            remove_folder(spark, kept.pop(0))

    return _start(requests.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write), available_now)


IDLE_REQUESTERS_SQL = """
WITH r AS (SELECT DISTINCT request_id, user_id, received_at FROM lookup_requests WHERE user_id IS NOT NULL),
n AS (SELECT user_id, received_at, lead(received_at) OVER w AS following, row_number() OVER w AS n_requests FROM r
      WINDOW w AS (PARTITION BY user_id ORDER BY received_at, request_id))
SELECT user_id, received_at AS last_received_at, n_requests FROM n
WHERE coalesce(following, (SELECT max(received_at) FROM lookup_requests)) - received_at > INTERVAL 30 DAY"""


def idle_requesters(spark: SparkSession, root: str) -> DataFrame:
    """Requesters who sent no lookup for more than 30 days, once per silence, reported by a stream."""
    run = new_run_dir(spark, "silences")
    silences(table_stream(spark, root, "lookup_requests"), f"{run}/reports", f"{run}/checkpoint").awaitTermination()
    return spark.read.schema(REPORTS).parquet(f"{run}/reports")
