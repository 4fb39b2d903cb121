"""Queries over a listing of the feature-snapshot store.

A listing has one row per stored object: ``object_key`` (relative to the
store root), ``size_bytes`` and ``last_modified``. A run writes its part CSVs
under a folder named by its start time and then a zero-byte ``_SUCCESS``
marker; a folder counts as complete only when both are present.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketrec.functions.columns import (
    feature_folder_name, key_file_name, key_folder, parse_utc, result_file_name,
)
from basketrec.operators.ordering import running_maximum

MARKER = "_SUCCESS"
TEMPORARY = "_temporary/"
# Folder names of runs: the start time as yyyy-MM-dd-HH:mm:ss (UTC).
FOLDER_TIME_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2}:[0-9]{2}:[0-9]{2}\z"
FOLDER_TIME_FORMAT = "yyyy-MM-dd-HH:mm:ss"


def _rest(key: Column) -> Column:
    """Key text after the folder and its '/'; NULL for keys without '/'."""
    return F.when(F.instr(key, "/") > 0, F.substring(key, F.instr(key, "/") + 1, 1 << 30))


def is_part_file(key: Column) -> Column:
    """``folder/part-*.csv``, compressed or not, directly under the folder (no further '/', not a .tmp)."""
    rest = _rest(key)
    return (rest.startswith("part-") & (rest.endswith(".csv") | rest.endswith(".csv.gz")) & (F.instr(rest, "/") == 0)
            & ~key.endswith(".tmp")).eqNullSafe(True)


def is_marker(key: Column) -> Column:
    return _rest(key).eqNullSafe(F.lit(MARKER))


def split_snapshot_keys(listing: DataFrame) -> DataFrame:
    """Every key split into folder (before the first '/') and file name (up to the next '/')."""
    key = F.col("object_key")
    return listing.select("object_key", key_folder(key).alias("folder"), key_file_name(key).alias("file_name"))


def latest_object_reference(listing: DataFrame) -> DataFrame:
    """The newest object of any kind by modification time (ties to the greater key), split."""
    key = F.col("object_key")
    newest = listing.orderBy(F.col("last_modified").desc(), key.desc()).limit(1)
    return newest.select("object_key", "last_modified", key_folder(key).alias("folder"),
                         key_file_name(key).alias("file_name"))


def folder_summary(listing: DataFrame) -> DataFrame:
    """Per folder (keys with a '/'): objects, bytes, parts, marker, attempts, newest change."""
    key = F.col("object_key")
    folder = key_folder(key)
    return (listing.where(F.instr(key, "/") > 0)
            .groupBy(folder.alias("folder"))
            .agg(F.count(F.lit(1)).alias("n_objects"),
                 F.sum("size_bytes").alias("total_bytes"),
                 F.count_if(is_part_file(key)).alias("n_part_files"),
                 F.max(F.when(is_marker(key), F.col("last_modified"))).alias("completed_at"),
                 F.bool_or(_rest(key).startswith(TEMPORARY)).alias("has_temporary"),
                 F.max("last_modified").alias("last_modified"),
                 F.array_sort(F.collect_list(F.when(is_part_file(key), key))).alias("part_keys")))


def complete_snapshots(listing: DataFrame) -> DataFrame:
    """Folders holding a marker and at least one part CSV, with the marker time and sorted part keys."""
    return (folder_summary(listing)
            .where(F.col("completed_at").isNotNull() & (F.col("n_part_files") > 0))
            .select("folder", "completed_at", "part_keys"))


def latest_complete_snapshot(listing: DataFrame) -> DataFrame:
    """The complete folder with the newest marker, ties to the greater folder name; no row if none."""
    return (complete_snapshots(listing)
            .orderBy(F.col("completed_at").desc(), F.col("folder").desc()).limit(1))


def folder_start_time(folder: Column) -> Column:
    """A run folder's name read as its UTC start time; NULL unless exactly yyyy-MM-dd-HH:mm:ss."""
    return F.when(folder.rlike(FOLDER_TIME_PATTERN), parse_utc(folder, FOLDER_TIME_FORMAT))


def snapshot_audit(listing: DataFrame, late_after_seconds: int = 86_400) -> DataFrame:
    """Per folder: size, part files, completeness, failed attempts, and copies made long after the run."""
    summary = folder_summary(listing)
    started = folder_start_time(F.col("folder"))
    late = (started.isNotNull()
            & (F.col("last_modified") > started + F.expr(f"INTERVAL {late_after_seconds} SECONDS")))
    return summary.select(
        "folder", "n_objects", "total_bytes", "n_part_files",
        (F.col("completed_at").isNotNull() & (F.col("n_part_files") > 0)).alias("complete"),
        F.col("has_temporary"), started.alias("started_at"), "last_modified",
        F.coalesce(late, F.lit(False)).alias("late"))


def snapshot_names(listing: DataFrame) -> DataFrame:
    """For every object's time: the feature-folder name and the result-file name a run then would get."""
    ts = F.col("last_modified")
    return listing.select("object_key", feature_folder_name(ts).alias("feature_folder"),
                          result_file_name(ts).alias("result_name"))


def requests_with_snapshot(requests: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Every request with the newest snapshot that was complete when it arrived, and that snapshot's age.

    Requests and completions are put in one order of time, and the newest
    completion so far is carried along it: no request meets more than one
    snapshot, however many there are. ``snapshots`` are those of ``complete_snapshots``.
    """
    completed = F.struct("completed_at", "folder")
    events = requests.select("request_id", "received_at", F.col("received_at").alias("at"), F.lit(1).alias("is_request"),
                             F.lit(None).cast("struct<completed_at: timestamp, folder: string>").alias("completed"))
    marks = snapshots.select(F.lit(None).cast("long").alias("request_id"), F.lit(None).cast("timestamp").alias("received_at"),
                             F.col("completed_at").alias("at"), F.lit(0).alias("is_request"), completed.alias("completed"))
    order = [F.col("at").asc(), F.col("is_request").asc(), F.col("request_id").asc()]
    known = running_maximum(events.unionByName(marks), order, "completed", "newest").where("is_request = 1")
    age = F.floor((F.unix_micros("received_at") - F.unix_micros("newest.completed_at")) / 1_000_000)
    return known.select("request_id", "received_at", "newest.folder", "newest.completed_at", age.alias("age_seconds"))
