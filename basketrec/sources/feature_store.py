"""The feature-snapshot store: headed CSV snapshots in run-named folders.

A snapshot is written by Spark's file committer in parallel (gzipped part files,
each with its header line); the committer writes the zero-byte
``_SUCCESS`` marker only after every part is in place. Folder names use the
run's UTC start time as ``yyyy-MM-dd-HH-mm-ss``: Hadoop paths cannot carry
the colons of ``HH:mm:ss`` through globbing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from basketrec import schemas

# A gzipped file is read by one task, so its size is bounded.
PART_ROWS = 1_000_000
RUN_FOLDER_FORMAT = "%Y-%m-%d-%H-%M-%S"
LISTING = T.StructType([
    T.StructField("object_key", T.StringType(), False),
    T.StructField("size_bytes", T.LongType(), False),
    T.StructField("last_modified", T.TimestampType(), False),
])


def run_folder(run_ts: dt.datetime) -> str:
    return run_ts.astimezone(dt.timezone.utc).strftime(RUN_FOLDER_FORMAT)


def write_features_csv(features: DataFrame, store_root: str, run_ts: dt.datetime,
                       single_file: bool = False) -> str:
    """Write the feature table as headed CSV under ``<store_root>/<run folder>``; return the folder name.

    The parts are gzipped, as every user's features are repeated on each of their rows.
    ``single_file`` funnels the write through one task and is meant only for
    small exports; by default every task writes its own part.
    """
    folder = run_folder(run_ts)
    out = features.repartition(1) if single_file else features
    parts = out.write.mode("overwrite").option("header", True).option("compression", "gzip")
    if not single_file:
        parts = parts.option("maxRecordsPerFile", PART_ROWS)
    parts.csv(f"{store_root.rstrip('/')}/{folder}")
    return folder


def read_features_csv(spark: SparkSession, paths: list[str] | str, columns: list[str] | None = None) -> DataFrame:
    """Read feature CSV parts with the declared 16-column schema, checking the header names.

    ``enforceSchema=False`` makes Spark compare each file's header with the
    schema's field names, and ``FAILFAST`` fails on any malformed row, so a
    snapshot in another layout is rejected rather than misread.
    """
    df = (spark.read.schema(schemas.FEATURES).option("header", True).option("enforceSchema", False)
          .option("mode", "FAILFAST").csv(paths))
    return df.select(*columns) if columns else df


def list_objects(spark: SparkSession, root: str) -> DataFrame:
    """Listing of every object under ``root`` (hidden markers included), keys relative to ``root``.

    This is file metadata only, gathered with the Hadoop file system API the
    way Spark's own file index does, and handed to Spark as a small table.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    base = jvm.org.apache.hadoop.fs.Path(root)
    fs = base.getFileSystem(conf)
    prefix = fs.makeQualified(base).toString().rstrip("/") + "/"
    rows = []
    if fs.exists(base):
        files = fs.listFiles(base, True)
        while files.hasNext():
            status = files.next()
            full = status.getPath().toString()
            key = full[len(prefix):] if full.startswith(prefix) else full
            modified = dt.datetime.fromtimestamp(status.getModificationTime() / 1000, tz=dt.timezone.utc)
            rows.append((key, int(status.getLen()), modified))
    return spark.createDataFrame(rows, LISTING)
