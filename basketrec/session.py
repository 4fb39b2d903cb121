"""Session construction and the shared scratch area for jobs that write."""

from __future__ import annotations

import gc
import tempfile
import uuid
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

# A few numbers each for so many rows take about 300 MB of memory.
BROADCAST_ROWS = 4_000_000


def build_session(master: str = "local[*]", app_name: str = "basketrec", shuffle_partitions: int = 8,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE on, no UI."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    It is the session's checkpoint directory (``spark.checkpoint.dir``). On a
    local master without one, a fresh local folder is made and set as the
    checkpoint directory; on a cluster an unset directory is an error, since a
    machine-local folder would not be visible to the executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="basketrec-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError("spark.checkpoint.dir must name a shared folder for jobs that write")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never-used folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex[:16]}"


# What this process has stored for each application: folders and catalog tables of intermediate results.
_stored_folders: dict[str, list[str]] = defaultdict(list)
_stored_tables: dict[str, list[str]] = defaultdict(list)


def drop_intermediates(spark: SparkSession) -> None:
    """Remove the intermediate tables that jobs of this process have stored, files and catalog entries alike.

    Results returned by the jobs read those tables lazily, so call this only
    once the results have been written or collected. Published snapshots and
    stream checkpoints are no intermediates and stay.
    """
    app = spark.sparkContext.applicationId
    for name in _stored_tables.pop(app, []):
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    for path in _stored_folders.pop(app, []):
        remove_folder(spark, path)


def discard(df) -> None:
    """Remove the files of one stored intermediate table as soon as nothing reads it any more."""
    spark = df.sparkSession
    kept = _stored_folders[spark.sparkContext.applicationId]
    path = getattr(df, "_stored_at", None)
    if path in kept:
        kept.remove(path)
        remove_folder(spark, path)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller itself has made in this run."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (possibly remote) file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is an existing folder."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def completed_folders(spark: SparkSession, root: str, marker: str = "_SUCCESS") -> list[str]:
    """Names of the folders directly under ``root`` that hold ``marker``: the newest marker first, ties by greater name."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    base = hpath(root)
    fs = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = []
    for status in fs.listStatus(base) if fs.exists(base) else []:
        done = hpath(status.getPath(), marker)
        if status.isDirectory() and fs.exists(done):
            found.append((fs.getFileStatus(done).getModificationTime(), status.getPath().getName()))
    return [name for _, name in sorted(found, reverse=True)]


def remove_unused_shuffles(spark: SparkSession) -> None:
    """Let Spark remove the shuffle files and stored blocks of all data that nothing refers to any more.

    Spark does so only when the driver's garbage is collected, which a driver
    with much free memory hardly ever does, while the executors' disks fill.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Let every write inside remove its shuffle files once it is done.

    Otherwise they stay on the executors' disks until the driver happens to
    collect its garbage, and those of a job's many writes add up.
    """
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


def materialize(df, label: str):
    """Write ``df`` once as Parquet under the shared root and continue from the stored copy.

    Unlike an RDD checkpoint this computes the data once, and later readers
    get column pruning and filter pushdown on the stored table. The lineage
    is cut, so a lost executor never has to recompute the upstream stages.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, label)
    _stored_folders[spark.sparkContext.applicationId].append(path)
    with shuffles_removed(spark):
        df.write.parquet(path)
    stored = spark.read.schema(df.schema).parquet(path)
    stored._stored_at = path
    return stored


def broadcast_stored(table):
    """A stored table of a few numbers per product, marked for broadcast unless it has very many rows.

    The purchases it is joined to, many times its size, then stay where they are.
    """
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def store_bucketed(df, key: str, label: str):
    """Write ``df`` once under the shared root, bucketed and sorted by ``key``; return the stored table.

    Tables bucketed on the same key into the same number of buckets (the
    session's shuffle partitions) join and group on that key without a
    shuffle, which repeated joins (iterations, micro-batches) exploit.
    """
    spark = df.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = f"{label.replace('-', '_')}_{uuid.uuid4().hex[:12]}"
    path = new_run_dir(spark, label)
    _stored_folders[spark.sparkContext.applicationId].append(path)
    _stored_tables[spark.sparkContext.applicationId].append(name)
    # Hash-partitioned like the buckets first, so each task writes one bucket file, not one per bucket.
    with shuffles_removed(spark):
        df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key).option("path", path).saveAsTable(name)
    stored = spark.table(name)
    stored._stored_at = path
    return stored
