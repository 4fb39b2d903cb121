"""The feature job: source tables to a stored, run-named feature snapshot.

Each run recomputes everything from the declared-schema tables (no
incremental state), writes headed CSV into a fresh folder named by the run
time, and is complete once the committer's marker lands after the data.
The modelling job later picks the newest complete snapshot from a listing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketrec.operators import history as ops
from basketrec.operators import store
from basketrec.session import completed_folders
from basketrec.sources.feature_store import list_objects, read_features_csv, write_features_csv
from basketrec.sources.tables import FEATURE_JOB_TABLES, read_table


def run_feature_job(spark: SparkSession, source_root: str, store_root: str,
                    run_ts: dt.datetime | None = None, arrivals_root: str | None = None) -> str:
    """Build the feature table from ``source_root`` and store it; return the snapshot folder name.

    With ``arrivals_root``, the new snapshot's objects (part files and
    marker) are appended there as a listing file once the snapshot is
    committed: the feed that the refresh stream reads as object arrivals.
    """
    run_ts = run_ts or dt.datetime.now(dt.timezone.utc)
    tables = {name: read_table(spark, source_root, name) for name in FEATURE_JOB_TABLES}
    for name in ("departments", "aisles", "products"):  # small; a wrong type in them fails here
        tables[name].write.format("noop").mode("overwrite").save()
    feats = ops.build_features(tables["user_orders"], tables["order_product"])
    folder = write_features_csv(feats, store_root, run_ts)
    if arrivals_root is not None:
        announce_snapshot(spark, store_root, folder, arrivals_root)
    return folder


def announce_snapshot(spark: SparkSession, store_root: str, folder: str, arrivals_root: str) -> None:
    """Append the listing of one snapshot folder (keys relative to the store) to the arrivals feed."""
    listing = list_objects(spark, f"{store_root.rstrip('/')}/{folder}").select(
        F.concat(F.lit(folder + "/"), F.col("object_key")).alias("object_key"), "size_bytes", "last_modified",
        F.lit(None).cast("string").alias("etag"), F.lit(None).cast("string").alias("storage_class"))
    listing.coalesce(1).write.mode("append").parquet(arrivals_root)


def newest_complete_folder(spark: SparkSession, store_root: str) -> tuple[str, list[str]]:
    """Folder and part keys of the newest complete snapshot; raises when the store has none.

    Only the snapshots' markers are looked up, newest first; part files are
    listed for the chosen snapshot alone, however many the store holds.
    """
    for folder in completed_folders(spark, store_root):
        listing = list_objects(spark, f"{store_root.rstrip('/')}/{folder}")
        keys = listing.select(F.concat(F.lit(folder + "/"), F.col("object_key")).alias("object_key"),
                              "size_bytes", "last_modified")
        picked = store.latest_complete_snapshot(keys).first()
        if picked is not None:
            return picked["folder"], list(picked["part_keys"])
    raise FileNotFoundError(f"no complete feature snapshot under {store_root}")


def read_snapshot(spark: SparkSession, store_root: str, folder: str | None = None,
                  columns: list[str] | None = None) -> DataFrame:
    """Read one snapshot (by default the newest complete one), every part file of it."""
    root = store_root.rstrip("/")
    if folder is None:
        folder, parts = newest_complete_folder(spark, store_root)
        paths = [f"{root}/{key}" for key in parts]
    else:
        paths = [f"{root}/{folder}"]
    return read_features_csv(spark, paths, columns)
