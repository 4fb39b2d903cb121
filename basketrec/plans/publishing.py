"""Named publishing, serving and feature-store queries, each taking ``(spark, root)``, with reference SQL."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from basketrec import schemas
from basketrec.operators import publishing as pub
from basketrec.operators import store
from basketrec.plans import sql
from basketrec.plans.feature_job import read_snapshot
from basketrec.plans.history import features
from basketrec.plans.modelling import bias_sql, recommend_top3_bias_only
from basketrec.plans.modelling_job import read_newest_published
from basketrec.session import materialize, new_run_dir
from basketrec.sources import published as io
from basketrec.sources.feature_store import write_features_csv
from basketrec.sources.tables import read_table

FLATTENED = """
, flattened AS (SELECT CAST(user_id AS BIGINT) AS user_id, product_id, CAST(0 AS INTEGER) AS recommendation_count
               FROM top_k)"""

FLATTEN_RECOMMENDATIONS_SQL = bias_sql(FLATTENED + "\nSELECT * FROM flattened")


def _lists(spark: SparkSession, root: str) -> DataFrame:
    return recommend_top3_bias_only(spark, root)


def flatten_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """The bias-only top-three lists as (user_id, product_id, 0) rows."""
    return pub.flatten_recommendations(_lists(spark, root))


INSERT_IF_ABSENT_SQL = bias_sql(FLATTENED + """
SELECT f.* FROM flattened f
WHERE NOT EXISTS (SELECT 1 FROM recommendation r WHERE r.user_id = f.user_id AND r.product_id = f.product_id)""")


def insert_if_absent(spark: SparkSession, root: str) -> DataFrame:
    """Flattened rows whose pair the recommendation table does not hold yet."""
    return pub.insert_if_absent(flatten_recommendations(spark, root), read_table(spark, root, "recommendation"))


PUBLISH_RECOMMENDATIONS_SQL = bias_sql(FLATTENED + """
SELECT * FROM recommendation
UNION ALL
SELECT f.* FROM flattened f
WHERE NOT EXISTS (SELECT 1 FROM recommendation r WHERE r.user_id = f.user_id AND r.product_id = f.product_id)""")

TABLE_FILE_ROWS = 10_000


def publish(spark: SparkSession, lists: DataFrame, existing: DataFrame, run_dir: str,
            run_ts: dt.datetime | None = None) -> str:
    """Store published lists as headed CSV rows, then load only new pairs into the table.

    The recommendation table is a Parquet folder under ``run_dir``; the load
    appends its new rows in one job commit, files of at most 10,000 rows.
    Returns the table's path.
    """
    run_ts = run_ts or dt.datetime.now(dt.timezone.utc)
    rows_path = io.write_recommendations_csv(pub.flatten_recommendations(lists),
                                             f"{run_dir}/rows/{io.result_name(run_ts, '.csv')}")
    table = f"{run_dir}/recommendation"
    existing.write.mode("errorifexists").parquet(table)
    incoming = io.read_recommendations_csv(spark, rows_path)
    load_into(spark, incoming, table)
    return table


def load_into(spark: SparkSession, incoming: DataFrame, table: str) -> DataFrame:
    """Append to the Parquet table at ``table`` the incoming pairs it lacks; return those rows."""
    current = spark.read.schema(schemas.RECOMMENDATION).parquet(table)
    new_rows = materialize(pub.insert_if_absent(incoming, current), "new-recommendations")
    new_rows.write.mode("append").option("maxRecordsPerFile", TABLE_FILE_ROWS).parquet(table)
    return new_rows


def publish_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Publish the lists and return the recommendation table after the insert-if-absent load."""
    run = new_run_dir(spark, "publish")
    table = publish(spark, _lists(spark, root), read_table(spark, root, "recommendation"), run)
    return spark.read.schema(schemas.RECOMMENDATION).parquet(table)


STALE_RECOMMENDATION_ROWS_SQL = bias_sql(FLATTENED + """
SELECT r.* FROM recommendation r
WHERE NOT EXISTS (SELECT 1 FROM flattened f WHERE r.user_id = f.user_id AND r.product_id = f.product_id)""")


def stale_recommendation_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows the table still holds after publishing that the newest lists do not."""
    lists = _lists(spark, root)
    run = new_run_dir(spark, "publish")
    table = publish(spark, lists, read_table(spark, root, "recommendation"), run)
    loaded = spark.read.schema(schemas.RECOMMENDATION).parquet(table)
    return pub.stale_rows(loaded, pub.flatten_recommendations(lists))


RECOMMENDATIONS_WITH_NAMES_SQL = bias_sql("""
SELECT CAST(t.user_id AS BIGINT) AS user_id, t.position, t.product_id, p.product_name, a.aisle, d.department
FROM top_k t LEFT JOIN products p ON p.product_id = t.product_id
LEFT JOIN aisles a ON a.aisle_id = p.aisle_id LEFT JOIN departments d ON d.department_id = p.department_id""")


def recommendations_with_names(spark: SparkSession, root: str) -> DataFrame:
    """Each list entry with position, product name, aisle and department."""
    return pub.recommendations_with_names(_lists(spark, root), read_table(spark, root, "products"),
                                          read_table(spark, root, "aisles"), read_table(spark, root, "departments"))


LISTS_SQL = bias_sql("SELECT * FROM lists")


def recommendations_json_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Write the lists as JSON records in a run-named folder and read them back with a declared schema."""
    path = io.write_lists_json(_lists(spark, root), new_run_dir(spark, "lists-json"), dt.datetime.now(dt.timezone.utc))
    return io.read_lists_json(spark, path)


def recommendations_json_document(spark: SparkSession, root: str) -> DataFrame:
    """Write the lists as one JSON object user -> list, then parse it strictly back into rows."""
    path = io.write_lists_document(_lists(spark, root), new_run_dir(spark, "lists-doc"),
                                   dt.datetime.now(dt.timezone.utc))
    return io.read_lists_document(spark, path)


def recommendations_csv_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Write the flattened rows as headed CSV and read them back typed by position."""
    path = io.write_recommendations_csv(flatten_recommendations(spark, root),
                                        f"{new_run_dir(spark, 'rows-csv')}/rows")
    return io.read_recommendations_csv(spark, path)


FEATURES_CSV_ROUNDTRIP_SQL = sql.with_ctes(sql.FEATURE_CHAIN, """
SELECT user_id, product_id, user_reorder_ratio, product_seq_time_1, product_seq_time_2 FROM features""")


def features_csv_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Store the feature table as headed CSV and read the five modelling columns back by header name."""
    store_root = new_run_dir(spark, "feature-store")
    write_features_csv(features(spark, root), store_root, dt.datetime.now(dt.timezone.utc))
    return read_snapshot(spark, store_root, columns=schemas.MODELLING_COLUMNS)


LOOKUP_RECOMMENDATIONS_SQL = bias_sql("""
SELECT r.request_id, CAST(200 AS INTEGER) AS status_code, json_object('products', l.products)::VARCHAR AS body
FROM lookup_requests r LEFT JOIN lists l ON l.user_id = r.user_id""")


def lookup_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Answer every logged request from the newest published lists, as the service's response."""
    from basketrec.plans.modelling import recommend_and_publish

    lists = read_newest_published(spark, recommend_and_publish(spark, root, factors=False))
    return pub.lookup_responses(read_table(spark, root, "lookup_requests"), lists)


def _listing(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feature_objects")


LATEST_COMPLETE_SNAPSHOT_SQL = """
WITH k AS (SELECT *, split_part(object_key, '/', 1) AS folder,
                  CASE WHEN strpos(object_key, '/') > 0 THEN substr(object_key, strpos(object_key, '/') + 1) END AS rest
           FROM feature_objects),
f AS (SELECT folder, max(CASE WHEN rest = '_SUCCESS' THEN last_modified END) AS completed_at,
             list_sort(list(object_key) FILTER (WHERE rest LIKE 'part-%.csv' AND strpos(rest, '/') = 0
                                                AND object_key NOT LIKE '%.tmp')) AS part_keys
      FROM k WHERE rest IS NOT NULL GROUP BY folder)
SELECT folder, completed_at, part_keys FROM f WHERE completed_at IS NOT NULL AND len(part_keys) > 0
ORDER BY completed_at DESC, folder DESC LIMIT 1"""


def latest_complete_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The most recently completed snapshot folder of the store listing, with its part files."""
    return store.latest_complete_snapshot(_listing(spark, root))


LATEST_OBJECT_REFERENCE_SQL = """
SELECT object_key, last_modified, split_part(object_key, '/', 1) AS folder,
       CASE WHEN strpos(object_key, '/') > 0 THEN split_part(object_key, '/', 2) END AS file_name
FROM feature_objects ORDER BY last_modified DESC, object_key DESC LIMIT 1"""


def latest_object_reference(spark: SparkSession, root: str) -> DataFrame:
    """The newest object of any kind, by modification time alone, and its key split."""
    return store.latest_object_reference(_listing(spark, root))


SPLIT_SNAPSHOT_KEYS_SQL = """
SELECT object_key, split_part(object_key, '/', 1) AS folder,
       CASE WHEN strpos(object_key, '/') > 0 THEN split_part(object_key, '/', 2) END AS file_name
FROM feature_objects"""


def split_snapshot_keys(spark: SparkSession, root: str) -> DataFrame:
    """Every object key split into folder and file name."""
    return store.split_snapshot_keys(_listing(spark, root))


SNAPSHOT_NAMES_SQL = """
SELECT object_key, strftime(last_modified AT TIME ZONE 'UTC', '%Y-%m-%d-%H:%M:%S') AS feature_folder,
       'recommendations-' || strftime(last_modified AT TIME ZONE 'UTC', '%Y-%m-%d-%H-%M-%S') || '.json' AS result_name
FROM feature_objects"""


def snapshot_names(spark: SparkSession, root: str) -> DataFrame:
    """For every object's time, the folder and result names a run at that instant would get."""
    return store.snapshot_names(_listing(spark, root))


SNAPSHOT_AUDIT_SQL = """
WITH k AS (SELECT *, split_part(object_key, '/', 1) AS folder, substr(object_key, strpos(object_key, '/') + 1) AS rest
           FROM feature_objects WHERE strpos(object_key, '/') > 0),
f AS (SELECT folder, CAST(count(*) AS BIGINT) AS n_objects, CAST(sum(size_bytes) AS BIGINT) AS total_bytes,
             CAST(count(*) FILTER (WHERE rest LIKE 'part-%.csv' AND strpos(rest, '/') = 0
                                   AND object_key NOT LIKE '%.tmp') AS BIGINT) AS n_part_files,
             bool_or(rest = '_SUCCESS') AS has_marker, bool_or(starts_with(rest, '_temporary/')) AS has_temporary,
             max(last_modified) AS last_modified
      FROM k GROUP BY folder),
s AS (SELECT *, CASE WHEN regexp_full_match(folder, '[0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2}:[0-9]{2}:[0-9]{2}')
                     THEN timezone('UTC', try_strptime(folder, '%Y-%m-%d-%H:%M:%S')) END AS started_at FROM f)
SELECT folder, n_objects, total_bytes, n_part_files, has_marker AND n_part_files > 0 AS complete, has_temporary,
       started_at, last_modified,
       coalesce(started_at IS NOT NULL AND last_modified > started_at + INTERVAL 1 DAY, false) AS late
FROM s"""


def snapshot_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot folder: files, bytes, completeness, failed attempts and late copies."""
    return store.snapshot_audit(_listing(spark, root))


LOOKUPS_WITH_SNAPSHOT_SQL = """
WITH k AS (SELECT split_part(object_key, '/', 1) AS folder, last_modified, object_key,
                  substr(object_key, strpos(object_key, '/') + 1) AS rest
           FROM feature_objects WHERE strpos(object_key, '/') > 0),
f AS (SELECT folder, max(last_modified) FILTER (WHERE rest = '_SUCCESS') AS completed_at FROM k GROUP BY folder
      HAVING completed_at IS NOT NULL
         AND count(*) FILTER (WHERE rest LIKE 'part-%.csv' AND strpos(rest, '/') = 0) > 0),
newest AS (SELECT completed_at, max(folder) AS folder FROM f GROUP BY completed_at)
SELECT r.request_id, r.received_at, n.folder, n.completed_at,
       CAST(floor((epoch_us(r.received_at) - epoch_us(n.completed_at)) / 1000000) AS BIGINT) AS age_seconds
FROM lookup_requests r ASOF LEFT JOIN newest n ON r.received_at >= n.completed_at"""


def lookups_with_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Which feature snapshot was the newest complete one when each lookup arrived, and how old it was."""
    return store.requests_with_snapshot(read_table(spark, root, "lookup_requests"),
                                        store.complete_snapshots(_listing(spark, root)))
