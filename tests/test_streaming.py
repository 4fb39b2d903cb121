"""Streaming jobs: final results against reference SQL, bounds, and stop-and-restart behaviour."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from basketrec.streaming import jobs
from basketrec.plans import publishing
from basketrec.sources.tables import read_table
from tests.conftest import assert_matches_sql, assert_same_rows, duck_rows, spark_rows

CASES = [
    (jobs.answer_lookup_stream, publishing.LOOKUP_RECOMMENDATIONS_SQL),
    (jobs.lookup_sessions, jobs.LOOKUP_SESSIONS_SQL),
    (jobs.streaming_product_counts, jobs.STREAMING_PRODUCT_COUNTS_SQL),
    (jobs.refresh_on_arrival, jobs.REFRESH_ON_ARRIVAL_SQL),
]


@pytest.mark.parametrize("query,reference", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("root_name", ["small_root", "odd_root"])
def test_stream_result_matches_reference_sql(spark, request, root_name, query, reference):
    root = request.getfixturevalue(root_name)
    assert_matches_sql(query(spark, root), root, reference)


def _split_into_arrivals(spark, root, name, folder, parts, order):
    """Land a table in ``parts`` Parquet files, in ``order``, as successive arrivals would."""
    df = read_table(spark, root, name).withColumn("_k", F.row_number().over(Window.orderBy(*order)))
    n = df.count()
    size = n // parts + 1
    paths = []
    for i in range(parts):
        part = df.where((F.col("_k") > i * size) & (F.col("_k") <= (i + 1) * size)).drop("_k")
        path = f"{folder}/{name}-{i:03d}"
        part.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _land(spark, paths, landing):
    for p in paths:
        spark.read.parquet(p).coalesce(1).write.mode("append").parquet(landing)


def test_lookup_stream_restart_answers_each_row_once(spark, odd_root, tmp_path):
    from basketrec.plans.modelling import recommend_and_publish
    from basketrec.plans.modelling_job import read_newest_published

    lists = read_newest_published(spark, recommend_and_publish(spark, odd_root, factors=False))
    parts = _split_into_arrivals(spark, odd_root, "lookup_requests", str(tmp_path / "parts"), 4, ["received_at"])
    landing, out, ck = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ck")
    _land(spark, parts[:2], landing)
    schema = spark.read.parquet(landing).schema

    def reader():
        return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(landing)

    jobs._run(jobs.serve_lookups(reader(), lists, out, ck))
    first = spark.read.parquet(out).count()
    _land(spark, parts[2:], landing)
    jobs._run(jobs.serve_lookups(reader(), lists, out, ck))
    assert first < spark.read.parquet(out).count()
    assert_same_rows(spark_rows(spark.read.parquet(out)),
                     duck_rows(odd_root, publishing.LOOKUP_RECOMMENDATIONS_SQL))


def test_product_counts_restart_counts_each_line_once(spark, small_root, tmp_path):
    parts = _split_into_arrivals(spark, small_root, "order_product", str(tmp_path / "parts"), 3,
                                 ["order_id", "product_id", "add_to_cart_order"])
    landing, out, ck = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ck")
    schema = read_table(spark, small_root, "order_product").schema

    def reader():
        return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(landing)

    prior_ids = jobs.prior_order_ids(read_table(spark, small_root, "user_orders"))
    _land(spark, parts[:1], landing)
    jobs._run(jobs.product_counts(reader(), prior_ids, out, ck))
    _land(spark, parts[1:], landing)
    jobs._run(jobs.product_counts(reader(), prior_ids, out, ck))
    got = jobs.latest_versions(spark, out, ["product_id"], ["n_lines", "n_reordered"])
    assert_matches_sql(got, small_root, jobs.STREAMING_PRODUCT_COUNTS_SQL)


def _requests_by_hour(root):
    """Distinct request ids by hour of ``sent_at``: all of them, and those on time."""
    _, rows = duck_rows(root, "SELECT DISTINCT request_id, received_at, sent_at FROM lookup_requests "
                              "ORDER BY received_at, request_id")
    best = None
    all_ids, on_time = {}, {}
    prev_received, pending = None, []
    for rid, received, sent in rows:
        if received != prev_received:
            for s in pending:
                best = s if best is None or s > best else best
            pending, prev_received = [], received
        hour = sent.replace(minute=0, second=0, microsecond=0, tzinfo=None) if sent.tzinfo is None else \
            sent.astimezone(dt.timezone.utc).replace(minute=0, second=0, microsecond=0, tzinfo=None)
        all_ids.setdefault(hour, set()).add(rid)
        if best is None or sent >= best - dt.timedelta(hours=2):
            on_time.setdefault(hour, set()).add(rid)
        pending.append(sent)
    return all_ids, on_time


def _assert_traffic(result, root):
    got = {r["window_start"]: r["n_requests"] for r in result.collect()}
    all_ids, on_time = _requests_by_hour(root)
    assert set(got) == set(on_time)
    for hour, n in got.items():
        assert len(on_time[hour]) <= n <= len(all_ids[hour])


@pytest.mark.parametrize("root_name", ["small_root", "odd_root"])
def test_traffic_windows_within_lateness_bounds(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    _assert_traffic(jobs.lookup_traffic_windows(spark, root), root)


def test_traffic_windows_restart_between_arrivals(spark, small_root, tmp_path):
    requests = read_table(spark, small_root, "lookup_requests")
    cuts = requests.selectExpr("percentile(unix_micros(received_at), array(0.3, 0.6)) AS p").first()["p"]
    landing, counts, arrivals = (str(tmp_path / name) for name in ("landing", "counts", "arrivals"))
    received = F.unix_micros("received_at")
    for part in (received <= cuts[0], (received > cuts[0]) & (received <= cuts[1]), received > cuts[1]):
        requests.where(part).coalesce(1).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(requests.schema).parquet(landing)
        jobs._run(jobs.traffic_windows(stream, counts, str(tmp_path / "ck1")))
        jobs._run(jobs.punctual_windows(stream, arrivals, str(tmp_path / "ck2")))
    _assert_traffic(jobs.punctual_traffic(spark, counts, arrivals), small_root)


def test_sessions_merge_at_thirty_minutes_and_split_after(spark, tmp_path):
    """Made-up requests: gaps of exactly 30 minutes join a session, 30 minutes and 1 µs split it."""
    t0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(1, t0, t0, "7", "x"), (2, t0, t0 + dt.timedelta(minutes=30), "7", "x"),
            (2, t0, t0 + dt.timedelta(minutes=30), "7", "x"),
            (3, t0, t0 + dt.timedelta(minutes=60, microseconds=1), "7", "x"),
            (4, t0, t0 + dt.timedelta(minutes=5), " 7", "x"), (5, t0, t0, None, "x")]
    folder = str(tmp_path / "requests")
    spark.createDataFrame(rows, "request_id long, received_at timestamp, sent_at timestamp, user_id string, "
                                "user_agent string").write.parquet(folder)
    stream = spark.readStream.schema(spark.read.parquet(folder).schema).parquet(folder)
    out, ck = str(tmp_path / "closed"), str(tmp_path / "ck")
    jobs._run(jobs.closed_sessions(stream, out, ck))
    closed = spark.read.schema(jobs.SESSIONS).parquet(out)
    got = sorted((r["user_id"], r["n_requests"], r["session_start"].minute) for r in
                 jobs.final_sessions(spark, closed, spark.read.parquet(folder)).collect())
    assert got == [(" 7", 1, 5), ("7", 1, 0), ("7", 2, 0)]


def test_refresh_publishes_newest_snapshot_and_restart_does_nothing(spark, small_root, tmp_path):
    from basketrec.plans.feature_job import run_feature_job

    store_root, out = str(tmp_path / "store"), str(tmp_path / "published")
    arrivals, state, ck = str(tmp_path / "arrivals"), str(tmp_path / "state"), str(tmp_path / "ck")
    table, calls = str(tmp_path / "recommendation"), []
    existing = read_table(spark, small_root, "recommendation")
    existing.write.parquet(table)
    refresh = jobs.modelling_refresh(spark, store_root, out, factors=False, table=table)

    def counting(folder, completed_at):
        calls.append(folder)
        refresh(folder, completed_at)

    def run():
        stream = spark.readStream.schema(spark.read.parquet(arrivals).schema).parquet(arrivals)
        jobs._run(jobs.refresh_on_arrivals(stream, state, ck, counting))

    run_feature_job(spark, small_root, store_root, dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc), arrivals)
    run()
    run_feature_job(spark, small_root, store_root, dt.datetime(2026, 1, 2, tzinfo=dt.timezone.utc), arrivals)
    run()
    assert calls == ["2026-01-01-00-00-00", "2026-01-02-00-00-00"]
    run()
    assert len(calls) == 2
    newest = jobs.published_snapshot(spark, state).first()
    assert newest["folder"] == "2026-01-02-00-00-00"
    docs = sorted(p.getPath().getName() for p in spark.sparkContext._jvm.org.apache.hadoop.fs.Path(out)
                  .getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
                  .listStatus(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(out)))
    assert len(docs) == 2
    refresh(*calls[-1:], dt.datetime(2026, 1, 3, tzinfo=dt.timezone.utc))  # repeated after a failure: nothing to add
    assert_matches_sql(spark.read.schema(existing.schema).parquet(table), small_root, publishing.PUBLISH_RECOMMENDATIONS_SQL)
