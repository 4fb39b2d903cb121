"""Repeated lookups and silences as streams: reference SQL, late arrivals, and a stop and restart after every file."""

from __future__ import annotations

import datetime as dt

import pytest

from basketrec.sources.tables import read_table
from basketrec.streaming import requesters
from basketrec.streaming.jobs import table_stream
from tests.conftest import assert_matches_sql, assert_same_rows, duck_rows, spark_rows
from tests.test_streaming import _split_into_arrivals

CASES = [(requesters.retried_lookups, requesters.RETRIED_LOOKUPS_SQL),
         (requesters.idle_requesters, requesters.IDLE_REQUESTERS_SQL)]


@pytest.mark.parametrize("query,reference", CASES)
@pytest.mark.parametrize("root_name", ["small_root", "odd_root"])
def test_stream_matches_reference_sql(spark, request, root_name, query, reference):
    root = request.getfixturevalue(root_name)
    assert_matches_sql(query(spark, root), root, reference)


def _restarted(spark, root, tmp_path, start):
    """Run ``start`` anew after each of four files has arrived."""
    parts = _split_into_arrivals(spark, root, "lookup_requests", str(tmp_path / "parts"), 4, ["received_at", "request_id"])
    landing = str(tmp_path / "landing" / "lookup_requests.parquet")
    for path in parts:
        spark.read.parquet(path).coalesce(1).write.mode("append").parquet(landing)
        start(table_stream(spark, str(tmp_path / "landing"), "lookup_requests")).awaitTermination()


def test_repeats_survive_restarts(spark, odd_root, tmp_path):
    log, out, checkpoint = (str(tmp_path / name) for name in ("log", "out", "checkpoint"))
    _restarted(spark, odd_root, tmp_path, lambda rows: requesters.repeats(rows, log, out, checkpoint))
    got = spark_rows(requesters.final_repeats(spark, out))
    assert_same_rows(got, duck_rows(odd_root, requesters.RETRIED_LOOKUPS_SQL))


def test_silences_are_reported_once_across_restarts(spark, odd_root, tmp_path):
    out, checkpoint = str(tmp_path / "out"), str(tmp_path / "checkpoint")
    _restarted(spark, odd_root, tmp_path, lambda rows: requesters.silences(rows, out, checkpoint))
    assert_same_rows(spark_rows(spark.read.parquet(out)), duck_rows(odd_root, requesters.IDLE_REQUESTERS_SQL))


def test_a_late_request_becomes_the_previous_one(spark, odd_root):
    schema = read_table(spark, odd_root, "lookup_requests").select("request_id", "user_id", "sent_at").schema
    at = dt.datetime(2026, 1, 1, 12, 0)
    rows = [(1, "7", at), (2, "7", at + dt.timedelta(minutes=5)), (3, "7", at + dt.timedelta(minutes=2)), (3, "7", at + dt.timedelta(minutes=2)),
            (4, "7", at + dt.timedelta(minutes=10, microseconds=1)), (5, None, at), (6, "", at), (7, "", at)]
    got = {r["request_id"]: r["previous_request_id"] for r in requesters.repeated_requests(spark.createDataFrame(rows, schema)).collect()}
    assert got == {2: 3, 3: 1, 7: 6}


def test_a_batch_taken_again_adds_no_request_and_no_silence(spark):
    """Made-up requests: a silence is found once, and a repeated delivery changes no count."""
    at = dt.datetime(2026, 1, 1, 12, 0)
    schema = "request_id long, user_id string, received_at timestamp"
    first = spark.createDataFrame([(1, "7", at), (2, "7", at + dt.timedelta(days=1)), (3, None, at + dt.timedelta(days=40))], schema)
    again = spark.createDataFrame([(2, "7", at + dt.timedelta(days=1)), (4, "7", at + dt.timedelta(days=41))], schema)
    nothing = spark.createDataFrame([], requesters.STATE)
    known = requesters.requesters_after(first, nothing, at + dt.timedelta(days=40))
    later = requesters.requesters_after(again, known, at + dt.timedelta(days=41))
    found = [[(r["n_requests"]) for r in state.where("silent AND user_id IS NOT NULL").collect()] for state in (known, later)]
    assert found == [[2], []]
    assert later.where("user_id = '7' AND following IS NULL").first()["n_requests"] == 3
