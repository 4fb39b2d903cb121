"""Publishing, serving and feature-store queries: reference SQL, round trips and load laws."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os

import pytest

from basketrec.plans import publishing as p
from basketrec.plans.feature_job import newest_complete_folder, read_snapshot, run_feature_job
from tests.conftest import assert_matches_sql, duck_rows, spark_rows

CASES = [
    (p.flatten_recommendations, p.FLATTEN_RECOMMENDATIONS_SQL),
    (p.insert_if_absent, p.INSERT_IF_ABSENT_SQL),
    (p.lookups_with_snapshot, p.LOOKUPS_WITH_SNAPSHOT_SQL),
    (p.publish_recommendations, p.PUBLISH_RECOMMENDATIONS_SQL),
    (p.stale_recommendation_rows, p.STALE_RECOMMENDATION_ROWS_SQL),
    (p.recommendations_with_names, p.RECOMMENDATIONS_WITH_NAMES_SQL),
    (p.recommendations_json_roundtrip, p.LISTS_SQL),
    (p.recommendations_json_document, p.LISTS_SQL),
    (p.recommendations_csv_roundtrip, p.FLATTEN_RECOMMENDATIONS_SQL),
    (p.features_csv_roundtrip, p.FEATURES_CSV_ROUNDTRIP_SQL),
    (p.lookup_recommendations, p.LOOKUP_RECOMMENDATIONS_SQL),
    (p.latest_complete_snapshot, p.LATEST_COMPLETE_SNAPSHOT_SQL),
    (p.latest_object_reference, p.LATEST_OBJECT_REFERENCE_SQL),
    (p.split_snapshot_keys, p.SPLIT_SNAPSHOT_KEYS_SQL),
    (p.snapshot_names, p.SNAPSHOT_NAMES_SQL),
    (p.snapshot_audit, p.SNAPSHOT_AUDIT_SQL),
]


@pytest.mark.parametrize("query,reference", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("root_name", ["small_root", "odd_root"])
def test_query_matches_reference_sql(spark, request, root_name, query, reference):
    root = request.getfixturevalue(root_name)
    assert_matches_sql(query(spark, root), root, reference)


def test_load_twice_adds_nothing(spark, odd_root, tmp_path):
    from basketrec.operators import publishing as pub
    from basketrec.plans.modelling import recommend_top3_bias_only
    from basketrec.sources.tables import read_table

    lists = recommend_top3_bias_only(spark, odd_root)
    table = p.publish(spark, lists, read_table(spark, odd_root, "recommendation"), str(tmp_path / "run"))
    before = spark_rows(spark.read.parquet(table))
    added = p.load_into(spark, pub.flatten_recommendations(lists), table)
    assert added.count() == 0
    after = spark_rows(spark.read.parquet(table))
    assert sorted(map(repr, before[1])) == sorted(map(repr, after[1]))


def test_document_is_one_json_object(spark, small_root, tmp_path):
    from basketrec.plans.modelling import recommend_top3_bias_only
    from basketrec.sources.published import write_lists_document

    lists = recommend_top3_bias_only(spark, small_root)
    path = write_lists_document(lists, str(tmp_path), dt.datetime(2026, 3, 1, 12, 30, 5, tzinfo=dt.timezone.utc))
    assert os.path.basename(path) == "recommendations-2026-03-01-12-30-05.json"
    text = "".join(open(f).read() for f in sorted(glob.glob(f"{path}/part-*")))
    doc = json.loads(text)
    assert doc == {r["user_id"]: list(r["products"]) for r in lists.collect()}


def test_document_reader_rejects_non_integer_ids(spark, tmp_path):
    """Made-up document with a float id: strict parsing fails instead of yielding NULL."""
    from basketrec.sources.published import read_lists_document

    folder = tmp_path / "doc.json"
    folder.mkdir()
    (folder / "part-00000.txt").write_text('{\n"1":[20.5,10]\n}\n')
    with pytest.raises(Exception):
        read_lists_document(spark, str(folder)).collect()


def test_lookup_misses_on_inexact_headers(spark):
    """Made-up requests: only the exact text '2' finds a list."""
    from basketrec.operators.publishing import lookup_responses

    lists = spark.createDataFrame([("2", [20, 10]), ("1", [5])], "user_id string, products array<bigint>")
    requests = spark.createDataFrame(
        [(1, "2"), (2, "02"), (3, " 2"), (4, "2.0"), (5, None), (6, ""), (7, "999"), (1, "2")],
        "request_id long, user_id string")
    got = sorted((r["request_id"], r["status_code"], json.loads(r["body"]))
                 for r in lookup_responses(requests, lists).collect())
    assert got == [(1, 200, {"products": [20, 10]}), (1, 200, {"products": [20, 10]}),
                   (2, 200, {"products": None}), (3, 200, {"products": None}), (4, 200, {"products": None}),
                   (5, 200, {"products": None}), (6, 200, {"products": None}), (7, 200, {"products": None})]


def test_latest_snapshot_prefers_newest_marker_and_skips_incomplete(spark):
    """Made-up listing: b completed at 10:00, a at 11:00, c written at 12:00 without a marker."""
    from basketrec.operators import store

    def t(hour):
        return dt.datetime(2026, 1, 1, hour, tzinfo=dt.timezone.utc)

    rows = [("b/part-00000-x-c000.csv", 1, t(9)), ("b/_SUCCESS", 0, t(10)),
            ("a/part-00000-y-c000.csv", 1, t(10)), ("a/_SUCCESS", 0, t(11)),
            ("c/part-00000-z-c000.csv", 1, t(12)), ("stray.csv", 1, t(13))]
    listing = spark.createDataFrame(rows, "object_key string, size_bytes long, last_modified timestamp")
    got = store.latest_complete_snapshot(listing).collect()
    assert [(r["folder"], list(r["part_keys"])) for r in got] == [("a", ["a/part-00000-y-c000.csv"])]
    assert store.latest_object_reference(listing).first()["object_key"] == "stray.csv"


def test_own_store_round_trip_picks_newest_complete_run(spark, small_root, tmp_path):
    from basketrec.plans.feature_job import newest_complete_folder, read_snapshot, run_feature_job
    from basketrec.plans.history import FEATURE_TABLE_SQL

    store_root = str(tmp_path / "store")
    first = run_feature_job(spark, small_root, store_root, dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc))
    second = run_feature_job(spark, small_root, store_root, dt.datetime(2026, 1, 2, tzinfo=dt.timezone.utc))
    assert first != second
    assert newest_complete_folder(spark, store_root)[0] == second
    cols, rows = spark_rows(read_snapshot(spark, store_root))
    e_cols, e_rows = duck_rows(small_root, FEATURE_TABLE_SQL)
    assert cols == e_cols and len(rows) == len(e_rows)


def test_source_read_fails_on_a_type_that_does_not_fit(spark, tmp_path):
    """Made-up orders whose order_id is text: the declared BIGINT schema rejects them."""
    from basketrec.sources.tables import read_table

    bad = tmp_path / "tables"
    spark.createDataFrame([("x1", 1)], "order_id string, user_id long").write.parquet(str(bad / "user_orders.parquet"))
    with pytest.raises(Exception):
        read_table(spark, str(bad), "user_orders").collect()


def test_feature_csv_read_fails_on_malformed_rows(spark, small_root, tmp_path):
    """A made-up part file with text in a numeric column fails the read instead of becoming NULL."""
    from basketrec.schemas import FEATURES
    from basketrec.sources.feature_store import read_features_csv

    folder = tmp_path / "snap"
    folder.mkdir()
    header = ",".join(FEATURES.fieldNames())
    row = ",".join(["10", "oops"] + ["1"] * (len(FEATURES.fieldNames()) - 2))
    (folder / "part-00000-a-c000.csv").write_text(header + "\n" + row + "\n")
    with pytest.raises(Exception):
        read_features_csv(spark, str(folder)).collect()
    renamed = tmp_path / "renamed"
    renamed.mkdir()
    (renamed / "part-00000-a-c000.csv").write_text(header.replace("user_id", "customer") + "\n" +
                                                   ",".join(["1"] * len(FEATURES.fieldNames())) + "\n")
    with pytest.raises(Exception):
        read_features_csv(spark, str(renamed)).collect()


def test_catalog_table_read_casts_to_declared_types(spark, small_root):
    """A table registered in the session catalog comes back with the declared column types."""
    from basketrec.schemas import DEPARTMENTS
    from basketrec.sources.tables import read_catalog_table

    spark.read.parquet(f"{small_root}/departments.parquet").selectExpr(
        "CAST(department_id AS INT) AS department_id", "department", "1 AS extra").createOrReplaceTempView(
        "departments")
    got = read_catalog_table(spark, "departments")
    assert got.schema == DEPARTMENTS
    assert got.count() == 21


def test_snapshots_are_compressed_and_found_complete(spark, small_root, tmp_path):
    folder = run_feature_job(spark, small_root, str(tmp_path))
    found, parts = newest_complete_folder(spark, str(tmp_path))
    assert found == folder and parts and all(p.endswith(".csv.gz") for p in parts)
    assert read_snapshot(spark, str(tmp_path)).count() == read_snapshot(spark, str(tmp_path), folder).count() > 0
