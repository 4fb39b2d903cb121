"""Tables of several part files, missing columns and unfinished publications."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from basketrec.functions.columns import normalized_name
from basketrec.plans.modelling_job import read_newest_published
from basketrec.session import discard, drop_intermediates, materialize
from basketrec.sources.published import write_lists_document
from basketrec.sources.tables import read_table
from basketrec.streaming import jobs


@pytest.fixture(scope="module")
def split_root(spark, small_root, tmp_path_factory):
    """The stream tables as folders of three part files each."""
    root = str(tmp_path_factory.mktemp("split"))
    for name in ("lookup_requests", "user_orders", "order_product", "feature_objects"):
        spark.read.parquet(f"{small_root}/{name}.parquet").repartition(3).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize("query", [jobs.streaming_product_counts, jobs.lookup_sessions, jobs.refresh_on_arrival])
def test_streams_read_tables_of_several_files(spark, small_root, split_root, query):
    whole, split = (sorted(map(str, query(spark, root).collect())) for root in (small_root, split_root))
    assert whole and split == whole


def test_stream_of_several_files_sees_every_request(spark, split_root, tmp_path):
    jobs._run(jobs.table_stream(spark, split_root, "lookup_requests").writeStream.format("parquet")
              .option("checkpointLocation", str(tmp_path / "c")).trigger(availableNow=True).start(str(tmp_path / "o")))
    assert spark.read.parquet(str(tmp_path / "o")).count() == spark.read.parquet(f"{split_root}/lookup_requests.parquet").count()


def test_missing_column_is_an_error(spark, small_root, tmp_path):
    spark.read.parquet(f"{small_root}/order_product.parquet").drop("product_id").write.parquet(str(tmp_path / "order_product.parquet"))
    with pytest.raises(ValueError, match="product_id"):
        read_table(spark, str(tmp_path), "order_product")


def test_unfinished_publication_is_not_served(spark, tmp_path):
    lists = spark.createDataFrame([("1", [10, 20])], "user_id string, products array<long>")
    write_lists_document(lists, str(tmp_path), dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc))
    newer = write_lists_document(lists.limit(0), str(tmp_path), dt.datetime(2026, 1, 2, tzinfo=dt.timezone.utc))
    os.remove(os.path.join(newer.removeprefix("file:"), "_SUCCESS"))
    assert [tuple(r) for r in read_newest_published(spark, str(tmp_path)).collect()] == [("1", [10, 20])]


def test_names_are_normalized_across_unicode_white_space(spark):
    names = spark.createDataFrame([("　Oat  Milk ",)], "name string")
    assert names.select(normalized_name("name")).first()[0] == "oat milk"


def test_intermediates_are_removed_on_request(spark):
    stored, other = materialize(spark.range(3), "a"), materialize(spark.range(4), "b")
    paths = [df.inputFiles()[0].removeprefix("file://") for df in (stored, other)]
    discard(stored)
    assert [os.path.exists(p) for p in paths] == [False, True]
    drop_intermediates(spark)
    assert not os.path.exists(paths[1])
