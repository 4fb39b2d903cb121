"""Shared fixtures: one local Spark session, the test-data folder, and a SQL comparison helper."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb
import pytest

os.environ.setdefault("TZ", "UTC")

TABLES = ["departments", "aisles", "products", "user_orders", "order_product", "recommendation",
          "feature_objects", "lookup_requests"]


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def table_root(name: str) -> str:
    return os.path.join(data_dir(), name)


@pytest.fixture(scope="session")
def spark():
    from basketrec.session import build_session

    session = build_session("local[4]", "basketrec-tests", shuffle_partitions=8,
                            extra={"spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="basketrec-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_root():
    return table_root("sf0.001")


@pytest.fixture(scope="session")
def odd_root():
    return table_root("odd")


def duck_rows(root: str, query: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(query)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(value):
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else value
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "tolist"):
        return _norm(value.tolist())
    return value


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6e}" if v else "0"))
        else:
            out.append((2, repr(v)))
    return out


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same_rows(actual, expected, ordered: bool = False):
    """Compare two (columns, rows) results: same column names, same multiset of rows."""
    a_cols, a_rows = actual
    e_cols, e_rows = expected
    assert a_cols == e_cols, f"columns differ: {a_cols} != {e_cols}"
    a_rows = [tuple(_norm(v) for v in r) for r in a_rows]
    e_rows = [tuple(_norm(v) for v in r) for r in e_rows]
    assert len(a_rows) == len(e_rows), f"row counts differ: {len(a_rows)} != {len(e_rows)}"
    if not ordered:
        a_rows, e_rows = sorted(a_rows, key=_sort_key), sorted(e_rows, key=_sort_key)
    for i, (x, y) in enumerate(zip(a_rows, e_rows)):
        assert len(x) == len(y) and all(_close(p, q) for p, q in zip(x, y)), f"row {i}: {x} != {y}"


def assert_matches_sql(df, root: str, query: str, ordered: bool = False):
    assert_same_rows(spark_rows(df), duck_rows(root, query), ordered)
