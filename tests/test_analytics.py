"""Descriptive and data-quality queries against reference SQL, plus bounds for the approximate ones."""

from __future__ import annotations

import pytest

from basketrec.plans import analytics as a
from tests.conftest import assert_matches_sql, duck_rows

CASES = [
    (a.department_reorder_rates, a.DEPARTMENT_REORDER_RATES_SQL),
    (a.aisle_reorder_rates, a.AISLE_REORDER_RATES_SQL),
    (a.reorder_rates_rollup, a.REORDER_RATES_ROLLUP_SQL),
    (a.product_popularity_top10, a.PRODUCT_POPULARITY_TOP10_SQL),
    (a.reorder_rate_by_weekday_hour, a.REORDER_RATE_BY_WEEKDAY_HOUR_SQL),
    (a.days_between_orders_distribution, a.DAYS_BETWEEN_ORDERS_DISTRIBUTION_SQL),
    (a.approx_top_products, a.APPROX_TOP_PRODUCTS_SQL),
    (a.catalog_enrichment, a.CATALOG_ENRICHMENT_SQL),
    (a.similar_name_products, a.SIMILAR_NAME_PRODUCTS_SQL),
    (a.duplicate_orders_report, a.DUPLICATE_ORDERS_REPORT_SQL),
    (a.order_history_checks, a.ORDER_HISTORY_CHECKS_SQL),
    (a.order_line_quarantine, a.ORDER_LINE_QUARANTINE_SQL),
    (a.lookup_request_validation, a.LOOKUP_REQUEST_VALIDATION_SQL),
    (a.department_share_by_user, a.DEPARTMENT_SHARE_BY_USER_SQL),
]


@pytest.mark.parametrize("query,reference", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("root_name", ["small_root", "odd_root"])
def test_query_matches_reference_sql(spark, request, root_name, query, reference):
    root = request.getfixturevalue(root_name)
    assert_matches_sql(query(spark, root), root, reference)


@pytest.mark.parametrize("root_name", ["small_root", "odd_root"])
def test_distinct_buyer_estimates_within_bound(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    got = {r["product_id"]: r["buyers"] for r in a.approx_distinct_buyers_per_product(spark, root).collect()}
    _, exact = duck_rows(root, a.EXACT_DISTINCT_BUYERS_SQL)
    exact = dict(exact)
    assert set(got) == set(exact)
    for pid, n in exact.items():
        assert abs(got[pid] - n) <= max(1, 0.05 * n)


@pytest.mark.parametrize("root_name", ["small_root", "odd_root"])
def test_basket_percentiles_within_rank_bound(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    row = a.approx_basket_size_percentiles(spark, root).collect()
    assert len(row) == 1
    _, sizes = duck_rows(root, a.BASKET_SIZES_SQL)
    sizes = [s for _, s in sizes]
    n = len(sizes)
    for q, v in zip([0.5, 0.9, 0.99], [row[0]["p50"], row[0]["p90"], row[0]["p99"]]):
        assert sum(s < v for s in sizes) / n <= q + 0.01
        assert sum(s <= v for s in sizes) / n >= q - 0.01


def test_quarantine_law_accepted_plus_quarantined_is_input(spark, odd_root):
    from basketrec.operators import quality
    from basketrec.sources.tables import read_table

    lines = read_table(spark, odd_root, "order_product")
    accepted, quarantined = quality.quarantine_order_lines(
        lines, read_table(spark, odd_root, "user_orders"), read_table(spark, odd_root, "products"))
    cols = quality.LINE_COLUMNS
    assert accepted.count() == accepted.distinct().count()
    both = accepted.unionByName(quarantined.select(*cols))
    assert both.exceptAll(lines.select(*cols)).count() == 0
    assert lines.select(*cols).exceptAll(both).count() == 0


def test_name_normalization_ignores_case_and_spacing(spark):
    from pyspark.sql import functions as F
    from basketrec.functions.columns import normalized_name

    df = spark.createDataFrame([("  Café  au\tLait ",), ("café au lait",), ("CAFÉ AU LAIT",), (None,)],
                               "name string")
    got = [r[0] for r in df.select(normalized_name(F.col("name"))).collect()]
    assert got == ["café au lait", "café au lait", "café au lait", None]


def test_quarantine_of_a_large_group_of_copies(spark):
    """Made-up lines: 1000 copies of one line spread over partitions, plus one distinct line and NULLs."""
    from basketrec import schemas
    from basketrec.operators import quality

    rows = [(1, 10, None, 0)] * 1000 + [(1, 11, 2, 1), (2, None, 1, 0), (3, 10, 1, 0)]
    lines = spark.createDataFrame(rows, schemas.ORDER_PRODUCT).repartition(5)
    orders = spark.createDataFrame([(1, 1, "prior", 1, 0, 0, None), (2, 1, "prior", 2, 0, 0, 1.0)],
                                   schemas.USER_ORDERS)
    products = spark.createDataFrame([(10, "a", None, None), (11, "b", None, None)], schemas.PRODUCTS)
    accepted, quarantined = quality.quarantine_order_lines(lines, orders, products)
    assert sorted(tuple(r) for r in accepted.collect()) == [(1, 10, None, 0), (1, 11, 2, 1)]
    reasons = {}
    for r in quarantined.collect():
        reasons[r["reason"]] = reasons.get(r["reason"], 0) + 1
    assert reasons == {"duplicate": 999, "null_product": 1, "unknown_order": 1}
