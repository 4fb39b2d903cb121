"""Model, scoring and ranking queries: exact reference SQL in bias-only mode, laws for the factor model."""

from __future__ import annotations

import math

import pytest

from basketrec.plans import modelling as m
from tests.conftest import assert_matches_sql, duck_rows

CASES = [
    (m.bias_model_fit, m.BIAS_MODEL_FIT_SQL),
    (m.rating_errors, m.RATING_ERRORS_SQL),
    (m.bias_only_cross_validation, m.BIAS_ONLY_CROSS_VALIDATION_SQL),
    (m.score_candidates_anchor, m.SCORE_CANDIDATES_ANCHOR_SQL),
    (m.score_candidates_own_user, m.SCORE_CANDIDATES_OWN_USER_SQL),
    (m.cold_start_scores, m.COLD_START_SCORES_SQL),
    (m.sorted_candidates, m.SORTED_CANDIDATES_SQL),
    (m.user_scored_rows, m.USER_SCORED_ROWS_SQL),
    (m.top_k_per_user, m.TOP_K_PER_USER_SQL),
    (m.recommend_top3_bias_only, m.RECOMMEND_TOP3_BIAS_ONLY_SQL),
    (m.top3_hit_rate_on_train_orders, m.TOP3_HIT_RATE_ON_TRAIN_ORDERS_SQL),
    (m.hit_rate_by_department, m.HIT_RATE_BY_DEPARTMENT_SQL),
    (m.recommendation_coverage, m.RECOMMENDATION_COVERAGE_SQL),
]


@pytest.mark.parametrize("query,reference", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("root_name", ["small_root", "odd_root"])
def test_query_matches_reference_sql(spark, request, root_name, query, reference):
    root = request.getfixturevalue(root_name)
    assert_matches_sql(query(spark, root), root, reference)


def _iterative_reference(root: str, sweeps: int = 10):
    """Brute-force alternating sweeps in plain Python over the reference triples."""
    from basketrec.plans.history import RATING_TRIPLES_SQL

    _, triples = duck_rows(root, RATING_TRIPLES_SQL)
    mu = sum(r for _, _, r in triples) / len(triples)
    bu: dict = {}
    bi: dict = {}
    for _ in range(sweeps):
        sums, counts = {}, {}
        for u, p, r in triples:
            sums[p] = sums.get(p, 0.0) + r - mu - bu.get(u, 0.0)
            counts[p] = counts.get(p, 0) + 1
        bi = {p: sums[p] / (counts[p] + 25) for p in sums}
        sums, counts = {}, {}
        for u, p, r in triples:
            sums[u] = sums.get(u, 0.0) + r - mu - bi[p]
            counts[u] = counts.get(u, 0) + 1
        bu = {u: sums[u] / (counts[u] + 10) for u in sums}
    return bi, bu


def test_iterative_biases_match_brute_force(spark, small_root):
    bi, bu = _iterative_reference(small_root)
    got = {(r["term"], r["id"]): r["value"] for r in m.bias_terms_iterative(spark, small_root).collect()}
    assert len(got) == len(bi) + len(bu)
    for p, v in bi.items():
        assert math.isclose(got[("product", p)], v, rel_tol=1e-9, abs_tol=1e-12)
    for u, v in bu.items():
        assert math.isclose(got[("user", u)], v, rel_tol=1e-9, abs_tol=1e-12)


def _triple_counts(root):
    from basketrec.plans.history import RATING_TRIPLES_SQL

    _, triples = duck_rows(root, RATING_TRIPLES_SQL)
    per_user: dict = {}
    for u, p, _ in triples:
        per_user.setdefault(u, set()).add(p)
    return per_user


def test_factor_fit_is_bounded_and_no_worse_than_biases(spark, small_root):
    preds = m.fit_factor_model(spark, small_root).collect()
    _, rows = duck_rows(small_root, m.RATING_ERRORS_SQL)
    bias_rmse = rows[0][1]
    assert len(preds) == rows[0][0]
    assert all(1.0 <= r["prediction"] <= 5.0 and math.isfinite(r["prediction"]) for r in preds)
    rmse = math.sqrt(sum((r["prediction"] - r["rating"]) ** 2 for r in preds) / len(preds))
    assert rmse <= bias_rmse + 0.01


@pytest.mark.parametrize("query", [m.recommend_top3, m.recommend_top3_own_user])
def test_factor_lists_hold_own_products(spark, small_root, query):
    bought = _triple_counts(small_root)
    lists = {r["user_id"]: list(r["products"]) for r in query(spark, small_root).collect()}
    assert set(lists) == {str(u) for u in bought}
    for u, products in bought.items():
        got = lists[str(u)]
        assert len(got) == min(3, len(products)) == len(set(got))
        assert set(got) <= products


def test_anchor_lists_share_one_product_order(spark, small_root):
    lists = [list(r["products"]) for r in m.recommend_top3(spark, small_root).collect()]
    before = {}
    for products in lists:
        for i, a in enumerate(products):
            for b in products[i + 1:]:
                assert before.get((b, a)) is None, "two lists rank a pair of products in opposite orders"
                before[(a, b)] = True


def test_factor_cross_validation_beats_mean(spark, small_root):
    from basketrec.operators.model import with_folds
    from basketrec.plans.history import rating_triples_of

    cv = {r["fold"]: r for r in m.cross_validate_factor_model(spark, small_root).collect()}
    t = with_folds(rating_triples_of(spark, small_root)).collect()
    for f, row in cv.items():
        test = [r["rating"] for r in t if r["fold"] == f]
        train = [r["rating"] for r in t if r["fold"] != f]
        mean = sum(train) / len(train)
        baseline = math.sqrt(sum((x - mean) ** 2 for x in test) / len(test))
        assert row["n_test"] == len(test)
        assert row["rmse"] <= baseline + 1e-9
        assert row["mae"] <= row["rmse"] + 1e-12


def test_factors_beat_biases_on_a_planted_low_rank_matrix(spark):
    """Made-up ratings r = 3 + u_vec . i_vec: biases cannot explain them, factors can."""
    import random

    from basketrec.operators import factors, model

    rng = random.Random(7)
    users = {u: [rng.uniform(-1, 1) for _ in range(2)] for u in range(1, 61)}
    items = {i: [rng.uniform(-1, 1) for _ in range(2)] for i in range(1, 41)}
    rows = [(u, i, max(1.0, min(5.0, 3 + 1.5 * sum(a * b for a, b in zip(uv, iv)))))
            for u, uv in users.items() for i, iv in items.items() if rng.random() < 0.6]
    triples = spark.createDataFrame(rows, "user_id long, product_id long, rating double")
    bias = model.fit_bias_model(triples)
    bias_err = model.error_metrics(model.predict_bias(triples, bias), []).first()["rmse"]
    fm = factors.fit_factor_model(triples, rank=4, max_iter=15, reg=0.01)
    fm_err = model.error_metrics(factors.predict_factor(triples, fm), []).first()["rmse"]
    assert fm_err < 0.5 * bias_err


def test_unknown_ids_fall_back_to_bias_terms(spark):
    """Made-up triples; user 99 and product 77 were never fitted."""
    from basketrec.operators import factors, model

    triples = spark.createDataFrame([(1, 10, 5.0), (1, 20, 1.0), (2, 10, 4.0), (2, 30, 2.0), (3, 20, 3.0)],
                                    "user_id long, product_id long, rating double")
    fm = factors.fit_factor_model(triples, rank=2, max_iter=5)
    pairs = spark.createDataFrame([(99, 10), (1, 77), (99, 77)], "user_id long, product_id long")
    got = {(r["user_id"], r["product_id"]): r["prediction"] for r in factors.predict_factor(pairs, fm).collect()}
    bias = {(r["user_id"], r["product_id"]): r["prediction"] for r in model.predict_bias(pairs, fm.bias).collect()}
    for key, value in got.items():
        assert math.isclose(value, bias[key])
    mu = sum(r for _, _, r in triples.collect()) / 5
    assert math.isclose(got[(99, 77)], mu)


def test_ids_beyond_32_bits_go_through_an_index(spark):
    """Made-up triples with ids above 2^31: ALS trains on dense indices and predictions map back."""
    from basketrec.operators import factors

    big = 10**12
    rows = [(big + u, big + i, float(1 + (u * i) % 5)) for u in range(8) for i in range(6)]
    triples = spark.createDataFrame(rows, "user_id long, product_id long, rating double")
    fm = factors.fit_factor_model(triples, rank=2, max_iter=5)
    assert {r["user_id"] for r in fm.users.collect()} == {big + u for u in range(8)}
    assert {r["product_id"] for r in fm.items.collect()} == {big + i for i in range(6)}
    preds = factors.predict_factor(triples, fm).collect()
    assert len(preds) == len(rows) and all(1.0 <= r["prediction"] <= 5.0 for r in preds)


def test_factor_lists_hit_held_back_orders_like_bias_lists(spark, small_root):
    rows = m.factor_top3_hit_rate_on_train_orders(spark, small_root).collect()
    known = {r["user_id"]: (r["n_recommended"], r["n_hits"]) for r in m.top3_hit_rate_on_train_orders(spark, small_root).collect()}
    assert {r["user_id"]: (r["n_recommended"], r["hits_bias_only"]) for r in rows} == known
    total = sum(r["n_recommended"] for r in rows)
    bias, anchor, own = (sum(r[f"hits_{name}"] for r in rows) / total for name in ("bias_only", "anchor", "own_user"))
    assert len(rows) < 50 or min(anchor, own) >= bias - 0.1


def test_held_out_lists_equal_brute_force(spark):
    """Made-up ratings and predictions with many ties, for users with 1 to 9 products."""
    from basketrec.operators import ranking

    rows = [(u, p, float(1 + (u * 7 + p * 5) % 4), float((u * 3 + p * p) % 5)) for u in range(1, 30) for p in range(1 + u % 9)]
    users = hits = 0
    for u in {r[0] for r in rows}:
        own = [r for r in rows if r[0] == u]
        if len(own) >= 4:
            users += 1
            for r in sorted(own, key=lambda r: (-r[3], r[1]))[:3]:
                hits += sum(o[2] > r[2] for o in own) < 3
    table = spark.createDataFrame(rows, "user_id long, product_id long, rating double, prediction double")
    assert tuple(ranking.held_out_list_hits(table).first()) == (users, hits)


def test_own_user_lists_find_best_rated_held_out_products(spark, small_root):
    factor, bias = ({r["fold"]: r for r in m.own_user_cross_validation_lists(spark, small_root, factors=f).collect()} for f in (True, False))
    assert factor.keys() == bias.keys() and factor
    for fold, row in factor.items():
        assert row["n_users"] == bias[fold]["n_users"]
        assert row["hit_rate"] >= bias[fold]["hit_rate"] - 0.05
