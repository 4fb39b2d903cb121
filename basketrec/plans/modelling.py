"""Named model, scoring and ranking queries, each taking ``(spark, root)``, with reference SQL.

The bias-only model is plain SQL, so its fit, errors, scores and lists have
exact reference SQL. The factor-model queries are checked by their laws
(bounds, list shape, beating the bias-only errors) instead.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketrec.operators import factors as fm
from basketrec.operators import model as bm
from basketrec.operators import next_order, ranking, tuning
from basketrec.plans import sql
from basketrec.plans.feature_job import run_feature_job
from basketrec.plans.history import features, rating_triples_of
from basketrec.plans.modelling_job import read_newest_published, run_modelling_job, score_candidates
from basketrec.session import discard, materialize, new_run_dir
from basketrec.sources.tables import read_table

ANCHOR = ranking.ANCHOR_USER

BIAS_MODEL = f"""
mu AS (SELECT avg(rating) AS mu, CAST(count(*) AS BIGINT) AS n FROM rating_triples),
b_i AS (SELECT t.product_id, sum(t.rating - m.mu) / (count(*) + 25) AS b_i, CAST(count(*) AS BIGINT) AS n
        FROM rating_triples t CROSS JOIN mu m GROUP BY t.product_id),
b_u AS (SELECT t.user_id, sum(t.rating - m.mu - i.b_i) / (count(*) + 10) AS b_u, CAST(count(*) AS BIGINT) AS n
        FROM rating_triples t JOIN b_i i ON i.product_id = t.product_id CROSS JOIN mu m GROUP BY t.user_id),
anchor AS (SELECT coalesce((SELECT b_u FROM b_u WHERE user_id = {ANCHOR}), 0) AS b_a),
product_scores AS (SELECT i.product_id, least(greatest(m.mu + a.b_a + i.b_i, 1.0), 5.0) AS estimate_score
                   FROM b_i i CROSS JOIN mu m CROSS JOIN anchor a),
scored_anchor AS (SELECT t.user_id, t.product_id, t.rating, s.estimate_score
                  FROM rating_triples t JOIN product_scores s ON s.product_id = t.product_id),
scored_own AS (SELECT t.user_id, t.product_id, t.rating,
                      least(greatest(m.mu + coalesce(u.b_u, 0) + coalesce(i.b_i, 0), 1.0), 5.0) AS estimate_score
               FROM rating_triples t CROSS JOIN mu m LEFT JOIN b_i i ON i.product_id = t.product_id
               LEFT JOIN b_u u ON u.user_id = t.user_id),
top_k AS (SELECT user_id, CAST(position AS INTEGER) AS position, product_id, estimate_score FROM (
            SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(estimate_score, 9) DESC, product_id)
                   AS position FROM scored_anchor) WHERE position <= 3),
lists AS (SELECT CAST(user_id AS VARCHAR) AS user_id, list(product_id ORDER BY position) AS products
          FROM top_k GROUP BY user_id)"""

BIAS_CHAIN = sql.FEATURE_CHAIN + [sql.RATING_TRIPLES, BIAS_MODEL]


def bias_sql(body: str) -> str:
    """Reference SQL over the bias-only model's common table expressions."""
    return sql.with_ctes(BIAS_CHAIN, body)


def _triples(spark: SparkSession, root: str) -> DataFrame:
    """Rating triples, stored once: every fit reads them several times (mean, biases, scores)."""
    return materialize(rating_triples_of(spark, root), "rating-triples")


BIAS_MODEL_FIT_SQL = bias_sql("""
SELECT 'mu' AS term, CAST(NULL AS BIGINT) AS id, mu AS value, n FROM mu
UNION ALL SELECT 'product', product_id, b_i, n FROM b_i
UNION ALL SELECT 'user', user_id, b_u, n FROM b_u""")


def bias_model_fit(spark: SparkSession, root: str) -> DataFrame:
    """Global mean, shrunken product biases and user biases of the rating triples."""
    return bm.bias_terms(bm.fit_bias_model(_triples(spark, root)))


def bias_terms_iterative(spark: SparkSession, root: str) -> DataFrame:
    """Product and user biases after ten alternating regularized sweeps."""
    return bm.fit_bias_iterative(_triples(spark, root), sweeps=10)


RATING_ERRORS_SQL = bias_sql("""
SELECT CAST(count(*) AS BIGINT) AS n, sqrt(avg((estimate_score - rating) * (estimate_score - rating))) AS rmse,
       avg(abs(estimate_score - rating)) AS mae FROM scored_own""")


def rating_errors(spark: SparkSession, root: str) -> DataFrame:
    """RMSE and MAE of the bias-only model on the triples it was fitted on."""
    triples = _triples(spark, root)
    preds = bm.predict_bias(triples, bm.fit_bias_model(triples))
    return bm.error_metrics(preds, [])


FOLD_MODELS = """
folded AS (SELECT *, CAST(('0x' || substr(md5(CAST(user_id AS VARCHAR) || ':' || CAST(product_id AS VARCHAR)), 1, 8))
                          ::BIGINT % 5 AS INTEGER) AS fold FROM rating_triples),
models AS (SELECT * FROM (VALUES (0), (1), (2), (3), (4)) v(f)),
train AS (SELECT m.f, t.* FROM models m JOIN folded t ON t.fold <> m.f),
fold_mu AS (SELECT f, avg(rating) AS mu FROM train GROUP BY f),
fold_b_i AS (SELECT t.f, t.product_id, sum(t.rating - m.mu) / (count(*) + 25) AS b_i
             FROM train t JOIN fold_mu m ON m.f = t.f GROUP BY t.f, t.product_id),
fold_b_u AS (SELECT t.f, t.user_id, sum(t.rating - m.mu - i.b_i) / (count(*) + 10) AS b_u
             FROM train t JOIN fold_mu m ON m.f = t.f JOIN fold_b_i i ON i.f = t.f AND i.product_id = t.product_id
             GROUP BY t.f, t.user_id),
fold_preds AS (SELECT t.fold, t.rating,
                 least(greatest(coalesce(m.mu, 0) + coalesce(u.b_u, 0) + coalesce(i.b_i, 0), 1.0), 5.0) AS prediction
               FROM folded t LEFT JOIN fold_mu m ON m.f = t.fold
               LEFT JOIN fold_b_i i ON i.f = t.fold AND i.product_id = t.product_id
               LEFT JOIN fold_b_u u ON u.f = t.fold AND u.user_id = t.user_id)"""

BIAS_ONLY_CROSS_VALIDATION_SQL = sql.with_ctes(sql.FEATURE_CHAIN + [sql.RATING_TRIPLES, FOLD_MODELS], """
SELECT fold, CAST(count(*) AS BIGINT) AS n_test, sqrt(avg((prediction - rating) * (prediction - rating))) AS rmse,
       avg(abs(prediction - rating)) AS mae
FROM fold_preds GROUP BY fold""")


def bias_only_cross_validation(spark: SparkSession, root: str) -> DataFrame:
    """Five-fold cross-validation of the bias-only model with hash-assigned folds."""
    return bm.cross_validate_bias(_triples(spark, root))


def fit_factor_model(spark: SparkSession, root: str) -> DataFrame:
    """Biased factor model fitted on all triples; each triple's fitted prediction."""
    triples = _triples(spark, root)
    model = fm.fit_factor_model(triples)
    return fm.predict_factor(triples.select("user_id", "product_id", "rating"), model) \
        .select("user_id", "product_id", "rating", "prediction")


def cross_validate_factor_model(spark: SparkSession, root: str, folds: int = bm.FOLDS) -> DataFrame:
    """Five-fold cross-validation of the biased factor model (one seeded fit per fold)."""
    triples = materialize(bm.with_folds(_triples(spark, root), folds), "folded-triples")
    results = None
    for f in range(folds):
        train = triples.where(F.col("fold") != f).drop("fold")
        test = triples.where(F.col("fold") == f).drop("fold")
        model = fm.fit_factor_model(train)
        preds = fm.predict_factor(test, model)
        metrics = bm.error_metrics(preds, []).select(F.lit(f).cast("int").alias("fold"),
                                                     F.col("n").alias("n_test"), "rmse", "mae")
        metrics = materialize(metrics.where(F.col("n_test") > 0), "fold-metrics")
        fm.discard_factors(model)
        bm.discard_biases(model.bias)
        results = metrics if results is None else results.unionByName(metrics)
    return results


def tune_factor_model(spark: SparkSession, root: str) -> DataFrame:
    """Cross-validated errors of every setting of the factor model; the best one is fitted on all triples and stored."""
    triples = _triples(spark, root)
    results = tuning.cross_validate_settings(triples, tuning.SETTINGS)
    schema = "factors int, regularization double, n_test long, rmse double, mae double, chosen boolean"
    if not results:
        return spark.createDataFrame([], schema)
    best = tuning.best_setting(results)
    tuning.write_model(tuning.fit_setting(triples, best), new_run_dir(spark, "tuned-model"))
    return spark.createDataFrame([(*row.values(), tuning.Setting(row["factors"], row["regularization"]) == best)
                                  for row in results], schema)


def predict_next_order(spark: SparkSession, root: str) -> DataFrame:
    """How likely each bought product is in its user's next order; the fitted models are stored for later orders."""
    orders = read_table(spark, root, "user_orders")
    labelled = next_order.labelled_candidates(features(spark, root), orders, read_table(spark, root, "order_product"))
    # Stored as counts, which take less room than the predictors computed from them.
    candidates = next_order.with_predictors(materialize(labelled, "next-order-candidates"))
    models = next_order.fit_next_order_models(candidates)
    kept = new_run_dir(spark, "next-order-models")
    for fold, model in enumerate(models):
        if not isinstance(model, float):
            model.write().save(f"{kept}/fold-{fold}")
    return next_order.score_next_order(candidates, models)


SCORE_CANDIDATES_ANCHOR_SQL = bias_sql("SELECT * FROM scored_anchor")


def score_candidates_anchor(spark: SparkSession, root: str) -> DataFrame:
    """Every triple scored by the bias-only model as if anchor user 2712 had bought it."""
    triples = _triples(spark, root)
    return score_candidates(triples, bm.fit_bias_model(triples), ANCHOR)


SCORE_CANDIDATES_OWN_USER_SQL = bias_sql("SELECT * FROM scored_own")


def score_candidates_own_user(spark: SparkSession, root: str) -> DataFrame:
    """Every triple scored by the bias-only model for the user who bought it."""
    triples = _triples(spark, root)
    return score_candidates(triples, bm.fit_bias_model(triples), None)


COLD_START_SCORES_SQL = bias_sql("""
SELECT i.product_id, least(greatest(m.mu + i.b_i, 1.0), 5.0) AS estimate_score FROM b_i i CROSS JOIN mu m""")


def cold_start_scores(spark: SparkSession, root: str) -> DataFrame:
    """Per product: the bias-only score for a user the model has never seen."""
    return bm.cold_start_scores(bm.fit_bias_model(_triples(spark, root)))


SORTED_CANDIDATES_SQL = bias_sql("""
SELECT row_number() OVER (ORDER BY round(estimate_score, 9) DESC, user_id, product_id) AS position,
       user_id, product_id, estimate_score FROM scored_anchor""")


def sorted_candidates(spark: SparkSession, root: str) -> DataFrame:
    """All anchor-scored candidates numbered in one fixed order, best first."""
    return ranking.sorted_candidates(score_candidates_anchor(spark, root))


USER_SCORED_ROWS_SQL = bias_sql(f"""
SELECT * FROM scored_anchor WHERE user_id = (
  SELECT coalesce(max(CASE WHEN user_id = {ANCHOR} THEN user_id END), min(user_id)) FROM rating_triples)""")


def user_scored_rows(spark: SparkSession, root: str) -> DataFrame:
    """The anchor user's scored candidates (or the smallest rated user's, when the anchor has none)."""
    triples = _triples(spark, root)
    scored = score_candidates(triples, bm.fit_bias_model(triples), ANCHOR)
    return ranking.user_scored_rows(scored, triples, ANCHOR)


TOP_K_PER_USER_SQL = bias_sql("SELECT * FROM top_k")


def top_k_per_user(spark: SparkSession, root: str) -> DataFrame:
    """Each user's best three anchor-scored candidates with positions."""
    return ranking.top_k_per_user(score_candidates_anchor(spark, root), ranking.TOP_K)


def recommend_and_publish(spark: SparkSession, root: str, factors: bool,
                          anchor_user: int | None = ANCHOR) -> str:
    """Run the feature job and the modelling job into fresh folders; return the output root."""
    run = new_run_dir(spark, "recommend")
    store, out = f"{run}/features", f"{run}/published"
    run_feature_job(spark, root, store)
    run_modelling_job(spark, store, out, anchor_user=anchor_user, factors=factors)
    return out


RECOMMEND_TOP3_BIAS_ONLY_SQL = bias_sql("SELECT * FROM lists")


def recommend_top3_bias_only(spark: SparkSession, root: str) -> DataFrame:
    """The modelling job with the factor part off: lists follow exactly from the bias terms."""
    return read_newest_published(spark, recommend_and_publish(spark, root, factors=False))


def recommend_top3(spark: SparkSession, root: str) -> DataFrame:
    """The whole modelling job: newest snapshot, biased factor model, anchor-user scores, top three."""
    return read_newest_published(spark, recommend_and_publish(spark, root, factors=True))


def recommend_top3_own_user(spark: SparkSession, root: str) -> DataFrame:
    """Top three bought products per user by the factor model's prediction for that same user."""
    from basketrec.plans.history import features
    from basketrec.plans.modelling_job import recommend

    return recommend(features(spark, root), anchor_user=None, factors=True)


TOP3_HIT_RATE_ON_TRAIN_ORDERS_SQL = bias_sql("""
, held AS (SELECT DISTINCT o.user_id, l.product_id FROM user_orders o JOIN order_product l ON l.order_id = o.order_id
          WHERE o.eval_set = 'train' AND l.product_id IS NOT NULL)
SELECT t.user_id, CAST(count(*) AS INTEGER) AS n_recommended, CAST(count(h.product_id) AS INTEGER) AS n_hits
FROM top_k t LEFT JOIN held h ON h.user_id = t.user_id AND h.product_id = t.product_id
WHERE t.user_id IN (SELECT user_id FROM held) GROUP BY t.user_id""")


def top3_hit_rate_on_train_orders(spark: SparkSession, root: str) -> DataFrame:
    """How many of each user's bias-only top three they bought in the held-back train order."""
    lists = recommend_top3_bias_only(spark, root)
    return ranking.train_order_hits(lists, read_table(spark, root, "user_orders"),
                                    read_table(spark, root, "order_product"))


def factor_top3_hit_rate_on_train_orders(spark: SparkSession, root: str) -> DataFrame:
    """Held-back hits of the factor model's lists, for the anchor user and each own user, beside the bias-only lists."""
    triples = _triples(spark, root)
    biases, factors = bm.fit_bias_model(triples), fm.fit_factor_model(triples)
    scored = {"bias_only": score_candidates(triples, biases, ANCHOR), "anchor": score_candidates(triples, factors, ANCHOR),
              "own_user": score_candidates(triples, factors, None)}
    lists = {name: ranking.recommendation_lists(ranking.top_k_per_user(scores)) for name, scores in scored.items()}
    return ranking.compare_train_order_hits(lists, read_table(spark, root, "user_orders"),
                                            read_table(spark, root, "order_product"))


def own_user_cross_validation_lists(spark: SparkSession, root: str, factors: bool = True) -> DataFrame:
    """Per fold: how many of each user's three best predicted held-out products are among their best rated."""
    triples = materialize(bm.with_folds(rating_triples_of(spark, root)), "folded-triples")
    folds = []
    for fold in range(bm.FOLDS):
        held_out, known = triples.where(F.col("fold") == fold).drop("fold"), triples.where(F.col("fold") != fold).drop("fold")
        model = fm.fit_factor_model(known) if factors else bm.fit_bias_model(known)
        predicted = fm.predict_factor(held_out, model) if factors else bm.predict_bias(held_out, model)
        # Ranked once by prediction and once by rating.
        predicted = materialize(predicted, "fold-predictions")
        if factors:
            fm.discard_factors(model)
        bm.discard_biases(model.bias if factors else model)
        hits = ranking.held_out_list_hits(predicted).where("n_users > 0")
        folds.append(materialize(hits.select(F.lit(fold).cast("int").alias("fold"), "n_users", "n_hits",
                                             (F.col("n_hits") / (3 * F.col("n_users"))).alias("hit_rate")), "fold-hits"))
        discard(predicted)
    return reduce(DataFrame.unionByName, folds)


HELD_BACK = """
, held AS (SELECT DISTINCT o.user_id, l.product_id FROM user_orders o JOIN order_product l ON l.order_id = o.order_id
          WHERE o.eval_set = 'train' AND l.product_id IS NOT NULL)
, entries AS (SELECT t.user_id, t.product_id, h.product_id IS NOT NULL AS hit
              FROM top_k t LEFT JOIN held h ON h.user_id = t.user_id AND h.product_id = t.product_id
              WHERE t.user_id IN (SELECT user_id FROM held))"""

HIT_RATE_BY_DEPARTMENT_SQL = bias_sql(HELD_BACK + """
SELECT p.department_id, d.department, CAST(count(*) AS BIGINT) AS n_recommended,
       CAST(count(*) FILTER (WHERE e.hit) AS BIGINT) AS n_hits,
       count(*) FILTER (WHERE e.hit) / count(*) AS hit_rate
FROM entries e LEFT JOIN products p ON p.product_id = e.product_id
LEFT JOIN departments d ON d.department_id = p.department_id
GROUP BY p.department_id, d.department""")


def hit_rate_by_department(spark: SparkSession, root: str) -> DataFrame:
    """How often bias-only list entries were bought in the held-back order, per product department."""
    return ranking.hit_rate_by_department(
        recommend_top3_bias_only(spark, root), read_table(spark, root, "user_orders"),
        read_table(spark, root, "order_product"), read_table(spark, root, "products"),
        read_table(spark, root, "departments"))


RECOMMENDATION_COVERAGE_SQL = bias_sql("""
, listed AS (SELECT DISTINCT product_id FROM top_k)
SELECT p.department_id, d.department, CAST(count(*) AS BIGINT) AS n_catalog_products,
       CAST(count(l.product_id) AS BIGINT) AS n_recommended_products,
       count(l.product_id) / count(*) AS coverage
FROM products p LEFT JOIN listed l ON l.product_id = p.product_id
LEFT JOIN departments d ON d.department_id = p.department_id
GROUP BY p.department_id, d.department""")


def recommendation_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Share of each department's catalog products that appear in some bias-only top-three list."""
    return ranking.recommendation_coverage(recommend_top3_bias_only(spark, root), read_table(spark, root, "products"),
                                           read_table(spark, root, "departments"))
