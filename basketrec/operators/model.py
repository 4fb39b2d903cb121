"""Rating models: bias terms, and biased matrix factorization with ALS on the residuals.

The predictor is ``mu + b_u + b_i (+ p_u . q_i)``, clipped to [1, 5], where
an id the model has not seen contributes 0. Bias terms are one pass of
shrunken means (Koren's baseline predictor):

    b_i = sum(r - mu) / (n_i + 25)        b_u = sum(r - mu - b_i) / (n_u + 10)

Fitting is a handful of grouped aggregates and joins. A ``by`` list fits one
independent model per group in the same pass; cross-validation fits all
five fold models from one set of per-fold sums. Factors come from Spark's ALS on
the bias residuals with fixed seeds.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketrec.functions.columns import clip_rating, fold_of
from basketrec.session import broadcast_stored, discard, materialize, store_bucketed

ITEM_SHRINKAGE = 25.0
USER_SHRINKAGE = 10.0
FOLDS = 5


@dataclass
class BiasModel:
    """Fitted bias terms; ``mu`` is one row per group of ``by`` (or the single global row)."""

    by: list[str]
    mu: DataFrame      # by..., mu, n
    items: DataFrame   # by..., product_id, b_i, n
    users: DataFrame   # by..., user_id, b_u, n


def _with_mu(triples: DataFrame, mu: DataFrame, by: list[str]) -> DataFrame:
    if by:
        # One row per model group (a handful of folds): a proven-small broadcast.
        return triples.join(F.broadcast(mu.select(*by, "mu")), by)
    return triples.withColumn("mu", mu.select("mu").scalar())


def fit_bias_model(triples: DataFrame, by: list[str] | None = None, item_reg: float = ITEM_SHRINKAGE,
                   user_reg: float = USER_SHRINKAGE) -> BiasModel:
    """Global mean, shrunken item biases, then shrunken user biases on the item residuals.

    The fitted terms are stored in the shared folder: scoring reads them
    several times, and a fitted model should not be refitted on every read.
    """
    by = list(by or [])
    mu = triples.groupBy(*by).agg(F.avg("rating").alias("mu"), F.count(F.lit(1)).alias("n"))
    t = _with_mu(triples.select(*by, "user_id", "product_id", "rating"), mu, by)
    items = materialize(t.groupBy(*by, "product_id").agg(
        (F.sum(F.col("rating") - F.col("mu")) / (F.count(F.lit(1)) + F.lit(item_reg))).alias("b_i"),
        F.count(F.lit(1)).alias("n")), "item-biases")
    with_items = t.join(broadcast_stored(items.select(*by, "product_id", "b_i")), [*by, "product_id"])
    users = materialize(with_items.groupBy(*by, "user_id").agg(
        (F.sum(F.col("rating") - F.col("mu") - F.col("b_i")) / (F.count(F.lit(1)) + F.lit(user_reg))).alias("b_u"),
        F.count(F.lit(1)).alias("n")), "user-biases")
    return BiasModel(by, mu, items, users)


def discard_biases(model: BiasModel) -> None:
    """Remove the stored terms of a model that is not used any more."""
    discard(model.items)
    discard(model.users)


def bias_terms(model: BiasModel) -> DataFrame:
    """The fitted terms as rows: ('mu', NULL), ('product', id) and ('user', id) with value and count."""
    mu = model.mu.select(F.lit("mu").alias("term"), F.lit(None).cast("long").alias("id"),
                         F.col("mu").alias("value"), "n")
    items = model.items.select(F.lit("product").alias("term"), F.col("product_id").alias("id"),
                               F.col("b_i").alias("value"), "n")
    users = model.users.select(F.lit("user").alias("term"), F.col("user_id").alias("id"),
                               F.col("b_u").alias("value"), "n")
    return mu.unionByName(items).unionByName(users)


def bias_score(pairs: DataFrame, model: BiasModel) -> DataFrame:
    """Adds the unclipped bias prediction ``base`` for each row's own user (unknown terms count 0)."""
    by = model.by
    with_mu = (pairs.join(F.broadcast(model.mu.select(*by, "mu")), by, "left") if by
               else pairs.withColumn("mu", model.mu.select("mu").scalar()))
    scored = (with_mu.join(broadcast_stored(model.items.select(*by, "product_id", "b_i")), [*by, "product_id"], "left")
              .join(model.users.select(*by, "user_id", "b_u"), [*by, "user_id"], "left"))
    base = F.coalesce(F.col("mu"), F.lit(0.0)) + F.coalesce(F.col("b_u"), F.lit(0.0)) + F.coalesce(
        F.col("b_i"), F.lit(0.0))
    return scored.withColumn("base", base).drop("mu", "b_i", "b_u")


def predict_bias(pairs: DataFrame, model: BiasModel, out: str = "prediction") -> DataFrame:
    """Clipped bias-only prediction for each row's own user."""
    return bias_score(pairs, model).withColumn(out, clip_rating(F.col("base"))).drop("base")


def anchor_bias_scores(model: BiasModel, anchor_user: int) -> DataFrame:
    """Per product: the clipped prediction for ``anchor_user`` (its b_u counts only if it was fitted)."""
    b_anchor = model.users.where(F.col("user_id") == F.lit(anchor_user)).select("b_u").scalar()
    mu = model.mu.select("mu").scalar()
    score = mu + F.coalesce(b_anchor, F.lit(0.0)) + F.col("b_i")
    return model.items.select("product_id", clip_rating(score).alias("estimate_score"))


def cold_start_scores(model: BiasModel) -> DataFrame:
    """Per product: the clipped prediction for a user the model has never seen (b_u = 0)."""
    mu = model.mu.select("mu").scalar()
    return model.items.select("product_id", clip_rating(mu + F.col("b_i")).alias("estimate_score"))


def fit_bias_iterative(triples: DataFrame, sweeps: int = 10, item_reg: float = ITEM_SHRINKAGE,
                       user_reg: float = USER_SHRINKAGE) -> DataFrame:
    """Alternating regularized least-squares sweeps of item then user biases, from all zeros.

    The residuals and every sweep's user terms are stored bucketed by user
    id, so the join with the user terms and the per-user sums run without a
    shuffle; only the per-product partial sums move. Each sweep's terms are
    stored, which keeps the plan from growing with the number of sweeps.
    """
    mu = triples.select(F.avg("rating")).scalar()
    resid = store_bucketed(triples.select("user_id", "product_id", (F.col("rating") - mu).alias("resid")),
                           "user_id", "residuals")
    users = None
    items = None
    for _ in range(sweeps):
        with_users = (resid.withColumn("b_u", F.lit(0.0)) if users is None
                      else resid.join(users, "user_id", "left"))
        items = materialize(with_users.groupBy("product_id").agg(
            (F.sum(F.col("resid") - F.coalesce(F.col("b_u"), F.lit(0.0)))
             / (F.count(F.lit(1)) + F.lit(item_reg))).alias("b_i")), "item-biases")
        users = store_bucketed(resid.join(items, "product_id").groupBy("user_id").agg(
            (F.sum(F.col("resid") - F.col("b_i")) / (F.count(F.lit(1)) + F.lit(user_reg))).alias("b_u")),
            "user_id", "user-biases")
    return (items.select(F.lit("product").alias("term"), F.col("product_id").alias("id"), F.col("b_i").alias("value"))
            .unionByName(users.select(F.lit("user").alias("term"), F.col("user_id").alias("id"),
                                      F.col("b_u").alias("value"))))


def with_folds(triples: DataFrame, folds: int = FOLDS) -> DataFrame:
    return triples.withColumn("fold", fold_of("user_id", "product_id", folds))


def error_metrics(predictions: DataFrame, by: list[str], prediction: str = "prediction") -> DataFrame:
    """Count, RMSE and MAE of ``prediction`` against ``rating`` per group, in one pass."""
    err = F.col(prediction) - F.col("rating")
    return predictions.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(err * err)).alias("rmse"),
                                        F.avg(F.abs(err)).alias("mae"))


def cross_validate_bias(triples: DataFrame, folds: int = FOLDS, item_reg: float = ITEM_SHRINKAGE,
                        user_reg: float = USER_SHRINKAGE) -> DataFrame:
    """Per fold: fit on the other folds, predict the fold for its own users, report RMSE and MAE.

    All fold models come from one set of per-fold sums instead of copying
    each triple into the four models it trains: the fold means from the
    totals minus the fold, one row per product holding its bias in every
    model, and one row per user holding its sums for every model. A term
    unknown to a model's training folds is NULL and counts 0.
    """
    t = with_folds(triples.select("user_id", "product_id", "rating"), folds)
    r, g = F.col("rating"), F.col("fold")
    trains = [g != f for f in range(folds)]
    # Fold means, one scalar struct (computed once): mean rating outside each fold.
    mus = t.agg(F.struct(*[F.try_divide(F.sum(F.when(tr, r)), F.count_if(tr)).alias(f"m{f}")
                           for f, tr in enumerate(trains)])).scalar()
    mu = [mus[f"m{f}"] for f in range(folds)]
    items = t.groupBy("product_id").agg(*[
        F.try_divide(F.sum(F.when(tr, r)) - mu[f] * F.count_if(tr),
                     F.when(F.count_if(tr) > 0, F.count_if(tr) + F.lit(item_reg))).alias(f"b_i{f}")
        for f, tr in enumerate(trains)])
    item_terms = F.array(*[F.col(f"b_i{f}") for f in range(folds)])
    with_items = t.join(items, "product_id")
    users = with_items.groupBy("user_id").agg(*[
        F.try_divide(F.sum(F.when(tr, r - mu[f] - F.col(f"b_i{f}"))),
                     F.when(F.count_if(tr) > 0, F.count_if(tr) + F.lit(user_reg))).alias(f"b_u{f}")
        for f, tr in enumerate(trains)])
    user_terms = F.array(*[F.col(f"b_u{f}") for f in range(folds)])
    own = g + 1
    base = (F.coalesce(F.element_at(F.array(*mu), own), F.lit(0.0))
            + F.coalesce(F.element_at(user_terms, own), F.lit(0.0))
            + F.coalesce(F.element_at(item_terms, own), F.lit(0.0)))
    preds = with_items.join(users, "user_id").select("fold", "rating", clip_rating(base).alias("prediction"))
    return error_metrics(preds, ["fold"]).select("fold", F.col("n").alias("n_test"), "rmse", "mae")


def dot(a: Column, b: Column) -> Column:
    """Dot product of two numeric arrays; NULL when either is NULL."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")),
                       F.lit(0.0), lambda acc, v: acc + v)
