"""How likely each product a user has bought is in the user's next order.

A logistic regression learns from the orders held back as ``train``. Users
are dealt into folds, and the users of a fold are scored by the model fitted
on the other folds, so nobody is scored by a model that has seen their order. Users whose next order is unknown are
scored by the model of their fold too.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

USER_FOLDS = 3
REGULARIZATION = 1e-4


def user_fold(user_id: str = "user_id") -> Column:
    return F.pmod(F.xxhash64(user_id), F.lit(USER_FOLDS)).cast("int")


def held_back_targets(orders: DataFrame) -> DataFrame:
    """``(user_id, target)``: 'train' for users with a train order, 'test' for others with a test order."""
    held = orders.where(F.col("eval_set").isin("train", "test"))
    return held.groupBy("user_id").agg(F.max("eval_set").alias("target"))  # 'train' is the greater text


def labelled_candidates(features: DataFrame, orders: DataFrame, order_product: DataFrame) -> DataFrame:
    """Feature rows of users with a held-back order, with ``target`` and, for train orders, ``bought`` (1 or 0).

    The products of a user's train orders come in one row, so the feature rows,
    which lie by user, meet one small table and stay where they are.
    """
    ordered = (orders.where(F.col("eval_set") == "train").select("order_id", "user_id").distinct()
               .join(order_product.select("order_id", "product_id"), "order_id")
               .groupBy("user_id").agg(F.collect_set("product_id").alias("ordered")))
    targets = held_back_targets(orders).join(ordered, "user_id", "left")
    rows = features.where(F.col("product_id").isNotNull()).join(targets, "user_id")
    found = F.coalesce(F.array_contains("ordered", F.col("product_id")), F.lit(False)).cast("int")
    return rows.withColumn("bought", F.when(F.col("target") == "train", found)).drop("ordered")


def predictors() -> dict[str, Column]:
    """What the model sees of a feature row: how often, how recently and how regularly the product was bought."""
    def per(count: str | Column, total: str | Column) -> Column:
        return F.coalesce(F.try_divide(F.col(count) if isinstance(count, str) else count,
                                       F.col(total) if isinstance(total, str) else total), F.lit(0.0)).cast("double")

    bought = F.col("total_orders_by_userprod")
    since_first = F.greatest(F.col("max_order_number") - F.col("min_ordernumber_byuserprod"), F.lit(1))
    since_last = F.greatest(F.col("max_order_number") - F.col("max_ordernumber_byuserprod"), F.lit(1))
    rate = per(bought, since_first)
    return {
        "times": F.log1p(bought), "rate": rate, "log_rate": F.log(rate + 0.01), "share": per(bought, "max_order_number"),
        "since_last": F.log(since_last), "since_last_share": per(since_last, "max_order_number"),
        "overdue": F.log1p(rate * since_last), "orders": F.log1p("max_order_number"),
        "position": F.log1p(F.coalesce("avg_addtocart_byuserprod", F.lit(0.0))),
        "basket": F.log1p(per("total_products_by_userid", "max_order_number")),
        "user_reorders": F.coalesce("user_reorder_ratio", F.lit(0.0)),
        "gap": F.coalesce("avg_days_since_prior_order", F.lit(0.0)),
        "product_reorders": per("total_reordered", "total_products_by_productid"),
        "repeat_buyers": per("product_seq_time_2", "product_seq_time_1"),
        "popularity": F.log1p(F.coalesce("total_products_by_productid", F.lit(0))),
    }


def fit_next_order_models(candidates: DataFrame) -> list[PipelineModel | float]:
    """One model per fold of users, fitted on the train rows of all other folds.

    Where those rows hold no or only bought products, the model is their constant share.
    """
    names = list(predictors())
    learning = Pipeline(stages=[
        VectorAssembler(inputCols=names, outputCol="predictors"),
        LogisticRegression(featuresCol="predictors", labelCol="bought", regParam=REGULARIZATION, maxIter=100)])
    rows = candidates.where("target = 'train'").select("fold", F.col("bought").cast("double").alias("bought"), *names)
    shares = {row["fold"]: (row["n"], row["k"]) for row in
              rows.groupBy("fold").agg(F.count(F.lit(1)).alias("n"), F.sum("bought").alias("k")).collect()}
    models = []
    for fold in range(USER_FOLDS):
        n, k = (sum(values[i] for f, values in shares.items() if f != fold) for i in (0, 1))
        models.append(learning.fit(rows.where(F.col("fold") != fold)) if 0 < k < n else k / n if n else 0.5)
    return models


def with_predictors(candidates: DataFrame) -> DataFrame:
    """The candidates' ids, target and label with the user's fold and the model's predictors."""
    return candidates.select("user_id", "product_id", "target", "bought", user_fold().alias("fold"),
                             *[column.cast("double").alias(name) for name, column in predictors().items()])


def score_next_order(candidates: DataFrame, models: list[PipelineModel | float]) -> DataFrame:
    """``(user_id, product_id, target, bought, probability)``, each user scored by the model of their fold."""
    columns = ["user_id", "product_id", "target", "bought"]
    scored = None
    for fold, model in enumerate(models):
        rows = candidates.where(F.col("fold") == fold)
        if isinstance(model, float):
            part = rows.select(*columns, F.lit(model).alias("probability"))
        else:
            part = model.transform(rows).select(*columns, vector_to_array("probability")[1].alias("probability"))
        scored = part if scored is None else scored.unionByName(part)
    return scored
