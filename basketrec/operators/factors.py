"""Biased matrix factorization: bias terms plus Spark ALS latent factors fitted on their residuals.

ALS has no bias terms and needs 32-bit ids, so the bias model is fitted
first, ALS learns ``p_u . q_i`` on ``r - (mu + b_u + b_i)``, and predictions
join the factor tables back by id. Ids outside the 32-bit range are mapped
through a dense index numbered over the sorted distinct ids.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketrec.functions.columns import clip_rating
from basketrec.operators.model import BiasModel, dot, fit_bias_model
from basketrec.operators.ordering import number_in_order
from basketrec.session import discard, materialize, remove_unused_shuffles


DEFAULT_RANK = 10
DEFAULT_ITERATIONS = 10
DEFAULT_REG = 0.1
DEFAULT_SEED = 42
# ALS keeps the shuffle files of so many iterations at most; without a limit, those of all iterations stay on disk.
KEPT_ITERATIONS = 2


@dataclass
class FactorModel:
    bias: BiasModel
    users: DataFrame   # user_id, factors array<double>
    items: DataFrame   # product_id, factors array<double>


def _dense_index(ids: DataFrame, column: str, index: str) -> DataFrame:
    """Distinct ids numbered 0..n-1 in id order, numbered distributed (no task sees every id)."""
    numbered = number_in_order(ids.select(column).distinct(), [F.col(column).asc()])
    return numbered.select(column, (F.col("position") - 1).cast("int").alias(index))


def dense_indexes(triples: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The stored 32-bit numbers of all users and of all products, for one or more fits."""
    return (materialize(_dense_index(triples, "user_id", "u"), "user-index"),
            materialize(_dense_index(triples, "product_id", "i"), "item-index"))


def fit_factor_model(triples: DataFrame, rank: int = DEFAULT_RANK, max_iter: int = DEFAULT_ITERATIONS,
                     reg: float = DEFAULT_REG, seed: int = DEFAULT_SEED, bias: BiasModel | None = None,
                     blocks: int | None = None, indexes: tuple[DataFrame, DataFrame] | None = None) -> FactorModel:
    """Fit bias terms, then seeded explicit ALS on the bias residuals.

    Several fits on parts of the same triples can share their ``bias`` and ``indexes``.

    ``blocks`` (user and item blocks of ALS) defaults to the cluster's
    default parallelism, so the factor updates spread over every executor
    instead of ALS's fixed ten blocks.
    """
    blocks = blocks or max(10, triples.sparkSession.sparkContext.defaultParallelism)
    bias = bias or fit_bias_model(triples)
    own_indexes = None if indexes else dense_indexes(triples)
    user_index, item_index = indexes or own_indexes
    # The biases go along with the ids' numbers, so the triples meet two tables, not four.
    users = user_index.join(bias.users.select("user_id", "b_u"), "user_id", "left")
    items = item_index.join(bias.items.select("product_id", "b_i"), "product_id", "left")
    residual = F.col("rating") - _base(F.col("mu"), F.col("b_u"), F.col("b_i"))
    train = materialize(triples.select("user_id", "product_id", "rating").withColumn("mu", bias.mu.select("mu").scalar())
                        .join(items, "product_id").join(users, "user_id")
                        .select("u", "i", residual.cast("float").alias("residual")), "residuals")
    als = ALS(rank=rank, maxIter=max_iter, regParam=reg, seed=seed, userCol="u", itemCol="i",
              ratingCol="residual", implicitPrefs=False, nonnegative=False, coldStartStrategy="nan",
              numUserBlocks=blocks, numItemBlocks=blocks, checkpointInterval=KEPT_ITERATIONS)
    fitted = als.fit(train)
    users = fitted.userFactors.select(F.col("id").alias("u"), F.col("features").cast("array<double>").alias("factors"))
    items = fitted.itemFactors.select(F.col("id").alias("i"), F.col("features").cast("array<double>").alias("factors"))
    model = FactorModel(bias, materialize(users.join(user_index, "u").select("user_id", "factors"), "user-factors"),
                        materialize(items.join(item_index, "i").select("product_id", "factors"), "item-factors"))
    for table in (train, *(own_indexes or ())):
        discard(table)
    # The fit's own data, several times the triples, is in use as long as these names refer to it.
    del als, fitted, users, items
    remove_unused_shuffles(triples.sparkSession)
    return model


def discard_factors(model: FactorModel) -> None:
    """Remove the stored factors of a model that is not used any more; its biases may serve other models."""
    discard(model.users)
    discard(model.items)


def _base(mu: Column, b_u: Column, b_i: Column) -> Column:
    """The bias prediction; unknown terms count 0."""
    return F.coalesce(mu, F.lit(0.0)) + F.coalesce(b_u, F.lit(0.0)) + F.coalesce(b_i, F.lit(0.0))


def predict_factor(pairs: DataFrame, model: FactorModel, out: str = "prediction") -> DataFrame:
    """Clipped ``mu + b_u + b_i + p_u . q_i`` for each row's own user; unknown parts count 0."""
    bias = model.bias
    # All terms of a user, and of a product, come in one row, so the pairs meet two tables, not four.
    users = bias.users.select("user_id", "b_u").join(model.users.select("user_id", F.col("factors").alias("pu")), "user_id", "full")
    items = bias.items.select("product_id", "b_i").join(model.items.select("product_id", F.col("factors").alias("qi")),
                                                        "product_id", "full")
    scored = (pairs.withColumn("mu", bias.mu.select("mu").scalar())
              .join(items, "product_id", "left").join(users, "user_id", "left"))
    total = _base(F.col("mu"), F.col("b_u"), F.col("b_i")) + F.coalesce(dot(F.col("pu"), F.col("qi")), F.lit(0.0))
    return scored.withColumn(out, clip_rating(total)).drop("mu", "b_u", "b_i", "pu", "qi")


def anchor_factor_scores(model: FactorModel, anchor_user: int) -> DataFrame:
    """Per fitted product: the clipped prediction as if ``anchor_user`` had bought it."""
    bias = model.bias
    b_anchor = bias.users.where(F.col("user_id") == F.lit(anchor_user)).select("b_u").scalar()
    # One user's factor vector (``rank`` numbers) is a model parameter, read once and inlined.
    row = model.users.where(F.col("user_id") == F.lit(anchor_user)).select("factors").first()
    p_anchor = (F.array(*[F.lit(float(v)) for v in row["factors"]]) if row is not None
                else F.lit(None).cast("array<double>"))
    mu = bias.mu.select("mu").scalar()
    items = bias.items.select("product_id", "b_i").join(model.items, "product_id", "left")
    score = (mu + F.coalesce(b_anchor, F.lit(0.0)) + F.col("b_i")
             + F.coalesce(dot(p_anchor, F.col("factors")), F.lit(0.0)))
    return items.select("product_id", clip_rating(score).alias("estimate_score"))
