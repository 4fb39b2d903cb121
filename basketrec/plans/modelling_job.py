"""The modelling job: newest complete feature snapshot to published top-three lists.

``recommend`` is the lazy plan (rate, fit, score, rank); ``run_modelling_job``
reads the newest complete snapshot of a feature store, runs it, and
publishes the lists under ``recommendations-yyyy-MM-dd-HH-mm-ss.json``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from basketrec.operators import factors as fm
from basketrec.operators import model as bm
from basketrec.operators import ranking
from basketrec.operators.ratings import rating_triples
from basketrec.plans.feature_job import read_snapshot
from basketrec.schemas import MODELLING_COLUMNS
from basketrec.session import materialize, path_exists
from basketrec.sources.published import RESULT_PREFIX, read_lists_document, write_lists_document


def fit(triples: DataFrame, factors: bool = True, **als):
    """Bias-only model, or bias terms plus ALS factors."""
    return fm.fit_factor_model(triples, **als) if factors else bm.fit_bias_model(triples)


def anchor_scores(model, anchor_user: int) -> DataFrame:
    if isinstance(model, fm.FactorModel):
        return fm.anchor_factor_scores(model, anchor_user)
    return bm.anchor_bias_scores(model, anchor_user)


def own_user_scores(triples: DataFrame, model) -> DataFrame:
    pairs = triples.select("user_id", "product_id", "rating")
    if isinstance(model, fm.FactorModel):
        return fm.predict_factor(pairs, model, "estimate_score")
    return bm.predict_bias(pairs, model, "estimate_score")


def score_candidates(triples: DataFrame, model, anchor_user: int | None) -> DataFrame:
    """Every triple with ``estimate_score``: as ``anchor_user`` bought it, or for its own user when None."""
    if anchor_user is None:
        return own_user_scores(triples, model)
    return ranking.score_by_product(triples, anchor_scores(model, anchor_user))


def recommend(features: DataFrame, anchor_user: int | None = ranking.ANCHOR_USER, factors: bool = True,
              k: int = ranking.TOP_K, **als) -> DataFrame:
    """Top-``k`` already-bought products per user, as (user_id text, products) lists."""
    # Every fit and score pass reads the triples again; store them once in the shared folder.
    triples = materialize(rating_triples(features), "rating-triples")
    model = fit(triples, factors, **als)
    scored = score_candidates(triples, model, anchor_user)
    return ranking.recommendation_lists(ranking.top_k_per_user(scored, k))


def run_modelling_job(spark: SparkSession, store_root: str, out_root: str, run_ts: dt.datetime | None = None,
                      anchor_user: int | None = ranking.ANCHOR_USER, factors: bool = True, **als) -> str:
    """Read the newest complete snapshot, recommend, publish; return the published document's path."""
    run_ts = run_ts or dt.datetime.now(dt.timezone.utc)
    features = read_snapshot(spark, store_root, columns=MODELLING_COLUMNS)
    lists = recommend(features, anchor_user, factors, **als)
    return write_lists_document(lists, out_root, run_ts)


def newest_published(spark: SparkSession, out_root: str) -> str:
    """Path of the newest finished publication under ``out_root`` (names carry the publish time).

    A publication without its completion marker is still being written, or failed.
    """
    jvm = spark.sparkContext._jvm
    base = jvm.org.apache.hadoop.fs.Path(out_root)
    fs = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in fs.listStatus(base)]
    names = sorted(n for n in names if n.startswith(RESULT_PREFIX) and n.endswith(".json"))
    for name in reversed(names):
        if path_exists(spark, f"{out_root.rstrip('/')}/{name}/_SUCCESS"):
            return f"{out_root.rstrip('/')}/{name}"
    raise FileNotFoundError(f"no published recommendations under {out_root}")


def read_newest_published(spark: SparkSession, out_root: str) -> DataFrame:
    return read_lists_document(spark, newest_published(spark, out_root))
