"""Segments of users with similar shopping behaviour, and the place of new users in them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketrec.operators.history import USER_FEATURE_COLUMNS
from basketrec.session import materialize

SEGMENTS = 5
# One clustering starts from each seed; that with the least squared distances is kept.
SEEDS = (1, 2, 3)


@dataclass(frozen=True)
class Segments:
    """Mean and deviation of every user feature, and each segment's mean of the scaled features, largest segment first."""

    scaling: dict[str, tuple[float, float]]
    means: list[list[float]]

    def scaled(self) -> Column:
        """The scaled features of a row as an array; NULLs and features without deviation are 0."""
        return F.array(*[F.coalesce((F.col(name).cast("double") - mean) / deviation, F.lit(0.0)) if deviation else F.lit(0.0)
                         for name, (mean, deviation) in self.scaling.items()])

    def distance(self, segment: int) -> Column:
        """Euclidean distance of the array column ``scaled`` from a segment's mean, segments counted from 1."""
        return F.sqrt(sum(((F.col("scaled")[i] - mean) ** 2 for i, mean in enumerate(self.means[segment - 1])), F.lit(0.0)))

    def write(self, spark: SparkSession, path: str) -> None:
        """Store both as a table of one row per feature."""
        rows = [(i, name, *self.scaling[name], [mean[i] for mean in self.means]) for i, name in enumerate(self.scaling)]
        spark.createDataFrame(rows, "place int, feature string, mean double, deviation double, segment_means array<double>"
                              ).coalesce(1).write.parquet(path)

    @staticmethod
    def read(spark: SparkSession, path: str) -> Segments:
        rows = spark.read.parquet(path).orderBy("place").collect()
        return Segments({row["feature"]: (row["mean"], row["deviation"]) for row in rows},
                        [list(means) for means in zip(*[row["segment_means"] for row in rows])])


def feature_scaling(users: DataFrame) -> dict[str, tuple[float, float]]:
    """Mean and population standard deviation of each user feature over its non-NULL values (0 without any)."""
    row = users.agg(*[f(F.col(name).cast("double")).alias(f"{f.__name__}_{name}")
                      for name in USER_FEATURE_COLUMNS for f in (F.avg, F.stddev_pop)]).first()
    return {name: (row[f"avg_{name}"] or 0.0, row[f"stddev_pop_{name}"] or 0.0) for name in USER_FEATURE_COLUMNS}


def segment_users(users: DataFrame, k: int = SEGMENTS) -> tuple[DataFrame, Segments]:
    """``(user_id, segment, distance)`` of every user, and what it takes to place new ones.

    Segment 1 has the most users. ``distance`` is that from the mean of the
    segment's users. Fewer different users than ``k`` give fewer segments.
    ``users`` is read twice, so pass a stored table.
    """
    scaling = feature_scaling(users)
    scaled = materialize(users.select("user_id", Segments(scaling, []).scaled().alias("scaled")), "scaled-users")
    if scaled.isEmpty():
        return scaled.select("user_id", F.lit(0).alias("segment"), F.lit(0.0).alias("distance")), Segments(scaling, [])
    vectors = scaled.select("*", array_to_vector("scaled").alias("features"))
    models = [KMeans(predictionCol="cluster", k=k, seed=seed, maxIter=50).fit(vectors) for seed in SEEDS]
    best = min(models, key=lambda model: model.summary.trainingCost)
    placed = materialize(best.transform(vectors).drop("features"), "clustered-users")
    sizes = placed.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n"), F.array(*[F.avg(F.col("scaled")[i]) for i in range(len(scaling))]).alias("means"))
    clusters = sorted(sizes.collect(), key=lambda row: (-row["n"], row["cluster"]))  # k rows at most
    segments = Segments(scaling, [row["means"] for row in clusters])
    segment, distance = F.lit(None).cast("int"), F.lit(None).cast("double")
    for number, row in enumerate(clusters, 1):
        here = F.col("cluster") == row["cluster"]
        segment = F.when(here, F.lit(number)).otherwise(segment)
        distance = F.when(here, segments.distance(number)).otherwise(distance)
    return placed.select("user_id", segment.alias("segment"), distance.alias("distance")), segments


def place_users(users: DataFrame, segments: Segments) -> DataFrame:
    """``(user_id, segment, distance)`` of users given by their features: the segment with the nearest mean."""
    near = F.array_min(F.array(*[F.struct(segments.distance(number).alias("distance"), F.lit(number).alias("segment"))
                                 for number in range(1, len(segments.means) + 1)]))
    return (users.select("user_id", segments.scaled().alias("scaled")).select("user_id", near.alias("near"))
            .select("user_id", "near.segment", "near.distance"))
