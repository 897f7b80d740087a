"""Gym competitors: a least-squares model of repetitions and a k-means sweep.

Gender is one-hot encoded (most frequent value first, the last value as the
all-zero baseline) ahead of age, height and weight. The sweep clusters the
same points plus repetitions, unscaled, for each k, on one persisted copy of
the features.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlens.ml.evaluation import cluster_quality
from learnlens.ml.features import CategoryVectors, as_array, feature_names
from learnlens.ml.tuning import in_parallel
from learnlens.sources.tables import load_table

NUMERIC = ["age", "height", "weight"]
SWEEP_KS = range(2, 9)


def usable_competitors(gym: DataFrame) -> DataFrame:
    """Rows with gender, age, height, weight and repetitions all present."""
    cols = ["gender", *NUMERIC, "no_of_reps"]
    cond = None
    for c in cols:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return gym.where(cond)


def feature_vectors(gym: DataFrame, with_reps: bool = False) -> DataFrame:
    """competitor_id, features (one-hot gender, age, height, weight[, reps]) and label."""
    usable = usable_competitors(gym).withColumn("label", F.col("no_of_reps").cast("double"))
    after = [*NUMERIC, *(["no_of_reps"] if with_reps else [])]
    model = CategoryVectors(["gender"], [], after).fit(usable)
    return model.transform(usable).select("competitor_id", "features", "label")


def repetitions_model(gym: DataFrame):
    """Ordinary least squares (intercept, no penalty) on all usable rows."""
    vectors = feature_vectors(gym)
    model = LinearRegression(regParam=0.0, solver="normal", fitIntercept=True).fit(vectors)
    return model, vectors


def repetitions_predictions(gym: DataFrame) -> DataFrame:
    model, vectors = repetitions_model(gym)
    return model.transform(vectors).select("competitor_id", "label", "prediction")


def repetitions_coefficients(gym: DataFrame) -> DataFrame:
    """Intercept and one coefficient per feature slot, in feature order."""
    model, vectors = repetitions_model(gym)
    names = feature_names(vectors)
    terms = [("intercept", float(model.intercept))] + [
        (names[i] if i < len(names) else f"feature_{i}", float(v))
        for i, v in enumerate(model.coefficients.toArray())]
    return vectors.sparkSession.createDataFrame(terms, "term string, value double")


# Far beyond what k-means needs: fits end when the centres stop moving.
MAX_ITERATIONS = 1_000_000


def cluster_sweep(gym: DataFrame, ks=SWEEP_KS, seed: int = 1, parallelism: int = 8) -> DataFrame:
    """(k, competitor_id, cluster, features) for every k, each from its own k-means fit.

    Fits run until the centres stop moving, so every point ends assigned to
    its nearest cluster mean; up to ``parallelism`` fits run at once on one
    persisted copy of the points.
    """
    points = feature_vectors(gym, with_reps=True).select("competitor_id", "features")
    points = points.persist(StorageLevel.MEMORY_AND_DISK)

    def fit(k):
        return k, KMeans(k=k, seed=seed, maxIter=MAX_ITERATIONS, tol=1e-9).fit(points)

    try:
        models = in_parallel(fit, list(ks), parallelism)
    finally:
        points.unpersist()
    assigned = points
    for k, model in models:
        assigned = model.setPredictionCol(f"_cluster_{k}").transform(assigned)
    clusters = F.explode(F.array(*(F.struct(
        F.lit(k).alias("k"), F.col(f"_cluster_{k}").cast("int").alias("cluster")) for k, _ in models)))
    return (assigned.select("competitor_id", "features", clusters.alias("_c"))
            .select("_c.k", "competitor_id", "_c.cluster", "features"))


# Bound queries ---------------------------------------------------------------

def _gym(spark, tables_dir):
    return load_table(spark, tables_dir, "gym_competitors")


def gym_feature_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feature_vectors(_gym(spark, tables_dir)).select("competitor_id", as_array(), "label")


def gym_repetitions_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repetitions_predictions(_gym(spark, tables_dir))


def gym_repetitions_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repetitions_coefficients(_gym(spark, tables_dir))


def gym_cluster_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cluster_sweep(_gym(spark, tables_dir)).select("k", "competitor_id", "cluster")


def gym_cluster_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cluster_quality(cluster_sweep(_gym(spark, tables_dir)), ["k"], prediction="cluster")


# The same result in SQL over tables registered under their names.

FEATURE_VECTORS_SQL = """
WITH usable AS (SELECT * FROM gym_competitors WHERE gender IS NOT NULL AND age IS NOT NULL
                AND height IS NOT NULL AND weight IS NOT NULL AND no_of_reps IS NOT NULL),
idx AS (SELECT gender, row_number() OVER (ORDER BY count(*) DESC, gender) - 1 AS i,
               count(*) OVER () AS n
        FROM usable GROUP BY gender)
SELECT u.competitor_id,
       list_concat(list_transform(range(CAST(x.n - 1 AS BIGINT)),
                                  lambda s: CASE WHEN s = x.i THEN 1.0 ELSE 0.0 END),
                   [CAST(u.age AS DOUBLE), CAST(u.height AS DOUBLE), CAST(u.weight AS DOUBLE)])
         AS features,
       CAST(u.no_of_reps AS DOUBLE) AS label
FROM usable u JOIN idx x ON u.gender = x.gender
"""
