"""Course recommendations from a low-rank factorisation of watched percentages.

A rating is 100 × the share of a course's chapters a user has seen. The
factorisation is explicit-feedback ALS (rank 10, regularisation 0.1, ten
iterations), which trains on blocks of users and courses spread over the
cluster; recommending scores user blocks against course blocks, so no
pairwise join is formed.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlens.functions.numbers import scale
from learnlens.ml.evaluation import regression_metrics
from learnlens.ml.features import dense_index, fits_int, split_dataset
from learnlens.operators.aggregates import pivot_sum
from learnlens.plans.engagement import catalog_pairs, user_progress
from learnlens.sources.tables import load_table

RANK = 10
REG = 0.1
ITERATIONS = 10
SEED = 42


def ratings(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """(user_id, course_id, rating) with rating = 100 × share of the course seen."""
    return user_progress(views, chapters).select(
        "user_id", "course_id", scale("share", 100).alias("rating"))


def with_items(rated: DataFrame) -> DataFrame:
    """Ratings with the item ids that the model knows the courses by."""
    return rated.withColumn("item", -F.col("course_id"))


def fit_als(rated: DataFrame, seed: int = SEED, cold_start: str = "nan",
            user_col: str = "user_id"):
    """Explicit ALS on ids within 32 bits (see ``recommendations`` for wider ids).

    Spark's top-n keeps the largest item ids of equal ratings, so courses are fitted
    under their negated ids (``with_items``)."""
    return ALS(rank=RANK, maxIter=ITERATIONS, regParam=REG, userCol=user_col,
               itemCol="item", ratingCol="rating", implicitPrefs=False, seed=seed,
               coldStartStrategy=cold_start).fit(with_items(rated))


def recommend(model, n: int = 5, user_col: str = "user_id") -> DataFrame:
    """Best n courses of every user, ranked 1..n by predicted rating, ties by course id."""
    recs = model.recommendForAllUsers(n)
    ordered = F.transform(
        F.sort_array(F.transform("recommendations", lambda r: F.struct(
            (-r["rating"]).alias("neg"), (-r["item"]).alias("course_id"),
            r["rating"].alias("rating")))),
        lambda r: F.struct(r["course_id"].alias("course_id"), r["rating"].alias("rating")))
    return (recs.select(F.col(user_col).cast("bigint").alias("user_id"),
                        F.posexplode(ordered).alias("pos", "rec"))
            .select("user_id", (F.col("pos") + 1).cast("int").alias("rank"),
                    F.col("rec.course_id").cast("int").alias("course_id"),
                    F.col("rec.rating").cast("double").alias("prediction")))


def _int_users(rated: DataFrame) -> tuple[DataFrame, DataFrame | None, str]:
    """Ratings keyed by 32-bit user numbers: the ids themselves when they fit,
    else a dense numbering (returned as the second item) of the user ids."""
    if fits_int(rated, ["user_id", "course_id"]):
        return rated, None, "user_id"
    users = dense_index(rated, "user_id", "user_index")
    return rated.join(users, "user_id").drop("user_id"), users, "user_index"


def recommendations(views: DataFrame, chapters: DataFrame, n: int = 5,
                    seed: int = SEED) -> DataFrame:
    """Top-n courses of every rated user.

    ALS needs 32-bit ids; when user ids do not fit, users are numbered
    densely for the fit and mapped back afterwards.
    """
    rated = ratings(views, chapters).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        numbered, users, user_col = _int_users(rated)
        model = fit_als(numbered, seed, user_col=user_col)
    finally:
        rated.unpersist()
    recs = recommend(model, n, user_col)
    if users is None:
        return recs
    return (recs.withColumnRenamed("user_id", "user_index")
            .join(users.withColumn("user_index", F.col("user_index").cast("bigint")), "user_index")
            .select("user_id", "rank", "course_id", "prediction"))


def with_history(recs: DataFrame, rated: DataFrame) -> DataFrame:
    """Recommendations beside each user's watched courses (course, rating), by course."""
    history = rated.groupBy("user_id").agg(F.sort_array(F.collect_list(
        F.struct("course_id", "rating"))).alias("history"))
    return recs.join(history, "user_id", "left")


def holdout_score(views: DataFrame, chapters: DataFrame, seed: int = SEED) -> DataFrame:
    """Fit on 90% of ratings, predict the rest where user and course were seen; RMSE."""
    rated = ratings(views, chapters).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train, test = split_dataset(rated, 0.1, seed, ["user_id", "course_id"])
        _, users, user_col = _int_users(rated)
        if users is not None:
            train, test = (part.join(users, "user_id").drop("user_id") for part in (train, test))
        model = fit_als(train, seed, cold_start="drop", user_col=user_col)
        m = regression_metrics(model.transform(with_items(test)), "rating").first()
        row = (train.count(), test.count(), m["rows"], m["rmse"])
    finally:
        rated.unpersist()
    return views.sparkSession.createDataFrame(
        [row], "training_rows bigint, holdout_rows bigint, scored_rows bigint, rmse double")


def rating_matrix(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """User × course matrix of the share watched, one column per catalog course.

    Column names are the course ids; a course the user has not watched is
    null. The columns come from the catalog, so no extra pass over the views is
    needed to find them.
    """
    courses = catalog_pairs(chapters).select("course_id").distinct()
    ids = sorted(r.course_id for r in courses.collect())
    # One share per (user, course), so the sum of a cell is that share.
    return pivot_sum(user_progress(views, chapters), "user_id", "course_id", "share", ids)


# Bound queries ---------------------------------------------------------------

def _inputs(spark, tables_dir):
    return (load_table(spark, tables_dir, "chapter_views", ["user_id", "chapter_id"]),
            load_table(spark, tables_dir, "chapters", ["chapter_id", "course_id"]))


def course_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recommendations(*_inputs(spark, tables_dir))


def course_recommendations_with_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    views, chapters = _inputs(spark, tables_dir)
    return with_history(recommendations(views, chapters), ratings(views, chapters))


def course_recommendation_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    return holdout_score(*_inputs(spark, tables_dir))


def course_rating_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rating_matrix(*_inputs(spark, tables_dir))
