"""Model metrics, each computed in one aggregate over the scored rows."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def regression_metrics(scored: DataFrame, label: str = "label",
                       prediction: str = "prediction") -> DataFrame:
    """rows, R² (1 − SSE/SST) and RMSE, as Spark's regression evaluator defines them."""
    y, p = F.col(label).cast("double"), F.col(prediction).cast("double")
    agg = scored.agg(F.count(F.lit(1)).alias("rows"), F.sum((y - p) * (y - p)).alias("_sse"),
                     F.var_pop(y).alias("_var"))
    return agg.select(
        "rows",
        (F.lit(1.0) - F.try_divide(F.col("_sse"), F.col("_var") * F.col("rows"))).alias("r2"),
        F.sqrt(F.try_divide(F.col("_sse"), F.col("rows").cast("double"))).alias("rmse"))


def confusion_counts(scored: DataFrame, label: str = "label",
                     prediction: str = "prediction") -> DataFrame:
    """tp, fp, tn, fn of a 0/1 classifier, positive = 1, in one row."""
    y, p = F.col(label).cast("double"), F.col(prediction).cast("double")

    def count(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    return scored.agg(count((y == 1) & (p == 1)).alias("tp"), count((y == 0) & (p == 1)).alias("fp"),
                      count((y == 0) & (p == 0)).alias("tn"), count((y == 1) & (p == 0)).alias("fn"))


def classification_metrics(scored: DataFrame, label: str = "label",
                           prediction: str = "prediction") -> DataFrame:
    """Confusion counts with accuracy, precision and recall; a rate is null on a 0 denominator."""
    c = confusion_counts(scored, label, prediction)
    tp, fp, tn, fn = (F.col(x).cast("double") for x in ("tp", "fp", "tn", "fn"))
    return c.select("tp", "fp", "tn", "fn",
                    F.try_divide(tp + tn, tp + fp + tn + fn).alias("accuracy"),
                    F.try_divide(tp, tp + fp).alias("precision"),
                    F.try_divide(tp, tp + fn).alias("recall"))


def accuracy(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Hold-out rows and the share predicted correctly."""
    hit = (F.col(label).cast("double") == F.col(prediction).cast("double")).cast("double")
    return scored.agg(F.count(F.lit(1)).alias("holdout_rows"), F.avg(hit).alias("accuracy"))


def cluster_profile(assigned: DataFrame, group: list[str], features: str = "features",
                    prediction: str = "prediction") -> DataFrame:
    """Size and mean point of every cluster."""
    return assigned.groupBy(*group, prediction).agg(
        F.count(F.lit(1)).alias("size"),
        vector_to_array(Summarizer.mean(F.col(features))).alias("centre"))


def cluster_quality(assigned: DataFrame, group: list[str], features: str = "features",
                    prediction: str = "prediction") -> DataFrame:
    """Per group: ascending cluster sizes, the sum of squared distances to cluster means
    (``sse``) and the mean ``silhouette`` under squared Euclidean distance.

    A point's mean distance to a cluster follows from the cluster's size, sum of points and
    sum of squared norms. One aggregate yields these, one row per cluster, and a second
    one scores the points of all groups. A point alone in its cluster scores 0.
    """
    def dot(a, b):
        return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, v: total + v)

    points = assigned.select(*group, prediction, F.col(features).alias("_v"), vector_to_array(F.col(features)).alias("_x"))
    points = points.withColumn("_norm", dot(F.col("_x"), F.col("_x")))
    clusters = points.groupBy(*group, prediction).agg(
        F.count(F.lit(1)).alias("size"), vector_to_array(Summarizer.sum(F.col("_v"))).alias("sum"),
        F.sum("_norm").alias("norms"))
    clusters = clusters.groupBy(*group).agg(F.collect_list(F.struct(prediction, "size", "sum", "norms")).alias("_all"))

    def distance(cluster):
        return F.col("_norm") + (cluster["norms"] - 2 * dot(F.col("_x"), cluster["sum"])) / cluster["size"]

    own = F.filter("_all", lambda c: c[prediction] == F.col(prediction))[0]
    others = F.filter("_all", lambda c: c[prediction] != F.col(prediction))
    inside = F.greatest(distance(F.col("_own")) * F.col("_own.size") / (F.col("_own.size") - 1), F.lit(0.0))
    outside = F.array_min(F.transform(others, distance))
    score = F.when(F.col("_own.size") == 1, 0.0).otherwise(
        F.try_divide(F.col("_out") - F.col("_in"), F.greatest("_out", "_in")))
    away = F.aggregate(F.zip_with("_x", F.col("_own.sum"), lambda x, y: (x - y / F.col("_own.size")) ** 2),
                       F.lit(0.0), lambda total, v: total + v)
    scored = (points.join(F.broadcast(clusters), group).withColumn("_own", own)
              .withColumns({"_in": F.when(F.col("_own.size") > 1, inside), "_out": outside}))
    sizes = F.sort_array(F.transform(F.first("_all"), lambda c: c["size"]))
    return scored.groupBy(*group).agg(sizes.alias("sizes"), F.sum(away).alias("sse"),
                                      F.avg(F.coalesce(score, F.lit(0.0))).alias("silhouette"))
