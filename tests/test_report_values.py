import pytest
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from learnlens.ml.evaluation import cluster_profile, cluster_quality
from learnlens.ml.features import split_dataset
from learnlens.plans import gym, houses, recommendations
from learnlens.sources.tables import load_table


def test_cluster_quality_of_four_points(spark):
    points = [(0, 0.0, 0.0), (0, 0.0, 2.0), (1, 10.0, 0.0), (1, 10.0, 2.0)]
    sweep = spark.createDataFrame([(2, i, c, Vectors.dense(x, y)) for i, (c, x, y) in enumerate(points)],
                                  ["k", "competitor_id", "cluster", "features"])
    row, = cluster_quality(sweep, ["k"], prediction="cluster").collect()
    assert row["sizes"] == [2, 2] and row["sse"] == pytest.approx(4.0)
    # Squared distances: 4 within the cluster, (100 + 104) / 2 to the other one.
    assert row["silhouette"] == pytest.approx((102 - 4) / 102)
    profile = cluster_profile(sweep, ["k"], prediction="cluster").orderBy("cluster").collect()
    assert [(r["size"], r["centre"]) for r in profile] == [(2, [0.0, 1.0]), (2, [10.0, 1.0])]


def test_cluster_quality_matches_the_evaluator(spark, sf001):
    sweep = gym.cluster_sweep(load_table(spark, sf001, "gym_competitors"), ks=[2, 5]).persist()
    alone = spark.createDataFrame([(9, 1, 0, Vectors.dense(1.0)), (9, 2, 1, Vectors.dense(1.0)),
                                   (9, 3, 1, Vectors.dense(1.0)), (9, 4, 1, Vectors.dense(8.0))],
                                  ["k", "competitor_id", "cluster", "features"])
    for rows, ks in ((sweep, [2, 5]), (alone, [9])):
        got = {r.k: r for r in cluster_quality(rows, ["k"], prediction="cluster").collect()}
        for k in ks:
            part = rows.where(F.col("k") == k)
            want = ClusteringEvaluator(predictionCol="cluster").evaluate(part)
            assert got[k].silhouette == pytest.approx(want, abs=1e-9)
            assert got[k].sizes == sorted(r["count"] for r in part.groupBy("cluster").count().collect())


def test_elastic_net_reports_its_own_fit(spark, sf001):
    sales = load_table(spark, sf001, "house_sales")
    rows = {r.dataset: r for r in houses.elastic_net_fit(sales).collect()}
    frame = houses.model_frame(sales).where("sqft_above_percentage is not null")
    assert rows["training"]["rows"] + rows["holdout"]["rows"] == frame.count()
    train, _ = split_dataset(frame, houses.HOLDOUT, houses.SEED, houses.KEY)
    spread = train.agg(F.stddev_pop("label")).first()[0]
    r = rows["training"]
    assert (r.reg_param, r.elastic_net_param, r.max_iter) == (0.3, 0.8, 10)
    assert 0.5 < r.r2 < 1 and r.rmse == pytest.approx(spread * (1 - r.r2) ** 0.5)
    assert 0.3 < rows["holdout"].r2 < 1


def test_rating_matrix_cells(spark):
    chapters = spark.createDataFrame([(1, 1), (2, 1), (3, 7), (4, 9)], "chapter_id int, course_id int")
    views = spark.createDataFrame([(5, 1), (5, 1), (6, 3), (6, 1), (6, 2)], "user_id bigint, chapter_id int")
    matrix = recommendations.rating_matrix(views, chapters)
    assert matrix.columns == ["user_id", "1", "7", "9"]
    assert sorted(map(tuple, matrix.collect())) == [(5, 0.5, None, None), (6, 1.0, 1.0, None)]
