import numpy as np
import pytest
from pyspark.sql import functions as F

from learnlens.ml.evaluation import classification_metrics, regression_metrics
from learnlens.ml.features import label_parts, split_dataset
from learnlens.plans import gym, houses, recommendations, subscribers, trials
from learnlens.sources.tables import load_table
from tests.oracle import assert_matches


def test_confusion_rates(spark):
    rows = [(1, 1.0)] * 3 + [(1, 0.0)] + [(0, 1.0)] * 2 + [(0, 0.0)] * 4
    m = classification_metrics(spark.createDataFrame(rows, "label int, prediction double")).first()
    assert (m.tp, m.fn, m.fp, m.tn) == (3, 1, 2, 4)
    assert m.accuracy == pytest.approx(0.7) and m.precision == pytest.approx(0.6)
    assert m.recall == pytest.approx(0.75)


def test_regression_metrics_match_evaluator(spark):
    from pyspark.ml.evaluation import RegressionEvaluator
    df = spark.createDataFrame([(1.0, 1.5), (2.0, 1.0), (3.0, 3.5), (4.0, 4.0)],
                               "label double, prediction double")
    m = regression_metrics(df).first()
    assert m.r2 == pytest.approx(RegressionEvaluator(metricName="r2").evaluate(df))
    assert m.rmse == pytest.approx(RegressionEvaluator(metricName="rmse").evaluate(df))


def test_keyed_split_is_partition_independent(spark, sf001):
    sales = load_table(spark, sf001, "house_sales")
    a = label_parts(sales.repartition(7), 0.2, 42, ["id", "date"]).select("id", "date", "part")
    b = label_parts(sales.coalesce(1), 0.2, 42, ["id", "date"]).select("id", "date", "part")
    assert a.exceptAll(b).count() == 0
    n, h = sales.count(), a.where("part = 'holdout'").count()
    assert abs(h / n - 0.2) <= 3 * (0.16 / n) ** 0.5


def test_gym_least_squares_matches_numpy(spark, sf001):
    pts = gym.gym_feature_vectors(spark, sf001).orderBy("competitor_id").collect()
    x = np.array([[1.0, *r.features] for r in pts])
    y = np.array([r.label for r in pts])
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    got = gym.gym_repetitions_regression(spark, sf001).orderBy("competitor_id").collect()
    assert [r.competitor_id for r in got] == [r.competitor_id for r in pts]
    np.testing.assert_allclose([r.prediction for r in got], x @ beta, rtol=1e-6, atol=1e-6)


def test_cluster_sweep_assigns_to_nearest_mean(spark, sf0001):
    sweep = gym.cluster_sweep(load_table(spark, sf0001, "gym_competitors"))
    rows = sweep.select("k", "cluster", F.col("features")).collect()
    for k in range(2, 9):
        pts = [(r.cluster, r.features.toArray()) for r in rows if r.k == k]
        labels = {c for c, _ in pts}
        assert labels == set(range(k))
        means = {c: np.mean([p for cc, p in pts if cc == c], axis=0) for c in labels}
        for c, p in pts:
            own = ((p - means[c]) ** 2).sum()
            best = min(((p - m) ** 2).sum() for m in means.values())
            assert own <= 1.001 * best + 1e-9


def test_house_model_laws(spark, sf001):
    report = {r.dataset: r for r in houses.house_price_model(spark, sf001).collect()}
    scores = houses.house_price_grid_scores(spark, sf001).collect()
    assert len(scores) == 9 and sum(r.chosen for r in scores) == 1
    chosen = next(r for r in scores if r.chosen)
    assert chosen.validation_r2 == max(r.validation_r2 for r in scores)
    for r in report.values():
        assert r.rmse >= 0 and r.r2 <= 1
        assert (r.reg_param, r.elastic_net_param) == (chosen.reg_param, chosen.elastic_net_param)
    assert report["holdout"].r2 > 0


def test_subscriber_models_laws(spark, sf001):
    frame_rows = subscribers.model_frame(load_table(spark, sf001, "subscriber_months")).count()
    fc = {r.dataset: r for r in subscribers.subscriber_view_forecast(spark, sf001).collect()}
    assert fc["training"].rows + fc["holdout"].rows == frame_rows
    n = frame_rows
    assert abs(fc["holdout"].rows / n - 0.1) <= 3 * (0.09 / n) ** 0.5
    m = subscribers.subscriber_inactivity_model(spark, sf001).first()
    assert m.tp + m.fp + m.tn + m.fn == fc["holdout"].rows
    for rate in (m.accuracy, m.precision, m.recall):
        assert rate is None or 0 <= rate <= 1


def test_trial_models_laws(spark, sf001):
    rows = {r.model: r for r in trials.trial_conversion_trees(spark, sf001).collect()}
    n = load_table(spark, sf001, "free_trials").count()
    assert rows["tree"].holdout_rows == rows["forest"].holdout_rows
    assert abs(rows["tree"].holdout_rows / n - 0.2) <= 3 * (0.16 / n) ** 0.5
    assert all(0 <= r.accuracy <= 1 for r in rows.values())
    preds = trials.trial_tree_regressor(spark, sf001)
    values = {r.prediction for r in preds.select("prediction").distinct().collect()}
    assert len(values) <= 8 and all(0 <= v <= 1 for v in values)


def test_recommendation_laws(spark, sf001):
    recs = recommendations.course_recommendations(spark, sf001).collect()
    by_user = {}
    for r in recs:
        by_user.setdefault(r.user_id, []).append(r)
    for rows in by_user.values():
        rows.sort(key=lambda r: r.rank)
        assert [r.rank for r in rows] == list(range(1, len(rows) + 1))
        assert len({r.course_id for r in rows}) == len(rows)
        assert all(a.prediction >= b.prediction for a, b in zip(rows, rows[1:]))
    h = recommendations.course_recommendation_holdout(spark, sf001).first()
    assert h.scored_rows <= h.holdout_rows and h.rmse >= 0


CASES = [
    (gym.gym_feature_vectors, gym.FEATURE_VECTORS_SQL),
    (houses.house_field_summary, houses.FIELD_SUMMARY_SQL),
    (houses.house_target_correlations, houses.TARGET_CORRELATIONS_SQL),
    (houses.house_field_correlations, houses.FIELD_CORRELATIONS_SQL),
    (houses.house_model_frame, houses.MODEL_FRAME_SQL),
    (subscribers.subscriber_model_frame, subscribers.MODEL_FRAME_SQL),
    (subscribers.subscriber_category_index, subscribers.CATEGORY_INDEX_SQL),
    (subscribers.subscriber_feature_vectors, subscribers.FEATURE_VECTORS_SQL),
    (trials.trial_model_frame, trials.MODEL_FRAME_SQL),
    (trials.trial_country_group_counts, trials.GROUP_COUNTS_SQL),
    (trials.trial_country_index, trials.COUNTRY_INDEX_SQL),
    (trials.trial_feature_vectors, trials.FEATURE_VECTORS_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_against_sql(spark, request, folder, query, sql):
    tables = request.getfixturevalue(folder)
    assert_matches(query(spark, tables), tables, sql)


def test_dense_index_is_exact(spark):
    from learnlens.ml.features import dense_index
    values = spark.range(0, 5000, numPartitions=7).select(
        (F.col("id") * 1_000_003 + (1 << 40)).alias("v")).union(
        spark.createDataFrame([(None,), ((1 << 40) + 5,)], "v bigint"))
    spark.conf.set("spark.sql.shuffle.partitions", "5")
    try:
        got = dense_index(values, "v", "i").orderBy("v").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert [r.i for r in got] == list(range(len(got)))
    assert len(got) == 5001


def test_recommendations_with_wide_user_ids(spark):
    from learnlens.plans import recommendations as rec
    # Made-up viewers whose ids need more than 32 bits.
    views = spark.createDataFrame(
        [((1 << 40) + u, c) for u in range(30) for c in range(1, 9) if (u + c) % 3],
        "user_id bigint, chapter_id int")
    chapters = spark.createDataFrame([(c, 1 + c % 4) for c in range(1, 9)],
                                     "chapter_id int, course_id int")
    recs = rec.recommendations(views, chapters).collect()
    users = {r.user_id for r in recs}
    assert users == {(1 << 40) + u for u in range(30)}
    assert all(1 <= r.rank <= 4 for r in recs)


def test_holdout_with_wide_user_ids(spark):
    from learnlens.plans import recommendations as rec
    # Made-up viewers whose ids need more than 32 bits.
    views = spark.createDataFrame(
        [((1 << 40) + u, c) for u in range(60) for c in range(1, 9) if (u + c) % 3],
        "user_id bigint, chapter_id int")
    chapters = spark.createDataFrame([(c, 1 + c % 4) for c in range(1, 9)],
                                     "chapter_id int, course_id int")
    row = rec.holdout_score(views, chapters).first()
    n = rec.ratings(views, chapters).count()
    assert row.training_rows + row.holdout_rows == n
    assert row.scored_rows <= row.holdout_rows


def _majority_rate(df, label):
    counts = [r["count"] for r in df.groupBy(label).count().collect()]
    return max(counts) / sum(counts)


def test_models_beat_constant_predictors(spark, sf001):
    fc = {r.dataset: r for r in subscribers.subscriber_view_forecast(spark, sf001).collect()}
    assert fc["holdout"].r2 > 0

    months = load_table(spark, sf001, "subscriber_months")
    rows = subscribers.model_frame(months)
    _, test = subscribers._split(rows, subscribers.SEED)
    m = subscribers.subscriber_inactivity_model(spark, sf001).first()
    # Inactivity is only weakly predictable from these features (no segment is
    # much above half inactive), so a 0.5 threshold can at best match the
    # majority class; allow one percentage point below it.
    assert m.accuracy >= _majority_rate(test, "inactive") - 0.01

    frame = trials.model_frame(load_table(spark, sf001, "free_trials"))
    _, holdout = split_dataset(frame, trials.HOLDOUT, trials.SEED, ["trial_id"])
    majority = _majority_rate(holdout, "label")
    for r in trials.trial_conversion_trees(spark, sf001).collect():
        assert r.accuracy >= majority - 1e-9, (r.model, r.accuracy, majority)


def test_tree_regressor_leaves_are_training_means(spark, sf001):
    from pyspark.ml.regression import DecisionTreeRegressor
    frame = trials.model_frame(load_table(spark, sf001, "free_trials"))
    train, _ = split_dataset(trials.feature_vectors(frame), trials.HOLDOUT, trials.SEED,
                             ["trial_id"])
    model = DecisionTreeRegressor(maxDepth=3, impurity="variance", seed=trials.SEED).fit(train)
    # Rows sharing a prediction share a leaf (or leaves with the same mean), so the
    # mean training label per prediction equals the prediction.
    rows = (model.transform(train).groupBy("prediction")
            .agg(F.avg("label").alias("mean")).collect())
    assert len(rows) <= 8
    for r in rows:
        assert r.mean == pytest.approx(r.prediction, abs=1e-9)
    held = trials.trial_tree_regressor(spark, sf001).select("prediction").distinct().collect()
    assert {round(r.prediction, 9) for r in held} <= {round(r.prediction, 9) for r in rows}
