"""Every model job runs on tables with nulls, repeated rows and odd categories,
and keeps its laws there."""

import pytest

from learnlens.plans import gym, houses, recommendations, subscribers, trials

JOBS = [
    gym.gym_feature_vectors, gym.gym_repetitions_regression, gym.gym_repetitions_coefficients,
    gym.gym_cluster_sweep, gym.gym_cluster_quality,
    houses.house_train_holdout_split, houses.house_price_model, houses.house_price_grid_scores,
    houses.house_price_coefficients, houses.house_price_elastic_net,
    subscribers.subscriber_feature_vectors, subscribers.subscriber_view_forecast,
    subscribers.subscriber_inactivity_model,
    trials.trial_conversion_trees, trials.trial_tree_regressor,
    recommendations.course_rating_matrix, recommendations.course_recommendations,
    recommendations.course_recommendations_with_history,
    recommendations.course_recommendation_holdout,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_runs_on_odd_tables(spark, odd, job):
    rows = job(spark, odd).collect()
    assert rows


def test_split_covers_every_sale_once(spark, odd):
    from learnlens.sources.tables import load_table
    split = houses.house_train_holdout_split(spark, odd)
    assert split.count() == load_table(spark, odd, "house_sales").count()
    assert split.select("id", "date").distinct().count() == split.count()


def test_recommendations_are_ranked(spark, odd):
    rows = recommendations.course_recommendations(spark, odd).collect()
    by_user = {}
    for r in rows:
        by_user.setdefault(r.user_id, []).append(r)
    for recs in by_user.values():
        recs.sort(key=lambda r: r.rank)
        assert [r.rank for r in recs] == list(range(1, len(recs) + 1))
        assert all((a.prediction, -a.course_id) >= (b.prediction, -b.course_id)
                   for a, b in zip(recs, recs[1:]))
