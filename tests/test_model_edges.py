"""Ties, single categories and file layout must not change what models and streams return."""

import os

from learnlens.plans import gym, recommendations


def test_tied_courses_rank_by_lowest_id(spark):
    # Made-up catalog: ten one-chapter courses, all watched by every user.
    chapters = spark.createDataFrame([(100 + c, c) for c in range(1, 11)], "chapter_id int, course_id int")
    for first_user in (1, 5_000_000_000):
        views = spark.createDataFrame(
            [(first_user + u, 100 + c, None) for u in range(4) for c in range(1, 11)],
            "user_id bigint, chapter_id int, date_and_time string")
        recs = recommendations.recommendations(views, chapters).where(f"user_id = {first_user}")
        assert [r.course_id for r in recs.orderBy("rank").collect()] == [1, 2, 3, 4, 5]


def test_one_gender_gives_no_gender_slot(spark):
    rows = [(i, "F", 20 + i, 160 + i % 7, 55 + i % 5, 40 + i) for i in range(20)]
    people = spark.createDataFrame(
        rows, "competitor_id bigint, gender string, age int, height int, weight int, no_of_reps int")
    assert gym.feature_vectors(people).first().features.size == 3
    sweep = gym.cluster_sweep(people, ks=(2, 3))
    assert sweep.groupBy("k").count().orderBy("k").collect() == [(2, 20), (3, 20)]
