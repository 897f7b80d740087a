"""Physical plans: built-in expressions only, pruned scans, top-k without a global sort."""

import re

import pytest

from learnlens.plans import audience, catalog, engagement, exams, houses, keywords, logs, subscribers, trials

BATCH_JOBS = [
    engagement.course_engagement_ranking, engagement.user_course_progress,
    engagement.course_chapter_totals, engagement.distinct_chapter_views,
    audience.viewer_month_retention, audience.course_also_watched,
    keywords.course_distinctive_keywords, engagement.chapter_view_counts, catalog.chapter_catalog_check, catalog.chapter_view_ingest,
    catalog.view_event_publish, keywords.keyword_ranking, keywords.keyword_counts,
    keywords.keyword_ranking_min_length, keywords.subtitle_tokens, keywords.stop_word_derivation,
    logs.log_level_counts, logs.log_level_dated_counts, logs.log_month_report,
    logs.log_year_report, logs.log_level_month_pivot, exams.exam_pass_marks,
    exams.exam_top_grades, exams.exam_top_score_by_subject, exams.exam_subject_year_stats,
    exams.exam_modern_art_recent, exams.exam_french_scores, exams.exam_french_mean_score,
    exams.exam_score_totals, exams.exam_score_roots, houses.house_field_summary,
    houses.house_model_frame, subscribers.subscriber_model_frame,
    subscribers.subscriber_category_index, trials.trial_model_frame,
    trials.trial_country_group_counts,
]


def physical(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[j.__name__ for j in BATCH_JOBS])
def test_no_python_and_no_pair_joins(spark, sf001, job):
    plan = physical(job(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct",
                 "BroadcastNestedLoopJoin"):
        assert node not in plan, node


@pytest.mark.parametrize("job", [keywords.keyword_ranking, keywords.keyword_ranking_min_length])
def test_top_k_without_global_sort(spark, sf001, job):
    plan = physical(job(spark, sf001))
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan


def test_scans_read_only_needed_columns(spark, sf001):
    df = exams.exam_french_mean_score(spark, sf001)
    text = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", text)
    assert schemas == ["struct<subject:string,score:string>"]
    assert "EqualTo(subject,French)" in text
