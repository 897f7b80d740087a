import pytest

from learnlens.plans import engagement as eg
from tests.oracle import assert_matches


def small_views(spark):
    # Made-up catalog: course 7 has five chapters, course 8 one and course 9 four.
    chapters = spark.createDataFrame(
        [(500 + c, 7) for c in range(5)] + [(610, 8)] + [(700 + c, 9) for c in range(4)],
        eg.CHAPTER_SCHEMA)
    # User 31 sees 3 of 5 chapters of course 7 (one of them twice) and all of course 8;
    # user 32 sees 1 of 4 chapters of course 9 and all of course 7.
    views = spark.createDataFrame(
        [(31, 500, None), (31, 501, None), (31, 501, None), (31, 502, None), (31, 610, None),
         (32, 700, None)] + [(32, 500 + c, None) for c in range(5)], eg.VIEW_SCHEMA)
    titles = spark.createDataFrame([(7, "Sourdough basics"), (8, "Bicycle repair"),
                                    (9, "Reading the night sky")], eg.TITLE_SCHEMA)
    return views, chapters, titles


def test_ranking_known_answer(spark):
    views, chapters, titles = small_views(spark)
    rows = eg.course_ranking(views, chapters, titles).collect()
    assert [(r.course_id, r.score) for r in rows] == [(7, 14), (8, 10), (9, 0)]


def test_thresholds_are_strict(spark):
    # Shares 0.25, 0.5, 0.9 and 1.0 give 0, 2, 4 and 10.
    chapters = spark.createDataFrame(
        [(c, 1) for c in range(4)] + [(10 + c, 2) for c in range(2)]
        + [(20 + c, 3) for c in range(10)] + [(40, 4)], eg.CHAPTER_SCHEMA)
    views = spark.createDataFrame(
        [(1, 0, None), (1, 10, None)] + [(1, 20 + c, None) for c in range(9)] + [(1, 40, None)],
        eg.VIEW_SCHEMA)
    got = {(r.course_id, r.points) for r in eg.user_progress(views, chapters).collect()}
    assert got == {(1, 0), (2, 2), (3, 4), (4, 10)}


def test_unknown_unviewed_untitled_drop_out(spark):
    chapters = spark.createDataFrame([(1, 1), (2, 2), (3, 3), (3, 3)], eg.CHAPTER_SCHEMA)
    views = spark.createDataFrame([(1, 1, None), (1, 2, None), (1, 999, None), (None, 1, None),
                                   (2, None, None)], eg.VIEW_SCHEMA)
    titles = spark.createDataFrame([(1, "one "), (3, None)], eg.TITLE_SCHEMA)
    rows = eg.course_ranking(views, chapters, titles).collect()
    # Course 2 has no title, course 3 no view, chapter 999 no course.
    assert [(r.course_id, r.title, r.score) for r in rows] == [(1, "one ", 10)]


def test_repeat_and_order_invariance(spark):
    views, chapters, titles = small_views(spark)
    doubled = views.union(views).orderBy("chapter_id")
    assert (eg.course_ranking(doubled, chapters, titles).collect()
            == eg.course_ranking(views, chapters, titles).collect())


def test_csv_job_reads_declared_schema(spark, scratch):
    import os
    views, chapters, titles = small_views(spark)
    for name, df in (("views", views), ("chapters", chapters), ("titles", titles)):
        df.coalesce(1).write.csv(os.path.join(scratch, name))
    out = os.path.join(scratch, "ranking")
    n = eg.run_course_ranking_job(spark, os.path.join(scratch, "views"),
                                  os.path.join(scratch, "chapters"),
                                  os.path.join(scratch, "titles"), out)
    assert n == 3
    assert spark.read.parquet(out).schema.simpleString() == \
        "struct<course_id:int,title:string,score:bigint>"


def test_csv_job_fails_on_bad_id(spark, scratch):
    import os
    path = os.path.join(scratch, "chapters.csv")
    with open(path, "w") as fh:
        fh.write("1,1\nx,2\n")
    with pytest.raises(Exception):
        eg.read_csv_positional(spark, path, eg.CHAPTER_SCHEMA).collect()


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_against_sql(spark, request, folder):
    tables = request.getfixturevalue(folder)
    assert_matches(eg.course_engagement_ranking(spark, tables), tables,
                   eg.COURSE_RANKING_SQL, ordered=True)
    assert_matches(eg.user_course_progress(spark, tables), tables, eg.USER_PROGRESS_SQL)
    assert_matches(eg.course_chapter_totals(spark, tables), tables, eg.CHAPTER_TOTALS_SQL)
    assert_matches(eg.distinct_chapter_views(spark, tables), tables, eg.DISTINCT_VIEWS_SQL)
    assert_matches(eg.chapter_view_counts(spark, tables), tables, eg.CHAPTER_POPULARITY_SQL)


def test_plan_broadcasts_catalog(spark, sf001):
    plan = eg.course_engagement_ranking(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_size_check_refuses_large_dimensions(spark):
    from learnlens.operators.joins import broadcast_if_small, is_small
    small = spark.range(10)
    assert is_small(small, max_rows=10) and not is_small(small, max_rows=9)
    assert not is_small(small, max_rows=10, max_bytes=1)
    # Beyond the bound the frame comes back unmarked; within it, with a broadcast hint.
    assert broadcast_if_small(small, max_rows=5) is small
    hinted = broadcast_if_small(small, max_rows=10)
    assert "broadcast" in hinted._jdf.queryExecution().analyzed().toString().lower()
