"""Sessions, reach, learning paths, survival and exam ingest."""

import datetime as dt
import os
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from learnlens.plans import audience, exams, subscribers
from tests.oracle import assert_matches, duck_rows

T0 = dt.datetime(2024, 3, 1, 23, 50)
VIEWS = "user_id bigint, chapter_id int, course_id int, viewed_at timestamp"

CASES = [(audience.viewer_sessions, audience.SESSIONS_SQL), (subscribers.subscriber_survival, subscribers.SURVIVAL_SQL),
         (exams.exam_result_ingest, exams.RESULT_INGEST_SQL)]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_against_sql(spark, request, folder, query, sql):
    tables = request.getfixturevalue(folder)
    assert_matches(query(spark, tables), tables, sql)


def test_session_ends_after_more_than_thirty_minutes(spark):
    minutes = [(0, 1, 1), (30, 2, 1), (30, 2, 1), (60 + 1 / 60, 3, 2)]
    views = spark.createDataFrame([(5, c, k, T0 + dt.timedelta(minutes=m)) for m, c, k in minutes], VIEWS)
    got = audience.sessions(views).orderBy("session_start").collect()
    assert [(r.session_start, r.session_end, r.chapters, r.courses) for r in got] == [
        (T0, T0 + dt.timedelta(minutes=30), 2, 1), (T0 + dt.timedelta(seconds=3601),) * 2 + (1, 1)]


def test_reach_is_close_to_exact_counts(spark, sf001):
    _, rows = duck_rows(sf001, audience.REACH_SQL)
    want = {r[:2]: r[2:] for r in rows}
    got = {(r.day, r.course_id): (r.viewers_1, r.viewers_7, r.viewers_30)
           for r in audience.course_audience_reach(spark, sf001).collect()}
    assert got.keys() == want.keys()
    errors = [abs(a - b) > max(2, 0.05 * b) for k in want for a, b in zip(got[k], want[k])]
    assert sum(errors) <= 0.01 * len(errors)


def test_paths_of_made_up_viewers(spark):
    # Ten viewers take 1, 2, 3 in turn; one starts 1 and 2 at once; repeats change nothing.
    rows = [(u, c * 10, c, T0 + dt.timedelta(days=c)) for u in range(10) for c in (1, 2, 3)]
    rows += [(u, 11, 1, T0 + dt.timedelta(days=9)) for u in range(10)] + [(50, 10, 1, T0), (50, 20, 2, T0)]
    got = audience.learning_paths(spark.createDataFrame(rows, VIEWS)).collect()
    assert {(r.path, r.courses, r.viewers) for r in got} == {("1>2", 2, 10), ("1>3", 2, 10), ("2>3", 2, 10), ("1>2>3", 3, 10)}
    assert {r.share for r in got} == {10 / 11}
    assert audience.learning_paths(spark.createDataFrame([], VIEWS)).count() == 0


def test_paths_of_stored_views(spark, sf001):
    views = audience._clean_views(spark, sf001)
    got = {r.path: r.viewers for r in audience.learning_paths(views).collect()}
    starts = {}
    for r in views.groupBy("user_id", "course_id").agg(F.min("viewed_at").alias("at")).collect():
        starts.setdefault(r.user_id, {})[r.course_id] = r["at"]
    pairs = Counter(f"{a}>{b}" for s in starts.values() for a, b in permutations(s, 2) if s[a] < s[b])
    least = max(10, 0.01 * len(starts))
    assert {p: n for p, n in got.items() if p.count(">") == 1} == {p: n for p, n in pairs.items() if n >= least}


def test_exam_ingest_counts_every_row(spark, sf001, scratch):
    results = spark.read.parquet(os.path.join(sf001, "exam_results.parquet"))
    counts = exams.run_result_ingest_job(results, scratch + "/good", scratch + "/bad")
    assert sum(counts.values()) == results.count() and counts["repeated"] > 0
    bad = spark.read.parquet(scratch + "/bad")
    assert bad.columns == results.columns and bad.count() == counts["quarantined"] > 0
