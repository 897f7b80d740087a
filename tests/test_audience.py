import datetime as dt

import pytest

from learnlens.plans import audience, keywords, subscribers
from tests.oracle import assert_matches

CASES = [
    (audience.viewer_month_retention, audience.MONTH_RETENTION_SQL),
    (audience.course_also_watched, audience.ALSO_WATCHED_SQL),
    (keywords.course_distinctive_keywords, keywords.DISTINCTIVE_WORDS_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_against_sql(spark, request, folder, query, sql):
    tables = request.getfixturevalue(folder)
    assert_matches(query(spark, tables), tables, sql)


def test_related_courses_break_ties_by_id(spark):
    chapters = spark.createDataFrame([(c, c) for c in range(1, 9)], "chapter_id int, course_id int")
    views = spark.createDataFrame([(u, c) for u in (1, 2) for c in range(1, 9)] + [(3, 1), (3, 8), (None, 2)],
                                  "user_id bigint, chapter_id int")
    got = audience.also_watched(views, chapters).where("course_id = 1").orderBy("rank").collect()
    assert [(r["other_course_id"], r["shared_viewers"]) for r in got] == [(8, 3), (2, 2), (3, 2), (4, 2), (5, 2)]
    assert got[0]["share"] == 1.0 and abs(got[1]["share"] - 2 / 3) < 1e-12


SUBSCRIBERS = ("customer_id bigint, observation_date date, is_cancelled boolean, payment_method_type string, "
               "country string, rebill_period_in_months int, first_sub int, age int, all_time_views int, "
               "last_month_views int, next_month_views int")


def _months(spark, date, ids, next_views=None):
    """Made-up subscribers: odd ids watch nothing, even ids watch a lot."""
    return spark.createDataFrame(
        [(i, date, False, "card" if i % 3 else None, "FR", 1, 1, 30, 5 + 95 * (i % 2 == 0),
          40 * (i % 2 == 0), 30 * (i % 2 == 0) if next_views is None else next_views) for i in ids], SUBSCRIBERS)


def test_inactivity_scores(spark):
    january, february = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    past = _months(spark, january, range(400))
    current = _months(spark, february, [*range(1000, 1040), 1001])
    got = {r["customer_id"]: r["probability"]
           for r in subscribers.inactivity_scores(past.union(current)).collect()}
    assert sorted(got) == list(range(1000, 1040)) and all(0 <= p <= 1 for p in got.values())
    assert min(p for i, p in got.items() if i % 2) > max(p for i, p in got.items() if i % 2 == 0)
    # What happens after the latest month is unknown, so it must not matter.
    changed = _months(spark, february, [*range(1000, 1040), 1001], next_views=7)
    again = {r["customer_id"]: r["probability"]
             for r in subscribers.inactivity_scores(past.union(changed)).collect()}
    assert again == pytest.approx(got)
    assert subscribers.inactivity_scores(past).count() == 0
    assert subscribers.inactivity_scores(past.limit(0)).count() == 0


def test_inactivity_scores_of_stored_months(spark, sf001):
    got = subscribers.subscriber_inactivity_scores(spark, sf001)
    assert got.columns == ["customer_id", "observation_date", "probability"]
    assert 0 < got.count() == got.select("customer_id").distinct().count()
