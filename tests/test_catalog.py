import pytest

from learnlens.plans import catalog as cat
from tests.oracle import assert_matches


def test_view_time_shapes(spark):
    from learnlens.functions.time import parse_view_datetime
    texts = ["2024-03-05 04:02:11", "2024-3-5 4:02:11", "2024-03-05T04:02:11Z",
             " 2024-03-05 04:02:11", "2024-02-31 01:00:00", "2024-13-01 00:00:00",
             "2024-003-05 04:02:11", "2024-03-05T04:02:11", "", "not a date", None]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r.t for r in df.select(parse_view_datetime("s").cast("string").alias("t")).collect()]
    assert got[:3] == ["2024-03-05 04:02:11"] * 3
    assert got[3:] == [None] * 8


def test_ingest_splits_all_rows(spark, scratch):
    import os
    views = spark.createDataFrame(
        [(1, 1, "2024-01-01 00:00:00"), (1, 1, "2024-01-01 00:00:00"), (None, 1, "2024-1-1 1:00:00"),
         (2, 9, "2024-01-01 00:00:00"), (3, 1, "bad"), (4, 2, "2024-01-02T03:04:05Z")],
        "user_id bigint, chapter_id int, date_and_time string")
    chapters = spark.createDataFrame([(1, 10), (1, 10), (2, 20)], "chapter_id int, course_id int")
    counts = cat.run_view_ingest_job(views, chapters, os.path.join(scratch, "clean"),
                                     os.path.join(scratch, "quarantine"))
    assert counts == {"usable": 3, "quarantined": 3}
    bad = spark.read.parquet(os.path.join(scratch, "quarantine"))
    assert bad.columns == views.columns


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_against_sql(spark, request, folder):
    tables = request.getfixturevalue(folder)
    assert_matches(cat.chapter_catalog_check(spark, tables), tables, cat.CATALOG_FINDINGS_SQL)
    assert_matches(cat.chapter_view_ingest(spark, tables), tables, cat.CLEAN_VIEWS_SQL)
    assert_matches(cat.view_event_publish(spark, tables), tables, cat.VIEW_RECORDS_SQL)


def test_ingest_partition_of_input(spark, odd):
    from learnlens.sources.tables import load_table
    views = load_table(spark, odd, "chapter_views")
    chapters = load_table(spark, odd, "chapters")
    assert (cat.clean_views(views, chapters).count()
            + cat.quarantined_views(views, chapters).count()) == views.count()
