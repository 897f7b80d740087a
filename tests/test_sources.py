import os

from pyspark.sql import functions as F

from learnlens.functions.registry import register_functions
from learnlens.operators.ordering import head_rows
from learnlens.operators.tables import sql_over_views
from learnlens.plans import logs
from learnlens.sources import (from_rows, load_table, read_csv_glob, read_csv_header,
                               read_csv_inferred, read_csv_positional, read_text)
from learnlens.streaming.windows import enrich


def test_text_round_trip(spark, scratch):
    lines = ["first line", "", "  third\tline  "]
    path = os.path.join(scratch, "input.txt")
    # Made-up rows for the test.
    with open(path, "w") as fh:
        fh.write("\n".join(lines) + "\n")
    assert [r.line for r in read_text(spark, path).collect()] == lines


def test_csv_header_reads_text(spark, scratch):
    path = os.path.join(scratch, "students.csv")
    # Made-up rows for the test.
    with open(path, "w") as fh:
        fh.write("subject,year,score\nFrench,2007,9\nBiology,2005,100\n")
    df = read_csv_header(spark, path)
    assert [f.dataType.simpleString() for f in df.schema] == ["string"] * 3
    assert read_csv_inferred(spark, path).schema["score"].dataType.simpleString() == "int"


def test_csv_positional_keeps_quotes_and_spaces(spark, scratch):
    path = os.path.join(scratch, "titles.csv")
    # Made-up rows for the test.
    with open(path, "w") as fh:
        fh.write('1,"Spark, the basics"\n2,Trailing space \n')
    rows = read_csv_positional(spark, path, "course_id INT, title STRING").collect()
    assert [(r.course_id, r.title) for r in rows] == [(1, "Spark, the basics"),
                                                      (2, "Trailing space ")]


def test_csv_positional_ignores_extra_fields(spark, scratch):
    path = os.path.join(scratch, "views.csv")
    # Made-up rows for the test.
    with open(path, "w") as fh:
        fh.write("14,96,2024-01-01 00:00:00\n13,100,2024-01-01\n")
    rows = read_csv_positional(spark, path, "user_id BIGINT, chapter_id INT").collect()
    assert [(r.user_id, r.chapter_id) for r in rows] == [(14, 96), (13, 100)]


def test_csv_glob_unions_files(spark, scratch):
    for i in range(3):
        with open(os.path.join(scratch, f"part-{i}.csv"), "w") as fh:
            fh.write(f"a,b\n{i},x\n")
    df = read_csv_glob(spark, os.path.join(scratch, "part-*.csv"), "a INT, b STRING")
    assert sorted(r.a for r in df.collect()) == [0, 1, 2]


def test_from_rows(spark):
    df = from_rows(spark, [(1, "a"), (2, None)], "id INT, name STRING")
    assert df.count() == 2 and df.columns == ["id", "name"]


def test_sql_functions_match_columns(spark, sf001):
    register_functions(spark)
    results = load_table(spark, sf001, "exam_results")
    via_sql = sql_over_views(spark, """
        SELECT student_id, subject, grade, has_passed(grade, subject) AS passed,
               is_top_grade(grade) AS top FROM results""", results=results)
    from learnlens.functions.rules import has_passed, is_top_grade
    via_cols = results.select("student_id", "subject", "grade",
                              has_passed("grade", "subject").alias("passed"),
                              is_top_grade("grade").alias("top"))
    assert via_sql.exceptAll(via_cols).count() == 0 and via_cols.exceptAll(via_sql).count() == 0


def test_month_report_in_sql(spark, sf001):
    register_functions(spark)
    app_logs = load_table(spark, sf001, "app_logs")
    parsed = app_logs.select("level", logs.date_label(logs.parse_log_datetime("datetime"),
                                                      "MMMM").alias("month"))
    # The month function is projected in a subquery because Spark rejects SQL
    # functions directly in ORDER BY.
    via_sql = sql_over_views(spark, """
        SELECT level, month, total FROM (
          SELECT level, month, count(1) AS total, month_number(month) AS m
          FROM parsed GROUP BY level, month)
        ORDER BY m ASC NULLS FIRST, level ASC NULLS FIRST""", parsed=parsed)
    assert via_sql.collect() == logs.log_month_report(spark, sf001).collect()


def test_head_rows(spark):
    df = spark.range(100).withColumn("v", F.col("id") % 7)
    assert [r.id for r in head_rows(df, [F.col("v").desc(), "id"], 3).collect()] == [6, 13, 20]


def test_stream_enrich_matches_batch(spark, sf001, scratch):
    from learnlens.streaming import jobs
    from learnlens.streaming.sources import read_table_stream
    chapters = load_table(spark, sf001, "chapters").dropDuplicates(["chapter_id"])
    stream = read_table_stream(spark, os.path.join(sf001, "chapter_views.parquet"))
    out = os.path.join(scratch, "out")
    jobs.finish(jobs.start_append(enrich(stream, chapters, "chapter_id"), out,
                                  os.path.join(scratch, "ckpt")))
    batch = enrich(load_table(spark, sf001, "chapter_views"), chapters, "chapter_id")
    got = spark.read.parquet(out).select(*batch.columns)

    def key(r):
        return tuple((v is None, v if v is not None else 0) for v in r)

    assert sorted(got.collect(), key=key) == sorted(batch.collect(), key=key)


def test_micro_batch_totals_sum_to_input(spark, sf001, scratch):
    from learnlens.streaming import jobs
    from learnlens.streaming.sources import read_table_stream
    stream = read_table_stream(spark, os.path.join(sf001, "app_logs.parquet"))
    table = os.path.join(scratch, "totals")
    jobs.finish(jobs.start_micro_batch_totals(stream.select("level"), ["level"], table,
                                              os.path.join(scratch, "ckpt")))
    total = spark.read.parquet(table).agg(F.sum("total")).first()[0]
    assert total == load_table(spark, sf001, "app_logs").count()


def test_sql_tier_points_match_columns(spark):
    from learnlens.functions.rules import tier_points
    register_functions(spark)
    df = spark.createDataFrame([(x,) for x in (0.0, 0.25, 0.26, 0.5, 0.51, 0.9, 0.91, 1.0)],
                               "share double")
    df.createOrReplaceTempView("shares")
    via_sql = [r.p for r in spark.sql("SELECT tier_points(share) AS p FROM shares").collect()]
    via_cols = [r.p for r in df.select(tier_points("share").alias("p")).collect()]
    assert via_sql == via_cols == [0, 0, 2, 2, 4, 4, 10, 10]
