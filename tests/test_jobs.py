"""The file-based jobs: read exports, write results, print reports."""

import os

from pyspark.sql import functions as F

from learnlens.plans import exams, keywords, logs, trials
from learnlens.sources import read_csv_header
from learnlens.sources.tables import load_table


def test_log_report_from_csv_with_header(spark, scratch):
    path = os.path.join(scratch, "biglog.csv")
    # Made-up rows for the test.
    with open(path, "w") as fh:
        fh.write("level,datetime\nDEBUG,2021-02-11 08:00:00\nDEBUG,2022-2-1 23:59:59\nERROR,2021-06-30 12:15:00\n"
                 "DEBUG,2021-06-02 01:02:03\nTRACE,2020-02-29 10:10:10\nERROR,2023-6-7 4:05:06\n")
    df = logs.read_log_csv(spark, path)
    assert [f.dataType.simpleString() for f in df.schema] == ["string", "string"]
    got = [(r.level, r.month, r.total) for r in logs.period_report(df, "month").collect()]
    assert got == [("DEBUG", "February", 2), ("TRACE", "February", 1), ("DEBUG", "June", 1), ("ERROR", "June", 2)]


def test_stop_words_feed_keyword_job(spark, sf001, scratch):
    text = os.path.join(scratch, "subtitles")
    load_table(spark, sf001, "subtitle_lines", ["text"]).write.text(text)
    stops = os.path.join(scratch, "stops")
    keywords.write_stop_words(keywords.stop_word_derivation(spark, sf001), stops)
    top = os.path.join(scratch, "top")
    keywords.run_keyword_job(spark, text, stops, top)
    every = os.path.join(scratch, "every")
    stops_text = os.path.join(scratch, "stops_text")
    keywords.write_stop_words(keywords.stop_word_derivation(spark, sf001), stops_text, "text")
    keywords.run_keyword_job(spark, text, stops_text, every, k=None, stop_words_format="text")

    derived = {r.word for r in keywords.stop_word_derivation(spark, sf001).collect()}
    lines = load_table(spark, sf001, "subtitle_lines", ["text"])
    expected = keywords.word_counts(lines, spark.createDataFrame([(w,) for w in derived], "word string"))
    got_every = spark.read.parquet(every)
    assert got_every.exceptAll(expected).count() == 0 and expected.exceptAll(got_every).count() == 0
    got_top = spark.read.parquet(top).orderBy(F.col("total").desc(), "word").collect()
    want_top = expected.orderBy(F.col("total").desc(), "word").limit(50).collect()
    assert got_top == want_top
    assert not derived & {r.word for r in got_top}


def test_pass_marks_from_csv(spark, scratch):
    path = os.path.join(scratch, "students.csv")
    # Made-up rows for the test.
    with open(path, "w") as fh:
        fh.write("student_id,subject,year,score,grade\n1,Biology,2007,91,A+\n2,Biology,2008,70,B\n"
                 "3,French,2009,50,C\n")
    got = [r.passed for r in exams.pass_marks(read_csv_header(spark, path)).collect()]
    assert got == [True, False, True]


def test_trial_report_prints_rules_and_index(spark, sf001, capsys):
    trials.print_conversion_report(trials.model_frame(load_table(spark, sf001, "free_trials")))
    out = capsys.readouterr().out
    assert "Decision tree" in out and "If (" in out and "(feature " not in out
    assert "country_group" in out


def test_text_stop_list_refuses_line_breaks(spark, scratch):
    import pytest
    words = spark.createDataFrame([("ok",), ("two\nlines",)], "word string")
    with pytest.raises(ValueError):
        keywords.write_stop_words(words, os.path.join(scratch, "stops"), "text")


def test_command_line_jobs(spark, sf001, scratch, capsys):
    import json

    from learnlens.__main__ import main
    from tests.test_engagement import small_views

    views, chapters, titles = small_views(spark)
    for name, df in (("views", views), ("chapters", chapters), ("titles", titles)):
        df.coalesce(1).write.csv(os.path.join(scratch, name))
    main(["course-ranking", "--views", os.path.join(scratch, "views"),
          "--chapters", os.path.join(scratch, "chapters"),
          "--titles", os.path.join(scratch, "titles"), "--output", os.path.join(scratch, "out")])
    assert json.loads(capsys.readouterr().out.strip().splitlines()[-1]) == {"courses": 3}

    main(["view-ingest", "--tables", sf001, "--output", os.path.join(scratch, "clean"),
          "--quarantine", os.path.join(scratch, "bad")])
    counts = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert counts["usable"] + counts["quarantined"] == load_table(spark, sf001, "chapter_views").count()


def test_command_line_csv_reports(spark, scratch):
    from learnlens.__main__ import main
    students = os.path.join(scratch, "students.csv")
    # Made-up rows for the test.
    with open(students, "w") as fh:
        fh.write("subject,year,score,grade\nBiology,2007,91,A+\nBiology,2008,70,B\n")
    main(["exam-pass-marks", "--input", students, "--output", os.path.join(scratch, "marks")])
    marks = spark.read.parquet(os.path.join(scratch, "marks")).orderBy("year").collect()
    assert [r.passed for r in marks] == [True, False]

    biglog = os.path.join(scratch, "biglog.csv")
    # Made-up rows for the test.
    with open(biglog, "w") as fh:
        fh.write("level,datetime\nDEBUG,2021-02-11 08:00:00\nTRACE,2020-02-29 10:10:10\nDEBUG,2021-11-5 6:00:00\n")
    main(["log-report", "--input", biglog, "--output", os.path.join(scratch, "report"),
          "--period", "year"])
    got = {(r.level, r.year, r.total) for r in
           spark.read.parquet(os.path.join(scratch, "report")).collect()}
    assert got == {("DEBUG", "2021", 2), ("TRACE", "2020", 1)}
