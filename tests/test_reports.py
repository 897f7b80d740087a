import pytest

from learnlens.plans import exams, keywords, logs
from tests.oracle import assert_matches


def test_normalise_and_tokenise(spark):
    lines = spark.createDataFrame([(1, 1, "Don't  re-run 42 café"), (2, 1, " \t "),
                                   (3, 1, "a\tb  c")], "line_id bigint, course_id int, text string")
    got = [(r.line_id, r.position, r.token) for r in
           keywords.positioned_tokens(lines).orderBy("line_id", "position").collect()]
    assert got == [(1, 0, "dont"), (1, 1, "rerun"), (1, 2, "caf"), (3, 0, "a\tb"), (3, 1, "c")]


def test_stop_words_match_exactly(spark):
    lines = spark.createDataFrame([("the The and b b",)], "text string")
    stops = spark.createDataFrame([("the",), ("The",), ("and ",), ("",)], "word string")
    got = {(r.word, r.total) for r in keywords.word_counts(lines, stops).collect()}
    # 'The' is lower-cased before matching, so it is removed by 'the'; 'and ' removes nothing.
    assert got == {("and", 1), ("b", 2)}


def test_min_length_drops_single_letters(spark):
    lines = spark.createDataFrame([("a bb a c dd dd",)], "text string")
    stops = spark.createDataFrame([("zz",)], "word string")
    got = [(r.word, r.total) for r in keywords.keyword_top(lines, stops, min_length=2).collect()]
    assert got == [("dd", 2), ("bb", 1)]


def test_derived_stop_words(spark):
    lines = spark.createDataFrame([(1, "x y"), (1, "z"), (2, "y z"), (3, "Z, y!"), (3, "123")],
                                  "course_id int, text string")
    assert {r.word for r in keywords.derive_stop_words(lines).collect()} == {"y", "z"}


def test_month_number_rule(spark):
    from learnlens.functions.time import month_number
    df = spark.createDataFrame([("March",), ("march",), (None,)], "m string")
    assert [r.n for r in df.select(month_number("m").alias("n")).collect()] == [3, 12, None]


def test_log_month_order(spark):
    rows = [("WARN", "2019-12-02 08:15:00"), ("FATAL", "2018-4-7 12:00:01"),
            ("INFO", "2018-4-9 1:02:03"), ("FATAL", "2020-12-24 18:30:00"), ("WARN", "bad"),
            (None, "2014-01-01 00:00:00")]
    df = spark.createDataFrame(rows, "level string, datetime string")
    got = [(r.level, r.month, r.total) for r in logs.period_report(df, "month").collect()]
    assert got == [("WARN", None, 1), (None, "January", 1), ("FATAL", "April", 1),
                   ("INFO", "April", 1), ("FATAL", "December", 1), ("WARN", "December", 1)]


def test_level_from_raw_lines(spark):
    lines = spark.createDataFrame([("WARN: Tuesday 4 September 0405",), ("ERROR: Tuesday",),
                                   ("WARN: x",)], "line string")
    got = {(r.level, r.total) for r in logs.level_counts_from_lines(lines).collect()}
    assert got == {("WARN", 2), ("ERROR", 1)}


def test_pass_rule(spark):
    df = spark.createDataFrame([("Biology", "A+"), ("Biology", "B"), ("French", "C"),
                                ("French", "D"), ("French", None), ("biology", "B"),
                                ("French", " A")], "subject string, grade string")
    got = [r.passed for r in exams.pass_marks(df).collect()]
    assert got == [True, False, True, False, None, True, False]


def test_numeric_max_and_validity(spark):
    df = spark.createDataFrame([("Art", "9"), ("Art", "100"), ("Art", " 12 "), ("Art", "1.5"),
                                ("Art", None), ("Math", "x")], "subject string, score string")
    got = {(r.subject, r.max_score) for r in exams.top_score_by_subject(df).collect()}
    assert got == {("Art", 100), ("Math", None)}


def test_one_value_cell_has_null_deviation(spark):
    df = spark.createDataFrame([("Art", "2010", "50")], "subject string, year string, score string")
    row = exams.subject_year_stats(df).first()
    assert row.mean_score == 50.0 and row.stddev_score is None


CASES = [
    (keywords.keyword_ranking, keywords.KEYWORD_TOP_SQL, True),
    (keywords.keyword_counts, keywords.WORD_COUNTS_SQL, False),
    (keywords.keyword_ranking_min_length, keywords.KEYWORD_TOP_MIN_LENGTH_SQL, True),
    (keywords.subtitle_tokens, keywords.POSITIONED_TOKENS_SQL, False),
    (keywords.stop_word_derivation, keywords.STOP_WORDS_SQL, False),
    (logs.log_level_counts, logs.LEVEL_COUNTS_SQL, False),
    (logs.log_level_dated_counts, logs.DATED_COUNTS_SQL, True),
    (logs.log_month_report, logs.MONTH_REPORT_SQL, True),
    (logs.log_year_report, logs.YEAR_REPORT_SQL, False),
    (logs.log_level_month_pivot, logs.MONTH_PIVOT_SQL, False),
    (exams.exam_pass_marks, exams.PASS_MARKS_SQL, False),
    (exams.exam_top_grades, exams.TOP_GRADES_SQL, False),
    (exams.exam_top_score_by_subject, exams.TOP_SCORE_SQL, False),
    (exams.exam_subject_year_stats, exams.SUBJECT_YEAR_STATS_SQL, False),
    (exams.exam_modern_art_recent, exams.MODERN_ART_SQL, False),
    (exams.exam_french_scores, exams.FRENCH_SCORES_SQL, False),
    (exams.exam_french_mean_score, exams.FRENCH_MEAN_SQL, False),
    (exams.exam_score_totals, exams.SCORE_TOTALS_SQL, False),
    (exams.exam_score_roots, exams.SCORE_ROOTS_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("query,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_against_sql(spark, request, folder, query, sql, ordered):
    tables = request.getfixturevalue(folder)
    assert_matches(query(spark, tables), tables, sql, ordered=ordered)


def test_small_samples_with_known_answers(spark):
    # All rows are made up for the test.
    scores = spark.createDataFrame([(s,) for s in ["8", " 61 ", "x", "71", "5"]], "score string")
    totals = exams.score_totals(scores).first()
    assert (totals.results, totals.scored, totals.score_sum) == (5, 4, 145)

    lines = spark.createDataFrame([(t,) for t in [
        "INFO: disk checked", "INFO: cache warm", "DEBUG: retry 2", "INFO: done"]], "line string")
    got = {(r.level, r.total) for r in logs.level_counts_from_lines(lines).collect()}
    assert got == {("INFO", 3), ("DEBUG", 1)}

    rows = [("INFO", "2021-02-03 10:00:00"), ("INFO", "2022-2-9 7:05:00"), ("ERROR", "2021-07-30 23:59:59")]
    report = logs.period_report(spark.createDataFrame(rows, "level string, datetime string"))
    assert [(r.level, r.month, r.total) for r in report.collect()] == [
        ("INFO", "February", 2), ("ERROR", "July", 1)]


def test_integers_beyond_32_bits_count(spark):
    rows = [("French", "99999999999", "1"), ("French", "2007", "99999999999")]
    results = spark.createDataFrame(rows, "subject string, year string, score string")
    assert exams.subject_mean(results, "French").first().mean_score == 50_000_000_000.0
    assert exams.subject_from_year(results, "French", 2008).count() == 1
    table = exams.subject_year_pivot(results).first().asDict()
    assert table["99999999999_mean"] == 1.0 and table["2007_mean"] == 99999999999.0
