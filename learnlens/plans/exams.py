"""Exam reports over results read from CSV, where every value is text.

Scores count only when their trimmed text is an integer; they are compared
and averaged as numbers. Subjects, years and grades are matched exactly as
stored. Flags add one column to every row (repeats kept); statistics are one
grouped aggregate each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlens.functions.numbers import integer_text, round_to, square_root, strip_white_space
from learnlens.functions.rules import has_passed, is_top_grade
from learnlens.operators.aggregates import pivot_stats
from learnlens.session import run_folder
from learnlens.sources.tables import load_table

EXAM_COLUMNS = ["student_id", "exam_center_id", "subject", "year", "quarter", "score", "grade"]


def pass_marks(results: DataFrame) -> DataFrame:
    """Every result with ``passed`` under its subject's pass rule."""
    return results.withColumn("passed", has_passed("grade", "subject"))


def top_grades(results: DataFrame) -> DataFrame:
    """Every result with ``top_grade``: grade exactly A+."""
    return results.withColumn("top_grade", is_top_grade("grade"))


def top_score_by_subject(results: DataFrame) -> DataFrame:
    """Highest valid score per subject (null subject is its own group)."""
    return results.groupBy("subject").agg(F.max(integer_text("score")).alias("max_score"))


def subject_year_stats(results: DataFrame, places: int = 2) -> DataFrame:
    """Mean and sample deviation of valid scores per (subject, year), rounded."""
    score = integer_text("score", "double")
    return results.groupBy("subject", "year").agg(
        round_to(F.avg(score), places).alias("mean_score"),
        round_to(F.stddev_samp(score), places).alias("stddev_score"))


def subject_year_pivot(results: DataFrame, places: int = 2) -> DataFrame:
    """The same statistics as a subject × year table (years found in the data)."""
    results = results.withColumn("year", F.coalesce("year", F.lit("null")))
    years = [r.year for r in results.select("year").distinct().orderBy("year").collect()]
    return pivot_stats(results.withColumn("_score", integer_text("score", "double")), "subject", "year",
                       "_score", places, years)


def subject_from_year(results: DataFrame, subject: str, min_year: int) -> DataFrame:
    """Results of one subject (exact match) whose trimmed year is at least ``min_year``."""
    year = integer_text("year", "double")
    return results.where((F.col("subject") == subject) & (year >= min_year))


def subject_scores(results: DataFrame, subject: str) -> DataFrame:
    """Score and year text of every result in one subject."""
    return results.where(F.col("subject") == subject).select("score", "year")


def subject_mean(results: DataFrame, subject: str) -> DataFrame:
    """Mean valid score over one subject's results, as one row."""
    return (results.where(F.col("subject") == subject)
            .agg(F.avg(integer_text("score", "double")).alias("mean_score")))


def score_totals(results: DataFrame) -> DataFrame:
    """Row count, valid-score count and valid-score sum, as one row.

    Every integer text counts, however long; the sum is null when it exceeds 64 bits."""
    scored, total = F.count(integer_text("score", "double")), F.sum(integer_text("score", "decimal(28,0)"))
    # Longer numbers are beyond 64 bits, and not part of the total.
    whole = F.count(integer_text("score", "decimal(28,0)")) == scored
    return results.agg(F.count(F.lit(1)).alias("results"), scored.alias("scored"),
                       F.when(whole, F.coalesce(total, F.lit(0)).try_cast("bigint")).alias("score_sum"))


def score_roots(results: DataFrame) -> DataFrame:
    """Each valid score with its square root (NaN for a negative score)."""
    score = integer_text("score")
    return (results.select("student_id", "subject", score.alias("score"))
            .where(F.col("score").isNotNull())
            .withColumn("root", square_root("score")))


def tidy_results(results: DataFrame) -> DataFrame:
    """Raw rows with their typed values in ``tidy`` and whether they are ``usable``."""
    words = F.filter(F.split(strip_white_space("subject"), r"\s+"), lambda w: w != "")
    capital = F.transform(words, lambda w: F.concat(F.upper(F.substring(w, 1, 1)), F.lower(F.substring(w, 2, 1 << 30))))
    year, quarter = (F.when(strip_white_space(c).rlike(shape), integer_text(c))
                     for c, shape in (("year", "^[0-9]{4}$"), ("quarter", "^[1-4]$")))
    grade = F.upper(strip_white_space("grade"))
    tidy = F.struct("student_id", "exam_center_id", F.array_join(capital, " ").alias("subject"), year.alias("year"),
                    quarter.alias("quarter"), integer_text("score").alias("score"),
                    F.when(grade != "", grade).alias("grade"))
    usable = F.coalesce((F.size(words) > 0) & F.col("tidy.year").isNotNull() & F.col("tidy.quarter").isNotNull()
                        & F.col("tidy.score").between(0, 100), F.lit(False))
    return results.withColumn("tidy", tidy).withColumn("usable", usable)


def run_result_ingest_job(results: DataFrame, clean_path: str, quarantine_path: str) -> dict[str, int]:
    """Write each usable result once, typed, and unusable rows unchanged; return the counts
    of results kept, of repeats left out and of quarantined rows."""
    spark, rows = results.sparkSession, tidy_results(results)
    rows.where("usable").select("tidy.*").distinct().write.mode("errorifexists").parquet(clean_path)
    rows.where("not usable").select(*results.columns).write.mode("errorifexists").parquet(quarantine_path)
    usable, quarantined = spark.read.parquet(clean_path).count(), spark.read.parquet(quarantine_path).count()
    return {"usable": usable, "repeated": results.count() - usable - quarantined, "quarantined": quarantined}


# Bound queries ---------------------------------------------------------------

def _results(spark, tables_dir, columns=None):
    return load_table(spark, tables_dir, "exam_results", columns or EXAM_COLUMNS)


def exam_pass_marks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pass_marks(_results(spark, tables_dir))


def exam_top_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_grades(_results(spark, tables_dir))


def exam_top_score_by_subject(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_score_by_subject(_results(spark, tables_dir, ["subject", "score"]))


def exam_subject_year_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return subject_year_stats(_results(spark, tables_dir, ["subject", "year", "score"]))


def exam_subject_year_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return subject_year_pivot(_results(spark, tables_dir, ["subject", "year", "score"]))


def exam_modern_art_recent(spark: SparkSession, tables_dir: str) -> DataFrame:
    return subject_from_year(_results(spark, tables_dir), "Modern Art", 2007)


def exam_french_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return subject_scores(_results(spark, tables_dir, ["subject", "score", "year"]), "French")


def exam_french_mean_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return subject_mean(_results(spark, tables_dir, ["subject", "score"]), "French")


def exam_score_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return score_totals(_results(spark, tables_dir, ["score"]))


def exam_score_roots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return score_roots(_results(spark, tables_dir, ["student_id", "subject", "score"]))


def exam_result_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = run_folder(spark, "exam_result_ingest")
    run_result_ingest_job(_results(spark, tables_dir), f"{root}/results", f"{root}/quarantine")
    return spark.read.parquet(f"{root}/results")


# The same results in SQL over tables registered under their names.

VALID_SCORE_SQL = r"""CASE WHEN regexp_matches(regexp_replace(score, '^\s+|\s+$', '', 'g'),
  '^[+-]?[0-9]+$') THEN TRY_CAST(regexp_replace(score, '^\s+|\s+$', '', 'g') AS INTEGER) END"""

# Rounds the shortest decimal form of a double half away from zero.
ROUND2_SQL = "CAST(round(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE)"

PASS_MARKS_SQL = """
SELECT *, CASE WHEN grade IS NULL OR subject IS NULL THEN NULL
               WHEN subject = 'Biology' THEN starts_with(grade, 'A')
               ELSE starts_with(grade, 'A') OR starts_with(grade, 'B') OR starts_with(grade, 'C')
          END AS passed
FROM exam_results
"""

TOP_GRADES_SQL = "SELECT *, grade = 'A+' AS top_grade FROM exam_results"

TOP_SCORE_SQL = f"SELECT subject, max({VALID_SCORE_SQL}) AS max_score FROM exam_results GROUP BY subject"

SUBJECT_YEAR_STATS_SQL = f"""
SELECT subject, year, {ROUND2_SQL.format(x=f"avg({VALID_SCORE_SQL})")} AS mean_score,
       {ROUND2_SQL.format(x=f"stddev_samp({VALID_SCORE_SQL})")} AS stddev_score
FROM exam_results GROUP BY subject, year
"""

MODERN_ART_SQL = r"""
SELECT * FROM exam_results WHERE subject = 'Modern Art'
  AND regexp_matches(regexp_replace(year, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+$')
  AND TRY_CAST(regexp_replace(year, '^\s+|\s+$', '', 'g') AS INTEGER) >= 2007
"""

FRENCH_SCORES_SQL = "SELECT score, year FROM exam_results WHERE subject = 'French'"

FRENCH_MEAN_SQL = f"SELECT avg({VALID_SCORE_SQL}) AS mean_score FROM exam_results WHERE subject = 'French'"

VALID_SCORE_BIGINT_SQL = VALID_SCORE_SQL.replace("AS INTEGER", "AS BIGINT")

SCORE_TOTALS_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS results, CAST(count({VALID_SCORE_BIGINT_SQL}) AS BIGINT) AS scored,
       CAST(coalesce(sum({VALID_SCORE_BIGINT_SQL}), 0) AS BIGINT) AS score_sum
FROM exam_results
"""

SCORE_ROOTS_SQL = f"""
SELECT student_id, subject, score,
       CASE WHEN score < 0 THEN CAST('NaN' AS DOUBLE) ELSE sqrt(CAST(score AS DOUBLE)) END AS root
FROM (
  SELECT student_id, subject, {VALID_SCORE_SQL} AS score FROM exam_results)
WHERE score IS NOT NULL
"""

RESULT_INGEST_SQL = r"""
WITH trimmed AS (SELECT student_id, exam_center_id,
    regexp_replace(subject, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS subject,
    regexp_replace(year, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS year,
    regexp_replace(quarter, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS quarter,
    regexp_replace(score, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS score,
    upper(regexp_replace(grade, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g')) AS grade FROM exam_results)
SELECT DISTINCT student_id, exam_center_id,
       array_to_string(list_transform(regexp_split_to_array(subject, '[ \t\n\x0B\f\r]+'),
                                      lambda w: upper(w[1]) || lower(w[2:])), ' ') AS subject,
       CAST(year AS INTEGER) AS year, CAST(quarter AS INTEGER) AS quarter,
       TRY_CAST(score AS INTEGER) AS score, nullif(grade, '') AS grade
FROM trimmed WHERE subject <> '' AND regexp_matches(year, '^[0-9]{4}$') AND regexp_matches(quarter, '^[1-4]$')
  AND regexp_matches(score, '^[+-]?[0-9]+$') AND TRY_CAST(score AS INTEGER) BETWEEN 0 AND 100
"""
