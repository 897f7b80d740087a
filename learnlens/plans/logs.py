"""Server-log reports: lines per level, per level and month or year, and a
level × month pivot.

Levels are kept as stored (case, padding and null included). Event times are
parsed from text; a line whose time is missing or malformed still counts,
under a null month or year, so every report sums to the number of lines.
Each report is one grouped aggregate with map-side combining; the pivot names
its twelve month columns up front, so Spark needs no extra job to find them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlens.functions.text import split_field
from learnlens.functions.time import (MONTH_NAMES, date_label, month_number,
                                      parse_log_datetime)
from learnlens.operators.aggregates import count_by, pivot_count
from learnlens.sources.files import read_csv_glob
from learnlens.sources.tables import load_table

LOG_CSV_SCHEMA = "level STRING, datetime STRING"


def level_counts(logs: DataFrame, level_col: str = "level") -> DataFrame:
    """Lines per level, null as its own level."""
    return count_by(logs, level_col, name="total")


def level_counts_from_lines(lines: DataFrame, sep: str = ":", line_col: str = "line") -> DataFrame:
    """Lines per level where the level is the first field of a raw line."""
    return level_counts(lines.select(split_field(line_col, sep, 0).alias("level")))


def dated_counts(logs: DataFrame) -> DataFrame:
    """Per level, lines that carry any datetime text; ordered by level, null first."""
    return (logs.groupBy("level").agg(F.count("datetime").alias("dated"))
            .orderBy(F.col("level").asc_nulls_first()))


def period_report(logs: DataFrame, period: str = "month") -> DataFrame:
    """Lines per level and month name (years merged, calendar order) or per year."""
    ts = parse_log_datetime("datetime")
    if period == "month":
        grouped = count_by(logs.select("level", date_label(ts, "MMMM").alias("month")),
                           "level", "month", name="total")
        return (grouped.withColumn("_m", month_number("month"))
                .orderBy(F.col("_m").asc_nulls_first(), F.col("level").asc_nulls_first())
                .drop("_m"))
    if period == "year":
        return count_by(logs.select("level", date_label(ts, "yyyy").alias("year")),
                        "level", "year", name="total")
    raise ValueError(f"unknown period {period!r}")


def month_pivot(logs: DataFrame) -> DataFrame:
    """One row per level with a dated line, one count column per month; empty cells null."""
    months = logs.select("level", date_label(parse_log_datetime("datetime"), "MMMM").alias("month"))
    return pivot_count(months.where(F.col("month").isNotNull()), "level", "month", MONTH_NAMES)


def read_log_csv(spark: SparkSession, path: str) -> DataFrame:
    """A log export with a header and declared text columns."""
    return read_csv_glob(spark, path, LOG_CSV_SCHEMA, header=True)


# Bound queries ---------------------------------------------------------------

def _logs(spark, tables_dir):
    return load_table(spark, tables_dir, "app_logs", ["level", "datetime"])


def log_level_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return level_counts(_logs(spark, tables_dir))


def log_level_dated_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dated_counts(_logs(spark, tables_dir))


def log_month_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return period_report(_logs(spark, tables_dir), "month")


def log_year_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return period_report(_logs(spark, tables_dir), "year")


def log_level_month_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return month_pivot(_logs(spark, tables_dir))


# The same results in SQL over tables registered under their names.

LOG_TIME_SQL = r"""CASE WHEN regexp_matches(datetime,
  '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{2}:[0-9]{2}$')
  THEN try_strptime(datetime, '%Y-%m-%d %H:%M:%S') END"""

LEVEL_COUNTS_SQL = "SELECT level, CAST(count(*) AS BIGINT) AS total FROM app_logs GROUP BY level"

DATED_COUNTS_SQL = """
SELECT level, CAST(count(datetime) AS BIGINT) AS dated FROM app_logs
GROUP BY level ORDER BY level ASC NULLS FIRST
"""

MONTH_REPORT_SQL = f"""
SELECT level, month, total FROM (
  SELECT level, strftime({LOG_TIME_SQL}, '%B') AS month,
         month({LOG_TIME_SQL}) AS m, CAST(count(*) AS BIGINT) AS total
  FROM app_logs GROUP BY level, month, m)
ORDER BY m ASC NULLS FIRST, level ASC NULLS FIRST
"""

YEAR_REPORT_SQL = f"""
SELECT level, strftime({LOG_TIME_SQL}, '%Y') AS year, CAST(count(*) AS BIGINT) AS total
FROM app_logs GROUP BY level, year
"""

MONTH_PIVOT_SQL = "SELECT level, " + ", ".join(
    f"CAST(NULLIF(count(*) FILTER (WHERE month({LOG_TIME_SQL}) = {i + 1}), 0) AS BIGINT) AS {m}"
    for i, m in enumerate(MONTH_NAMES)) + f"""
FROM app_logs WHERE {LOG_TIME_SQL} IS NOT NULL GROUP BY level
"""
