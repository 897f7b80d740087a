"""Course engagement: who saw how much of which course, and the ranking it gives.

A viewer earns tier points from the share of a course's chapters they have
seen (repeat views count once); a course's score is the sum over its viewers.
The heavy input is the view log. It is joined to the chapter catalog with a
size-checked broadcast, so views are never shuffled on the (skewed) chapter
key, and distinct chapters per (user, course) are counted in one aggregation
whose map-side pre-aggregation collapses repeat views and hot accounts before
the only large shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlens.functions.numbers import ratio
from learnlens.functions.rules import tier_points
from learnlens.operators.joins import broadcast_if_small, is_small
from learnlens.operators.ordering import sort_desc
from learnlens.sources.files import read_csv_positional
from learnlens.sources.tables import load_table

VIEW_SCHEMA = "user_id BIGINT, chapter_id INT, date_and_time STRING"
CHAPTER_SCHEMA = "chapter_id INT, course_id INT"
TITLE_SCHEMA = "course_id INT, title STRING"


def catalog_pairs(chapters: DataFrame) -> DataFrame:
    """Distinct (chapter, course) pairs; a chapter exported twice appears once."""
    return (chapters.select("chapter_id", "course_id")
            .where(F.col("chapter_id").isNotNull() & F.col("course_id").isNotNull())
            .distinct())


def chapter_totals(chapters: DataFrame) -> DataFrame:
    """Distinct chapters per course in the catalog (titled or not).

    Counted over the distinct catalog pairs, so the plan shares their
    de-duplication with the join that attaches courses to views.
    """
    return (catalog_pairs(chapters).groupBy("course_id")
            .agg(F.count(F.lit(1)).alias("chapters")))


def distinct_views(views: DataFrame) -> DataFrame:
    """Distinct (user, chapter) pairs with how many rows each has."""
    return (views.where(F.col("user_id").isNotNull() & F.col("chapter_id").isNotNull())
            .groupBy("user_id", "chapter_id")
            .agg(F.count(F.lit(1)).alias("views")))


def chapter_popularity(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """Per viewed chapter: its course (null when not in the catalog), total views
    and distinct viewers. Views with a null user or chapter are left out.

    Counting viewers shuffles on (chapter, user), not on the chapter alone, so
    one very popular chapter is spread over many tasks.
    """
    counts = (views.where(F.col("user_id").isNotNull() & F.col("chapter_id").isNotNull())
              .groupBy("chapter_id")
              .agg(F.count(F.lit(1)).alias("views"), F.count_distinct("user_id").alias("viewers")))
    catalog = broadcast_if_small(catalog_pairs(chapters), probe=chapters)
    return counts.join(catalog, "chapter_id", "left").select(
        "chapter_id", "course_id", "views", "viewers")


def user_progress(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """Per user and course: chapters seen, course length, share seen and tier points."""
    small = is_small(chapters)
    catalog = catalog_pairs(chapters)
    totals = chapter_totals(chapters).withColumnRenamed("chapters", "total")
    if small:
        catalog, totals = F.broadcast(catalog), F.broadcast(totals)
    seen = (views.select("user_id", "chapter_id")
            .where(F.col("user_id").isNotNull() & F.col("chapter_id").isNotNull())
            .join(catalog, "chapter_id")
            .groupBy("user_id", "course_id")
            .agg(F.count_distinct("chapter_id").alias("seen")))
    share = ratio("seen", "total")
    return (seen.join(totals, "course_id")
            .select("user_id", "course_id", "seen", "total", share.alias("share"),
                    tier_points(share).alias("points")))


def course_ranking(views: DataFrame, chapters: DataFrame, titles: DataFrame) -> DataFrame:
    """Courses by summed tier points, highest first, ties by course id.

    Only courses with at least one counted view and a title row appear; a
    course whose viewers all score 0 stays with 0.
    """
    scores = (user_progress(views, chapters)
              .groupBy("course_id").agg(F.sum("points").cast("bigint").alias("score")))
    titled = broadcast_if_small(titles.select("course_id", "title"))
    return sort_desc(scores.join(titled, "course_id").select("course_id", "title", "score"),
                     "score", ["course_id"])


def run_course_ranking_job(spark: SparkSession, views_path: str, chapters_path: str,
                           titles_path: str, output_path: str, header: bool = False) -> int:
    """Rank courses from exported CSV files and write the ranking as Parquet.

    The files are read with declared schemas; a chapter or course id that is
    not an integer fails the job. Returns the number of ranked courses.
    """
    views = read_csv_positional(spark, views_path, VIEW_SCHEMA, header=header)
    chapters = read_csv_positional(spark, chapters_path, CHAPTER_SCHEMA, header=header)
    titles = read_csv_positional(spark, titles_path, TITLE_SCHEMA, header=header)
    ranking = course_ranking(views, chapters, titles)
    ranking.write.mode("errorifexists").parquet(output_path)
    return spark.read.parquet(output_path).count()


# Bound queries ---------------------------------------------------------------

def _views(spark, tables_dir):
    return load_table(spark, tables_dir, "chapter_views", ["user_id", "chapter_id"])


def _chapters(spark, tables_dir):
    return load_table(spark, tables_dir, "chapters", ["chapter_id", "course_id"])


def course_engagement_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return course_ranking(_views(spark, tables_dir), _chapters(spark, tables_dir),
                          load_table(spark, tables_dir, "course_titles", ["course_id", "title"]))


def user_course_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_progress(_views(spark, tables_dir), _chapters(spark, tables_dir))


def course_chapter_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return chapter_totals(_chapters(spark, tables_dir))


def distinct_chapter_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_views(_views(spark, tables_dir))


def chapter_view_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return chapter_popularity(_views(spark, tables_dir), _chapters(spark, tables_dir))


# The same results in SQL over tables registered under their names.

CATALOG_CTE = """
cat AS (SELECT DISTINCT chapter_id, course_id FROM chapters
        WHERE chapter_id IS NOT NULL AND course_id IS NOT NULL),
sizes AS (SELECT course_id, count(DISTINCT chapter_id) AS total FROM cat GROUP BY course_id),
seen AS (SELECT v.user_id, c.course_id, count(DISTINCT v.chapter_id) AS seen
         FROM chapter_views v JOIN cat c ON v.chapter_id = c.chapter_id
         WHERE v.user_id IS NOT NULL GROUP BY v.user_id, c.course_id),
progress AS (SELECT s.user_id, s.course_id, s.seen, t.total,
                    CAST(s.seen AS DOUBLE) / CAST(t.total AS DOUBLE) AS share
             FROM seen s JOIN sizes t ON s.course_id = t.course_id)
"""

POINTS_SQL = ("CASE WHEN share > 0.9 THEN 10 WHEN share > 0.5 THEN 4 "
              "WHEN share > 0.25 THEN 2 ELSE 0 END")

COURSE_RANKING_SQL = f"""
WITH {CATALOG_CTE}
SELECT p.course_id, t.title, CAST(sum({POINTS_SQL}) AS BIGINT) AS score
FROM progress p JOIN course_titles t ON p.course_id = t.course_id
GROUP BY p.course_id, t.title
ORDER BY score DESC, p.course_id
"""

USER_PROGRESS_SQL = f"""
WITH {CATALOG_CTE}
SELECT user_id, course_id, CAST(seen AS BIGINT) AS seen, CAST(total AS BIGINT) AS total, share,
       CAST({POINTS_SQL} AS INTEGER) AS points
FROM progress
"""

CHAPTER_TOTALS_SQL = """
SELECT course_id, CAST(count(DISTINCT chapter_id) AS BIGINT) AS chapters
FROM chapters WHERE course_id IS NOT NULL GROUP BY course_id
"""

DISTINCT_VIEWS_SQL = """
SELECT user_id, chapter_id, CAST(count(*) AS BIGINT) AS views
FROM chapter_views WHERE user_id IS NOT NULL AND chapter_id IS NOT NULL
GROUP BY user_id, chapter_id
"""

CHAPTER_POPULARITY_SQL = """
SELECT v.chapter_id, c.course_id, v.views, v.viewers FROM (
  SELECT chapter_id, CAST(count(*) AS BIGINT) AS views,
         CAST(count(DISTINCT user_id) AS BIGINT) AS viewers
  FROM chapter_views WHERE user_id IS NOT NULL AND chapter_id IS NOT NULL GROUP BY chapter_id) v
LEFT JOIN (SELECT DISTINCT chapter_id, course_id FROM chapters) c ON v.chapter_id = c.chapter_id
"""
