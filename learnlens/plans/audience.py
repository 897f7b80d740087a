"""Who watches, who comes back, and what they watch next.

Most reports first bring each viewer down to a small set (months, or courses of the
catalog), so repeat views and hot accounts collapse before the only large shuffle.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from learnlens.functions.time import parse_view_datetime
from learnlens.operators.joins import broadcast_if_small
from learnlens.operators.ordering import top_k_per_group
from learnlens.plans.catalog import CLEAN_VIEWS_SQL, VIEW_TIME_SQL, clean_views
from learnlens.plans.engagement import catalog_pairs
from learnlens.session import run_folder
from learnlens.sources.tables import load_table

# A view later than this after the one before it begins a session. View times are whole
# seconds, so the half second lets a view at exactly 30 minutes stay in the session.
SESSION_GAP = "30 minutes 500 milliseconds"
# Registers of a viewer sketch, as a power of two: counts are off by 0.8% on average.
SKETCH_LOG2 = 14
REACH_DAYS = (1, 7, 30)
PATH_SHARE, PATH_VIEWERS = 0.01, 10


def month_retention(views: DataFrame) -> DataFrame:
    """Per month of first viewing and month since: how many of those viewers watched.

    Views without a user or a valid time are left out.
    """
    month = F.trunc(parse_view_datetime("date_and_time"), "month")
    months = (views.select("user_id", month.alias("month"))
              .where(F.col("user_id").isNotNull() & F.col("month").isNotNull())
              .groupBy("user_id").agg(F.collect_set("month").alias("months")))
    counts = (months.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
              .groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("viewers")))
    # Every viewer of a cohort watched in its first month.
    first = F.when(F.col("month") == F.col("cohort_month"), F.col("viewers"))
    size = F.max(first).over(Window.partitionBy("cohort_month"))
    return (counts.withColumn("cohort_size", size)
            .withColumn("retention", F.col("viewers") / F.col("cohort_size")))


def also_watched(views: DataFrame, chapters: DataFrame, k: int = 5) -> DataFrame:
    """For each course, the ``k`` other courses that most of its viewers watched too.

    Viewers with the same courses are counted together before courses are paired, so
    the pairs grow with the number of different course sets, not with the viewers.
    """
    catalog = broadcast_if_small(catalog_pairs(chapters), probe=chapters)
    sets = (views.select("user_id", "chapter_id")
            .where(F.col("user_id").isNotNull() & F.col("chapter_id").isNotNull())
            .join(catalog, "chapter_id")
            .groupBy("user_id").agg(F.sort_array(F.collect_set("course_id")).alias("courses"))
            .groupBy("courses").agg(F.count(F.lit(1)).alias("viewers")))
    shared = (sets.select("courses", "viewers", F.explode("courses").alias("course_id"))
              .select("course_id", F.explode("courses").alias("other_course_id"), "viewers")
              .groupBy("course_id", "other_course_id").agg(F.sum("viewers").alias("shared_viewers")))
    # A course shares all of its viewers with itself.
    itself = F.when(F.col("other_course_id") == F.col("course_id"), F.col("shared_viewers"))
    viewers = F.max(itself).over(Window.partitionBy("course_id"))
    others = shared.withColumn("_viewers", viewers).where("other_course_id != course_id")
    return (top_k_per_group(others, ["course_id"], "shared_viewers", ["other_course_id"], k)
            .select("course_id", "rank", "other_course_id", "shared_viewers",
                    (F.col("shared_viewers") / F.col("_viewers")).alias("share")))


def sessions(views: DataFrame) -> DataFrame:
    """Viewing sessions of every user, from clean views: first and last view, distinct
    chapters and courses."""
    found = (views.select("user_id", "chapter_id", "course_id", "viewed_at").distinct()
             .groupBy("user_id", F.session_window("viewed_at", SESSION_GAP))
             .agg(F.min("viewed_at").alias("session_start"), F.max("viewed_at").alias("session_end"),
                  F.size(F.collect_set("chapter_id")).cast("bigint").alias("chapters"),
                  F.size(F.collect_set("course_id")).cast("bigint").alias("courses")))
    return found.drop("session_window")


def viewer_sketches(views: DataFrame) -> DataFrame:
    """A sketch of the distinct viewers of every course and day of clean views.

    Sketches merge, so the stored table answers any range of days and set of courses.
    """
    return (views.groupBy(F.to_date("viewed_at").alias("day"), "course_id")
            .agg(F.hll_sketch_agg("user_id", SKETCH_LOG2).alias("viewers")))


def audience_reach(sketches: DataFrame, days=REACH_DAYS) -> DataFrame:
    """Distinct viewers of every course, and of all together (null course), on each day and
    in the longer spans of ``days`` that end with it, where the longest holds a view."""
    whole = sketches.groupBy("day").agg(F.hll_union_agg("viewers").alias("viewers"))
    sketches = sketches.unionByName(whole.withColumn("course_id", F.lit(None).cast("int")))
    last = sketches.select(F.max("day")).scalar()
    ahead = F.sequence("day", F.least(F.date_add("day", max(days) - 1), last))
    shown = sketches.select("course_id", F.explode(ahead).alias("day"), F.lit(None).cast("binary").alias("viewers")).distinct()
    # Only the views' own days carry a sketch; a row per course and day gathers them.
    grid = shown.unionByName(sketches).groupBy("course_id", "day").agg(F.first("viewers", ignorenulls=True).alias("viewers"))
    order = Window.partitionBy("course_id").orderBy(F.unix_date("day"))
    return grid.select("day", "course_id", *[
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("viewers").over(order.rangeBetween(1 - n, 0))), F.lit(0))
        .alias(f"viewers_{n}") for n in days])


def learning_paths(views: DataFrame, share: float = PATH_SHARE, viewers: int = PATH_VIEWERS) -> DataFrame:
    """Sequences of two or more courses that at least ``share`` of the users of clean views,
    and no fewer than ``viewers``, started in that order."""
    starts = views.groupBy("user_id", "course_id").agg(F.min("viewed_at").alias("at"))
    steps = (starts.groupBy("user_id", "at").agg(F.sort_array(F.collect_list("course_id")).alias("courses"))
             .groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct("at", "courses"))).alias("steps"))
             .select(F.col("steps.courses").alias("sequence")).persist(StorageLevel.MEMORY_AND_DISK))
    try:
        users = steps.count()
        # A hair below the bound, which the filter then checks in whole numbers.
        least = max(viewers, share * users) - 0.5
        found = PrefixSpan(minSupport=min(1.0, max(0.0, least / max(users, 1))), maxPatternLength=1_000_000,
                           maxLocalProjDBSize=32_000_000).findFrequentSequentialPatterns(steps)
        found = found.where((F.col("freq") >= viewers) & (F.col("freq") >= F.lit(share) * users)
                            & (F.size("sequence") > 1) & F.forall("sequence", lambda step: F.size(step) == 1))
        return found.select(F.array_join(F.transform("sequence", lambda step: step[0].cast("string")), ">").alias("path"),
                            F.size("sequence").alias("courses"), F.col("freq").alias("viewers"),
                            (F.col("freq") / users).alias("share"))
    finally:
        steps.unpersist()


# Bound queries ---------------------------------------------------------------

def viewer_month_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return month_retention(load_table(spark, tables_dir, "chapter_views", ["user_id", "date_and_time"]))


def course_also_watched(spark: SparkSession, tables_dir: str) -> DataFrame:
    return also_watched(load_table(spark, tables_dir, "chapter_views", ["user_id", "chapter_id"]),
                        load_table(spark, tables_dir, "chapters", ["chapter_id", "course_id"]))


def _clean_views(spark, tables_dir):
    return clean_views(load_table(spark, tables_dir, "chapter_views"),
                       load_table(spark, tables_dir, "chapters", ["chapter_id", "course_id"]))


def viewer_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions(_clean_views(spark, tables_dir))


def course_audience_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    stored = f"{run_folder(spark, 'course_audience_reach')}/sketches"
    viewer_sketches(_clean_views(spark, tables_dir)).write.parquet(stored)
    return audience_reach(spark.read.parquet(stored))


def course_learning_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return learning_paths(_clean_views(spark, tables_dir))


# The same results in SQL over tables registered under their names.

MONTH_RETENTION_SQL = f"""
WITH months AS (SELECT DISTINCT user_id, CAST(date_trunc('month', {VIEW_TIME_SQL}) AS DATE) AS month
                FROM chapter_views WHERE user_id IS NOT NULL AND {VIEW_TIME_SQL} IS NOT NULL),
firsts AS (SELECT user_id, min(month) AS cohort_month FROM months GROUP BY user_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM firsts GROUP BY cohort_month)
SELECT cohort_month, month, count(*) AS viewers, cohort_size, count(*) / cohort_size AS retention
FROM months JOIN firsts USING (user_id) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, month, cohort_size
"""

ALSO_WATCHED_SQL = """
WITH watched AS (SELECT DISTINCT v.user_id, c.course_id
                 FROM chapter_views v JOIN chapters c ON v.chapter_id = c.chapter_id
                 WHERE v.user_id IS NOT NULL),
sizes AS (SELECT course_id, count(*) AS viewers FROM watched GROUP BY course_id),
shared AS (SELECT a.course_id, b.course_id AS other_course_id, count(*) AS shared_viewers
           FROM watched a JOIN watched b ON a.user_id = b.user_id AND a.course_id <> b.course_id
           GROUP BY a.course_id, b.course_id)
SELECT course_id, CAST(row_number() OVER (PARTITION BY course_id
         ORDER BY shared_viewers DESC, other_course_id) AS INTEGER) AS rank,
       other_course_id, shared_viewers, shared_viewers / viewers AS share
FROM shared JOIN sizes USING (course_id) QUALIFY rank <= 5
"""

SESSIONS_SQL = f"""
WITH views AS ({CLEAN_VIEWS_SQL}),
cuts AS (SELECT *, viewed_at - lag(viewed_at) OVER user > INTERVAL 30 MINUTES AS later FROM views
         WINDOW user AS (PARTITION BY user_id ORDER BY viewed_at)),
numbered AS (SELECT *, count(*) FILTER (later) OVER (PARTITION BY user_id ORDER BY viewed_at) AS n FROM cuts)
SELECT user_id, min(viewed_at) AS session_start, max(viewed_at) AS session_end,
       count(DISTINCT chapter_id) AS chapters, count(DISTINCT course_id) AS courses
FROM numbered GROUP BY user_id, n
"""

# Exact numbers of distinct viewers; the report itself estimates them.
REACH_SQL = f"""
WITH views AS (SELECT DISTINCT CAST(viewed_at AS DATE) AS day, course_id, user_id FROM ({CLEAN_VIEWS_SQL})),
days AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM views),
both_levels AS (SELECT * FROM views UNION SELECT day, NULL, user_id FROM views)
SELECT d.day, course_id, count(DISTINCT user_id) FILTER (v.day = d.day) AS viewers_1,
       count(DISTINCT user_id) FILTER (v.day > d.day - 7) AS viewers_7, count(DISTINCT user_id) AS viewers_30
FROM days d JOIN both_levels v ON v.day BETWEEN d.day - 29 AND d.day GROUP BY d.day, course_id
"""
