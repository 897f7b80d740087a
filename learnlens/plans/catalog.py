"""Course catalog checks, chapter-view ingest and view-record publishing.

Ingest turns the raw view export into a typed table with the viewing time
parsed and the course attached, and sets every unusable row aside unchanged,
so usable plus quarantined rows always equal the input. Publishing turns
views into the message records the streaming jobs consume. Both join the
large view log to the small catalog with a size-checked broadcast: no
shuffle of the views at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlens.functions.time import parse_view_datetime
from learnlens.operators.joins import broadcast_if_small
from learnlens.plans.engagement import catalog_pairs
from learnlens.sources.tables import load_table


def catalog_findings(chapters: DataFrame, titles: DataFrame) -> DataFrame:
    """One row per catalog problem: (issue, course_id, chapter_id, rows).

    Issues: a chapter on several rows, a chapter under several courses, a
    course with chapters but no title row, a titled course without chapters,
    a null title.
    """
    per_chapter = chapters.groupBy("chapter_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("course_id").alias("courses"))
    repeated = per_chapter.where(F.col("rows") > 1).select(
        F.lit("repeated_chapter").alias("issue"), F.lit(None).cast("int").alias("course_id"),
        "chapter_id", "rows")
    many = (chapters.join(per_chapter.where(F.col("courses") > 1).select("chapter_id"),
                          "chapter_id", "left_semi")
            .groupBy("course_id", "chapter_id").agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit("chapter_in_many_courses").alias("issue"), "course_id", "chapter_id",
                    "rows"))
    title_ids = titles.select("course_id").where(F.col("course_id").isNotNull())
    untitled = (chapters.where(F.col("course_id").isNotNull())
                .join(title_ids, "course_id", "left_anti")
                .groupBy("course_id").agg(F.count(F.lit(1)).alias("rows"))
                .select(F.lit("untitled_course").alias("issue"), "course_id",
                        F.lit(None).cast("int").alias("chapter_id"), "rows"))
    empty = (titles.join(chapters.select("course_id"), "course_id", "left_anti")
             .select(F.lit("course_without_chapters").alias("issue"), "course_id",
                     F.lit(None).cast("int").alias("chapter_id"), F.lit(1).cast("bigint").alias("rows")))
    null_title = titles.where(F.col("title").isNull()).select(
        F.lit("null_title").alias("issue"), "course_id",
        F.lit(None).cast("int").alias("chapter_id"), F.lit(1).cast("bigint").alias("rows"))
    return repeated.unionByName(many).unionByName(untitled).unionByName(empty) \
        .unionByName(null_title)


def tag_views(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """Raw view rows with the course and parsed time attached and a usable flag."""
    catalog = broadcast_if_small(catalog_pairs(chapters), probe=chapters)
    viewed_at = parse_view_datetime("date_and_time")
    tagged = views.join(catalog, "chapter_id", "left").withColumn("viewed_at", viewed_at)
    usable = (F.col("user_id").isNotNull() & F.col("chapter_id").isNotNull()
              & F.col("course_id").isNotNull() & F.col("viewed_at").isNotNull())
    return tagged.withColumn("usable", usable)


def clean_views(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """Usable views: ids present, chapter in the catalog, time parsed (repeats kept)."""
    return (tag_views(views, chapters).where("usable")
            .select("user_id", "chapter_id", "course_id", "viewed_at"))


def quarantined_views(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """Unusable view rows, exactly as they came in."""
    return tag_views(views, chapters).where(~F.col("usable")).select(*views.columns)


def run_view_ingest_job(views: DataFrame, chapters: DataFrame, clean_path: str,
                        quarantine_path: str) -> dict[str, int]:
    """Write usable views and quarantined rows to their tables; return both counts."""
    clean_views(views, chapters).write.mode("errorifexists").parquet(clean_path)
    quarantined_views(views, chapters).write.mode("errorifexists").parquet(quarantine_path)
    spark = views.sparkSession
    return {"usable": spark.read.parquet(clean_path).count(),
            "quarantined": spark.read.parquet(quarantine_path).count()}


def view_records(views: DataFrame, chapters: DataFrame, titles: DataFrame) -> DataFrame:
    """One message record per view: null key, course title as UTF-8 value, viewing time."""
    catalog = broadcast_if_small(catalog_pairs(chapters), probe=chapters)
    titled = broadcast_if_small(titles.select("course_id", "title"))
    return (views.select("chapter_id", "date_and_time")
            .join(catalog, "chapter_id", "left")
            .join(titled, "course_id", "left")
            .select(F.lit(None).cast("binary").alias("key"),
                    F.encode("title", "UTF-8").alias("value"),
                    parse_view_datetime("date_and_time").alias("timestamp")))


def publish_records(records: DataFrame, servers: str, topic: str) -> None:
    """Write key/value records to a message topic (needs the Kafka connector)."""
    (records.select("key", "value").write.format("kafka")
     .option("kafka.bootstrap.servers", servers).option("topic", topic).save())


# Bound queries ---------------------------------------------------------------

def chapter_catalog_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog_findings(load_table(spark, tables_dir, "chapters", ["chapter_id", "course_id"]),
                            load_table(spark, tables_dir, "course_titles", ["course_id", "title"]))


def chapter_view_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_views(load_table(spark, tables_dir, "chapter_views"),
                       load_table(spark, tables_dir, "chapters", ["chapter_id", "course_id"]))


def view_event_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    return view_records(load_table(spark, tables_dir, "chapter_views"),
                        load_table(spark, tables_dir, "chapters", ["chapter_id", "course_id"]),
                        load_table(spark, tables_dir, "course_titles", ["course_id", "title"]))


# The same results in SQL over tables registered under their names.

VIEW_TIME_SQL = r"""CASE WHEN regexp_matches(date_and_time,
  '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}( [0-9]{1,2}:[0-9]{2}:[0-9]{2}|T[0-9]{1,2}:[0-9]{2}:[0-9]{2}Z)$')
  THEN try_strptime(regexp_replace(regexp_replace(date_and_time, 'T', ' '), 'Z$', ''),
                    '%Y-%m-%d %H:%M:%S') END"""

CATALOG_FINDINGS_SQL = """
WITH per_chapter AS (SELECT chapter_id, count(*) AS n, count(DISTINCT course_id) AS courses
                     FROM chapters GROUP BY chapter_id)
SELECT 'repeated_chapter' AS issue, CAST(NULL AS INTEGER) AS course_id, chapter_id,
       CAST(n AS BIGINT) AS rows FROM per_chapter WHERE n > 1
UNION ALL
SELECT 'chapter_in_many_courses', course_id, chapter_id, CAST(count(*) AS BIGINT)
FROM chapters WHERE chapter_id IN (SELECT chapter_id FROM per_chapter WHERE courses > 1)
GROUP BY course_id, chapter_id
UNION ALL
SELECT 'untitled_course', course_id, CAST(NULL AS INTEGER), CAST(count(*) AS BIGINT)
FROM chapters WHERE course_id IS NOT NULL
  AND course_id NOT IN (SELECT course_id FROM course_titles WHERE course_id IS NOT NULL)
GROUP BY course_id
UNION ALL
SELECT 'course_without_chapters', course_id, CAST(NULL AS INTEGER), CAST(1 AS BIGINT)
FROM course_titles t
WHERE NOT EXISTS (SELECT 1 FROM chapters c WHERE c.course_id = t.course_id)
UNION ALL
SELECT 'null_title', course_id, CAST(NULL AS INTEGER), CAST(1 AS BIGINT)
FROM course_titles WHERE title IS NULL
"""

CLEAN_VIEWS_SQL = f"""
SELECT v.user_id, v.chapter_id, c.course_id,
       CAST({VIEW_TIME_SQL.replace('date_and_time', 'v.date_and_time')} AS TIMESTAMP) AS viewed_at
FROM chapter_views v JOIN (SELECT DISTINCT chapter_id, course_id FROM chapters) c
  ON v.chapter_id = c.chapter_id
WHERE v.user_id IS NOT NULL
  AND {VIEW_TIME_SQL.replace('date_and_time', 'v.date_and_time')} IS NOT NULL
"""

VIEW_RECORDS_SQL = f"""
SELECT CAST(NULL AS BLOB) AS key, encode(t.title) AS value,
       CAST({VIEW_TIME_SQL.replace('date_and_time', 'v.date_and_time')} AS TIMESTAMP) AS timestamp
FROM chapter_views v
LEFT JOIN (SELECT DISTINCT chapter_id, course_id FROM chapters) c ON v.chapter_id = c.chapter_id
LEFT JOIN course_titles t ON c.course_id = t.course_id
"""
