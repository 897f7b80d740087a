"""Keywords of the course subtitles.

Lines are normalised (ASCII letters and white space kept, lower-cased),
split on single spaces, stripped of stop words and counted. Counting is a
grouped aggregate with map-side combining, so heavy-tailed word frequencies
collapse before the shuffle; the stop list is a size-checked broadcast
anti-join; the top 50 is a per-task top-k, never a global sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from learnlens.functions.text import has_content, normalize_text, token_array
from learnlens.operators.joins import remove_stop_words
from learnlens.operators.ordering import top_k, top_k_per_group
from learnlens.sources.files import read_text
from learnlens.sources.tables import load_table


def line_tokens(lines: DataFrame, text_col: str = "text") -> DataFrame:
    """Lines with their kept tokens as an array; blank lines after normalising drop out."""
    norm = normalize_text(text_col)
    return (lines.withColumn("_norm", norm).where(has_content("_norm"))
            .withColumn("tokens", token_array("_norm")).drop("_norm", text_col))


def positioned_tokens(lines: DataFrame) -> DataFrame:
    """One row per token with its 0-based position among the line's kept tokens."""
    return (line_tokens(lines.select("line_id", "course_id", "text"))
            .select("line_id", "course_id",
                    F.posexplode("tokens").alias("position", "token"))
            .select("line_id", "course_id", F.col("position").cast("int"), "token"))


def word_counts(lines: DataFrame, stop_words: DataFrame, min_length: int = 1,
                text_col: str = "text") -> DataFrame:
    """Occurrences of every token that is not a stop word (and has ``min_length`` chars)."""
    words = line_tokens(lines.select(text_col), text_col).select(F.explode("tokens").alias("word"))
    if min_length > 1:
        words = words.where(F.length("word") >= min_length)
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("total"))
    return remove_stop_words(counts, stop_words)


def keyword_top(lines: DataFrame, stop_words: DataFrame, k: int = 50,
                min_length: int = 1, text_col: str = "text") -> DataFrame:
    """The k most frequent non-stop words, ties by word (code point order)."""
    return top_k(word_counts(lines, stop_words, min_length, text_col), "total", ["word"], k)


def derive_stop_words(lines: DataFrame, group_col: str = "course_id") -> DataFrame:
    """Words present in at least one line of every group (every course).

    The number of groups is a scalar subquery over all lines, so the
    comparison needs no join or driver round trip.
    """
    groups = lines.select(F.count_distinct(group_col)).scalar()
    presence = (line_tokens(lines.select(group_col, "text"))
                .select(group_col, F.explode("tokens").alias("word"))
                .groupBy("word").agg(F.count_distinct(group_col).alias("_groups")))
    return presence.where(F.col("_groups") == groups).select("word")


def word_weights(lines: DataFrame) -> DataFrame:
    """How much every word sets a course apart: its occurrences there times the logarithm of
    all courses over those that use it. Words of every course are left out."""
    all_courses = lines.select(F.count_distinct("course_id")).scalar()
    counts = (line_tokens(lines.select("course_id", "text"))
              .select("course_id", F.explode("tokens").alias("word"))
              .groupBy("course_id", "word").agg(F.count(F.lit(1)).alias("occurrences")))
    return (counts.withColumn("courses", F.count(F.lit(1)).over(Window.partitionBy("word")))
            .withColumn("_all", all_courses).where(F.col("courses") < F.col("_all"))
            .withColumn("score", F.col("occurrences") * F.ln(F.col("_all") / F.col("courses"))).drop("_all"))


def distinctive_words(lines: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` words of every course that set it apart: frequent there, rare elsewhere."""
    scored = word_weights(lines).withColumn("_rounded", F.round("score", 6))
    return (top_k_per_group(scored, ["course_id"], "_rounded", ["word"], k)
            .select("course_id", "rank", "word", "occurrences", "courses", "score"))


def similar_courses(lines: DataFrame, k: int = 5) -> DataFrame:
    """For each course, the ``k`` others whose word weights are most alike, by cosine.

    A word joins the courses that use it, of which the catalog has a bounded number, and
    products are summed before they are shuffled: at most one row per pair of courses and task.
    """
    users = word_weights(lines).groupBy("word").agg(F.collect_list(F.struct("course_id", "score")).alias("used"))
    products = (users.select("used", F.explode("used").alias("a")).select("a", F.explode("used").alias("b"))
                .groupBy(F.col("a.course_id").alias("course_id"), F.col("b.course_id").alias("other_course_id"))
                .agg(F.sum(F.col("a.score") * F.col("b.score")).alias("product")))
    # A course's product with itself is its sum of squared weights.
    own = F.when(F.col("course_id") == F.col("other_course_id"), F.col("product"))
    lengths = (F.max(own).over(Window.partitionBy(c)) for c in ("course_id", "other_course_id"))
    others = (products.withColumns(dict(zip(("_a", "_b"), lengths))).where("course_id != other_course_id")
              .withColumn("similarity", F.least(F.col("product") / F.sqrt("_a") / F.sqrt("_b"), F.lit(1.0)))
              .withColumn("_rounded", F.round("similarity", 6)))
    return (top_k_per_group(others, ["course_id"], "_rounded", ["other_course_id"], k)
            .select("course_id", "rank", "other_course_id", "similarity"))


def read_word_list(spark: SparkSession, uri: str, fmt: str = "parquet") -> DataFrame:
    """A word list: a text file of one word per line, or a Parquet table with ``word``."""
    if fmt == "text":
        words = read_text(spark, uri, "word")
        if words.where(F.col("word").startswith("PAR1")).limit(1).count():
            raise ValueError(f"{uri} holds Parquet files, not text")
        return words
    if fmt == "parquet":
        return spark.read.parquet(uri).select("word")
    raise ValueError(f"unknown word list format {fmt!r}")


def run_keyword_job(spark: SparkSession, text_uri: str, stop_words_uri: str, output_path: str,
                    k: int | None = 50, stop_words_format: str = "parquet") -> None:
    """Read subtitle text and a stop list from files or object storage, and write
    the top-k words, or every count when ``k`` is None."""
    lines = read_text(spark, text_uri, "text")
    stops = read_word_list(spark, stop_words_uri, stop_words_format)
    result = word_counts(lines, stops) if k is None else keyword_top(lines, stops, k)
    result.write.mode("errorifexists").parquet(output_path)


def write_stop_words(stop_words: DataFrame, uri: str, fmt: str = "parquet") -> None:
    """Write a stop list where the keyword job reads it.

    Parquet keeps every word exactly; a text file (one word per line) cannot
    hold a word that contains a line break, so text refuses such lists.
    """
    words = stop_words.select("word")
    if fmt == "parquet":
        words.write.mode("errorifexists").parquet(uri)
    elif fmt == "text":
        broken = words.where(F.col("word").rlike("[\\n\\r]")).limit(1).count()
        if broken:
            raise ValueError("a stop word holds a line break; write the list as parquet")
        words.write.mode("errorifexists").text(uri)
    else:
        raise ValueError(f"unknown word list format {fmt!r}")


# Bound queries ---------------------------------------------------------------

def _lines(spark, tables_dir):
    return load_table(spark, tables_dir, "subtitle_lines", ["line_id", "course_id", "text"])


def _stops(spark, tables_dir):
    return load_table(spark, tables_dir, "stop_words", ["word"])


def keyword_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keyword_top(_lines(spark, tables_dir), _stops(spark, tables_dir))


def keyword_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return word_counts(_lines(spark, tables_dir), _stops(spark, tables_dir))


def keyword_ranking_min_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keyword_top(_lines(spark, tables_dir), _stops(spark, tables_dir), min_length=2)


def subtitle_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return positioned_tokens(_lines(spark, tables_dir))


def stop_word_derivation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return derive_stop_words(_lines(spark, tables_dir))


def course_distinctive_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinctive_words(_lines(spark, tables_dir))


def course_similar_content(spark: SparkSession, tables_dir: str) -> DataFrame:
    return similar_courses(_lines(spark, tables_dir))


# The same results in SQL over tables registered under their names.

TOKENS_CTE = r"""
norm AS (SELECT line_id, course_id,
                lower(regexp_replace(text, '[^A-Za-z \t\n\x0B\f\r]', '', 'g')) AS t
         FROM subtitle_lines),
toks AS (SELECT line_id, course_id, unnest(list_filter(string_split(t, ' '), lambda x: x <> '')) AS word
         FROM norm WHERE regexp_matches(t, '[^ \t\n\x0B\f\r]'))
"""

WORD_COUNTS_SQL = f"""
WITH {TOKENS_CTE}
SELECT word, CAST(count(*) AS BIGINT) AS total FROM toks
WHERE word NOT IN (SELECT word FROM stop_words WHERE word IS NOT NULL)
GROUP BY word
"""

KEYWORD_TOP_SQL = WORD_COUNTS_SQL + "ORDER BY total DESC, word LIMIT 50\n"

KEYWORD_TOP_MIN_LENGTH_SQL = f"""
WITH {TOKENS_CTE}
SELECT word, CAST(count(*) AS BIGINT) AS total FROM toks
WHERE word NOT IN (SELECT word FROM stop_words WHERE word IS NOT NULL) AND length(word) >= 2
GROUP BY word ORDER BY total DESC, word LIMIT 50
"""

POSITIONED_TOKENS_SQL = r"""
WITH norm AS (SELECT line_id, course_id,
                     lower(regexp_replace(text, '[^A-Za-z \t\n\x0B\f\r]', '', 'g')) AS t
              FROM subtitle_lines),
arr AS (SELECT line_id, course_id, list_filter(string_split(t, ' '), lambda x: x <> '') AS a
        FROM norm WHERE regexp_matches(t, '[^ \t\n\x0B\f\r]'))
SELECT line_id, course_id, CAST(i - 1 AS INTEGER) AS position, a[i] AS token
FROM arr, range(1, len(a) + 1) r(i)
"""

STOP_WORDS_SQL = f"""
WITH {TOKENS_CTE}
SELECT word FROM toks GROUP BY word
HAVING count(DISTINCT course_id) = (SELECT count(DISTINCT course_id) FROM subtitle_lines)
"""

DISTINCTIVE_WORDS_SQL = f"""
WITH {TOKENS_CTE},
counts AS (SELECT course_id, word, count(*) AS occurrences FROM toks GROUP BY course_id, word),
spread AS (SELECT *, count(*) OVER (PARTITION BY word) AS courses,
                  (SELECT count(DISTINCT course_id) FROM subtitle_lines) AS all_courses FROM counts),
scored AS (SELECT *, occurrences * ln(all_courses / courses) AS score FROM spread
           WHERE courses < all_courses)
SELECT course_id, CAST(row_number() OVER (PARTITION BY course_id
         ORDER BY round(score, 6) DESC, word) AS INTEGER) AS rank,
       word, occurrences, courses, score
FROM scored QUALIFY rank <= 50
"""

SIMILAR_COURSES_SQL = f"""
WITH {TOKENS_CTE},
counts AS (SELECT course_id, word, count(*) AS occurrences FROM toks GROUP BY course_id, word),
weights AS (SELECT course_id, word, occurrences * ln((SELECT count(DISTINCT course_id) FROM subtitle_lines)
                   / count(*) OVER (PARTITION BY word)) AS w FROM counts),
lengths AS (SELECT course_id, sqrt(sum(w * w)) AS length FROM weights GROUP BY course_id),
pairs AS (SELECT a.course_id, b.course_id AS other_course_id, sum(a.w * b.w) AS product
          FROM weights a JOIN weights b ON a.word = b.word AND a.course_id <> b.course_id AND a.w > 0 GROUP BY ALL)
SELECT p.course_id, CAST(row_number() OVER (PARTITION BY p.course_id
         ORDER BY round(product / a.length / b.length, 6) DESC, other_course_id) AS INTEGER) AS rank,
       other_course_id, product / a.length / b.length AS similarity
FROM pairs p JOIN lengths a ON p.course_id = a.course_id JOIN lengths b ON other_course_id = b.course_id
QUALIFY rank <= 5
"""
