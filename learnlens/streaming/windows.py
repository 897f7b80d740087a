"""Time-window counts for batch and streaming DataFrames.

Windows start at whole multiples of the slide since 1970-01-01 UTC and are
half-open, [start, start + length).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from learnlens.functions.numbers import safe_cast
from learnlens.streaming.sinks import DAY


def decode_views(records: DataFrame) -> DataFrame:
    """Message records to (partition, offset, timestamp, course_name), text unchanged."""
    return records.select("partition", "offset", "timestamp",
                          safe_cast("value", "string").alias("course_name"))


def watched_views(records: DataFrame) -> DataFrame:
    """Decoded view records with a course name (null payloads left out)."""
    return (records.select("timestamp", safe_cast("value", "string").alias("course_name"))
            .where(F.col("course_name").isNotNull()))


def enrich(stream: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Attach a dimension's columns to every record by ``key`` (null when unknown).

    A stream-static left join; the dimension is broadcast when its size is
    proven small, so records are never shuffled for the lookup.
    """
    from learnlens.operators.joins import broadcast_if_small
    return stream.join(broadcast_if_small(dimension), key, "left")


def _measure(weight: int) -> Column:
    return (F.count(F.lit(1)) * F.lit(weight)).cast("bigint")


def tumbling_counts(df: DataFrame, time_col: str, keys: Sequence[str], length: str,
                    weight: int = 1, value: str = "total", start: str = "window_start",
                    end: str | None = "window_end") -> DataFrame:
    """weight × rows per tumbling window and key."""
    grouped = df.groupBy(F.window(time_col, length).alias("_w"), *keys).agg(
        _measure(weight).alias(value))
    cols = [F.col("_w.start").alias(start)]
    if end:
        cols.append(F.col("_w.end").alias(end))
    return grouped.select(*cols, *keys, value)


def sliding_counts(df: DataFrame, time_col: str, keys: Sequence[str], length: str, slide: str,
                   weight: int = 1, value: str = "total") -> DataFrame:
    """weight × rows per sliding window and key, counted directly (each row in every window)."""
    return (df.groupBy(F.window(time_col, length, slide).alias("_w"), *keys)
            .agg(_measure(weight).alias(value))
            .select(F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"),
                    *keys, value))


def runs_of_panes(panes: DataFrame, keys: Sequence[str], length_s: int, slide_s: int,
                  value: str = "total", pane_col: str = "pane_start", span_s: int = DAY) -> DataFrame:
    """Runs of consecutive sliding windows with one total, from slide-sized pane totals.

    A pane starting at p lies in the windows starting at p - (n - 1)·slide
    ... p, n = length / slide: it raises a running total at the first one and
    lowers it after the last, so no row is made per window. ``first`` is the
    start of a run's first window and ``until`` that of the next one after the
    run, in seconds since 1970. Totals run within spans of ``span_s`` seconds,
    which no run crosses, so a key's whole history is never one task's.
    Pane totals are positive.
    """
    if length_s % slide_s:
        raise ValueError("window length must be a whole number of slides")
    p, span = F.unix_seconds(F.col(pane_col)), F.col("_span")

    def first_start(span: Column) -> Column:
        return F.ceil(span * span_s / slide_s) * slide_s

    opens = F.greatest(F.col("_p") - (length_s - slide_s), first_start(span))
    closes = F.least(F.col("_p") + slide_s, first_start(span + 1))
    steps = F.inline(F.array(F.struct(opens.alias("first"), F.col(value).alias("_step")),
                             F.struct(closes.alias("first"), (-F.col(value)).alias("_step"))))
    spans = F.sequence(F.floor((p - (length_s - slide_s)) / span_s), F.floor(p / span_s))
    in_order = Window.partitionBy(*keys, "_span").orderBy("first")
    running = F.sum("_step").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (panes.select(p.alias("_p"), F.explode(spans).alias("_span"), *keys, value)
            .repartition(*keys, "_span").select("_span", *keys, steps)
            .select("first", F.lead("first").over(in_order).alias("until"), *keys,
                    running.cast("bigint").alias(value))
            .where((F.col("until") > F.col("first")) & (F.col(value) > 0)))


def windows_of_runs(runs: DataFrame, keys: Sequence[str], length_s: int, slide_s: int,
                    value: str = "total") -> DataFrame:
    """One row per window of the runs that ``runs_of_panes`` gives."""
    starts = F.explode(F.sequence(F.col("first"), F.col("until") - slide_s, F.lit(slide_s).cast("bigint")))
    return (runs.select(starts.alias("_ws"), *keys, value)
            .select(F.timestamp_seconds("_ws").alias("window_start"),
                    F.timestamp_seconds(F.col("_ws") + F.lit(length_s)).alias("window_end"),
                    *keys, value))
