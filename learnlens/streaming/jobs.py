"""Streaming jobs with checkpoints and idempotent result tables.

Every job takes its input stream, a result folder and a checkpoint folder;
restarting with the same checkpoint resumes where the last run stopped,
without losing or recounting records. ``trigger`` is passed to
``DataStreamWriter.trigger``: ``{"availableNow": True}`` replays what is
there and stops, ``{"processingTime": "2 seconds"}`` runs continuously.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil, gcd

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from learnlens.operators.ordering import top_k_per_group
from learnlens.streaming.sinks import DAY, HOUR, replace_partitions, upsert_batch, write_batch
from learnlens.streaming.windows import runs_of_panes, tumbling_counts, windows_of_runs

REPLAY = {"availableNow": True}


def finish(query: StreamingQuery) -> None:
    """Wait for a replay to drain its input and raise the query's error, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def start_append(stream: DataFrame, table: str, checkpoint: str,
                 trigger: dict | None = None) -> StreamingQuery:
    """Append rows to a Parquet table; the file sink's log makes each row land once."""
    return (stream.writeStream.format("parquet").outputMode("append")
            .option("checkpointLocation", checkpoint).trigger(**(trigger or REPLAY))
            .start(table))


def start_tumbling_upsert(events: DataFrame, time_col: str, keys: Sequence[str], length: str,
                          table: str, checkpoint: str, weight: int = 1, value: str = "total",
                          start: str = "window_start", end: str | None = "window_end",
                          trigger: dict | None = None, period_s: int = HOUR) -> StreamingQuery:
    """Count per tumbling window and key; emit changed groups and upsert them into
    ``<table>/current``, of which every trigger rewrites the periods it changes.

    No watermark: a late record updates its old window.
    """
    counts = tumbling_counts(events, time_col, keys, length, weight, value, start, end)

    def write(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(batch, batch_id, table, [start, *keys], start, period_s)

    return (counts.writeStream.outputMode("update").foreachBatch(write)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or REPLAY)).start())


def start_final_windows(events: DataFrame, time_col: str, keys: Sequence[str], length: str,
                        delay: str, table: str, checkpoint: str, weight: int = 1,
                        value: str = "total", trigger: dict | None = None) -> StreamingQuery:
    """Count per tumbling window and emit each window once, when the watermark
    (latest time seen minus ``delay``) passes its end; later records are dropped."""
    counts = tumbling_counts(events.withWatermark(time_col, delay), time_col, keys, length,
                             weight, value)
    return start_append(counts, table, checkpoint, trigger)


def start_complete(result: DataFrame, table: str, checkpoint: str,
                   trigger: dict | None = None) -> StreamingQuery:
    """Re-emit the whole aggregate on every trigger (complete mode), for results small
    enough to rewrite, such as totals per key, and the only mode in which a stream may be
    sorted. The table holds the last two results in turn; ``read_complete`` returns the newest."""
    def write(batch: DataFrame, batch_id: int) -> None:
        replace_partitions(batch.withColumns({"turn": F.lit(batch_id % 2), "batch_id": F.lit(batch_id)}),
                           table, "turn")

    return (result.writeStream.outputMode("complete").foreachBatch(write)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or REPLAY)).start())


def read_complete(spark, table: str) -> DataFrame:
    """The newest complete result written by ``start_complete``."""
    results = spark.read.parquet(table)
    newest = results.agg(F.max("batch_id")).first()[0]
    return results.where(F.col("batch_id") == newest).drop("turn", "batch_id")


def start_split_once(rows: DataFrame, key: str, usable: Column, columns: Sequence[Column],
                     table: str, quarantine: str, checkpoint: str,
                     trigger: dict | None = None) -> StreamingQuery:
    """Land each ``key`` once: as ``columns`` in ``table`` where ``usable`` (never null)
    holds, and else unchanged in ``quarantine``; both also name the batch.

    Copies may arrive any time later, so the stream's state remembers every key; keep
    it in RocksDB (``build_session(rocksdb_state=True)``) when there are many.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_batch(batch.where(usable).select(*columns), table, batch_id)
            write_batch(batch.where(~usable), quarantine, batch_id)
        finally:
            batch.unpersist()

    return (rows.dropDuplicates([key]).writeStream.foreachBatch(write)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or REPLAY)).start())


def start_micro_batch_totals(stream: DataFrame, keys: Sequence[str], table: str,
                             checkpoint: str, weight: int = 1, value: str = "total",
                             trigger: dict | None = None) -> StreamingQuery:
    """Per-key totals of each micro-batch on its own, written once per batch id
    (a rerun batch replaces its rows); no state is kept between batches."""
    def write(batch: DataFrame, batch_id: int) -> None:
        totals = batch.groupBy(*keys).agg((F.count(F.lit(1)) * F.lit(weight)).cast("bigint")
                                          .alias(value))
        write_batch(totals, table, batch_id)

    return (stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or REPLAY)).start())


def start_sliding(events: DataFrame, time_col: str, keys: Sequence[str], length_s: int, slide_s: int,
                  table: str, checkpoint: str, weight: int = 1, value: str = "total",
                  top: int | None = None, ties: Sequence[str] = (), trigger: dict | None = None,
                  period_s: int = HOUR, as_runs: bool = False) -> StreamingQuery:
    """Count per sliding window and key, through panes as long as the slide.

    The stream keeps one total per pane. Every trigger upserts its changed panes in
    ``<table>/panes`` and rewrites, from the panes, the periods of ``<table>/windows`` that
    they reach into; with ``top`` also those periods' boards in ``<table>/boards``.

    A record lies in length / slide windows. With ``as_runs`` the job keeps, in place of
    windows, runs of windows with one total in ``<table>/runs``, a few rows per pane at most;
    ``windows_of_runs`` gives their windows.
    """
    if top and as_runs:
        raise ValueError("boards are ranked from windows, not from runs")
    panes = tumbling_counts(events, time_col, keys, f"{slide_s} seconds", weight, value,
                            start="pane_start", end=None)
    # Periods that a window can reach beyond the one it starts in.
    reach = ceil((length_s - slide_s) / period_s)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        changed = upsert_batch(batch, batch_id, f"{table}/panes", ["pane_start", *keys], "pane_start", period_s)
        if not changed:
            return
        periods = sorted({p - i for p in changed for i in range(reach + 1)})
        near = sorted({p + i for p in periods for i in range(reach + 1)})
        current = spark.read.parquet(f"{table}/panes/current").where(F.col("period").isin(near))
        runs = runs_of_panes(current, keys, length_s, slide_s, value, span_s=gcd(period_s, DAY))
        runs = runs.withColumn("period", F.floor(F.col("first") / period_s)).where(F.col("period").isin(periods))
        if as_runs:
            replace_partitions(runs, f"{table}/runs", "period")
            return
        totals = windows_of_runs(runs, [*keys, "period"], length_s, slide_s, value)
        replace_partitions(totals, f"{table}/windows", "period")
        if top:
            totals = spark.read.parquet(f"{table}/windows").where(F.col("period").isin(periods))
            board = top_k_per_group(totals, ["window_start"], value, ties, top)
            replace_partitions(board.withColumn("rank", F.col("rank").cast("int")), f"{table}/boards", "period")

    return (panes.writeStream.outputMode("update").foreachBatch(write)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or REPLAY)).start())
