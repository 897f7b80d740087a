import os

import pytest
from pyspark.sql import functions as F
from learnlens.sources.tables import load_table
from learnlens.streaming import jobs
from learnlens.streaming.sinks import HOUR, read_result
from learnlens.streaming.sources import read_table_stream
from learnlens.streaming.windows import runs_of_panes, sliding_counts, tumbling_counts, watched_views, windows_of_runs


def stage_in_parts(spark, table, folder, parts, order_col):
    """Write a table as several files, oldest rows first, one file per part."""
    df = table.withColumn("_part", F.ntile(parts).over(
        __import__("pyspark.sql.window", fromlist=["Window"]).Window.orderBy(order_col)))
    paths = []
    for i in range(1, parts + 1):
        path = os.path.join(folder, f"part{i}")
        df.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _move_parts(spark, paths, target, base=1_700_000_000):
    """Link staged files into a stream source folder with increasing modification times."""
    os.makedirs(target, exist_ok=True)
    for i, p in enumerate(paths):
        for name in os.listdir(p):
            if name.endswith(".parquet"):
                dst = os.path.join(target, f"{i:03d}-{name}")
                os.link(os.path.join(p, name), dst)
                os.utime(dst, (base + 10 * i, base + 10 * i))


def test_final_windows_drop_late_rows(spark, scratch):
    import datetime as dt
    t0 = dt.datetime(2024, 5, 1, 0, 0, 0)
    # Spark drops a record as late once an earlier batch's watermark has passed
    # its window, so the late record follows two batches after the jump.
    rows = [(t0, b"a"), (t0 + dt.timedelta(minutes=30), b"a"),
            (t0 + dt.timedelta(minutes=31), b"a"),
            (t0 + dt.timedelta(seconds=30), b"a"),  # late by 30.5 minutes
            (t0 + dt.timedelta(hours=2), b"b")]
    source = os.path.join(scratch, "src")
    schema = "timestamp timestamp, value binary"
    for i, row in enumerate(rows):
        spark.createDataFrame([row], schema).coalesce(1).write.parquet(os.path.join(source, f"f{i}"))
    files = os.path.join(scratch, "files")
    _move_parts(spark, [os.path.join(source, f"f{i}") for i in range(len(rows))], files)
    stream = read_table_stream(spark, files, max_files_per_trigger=1,
                               schema=spark.createDataFrame([], schema).schema)
    out = os.path.join(scratch, "out")
    jobs.finish(jobs.start_final_windows(watched_views(stream), "timestamp", ["course_name"],
                                         "2 minutes", "10 minutes", out,
                                         os.path.join(scratch, "ckpt"), 5, "seconds_watched"))
    got = sorted((r.window_start.minute, r.window_start.hour, r.seconds_watched)
                 for r in spark.read.parquet(out).collect())
    # The first window closed before its late record arrived; the last is still open.
    assert got == [(0, 0, 5), (30, 0, 10)]


def test_complete_mode_rewrites_whole_result(spark, sf001, scratch):
    logs = load_table(spark, sf001, "app_logs")
    parts = stage_in_parts(spark, logs, os.path.join(scratch, "staged"), 3, "log_id")
    source = os.path.join(scratch, "source")
    _move_parts(spark, parts, source)
    stream = read_table_stream(spark, source, max_files_per_trigger=1, schema=logs.schema)
    table = os.path.join(scratch, "totals")
    result = stream.groupBy("level").agg(F.count(F.lit(1)).alias("total"))
    jobs.finish(jobs.start_complete(result, table, os.path.join(scratch, "ckpt")))
    got = jobs.read_complete(spark, table)
    expected = logs.groupBy("level").agg(F.count(F.lit(1)).alias("total"))
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_landing_is_exactly_once_across_restart(spark, sf001, scratch):
    from learnlens.streaming.windows import decode_views
    records = load_table(spark, sf001, "view_reports")
    parts = stage_in_parts(spark, records, os.path.join(scratch, "staged"), 3, "offset")
    source = os.path.join(scratch, "source")
    _move_parts(spark, parts[:2], source)
    table, ckpt = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")

    def run():
        stream = read_table_stream(spark, source, max_files_per_trigger=1, schema=records.schema)
        jobs.finish(jobs.start_append(decode_views(stream), table, ckpt))

    run()
    run()  # a restart with nothing new adds nothing
    _move_parts(spark, parts[2:], source + "_more", base=1_800_000_000)
    for name in os.listdir(source + "_more"):
        os.link(os.path.join(source + "_more", name), os.path.join(source, "z" + name))
    run()
    landed = spark.read.parquet(table)
    assert landed.count() == records.count()
    assert landed.select("partition", "offset").distinct().count() == records.count()


@pytest.mark.parametrize("length,slide,span", [(120, 2, 86_400), (120, 2, 60), (70, 7, 60), (10, 10, 3600)])
def test_runs_hold_the_directly_counted_windows(spark, length, slide, span):
    # Made-up lines on both sides of midnight and of 1970, some at one time, one without a level.
    rows = [(level, second) for second in (-3, 0, 1, 2, 2, 59, 60, 300, 86_390, 86_401, 86_401)
            for level in ("WARN", "INFO")] + [(None, 5)]
    lines = spark.createDataFrame(rows, "level string, s long").select("level", F.timestamp_seconds("s").alias("at"))
    panes = tumbling_counts(lines, "at", ["level"], f"{slide} seconds", start="pane_start", end=None)
    runs = runs_of_panes(panes, ["level"], length, slide, span_s=span)
    got = windows_of_runs(runs, ["level"], length, slide)
    expected = sliding_counts(lines, "at", ["level"], f"{length} seconds", f"{slide} seconds")
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_console_sink_prints_updates(spark, sf001, scratch):
    from learnlens.streaming.sinks import console_writer
    stream = read_table_stream(spark, os.path.join(sf001, "app_logs.parquet"))
    counts = stream.groupBy("level").agg(F.count(F.lit(1)).alias("total"))
    query = console_writer(counts, rows=5, trigger={"availableNow": True},
                           checkpoint=os.path.join(scratch, "ckpt"))
    jobs.finish(query)
    assert query.lastProgress["numInputRows"] == load_table(spark, sf001, "app_logs").count()
