"""Result tables of streams, and console or topic sinks.

Spark may run a micro-batch again after a failure. Result tables are therefore Parquet
partitioned by batch or by period of time, and a batch replaces whole partitions (Spark's
dynamic partition overwrite), so that a second run leaves the same rows as the first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

HOUR, DAY, YEAR = 3600, 86_400, 366 * 86_400


def replace_partitions(df: DataFrame, table: str, *by: str) -> None:
    """Write ``df``, replacing the partitions that it has rows for and leaving all others."""
    (df.write.partitionBy(*by).mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").parquet(table))


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Add a micro-batch's rows; a rerun of the same batch replaces them."""
    replace_partitions(df.withColumn("batch_id", F.lit(batch_id)), table, "batch_id")


def read_result(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """The table's rows with the columns of ``schema``; none where nothing was written yet."""
    none = spark.createDataFrame([], schema)
    try:
        return spark.read.parquet(table).select(*none.columns)
    except AnalysisException as missing:
        if missing.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return none


def period_of(time: str | Column, seconds: int) -> Column:
    """Number of the period of ``seconds`` since 1970-01-01 UTC that holds a time."""
    return F.floor(F.unix_seconds(time) / seconds)


def upsert_batch(batch: DataFrame, batch_id: int, table: str, keys: Sequence[str], time_col: str,
                 period_s: int) -> list[int]:
    """Upsert a batch's changed groups by ``keys``; returns the periods they lie in.

    The groups are kept by batch in ``<table>/changes``. The periods they touch are then
    rewritten in ``<table>/current`` from all changes there, so a failure between the two
    steps loses nothing: the rerun batch does both again.
    """
    spark, changes = batch.sparkSession, f"{table}/changes"
    changed = batch.withColumn("period", period_of(time_col, period_s)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        periods = [r["period"] for r in changed.select("period").distinct().collect()]
        if not periods:
            return []
        replace_partitions(changed.withColumn("batch_id", F.lit(batch_id)), changes, "period", "batch_id")
    finally:
        changed.unpersist()
    rows = spark.read.option("basePath", changes).parquet(*[f"{changes}/period={p}" for p in periods])
    values = [c for c in batch.columns if c not in keys]
    newest = rows.groupBy("period", *keys).agg(*[F.max_by(c, "batch_id").alias(c) for c in values])
    replace_partitions(newest, f"{table}/current", "period")
    return periods


def console_writer(result: DataFrame, rows: int = 50, truncate: bool = False,
                   mode: str = "update", trigger: dict | None = None,
                   checkpoint: str | None = None):
    """Start a query printing a bounded slice of each batch (for operators watching
    a job); ``trigger`` is as for the other jobs, e.g. ``{"processingTime": "2 seconds"}``."""
    writer = (result.writeStream.format("console").outputMode(mode)
              .option("numRows", rows).option("truncate", truncate))
    if trigger:
        writer = writer.trigger(**trigger)
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    return writer.start()


def topic_writer(records: DataFrame, servers: str, topic: str, checkpoint: str):
    """Start a query publishing key/value records to a topic (needs the Kafka connector)."""
    return (records.select("key", "value").writeStream.format("kafka")
            .option("kafka.bootstrap.servers", servers).option("topic", topic)
            .option("checkpointLocation", checkpoint).start())
