"""Streaming sources: stored tables replayed as streams, message topics, sockets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.getFileStatus(p).isDirectory()


def read_table_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                      schema=None) -> DataFrame:
    """Replay a Parquet table (a folder of files, or one file) as a stream.

    New files landing in the folder are picked up in modification order; the
    schema is taken from the table unless given.
    """
    schema = schema or spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return reader.load(path)
    parent, name = path.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).load(parent)


def read_kafka_stream(spark: SparkSession, servers: str, topics: str,
                      starting_offsets: str = "earliest") -> DataFrame:
    """Subscribe to message topics; rows carry key, value, topic, partition, offset, timestamp."""
    return (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("subscribe", topics).option("startingOffsets", starting_offsets).load())


def read_socket_stream(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Text lines from a TCP socket, each stamped with its arrival time (``received_at``)."""
    return (spark.readStream.format("socket").option("host", host).option("port", port)
            .option("includeTimestamp", True).load()
            .select(F.col("value").alias("line"), F.col("timestamp").alias("received_at")))
