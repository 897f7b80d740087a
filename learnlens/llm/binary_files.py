"""Whole binary files written and read through Spark's own file committer.

Each row becomes one file on whatever store the path names, so lost or repeated
tasks leave no half-written or doubled files and no worker needs its own access
to the store. Spark ends each file with one newline, which formats must allow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FILE_NUMBERS = r"part-(\d+)-.*-c(\d+)\."


def write_binary_files(contents: DataFrame, path: str, column: str = "content") -> None:
    """Write the binary column, one file per row, in partition and row order."""
    (contents.select(F.col(column).cast("string"))
     .write.option("maxRecordsPerFile", 1).text(path))


def read_binary_files(spark: SparkSession, path: str) -> DataFrame:
    """(part, number, content) of each file; (part, number) is the written order."""
    name = F.element_at(F.split("path", "/"), -1)
    return (spark.read.format("binaryFile").load(path).where(F.col("length") > 1)
            .select(F.regexp_extract(name, FILE_NUMBERS, 1).cast("int").alias("part"),
                    F.regexp_extract(name, FILE_NUMBERS, 2).cast("int").alias("number"),
                    "content"))
