"""Text and CSV inputs as the platform exports them.

Each reader returns a DataFrame and declares its schema wherever one is
known, so no extra pass over the data is spent on inference.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_text(spark: SparkSession, uri: str, column: str = "line") -> DataFrame:
    """One row per line of a text file or folder (local, HDFS or ``s3a://``)."""
    return spark.read.text(uri).withColumnRenamed("value", column)


def read_csv_header(spark: SparkSession, path: str) -> DataFrame:
    """CSV with a header row; every column is read as text."""
    return spark.read.csv(path, header=True, inferSchema=False)


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """CSV with a header and types inferred from the data (costs one more scan)."""
    return spark.read.csv(path, header=True, inferSchema=True)


def read_csv_glob(spark: SparkSession, pattern: str, schema: T.StructType | str | None = None,
                  header: bool = True) -> DataFrame:
    """Many CSV files matched by a glob, read as one table."""
    reader = spark.read.option("header", header)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(pattern)


def _as_struct(schema: T.StructType | str) -> T.StructType:
    if isinstance(schema, T.StructType):
        return schema
    return T._parse_datatype_string(schema)


def read_csv_positional(spark: SparkSession, path: str, schema: T.StructType | str,
                        header: bool = False) -> DataFrame:
    """Headerless CSV whose leading fields carry the declared columns.

    Fields are read as text (quoted fields may hold commas; further trailing
    fields are ignored) and then cast strictly: a value that is not of the
    declared type fails the job instead of turning into null.
    """
    target = _as_struct(schema)
    text_schema = T.StructType([T.StructField(f.name, T.StringType(), True) for f in target])
    raw = (spark.read.option("header", header).option("mode", "PERMISSIVE")
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
           .schema(text_schema).csv(path))
    return raw.select(*[
        (F.col(f.name) if isinstance(f.dataType, T.StringType)
         else strict_cast(F.col(f.name), f.dataType, f.name)).alias(f.name)
        for f in target])


def strict_cast(col, dtype: T.DataType, name: str):
    """Cast that fails the job on a value that is present but not castable."""
    casted = col.try_cast(dtype)
    return F.when(col.isNotNull() & casted.isNull(),
                  F.raise_error(F.concat(F.lit(f"bad value in {name}: "), col))).otherwise(casted) \
        .cast(dtype)


def from_rows(spark: SparkSession, rows: Iterable, schema: T.StructType | str) -> DataFrame:
    """A small table from literal rows, for dimensions kept in code."""
    return spark.createDataFrame(list(rows), schema)
