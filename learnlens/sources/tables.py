"""Stored Parquet tables, one file or folder per table under a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, tables_dir: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """Read one table; naming the columns keeps the scan to them."""
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df
