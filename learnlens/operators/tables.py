"""Running SQL over named DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def sql_over_views(spark: SparkSession, query: str, **tables: DataFrame) -> DataFrame:
    """Run SQL over the given DataFrames, each registered as a temporary view
    under its keyword name (for example ``logs=df`` makes ``logs`` queryable)."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)
