"""Total orders and bounded top-k selections."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sort_desc(df: DataFrame, metric: str, ties: Sequence[str] = ()) -> DataFrame:
    """Order by a metric descending, breaking ties by the given keys ascending."""
    return df.orderBy(F.col(metric).desc(), *[F.col(t).asc() for t in ties])


def top_k(df: DataFrame, metric: str, ties: Sequence[str] = (), k: int = 50) -> DataFrame:
    """The k largest rows; Spark runs this as a per-task top-k, never a global sort."""
    return sort_desc(df, metric, ties).limit(k)


def head_rows(df: DataFrame, order_by: Sequence, n: int = 20) -> DataFrame:
    """The first n rows in a stated order (what ``show`` or ``take`` would print)."""
    return df.orderBy(*order_by).limit(n)


def top_k_per_group(df: DataFrame, group: Sequence[str], metric: str, ties: Sequence[str] = (),
                    k: int = 50, rank_col: str = "rank") -> DataFrame:
    """The k largest rows of each group, numbered 1..k without shared ranks."""
    from pyspark.sql import Window

    order = [F.col(metric).desc(), *[F.col(t).asc() for t in ties]]
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
