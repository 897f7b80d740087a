"""Joins whose keys may hold a large part of all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A key is frequent when it holds more than one row in this many, so fewer keys than this are.
FREQUENT_KEYS = 10_000


def join_counted(rows: DataFrame, facts: DataFrame, key: str, total: int, stand_in: Column) -> DataFrame:
    """``rows`` with the facts of their key, without gathering a frequent key in one task.

    ``facts`` has one row for each key, with ``n``, the number of rows that have it;
    ``total`` is the number of all these rows. Frequent keys get their facts by a
    broadcast, whose size is bounded by ``FREQUENT_KEYS``. Their rows then go through the
    join of the other keys under ``stand_in``, a value of the key's type that differs
    from row to row; it does no harm if that equals some key. Rows whose key is null or
    has no facts are left out.
    """
    found = F.struct(*(c for c in facts.columns if c not in (key, "n")))
    frequent = facts.where(F.col("n") > total / FREQUENT_KEYS).select(
        F.col(key).alias("_frequent"), found.alias("_known"))
    others = facts.select(F.col(key).alias("_other"), found.alias("_found"))
    marked = rows.join(F.broadcast(frequent), F.col(key) == F.col("_frequent"), "left").withColumn(
        "_place", F.when(F.col("_known").isNull(), F.col(key)).otherwise(stand_in))
    return (marked.join(others, F.col("_place") == F.col("_other"), "left")
            .withColumn("_facts", F.coalesce("_known", "_found")).where("_facts is not null")
            .select(*rows.columns, "_facts.*"))
