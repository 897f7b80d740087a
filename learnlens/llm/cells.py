"""Compare members of a group without one task holding the group.

Members are dealt into blocks by hash. A cell holds two blocks of a group (or one,
with itself), so two members meet in exactly one cell, a task's memory is bounded by
two blocks, and no row is ever made for a pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def block_of(key: str, blocks: Column) -> Column:
    """The block, from 0 to ``blocks`` - 1, that a member is dealt into."""
    return F.pmod(F.xxhash64(F.lit(29), key), blocks).cast("int")


def deal_into_cells(members: DataFrame, group: str, block: Column, partners: Column) -> DataFrame:
    """Each member once per cell it belongs to, with ``cell`` and its own ``block``.

    A member meets the blocks 0 to ``partners`` - 1 of its group. All members of a block
    have the same number of partners, and a block meets those that it is a partner of.
    """
    other = F.explode(F.sequence(F.lit(0), F.col("_partners") - 1))
    return (members.withColumns({"block": block, "_partners": partners.cast("int")})
            .withColumn("_other", other)
            .withColumn("cell", F.struct(group, F.least("block", "_other").alias("i"),
                                         F.greatest("block", "_other").alias("j")))
            .drop("_other", "_partners"))
