"""Connected components of links between ids, without gathering them anywhere.

Every partition first reduces its links to a forest by union-find. Alternating
large-star and small-star steps then pull each id to the smallest one it can
reach, in a logarithmic number of rounds; each round is a written table, so a
lost executor costs no more than the round at hand. The smallest id of a large
component has links to all others; no task gathers them.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlens.llm.frequent_keys import join_counted


class UnionFind:
    """Disjoint sets whose root is their smallest member."""

    def __init__(self):
        self.parent: dict[int, int] = {}

    def find(self, x: int) -> int:
        parent = self.parent
        root = x
        while parent.setdefault(root, root) != root:
            root = parent[root]
        while parent[x] != root:
            parent[x], x = root, parent[x]
        return root

    def union(self, a: int, b: int) -> None:
        a, b = self.find(a), self.find(b)
        if a != b:
            self.parent[max(a, b)] = min(a, b)

    def forest(self) -> list[tuple[int, int]]:
        """(member, root) of every member that is not its own root."""
        return [(x, r) for x in list(self.parent) if (r := self.find(x)) != x]


def local_forest(batches):
    sets = UnionFind()
    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            sets.union(a, b)
    rows = sets.forest()
    for i in range(0, len(rows), 50_000):
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, pa.int64()) for c in zip(*rows[i:i + 50_000])], names=["a", "b"])


def connected_components(links: DataFrame, path: str) -> DataFrame:
    """(id, component) of every linked id; the component is the smallest id reachable.

    ``links`` has two long columns. Nulls and links of an id with itself are ignored.
    ``path`` is a fresh shared folder for the rounds.
    """
    spark = links.sparkSession
    first, second = links.columns
    edges = (links.select(F.col(first).alias("a"), F.col(second).alias("b")).where("a != b")
             .mapInArrow(local_forest, "a long, b long"))
    state, turn = None, 0
    while True:
        target = f"{path}/round-{turn}"
        edges.write.parquet(target)
        edges = spark.read.parquet(target)
        reached = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if tuple(reached) == state or not reached[0]:
            break
        state, turn = tuple(reached), turn + 1
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("m"), F.count("*").alias("n")).select(
            "a", F.least("a", "m").alias("m"), "n")
        large = join_counted(both.where("b > a"), low, "a", 2 * reached[0], F.xxhash64("b")).select(
            F.col("b").alias("a"), F.col("m").alias("b"), F.col("a").alias("via"))
        low = large.groupBy("a").agg(F.min("b").alias("m"), F.count("*").alias("n"))
        small = join_counted(large, low, "a", reached[0], F.xxhash64("via")).select(
            F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"),
            F.col("m").alias("b"))
        edges = small.distinct()
    roots = edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots)
