"""Near-duplicate embeddings by tiled comparison in principal-component order.

Vectors are scaled to length one and rotated so that their leading components carry
the most variance. A tile of two blocks first multiplies the leading components only;
what the rest can still add is at most the product of the suffix norms, so most pairs
stop early. Pairs that reach the end are decided on the original vectors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlens.llm.cells import block_of, deal_into_cells
from learnlens.llm.components import UnionFind, connected_components
from learnlens.llm.frequent_keys import join_counted

MIN_COSINE = 0.93
BLOCK_VECTORS = 2048
# Leading components compared before a pair is looked at again, as parts of the dimensions.
STAGES = (1 / 8, 1 / 4, 1 / 2)
ROUNDING = 1e-6
TILE_ROWS = 512


def principal_axes(vectors: DataFrame, column: str) -> np.ndarray:
    """Orthonormal axes (dimensions x dimensions), by falling variance; a single vector or
    component has none, so that any axes do."""
    framed = vectors.select(array_to_vector(column).alias("v"))
    some = framed.head(2)
    width = some[0]["v"].size
    if width == 1 or len(some) == 1:
        return np.eye(width)
    return PCA(k=width, inputCol="v", outputCol="r").fit(framed).pc.toArray()


def similar_rows(left: np.ndarray, right: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Pairs (index into left, index into right) with a cosine of at least ``MIN_COSINE``."""
    left = left / np.linalg.norm(left, axis=1, keepdims=True)
    right = right / np.linalg.norm(right, axis=1, keepdims=True)
    a, b = left @ axes, right @ axes
    ends = sorted({max(1, int(len(axes) * part)) for part in STAGES})

    def rest(x: np.ndarray, end: int) -> np.ndarray:
        return np.linalg.norm(x[:, end:], axis=1)

    found = []
    for first in range(0, len(a), TILE_ROWS):
        tile = a[first:first + TILE_ROWS]
        product = tile[:, :ends[0]] @ b[:, :ends[0]].T
        reach = product + np.outer(rest(tile, ends[0]), rest(b, ends[0]))
        i, j = np.nonzero(reach >= MIN_COSINE - ROUNDING)
        partial = product[i, j]
        for start, end in zip(ends, ends[1:]):
            partial = partial + np.einsum("ij,ij->i", tile[i, start:end], b[j, start:end])
            going = partial + rest(tile, end)[i] * rest(b, end)[j] >= MIN_COSINE - ROUNDING
            i, j, partial = i[going], j[going], partial[going]
        exact = np.einsum("ij,ij->i", left[first + i], right[j]) >= MIN_COSINE
        found.append(np.column_stack([first + i[exact], j[exact]]))
    return np.concatenate(found)


def near_vectors(rows: DataFrame, path: str, key: str = "vec_id", vector: str = "embedding",
                 label: str = "label") -> DataFrame:
    """(key, n_links, component_id, kept) of every row.

    Vectors of one label link at a cosine of at least 0.93; ``n_links`` counts the other
    vectors linked directly and ``component_id`` is the smallest key reachable. Vectors
    that are null, zero or hold null or non-finite numbers, and rows without a label,
    link with nothing. Equal vectors are compared once and counted in full. Rows that
    share a key count as vectors of their own but are one node of a component. A row
    without a key has no component and is kept. ``path`` is a fresh shared folder.
    """
    spark = rows.sparkSession
    numbers = F.col(vector).cast("array<double>")
    finite = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists(numbers, lambda x: x != 0), F.lit(False))
    named = rows.select(F.col(key).cast("long").alias("id"), F.col(label).alias("label"),
                        F.transform(numbers, lambda x: x + 0.0).alias("v"), usable.alias("usable"))
    valid = named.where(F.col("usable") & F.col("label").isNotNull() & F.col("id").isNotNull())
    valid.groupBy("label", "v").agg(F.min("id").alias("id"), F.count("*").alias("copies")
                                    ).write.parquet(f"{path}/distinct")
    distinct = spark.read.parquet(f"{path}/distinct")
    if distinct.isEmpty():
        return named.select(F.col("id").alias(key), F.lit(0).cast("long").alias("n_links"),
                            F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    axes = principal_axes(distinct, "v")

    def compare(table: pa.Table) -> pa.Table:
        ids, block = table["id"].to_numpy(), table["block"].to_numpy()
        copies = table["copies"].to_numpy()
        points = table["v"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        cell = table["cell"][0].as_py()
        left, right = np.flatnonzero(block == cell["i"]), np.flatnonzero(block == cell["j"])
        links, found = np.zeros(len(ids), np.int64), UnionFind()
        if left.size and right.size:
            pairs = similar_rows(points[left], points[right], axes)
            a, b = left[pairs[:, 0]], right[pairs[:, 1]]
            if cell["i"] == cell["j"]:  # both directions of a pair are there, and each vector with itself
                a, b = a[a != b], b[a != b]
                np.add.at(links, a, copies[b])
            else:
                np.add.at(links, a, copies[b])
                np.add.at(links, b, copies[a])
            for x, y in zip(ids[a].tolist(), ids[b].tolist()):
                found.union(x, y)
        linked = np.flatnonzero(links)
        return pa.table({"at": table["at"].take(linked), "links": links[linked],
                         "root": pa.array([found.find(i) for i in ids[linked].tolist()], pa.int64())})

    # one vector may stand for several labels under one key, so links are counted per (id, label, v)
    members = distinct.withColumns({"at": F.xxhash64("id", "label", "v"), "kind": F.xxhash64("label")})
    blocks = members.groupBy("kind").agg(F.ceil(F.count("*") / BLOCK_VECTORS).alias("blocks"), F.count("*").alias("n"))
    dealt = join_counted(members, blocks, "kind", distinct.count(), F.col("at"))
    cells = deal_into_cells(dealt, "label", block_of("at", F.col("blocks")), F.col("blocks"))
    cells.select("cell", "block", "id", "at", "copies", "v").groupBy("cell").applyInArrow(
        compare, "at long, links long, root long").write.parquet(f"{path}/linked")
    linked = spark.read.parquet(f"{path}/linked")

    counted = members.join(linked.groupBy("at").agg(F.sum("links").alias("links")), "at", "left").select(
        F.struct("label", "v").alias("point"), F.col("id").alias("first"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.col("copies").alias("n"))
    spread = F.struct("point.label", F.array(F.col("id").cast("double")).alias("v"))
    vectors = join_counted(valid.select("id", F.struct("label", "v").alias("point")), counted, "point",
                           rows.count(), spread).select("id", "first", "n_links")
    vectors.write.parquet(f"{path}/vectors")
    vectors = spark.read.parquet(f"{path}/vectors")
    links = linked.join(members.select("at", "id"), "at").select("id", F.col("root").alias("first"))
    components = connected_components(
        links.union(vectors.select("id", "first").where("id != first")), f"{path}/links")
    component = F.coalesce("component", "id")
    found = vectors.join(components, "id", "left").select(
        F.col("id").alias(key), "n_links", component.alias("component_id"),
        (component == F.col("id")).alias("kept"))
    alone = named.where(~F.col("usable") | F.col("label").isNull() | F.col("id").isNull()).join(
        components, "id", "left").select(
        F.col("id").alias(key), F.lit(0).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))
    return found.union(alone)
