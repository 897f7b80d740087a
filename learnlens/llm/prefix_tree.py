"""Shared beginnings of conversations, as a tree of turns.

1. A turn becomes an id of fixed width: its length in characters, big-endian, and a digest
   of its role and text. A conversation is the string of its turns' ids. Conversations with
   one string are counted before anything else, so copies cost one row.
2. The distinct strings are sorted into parts of bounded size, and each part becomes an
   adaptive radix tree. Only depths at whole turns give nodes.
3. A node on the border of two parts stands in both. A part therefore also holds its
   neighbours' nearest strings as marks, counts what it alone begins, and the few border
   nodes are added up afterwards.
"""

from __future__ import annotations

import hashlib
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from learnlens.operators.joins import broadcast_if_small

# Bytes of a turn's id: its length, then its digest.
LENGTH_BYTES, TURN_BYTES = 4, 20
# Bounds of a part: distinct conversations, and bytes of their ids.
PART_ROWS, PART_BYTES = 50_000, 24_000_000
# Conversation ids that one piece of a digest's text covers.
DIGEST_IDS = 65_536

NODE_SCHEMA = ("depth int, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
               "saved_chars long, ends_sha256 string, border binary, parent_border binary")


class Sparse:
    """Children of a node with up to 16 of them: their bytes and, beside them, the nodes."""

    def __init__(self):
        self.labels, self.nodes = bytearray(), []

    def get(self, label: int):
        at = self.labels.find(label)
        return self.nodes[at] if at >= 0 else None

    def put(self, label: int, node):
        """Set a child and return the layout that holds the children from now on."""
        at = self.labels.find(label)
        if at >= 0:
            self.nodes[at] = node
        elif len(self.nodes) < 16:
            self.labels.append(label)
            self.nodes.append(node)
        else:
            return Indexed(self).put(label, node)
        return self

    def all(self) -> list:
        return self.nodes


class Indexed:
    """Up to 48 children: a table of all bytes gives each one's place in a list."""

    def __init__(self, sparse: Sparse):
        self.places, self.nodes = bytearray(256), list(sparse.nodes)
        for at, label in enumerate(sparse.labels, 1):
            self.places[label] = at

    def get(self, label: int):
        at = self.places[label]
        return self.nodes[at - 1] if at else None

    def put(self, label: int, node):
        at = self.places[label]
        if at:
            self.nodes[at - 1] = node
        elif len(self.nodes) < 48:
            self.nodes.append(node)
            self.places[label] = len(self.nodes)
        else:
            return Full(self).put(label, node)
        return self

    def all(self) -> list:
        return self.nodes


class Full:
    """A place for a child at every byte."""

    def __init__(self, indexed: Indexed):
        self.nodes = [indexed.get(label) for label in range(256)]

    def get(self, label: int):
        return self.nodes[label]

    def put(self, label: int, node):
        self.nodes[label] = node
        return self

    def all(self) -> list:
        return [n for n in self.nodes if n is not None]


class Node:
    """``path`` holds the bytes after the node's own label that all keys below it share."""

    __slots__ = ("path", "children", "values")

    def __init__(self, path: bytes, children=None, values=()):
        self.path, self.children, self.values = path, children or Sparse(), values


def shared_bytes(a: bytes, b: bytes) -> int:
    """Length of the longest common beginning."""
    n = min(len(a), len(b))
    differ = int.from_bytes(a[:n]) ^ int.from_bytes(b[:n])
    return n - (differ.bit_length() + 7) // 8


class RadixTree:
    def __init__(self):
        self.root = None

    def insert(self, key: bytes, value) -> None:
        if self.root is None:
            self.root = Node(key, values=(value,))
            return
        node, at = self.root, 0
        while True:
            path = node.path
            if not key.startswith(path, at):
                same = shared_bytes(path, key[at:at + len(path)])
                below = Node(path[same + 1:], node.children, node.values)
                node.path, node.children, node.values = path[:same], Sparse().put(path[same], below), ()
                path = node.path
            at += len(path)
            if at == len(key):
                node.values += (value,)
                return
            child = node.children.get(key[at])
            if child is None:
                node.children = node.children.put(key[at], Node(key[at + 1:], values=(value,)))
                return
            node, at = child, at + 1

    def bottom_up(self):
        """(node, bytes of a key before the node's path), children before their parents."""
        order, stack = [], [(self.root, 0)] if self.root else []
        while stack:
            node, at = stack.pop()
            order.append((node, at))
            stack += [(child, at + len(node.path) + 1) for child in node.children.all()]
        return reversed(order)


class Below:
    """What stands below a place in the tree. ``heads`` are the topmost nodes found so far."""

    __slots__ = ("key", "convs", "first", "heads", "leaves", "saved", "before", "after")

    def __init__(self):
        self.key, self.convs, self.first, self.heads = b"", 0, None, []
        self.leaves = self.saved = 0
        self.before = self.after = False

    def add(self, other: Below) -> None:
        self.key = other.key or self.key
        self.convs += other.convs
        self.first = min((x for x in (self.first, other.first) if x is not None), default=None)
        self.heads += other.heads
        self.leaves, self.saved = self.leaves + other.leaves, self.saved + other.saved
        self.before, self.after = self.before or other.before, self.after or other.after


def border_names(key: bytes | None) -> list[bytes]:
    """A short name for every node from the root to the end of ``key``."""
    digest = hashlib.blake2b(digest_size=16)
    names = [digest.digest()]
    for at in range(0, len(key or b""), TURN_BYTES):
        digest.update(key[at:at + TURN_BYTES])
        names.append(digest.digest())
    return names


def part_nodes(table: pa.Table) -> pa.Table:
    """The nodes of one part. Rows with side -1 and 1 are its neighbours' nearest strings."""
    tree, marks = RadixTree(), {-1: None, 1: None}
    for key, first, convs, ends, side in zip(*(table[c].to_pylist() for c in ("key", "conv_id", "n_convs", "ends", "side"))):
        if side:
            marks[side] = key
        tree.insert(key, (key, first, convs, ends, side))
    names = {side: border_names(key) for side, key in marks.items()}
    rows, places = [], {}
    for node, at in tree.bottom_up():
        below, ends = Below(), None
        for child in node.children.all():
            below.add(places.pop(id(child)))
        for key, first, convs, digest, side in node.values:
            end = Below()
            end.key, end.first, end.convs = key, first, convs
            end.before, end.after = side == -1, side == 1
            below.add(end)
            ends = digest or ends
        bottom = at + len(node.path)
        for depth in range(bottom // TURN_BYTES, ceil(at / TURN_BYTES) - 1, -1):
            place = depth * TURN_BYTES
            turn = below.key[place - TURN_BYTES:place - TURN_BYTES + LENGTH_BYTES] if depth else b""
            border = names[-1 if below.before else 1][depth] if below.before or below.after else None
            if below.convs:
                below.leaves += not below.heads
                below.saved += (below.convs - (not below.before)) * int.from_bytes(turn)
                children = sum(r is not None and not r[-1] for r in below.heads)
                row = [depth, below.first, None, below.convs, children, below.leaves, below.saved,
                       ends if place == bottom else None, border, None, below.before]
                for r in below.heads:
                    if r is not None:
                        r[2], r[9] = (below.first, None) if border is None else (None, border)
                rows.append(row)
            # A node of the neighbour alone is no row here, but its parent is no leaf.
            below.heads = [row if below.convs else None]
        places[id(node)] = below
    names = [f.split()[0] for f in NODE_SCHEMA.split(", ")]
    kinds = [pa.int32(), *[pa.int64()] * 6, pa.string(), pa.binary(), pa.binary()]
    return pa.table({n: pa.array([r[i] for r in rows], k) for i, (n, k) in enumerate(zip(names, kinds))})


def hash_runs(batches):
    """(name, text) pieces, sorted, to (name, SHA-256 of its joined pieces), one piece at a time."""
    name, digest = None, None

    def row():
        return pa.RecordBatch.from_arrays([pa.array([name], pa.binary()), pa.array([digest.hexdigest()])],
                                          names=["name", "ends"])

    for batch in batches:
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            if key != name:
                if digest:
                    yield row()
                name, digest = key, hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(text.as_buffer())
    if digest:
        yield row()


def conversation_tree(turns: DataFrame, path: str, conversations: DataFrame | None = None,
                      part_rows: int = PART_ROWS) -> DataFrame:
    """One row for each distinct beginning of the conversations, the empty one included.

    ``turns`` has conv_id, turn, role and text; null roles and texts count as empty, null
    turns come first, and turns with equal numbers stand in an order that depends on their
    texts alone. ``conversations`` (conv_id) may name ones without turns. Columns:

    * ``conv_id``, ``depth``: the smallest conversation that begins so, and the number of turns;
    * ``parent_conv_id``: the same of the beginning that is one turn shorter (root: null);
    * ``n_convs``, ``n_children``, ``n_leaves``: conversations, next turns, and longest
      beginnings below, the node itself included;
    * ``saved_chars``: characters that storing each turn below once would save;
    * ``ends_sha256``: a digest of the ascending ids of the conversations that end here.

    Rows without a conv_id are left out, and an empty table gives no rows. A conversation's ids (20 bytes a turn) must fit one task.
    ``path`` is a fresh shared folder for intermediate tables.
    """
    spark = turns.sparkSession

    def stored(name: str, df: DataFrame) -> DataFrame:
        df.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn_id = F.concat(F.lpad(F.hex(F.length(text)), 2 * LENGTH_BYTES, "0"),
                       F.substring(F.sha2(F.concat(F.length(role), F.lit(":"), role, text), 256),
                                   1, 2 * (TURN_BYTES - LENGTH_BYTES)))
    marked = turns.select(F.col("conv_id").cast("long"), F.struct("turn", turn_id.alias("id")).alias("t"))
    if conversations is not None:
        marked = marked.union(conversations.select(F.col("conv_id").cast("long"), F.lit(None)))
    # collect_list leaves out the null turns of conversations that are only named.
    keys = stored("keys", marked.where("conv_id is not null").groupBy("conv_id").agg(F.collect_list("t").alias("t")).select(
        "conv_id", F.unhex(F.array_join(F.transform(F.sort_array("t"), lambda t: t["id"]), "")).alias("key"))
        .withColumn("name", F.unhex(F.substring(F.sha2("key", 256), 1, 32))))

    pieces = keys.groupBy("name", F.expr(f"conv_id div {DIGEST_IDS}").alias("piece")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))
    digests = (pieces.repartition("name").sortWithinPartitions("name", "piece").select("name", "ids")
               .mapInArrow(hash_runs, "name binary, ends string"))
    distinct = stored("distinct", keys.groupBy("name", "key").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).join(digests, "name").drop("name"))

    rows, size = distinct.agg(F.count("*"), F.coalesce(F.sum(F.length("key")), F.lit(0))).first()
    parts = max(1, ceil(rows / part_rows), ceil(size / PART_BYTES))
    members = stored("parts", distinct.repartitionByRange(parts, "key").withColumn("part", F.spark_partition_id()))
    order = Window.orderBy("part")
    edges = members.groupBy("part").agg(F.min("key").alias("low"), F.max("key").alias("high"))
    marks = [edges.select(side.over(order).alias("key"), "part", F.lit(number).alias("side"))
             for side, number in ((F.lag("high"), -1), (F.lead("low"), 1))]
    marks = marks[0].union(marks[1]).where("key is not null").withColumn("n_convs", F.lit(0).cast("long"))
    found = stored("nodes", members.withColumn("side", F.lit(0)).unionByName(marks, allowMissingColumns=True)
                   .groupBy("part").applyInArrow(part_nodes, NODE_SCHEMA))

    border = found.where("border is not null").groupBy("border", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.first("parent_conv_id").alias("parent_conv_id"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_chars")],
        F.max("ends_sha256").alias("ends_sha256"), F.first("parent_border").alias("parent_border"))
    nodes = found.where("border is null").unionByName(border)
    parents = broadcast_if_small(border.select(F.col("border").alias("parent_border"), F.col("conv_id").alias("_up")))
    return nodes.join(parents, "parent_border", "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "_up").alias("parent_conv_id"), "n_convs", "n_children",
        "n_leaves", "saved_chars", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
