"""Interleave sources to target weights by Pfair scheduling.

Every source is cut into blocks. With weight w, its block k may run from slot
floor(k / w) and must have run by slot ceil((k + 1) / w); each slot goes to the released
block with the earliest deadline. Between two tasks this has a closed form: the lighter
one runs its block k in slot floor((k + 1) / w) - 1, the heavier one in all other slots.
So the sources are paired, lightest first, and each pair becomes one task of the next
pairing, until one is left.

A block's slot follows from its number and its source's path through the pairs. No
schedule is built or sent: work outside the tasks depends on the number of sources, not
on the rows.
"""

from __future__ import annotations

import heapq
import json
from fractions import Fraction
from itertools import count
from math import lcm

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 64
# Each pairing adds less than one scheduled block to a source's deviation and scales what it
# has down; with the lightest paired first these sum to less than four. Scheduling quarters
# of a block therefore keeps every source within one block.
BLOCK_PARTS = 4
# Rows of one source that are numbered together in one task.
BUCKET_ROWS = 2_000
# Weights become whole numbers, exactly if their sum stays below this, else rounded to it.
WEIGHT_SUM = 10**15

# A step of a path: own weight, the partner's weight, and whether the own one is the lighter.
Step = tuple[int, int, bool]


def pair_paths(weights: list[float]) -> list[list[Step]]:
    """Each source's steps from its own blocks up to the slots of the whole mix."""
    exact = [Fraction(w) for w in weights]
    scale = lcm(*(w.denominator for w in exact))
    shrink = max(Fraction(1), sum(exact) * scale / WEIGHT_SUM)
    order = count()
    tasks = [(max(1, round(w * scale / shrink)), next(order), [i]) for i, w in enumerate(exact)]
    heapq.heapify(tasks)
    paths: list[list[Step]] = [[] for _ in exact]
    while len(tasks) > 1:
        light, _, some = heapq.heappop(tasks)
        heavy, _, others = heapq.heappop(tasks)
        for i in some:
            paths[i].append((light, heavy, True))
        for i in others:
            paths[i].append((heavy, light, False))
        heapq.heappush(tasks, (light + heavy, next(order), some + others))
    return paths


def slot_of(block: int, path: list[Step]) -> int:
    """The slot in which a source's block runs."""
    for own, other, lighter in path:
        block = (block + 1) * (own + other) // own - 1 if lighter else block + ((block + 1) * other - 1) // own
    return block


def blocks_before(slot: int, path: list[Step]) -> int:
    """How many blocks of a source run before a slot."""
    for own, other, lighter in reversed(path):
        light_blocks = ((slot + 1) * (own if lighter else other) - 1) // (own + other)
        slot = light_blocks if lighter else slot - light_blocks
    return slot


def slot_column(block: Column, path: Column) -> Column:
    """``slot_of`` for columns; products need more than 64 bits."""
    def step(at: Column, pair: Column) -> Column:
        own, other = (pair[name].cast("decimal(17,0)") for name in ("own", "other"))
        next_block = (at + 1).cast("decimal(19,0)")
        light = F.call_function("div", next_block * (own + other), own) - 1
        return F.when(pair["lighter"], light).otherwise(at + F.call_function("div", next_block * other - 1, own))

    return F.aggregate(path, block.cast("long"), step)


def mix_sources(docs: DataFrame, weights: dict[str | None, float] | None = None,
                smoothing: float = 0.7, source: str = "source", key: str = "doc_id",
                block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Every row with its place in the mix; sorting by ``mix_position`` interleaves.

    ``weights`` gives positive target weights by source; a source it leaves out
    weighs as the smallest one. Without it, a source weighs its row count to the
    power ``smoothing``, which lifts small sources. Rows without a source are a
    source of their own. No row is dropped or repeated: ``on_target`` is true up to
    the slot where the first source runs out. Behind it the sources mix by what is left
    of them, so that they end together.

    Adds ``mix_slot``, ``mix_position`` and ``on_target``, replacing input columns of
    those names. Rows of a source are in a fixed pseudo-random order by ``key``;
    fully equal rows are interchangeable. The driver lists the sources and their sizes,
    not the rows or blocks.
    """
    spark = docs.sparkSession
    docs = docs.drop("mix_slot", "mix_position", "on_target")
    sizes = [(r[0], r[1]) for r in docs.groupBy(F.col(source).cast("string")).count().collect()]
    sizes.sort(key=lambda x: (x[0] is not None, x[0]))
    if weights:
        least = min(weights.values())
        wanted = [weights.get(s, least) for s, _ in sizes]
    else:
        wanted = [n ** smoothing for _, n in sizes]
    part_rows = max(1, block_rows // BLOCK_PARTS)
    parts = [-(-n // part_rows) for _, n in sizes]
    paths = pair_paths(wanted)
    end = min((slot_of(n - 1, path) + 1 for n, path in zip(parts, paths)), default=0)
    on_target = [blocks_before(end, path) for path in paths]
    left = [n - done for n, done in zip(parts, on_target)]
    late = iter(pair_paths([n for n in left if n]))

    def steps(path: list[Step]) -> list[dict]:
        return [{"own": own, "other": other, "lighter": lighter} for own, other, lighter in path]

    listed = [{"s": s, "no": i, "buckets": -(-n // BUCKET_ROWS), "done": on_target[i], "path": steps(paths[i]),
               "late": steps(next(late)) if left[i] else []} for i, (s, n) in enumerate(sizes)]
    path_type = "array<struct<own: long, other: long, lighter: boolean>>"
    sources = F.broadcast(spark.range(1).select(F.inline(F.from_json(
        F.lit(json.dumps(listed)), f"array<struct<s: string, no: int, buckets: int, done: long, "
                                   f"path: {path_type}, late: {path_type}>>"))).select(
        *(F.col(name).alias(f"_mix_{name}") for name in ("s", "no", "buckets", "done", "path", "late"))))
    placed = docs.join(sources, F.col(source).cast("string").eqNullSafe(F.col("_mix_s")))
    placed = placed.withColumn("_mix_hash", F.xxhash64(F.lit(17), key)).withColumn(
        "_mix_bucket", F.pmod("_mix_hash", "_mix_buckets"))

    bucket = ["_mix_no", "_mix_bucket"]
    earlier = Window.partitionBy("_mix_no").orderBy("_mix_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    before = placed.groupBy(*bucket).count().select(
        *bucket, F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_mix_before"))
    ties = [F.col(f"`{f.name}`") for f in docs.schema.fields
            if not any(kind in f.dataType.simpleString() for kind in ("map<", "variant"))]
    number = F.row_number().over(Window.partitionBy(*bucket).orderBy("_mix_hash", *ties))
    row, done = F.col("_mix_row"), F.col("_mix_done")
    part = F.floor(row / part_rows)
    return (placed.join(before, bucket)
            .withColumn("_mix_row", F.col("_mix_before") + number - 1)
            .withColumn("on_target", part < done)
            .withColumn("mix_slot", F.when(F.col("on_target"), slot_column(part, F.col("_mix_path")))
                        .otherwise(end + slot_column(part - done, F.col("_mix_late"))))
            .withColumn("mix_position", F.col("mix_slot") * part_rows + row % part_rows)
            .select(*(F.col(f"`{c}`") for c in docs.columns), "mix_slot", "mix_position", "on_target"))
