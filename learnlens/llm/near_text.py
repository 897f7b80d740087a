"""Near-duplicate texts by SuperMinHash signatures, banding and exact verification.

1. Each text becomes the set of its five-word shingles, a fingerprint of the whole
   set and a SuperMinHash signature: every shingle ranks the signature's places by a
   random permutation, and a text stops drawing ranks once no later one can win.
2. Texts with one fingerprint are one class. Classes that share a band of their
   signatures form candidate groups.
3. A group's classes are dealt into blocks of bounded size. The full sets of a block are
   compared with each other and with the group's first class, and union-find joins what
   is linked. Only classes that this leaves apart from the first one are compared with
   the other blocks, so a group of close copies costs no more than its size.

Bands are cut so that two texts at the similarity threshold share none with a
probability below 0.00004.
"""

from __future__ import annotations

import hashlib
import re
from functools import lru_cache
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlens.llm.cells import block_of, deal_into_cells
from learnlens.llm.components import UnionFind, connected_components
from learnlens.llm.frequent_keys import join_counted
from learnlens.operators.joins import broadcast_if_small

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 85
# Bounds of the bands: rows of one, their number, and the chance to miss a pair at the threshold.
MOST_ROWS, MOST_BANDS, MISSED = 8, 34, 0.00004
# Bounds of a block in a cell: classes, and shingles of all its classes.
BLOCK_CLASSES, BLOCK_SHINGLES = 400, 2_000_000
# Shingles drawn together, and bytes hashed together.
BATCH_SHINGLES, SEGMENT_BYTES = 200_000, 1 << 19

WHITE_SPACE = re.compile(rb"[\x20\x09-\x0D]")
_random = np.random.default_rng(20_240_501)
BYTE_CODES = _random.integers(1, 2**63, 256, np.uint64)
BYTE_CODES[list(b"\t\n\x0b\x0c\r ")] = 0
ODD = _random.integers(1, 2**62, SHINGLE_WORDS + 2, np.uint64) * np.uint64(2) + np.uint64(1)


def band_shape(percent: int) -> tuple[int, int]:
    """(bands, rows of a band) with the longest bands that still find pairs at the threshold."""
    for rows in range(MOST_ROWS, 0, -1):
        miss = 1 - (percent / 100) ** rows
        bands = ceil(log(MISSED) / log(miss)) if miss > 0 else 1
        if bands <= MOST_BANDS:
            break
    return bands, rows


@lru_cache(maxsize=1)
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd constant and their inverses modulo 2**64."""
    base = int(ODD[-1])
    return (np.multiply.accumulate(np.full(size, base, np.uint64)),
            np.multiply.accumulate(np.full(size, pow(base, -1, 2**64), np.uint64)))


def scramble(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_codes(text: str) -> np.ndarray:
    """A 64-bit code for each word (run without ASCII white space), A-Z lower-cased.

    A word's code is a polynomial of its bytes. Long texts are coded in segments that
    end at white space.
    """
    data = text.encode("utf-8", "replace").lower()
    codes, at = [np.empty(0, np.uint64)], 0
    while at < len(data):
        gap = WHITE_SPACE.search(data, at + SEGMENT_BYTES)
        end = gap.start() if gap else len(data)
        segment = BYTE_CODES[np.frombuffer(data, np.uint8, end - at, at)]
        inside = segment != 0
        starts = np.flatnonzero(inside & ~np.append(False, inside[:-1]))
        if starts.size:
            power, inverse = powers(max(2 * SEGMENT_BYTES, 1 << segment.size.bit_length()))
            sums = np.add.reduceat(segment * power[:segment.size], starts)
            codes.append(scramble(sums * inverse[starts]))
        at = end
    return np.concatenate(codes)


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct shingle codes; a shorter text is one shingle, no words none."""
    words = word_codes(text or "")
    n = max(0, words.size - SHINGLE_WORDS + 1)
    if not n:
        if not words.size:
            return words
        return scramble(np.sum(words * ODD[:words.size], keepdims=True) + np.uint64(words.size))
    total = np.zeros(n, np.uint64)
    for i in range(SHINGLE_WORDS):
        total += words[i:i + n] * ODD[i]
    return np.unique(scramble(total))


def super_minhash(sets: list[np.ndarray], places: int = 256) -> np.ndarray:
    """One row of ``places`` values per non-empty set.

    In draw j every shingle puts a random value in [j, j + 1) on the j-th place of its
    own permutation (a Fisher-Yates shuffle, traced back through its swaps). A set is
    done once all its places hold values below the next draw.
    """
    owner = np.repeat(np.arange(len(sets)), [s.size for s in sets])
    shingles = np.concatenate(sets)
    best = np.full((len(sets), places), np.iinfo(np.uint64).max, np.uint64)
    flat, swaps = best.reshape(-1), []
    for draw in range(places):
        bits = scramble(shingles + np.uint64((draw + 1) * int(ODD[-2]) % 2**64))
        swap = (draw + (bits & np.uint64(0xFFFFFFFF)) % np.uint64(places - draw)).astype(np.int16)
        place = swap
        for earlier in range(draw - 1, -1, -1):
            place = np.where(place == swaps[earlier], np.int16(earlier), place)
        value = (np.uint64(draw) << np.uint64(32)) | (bits >> np.uint64(32))
        np.minimum.at(flat, owner * places + place, value)
        swaps.append(swap)
        open_sets = best.max(axis=1) >= np.uint64(draw + 1) << np.uint64(32)
        going = open_sets[owner]
        if not going.any():
            break
        if going.mean() < 0.8:
            shingles, owner = shingles[going], owner[going]
            swaps = [s[going] for s in swaps]
    return best


def band_keys(signatures: np.ndarray, bands: int) -> np.ndarray:
    """One key per band; keys of different bands do not meet."""
    keys = np.zeros((signatures.shape[0], bands), np.uint64) + np.arange(bands, dtype=np.uint64)
    rows = signatures.shape[1] // bands
    for row in range(rows):
        keys = scramble(keys * ODD[0] + signatures[:, row::rows])
    return keys.view(np.int64)


def sign_texts(batches, percent: int):
    """(id, text) to (id, n_shingles, fingerprint, bands)."""
    n_bands, n_rows = band_shape(percent)

    def rows(ids, sets):
        bands = np.zeros((len(sets), n_bands), np.int64)
        full = [i for i, s in enumerate(sets) if s.size]
        if full:
            bands[full] = band_keys(super_minhash([sets[i] for i in full], n_bands * n_rows), n_bands)
        sizes = np.array([n_bands if s.size else 0 for s in sets])
        return pa.RecordBatch.from_arrays([
            pa.array(ids, pa.int64()), pa.array([s.size for s in sets], pa.int64()),
            pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
            pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32)),
                                     pa.array(bands[sizes > 0].reshape(-1)))],
            names=["id", "n_shingles", "fingerprint", "bands"])

    for batch in batches:
        ids, sets, held = [], [], 0
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids.append(key)
            sets.append(shingle_set(text.as_py()))
            held += sets[-1].size
            if held >= BATCH_SHINGLES:
                yield rows(ids, sets)
                ids, sets, held = [], [], 0
        if ids:
            yield rows(ids, sets)


def shingle_texts(batches):
    """(…, text) to (…, shingles), the set as bytes."""
    for batch in batches:
        for i in range(0, batch.num_rows, 500):
            part = batch.slice(i, 500)
            sets = [shingle_set(t.as_py()).tobytes() for t in part.column(part.num_columns - 1)]
            yield pa.RecordBatch.from_arrays(
                [*part.columns[:-1], pa.array(sets, pa.binary())],
                names=[*part.schema.names[:-1], "shingles"])


def similar_pairs(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray, percent: int) -> np.ndarray:
    """Pairs (index into left, index into right) of sets at or above the threshold.

    The sets' common shingles become columns of 0/1 matrices, whose products count
    intersections exactly, a few thousand columns at a time.
    """
    owner = np.repeat(np.arange(len(sets)), [s.size for s in sets])
    _, code, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = held[code] > 1
    owner, code = owner[shared], np.cumsum(held > 1)[code[shared]] - 1
    order = np.argsort(code, kind="stable")
    owner, code = owner[order], code[order]
    common = np.zeros((left.size, right.size))
    for first in range(0, int(code[-1]) + 1 if code.size else 0, 4096):
        a, b = np.searchsorted(code, [first, first + 4096])
        holds = np.zeros((len(sets), 4096), np.float32)
        holds[owner[a:b], code[a:b] - first] = 1
        common += holds[left] @ holds[right].T
    size = np.array([s.size for s in sets])
    union = size[left][:, None] + size[right][None, :] - common
    return np.argwhere((100 * common >= percent * union) & (common > 0))


def link_cell(table: pa.Table, percent: int) -> pa.Table:
    """The forest of links between the two blocks of a cell."""
    ids, block = table["id"].to_pylist(), table["block"].to_numpy()
    sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in table["shingles"]]
    left = np.flatnonzero(block == block.min())
    right = np.flatnonzero(block == block.max())
    cell = table["cell"][0].as_py()
    found = UnionFind()
    if cell["i"] == cell["j"] or block.min() != block.max():
        for a, b in similar_pairs(sets, left, right, percent).tolist():
            found.union(ids[left[a]], ids[right[b]])
    pairs = found.forest()
    return pa.table({"a": pa.array([a for a, _ in pairs], pa.int64()),
                     "b": pa.array([b for _, b in pairs], pa.int64())})


def count_blocks(members: DataFrame) -> DataFrame:
    """(component, blocks, n): the blocks that a group's members fill, and their number."""
    return members.groupBy("component").agg(
        F.greatest(F.ceil(F.count("*") / BLOCK_CLASSES),
                   F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks"),
        F.count("*").alias("n"))


def read_sets(texts: DataFrame, members: DataFrame) -> DataFrame:
    """``members``, which have an ``id``, with the ``shingles`` of their texts."""
    named = texts.join(broadcast_if_small(members), "id").select(*members.columns, "text")
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in members.schema)
    return named.mapInArrow(shingle_texts, f"{kinds}, shingles binary")


def link_cells(cells: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) found in each cell, at most one for each of its classes."""
    return cells.select("cell", "block", "id", "shingles").groupBy("cell").applyInArrow(
        lambda table: link_cell(table, percent), "a long, b long")


def near_duplicates(docs: DataFrame, path: str, key: str = "doc_id", text: str = "text",
                    percent: int = SIMILAR_PERCENT) -> DataFrame:
    """(key, n_shingles, component_id, kept) of every row.

    Two texts are linked when 100 * common shingles >= percent * all their shingles;
    ``component_id`` is the smallest key reachable by links, and that row is ``kept``.
    Texts without words link with nothing. Rows that share a key are one document. A
    row without a key stays alone, kept, with a null component. ``path`` is a fresh
    shared folder for intermediate tables.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    texts.mapInArrow(lambda batches: sign_texts(batches, percent), "id long, n_shingles long, fingerprint binary, bands array<long>"
                     ).write.parquet(f"{path}/signed")
    signed = spark.read.parquet(f"{path}/signed")
    full = signed.where("n_shingles > 0 and id is not null")
    classes = full.groupBy("fingerprint").agg(
        F.min("id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands"),
        F.count("*").alias("n"))
    classes.write.parquet(f"{path}/classes")
    classes = spark.read.parquet(f"{path}/classes")

    banded = classes.select("id", F.explode("bands").alias("band"))
    buckets = banded.groupBy("band").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    candidates = banded.join(buckets, "band").where("id > first").select("id", "first")
    groups = connected_components(candidates, f"{path}/candidates")
    members = classes.select("id", "n_shingles").join(groups, "id")
    members = join_counted(members, count_blocks(members), "component", classes.count(), F.xxhash64("id"))
    members.write.parquet(f"{path}/members")
    members = spark.read.parquet(f"{path}/members")

    own = block_of("id", F.col("blocks"))
    first = F.col("id") == F.col("component")
    blocks = F.when(first, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array(own))
    sets = read_sets(texts, members.select("id", "component", blocks.alias("blocks")))
    within = sets.withColumn("block", F.explode("blocks")).withColumn(
        "cell", F.struct("component", F.col("block").alias("i"), F.col("block").alias("j")))
    link_cells(within, percent).write.parquet(f"{path}/within")
    links = spark.read.parquet(f"{path}/within")

    joined = links.select(F.col("a").alias("id"), F.col("b").alias("component"), F.lit(True).alias("joined"))
    members = members.where("blocks > 1").join(joined, ["id", "component"], "left").withColumn(
        "apart", F.col("joined").isNull() & ~first)
    apart = count_blocks(members.where("apart")).withColumnRenamed("blocks", "open")
    if not apart.isEmpty():
        # The blocks of those apart come first; they meet all blocks, the others meet only them.
        members = join_counted(members, apart, "component", classes.count(), F.xxhash64("id")).select(
            "id", "component",
            F.when(F.col("apart"), block_of("id", F.col("open"))).otherwise(F.col("open") + own).alias("place"),
            F.when(F.col("apart"), F.col("open") + F.col("blocks")).otherwise(F.col("open")).alias("partners"))
        # Stored, they have a known size: where they are few, the texts need no shuffle to find theirs.
        members.write.parquet(f"{path}/apart")
        members = spark.read.parquet(f"{path}/apart")
        cells = deal_into_cells(read_sets(texts, members), "component", F.col("place"), F.col("partners"))
        links = links.union(link_cells(cells, percent))

    firsts = classes.select("fingerprint", F.col("id").alias("first"), "n")
    copies = join_counted(full.select("id", "fingerprint"), firsts, "fingerprint", signed.count(),
                          F.col("id").cast("string").cast("binary")).where("id != first").select("id", "first")
    components = connected_components(links.union(copies), f"{path}/links")
    component = F.coalesce("component", "id")
    return signed.join(components, "id", "left").select(
        F.col("id").alias(key), "n_shingles", component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))
