"""How far the word use of every source of a language departs from the others.

1. Tasks count terms (runs of letters A-Z and of characters beyond ASCII) by language
   and source, so that a large source reaches the shuffle as one row per term.
2. A language keeps the terms of at least ``MIN_DOCUMENTS`` documents. They are numbered
   within segments of bounded size, and a group's use of a segment is a sorted array of
   (term number, count).
3. Two groups are compared by merging their arrays: a galloping search finds the terms
   both use, and every other term is priced as absent on one side or on both. Prices are
   smoothed shares in parts per billion, and all arithmetic is in whole numbers.

Null languages, sources and texts count as empty. Every row is one document. A group
without terms, or a language that keeps none, still gets its pairs, with whatever value
absent terms give.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from learnlens.llm.cells import block_of, deal_into_cells
from learnlens.operators.joins import broadcast_if_small

MIN_DOCUMENTS = 10
BEST_TERMS = 10
SHARE = 1_000_000_000
# Terms that a task holds before it hands them on, terms of a segment, groups of a block.
HELD_TERMS, SEGMENT_TERMS, BLOCK_SOURCES = 400_000, 20_000, 32

# Letters in lower case and bytes beyond ASCII stay, all else parts terms.
TERM_BYTES = bytes(b if b >= 0x80 or chr(b).islower() else b + 32 if chr(b).isupper() else 32
                   for b in range(256))


def count_terms(batches):
    """(lang, source, text) to (lang, source, term, uses, documents), partly summed.

    Every group also has a row with a null term.
    """
    def rows(held):
        for (lang, source), (uses, documents) in held.items():
            terms = [None, *uses]
            for i in range(0, len(terms), 50_000):
                part = terms[i:i + 50_000]
                yield pa.RecordBatch.from_arrays([
                    pa.array([lang] * len(part), pa.string()), pa.array([source] * len(part), pa.string()),
                    pa.array(part, pa.binary()).cast(pa.string()),
                    pa.array([uses[t] for t in part], pa.int64()),
                    pa.array([documents[t] for t in part], pa.int64())],
                    names=["lang", "source", "term", "uses", "documents"])

    held, size = {}, 0
    for batch in batches:
        for lang, source, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
            uses, documents = held.setdefault((lang, source), (Counter(), Counter()))
            size -= len(uses)
            terms = text.as_buffer().to_pybytes().translate(TERM_BYTES).split()
            uses.update(terms)
            documents.update(set(terms))
            size += len(uses)
            if size > HELD_TERMS:
                yield from rows(held)
                held, size = {}, 0
    yield from rows(held)


def share_column(uses: Column, total: Column, kept: Column) -> Column:
    """Smoothed share of a term in parts per billion, rounded down, plus one."""
    wide = ((uses + 2).cast("decimal(20,0)") * F.lit(SHARE), (total + 2 * kept).cast("decimal(20,0)"))
    return F.call_function("div", *wide) + 1


def gap_column(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def shares(uses: np.ndarray, total: int, kept: int) -> np.ndarray:
    """As ``share_column``; divided three digits at a time, so that no step overflows."""
    whole, rest = np.divmod(uses + 2, total + 2 * kept)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, total + 2 * kept)
        whole = whole * 1000 + digits
    return whole + 1


def gaps(p, q) -> np.ndarray:
    return (p - q) * (p - q) // (p + q)


def gallop(wanted: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Place in ``among`` of each wanted number, or -1; both are sorted and distinct.

    Numbers start at 0, so none stands behind its own value. From there the search steps
    back in doubling strides, then halves the last one.
    """
    high = np.minimum(wanted, among.size - 1)
    low, stride = high.copy(), 1
    while (over := (among[low] > wanted) & (low > 0)).any():
        high[over] = low[over] - 1
        low[over] = np.maximum(low[over] - stride, 0)
        stride *= 2
    while (low < high).any():
        middle = (low + high + 1) // 2
        fits = among[middle] <= wanted
        low, high = np.where(fits, middle, low), np.where(fits, high, np.maximum(middle - 1, low))
    return np.where(among[low] == wanted, low, -1)


def merge_pair(a, b, terms: int) -> int:
    """Summed gap of two groups over a segment; each is (term numbers, shares, share of an absent term)."""
    (few, p, p_none), (many, q, q_none) = sorted((a, b), key=lambda g: g[0].size)
    place = gallop(few, many) if few.size else few
    both = place >= 0
    alone = np.ones(many.size, bool)
    alone[place[both]] = False
    absent = terms - many.size - int((~both).sum())
    return int(gaps(p[both], q[place[both]]).sum() + gaps(p[~both], q_none).sum()
               + gaps(q[alone], p_none).sum() + absent * gaps(p_none, q_none))


def compare_cell(table: pa.Table) -> pa.Table:
    """Gaps between the groups of a cell's two blocks, over its segment's terms."""
    block, cell = table["block"].to_numpy(), table["cell"][0].as_py()
    source = table["source"].combine_chunks().dictionary_encode()
    names, code = source.dictionary.to_pylist(), source.indices.to_numpy()
    term, uses = table["number"].to_numpy(), table["uses"].to_numpy()
    order = np.lexsort((term, code))
    starts = np.searchsorted(code[order], np.arange(len(names) + 1))
    groups = []
    for i, name in enumerate(names):
        head, *rest = order[starts[i]:starts[i + 1]]
        rest = np.array(rest, np.int64)
        total, kept = int(uses[head]), table["kept"][int(head)].as_py()
        price = shares(np.append(uses[rest], 0), total, kept) if kept else np.zeros(1, np.int64)
        groups.append((name, block[head], (term[rest], price[:-1], price[-1])))
    terms = table["terms"][int(order[0])].as_py()
    found = [(x, y, merge_pair(a, b, terms) if terms else 0)
             for i, (x, at, a) in enumerate(groups) for y, other, b in groups[:i]
             if cell["i"] == cell["j"] or at != other]
    first, second, value = zip(*found) if found else ((), (), ())
    return pa.table({"lang": pa.array([cell["place"]["lang"]] * len(found), pa.string()),
                     "source": pa.array(first, pa.string()), "item": pa.array(second, pa.string()),
                     "value": pa.array(value, pa.int64())})


def audit_sources(docs: DataFrame, path: str, min_documents: int = MIN_DOCUMENTS,
                  best: int = BEST_TERMS) -> DataFrame:
    """(lang, source, part, item, value, rank) for every source of every language.

    Part ``pair`` ranks the language's other sources by their gap to this one, part
    ``term`` the ``best`` terms that the source uses more than its language does. Ties
    rank by item. ``path`` is a fresh shared folder for intermediate tables.
    """
    spark = docs.sparkSession

    def stored(name: str, df: DataFrame) -> DataFrame:
        df.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    texts = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = stored("counts", texts.mapInArrow(
        count_terms, "lang string, source string, term string, uses long, documents long")
        .groupBy("lang", "source", "term").agg(F.sum("uses").alias("uses"), F.sum("documents").alias("documents")))
    kept_terms = (counts.where("term is not null").groupBy("lang", "term")
                  .agg(F.sum("uses").alias("lang_uses"), F.sum("documents").alias("documents"))
                  .where(F.col("documents") >= min_documents).drop("documents"))
    langs = kept_terms.groupBy("lang").agg(F.count("*").alias("kept"), F.sum("lang_uses").alias("lang_total"))
    segment = F.pmod(F.xxhash64("term"), F.ceil(F.col("kept") / SEGMENT_TERMS))
    within = Window.partitionBy("lang", "segment")
    terms = stored("terms", kept_terms.join(broadcast_if_small(langs), "lang").withColumn("segment", segment).select(
        "*", (F.row_number().over(within.orderBy("term")) - 1).alias("number"),
        F.count("*").over(within).alias("terms")))
    used = stored("used", counts.drop("documents").join(terms, ["lang", "term"]))

    totals = used.groupBy("lang", "source").agg(F.sum("uses").alias("total"))
    groups = (counts.where("term is null").select("lang", "source").join(totals, ["lang", "source"], "left")
              .select("lang", "source", F.coalesce("total", F.lit(0)).alias("total")))
    groups = stored("groups", groups)

    p, q = share_column(F.col("uses"), F.col("total"), F.col("kept")), share_column(
        F.col("lang_uses"), F.col("lang_total"), F.col("kept"))
    high = (used.join(broadcast_if_small(groups), ["lang", "source"])
            .select("lang", "source", F.col("term").alias("item"), p.alias("p"), q.alias("q")).where("p > q")
            .select("lang", "source", F.lit("term").alias("part"), "item", gap_column(F.col("p"), F.col("q")).alias("value")))

    segments = terms.groupBy("lang", "segment").agg(F.first("kept").alias("kept"), F.first("terms").alias("terms"))
    sizes = groups.groupBy("lang").agg(F.ceil(F.count("*") / BLOCK_SOURCES).alias("blocks"))
    # A group's total stands at number -1 of every segment, also where it uses no term.
    heads = groups.join(segments, "lang", "left").select(
        "lang", F.coalesce("segment", F.lit(0)).alias("segment"), "source", F.lit(-1).alias("number"),
        F.col("total").alias("uses"), F.coalesce("kept", F.lit(0)).alias("kept"),
        F.coalesce("terms", F.lit(0)).alias("terms"))
    members = heads.unionByName(used.select(*heads.columns)).join(broadcast_if_small(sizes), "lang").select(
        F.struct("lang", "segment").alias("place"), "source", F.col("number").cast("long").alias("number"),
        "uses", "kept", "terms", "blocks")
    gap = (deal_into_cells(members, "place", block_of("source", F.col("blocks")), F.col("blocks")).drop("place", "blocks")
           .groupBy("cell").applyInArrow(compare_cell, "lang string, source string, item string, value long")
           .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    sides = F.explode(F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item"))))
    pairs = gap.select("lang", "value", sides.alias("_side")).select(
        "lang", "_side.source", F.lit("pair").alias("part"), "_side.item", "value")

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return (pairs.withColumn("rank", rank)
            .unionByName(high.withColumn("rank", rank).where(F.col("rank") <= best)))
