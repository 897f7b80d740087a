"""Language-model scores of texts by a backoff automaton over word n-grams.

A text is its words, A-Z in lower case, and one end mark; the first word follows an end
mark as well. The probability of a word after a context is its smoothed count there,

    p(word | context) = (count(context word) + PRIOR * p(word | shorter context))
                        / (count(context) + PRIOR),

and add-one over all words without a context. As an automaton, known n-grams are states,
a known longer n-gram is an arc, and a word without an arc first takes the state's failure
arc, which costs PRIOR / (count + PRIOR), to the shorter context.

The n-grams grow with the corpus, so no task ever holds all of them. Documents are walked
in blocks, and a block needs only the n-grams it holds itself:

1. every block lists its distinct n-grams with their training counts, in buckets by key;
2. every bucket adds up the counts and answers each block in the order of its question;
3. every block builds its own part of the automaton from the answers and walks its texts.

N-grams are told apart by 63-bit codes.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learnlens.llm.near_text import scramble, word_codes

ORDER = 2
PRIOR = 50.0
# Text of a block, and n-grams of a bucket, that one task holds at a time.
BLOCK_BYTES, BUCKET_GRAMS = 4_000_000, 3_000_000
BYTES_PER_WORD = 5

END = np.uint64(0x5DEECE66D1234567)
STEP = np.uint64(0x9E3779B97F4A7C15)
ONE = np.uint64(1)


def pack(numbers: np.ndarray) -> bytes:
    """64-bit integers as eight planes of bytes, which compress well where high bytes repeat."""
    return numbers.view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(data, kind=np.uint64) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(kind).reshape(-1)


def text_grams(texts, order: int) -> tuple[np.ndarray, np.ndarray]:
    """(keys, lengths): the n-grams that end at each token, a row for each order, and tokens per text.

    Keys of single words are odd, those of longer n-grams even. Where an n-gram would
    begin before its text does, the key is 0.
    """
    words = [np.append(word_codes(t.as_py() or ""), END) for t in texts]
    lengths = np.array([w.size for w in words], np.int64)
    tokens = np.concatenate(words) if words else np.empty(0, np.uint64)
    place = np.arange(tokens.size) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    keys = np.zeros((order, tokens.size), np.uint64)
    key = tokens
    for n in range(order):
        keys[n] = key | ONE if not n else np.where(place >= n - 1, key & ~ONE, 0)
        earlier = np.roll(tokens, n + 1)
        earlier[place == n] = END
        key = scramble(key * STEP + earlier)
    return keys, lengths


def distinct_grams(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys and where each token's n-grams stand among them."""
    grams, places = np.unique(keys, return_inverse=True)
    return grams, places.reshape(keys.shape)


def bucket_bounds(grams: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket, an equal range of keys, begins among sorted keys; and the end."""
    firsts = np.array([2**64 * b // buckets for b in range(buckets)], np.uint64)
    return np.searchsorted(grams, firsts).tolist() + [grams.size]


def whole_blocks(batches) -> Iterator[tuple[int, list]]:
    """(block, its batches) of rows that come block by block, the block in the first column."""
    block, held = None, []
    for batch in batches:
        ids = batch.column(0).to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(ids)) + 1).tolist(), ids.size]
        for first, last in zip(cuts, cuts[1:]):
            if first == last:
                continue
            if ids[first] != block:
                if held:
                    yield block, held
                block, held = int(ids[first]), []
            held.append(batch.slice(first, last - first))
    if held:
        yield block, held


def ask(batches, order: int, buckets: int):
    """(block, training, text) to (bucket, block, grams, counts) of every block."""
    for block, held in whole_blocks(batches):
        table = pa.Table.from_batches(held)
        keys, lengths = text_grams(table["text"], order)
        grams, places = distinct_grams(keys)
        training = np.repeat(table["training"].to_numpy(), lengths)
        counts = np.bincount(places[:, training].reshape(-1), minlength=grams.size)
        bounds = bucket_bounds(grams, buckets)
        full = [b for b in range(buckets) if bounds[b] < bounds[b + 1]]
        yield pa.RecordBatch.from_arrays([
            pa.array(full, pa.int32()), pa.array([block] * len(full), pa.int64()),
            pa.array([pack(np.diff(grams[bounds[b]:bounds[b + 1]], prepend=np.uint64(0))) for b in full], pa.binary()),
            pa.array([pack(counts[bounds[b]:bounds[b + 1]]) for b in full], pa.binary())],
            names=["bucket", "block", "grams", "counts"])


def answer(table: pa.Table) -> pa.Table:
    """The corpus counts of a bucket's n-grams for every block that asked, and the bucket's
    training tokens and distinct training words under a null block."""
    asked = [np.cumsum(unpack(g.as_buffer()), dtype=np.uint64) for g in table["grams"]]
    counts = np.concatenate([unpack(c.as_buffer(), np.int64) for c in table["counts"]])
    grams, places = np.unique(np.concatenate(asked), return_inverse=True)
    sums = np.zeros(grams.size, np.int64)
    np.add.at(sums, places, counts)
    words = sums[(grams & ONE).astype(bool)]
    cuts = np.cumsum([a.size for a in asked])[:-1]
    replies = [pack(part) for part in np.split(sums[places], cuts)]
    bucket = table["bucket"][0].as_py()
    return pa.table({
        "block": pa.array([*table["block"].to_pylist(), None], pa.int64()),
        "bucket": pa.array([bucket] * (len(replies) + 1), pa.int32()),
        "counts": pa.array([*replies, None], pa.binary()),
        "tokens": pa.array([None] * len(replies) + [int(words.sum())], pa.int64()),
        "words": pa.array([None] * len(replies) + [int((words > 0).sum())], pa.int64())})


class Automaton:
    """The states and arcs that the texts of a block can reach, by the token they end at.

    ``arcs[n][i]`` is the log10 weight of the arc that reads token i in the state of the n
    words before it, or None where training never saw that; ``leave[n][i]`` is the weight
    of that state's failure arc.
    """

    def __init__(self, counts: np.ndarray, tokens: int, words: int, starts: np.ndarray, ends: int):
        self.order = counts.shape[0]
        chance = (counts[0] + 1) / (tokens + words + 1)
        self.arcs, self.leave = [np.log10(chance).tolist()], [None]
        self.known = (counts[0] > 0).tolist()
        for n in range(1, self.order):
            context = np.roll(counts[n - 1], 1)
            if n == 1:
                context[starts] = ends
            chance = (counts[n] + PRIOR * chance) / (context + PRIOR)
            seen = np.log10(chance).astype(object)
            seen[counts[n] == 0] = None
            self.arcs.append(seen.tolist())
            self.leave.append(np.log10(PRIOR / (context + PRIOR)).tolist())

    def walk(self, first: int, last: int) -> float:
        """Log10 probability of the tokens from ``first`` up to ``last``, read from left to right."""
        arcs, leave, known, longest = self.arcs, self.leave, self.known, self.order - 1
        total, state = 0.0, min(1, longest)
        for i in range(first, last):
            while (weight := arcs[state][i]) is None:
                total += leave[state][i]
                state -= 1
            total += weight
            if state < longest and known[i]:
                state += 1
        return total


def score_block(block, texts: pa.Table, answers: pa.Table, order: int, buckets: int) -> pa.Table:
    """Scores of a block's texts, from the corpus counts of its n-grams."""
    keys, lengths = text_grams(texts["text"], order)
    grams, places = distinct_grams(keys)
    told = dict(zip(answers["bucket"].to_pylist(), answers["counts"]))
    counts = np.concatenate([unpack(told[b].as_buffer(), np.int64) for b in sorted(told)]) if told else np.empty(0, np.int64)
    if counts.size != grams.size:
        raise ValueError(f"block {block[0]} holds other texts than when its n-grams were counted")
    tokens, words = texts["train_tokens"][0].as_py(), texts["train_words"][0].as_py()
    counts = counts[places]
    counts[keys == 0] = 0
    bounds = np.append(0, np.cumsum(lengths))
    ends = int(counts[0, bounds[1] - 1])
    automaton = Automaton(counts, tokens, words, bounds[:-1], ends)
    plain = np.log10((counts[0] + 1) / (tokens + words + 1))
    return pa.table({
        "id": texts["id"], "training": texts["training"], "n_tokens": pa.array(lengths),
        "n_known": pa.array(np.add.reduceat(counts[0] > 0, bounds[:-1], dtype=np.int64)),
        "train_tokens": texts["train_tokens"],
        "word_score": pa.array(np.add.reduceat(plain, bounds[:-1])),
        "score": pa.array([automaton.walk(a, b) for a, b in zip(bounds.tolist(), bounds[1:].tolist())], pa.float64())})


def score_texts(docs: DataFrame, training: Column, path: str, key: str = "doc_id", text: str = "text",
                order: int = ORDER) -> DataFrame:
    """(key, training, n_tokens, n_known, train_tokens, word_score, score) of every row.

    The model learns from the rows where ``training`` holds (null: no) and scores all.
    ``word_score`` takes words without context, ``score`` contexts of up to ``order`` - 1
    words; both are log10 probabilities. ``n_known`` counts the tokens seen in training.
    A null text is empty and has the end mark alone; every row counts, repeated ones too.
    ``docs`` must give its rows in the same order each time it is read, as a stored table
    does; ``path`` is a fresh shared folder for the counts.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(key).alias("id"), F.coalesce(training, F.lit(False)).alias("training"),
                        F.coalesce(text, F.lit("")).alias("text"))
    rows, size = texts.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    block_rows = max(1, int(BLOCK_BYTES * rows / max(size, 1))) if rows else 1
    buckets = ceil((order * size / BYTES_PER_WORD + 1) / BUCKET_GRAMS)
    blocks = texts.select(F.expr(f"monotonically_increasing_id() div {min(block_rows, 100_000)}").alias("block"), "*")

    questions = blocks.select("block", "training", "text").mapInArrow(
        lambda batches: ask(batches, order, buckets), "bucket int, block long, grams binary, counts binary")
    questions.groupBy("bucket").applyInArrow(
        answer, "block long, bucket int, counts binary, tokens long, words long").write.parquet(f"{path}/answers")
    answers = spark.read.parquet(f"{path}/answers")
    tokens, words = answers.where("block is null").agg(
        F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("words"), F.lit(0))).first()

    blocks = blocks.withColumns({"train_tokens": F.lit(tokens).cast("long"), "train_words": F.lit(words).cast("long")})
    schema = (f"id {docs.schema[key].dataType.simpleString()}, training boolean, n_tokens long, n_known long, "
              "train_tokens long, word_score double, score double")
    return (blocks.groupBy("block").cogroup(answers.where("block is not null").select("block", "bucket", "counts").groupBy("block"))
            .applyInArrow(lambda block, a, b: score_block(block, a, b, order, buckets), schema)
            .withColumnRenamed("id", key))
