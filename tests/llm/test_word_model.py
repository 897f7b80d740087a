"""The word model against the smoothed counts computed word by word."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from learnlens.llm import word_model

WORDS = "amber birch cedar dune ember fjord grove heath inlet jetty karst ledge mesa notch".split()


def plain_scores(rows, order):
    """{id: (tokens, known, word score, score)}; None is the end mark, also before a text."""
    texts = [(i, use, [w.lower() for w in (text or "").split()] + [None]) for i, use, text in rows]
    counts, total = Counter(), 0
    for _, use, words in texts:
        if use:
            total += len(words)
            for n in range(1, order + 1):
                padded = words if n == 1 else [None, *words]
                counts.update((n, *padded[i:i + n]) for i in range(len(padded) - n + 1))
    distinct = sum(k[0] == 1 for k in counts)

    def chance(context, word):
        if not context:
            return (counts[1, word] + 1) / (total + distinct + 1)
        n = len(context)
        return ((counts[n + 1, *context, word] + word_model.PRIOR * chance(context[1:], word))
                / (counts[n, *context] + word_model.PRIOR))

    found = {}
    for i, _, words in texts:
        padded = [None, *words]
        scores = [math.log10(chance(padded[max(0, k - order + 1):k], padded[k])) for k in range(1, len(padded))]
        found[i] = (len(words), sum(counts[1, w] > 0 for w in words),
                    sum(math.log10(chance([], w)) for w in words), sum(scores))
    return found, total


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(7)
    rows = [(i, i % 5 != 2, " ".join(pick.choices(WORDS, range(14, 0, -1), k=pick.randrange(60)))) for i in range(120)]
    return rows + [(200, True, None), (201, False, ""), (202, False, "never seen words"), (203, None, "Amber\tBIRCH  amber"),
                   (204, True, "heath inlet " * 9000), (205, False, "heath inlet " * 9000)]


@pytest.mark.parametrize("order", [1, 2, 3])
def test_matches_plain_code(spark, scratch, monkeypatch, rows, order):
    monkeypatch.setattr(word_model, "BLOCK_BYTES", 20_000)
    monkeypatch.setattr(word_model, "BUCKET_GRAMS", 9_000)
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, use boolean, text string, block string")
    want, total = plain_scores(rows, order)
    got = word_model.score_texts(docs, F.col("use"), scratch + "/m", order=order).collect()
    assert len(got) == len(rows)
    for r in got:
        assert r.train_tokens == total
        assert (r.n_tokens, r.n_known, r.word_score, r.score) == pytest.approx(want[r.doc_id], rel=1e-9)


def test_repeated_rows_and_empty_tables(spark, scratch):
    docs = spark.createDataFrame([(1, "to be or not to be")] * 3 + [(None, "to be")], "doc_id long, text string")
    got = word_model.score_texts(docs, F.lit(True), scratch + "/r").collect()
    assert len(got) == 4 and len({r.score for r in got}) == 2
    assert word_model.score_texts(docs.where("false"), F.lit(True), scratch + "/e").count() == 0
    untaught = word_model.score_texts(docs, F.lit(False), scratch + "/u").collect()
    assert {(r.train_tokens, r.n_known, r.score) for r in untaught} == {(0, 0, 0.0)}


def test_contexts_help_on_texts_kept_out(spark, scratch, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    scored = word_model.score_texts(docs, F.col("doc_id") % 7 != 2, scratch + "/h")
    kept_out = scored.where("not training").agg(F.sum("score"), F.sum("word_score")).first()
    assert kept_out[0] > kept_out[1]
