"""The source audit against whole-number arithmetic over plain dictionaries."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from learnlens.llm import source_audit

WORDS = "amber birch cedar dune ember fjord grove heath inlet jetty karst ledge ÉTÉ 中文".split()


def plain_audit(rows, least, best):
    uses, documents = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)
        uses[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    found = {}
    for lang in {g[0] for g in uses}:
        kept = [t for t, n in documents[lang].items() if n >= least]
        counts = {s: c for (x, s), c in uses.items() if x == lang}

        def prices(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 2) // (total + 2 * len(kept)) for t in kept}

        def gap(p, q):
            return (p - q) ** 2 // (p + q)

        price, whole = {s: prices(c) for s, c in counts.items()}, prices(sum(counts.values(), Counter()))
        for s, p in price.items():
            pairs = [(-sum(gap(p[t], q[t]) for t in kept), o.encode()) for o, q in price.items() if o != s]
            terms = [(-gap(p[t], whole[t]), t.encode()) for t in kept if counts[s][t] and p[t] > whole[t]]
            for part, ranked in (("pair", sorted(pairs)), ("term", sorted(terms)[:best])):
                for i, (value, item) in enumerate(ranked, 1):
                    found[lang, s, part, item.decode()] = (-value, i)
    return found


@pytest.mark.parametrize("segment,block", [(20_000, 32), (3, 2)])
def test_matches_plain_code(spark, scratch, monkeypatch, segment, block):
    monkeypatch.setattr(source_audit, "SEGMENT_TERMS", segment)
    monkeypatch.setattr(source_audit, "BLOCK_SOURCES", block)
    pick = random.Random(4)
    # Made-up texts: a hot source, a language that keeps no term, empty groups, repeated rows.
    rows = [("en", pick.choice("aaabcde"), " ".join(pick.choices(WORDS, k=9)).title()) for _ in range(90)]
    rows += rows[:20] + [("en", "f", None), ("en", "g", "x1y2-z"), (None, None, "alone"), ("xx", "a", "rare"),
                         ("xx", None, ""), ("en", "a", "amber " * 20_000)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, source string, text string, term int")
    got = source_audit.audit_sources(docs, scratch + "/a", 4, 3).collect()
    want = plain_audit(rows, 4, 3)
    assert {(r.lang, r.source, r.part, r.item): (r.value, r["rank"]) for r in got} == want
    assert len(got) == len(want)


def test_sources_of_several_blocks_meet_once(spark, scratch):
    names = [f"s{i}" for i in range(2 * source_audit.BLOCK_SOURCES + 3)]
    docs = spark.createDataFrame([("en", n, "amber birch") for n in names], "lang string, source string, text string")
    pairs = source_audit.audit_sources(docs, scratch + "/b").where("part = 'pair'").collect()
    assert sorted((r.source, r.item) for r in pairs) == sorted((a, b) for a in names for b in names if a != b)


def test_empty_table(spark, scratch):
    docs = spark.createDataFrame([], "lang string, source string, text string")
    assert source_audit.audit_sources(docs, scratch + "/e").count() == 0


def test_galloping_finds_what_both_hold():
    pick = np.random.default_rng(2)
    for size in (1, 5, 400):
        among = np.sort(pick.choice(500, size, replace=False))
        wanted = np.sort(pick.choice(500, 60, replace=False))
        place = source_audit.gallop(wanted, among)
        assert [int(among[p]) if p >= 0 else None for p in place] == [int(w) if w in among else None for w in wanted]


def test_shares_do_not_overflow():
    big = 3 * 10**14
    assert source_audit.shares(np.array([big]), 10**15, 5)[0] == 1 + 10**9 * (big + 2) // (10**15 + 10)
