"""Groups of near copies that fill many blocks, compared with brute force over all pairs."""

import random

import pytest

from learnlens.llm import near_text
from learnlens.llm.components import UnionFind
from learnlens.operators.joins import estimated_bytes


def plain_components(texts: dict[int, str]) -> dict[int, int]:
    """Components of texts whose sets of five-word shingles are 85 percent alike."""
    sets, found = {}, UnionFind()
    for key, text in texts.items():
        words = text.split()
        sets[key] = {tuple(words[i:i + 5]) for i in range(len(words) - 4)}
    for a in texts:
        for b in texts:
            if a < b and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                found.union(a, b)
    return {key: found.find(key) for key in texts}


@pytest.mark.parametrize("block", [4, 7, 400])
def test_chains_stars_and_loose_groups(spark, scratch, monkeypatch, block):
    monkeypatch.setattr(near_text, "BLOCK_CLASSES", block)
    pick, texts = random.Random(11), []
    chain = [f"w{i}" for i in range(300)]
    for i in range(40):  # a chain: neighbours are alike, its ends are not
        chain[(i * 37) % 300] = f"new{i}"
        chain[(i * 53 + 11) % 300] = f"more{i}"
        texts.append(" ".join(chain))
    for changes in (3, 6, 9):  # copies of one text, from all alike to mostly apart
        base = [f"x{changes}-{i}" for i in range(300)]
        for i in range(25):
            copy = list(base)
            for place in pick.sample(range(300), changes):
                copy[place] = f"only{i}"
            texts.append(" ".join(copy))
    pick.shuffle(texts)
    rows = dict(enumerate(texts))
    frame = spark.createDataFrame(list(rows.items()), "doc_id long, text string").repartition(8)
    got = near_text.near_duplicates(frame, scratch + "/n").collect()
    expected = plain_components(rows)
    assert len(set(expected.values())) > 10
    assert {r.doc_id: r.component_id for r in got} == expected


def test_few_texts_are_found_without_a_shuffle_of_all(spark, scratch, monkeypatch):
    monkeypatch.setattr(near_text, "BLOCK_CLASSES", 2)
    sizes, read_sets = [], near_text.read_sets

    def noted(texts, members):
        sizes.append(estimated_bytes(members))
        return read_sets(texts, members)

    monkeypatch.setattr(near_text, "read_sets", noted)
    words = [f"w{i}" for i in range(300)]
    rows = []
    for i in range(12):  # a chain, so that some texts are apart from the first one
        words[i * 20:i * 20 + 3] = [f"new{i}"] * 3
        rows.append((i, " ".join(words)))
    near_text.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), scratch + "/n")
    assert len(sizes) == 2 and max(sizes) < 100_000
