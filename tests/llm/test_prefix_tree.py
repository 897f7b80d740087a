"""The prefix tree against sets of conversation beginnings in plain dictionaries."""

import hashlib
import random
from collections import defaultdict

import pytest

from learnlens.llm import prefix_tree


def plain_tree(talks):
    """talks: {conversation: ((role, text), ...)}"""
    members, below = defaultdict(list), defaultdict(list)
    for conv, turns in talks.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
    for start in members:
        if start:
            below[start[:-1]].append(start)
    sums = {}
    for start in sorted(members, key=len, reverse=True):
        saved = (len(members[start]) - 1) * (len(start[-1][1]) if start else 0)
        sums[start] = (sum(sums[b][0] for b in below[start]) or 1, saved + sum(sums[b][1] for b in below[start]))
    return {(min(m), len(s), min(members[s[:-1]]) if s else None, len(m), len(below[s]), *sums[s],
             hashlib.sha256(",".join(str(c) for c in sorted(m) if len(talks[c]) == len(s)).encode()).hexdigest())
            for s, m in members.items()}


@pytest.fixture(scope="module")
def talks():
    """Made-up chats: a common first turn, many copies, one beginning of another, long and empty ones."""
    pick = random.Random(3)
    talks = {c: tuple((role, pick.choice(["hi", "so?", "中文", ""])) for role in ("user", "bot", "user")[:pick.randrange(4)])
             for c in range(150)}
    talks |= {c: (("user", "hi"), ("bot", "x" * 90)) for c in range(150, 260)}
    talks[300] = tuple(("user", str(i)) for i in range(700))
    talks |= {c: (("user", f"first {c}"),) for c in range(400, 470)}
    return talks


@pytest.mark.parametrize("part_rows", [50_000, 7])
def test_matches_plain_code(spark, scratch, talks, part_rows):
    rows = [(c, i, role or None, text or None, "clash") for c, turns in talks.items() for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, key string")
    ids = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    got = prefix_tree.conversation_tree(turns, scratch + "/t", ids, part_rows).collect()
    want = plain_tree(talks)
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_empty_and_odd_rows(spark, scratch):
    schema = "conv_id long, turn int, role string, text string"
    none = spark.createDataFrame([], schema)
    assert prefix_tree.conversation_tree(none, scratch + "/e").count() == 0
    # Null turns come first; a repeated row is a repeated turn; rows without a conversation go.
    odd = spark.createDataFrame([(5, 1, "a", "x"), (5, None, "a", "y"), (5, 1, "a", "x"), (None, 1, "a", "x"),
                                 (6, None, "a", "y")], schema)
    rows = prefix_tree.conversation_tree(odd, scratch + "/o").collect()
    assert {(r.conv_id, r.depth, r.n_convs) for r in rows} == {(5, 0, 2), (5, 1, 2), (5, 2, 1), (5, 3, 1)}


def test_nodes_of_every_layout():
    tree = prefix_tree.RadixTree()
    keys = [bytes([a, b]) for a in range(0, 256, 5) for b in range(256 if a == 10 else 20)]
    for key in keys:
        tree.insert(key, key)
    assert sorted(v for node, _ in tree.bottom_up() for v in node.values) == sorted(keys)
    kinds = {type(node.children) for node, _ in tree.bottom_up()}
    assert kinds == {prefix_tree.Sparse, prefix_tree.Indexed, prefix_tree.Full}
