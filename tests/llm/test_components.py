"""Components of links and joins on frequent keys, compared with plain code."""

import random

import pytest
from pyspark.sql import functions as F

from learnlens.llm import frequent_keys
from learnlens.llm.components import UnionFind, connected_components


# With 10,000 every key of these small tables is frequent, with 20 the hubs alone, with 1 none.
@pytest.mark.parametrize("most", [10_000, 20, 1])
def test_hubs_chains_and_pairs(spark, scratch, monkeypatch, most):
    monkeypatch.setattr(frequent_keys, "FREQUENT_KEYS", most)
    pick = random.Random(5)
    links = [(3, i) for i in range(1000, 3000)] + [(i, i + 1) for i in range(5000, 5300)]
    links += [(pick.randrange(8000, 9000), pick.randrange(8000, 9000)) for _ in range(600)]
    links += [(7, 7), (None, 4), (3, 1500), (1 << 40, -5)]
    pick.shuffle(links)
    sets = UnionFind()
    for a, b in links:
        if a is not None and a != b:
            sets.union(a, b)
    frame = spark.createDataFrame(links, "x long, y long").repartition(16)
    got = connected_components(frame, scratch + "/c").collect()
    assert sorted(map(tuple, got)) == sorted((x, sets.find(x)) for x in list(sets.parent))
    assert connected_components(frame.where("false"), scratch + "/e").count() == 0


@pytest.mark.parametrize("most", [100, 3, 1])
def test_join_on_frequent_keys(spark, monkeypatch, most):
    monkeypatch.setattr(frequent_keys, "FREQUENT_KEYS", most)
    rows = spark.createDataFrame([(1, i) for i in range(90)] + [(2, 90), (5, 91), (None, 92), (6, 93)],
                                 "k long, v long")
    facts = rows.where("k < 6").groupBy("k").agg(F.max("v").alias("top"), F.count("*").alias("n"))
    # The stand-ins are the values 0 to 93, which hold every key as well.
    got = frequent_keys.join_counted(rows, facts, "k", 94, F.col("v"))
    assert sorted(map(tuple, got.collect())) == [(1, i, 89) for i in range(90)] + [(2, 90, 90), (5, 91, 91)]
