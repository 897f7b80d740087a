"""Embedding tables with too few different vectors to have principal axes."""

import pytest

from learnlens.llm import near_vectors

SCHEMA = "vec_id long, embedding array<double>, label string"


@pytest.mark.parametrize("rows, found", [
    ([], set()), ([(4, [1.0, 2.0], "a")], {(4, 0, 4, True)}),
    ([(7, [1.0, 2.0], "a"), (4, [1.0, 2.0], "a")], {(4, 1, 4, True), (7, 1, 4, False)}),
    ([(7, [0.0, 0.0], "a"), (4, None, "a")], {(4, 0, 4, True), (7, 0, 7, True)})])
def test_few_vectors(spark, scratch, rows, found):
    got = near_vectors.near_vectors(spark.createDataFrame(rows, SCHEMA), scratch + "/v").collect()
    assert {tuple(r) for r in got} == found
