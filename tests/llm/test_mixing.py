"""Places of rows in the source mix, compared with a schedule that is played slot by slot."""

import pytest

from learnlens.llm import mixing


def played_schedule(weights, slots):
    """Earliest deadline first among released blocks; of equal deadlines the heavier source."""
    total, begun, owners = sum(weights), [0] * len(weights), []
    for slot in range(slots):
        ready = [(-(-(begun[i] + 1) * total // w), -w, -i) for i, w in enumerate(weights)
                 if begun[i] * total // w <= slot]
        owner = -min(ready)[2]
        begun[owner] += 1
        owners.append(owner)
    return owners


@pytest.mark.parametrize("weights", [[1, 1], [3, 5], [9, 1], [499, 501], [1, 1000]])
def test_two_sources_run_by_earliest_deadline(weights):
    paths = mixing.pair_paths(weights)
    owners = dict(sorted((mixing.slot_of(k, path), i) for i, path in enumerate(paths)
                         for k in range(mixing.blocks_before(4000, path))))
    assert list(owners.values()) == played_schedule(weights, 4000)


def test_rows_follow_the_schedule(spark):
    rows = spark.range(9000).selectExpr("id as doc_id", "if(id < 6000, 'big', 'small') as source")
    mixed = mixing.mix_sources(rows, {"big": 3, "small": 2}, block_rows=4).orderBy("mix_position").collect()
    assert sorted(r.doc_id for r in mixed) == list(range(9000))
    assert len({r.mix_position for r in mixed}) == 9000
    on_target = [r for r in mixed if r.on_target]
    # 3000 rows of the small source last for 7500 slots of one row each.
    assert len(on_target) == 7500 and mixed[:7500] == on_target
    want = played_schedule([3, 2], 7500)
    assert [("big", "small").index(r.source) for r in on_target] == want
    assert {r.source for r in mixed[7500:]} == {"big"}


def test_what_is_left_mixes_evenly_and_weights_may_be_extreme(spark):
    rows = spark.range(6000).selectExpr("id as doc_id", "if(id < 64, 'a', if(id < 2048, 'b', 'c')) as source")
    weights = {"a": 1.0, "b": 1e-12, "c": 0.1}
    mixed = mixing.mix_sources(rows, weights, block_rows=4).orderBy("mix_position").collect()
    late = [r.source for r in mixed if not r.on_target]
    assert len({r.mix_position for r in mixed}) == 6000 and mixed[-1].mix_position < 6010
    for end in range(0, len(late), 500):
        assert abs(late[:end].count("b") - end * late.count("b") / len(late)) < 4
