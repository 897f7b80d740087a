"""Result tables: a rerun batch replaces its rows, and changed periods alone are rewritten."""

import datetime as dt
import os

from learnlens.streaming import sinks

SCHEMA = "at timestamp, k string, v bigint"


def _at(hour):
    return dt.datetime(2024, 5, 1, hour)


def _upsert(spark, table, batch_id, rows):
    return sinks.upsert_batch(spark.createDataFrame(rows, SCHEMA), batch_id, table, ["at", "k"], "at", sinks.HOUR)


def _rows(spark, table):
    return {(r["at"].hour, r.k, r.v) for r in sinks.read_result(spark, f"{table}/current", SCHEMA).collect()}


def test_rerun_batch_replaces_its_rows(spark, scratch):
    table = os.path.join(scratch, "batches")
    for batch_id, rows in ((0, [(_at(1), "a", 1)]), (1, [(_at(1), "b", 2)]), (1, [(_at(1), "b", 3)])):
        sinks.write_batch(spark.createDataFrame(rows, SCHEMA), table, batch_id)
    assert sorted(r.v for r in spark.read.parquet(table).collect()) == [1, 3]


def test_upsert_keeps_the_newest_row_of_every_key(spark, scratch):
    table = os.path.join(scratch, "table")
    assert _rows(spark, table) == set()
    first = _upsert(spark, table, 0, [(_at(1), "a", 1), (_at(1), None, 1), (_at(5), "a", 1)])
    assert len(first) == 2
    assert _upsert(spark, table, 1, []) == []
    for _ in range(2):  # the last batch may run twice
        assert len(_upsert(spark, table, 12, [(_at(1), "a", 7)])) == 1
        assert _rows(spark, table) == {(1, "a", 7), (1, None, 1), (5, "a", 1)}


def test_other_periods_stay_untouched(spark, scratch):
    table = os.path.join(scratch, "table")
    _upsert(spark, table, 0, [(_at(1), "a", 1), (_at(5), "a", 1)])
    before = {p: sorted(os.listdir(f"{table}/current/{p}")) for p in os.listdir(f"{table}/current") if "=" in p}
    changed, = _upsert(spark, table, 1, [(_at(5), "b", 1)])
    after = {p: sorted(os.listdir(f"{table}/current/{p}")) for p in before}
    assert [p for p in before if before[p] != after[p]] == [f"period={changed}"]


def test_failure_between_the_steps_is_repaired(spark, scratch, monkeypatch):
    table = os.path.join(scratch, "table")
    _upsert(spark, table, 0, [(_at(1), "a", 1), (_at(1), "b", 1)])
    write, calls = sinks.replace_partitions, []

    def failing(df, path, *by):
        calls.append(path)
        if path.endswith("current"):
            raise OSError("made-up failure")
        write(df, path, *by)

    monkeypatch.setattr(sinks, "replace_partitions", failing)
    try:
        _upsert(spark, table, 1, [(_at(1), "a", 2)])
    except OSError:
        pass
    monkeypatch.setattr(sinks, "replace_partitions", write)
    _upsert(spark, table, 1, [(_at(1), "a", 2)])
    assert len(calls) == 2 and _rows(spark, table) == {(1, "a", 2), (1, "b", 1)}
