"""Alerts on bursts of events, from state kept per key and event-time timers."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

STATE_SCHEMA = "times array<bigint>, done bigint, alerted bigint"
NEVER = -(2**62)


def bursts(times: np.ndarray, done: int, alerted: int, upto: int, span: int, least: int) -> list[tuple[int, int]]:
    """(time, events in the ``span`` up to it) of every alert among sorted ``times`` after
    ``done`` and up to ``upto``, given the time of the alert before."""
    found, i = [], np.searchsorted(times, done, "right")
    end = np.searchsorted(times, upto, "right")
    i = max(i, np.searchsorted(times, alerted + span))
    while i < end:
        at = int(times[i])
        after = np.searchsorted(times, at, "right")
        events = int(after - np.searchsorted(times, at - span, "right"))
        if events >= least:
            found.append((at, events))
            after = np.searchsorted(times, at + span)
        i = after
    return found


def burst_alerts(events: DataFrame, key: str, time_col: str, span_s: int, least: int) -> DataFrame:
    """(key, alerted_at, lines): when at least ``least`` events of a key came within ``span_s``
    seconds, at most one alert in that span.

    ``events`` needs a watermark on ``time_col``. Events wait in the key's state until the
    watermark passes them and are then judged in order of time, so neither batches nor the
    order of arrival matter; events that come later than the watermark are left out. State
    holds the waiting events' times and those of the last ``span_s`` seconds.
    """
    span = span_s * 1_000_000

    def judge(name, frames, state: GroupState):
        times, done, alerted = state.get if state.exists else ([], NEVER, NEVER)
        new = [f[time_col].astype("datetime64[us]").astype("int64").to_numpy() for f in frames]
        times = np.sort(np.concatenate([np.array(times, np.int64), *new]))
        passed = state.getCurrentWatermarkMs() * 1000 + 999
        found = bursts(times, done, alerted, passed, span, least)
        alerted = found[-1][0] if found else alerted
        waiting = times[np.searchsorted(times, passed, "right"):]
        done = max(done, passed)
        state.update((times[times > done - span].tolist(), done, alerted))
        if waiting.size:
            # A timer fires once the watermark is beyond it.
            state.setTimeoutTimestamp(int(waiting[0]) // 1000 - 1)
        if found:
            at, lines = zip(*found)
            yield pd.DataFrame({key: name[0], "alerted_at": pd.to_datetime(list(at), unit="us"), "lines": lines})

    return events.groupBy(key).applyInPandasWithState(
        judge, f"{key} string, alerted_at timestamp, lines bigint", STATE_SCHEMA, "append",
        GroupStateTimeout.EventTimeTimeout)
