"""Grid search on one validation split that does not depend on partitioning.

Spark's ``TrainValidationSplit`` samples its validation rows with
``randomSplit``, whose outcome changes with the input's partitioning. This
search hashes a row key instead, so a seed fixes both the split and the
chosen candidate, and it keeps every candidate's score for reporting.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from learnlens.ml.features import split_dataset


@dataclass
class GridResult:
    params: dict
    scores: list[tuple[dict, float]]
    model: object


def tune_grid(train: DataFrame, make_estimator: Callable[[dict], object], grid: Sequence[dict],
              score: Callable[[DataFrame], float], train_ratio: float, seed: int,
              key: Sequence[str], larger_is_better: bool = True,
              parallelism: int = 8) -> GridResult:
    """Fit every candidate on ``train_ratio`` of ``train``, score it on the rest,
    pick the best (ties to the earlier candidate in ``grid``) and refit it on
    all of ``train``. Up to ``parallelism`` candidates are fitted at once, each
    as its own Spark jobs."""
    fit_part, valid_part = split_dataset(train, 1 - train_ratio, seed + 1, key)
    fit_part = fit_part.persist(StorageLevel.MEMORY_AND_DISK)
    valid_part = valid_part.persist(StorageLevel.MEMORY_AND_DISK)

    def evaluate(params):
        model = make_estimator(params).fit(fit_part)
        return params, score(model.transform(valid_part))

    try:
        scores = in_parallel(evaluate, grid, parallelism)
    finally:
        fit_part.unpersist()
        valid_part.unpersist()
    sign = 1 if larger_is_better else -1
    best = max(range(len(scores)), key=lambda i: (sign * _nan_low(scores[i][1]), -i))
    params = scores[best][0]
    return GridResult(params, scores, make_estimator(params).fit(train))


def in_parallel(fn: Callable, items: Sequence, parallelism: int) -> list:
    """``[fn(x) for x in items]``, running up to ``parallelism`` calls at once.

    Spark schedules the jobs of concurrent calls side by side, which keeps the
    cluster busy while each fit waits on its small per-iteration jobs.
    """
    if parallelism <= 1 or len(items) <= 1:
        return [fn(x) for x in items]
    with ThreadPoolExecutor(max_workers=min(parallelism, len(items))) as pool:
        return list(pool.map(fn, items))


def _nan_low(x):
    return float("-inf") if x is None or x != x else x


def grid(**axes: Sequence) -> list[dict]:
    """Cartesian grid, the first axis varying slowest (so ties go to smaller values first)."""
    out = [{}]
    for name, values in axes.items():
        out = [{**g, name: v} for g in out for v in values]
    return out
