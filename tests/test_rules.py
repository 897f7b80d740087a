import math

import numpy as np
import pytest

from learnlens.functions.rules import country_group
from learnlens.operators.aggregates import correlation_matrix, describe_columns, target_correlations
from learnlens.plans import subscribers


def test_country_groups(spark):
    df = spark.createDataFrame([("GB",), ("UNKNOWN",), ("EL",), ("GR",), (None,), ("gb",),
                                (" IN",), ("DE",)], "c string")
    got = [r.g for r in df.select(country_group("c").alias("g")).collect()]
    assert got == ["GB", "UNKNOWN", "EUROPE", "OTHER", "OTHER", "OTHER", "OTHER", "EUROPE"]


def test_inactivity_flag_counts_null_as_none(spark):
    rows = [(1, "2024-01-01", "Card", "GB", 1, None, 30, None, 2, 3, False),
            (2, "2024-01-01", "Card", "GB", 1, 1, 30, 5, 0, 0, False),
            (3, "2024-01-01", "Card", "GB", 1, 0, 30, 4, 1, None, False),
            (4, "2024-01-01", "Card", "GB", 1, 0, 30, 4, 1, 7, True),
            (5, "2024-01-01", "Card", "GB", 1, 0, 30, 4, 1, 7, None)]
    months = spark.createDataFrame(rows, "customer_id bigint, observation_date string, "
                                   "payment_method_type string, country string, "
                                   "rebill_period_in_months int, first_sub int, age int, "
                                   "all_time_views int, last_month_views int, "
                                   "next_month_views int, is_cancelled boolean")
    got = [(r.customer_id, r.label, r.inactive, r.first_sub, r.all_time_views)
           for r in subscribers.model_frame(months).orderBy("customer_id").collect()]
    assert got == [(1, 3, 0, 0, 0), (2, 0, 1, 1, 5), (3, 0, 1, 0, 4)]


def _pairwise(a, b):
    keep = [(x, y) for x, y in zip(a, b) if x is not None and y is not None]
    if len(keep) < 2:
        return None
    xs, ys = np.array([k[0] for k in keep], float), np.array([k[1] for k in keep], float)
    if xs.std() == 0 or ys.std() == 0:
        return None
    return float(np.corrcoef(xs, ys)[0, 1])


def test_correlations_with_nulls_and_constants(spark):
    data = {
        "a": [1.0, 2.0, 3.0, 4.0, 5.0, None, 7.0],
        "b": [2.0, 1.0, 4.0, 3.0, None, 6.0, 9.0],
        "c": [5.0, 5.0, 5.0, 5.0, 5.0, 5.0, 5.0],
        "d": [1.0, None, 2.0, None, 2.0, 8.0, 1.0],
    }
    cols = list(data)
    df = spark.createDataFrame(list(zip(*data.values())), ", ".join(f"{c} double" for c in cols))
    got = {(r.col_a, r.col_b): r.correlation for r in correlation_matrix(df, cols).collect()}
    assert len(got) == 16
    for a in cols:
        for b in cols:
            want = _pairwise(data[a], data[b])
            if a == b and want is not None:
                want = 1.0
            if want is None:
                assert got[(a, b)] is None, (a, b)
            else:
                assert got[(a, b)] == pytest.approx(want, rel=1e-9), (a, b)
    target = {r.column_name: r.correlation for r in target_correlations(df, "a", cols).collect()}
    assert target == {c: got[("a", c)] for c in cols}


def test_describe_matches_numpy(spark):
    values = [3.0, None, 1.0, 10.0, 4.0]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    r = describe_columns(df, ["x"]).first()
    xs = np.array([v for v in values if v is not None])
    assert (r["column_name"], r["count"], r["min"], r["max"]) == ("x", 4, 1.0, 10.0)
    assert r.mean == pytest.approx(xs.mean()) and r.stddev == pytest.approx(xs.std(ddof=1))
    assert not math.isnan(r.stddev)
