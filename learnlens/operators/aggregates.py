"""Grouped counts, pivots, column profiles and correlations.

Counts and pivots are single grouped aggregates; profiles take one pass over
the table, and correlations one pass (two when a column holds nulls).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_by(df: DataFrame, *keys: str, name: str = "count") -> DataFrame:
    """Rows per key (nulls form their own group)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def pivot_count(df: DataFrame, row: str, col: str, values: Sequence) -> DataFrame:
    """Row × column counts with the column values fixed in order; empty cells are null."""
    return df.groupBy(row).pivot(col, list(values)).agg(F.count(F.lit(1)))


def pivot_stats(df: DataFrame, row: str, col: str, value: str, places: int = 2,
                values: Sequence | None = None) -> DataFrame:
    """Row × column mean and sample deviation, rounded; ``values`` names the columns,
    which Spark otherwise finds itself, up to a limit."""
    grouped = df.groupBy(row)
    pivoted = grouped.pivot(col, list(values)) if values is not None else grouped.pivot(col)
    return pivoted.agg(
        F.round(F.avg(value), places).alias("mean"),
        F.round(F.stddev_samp(value), places).alias("stddev"))


def pivot_sum(df: DataFrame, row: str, col: str, value: str,
              values: Sequence | None = None) -> DataFrame:
    """Row × column sums; pass ``values`` to skip the extra job that discovers them."""
    grouped = df.groupBy(row)
    pivoted = grouped.pivot(col, list(values)) if values is not None else grouped.pivot(col)
    return pivoted.agg(F.sum(value))


def _rows_of(pairs: list[tuple[str, list[Column]]], names: list[str]) -> Column:
    """One output row per (label, columns) group, as a single generator."""
    return F.inline(F.array(*[
        F.struct(*[c.alias(n) for c, n in zip([F.lit(label), *cols], names)])
        for label, cols in pairs]))


def describe_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count, mean, sample deviation, minimum and maximum of each column.

    One aggregate computes every statistic; the single result row is then
    turned into one row per column. Nulls are ignored; the deviation is null
    with fewer than two values.
    """
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"{c}__n"), F.avg(x).alias(f"{c}__mean"),
                 F.stddev_samp(x).alias(f"{c}__sd"), F.min(x).alias(f"{c}__min"),
                 F.max(x).alias(f"{c}__max")]
    wide = df.agg(*aggs)
    rows = [(c, [F.col(f"{c}__n"), F.col(f"{c}__mean"), F.col(f"{c}__sd"),
                 F.col(f"{c}__min"), F.col(f"{c}__max")]) for c in cols]
    return wide.select(_rows_of(rows, ["column_name", "count", "mean", "stddev", "min", "max"]))


def _pair_stats(a: str, b: str) -> list[Column]:
    """Aggregates for the Pearson correlation of a and b over rows where both are present."""
    both = F.col(a).isNotNull() & F.col(b).isNotNull()
    xa = F.when(both, F.col(a).cast("double"))
    xb = F.when(both, F.col(b).cast("double"))
    key = f"{a}__{b}"
    return [F.covar_samp(xa, xb).alias(f"{key}__cov"), F.stddev_samp(xa).alias(f"{key}__sa"),
            F.stddev_samp(xb).alias(f"{key}__sb")]


def _ratio(cov, sa, sb):
    if cov is None or not sa or not sb:
        return None
    return cov / (sa * sb)


def pearson(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> dict[tuple[str, str], float | None]:
    """Pearson correlation of each pair over the rows where both values are present.

    One pass computes a deviation per column and a covariance per pair; for
    columns without nulls these are exactly the pairwise statistics. Pairs
    involving a column with nulls get their own pairwise deviations in a
    second pass. A column that is constant on those rows gives None; a column
    with itself gives 1.
    """
    cols = list(dict.fromkeys(c for p in pairs for c in p))
    cross = list(dict.fromkeys((a, b) for a, b in pairs if a != b))
    first = df.agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count(c).alias(f"{c}__n") for c in cols],
        *[F.stddev_samp(F.col(c).cast("double")).alias(f"{c}__sd") for c in cols],
        *[F.covar_samp(F.col(a).cast("double"), F.col(b).cast("double")).alias(f"{a}__{b}__cov")
          for a, b in cross]).first()
    has_nulls = {c for c in cols if first[f"{c}__n"] != first["_n"]}
    out = {}
    for a, b in pairs:
        if a == b:
            sd = first[f"{a}__sd"]
            out[(a, b)] = 1.0 if sd else None
        elif a not in has_nulls and b not in has_nulls:
            out[(a, b)] = _ratio(first[f"{a}__{b}__cov"], first[f"{a}__sd"], first[f"{b}__sd"])
    pending = [(a, b) for a, b in cross if (a, b) not in out]
    if pending:
        second = df.agg(*[s for a, b in pending for s in _pair_stats(a, b)]).first()
        for a, b in pending:
            key = f"{a}__{b}"
            out[(a, b)] = _ratio(second[f"{key}__cov"], second[f"{key}__sa"], second[f"{key}__sb"])
    return out


def target_correlations(df: DataFrame, target: str, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation of each column with the target, as (column_name, correlation).

    Null when either side is constant over the rows where both are present.
    """
    corr = pearson(df, [(target, c) for c in cols])
    return df.sparkSession.createDataFrame(
        [(c, corr[(target, c)]) for c in cols], "column_name string, correlation double")


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair of columns, diagonal included.

    Each unordered pair is computed once and reported for both orders, so the
    matrix is exactly symmetric.
    """
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    corr = pearson(df, pairs)
    rows = [(a, b, corr[(a, b)] if (a, b) in corr else corr[(b, a)]) for a in cols for b in cols]
    return df.sparkSession.createDataFrame(rows, "col_a string, col_b string, correlation double")
