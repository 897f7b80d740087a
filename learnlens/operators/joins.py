"""Joins against dimensions, broadcast only behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension (in rows) that is replicated to every task. A catalog of
# narrow rows this long stays in the tens of megabytes.
MAX_BROADCAST_ROWS = 1_000_000
# Largest size Spark's plan statistics may estimate for a replicated dimension,
# which keeps a table of very wide rows from being broadcast.
MAX_BROADCAST_BYTES = 256 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """Spark's size estimate of a plan, as used for its own broadcast decisions."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS,
             max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (proved by reading at most
    ``max_rows + 1``) and Spark estimates it at most ``max_bytes``."""
    if estimated_bytes(df) > max_bytes:
        return False
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS,
                       probe: DataFrame | None = None) -> DataFrame:
    """Mark ``df`` for broadcast when it provably has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows of ``probe`` (by default
    ``df`` itself); pass the raw input as ``probe`` when ``df`` only shrinks
    it (a projection, filter or ``distinct``). Beyond the bound the frame is
    returned unmarked and Spark chooses a shuffled join, with adaptive
    execution splitting skewed keys.
    """
    return F.broadcast(df) if is_small(probe if probe is not None else df, max_rows) else df


def remove_stop_words(tokens: DataFrame, stop_words: DataFrame, token_col: str = "word",
                      stop_col: str = "word") -> DataFrame:
    """Drop tokens equal to a stop word as stored (no trimming or case folding)."""
    stops = stop_words.select(F.col(stop_col).alias("_stop")).where(F.col("_stop").isNotNull())
    stops = broadcast_if_small(stops.distinct(), probe=stop_words)
    return tokens.join(stops, tokens[token_col] == stops["_stop"], "left_anti")
