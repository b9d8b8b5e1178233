"""Size-checked broadcasting.

A side of a join is broadcast only after its row count has been measured
below a limit; beyond the limit the join is left to a shuffle join, which
adaptive execution may still turn into a broadcast from runtime statistics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of a dimension-like side (concept sets, per-concept counts, code
# layouts) that are safe to ship to every executor.
DEFAULT_BROADCAST_ROWS = 2_000_000


def is_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows (counted in parallel: a limit would send them through one task)."""
    return df.count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Return ``broadcast(df)`` when ``df`` has at most ``max_rows`` rows, else ``df``.

    The count runs one small job; callers pass frames that are cheap to count
    (already reduced or cached).
    """
    return F.broadcast(df) if is_small(df, max_rows) else df
