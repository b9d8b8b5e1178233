"""Date-window predicates used by lookback and time-at-risk joins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def in_window(date: Column, anchor: Column, days_before: int, days_after: int) -> Column:
    """``anchor - days_before <= date <= anchor + days_after``, both ends included."""
    return (date >= F.date_sub(anchor, days_before)) & (date <= F.date_add(anchor, days_after))


def inside_period(date: Column, start: Column, end: Column, prior_days: int = 0, post_days: int = 0) -> Column:
    """``start + prior_days <= date <= end - post_days``; an inverted period holds nothing."""
    return (date >= F.date_add(start, prior_days)) & (date <= F.date_sub(end, post_days))
