"""Field extraction from fixed-width text records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_line_end(line: Column) -> Column:
    """Drop one trailing carriage return left by CRLF line endings."""
    return F.regexp_replace(line, "\r$", "")


def integer_field(line: Column, start: Column | int, width: Column | int) -> Column:
    """The field as ``bigint`` (no implied decimals); a number beyond ``bigint`` raises an error in ANSI mode, Spark's default."""
    start_c = start if isinstance(start, Column) else F.lit(start)
    width_c = width if isinstance(width, Column) else F.lit(width)
    raw = F.trim(F.substring(line, start_c, width_c))
    fits = F.length(line) >= start_c + width_c - 1
    return F.when(fits & raw.rlike("^[0-9]+$"), raw.cast("bigint"))


def decimal_field(line: Column, start: Column | int, width: Column | int, decimals: int) -> Column:
    """The field divided by ``10**decimals`` as ``double``."""
    start_c = start if isinstance(start, Column) else F.lit(start)
    width_c = width if isinstance(width, Column) else F.lit(width)
    raw = F.trim(F.substring(line, start_c, width_c))
    fits = F.length(line) >= start_c + width_c - 1
    scaled = F.when(fits & raw.rlike("^[0-9]+$"), raw.cast("bigint")).cast("double") / F.lit(10.0**decimals)
    return scaled
