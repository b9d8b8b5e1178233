"""Linear colour ramps as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _rgb(hex_colour: str) -> tuple[int, int, int]:
    text = hex_colour.lstrip("#")
    if len(text) != 6:
        raise ValueError(f"expected a #RRGGBB colour, got {hex_colour!r}")
    return int(text[0:2], 16), int(text[2:4], 16), int(text[4:6], 16)


def ramp_fill(norm: Column, low: str = "#FFFFFF", high: str = "#B22222") -> Column:
    """``#RRGGBB`` for ``norm`` in [0, 1] on the straight ramp from ``low`` to ``high``.

    Each channel is ``a + norm * (b - a)`` rounded half up; null ``norm``
    gives a null colour.
    """
    channels = []
    for a, b in zip(_rgb(low), _rgb(high)):
        value = F.lit(float(a)) + norm.cast("double") * F.lit(float(b - a))
        channels.append(F.round(value, 0).cast("int"))
    return F.when(norm.isNull(), F.lit(None).cast("string")).otherwise(
        F.format_string("#%02X%02X%02X", *channels)
    )
