"""Fixed-width census microdata cut into typed columns by a codebook layout.

A layout is the list of variables of one extract (see
``study_files.codebook_variables``).  With one layout, each variable becomes a
``substring`` expression, so unused variables are pruned by Catalyst.  With
many extracts at once, the few variables needed are joined to each record by
extract id and cut with column-valued positions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orrery.functions.fixed_width import decimal_field, integer_field, strip_line_end
from orrery.functions.sizing import broadcast_if_small


def cut_records(lines: DataFrame, layout: list[dict], line_col: str = "line") -> DataFrame:
    """One typed column per layout variable: ``bigint`` without decimals, ``double`` with."""
    line = strip_line_end(F.col(line_col))
    cols = []
    for var in layout:
        start, width, decimals = int(var["start_pos"]), int(var["width"]), int(var["decimals"] or 0)
        if decimals > 0:
            cols.append(decimal_field(line, start, width, decimals).alias(var["name"]))
        else:
            cols.append(integer_field(line, start, width).alias(var["name"]))
    return lines.select(*cols)


def read_microdata(census_lines: DataFrame, layout: list[dict], extract_id: str) -> DataFrame:
    """Records of one extract from a ``(extract_id, line)`` table, cut by ``layout``."""
    return cut_records(census_lines.filter(F.col("extract_id") == extract_id), layout)


def cut_by_extract(census_lines: DataFrame, variables: DataFrame, names: list[str]) -> DataFrame:
    """``extract_id`` plus the integer fields ``names``, each record cut by its own extract's layout.

    ``variables`` is ``codebook_variables`` output.  The per-extract layout of
    the requested variables is one row per extract; it is broadcast after a
    size check and joined to the records.
    """
    wide = variables.filter(F.col("name").isin(names)).groupBy("extract_id").pivot("name", names).agg(
        F.first(F.struct("start_pos", "width")).alias("pos")
    )
    layout = broadcast_if_small(wide)
    line = strip_line_end(F.col("line"))
    joined = census_lines.join(layout, "extract_id", "inner")
    return joined.select(
        "extract_id",
        *[integer_field(line, F.col(f"`{n}`.start_pos"), F.col(f"`{n}`.width")).alias(n) for n in names],
    )
