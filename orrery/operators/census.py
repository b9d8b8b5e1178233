"""Census indicators: counts per region and education level, joined to
region shapes and scaled for mapping.

Only the first count touches every record; everything after works on
regions x levels, which is bounded by the code lists and the map.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orrery.functions.colors import ramp_fill

# Detailed education codes grouped into three attainment levels.
EDUCATION_LEVELS: dict[str, list[int]] = {
    "PRIMARY": [12, 20],
    "SECONDARY": [40, 41, 42, 43, 50],
    "UNIVERSITY": [70, 71, 72, 73],
}


def count_by(records: DataFrame, region: str = "ENUTS2_2013", code: str = "EDUCPL") -> DataFrame:
    """Records per (region, code), unweighted; nulls form their own groups."""
    return records.groupBy(region, code).agg(F.count(F.lit(1)).alias("n_records"))


def recode(df: DataFrame, col: str, mapping: dict[str, list[int]] = EDUCATION_LEVELS, out: str = "level") -> DataFrame:
    """Add ``out``: the mapping's key whose code list holds ``col``; null otherwise."""
    expr = None
    for level, codes in mapping.items():
        cond = F.col(col).isin(codes)
        expr = F.when(cond, F.lit(level)) if expr is None else expr.when(cond, F.lit(level))
    return df.withColumn(out, expr)


def drop_unmapped(df: DataFrame, label_col: str = "level") -> DataFrame:
    return df.filter(F.col(label_col).isNotNull())


def sum_by_level(counts: DataFrame, region: str = "ENUTS2_2013", level: str = "level", value: str = "n_records") -> DataFrame:
    """Total per (region, level)."""
    return counts.groupBy(region, level).agg(F.sum(value).cast("bigint").alias("count"))


def filter_boundaries(boundaries: DataFrame, country: str) -> DataFrame:
    """Regions of ``country`` (exact match) that have a shape."""
    return boundaries.filter((F.col("CNTRY_NAME") == F.lit(country)) & F.col("geometry").isNotNull())


def cast_region_key(boundaries: DataFrame, col: str = "ENUTS2", out: str = "region_code") -> DataFrame:
    """Parse the text key as an integer; text that is not an integer fails the job.

    ``try_cast`` marks bad keys, and ``raise_error`` fails the task on them
    whatever the session's ANSI setting.
    """
    text = F.trim(F.col(col))
    parsed = text.try_cast("bigint")
    checked = F.when(parsed.isNull() & F.col(col).isNotNull(), F.raise_error(F.concat(F.lit("region key is not an integer: "), F.col(col)))).otherwise(parsed)
    cols = [checked.alias(out) if c == col else F.col(c) for c in boundaries.columns]
    return boundaries.select(*cols)


def join_boundaries(
    counts: DataFrame, shapes: DataFrame, levels: list[str] | None = None, region: str = "ENUTS2_2013"
) -> DataFrame:
    """Per level, full match of regional counts to shapes on the region code.

    ``shapes`` has ``region_code``, ``region_name``, ``geometry``.  The shape
    rows are repeated once per level with ``explode`` over the (short) list
    of levels, then one full outer join on (level, region) keeps unmatched
    rows on both sides.  Levels with no counts at all are not emitted.
    """
    levels = list(levels or EDUCATION_LEVELS)
    present = counts.select("level").distinct()
    per_level = shapes.select(
        F.explode(F.array(*[F.lit(v) for v in levels])).alias("level"), "region_code", "region_name", "geometry"
    ).join(F.broadcast(present), "level", "left_semi")
    c = counts.select("level", F.col(region).alias("region_code"), "count")
    return c.join(per_level, ["level", "region_code"], "full").select(
        "level", "region_code", "count", "region_name", "geometry"
    )


def minmax(df: DataFrame, value: str = "count", by: str = "level", out: str = "norm") -> DataFrame:
    """``(value - min) / (max - min)`` over the non-null values of the same group; null if max = min."""
    stats = df.groupBy(by).agg(F.min(value).alias("_lo"), F.max(value).alias("_hi"))
    joined = df.join(F.broadcast(stats), by, "left")
    span = (F.col("_hi") - F.col("_lo")).cast("double")
    norm = F.when(span > 0, (F.col(value) - F.col("_lo")).cast("double") / span)
    return joined.withColumn(out, norm).drop("_lo", "_hi")


def choropleth_layer(
    indicators: DataFrame, shapes: DataFrame, low: str = "#FFFFFF", high: str = "#B22222", base_panel: str = "regions"
) -> DataFrame:
    """Map-ready rows: a fill colour per (level, region) and a base panel coloured by region order.

    ``indicators`` has level, region_code, count, norm, geometry; ``shapes``
    has region_code and geometry.  The base panel ranks regions by code with
    ``percent_rank`` over the country's shapes, a table of map regions.
    """
    levels = indicators.select(
        F.col("level").alias("panel"), "region_code", "count", "norm", ramp_fill(F.col("norm"), low, high).alias("fill"), "geometry"
    )
    order = F.percent_rank().over(Window.orderBy("region_code"))
    base = shapes.select("region_code", "geometry").withColumn("norm", order.cast("double")).select(
        F.lit(base_panel).alias("panel"),
        "region_code",
        F.lit(None).cast("bigint").alias("count"),
        "norm",
        ramp_fill(F.col("norm"), low, high).alias("fill"),
        "geometry",
    )
    return levels.unionByName(base)


def level_shares(code_counts: DataFrame, mapping: dict[str, list[int]] = EDUCATION_LEVELS, region: str = "ENUTS2_2013", code: str = "EDUCPL") -> DataFrame:
    """Per (region, level): ``count``, the region's ``n_records`` (all codes) and ``share`` = count / n_records.

    ``code_counts`` is ``count_by`` output (one row per region and code, so
    small); region totals include records whose code has no level, and a
    null region is matched null-safely as its own group.
    """
    totals = code_counts.groupBy(F.col(region).alias("_r")).agg(F.sum("n_records").cast("bigint").alias("n_records"))
    levels = sum_by_level(drop_unmapped(recode(code_counts, code, mapping)), region)
    joined = levels.join(F.broadcast(totals), F.col(region).eqNullSafe(F.col("_r")), "inner")
    return joined.select(
        region, "level", "count", "n_records", (F.col("count") / F.col("n_records")).cast("double").alias("share")
    )


def _weight(col: str = "PERWT") -> F.Column:
    """Person weights as exact decimals: their sums don't depend on the order of records."""
    return F.col(col).cast("decimal(28,8)")


def level_share_change(rounds: dict[str, DataFrame], mapping: dict[str, list[int]] = EDUCATION_LEVELS, region: str = "ENUTS2_2013", code: str = "EDUCPL") -> DataFrame:
    """Weighted share of each level in its region by census round, and ``change`` from the first round to the last.

    Records without region, level or weight don't count.  A share is 0 if the
    round has others of the region only, and null if it has none or their
    weights sum to 0.
    """
    names = list(rounds)
    parts = [
        drop_unmapped(recode(records, code, mapping)).where(F.col(region).isNotNull() & F.col("PERWT").isNotNull())
        .groupBy(region, "level").agg(F.sum(_weight()).alias(name))
        for name, records in rounds.items()
    ]
    both = parts[0]
    for part in parts[1:]:
        both = both.join(part, [region, "level"], "full")
    of_region = Window.partitionBy(region)
    share = lambda name: F.try_divide(F.coalesce(F.col(name), F.lit(0)).cast("double"), F.sum(name).over(of_region).cast("double"))
    shares = both.select(region, "level", *(share(name).alias(f"share_{name}") for name in names))
    return shares.withColumn("change", F.round(F.col(f"share_{names[-1]}") - F.col(f"share_{names[0]}"), 6))


def rank_regions(records: DataFrame, regions: DataFrame, mapping: dict[str, list[int]] = EDUCATION_LEVELS, region: str = "ENUTS2_2013") -> DataFrame:
    """``(indicator, region_code, region_name, value, risk_rank)``: regions by low education, unemployment and median wage.

    Every record counts with its weight.  The median wage is the smallest wage
    up to which records hold half the weight of all with a wage.  Rank 1 is the
    highest share or lowest wage; equal values share a rank, and a region
    without the records that an indicator needs has neither value nor rank.
    """
    weight, level = _weight(), F.col("level")
    weights = {
        "low": F.when(level == next(iter(mapping)), weight), "levels": F.when(level.isNotNull(), weight),
        "jobless": F.when(F.col("EMPSTAT") == 2, weight), "active": F.when(F.col("EMPSTAT").isin(1, 2), weight),
        "earning": F.when(F.col("INCWAGE").isNotNull(), weight),
    }
    known = recode(records.where("PERWT is not null"), "EDUCPL", mapping)
    # One row for each wage of a region serves all three indicators.
    by_wage = known.groupBy(F.col(region).alias("region_code"), "INCWAGE").agg(*(F.sum(w).alias(name) for name, w in weights.items()))
    of_region = Window.partitionBy("region_code")
    half = (2 * F.sum("earning").over(of_region.orderBy("INCWAGE")) >= F.sum("earning").over(of_region)) & (F.sum("earning").over(of_region) > 0)
    share = lambda part, whole: F.round(F.try_divide(F.coalesce(F.sum(part), F.lit(0)).cast("double"), F.sum(whole).cast("double")), 6)
    values = by_wage.withColumn("half", half).groupBy("region_code").agg(
        share("low", "levels").alias("low_education"), share("jobless", "active").alias("unemployment"),
        F.min(F.when(F.col("half"), F.col("INCWAGE"))).cast("double").alias("median_wage"),
    )
    rows = regions.select("region_code", "region_name").join(values, "region_code", "left").unpivot(
        ["region_code", "region_name"], ["low_education", "unemployment", "median_wage"], "indicator", "value"
    )
    order = F.when(F.col("indicator") == "median_wage", F.col("value")).otherwise(-F.col("value")).asc_nulls_last()
    rank = F.when(F.col("value").isNotNull(), F.rank().over(Window.partitionBy("indicator").orderBy(order)).cast("bigint"))
    return rows.select("indicator", "region_code", "region_name", "value", rank.alias("risk_rank"))
