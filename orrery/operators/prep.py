"""Profiling and preprocessing of the labelled feature matrix.

Statistics are computed in one aggregation over all columns and applied as
literal column expressions; levels for indicator columns are discovered by
one small aggregation (their number is bounded by the code lists, not by the
data).
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orrery.functions.ranking import exact_split, running_totals

NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)

LOW_SIGNAL_COLUMNS = ["total_quantity", "max_observation_value"]
DEMOGRAPHIC_COLUMNS = ["gender_concept_id", "race_concept_id", "ethnicity_concept_id"]
SCALED_COLUMNS = [
    "age",
    "condition_count",
    "drug_count",
    "total_days_supply",
    "max_common_route",
    "max_measurement_value",
    "max_common_unit",
    "procedure_count",
    "observation_count",
]
UNKNOWN = "unknown"


def is_numeric(dt: T.DataType) -> bool:
    return isinstance(dt, NUMERIC)


def _long_values(df: DataFrame, cols: list[str]) -> DataFrame:
    """``(variable, value)`` for every non-null value of ``cols``, as double."""
    pairs = F.array(*[F.struct(F.lit(c).alias("variable"), F.col(c).cast("double").alias("value")) for c in cols])
    return df.select(F.inline(pairs)).filter(F.col("value").isNotNull())


def exact_medians(df: DataFrame, cols: list[str]) -> dict[str, float | None]:
    """Exact median of each column (mean of the two middle values for an even count).

    Values are reduced to distinct (variable, value) counts, ranked with the
    bucket-offset running totals, and only the middle rows are collected.
    """
    if not cols:
        return {}
    counts = _long_values(df, cols).groupBy("variable", "value").agg(F.count(F.lit(1)).alias("n"))
    ranked = running_totals(counts, "value", ["n"], group_col="variable")
    totals = ranked.groupBy("variable").agg(F.sum("n").alias("total"))
    with_total = ranked.join(F.broadcast(totals), "variable")
    # rank window of the value: (n_cum - n, n_cum]; the middle ranks are floor((t+1)/2) and ceil((t+1)/2)
    lo = F.floor((F.col("total") + 1) / 2)
    hi = F.ceil((F.col("total") + 1) / 2)
    start = F.col("n_cum") - F.col("n")
    hit_lo = (start < lo) & (F.col("n_cum") >= lo)
    hit_hi = (start < hi) & (F.col("n_cum") >= hi)
    mids = with_total.filter(hit_lo | hit_hi).groupBy("variable").agg(
        F.max(F.when(hit_lo, F.col("value"))).alias("lo"), F.max(F.when(hit_hi, F.col("value"))).alias("hi")
    )
    found = {r["variable"]: (r["lo"] + r["hi"]) / 2.0 for r in mids.collect()}
    return {c: found.get(c) for c in cols}


def feature_profile(df: DataFrame, approx: bool = False, accuracy: int = 10_000) -> DataFrame:
    """Per column: mean, min, median, max (as double), missing count and type name.

    All columns are summarized in one aggregation.  With ``approx`` the
    median is ``percentile_approx``; otherwise it is exact (distributed
    ranking, see ``exact_medians``).
    """
    cols = [f.name for f in df.schema.fields]
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    numeric = [f.name for f in df.schema.fields if is_numeric(f.dataType)]
    aggs = []
    for c in cols:
        x = F.col(c).cast("double") if c in numeric else None
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"{c}__nm"))
        if x is not None:
            aggs += [F.avg(x).alias(f"{c}__mean"), F.min(x).alias(f"{c}__min"), F.max(x).alias(f"{c}__max")]
            if approx:
                aggs.append(F.percentile_approx(x, 0.5, accuracy).alias(f"{c}__med"))
    row = df.agg(*aggs).collect()[0].asDict()
    medians = {} if approx else exact_medians(df, numeric)
    records = []
    for c in cols:
        num = c in numeric
        records.append(
            (
                c,
                row.get(f"{c}__mean") if num else None,
                row.get(f"{c}__min") if num else None,
                (row.get(f"{c}__med") if approx else medians.get(c)) if num else None,
                row.get(f"{c}__max") if num else None,
                int(row[f"{c}__nm"]),
                types[c],
            )
        )
    schema = "variable string, mean double, min double, median double, max double, nmissing bigint, eltype string"
    return df.sparkSession.createDataFrame(
        [tuple(None if v is None else (float(v) if i in (1, 2, 3, 4) else v) for i, v in enumerate(r)) for r in records],
        schema,
    )


def drop_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.drop(*cols)


def impute(df: DataFrame, exclude: list[str] | None = None) -> DataFrame:
    """Null becomes 0 in numeric columns and ``"unknown"`` in text columns."""
    exclude = set(exclude or [])
    out = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.name in exclude:
            out.append(c)
        elif is_numeric(f.dataType):
            out.append(F.coalesce(c, F.lit(0).cast(f.dataType)).alias(f.name))
        elif isinstance(f.dataType, T.StringType):
            out.append(F.coalesce(c, F.lit(UNKNOWN)).alias(f.name))
        else:
            out.append(c)
    return df.select(*out)


def discover_levels(df: DataFrame, cols: list[str]) -> dict[str, list[str]]:
    """Distinct values of each column as text, sorted as text (one small aggregation)."""
    row = df.agg(*[F.collect_set(F.col(c).cast("string")).alias(c) for c in cols]).collect()[0]
    return {c: sorted(v for v in (row[c] or []) if v is not None) for c in cols}


def one_hot(df: DataFrame, cols: list[str], levels: dict[str, list[str]] | None = None) -> DataFrame:
    """Replace each column by 1.0/0.0 indicators ``<col>_<level>``, one per level but ``unknown``.

    No level is left out as a baseline.  Indicators are appended after the
    remaining columns, in column order then level order.
    """
    levels = levels if levels is not None else discover_levels(df, cols)
    keep = [c for c in df.columns if c not in cols]
    indicators = []
    for c in cols:
        text = F.col(c).cast("string")
        for level in levels.get(c, []):
            if level == UNKNOWN:
                continue
            indicators.append(F.when(text == F.lit(level), F.lit(1.0)).otherwise(F.lit(0.0)).alias(f"{c}_{level}"))
    return df.select(*keep, *indicators)


def standardize_stats(df: DataFrame, cols: list[str]) -> dict[str, tuple[float | None, float | None]]:
    """Mean and sample standard deviation of each column, in one aggregation."""
    aggs = []
    for c in cols:
        aggs += [F.avg(F.col(c).cast("double")).alias(f"{c}__m"), F.stddev_samp(F.col(c).cast("double")).alias(f"{c}__s")]
    row = df.agg(*aggs).collect()[0]
    return {c: (row[f"{c}__m"], row[f"{c}__s"]) for c in cols}


def standardize(df: DataFrame, cols: list[str], stats: dict | None = None) -> DataFrame:
    """Z-scores ``(x - mean) / sd``; a column with sd 0 or undefined (one row) is left as it is.

    ``stats`` (from ``standardize_stats``) lets a caller fit on one frame,
    e.g. the train rows, and apply to another.
    """
    stats = stats if stats is not None else standardize_stats(df, cols)
    out = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.name in cols:
            mean, sd = stats[f.name]
            x = c.cast("double")
            if sd is None or sd == 0 or mean is None:
                out.append(x.alias(f.name))
            else:
                out.append(((x - F.lit(float(mean))) / F.lit(float(sd))).alias(f.name))
        else:
            out.append(c)
    return df.select(*out)


def cast_features(df: DataFrame, exclude: list[str]) -> DataFrame:
    """Every column except ``exclude`` becomes double."""
    return df.select(*[F.col(c) if c in exclude else F.col(c).cast("double").alias(c) for c in df.columns])


def split(df: DataFrame, key: str = "subject_id", fraction: float = 0.8, seed: int = 42) -> DataFrame:
    """Adds ``split`` = train for exactly round(fraction * n) rows chosen by a seeded hash, else test."""
    return exact_split(df, key, fraction, seed)


@dataclass(frozen=True)
class Preparation:
    """What the preparation of features takes from the rows it is fitted on.

    Applied to other rows, it uses these values and nothing of the rows
    themselves.  A level that the fitted rows lack gets no indicator.
    """

    levels: dict[str, list[str]]
    stats: dict[str, tuple[float | None, float | None]]

    @classmethod
    def fit(cls, rows: DataFrame) -> Preparation:
        filled = impute(drop_columns(rows, LOW_SIGNAL_COLUMNS))
        return cls(discover_levels(filled, DEMOGRAPHIC_COLUMNS), standardize_stats(filled, SCALED_COLUMNS))

    def apply(self, rows: DataFrame, keep: tuple[str, ...] = ("subject_id", "outcome")) -> DataFrame:
        """Numeric model input; the columns in ``keep`` stay as they are."""
        filled = impute(drop_columns(rows, LOW_SIGNAL_COLUMNS), list(keep))
        encoded = one_hot(filled, DEMOGRAPHIC_COLUMNS, self.levels)
        return cast_features(standardize(encoded, SCALED_COLUMNS, self.stats), list(keep))

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> Preparation:
        stored = json.loads(text)
        return cls(stored["levels"], {column: tuple(values) for column, values in stored["stats"].items()})
