"""History features over several nested lookback windows, each event table scanned once.

All windows end at the index date, so an event lies in every window that is
at least as long as its distance to that date.  Events meet the cohort once,
over the longest window.  For counts of distinct concepts only a concept's
smallest distance matters; sums and maxima are kept per window from the first
aggregation on.  The windows become rows at the very end, when each entry has
one row left.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orrery.functions.skew import HOT_KEY_ROWS, hot_keys
from orrery.operators import features as X
from orrery.sources.cdm import Cdm

WINDOW = "window_days"
DAYS = "_days"  # from an event to the index date


def _near(cohort: DataFrame, events: DataFrame, date_col: str, windows: list[int], hot: dict[int, int]) -> DataFrame:
    pairs = X.lookback(cohort, events, date_col, windows[-1], hot)
    return pairs.withColumn(DAYS, F.date_diff("cohort_start_date", date_col))


def _per_window(windows: list[int], aggregate: Callable[[Column], Column], value: str, cast: str | None = None) -> list[Column]:
    """``aggregate`` over the values inside each window, as ``<value>_<window>``."""
    column = F.col(value).cast(cast) if cast else F.col(value)
    return [aggregate(F.when(F.col(DAYS) <= w, column)).alias(f"{value}_{w}") for w in windows]


def _again(windows: list[int], aggregate: Callable[[Column], Column], *values: str) -> list[Column]:
    """``aggregate`` over values that are already kept per window."""
    return [aggregate(f"{v}_{w}").alias(f"{v}_{w}") for v in values for w in windows]


def _counts(windows: list[int], name: str) -> list[Column]:
    """Rows whose smallest distance lies inside each window; null instead of 0."""
    return [F.nullif(F.count_if(F.col(DAYS) <= w), F.lit(0)).alias(f"{name}_{w}") for w in windows]


def _as_rows(wide: DataFrame, windows: list[int], names: dict[str, str]) -> DataFrame:
    """One row per key and window; ``names`` maps the kept values to feature names."""
    rows = [F.struct(F.lit(w).alias(WINDOW), *[F.col(f"{v}_{w}").alias(n) for v, n in names.items()]) for w in windows]
    return wide.select(*X.KEYS, F.inline(F.array(*rows)))


def _ancestor_counts(near: DataFrame, hierarchy: X.Hierarchy, windows: list[int], name: str) -> DataFrame:
    closest = near.groupBy(*X.KEYS, "concept_id").agg(F.min(DAYS).alias(DAYS))
    rolled = closest.join(hierarchy.pairs, F.col("concept_id") == F.col("descendant_concept_id"))
    per_ancestor = rolled.groupBy(*X.KEYS, "ancestor_concept_id").agg(F.min(DAYS).alias(DAYS))
    return _as_rows(per_ancestor.groupBy(*X.KEYS).agg(*_counts(windows, name)), windows, {name: name})


def conditions(near: DataFrame, hierarchy: X.Hierarchy, windows: list[int]) -> DataFrame:
    return _ancestor_counts(near, hierarchy, windows, "condition_count")


def procedures(near: DataFrame, hierarchy: X.Hierarchy, windows: list[int]) -> DataFrame:
    return _ancestor_counts(near, hierarchy, windows, "procedure_count")


def drugs(near: DataFrame, hierarchy: X.Hierarchy, windows: list[int]) -> DataFrame:
    """An exposure adds its supply and quantity once per ancestor, as in the study's matrix."""
    per_concept = near.groupBy(*X.KEYS, "concept_id").agg(
        F.min(DAYS).alias(DAYS),
        *_per_window(windows, F.sum, "days_supply", "bigint"),
        *_per_window(windows, F.sum, "quantity"),
        *_per_window(windows, F.max, "route_concept_id"),
    )
    rolled = per_concept.join(hierarchy.pairs, F.col("concept_id") == F.col("descendant_concept_id"))
    kept = [*_again(windows, F.sum, "days_supply", "quantity"), *_again(windows, F.max, "route_concept_id")]
    per_ancestor = rolled.groupBy(*X.KEYS, "ancestor_concept_id").agg(F.min(DAYS).alias(DAYS), *kept)
    wide = per_ancestor.groupBy(*X.KEYS).agg(*_counts(windows, "drug_count"), *kept)
    return _as_rows(wide, windows, {
        "drug_count": "drug_count", "days_supply": "total_days_supply", "quantity": "total_quantity", "route_concept_id": "max_common_route",
    })


def measurements(near: DataFrame, hierarchy: X.Hierarchy, windows: list[int]) -> DataFrame:
    largest = [*_per_window(windows, F.max, "value_as_number"), *_per_window(windows, F.max, "unit_concept_id")]
    known = near.groupBy(*X.KEYS, "concept_id").agg(*largest).join(hierarchy.counts.select("concept_id"), "concept_id", "left_semi")
    wide = known.groupBy(*X.KEYS).agg(*_again(windows, F.max, "value_as_number", "unit_concept_id"))
    return _as_rows(wide, windows, {"value_as_number": "max_measurement_value", "unit_concept_id": "max_common_unit"})


def observations(near: DataFrame, hierarchy: X.Hierarchy, windows: list[int]) -> DataFrame:
    """Raw concepts: observations don't take part in the hierarchy."""
    per_concept = near.groupBy(*X.KEYS, "concept_id").agg(F.min(DAYS).alias(DAYS), *_per_window(windows, F.max, "value_as_number"))
    wide = per_concept.groupBy(*X.KEYS).agg(*_counts(windows, "observation_count"), *_again(windows, F.max, "value_as_number"))
    return _as_rows(wide, windows, {"observation_count": "observation_count", "value_as_number": "max_observation_value"})


def visits(near: DataFrame, hierarchy: X.Hierarchy, windows: list[int]) -> DataFrame:
    per_visit = near.groupBy(*X.KEYS, "visit_occurrence_id").agg(F.min(DAYS).alias(DAYS))
    return _as_rows(per_visit.groupBy(*X.KEYS).agg(*_counts(windows, "visit_count")), windows, {"visit_count": "visit_count"})


# Domain: its features, table, concept column, date column and the other columns needed.
DOMAINS: dict[str, tuple[Callable, str, str | None, str, list[str]]] = {
    "condition": (conditions, "condition_occurrence", "condition_concept_id", "condition_start_date", []),
    "drug": (drugs, "drug_exposure", "drug_concept_id", "drug_exposure_start_date", ["days_supply", "quantity", "route_concept_id"]),
    "measurement": (measurements, "measurement", "measurement_concept_id", "measurement_date", ["value_as_number", "unit_concept_id"]),
    "procedure": (procedures, "procedure_occurrence", "procedure_concept_id", "procedure_date", []),
    "observation": (observations, "observation", "observation_concept_id", "observation_date", ["value_as_number"]),
    "visit": (visits, "visit_occurrence", None, "visit_start_date", ["visit_occurrence_id"]),
}


def windowed_features(
    cdm: Cdm,
    cohort: DataFrame,
    windows: tuple[int, ...] = (30, 180, 365),
    domains: tuple[str, ...] = tuple(DOMAINS),
    ref_year: int | None = None,
    hot_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """The keys, ``window_days``, demographics, age and each domain's features.

    One row per cohort entry and window, also without any event in it.  A
    domain without events in a window has nulls there.
    """
    lengths = sorted(set(windows))
    hierarchy = X.Hierarchy(cdm.table("concept_ancestor"))
    tables = {}
    for domain in domains:
        _, table, concept, date, others = DOMAINS[domain]
        named = [F.col(concept).alias("concept_id")] if concept else []
        columns = ["person_id", date, *others] + ([concept] if concept else [])
        tables[domain] = cdm.table(table, columns).select("person_id", date, *others, *named)
    hot = hot_keys(tables, "person_id", hot_rows) if tables else {}
    blocks = [
        DOMAINS[domain][0](_near(cohort, events, DOMAINS[domain][3], lengths, hot[domain]), hierarchy, lengths)
        for domain, events in tables.items()
    ]
    about = X.with_age(X.demographics(cohort, cdm.table("person")), ref_year)
    entries = X.cohort_index(cohort).unionByName(about, allowMissingColumns=True)
    blocks.insert(0, entries.withColumn(WINDOW, F.explode(F.array(*map(F.lit, lengths)))))
    union = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), blocks)
    values = [c for c in union.columns if c not in (*X.KEYS, WINDOW)]
    return union.groupBy(*X.KEYS, WINDOW).agg(*[F.max(c).alias(c) for c in values])
