"""History features of cohort subjects over a lookback window.

Every block is keyed by ``(cohort_definition_id, subject_id,
cohort_start_date)`` so that several cohorts, or several entries of one
person, are featurized in one pass; callers drop the keys they do not need.

Scale notes:

* each event table meets the cohort in one join on the person id with the
  window as a residual condition, so the events are shuffled at most once
  (not at all when the cohort is broadcast); a person holding a large share
  of the events is split across tasks by adaptive skew-join handling, and the
  aggregation that follows is partial on the map side, so such a person is
  reduced to one row per concept before the next shuffle;
* the hierarchy is joined to (entry, concept) aggregates, never to raw
  events, so a supply total summed over ancestor rows equals the fan-out sum
  of the raw pairs, and summed over one flagged row per concept equals the
  plain sum;
* the feature matrix is a union of blocks aggregated once per key, which
  replaces a chain of full outer joins (each a shuffle) by one aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orrery.functions.dates import in_window
from orrery.functions.sizing import is_small
from orrery.functions.skew import replicate_rows, salt_rows
from orrery.operators.concepts import ancestor_counts

KEYS = ["cohort_definition_id", "subject_id", "cohort_start_date"]

FEATURE_COLUMNS = [
    "subject_id",
    "gender_concept_id",
    "race_concept_id",
    "ethnicity_concept_id",
    "age",
    "condition_count",
    "drug_count",
    "total_days_supply",
    "total_quantity",
    "max_common_route",
    "max_measurement_value",
    "max_common_unit",
    "procedure_count",
    "observation_count",
    "max_observation_value",
]

FEATURE_TYPES = {
    "subject_id": "bigint",
    "gender_concept_id": "bigint",
    "race_concept_id": "bigint",
    "ethnicity_concept_id": "bigint",
    "age": "int",
    "condition_count": "bigint",
    "drug_count": "bigint",
    "total_days_supply": "bigint",
    "total_quantity": "double",
    "max_common_route": "bigint",
    "max_measurement_value": "double",
    "max_common_unit": "bigint",
    "procedure_count": "bigint",
    "observation_count": "bigint",
    "max_observation_value": "double",
    "outcome": "int",
}


def feature_schema(columns: list[str]) -> str:
    return ", ".join(f"{c} {FEATURE_TYPES[c]}" for c in columns)


class Hierarchy:
    """The concept hierarchy with size-checked broadcast of its derived tables."""

    def __init__(self, concept_ancestor: DataFrame, max_broadcast_rows: int = 2_000_000):
        self.pairs_raw = concept_ancestor.select("ancestor_concept_id", "descendant_concept_id")
        self.max_rows = max_broadcast_rows
        self._small: bool | None = None
        self._counts = None

    @property
    def small(self) -> bool:
        if self._small is None:
            self._small = is_small(self.pairs_raw, self.max_rows)
        return self._small

    @property
    def pairs(self) -> DataFrame:
        return F.broadcast(self.pairs_raw) if self.small else self.pairs_raw

    @property
    def flagged_pairs(self) -> DataFrame:
        """Hierarchy rows plus ``first``: true on one row (the smallest ancestor) per descendant.

        Summing a value only on ``first`` rows adds it once per concept; summing
        it on all rows adds it once per ancestor.
        """
        lowest = self.pairs_raw.groupBy("descendant_concept_id").agg(F.min("ancestor_concept_id").alias("_low"))
        flagged = self.pairs_raw.join(lowest, "descendant_concept_id").select(
            "ancestor_concept_id",
            "descendant_concept_id",
            (F.col("ancestor_concept_id") == F.col("_low")).alias("first"),
        )
        return F.broadcast(flagged) if self.small else flagged

    @property
    def counts(self) -> DataFrame:
        """``(concept_id, n_ancestors)`` for concepts with at least one hierarchy row.

        It has no more rows than the hierarchy, so the hierarchy's size check covers it.
        """
        if self._counts is None:
            counts = ancestor_counts(self.pairs_raw)
            self._counts = F.broadcast(counts) if self.small else counts
        return self._counts


def cohort_index(cohort: DataFrame) -> DataFrame:
    """The cohort's keys (one row per entry)."""
    return cohort.select(*KEYS)


def lookback(
    cohort: DataFrame, events: DataFrame, date_col: str, days: int = 365, hot: dict[int, int] | None = None
) -> DataFrame:
    """Pairs of cohort entries and their person's events from ``days`` before through the index date.

    ``hot`` maps persons holding too many events for one task (see
    ``functions.skew.hot_keys``) to a number of salt buckets; their events
    are spread over the buckets and their cohort rows repeated per bucket.
    """
    c = cohort_index(cohort)
    cond = (F.col("person_id") == F.col("subject_id")) & in_window(
        F.col(date_col), F.col("cohort_start_date"), days, 0
    )
    if not hot:
        return c.join(events, cond, "inner")
    salted, salt = salt_rows(events, "person_id", hot)
    repeated = replicate_rows(c, "subject_id", hot)
    return repeated.join(salted, cond & (salt == F.col("_rsalt")), "inner").drop("_salt", "_rsalt")


def _distinct_ancestor_count(pairs: DataFrame, hierarchy: Hierarchy, name: str) -> DataFrame:
    """Per key: number of distinct ancestors of the concepts in ``pairs`` (keys, concept_id).

    Two plain aggregations, (key, ancestor) then key, so no distinct-aggregate
    expansion is planned.
    """
    rolled = pairs.join(hierarchy.pairs, F.col("concept_id") == F.col("descendant_concept_id"), "inner")
    return rolled.select(*KEYS, "ancestor_concept_id").distinct().groupBy(*KEYS).agg(F.count(F.lit(1)).alias(name))


def condition_features(
    cohort: DataFrame, condition_occurrence: DataFrame, hierarchy: Hierarchy, days: int = 365, hot: dict | None = None
) -> DataFrame:
    """``condition_count``: distinct ancestor concepts of window conditions."""
    ev = condition_occurrence.select("person_id", F.col("condition_concept_id").alias("concept_id"), "condition_start_date")
    pairs = lookback(cohort, ev, "condition_start_date", days, hot).select(*KEYS, "concept_id").distinct()
    return _distinct_ancestor_count(pairs, hierarchy, "condition_count")


def procedure_features(
    cohort: DataFrame, procedure_occurrence: DataFrame, hierarchy: Hierarchy, days: int = 365, hot: dict | None = None
) -> DataFrame:
    """``procedure_count``: distinct ancestor concepts of window procedures."""
    ev = procedure_occurrence.select("person_id", F.col("procedure_concept_id").alias("concept_id"), "procedure_date")
    pairs = lookback(cohort, ev, "procedure_date", days, hot).select(*KEYS, "concept_id").distinct()
    return _distinct_ancestor_count(pairs, hierarchy, "procedure_count")


def drug_features(
    cohort: DataFrame,
    drug_exposure: DataFrame,
    hierarchy: Hierarchy,
    days: int = 365,
    fan_out: bool = True,
    hot: dict | None = None,
) -> DataFrame:
    """``drug_count``, ``total_days_supply``, ``total_quantity``, ``max_common_route``.

    Exposures whose concept has no hierarchy row drop out.  With
    ``fan_out`` each exposure adds its supply and quantity once per ancestor
    row of its concept; without, once.
    """
    ev = drug_exposure.select(
        "person_id",
        F.col("drug_concept_id").alias("concept_id"),
        "drug_exposure_start_date",
        "days_supply",
        "quantity",
        "route_concept_id",
    )
    win = lookback(cohort, ev, "drug_exposure_start_date", days, hot)
    per_concept = win.groupBy(*KEYS, "concept_id").agg(
        F.sum("days_supply").alias("ds"), F.sum("quantity").alias("qty"), F.max("route_concept_id").alias("route")
    )
    rolled = per_concept.join(hierarchy.flagged_pairs, F.col("concept_id") == F.col("descendant_concept_id"), "inner")

    def counted(value):
        return value if fan_out else F.when(F.col("first"), value)

    per_ancestor = rolled.groupBy(*KEYS, "ancestor_concept_id").agg(
        F.sum(counted(F.col("ds").cast("bigint"))).alias("ds"),
        F.sum(counted(F.col("qty"))).alias("qty"),
        F.max("route").alias("route"),
    )
    return per_ancestor.groupBy(*KEYS).agg(
        F.count(F.lit(1)).cast("bigint").alias("drug_count"),
        F.sum("ds").cast("bigint").alias("total_days_supply"),
        F.sum("qty").cast("double").alias("total_quantity"),
        F.max("route").alias("max_common_route"),
    )


def measurement_features(
    cohort: DataFrame, measurement: DataFrame, hierarchy: Hierarchy, days: int = 365, hot: dict | None = None
) -> DataFrame:
    """``max_measurement_value``, ``max_common_unit`` over window measurements with a hierarchy row."""
    ev = measurement.select(
        "person_id", F.col("measurement_concept_id").alias("concept_id"), "measurement_date", "value_as_number", "unit_concept_id"
    )
    win = lookback(cohort, ev, "measurement_date", days, hot)
    # One row per entry and concept meets the hierarchy, never a raw measurement.
    largest = [F.max("value_as_number").alias("value_as_number"), F.max("unit_concept_id").alias("unit_concept_id")]
    known = win.groupBy(*KEYS, "concept_id").agg(*largest).join(hierarchy.counts.select("concept_id"), "concept_id", "left_semi")
    return known.groupBy(*KEYS).agg(
        F.max("value_as_number").alias("max_measurement_value"), F.max("unit_concept_id").alias("max_common_unit")
    )


def observation_features(cohort: DataFrame, observation: DataFrame, days: int = 365, hot: dict | None = None) -> DataFrame:
    """``observation_count`` (distinct raw concepts) and ``max_observation_value``; no hierarchy."""
    ev = observation.select("person_id", "observation_concept_id", "observation_date", "value_as_number")
    win = lookback(cohort, ev, "observation_date", days, hot)
    return win.groupBy(*KEYS).agg(
        F.countDistinct("observation_concept_id").alias("observation_count"),
        F.max("value_as_number").alias("max_observation_value"),
    )


def visit_features(cohort: DataFrame, visit_occurrence: DataFrame, days: int = 365, hot: dict | None = None) -> DataFrame:
    """``visit_count``: distinct visits starting in the window."""
    ev = visit_occurrence.select("person_id", "visit_occurrence_id", "visit_start_date")
    win = lookback(cohort, ev, "visit_start_date", days, hot)
    return win.groupBy(*KEYS).agg(F.countDistinct("visit_occurrence_id").alias("visit_count"))


def demographics(cohort: DataFrame, person: DataFrame) -> DataFrame:
    """Birth year and coded demographics of subjects that have a person row."""
    p = person.select(
        F.col("person_id"), "year_of_birth", "gender_concept_id", "race_concept_id", "ethnicity_concept_id"
    )
    return cohort_index(cohort).join(p, F.col("subject_id") == F.col("person_id"), "inner").drop("person_id")


def with_age(df: DataFrame, ref_year: int | None = None) -> DataFrame:
    """``age`` = reference year (default: this year) minus ``year_of_birth``, which is dropped."""
    ref = F.lit(int(ref_year)) if ref_year is not None else F.year(F.current_date())
    return df.withColumn("age", (ref - F.col("year_of_birth")).cast("int")).drop("year_of_birth")


def with_age_at_index(df: DataFrame) -> DataFrame:
    """``age`` = year of the index date minus ``year_of_birth``, which is dropped."""
    return df.withColumn("age", (F.year("cohort_start_date") - F.col("year_of_birth")).cast("int")).drop(
        "year_of_birth"
    )


def feature_matrix(blocks: list[DataFrame], columns: list[str]) -> DataFrame:
    """One row per key found in any block; a block without the key leaves its columns null.

    Equivalent to full outer joins of the blocks on the keys, computed as a
    union followed by one aggregation per key (each block has at most one
    row per key, so ``max`` picks that row's value).
    """
    out = blocks[0]
    for b in blocks[1:]:
        out = out.unionByName(b, allowMissingColumns=True)
    value_cols = [c for c in columns if c not in KEYS]
    return out.groupBy(*KEYS).agg(*[F.max(c).alias(c) for c in value_cols])


def label_ever(cohort: DataFrame, outcome: DataFrame) -> DataFrame:
    """Keys plus ``outcome``: 1 if the subject is in the outcome cohort at any date, else 0."""
    hit = outcome.select(F.col("subject_id").alias("_os")).distinct().withColumn("_hit", F.lit(1))
    return cohort_index(cohort).join(hit, F.col("subject_id") == F.col("_os"), "left").select(
        *KEYS, F.coalesce("_hit", F.lit(0)).cast("int").alias("outcome")
    )


def label_at_risk(cohort: DataFrame, outcome: DataFrame, start_days: int = 0, end_days: int = 365) -> DataFrame:
    """Keys plus ``outcome``: 1 if an outcome starts ``start_days`` to ``end_days`` after the index date."""
    o = outcome.select(F.col("subject_id").alias("_os"), F.col("cohort_start_date").alias("_od")).distinct()
    cond = (
        (F.col("subject_id") == F.col("_os"))
        & (F.col("_od") >= F.date_add("cohort_start_date", start_days))
        & (F.col("_od") <= F.date_add("cohort_start_date", end_days))
    )
    hits = cohort_index(cohort).join(o, cond, "left_semi").withColumn("_hit", F.lit(1))
    return cohort_index(cohort).join(hits, KEYS, "left").select(
        *KEYS, F.coalesce("_hit", F.lit(0)).cast("int").alias("outcome")
    )
