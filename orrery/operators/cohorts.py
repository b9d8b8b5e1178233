"""Cohort operators: entry events, observation windows, limits, inclusion
rules, exit, censoring, era collapse and calendar clipping.

Every step that works per person is written as an aggregation (partial
aggregation on the map side, so a person with a huge history is reduced
before the shuffle) or as a window over rows already reduced to one per
(person, day), which bounds any window partition by the number of calendar
days rather than by the number of events.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orrery.functions.dates import inside_period
from orrery.functions.sizing import broadcast_if_small


@dataclass(frozen=True)
class Domain:
    """Where a kind of clinical event lives: table, id, concept and date columns."""

    name: str
    table: str
    id_col: str
    concept_col: str
    date_col: str
    end_col: str | None = None


DOMAINS: dict[str, Domain] = {
    "ConditionOccurrence": Domain(
        "condition", "condition_occurrence", "condition_occurrence_id", "condition_concept_id",
        "condition_start_date", "condition_end_date",
    ),
    "DrugExposure": Domain(
        "drug", "drug_exposure", "drug_exposure_id", "drug_concept_id",
        "drug_exposure_start_date", "drug_exposure_end_date",
    ),
    "Measurement": Domain(
        "measurement", "measurement", "measurement_id", "measurement_concept_id", "measurement_date",
    ),
    "ProcedureOccurrence": Domain(
        "procedure", "procedure_occurrence", "procedure_occurrence_id", "procedure_concept_id", "procedure_date",
    ),
    "Observation": Domain(
        "observation", "observation", "observation_id", "observation_concept_id", "observation_date",
    ),
    "VisitOccurrence": Domain(
        "visit", "visit_occurrence", "visit_occurrence_id", "visit_concept_id", "visit_start_date", "visit_end_date",
    ),
}


def codeset_concepts(expanded: DataFrame, codeset_id: int, small: bool | None = None) -> DataFrame:
    """Concept ids of one expanded code set, broadcast after a size check.

    ``small`` states the outcome of a check already made on all of
    ``expanded`` (a code set has no more rows than that).
    """
    concepts = expanded.filter(F.col("codeset_id") == int(codeset_id)).select("concept_id").distinct()
    if small is None:
        return broadcast_if_small(concepts)
    return F.broadcast(concepts) if small else concepts


def entry_events(events: DataFrame, concept_col: str, concepts: DataFrame) -> DataFrame:
    """Rows of ``events`` whose concept is in ``concepts``; repeated rows stay repeated."""
    return events.join(concepts, F.col(concept_col) == F.col("concept_id"), "left_semi")


def domain_events(events: DataFrame, domain: Domain, concepts: DataFrame) -> DataFrame:
    """``(domain, event_id, person_id, concept_id, event_date)`` for matching rows of one domain."""
    hits = entry_events(events, domain.concept_col, concepts)
    return hits.select(
        F.lit(domain.name).alias("domain"),
        F.col(domain.id_col).alias("event_id"),
        "person_id",
        F.col(domain.concept_col).alias("concept_id"),
        F.col(domain.date_col).alias("event_date"),
    )


def events_in_observation(
    events: DataFrame, periods: DataFrame, date_col: str, prior_days: int = 0, post_days: int = 0
) -> DataFrame:
    """One row per (event, period of the same person containing it), carrying the period.

    ``start + prior_days <= date <= end - post_days``; an inverted period
    matches nothing.  The join is an equi join on ``person_id`` with the date
    range as a residual condition.
    """
    p = periods.select(
        F.col("person_id").alias("_pp"),
        "observation_period_id",
        "observation_period_start_date",
        "observation_period_end_date",
    )
    cond = (F.col("person_id") == F.col("_pp")) & inside_period(
        F.col(date_col), F.col("observation_period_start_date"), F.col("observation_period_end_date"),
        prior_days, post_days,
    )
    return events.join(p, cond, "inner").drop("_pp")


def entry_days_in_observation(
    entry: DataFrame, periods: DataFrame, prior_days: int = 0, post_days: int = 0
) -> DataFrame:
    """``(person_id, event_date, period_start, period_end)``: one row per person and entry day.

    Entry events are first reduced to distinct (person, day), which removes
    repeats and same-day events before the join.  When a day lies in several
    overlapping periods the span covers them all: earliest start, latest end.
    """
    days = entry.select("person_id", "event_date").distinct()
    joined = events_in_observation(days, periods, "event_date", prior_days, post_days)
    return joined.groupBy("person_id", "event_date").agg(
        F.min("observation_period_start_date").alias("period_start"),
        F.max("observation_period_end_date").alias("period_end"),
    )


def first_per_person(entries: DataFrame, date_col: str = "event_date", keys: tuple[str, ...] = ("person_id",)) -> DataFrame:
    """Each person's earliest entry (``entries`` hold one row per person and day)."""
    others = [c for c in entries.columns if c not in keys and c != date_col]
    agg = [F.min(date_col).alias(date_col)]
    if others:
        agg.append(F.min_by(F.struct(*others), F.col(date_col)).alias("_rest"))
    out = entries.groupBy(*keys).agg(*agg)
    return out.select(*keys, date_col, "_rest.*") if others else out


def last_per_person(entries: DataFrame, date_col: str = "event_date", keys: tuple[str, ...] = ("person_id",)) -> DataFrame:
    """Each person's latest entry."""
    others = [c for c in entries.columns if c not in keys and c != date_col]
    agg = [F.max(date_col).alias(date_col)]
    if others:
        agg.append(F.max_by(F.struct(*others), F.col(date_col)).alias("_rest"))
    out = entries.groupBy(*keys).agg(*agg)
    return out.select(*keys, date_col, "_rest.*") if others else out


def limit_entries(entries: DataFrame, kind: str, date_col: str = "event_date") -> DataFrame:
    """Apply a ``First``, ``Last`` or ``All`` limit per person."""
    kind = (kind or "All").capitalize()
    if kind == "First":
        return first_per_person(entries, date_col)
    if kind == "Last":
        return last_per_person(entries, date_col)
    if kind == "All":
        return entries
    raise ValueError(f"unsupported limit type {kind!r}")


def count_in_window(
    entries: DataFrame,
    criteria_events: DataFrame,
    start_offset: int,
    end_offset: int,
    within_period: bool = True,
) -> DataFrame:
    """``entries`` plus ``n_matches``: distinct criteria events from entry+start_offset to entry+end_offset.

    ``entries`` hold one row per (person, event_date) with the span
    ``period_start``/``period_end``; ``criteria_events`` hold
    ``(person_id, event_id, event_date)``.  With ``within_period`` the event
    must also lie inside the entry's observation span.  Events are first
    counted per (person, day) (an event id belongs to one day, so the
    per-day distinct counts add up exactly), which bounds the join by
    calendar days however many events a person has.
    """
    per_day = criteria_events.groupBy(F.col("person_id").alias("_cp"), F.col("event_date").alias("_cdate")).agg(
        F.countDistinct("event_id").alias("_n")
    )
    d = F.col("_cdate")
    cond = (F.col("person_id") == F.col("_cp")) & (d >= F.date_add("event_date", start_offset)) & (
        d <= F.date_add("event_date", end_offset)
    )
    if within_period:
        cond = cond & (d >= F.col("period_start")) & (d <= F.col("period_end"))
    keys = entries.columns
    return entries.join(per_day, cond, "left").groupBy(*keys).agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_matches")
    )


def any_in_window(
    entries: DataFrame,
    criteria_events: DataFrame,
    start_offset: int,
    end_offset: int,
    within_period: bool = True,
    keep: bool = True,
) -> DataFrame:
    """Entries with (``keep``) or without at least one criteria event in the window.

    A semi (or anti) join against distinct (person, day) criteria events.
    """
    ev = criteria_events.select(F.col("person_id").alias("_cp"), F.col("event_date").alias("_cdate")).distinct()
    d = F.col("_cdate")
    cond = (F.col("person_id") == F.col("_cp")) & (d >= F.date_add("event_date", start_offset)) & (
        d <= F.date_add("event_date", end_offset)
    )
    if within_period:
        cond = cond & (d >= F.col("period_start")) & (d <= F.col("period_end"))
    return entries.join(ev, cond, "left_semi" if keep else "left_anti")


def occurrence_filter(n: F.Column, kind: int, count: int) -> F.Column:
    """Occurrence test: 0 exactly, 1 at most, 2 at least ``count`` matches."""
    if kind == 0:
        return n == count
    if kind == 1:
        return n <= count
    if kind == 2:
        return n >= count
    raise ValueError(f"unsupported occurrence type {kind!r}")


def default_exit(entries: DataFrame, date_col: str = "event_date") -> DataFrame:
    """With no exit strategy, membership runs from entry to the end of its observation span."""
    return entries.select(
        "person_id",
        F.col(date_col).alias("cohort_start_date"),
        F.col("period_end").alias("cohort_end_date"),
    )


def fixed_duration_exit(entries: DataFrame, offset: int, date_col: str = "event_date") -> DataFrame:
    """Membership ends ``offset`` days after entry, with the observation span at the latest and never before entry."""
    end = F.least(F.date_add(date_col, offset), "period_end")
    return entries.select(
        "person_id", F.col(date_col).alias("cohort_start_date"), F.greatest(end, date_col).alias("cohort_end_date")
    )


def drug_eras(exposures: DataFrame, gap_days: int) -> DataFrame:
    """``(person_id, era_start, era_end)``: exposures that start at most ``gap_days`` after the era's latest end so far.

    An exposure without an end lasts for its days of supply, or else for a day.
    """
    start = F.col("drug_exposure_start_date")
    end = F.coalesce("drug_exposure_end_date", F.date_add(start, F.col("days_supply")), F.date_add(start, 1))
    spans = exposures.select("person_id", start.alias("start"), F.greatest(start, end).alias("end"))
    return collapse_intervals(spans, ["person_id"], "start", "end", gap_days).drop("n_rows")


def drug_era_exit(entries: DataFrame, eras: DataFrame, offset: int, date_col: str = "event_date") -> DataFrame:
    """Membership ends ``offset`` days after the drug era that holds the entry.

    The observation span ends it at the latest, and alone where no era holds
    the entry.  A person's eras don't overlap, so only the latest that starts
    by the entry can hold it; it is found in one ordered pass over the
    person's eras and entries, however many there are.
    """
    marks = eras.select("person_id", F.col("era_start").alias("day"), F.lit(0).alias("turn"), "era_end")
    asks = entries.select("person_id", F.col(date_col).alias("day"), F.lit(1).alias("turn"), "period_end")
    ordered = Window.partitionBy("person_id").orderBy("day", "turn").rowsBetween(Window.unboundedPreceding, 0)
    latest = marks.unionByName(asks, allowMissingColumns=True).withColumn("era", F.last("era_end", True).over(ordered))
    end = F.when(F.col("era") >= F.col("day"), F.date_add("era", offset))
    return latest.filter("turn = 1").select(
        "person_id",
        F.col("day").alias("cohort_start_date"),
        F.greatest(F.least(end, "period_end"), "day").alias("cohort_end_date"),
    )


def censor_at_events(cohort: DataFrame, censor_events: DataFrame) -> DataFrame:
    """End each cohort row at the first censoring event on or after its start.

    ``cohort`` has ``person_id``, ``cohort_start_date``, ``cohort_end_date``;
    ``censor_events`` has ``person_id`` and ``event_date``.  Censoring events
    are reduced to distinct (person, day) first.
    """
    ev = censor_events.select(F.col("person_id").alias("_cp"), F.col("event_date").alias("_cdate")).distinct()
    cond = (F.col("person_id") == F.col("_cp")) & (F.col("_cdate") >= F.col("cohort_start_date"))
    keys = cohort.columns
    first = cohort.join(ev, cond, "left").groupBy(*keys).agg(F.min("_cdate").alias("_censor"))
    return first.select(
        *[c for c in keys if c != "cohort_end_date"],
        F.when(F.col("_censor").isNotNull(), F.least("cohort_end_date", "_censor"))
        .otherwise(F.col("cohort_end_date"))
        .alias("cohort_end_date"),
    ).select(*keys)


def collapse_intervals(
    intervals: DataFrame, keys: list[str], start_col: str, end_col: str, pad_days: int
) -> DataFrame:
    """Merge intervals of each key into eras: ``(*keys, era_start, era_end, n_rows)``.

    Sorted by start, an interval joins the current era when its start is at
    most the largest end so far plus ``pad_days``; otherwise it opens a new
    era.  Intervals sharing a start always merge, so rows are first reduced
    to one per (key, start day) by a partial aggregation; the window that
    follows sees at most one row per calendar day of each key.
    """
    per_day = intervals.groupBy(*keys, F.col(start_col).alias("_s")).agg(
        F.max(end_col).alias("_e"), F.count(F.lit(1)).alias("_n")
    )
    ordered = Window.partitionBy(*keys).orderBy("_s")
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    upto = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    flagged = per_day.withColumn("_prev", F.max("_e").over(before)).withColumn(
        "_new", F.when(F.col("_prev").isNull() | (F.col("_s") > F.date_add("_prev", pad_days)), 1).otherwise(0)
    )
    numbered = flagged.withColumn("_era", F.sum("_new").over(upto))
    return numbered.groupBy(*keys, "_era").agg(
        F.min("_s").alias("era_start"), F.max("_e").alias("era_end"), F.sum("_n").alias("n_rows")
    ).drop("_era")


def clip_to_window(cohort: DataFrame, start: str | None, end: str | None) -> DataFrame:
    """Clip cohort rows to ``[start, end]`` and drop rows left empty."""
    out = cohort
    if start:
        out = out.withColumn("cohort_start_date", F.greatest("cohort_start_date", F.to_date(F.lit(start))))
    if end:
        out = out.withColumn("cohort_end_date", F.least("cohort_end_date", F.to_date(F.lit(end))))
    return out.filter(F.col("cohort_start_date") <= F.col("cohort_end_date"))


def drug_intervals(drug_exposure: DataFrame) -> DataFrame:
    """Exposure spans: start to end, or to the start when the end is missing or earlier."""
    start, end = F.col("drug_exposure_start_date"), F.col("drug_exposure_end_date")
    return drug_exposure.select(
        "person_id",
        "drug_concept_id",
        start.alias("start"),
        F.when(end.isNull() | (end < start), start).otherwise(end).alias("end"),
    )
