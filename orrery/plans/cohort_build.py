"""Evaluating a cohort definition over CDM tables.

The clauses apply in this order: code sets are expanded; entry events are
gathered from every primary criterion; events outside the person's
observation (shifted by PriorDays/PostDays) are dropped; the primary limit
keeps First/Last/All per person; inclusion rules filter entries; the
qualified and expression limits apply; membership ends by the end strategy,
or else with the observation span; censoring events end it early; overlapping spans
merge into eras with the padding; finally the calendar censor window clips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orrery.operators import cohorts as C
from orrery.functions.sizing import DEFAULT_BROADCAST_ROWS, is_small
from orrery.operators.concepts import expand_with_exclusions
from orrery.plans.cohort_spec import CohortSpec, Criterion, DrugEra, FixedDuration, InclusionRule, parse_definition
from orrery.session import materialize
from orrery.sources.cdm import Cdm
from orrery.sources.cohort_table import COHORT_COLUMNS
from orrery.sources.study_files import concept_items, definition_text


class CohortBuildError(RuntimeError):
    """A cohort failed to build; the message names its label and id."""


class Codesets:
    """One definition's expanded concept sets, computed once and size-checked once.

    ``small`` is the outcome of a check already made on a stored table that ``expanded`` is a part of.
    """

    def __init__(self, expanded: DataFrame, small: bool | None = None):
        self.frame = expanded.cache() if small is None else expanded
        self.small = is_small(self.frame) if small is None else small

    def concepts(self, codeset_id: int) -> DataFrame:
        return C.codeset_concepts(self.frame, codeset_id, self.small)


def expanded_codesets(cdm: Cdm, study_files: DataFrame, definition: str, items_small: bool | None = None) -> DataFrame:
    """``(definition, codeset_id, concept_id)`` of one definition's concept sets."""
    items = concept_items(study_files).filter(F.col("definition") == definition)
    return expand_with_exclusions(items, cdm.table("concept_ancestor"), items_small=items_small)


def definition_codesets(cdm: Cdm, study_files: DataFrame, definition: str, spec: CohortSpec) -> Codesets:
    """The definition's code sets; its items were parsed on the driver, so their number is known."""
    return Codesets(expanded_codesets(cdm, study_files, definition, items_small=spec.n_items <= DEFAULT_BROADCAST_ROWS))


def criterion_events(cdm: Cdm, criterion: Criterion, codesets: Codesets | DataFrame) -> DataFrame:
    """``(domain, event_id, person_id, concept_id, event_date)`` matching one criterion."""
    dom = C.DOMAINS[criterion.domain]
    events = cdm.table(dom.table, [dom.id_col, "person_id", dom.concept_col, dom.date_col])
    if isinstance(codesets, Codesets):
        concepts = codesets.concepts(criterion.codeset_id)
    else:
        concepts = C.codeset_concepts(codesets, criterion.codeset_id)
    return C.domain_events(events, dom, concepts)


def all_events(cdm: Cdm, criteria: tuple[Criterion, ...], codesets: Codesets | DataFrame) -> DataFrame:
    parts = [criterion_events(cdm, c, codesets) for c in criteria]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def qualified_entries(cdm: Cdm, spec: CohortSpec, codesets: Codesets | DataFrame) -> tuple[DataFrame, bool]:
    """Entries after observation filter and primary limit: one row per (person, day).

    Returns the entries and whether they already hold one row per person.
    """
    if not isinstance(codesets, Codesets):
        codesets = Codesets(codesets)
    entries = tagged_entry_days(cdm, [(0, spec, codesets)]).drop("cohort_definition_id")
    entries = C.limit_entries(entries, spec.primary_limit)
    return entries, spec.primary_limit in ("First", "Last")


def apply_rule(cdm: Cdm, entries: DataFrame, rule: InclusionRule, codesets: Codesets | DataFrame) -> DataFrame:
    kept = []
    for wc in rule.criteria:
        ev = criterion_events(cdm, wc.criterion, codesets)
        lo = wc.start_offset if wc.start_offset is not None else -(10**6)
        hi = wc.end_offset if wc.end_offset is not None else 10**6
        if wc.occurrence_type == 2 and wc.occurrence_count == 1:
            res = C.any_in_window(entries, ev, lo, hi, keep=True)
        elif wc.occurrence_type == 0 and wc.occurrence_count == 0:
            res = C.any_in_window(entries, ev, lo, hi, keep=False)
        else:
            counted = C.count_in_window(entries, ev, lo, hi)
            res = counted.filter(C.occurrence_filter(F.col("n_matches"), wc.occurrence_type, wc.occurrence_count)).drop(
                "n_matches"
            )
        if rule.mode == "ALL":
            entries = res
        else:
            kept.append(res)
    if rule.mode == "ANY" and kept:
        out = kept[0]
        for k in kept[1:]:
            out = out.unionByName(k)
        return out.distinct()
    return entries


def tagged_entry_days(cdm: Cdm, plans: list[tuple[int, CohortSpec, Codesets]]) -> DataFrame:
    """Entry days of several definitions, scanning each event table once.

    Every definition's primary criteria contribute ``(cohort_definition_id,
    concept_id)`` rows to one concept table per domain (broadcast when every
    code set passed its size check); the domain's events are joined to it,
    reduced to distinct (cohort, person, day), or to the person's first day for
    a criterion that asks for it, and joined to the observation
    periods with each definition's PriorDays/PostDays.  Result:
    ``(cohort_definition_id, person_id, event_date, period_start, period_end)``.
    """
    by_domain: dict[str, list[DataFrame]] = {}
    small: dict[str, bool] = {}
    for cid, spec, codesets in plans:
        for number, crit in enumerate(spec.primary):
            # Criteria that ask for the first event are told apart, each having its own first.
            concepts = codesets.frame.filter(F.col("codeset_id") == crit.codeset_id).select(
                F.lit(int(cid)).cast("int").alias("cohort_definition_id"),
                "concept_id",
                F.lit(number if crit.first else None).cast("int").alias("first_of"),
            )
            by_domain.setdefault(crit.domain, []).append(concepts)
            small[crit.domain] = small.get(crit.domain, True) and codesets.small
    parts = []
    for domain, frames in by_domain.items():
        dom = C.DOMAINS[domain]
        concepts = frames[0]
        for f in frames[1:]:
            concepts = concepts.unionByName(f)
        concepts = concepts.distinct()
        concepts = F.broadcast(concepts) if small[domain] else concepts
        events = cdm.table(dom.table, ["person_id", dom.concept_col, dom.date_col])
        hits = events.join(concepts, F.col(dom.concept_col) == F.col("concept_id"), "inner").select(
            "cohort_definition_id", "person_id", F.col(dom.date_col).alias("event_date"), "first_of"
        )
        if any(c.first for _, spec, _ in plans for c in spec.primary if c.domain == domain):
            each_day = F.when(F.col("first_of").isNull(), F.col("event_date")).alias("day")
            hits = hits.groupBy("cohort_definition_id", "person_id", "first_of", each_day).agg(
                F.min("event_date").alias("event_date")
            )
        parts.append(hits.select("cohort_definition_id", "person_id", "event_date"))
    days = parts[0]
    for p in parts[1:]:
        days = days.unionByName(p)
    days = days.distinct()
    prior = F.create_map(*[x for cid, spec, _ in plans for x in (F.lit(int(cid)), F.lit(int(spec.prior_days)))])
    post = F.create_map(*[x for cid, spec, _ in plans for x in (F.lit(int(cid)), F.lit(int(spec.post_days)))])
    periods = cdm.table("observation_period").select(
        F.col("person_id").alias("_pp"), "observation_period_start_date", "observation_period_end_date"
    )
    cid_col = F.col("cohort_definition_id")
    cond = (
        (F.col("person_id") == F.col("_pp"))
        & (F.col("event_date") >= F.date_add("observation_period_start_date", F.element_at(prior, cid_col)))
        & (F.col("event_date") <= F.date_sub("observation_period_end_date", F.element_at(post, cid_col)))
    )
    return days.join(periods, cond, "inner").groupBy("cohort_definition_id", "person_id", "event_date").agg(
        F.min("observation_period_start_date").alias("period_start"),
        F.max("observation_period_end_date").alias("period_end"),
    )


def exit_dates(cdm: Cdm, spec: CohortSpec, codesets: Codesets, entries: DataFrame) -> DataFrame:
    """Give each entry its end by the definition's end strategy."""
    strategy = spec.end_strategy
    if isinstance(strategy, FixedDuration):
        return C.fixed_duration_exit(entries, strategy.offset)
    if isinstance(strategy, DrugEra):
        columns = ["person_id", "drug_concept_id", "drug_exposure_start_date", "drug_exposure_end_date", "days_supply"]
        exposures = C.entry_events(
            cdm.table("drug_exposure", columns), "drug_concept_id", codesets.concepts(strategy.codeset_id)
        )
        return C.drug_era_exit(entries, C.drug_eras(exposures, strategy.gap_days), strategy.offset)
    return C.default_exit(entries)


def finish(cdm: Cdm, spec: CohortSpec, codesets: Codesets, entries: DataFrame, cohort_id: int) -> DataFrame:
    """From entry days in observation to cohort rows: limits, rules, exit, censoring, eras, window."""
    entries = C.limit_entries(entries, spec.primary_limit)
    one_per_person = spec.primary_limit in ("First", "Last")
    for rule in spec.inclusion_rules:
        entries = apply_rule(cdm, entries, rule, codesets)
    for kind in (spec.qualified_limit, spec.expression_limit):
        if not one_per_person and kind in ("First", "Last"):
            entries = C.limit_entries(entries, kind)
            one_per_person = True
    cohort = exit_dates(cdm, spec, codesets, entries)
    if spec.censoring:
        cohort = C.censor_at_events(cohort, all_events(cdm, spec.censoring, codesets))
    if not one_per_person:
        eras = C.collapse_intervals(cohort, ["person_id"], "cohort_start_date", "cohort_end_date", spec.era_pad)
        cohort = eras.select(
            "person_id", F.col("era_start").alias("cohort_start_date"), F.col("era_end").alias("cohort_end_date")
        )
    if spec.censor_start or spec.censor_end:
        cohort = C.clip_to_window(cohort, spec.censor_start, spec.censor_end)
    return cohort.select(
        F.lit(int(cohort_id)).cast("int").alias("cohort_definition_id"),
        F.col("person_id").alias("subject_id"),
        "cohort_start_date",
        "cohort_end_date",
    ).select(*COHORT_COLUMNS)


def evaluate(cdm: Cdm, study_files: DataFrame, definition: str, spec: CohortSpec, cohort_id: int) -> DataFrame:
    """The cohort rows of one definition, tagged ``cohort_id``."""
    codesets = definition_codesets(cdm, study_files, definition, spec)
    entries = tagged_entry_days(cdm, [(cohort_id, spec, codesets)]).drop("cohort_definition_id")
    return finish(cdm, spec, codesets, entries, cohort_id)


def build_cohorts(cdm: Cdm, study_files: DataFrame, definitions: list[tuple[str, int]]) -> DataFrame:
    """Cohort rows of several ``(definition path, cohort id)`` pairs, event tables scanned once."""
    if len(definitions) == 1:
        return build_cohort(cdm, study_files, *definitions[0])
    parsed = []
    for path, cid in definitions:
        try:
            parsed.append((path, cid, parse_definition(definition_text(study_files, path))))
        except Exception as exc:
            raise CohortBuildError(f"cohort {path!r} (id {cid}) failed to build: {exc}") from exc
    return build_parsed(cdm, study_files, parsed)


def build_parsed(cdm: Cdm, study_files: DataFrame, definitions: list[tuple[str, int, CohortSpec]]) -> DataFrame:
    """Cohort rows of ``(path, cohort id, parsed definition)`` triples.

    The concept sets of all definitions are expanded and size-checked
    together.  The shared entry stage is written to the working folder once,
    and every definition is finished from it.
    """
    items = concept_items(study_files).filter(F.col("definition").isin([path for path, _, _ in definitions]))
    few = sum(spec.n_items for _, _, spec in definitions) <= DEFAULT_BROADCAST_ROWS
    expanded = materialize(expand_with_exclusions(items, cdm.table("concept_ancestor"), items_small=few), "codesets")
    small = is_small(expanded)
    plans = [(cid, spec, Codesets(expanded.filter(F.col("definition") == path), small)) for path, cid, spec in definitions]
    tagged = materialize(tagged_entry_days(cdm, plans), "entry-days")
    out = None
    for cid, spec, codesets in plans:
        entries = tagged.filter(F.col("cohort_definition_id") == int(cid)).drop("cohort_definition_id")
        rows = finish(cdm, spec, codesets, entries, cid)
        out = rows if out is None else out.unionByName(rows)
    return out


def build_cohort(cdm: Cdm, study_files: DataFrame, definition: str, cohort_id: int) -> DataFrame:
    """Parse ``definition`` (a study-file path) and evaluate it as cohort ``cohort_id``."""
    try:
        spec = parse_definition(definition_text(study_files, definition))
        return evaluate(cdm, study_files, definition, spec, cohort_id)
    except Exception as exc:
        raise CohortBuildError(f"cohort {definition!r} (id {cohort_id}) failed to build: {exc}") from exc
