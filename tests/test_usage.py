"""Concept usage, incidence rates and treatment pathways against row-by-row versions over small tables."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from conftest import sf_dir
from helpers import duck, rows_of_duck, rows_of_spark, sort_key

from orrery.jobs import common as S
from orrery.jobs import population as jobs
from orrery.jobs import reference_sql
from orrery.plans import usage
from orrery.sources.cdm import Cdm

YEAR = timedelta(days=365)


@pytest.fixture(scope="module", params=["0.001", "odd"])
def study(spark, request):
    location = sf_dir(request.param)
    return location, S.target_cohort(spark, location).collect(), {r.subject_id: r.cohort_start_date for r in S.outcome_cohort(spark, location).collect()}


def test_concept_usage_over_odd_rows(spark):
    location = sf_dir("odd")
    _, expected = rows_of_duck(duck(location), reference_sql("concept_usage_counts"))
    assert sorted(rows_of_spark(jobs.concept_usage_counts(spark, location)), key=sort_key) == sorted(expected, key=sort_key)


def test_incidence_rates(spark, study):
    location, target, outcomes = study
    persons = {r.person_id: r for r in spark.read.parquet(f"{location}/person.parquet").collect()}
    expected = defaultdict(lambda: [0, 0, 0])
    expected["all", "all"]
    for t in target:
        start, case = t.cohort_start_date, outcomes.get(t.subject_id)
        if case and case < start:
            continue
        last = min(d for d in (start + YEAR, t.cohort_end_date, case) if d)
        person = persons.get(t.subject_id)
        born, gender = (person.year_of_birth, person.gender_concept_id) if person else (None, None)
        for key in (
            ("all", "all"), ("gender", "unknown" if gender is None else str(gender)), ("index_year", str(start.year)),
            ("age_group", "unknown" if born is None else str((start.year - born) // 10 * 10)),
        ):
            expected[key] = [a + b for a, b in zip(expected[key], (1, case == last, (last - start).days + 1))]
    got = {(r.stratum, r.value): r for r in jobs.incidence_rates(spark, location).collect()}
    assert {k: [r.n_subjects, r.n_cases, r.person_days] for k, r in got.items()} == expected
    assert all(r.rate == pytest.approx(r.n_cases / (r.person_days / 365.25) * 1000) for r in got.values() if r.person_days)


def test_incidence_rates_without_subjects(spark):
    location = sf_dir("0.001")
    cohort = S.target_cohort(spark, location)
    rows = usage.incidence_rates(Cdm(spark, location), cohort.where("false"), cohort).collect()
    assert [tuple(r) for r in rows] == [("all", "all", 0, 0, 0, None)]


def test_treatment_pathways(spark, study):
    location, target, _ = study
    hierarchy = spark.read.parquet(f"{location}/concept_ancestor.parquet").collect()
    classes = {r.descendant_concept_id for r in hierarchy if r.ancestor_concept_id == S.DRUG_CLASSES_ROOT and r.min_levels_of_separation == 1}
    above = defaultdict(set)
    for r in hierarchy:
        if r.ancestor_concept_id in classes:
            above[r.descendant_concept_id].add(r.ancestor_concept_id)
    exposures = defaultdict(list)
    for r in spark.read.parquet(f"{location}/drug_exposure.parquet").collect():
        exposures[r.person_id].append((r.drug_exposure_start_date, above[r.drug_concept_id]))
    flows, gaps = Counter(), Counter()
    for t in target:
        first = {}
        for date, started in sorted(exposures[t.subject_id], key=lambda e: e[0]):
            if t.cohort_start_date <= date <= t.cohort_start_date + YEAR:
                for c in started:
                    first.setdefault(c, date)
        steps = [(t.cohort_start_date, "diagnosis")]
        steps += [(d, "+".join(str(c) for c in sorted(first) if first[c] == d)) for d in sorted(set(first.values()))]
        for i, (date, names) in enumerate(steps):
            after = steps[i + 1] if i + 1 < len(steps) else (date, "none")
            flows[i, names, after[1]] += 1
            gaps[i, names, after[1]] += (after[0] - date).days
    got = {(r.step, r.classes, r.next_classes): r for r in jobs.treatment_pathways(spark, location).collect()}
    assert {k: r.n_subjects for k, r in got.items()} == flows
    assert all(r.mean_days is None if k[2] == "none" else r.mean_days == pytest.approx(gaps[k] / flows[k]) for k, r in got.items())
    assert sum(n for k, n in flows.items() if k[0] == 0) == len(target)
