"""Characterization and study population against row-by-row versions over small tables."""

from __future__ import annotations

from collections import defaultdict
from datetime import timedelta

import pytest
from conftest import sf_dir
from pyspark.sql import functions as F

from orrery.jobs import common as S
from orrery.jobs import population as jobs
from orrery.operators import features as X
from orrery.operators import quality
from orrery.plans.population import attrition, characterize
from orrery.sources.cdm import Cdm

YEAR = timedelta(days=365)


@pytest.fixture(scope="module")
def study(spark):
    location = sf_dir("0.001")
    target = {r.subject_id: r for r in S.target_cohort(spark, location).collect()}
    outcomes = defaultdict(list)
    for r in S.outcome_cohort(spark, location).collect():
        outcomes[r.subject_id].append(r.cohort_start_date)
    sick = {s for s, r in target.items() if any(r.cohort_start_date <= d <= r.cohort_start_date + YEAR for d in outcomes[s])}
    return Cdm(spark, location), target, outcomes, sick


def test_characterization_equals_counting_subjects(spark, study):
    cdm, target, _, sick = study
    above = defaultdict(set)
    for r in cdm.table("concept_ancestor").collect():
        above[r.descendant_concept_id].add(r.ancestor_concept_id)
    have = defaultdict(set)
    for domain, table in (("condition", "condition_occurrence"), ("drug", "drug_exposure"), ("procedure", "procedure_occurrence")):
        date = f"{domain}_date" if domain == "procedure" else f"{table if domain == 'drug' else domain}_start_date"
        for person, concept, day in cdm.table(table, ["person_id", f"{domain}_concept_id", date]).collect():
            if person in target and target[person].cohort_start_date - YEAR <= day <= target[person].cohort_start_date:
                for ancestor in above[concept]:
                    have[domain, ancestor].add(person)
    got = {(r.domain, r.concept_id): r for r in jobs.outcome_characterization(spark, cdm.location).collect()}
    assert {k: (r.n_outcome, r.n_other) for k, r in got.items()} == {k: (len(v & sick), len(v - sick)) for k, v in have.items()}
    n, m = len(sick), len(target) - len(sick)
    for r in got.values():
        p, q = r.n_outcome / n, r.n_other / m
        root = ((p * (1 - p) + q * (1 - q)) / 2) ** 0.5
        assert (r.share_outcome, r.share_other) == (p, q)
        assert r.smd == (pytest.approx((p - q) / root) if root else None)


def test_characterization_with_split_persons_and_an_empty_group(spark, study):
    cdm, *_ = study
    target = S.target_cohort(spark, cdm.location)
    healthy = X.label_at_risk(target, target.limit(0))
    whole, split = (sorted(map(str, characterize(cdm, healthy, hot_rows=n).collect())) for n in (10**9, 20))
    assert whole == split
    assert all(r.share_outcome is None and r.smd is None for r in characterize(cdm, healthy).limit(5).collect())


def test_study_population_equals_rule_by_rule(spark, study):
    cdm, target, outcomes, sick = study
    starts = defaultdict(list)
    for r in cdm.table("observation_period").collect():
        entry = target[r.person_id].cohort_start_date if r.person_id in target else None
        if entry and r.observation_period_start_date <= entry <= r.observation_period_end_date:
            starts[r.person_id].append(r.observation_period_start_date)
    want = {}
    for s, r in target.items():
        before = (r.cohort_start_date - min(starts[s])).days
        after = (r.cohort_end_date - r.cohort_start_date).days
        rule = "short_history" if before < 365 else "prior_outcome" if any(d < r.cohort_start_date for d in outcomes[s]) else None
        if not rule and after < 365 and s not in sick:
            rule = "short_follow_up"
        want[s] = (before, after, int(s in sick), rule)
    population = jobs.study_population(spark, cdm.location)
    assert {r.subject_id: (r.days_before, r.days_after, r.outcome, r.excluded_by) for r in population.collect()} == want
    steps = {r.rule: (r.n_subjects, r.n_outcomes) for r in attrition(population).collect()}
    kept = [w for w in want.values() if w[3] is None]
    assert steps["all"] == (len(target), len(sick)) and steps["short_follow_up"] == (len(kept), sum(w[2] for w in kept))


def test_quality_report_groups_few_records_in_a_task(spark, monkeypatch):
    report = lambda: sorted(map(str, jobs.cdm_quality_report(spark, sf_dir("0.001")).collect()))
    whole = report()
    monkeypatch.setattr(quality, "TASK_ROWS", 100)
    ids = spark.range(2000).select(F.col("id") % 1500)
    tasks = quality._counted(ids, 2000).groupBy(F.spark_partition_id()).agg(F.count(F.lit(1)), F.sum("n")).collect()
    assert [sum(r[i] for r in tasks) for i in (1, 2)] == [1500, 2000]
    assert max(r[1] for r in tasks) < 200
    assert report() == whole
