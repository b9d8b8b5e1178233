"""Cohort operators on small hand-built tables, including brute-force checks of era collapsing."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from orrery.operators import cohorts as C
from orrery.plans.cohort_spec import FixedDuration, InvalidDefinition, UnsupportedDefinition, parse_definition

D = dt.date


def periods_df(spark, rows):
    return spark.createDataFrame(
        rows,
        "observation_period_id bigint, person_id bigint, observation_period_start_date date, observation_period_end_date date",
    )


def test_first_observed_entry_and_exit(spark):
    periods = periods_df(spark, [(1, 1, D(2020, 1, 1), D(2020, 12, 31))])
    events = spark.createDataFrame(
        [(1, D(2019, 12, 31)), (1, D(2020, 3, 1)), (1, D(2020, 5, 1))], "person_id bigint, event_date date"
    )
    entries = C.limit_entries(C.entry_days_in_observation(events, periods), "First")
    rows = C.default_exit(entries).collect()
    assert [(r.person_id, r.cohort_start_date, r.cohort_end_date) for r in rows] == [(1, D(2020, 3, 1), D(2020, 12, 31))]


def test_overlapping_periods_give_latest_end_and_inverted_period_holds_nothing(spark):
    periods = periods_df(
        spark,
        [
            (1, 1, D(2020, 1, 1), D(2020, 6, 30)),
            (2, 1, D(2020, 3, 1), D(2021, 3, 1)),
            (3, 2, D(2021, 1, 1), D(2020, 1, 1)),  # start after end
        ],
    )
    events = spark.createDataFrame([(1, D(2020, 4, 1)), (2, D(2020, 6, 1))], "person_id bigint, event_date date")
    rows = C.default_exit(C.limit_entries(C.entry_days_in_observation(events, periods), "First")).collect()
    assert [(r.person_id, r.cohort_end_date) for r in rows] == [(1, D(2021, 3, 1))]


def _eras(spark, intervals, pad):
    df = spark.createDataFrame(
        [(1, 7, D(2020, 1, s), D(2020, 1, e)) for s, e in intervals], "person_id bigint, drug_concept_id bigint, start date, end date"
    )
    out = C.collapse_intervals(df, ["person_id", "drug_concept_id"], "start", "end", pad)
    return sorted((r.era_start.day, r.era_end.day, r.n_rows) for r in out.collect())


def test_era_collapse_examples(spark):
    iv = [(1, 10), (3, 5), (10, 12), (13, 14)]
    assert _eras(spark, iv, 0) == [(1, 12, 3), (13, 14, 1)]
    assert _eras(spark, iv, 1) == [(1, 14, 4)]


def brute_force_eras(intervals, pad):
    eras = []
    for s, e in sorted(intervals):
        if eras and s <= eras[-1][1] + pad:
            eras[-1] = (eras[-1][0], max(eras[-1][1], e), eras[-1][2] + 1)
        else:
            eras.append((s, e, 1))
    return sorted(eras)


interval = st.tuples(st.integers(1, 20), st.integers(0, 8)).map(lambda t: (t[0], t[0] + t[1]))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(interval, min_size=1, max_size=12), st.integers(0, 3))
def test_era_collapse_matches_brute_force(spark, intervals, pad):
    got = _eras(spark, intervals, pad)
    assert got == brute_force_eras(intervals, pad)
    # eras never overlap or touch within the pad, and collapsing again changes nothing
    for (s1, e1, _), (s2, _, _) in zip(got, got[1:]):
        assert s2 > e1 + pad
    assert _eras(spark, [(s, e) for s, e, _ in got], pad) == [(s, e, 1) for s, e, _ in got]


def test_censor_at_events_and_clip(spark):
    cohort = spark.createDataFrame(
        [(1, D(2020, 1, 1), D(2020, 12, 31)), (2, D(2015, 6, 1), D(2024, 6, 1)), (3, D(2014, 1, 1), D(2015, 1, 1))],
        "person_id bigint, cohort_start_date date, cohort_end_date date",
    )
    censor = spark.createDataFrame(
        [(1, D(2019, 5, 1)), (1, D(2020, 5, 1)), (1, D(2020, 3, 1)), (2, D(2025, 1, 1))], "person_id bigint, event_date date"
    )
    censored = C.censor_at_events(cohort, censor)
    got = {r.person_id: r.cohort_end_date for r in censored.collect()}
    assert got == {1: D(2020, 3, 1), 2: D(2024, 6, 1), 3: D(2015, 1, 1)}
    clipped = C.clip_to_window(censored, "2016-01-01", "2023-12-31").collect()
    assert sorted((r.person_id, r.cohort_start_date, r.cohort_end_date) for r in clipped) == [
        (1, D(2020, 1, 1), D(2020, 3, 1)),
        (2, D(2016, 1, 1), D(2023, 12, 31)),
    ]


def test_inclusion_windows(spark):
    entries = spark.createDataFrame(
        [(1, D(2020, 6, 30), D(2019, 1, 1), D(2021, 1, 1)), (2, D(2020, 6, 30), D(2020, 1, 1), D(2021, 1, 1))],
        "person_id bigint, event_date date, period_start date, period_end date",
    )
    drugs = spark.createDataFrame(
        [(1, 10, D(2019, 7, 1)), (1, 10, D(2019, 7, 1)), (1, 12, D(2019, 6, 30)), (2, 11, D(2019, 12, 31))],
        "person_id bigint, event_id bigint, event_date date",
    )
    kept = C.any_in_window(entries, drugs, -365, 0).collect()
    assert [r.person_id for r in kept] == [1]  # person 2's drug lies before its observation span
    counted = {r.person_id: r.n_matches for r in C.count_in_window(entries, drugs, -365, 0).collect()}
    assert counted == {1: 1, 2: 0}  # a repeated row counts once; 2019-06-30 is 366 days before


def _definition(**over):
    d = {
        "ConceptSets": [{"id": 0, "name": "x", "expression": {"items": [{"concept": {"CONCEPT_ID": 1}, "includeDescendants": True}]}}],
        "PrimaryCriteria": {"CriteriaList": [{"ConditionOccurrence": {"CodesetId": 0}}],
                            "ObservationWindow": {"PriorDays": 0, "PostDays": 0}, "PrimaryCriteriaLimit": {"Type": "First"}},
    }
    d.update(over)
    return json.dumps(d)


def test_definition_clauses_are_validated():
    spec = parse_definition(_definition(CensorWindow={"StartDate": "2016-01-01"}))
    assert spec.censor_start == "2016-01-01" and spec.primary_limit == "First"
    with pytest.raises(UnsupportedDefinition):
        parse_definition(_definition(AdditionalCriteria={"Type": "ALL"}))
    with pytest.raises(UnsupportedDefinition, match="DateField"):
        parse_definition(_definition(EndStrategy={"DateOffset": {"DateField": "EndDate", "Offset": 7}}))
    assert parse_definition(_definition(EndStrategy={"DateOffset": {"Offset": 7}})).end_strategy == FixedDuration(7)
    with pytest.raises(UnsupportedDefinition):
        parse_definition(_definition(PrimaryCriteria={"CriteriaList": [{"DeviceExposure": {"CodesetId": 0}}]}))
    first = [{"ConditionOccurrence": {"CodesetId": 0, "First": True}}]
    assert parse_definition(_definition(PrimaryCriteria={"CriteriaList": first})).primary[0].first
    with pytest.raises(UnsupportedDefinition, match="First"):
        parse_definition(_definition(CensoringCriteria=first))
    with pytest.raises(InvalidDefinition):
        parse_definition('{"ConceptSets": [ {"id": 0, ')  # made-up truncated definition text
    with pytest.raises(InvalidDefinition):
        parse_definition(_definition(PrimaryCriteria={"CriteriaList": [{"ConditionOccurrence": {"CodesetId": 9}}]}))
