"""Downloaded cohort definitions.  Persons, events and definitions are made up for the tests."""

from __future__ import annotations

import json
from datetime import date, timedelta

import pytest
from conftest import sf_dir
from helpers import duck, rows_of_duck, rows_of_spark
from pyspark.sql import functions as F

from orrery.jobs import cohort_library, reference_sql
from orrery.operators import cohorts as C
from orrery.plans.cohort_library import build_library, parse_library
from orrery.sources.cdm import Cdm
from orrery.sources.cohort_table import read_cohorts
from orrery.sources.study_files import read_definition_folder

DAY = date(2020, 1, 1)


def day(n):
    return DAY + timedelta(days=n)


def definition(**changes):
    items = [{"concept": {"CONCEPT_ID": 1}, "includeDescendants": True}]
    base = {
        "ConceptSets": [{"id": 0, "name": "x", "expression": {"items": items}}],
        "PrimaryCriteria": {"CriteriaList": [{"ConditionOccurrence": {"CodesetId": 0}}], "PrimaryCriteriaLimit": {"Type": "All"}},
        "QualifiedLimit": {"Type": "All"},
        "ExpressionLimit": {"Type": "All"},
    }
    return base | changes


@pytest.fixture()
def clinic(spark, tmp_path):
    """Two persons, their conditions 1 > 2 > 3, and exposures to drug 9."""

    def save(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))

    hierarchy = [(1, 1), (1, 2), (1, 3), (2, 2), (2, 3), (3, 3)]
    save("concept_ancestor", [(a, b, 0, 0) for a, b in hierarchy],
         "ancestor_concept_id bigint, descendant_concept_id bigint, min_levels_of_separation int, max_levels_of_separation int")
    save("observation_period", [(1, 10, day(0), day(200), 0), (2, 11, day(50), day(400), 0)],
         "observation_period_id bigint, person_id bigint, observation_period_start_date date, observation_period_end_date date, period_type_concept_id bigint")
    conditions = [(1, 10, 1, day(10)), (1, 10, 1, day(10)), (2, 10, 3, day(150)), (3, 11, 2, day(20)), (4, 11, 1, day(60))]
    save("condition_occurrence", [(*c, None, 0, None, None) for c in conditions],
         "condition_occurrence_id bigint, person_id bigint, condition_concept_id bigint, condition_start_date date, condition_end_date date,"
         " condition_type_concept_id bigint, visit_occurrence_id bigint, condition_source_value string")
    drugs = [(1, 10, 9, day(5), day(12), None), (2, 10, 9, day(30), None, 10), (3, 10, 9, day(100), None, None), (4, 11, 9, day(59), day(1), 7)]
    save("drug_exposure", [(*d, None, None, None) for d in drugs],
         "drug_exposure_id bigint, person_id bigint, drug_concept_id bigint, drug_exposure_start_date date, drug_exposure_end_date date,"
         " days_supply int, quantity double, route_concept_id bigint, sig string")
    return str(tmp_path)


def build(spark, location, tmp_path, **definitions):
    folder = tmp_path / "library"
    folder.mkdir()
    for number, content in definitions.items():
        (folder / f"{number[1:]}.json").write_text(content if isinstance(content, str) else json.dumps(content))
    table = str(tmp_path / "cohort")
    library, counts = build_library(Cdm(spark, location), read_definition_folder(spark, str(folder)), table)
    rows = {}
    for r in read_cohorts(spark, table).collect():
        rows.setdefault(r[0], []).append((r[1], (r[2] - DAY).days, (r[3] - DAY).days))
    return library, {r[0]: r[1] for r in counts.collect()}, {k: sorted(v) for k, v in rows.items()}


def test_end_strategies(spark, clinic, tmp_path):
    drug = {"id": 1, "name": "drug", "expression": {"items": [{"concept": {"CONCEPT_ID": 9}}]}}
    era = definition(EndStrategy={"CustomEra": {"DrugCodesetId": 1, "GapDays": 18, "Offset": 3}})
    era["ConceptSets"] = [*era["ConceptSets"], drug]
    _, counts, rows = build(
        spark, clinic, tmp_path,
        c1=definition(EndStrategy={"DateOffset": {"DateField": "StartDate", "Offset": 90}}),
        c2=definition(EndStrategy={"DateOffset": {"DateField": "StartDate", "Offset": 140}}),
        c3=era,
    )
    assert rows[1] == [(10, 10, 100), (10, 150, 200), (11, 60, 150)]  # never past the end of observation
    assert rows[2] == [(10, 10, 200), (11, 60, 200)]  # spans that share a day merge
    # Days 5-12 and 30-40 are one era (gap 18); day 150 lies in none; an end before the start counts as the start.
    assert rows[3] == [(10, 10, 43), (10, 150, 200), (11, 60, 400)]
    assert counts == {1: 3, 2: 2, 3: 3}


def test_an_era_holds_its_first_and_last_day(spark):
    eras = spark.createDataFrame([(1, day(5), day(9)), (1, day(20), day(20))], "person_id bigint, era_start date, era_end date")
    asks = [4, 5, 9, 10, 20, 21]
    entries = spark.createDataFrame([(1, day(n), day(0), day(99)) for n in asks], "person_id bigint, event_date date, period_start date, period_end date")
    ends = {(r[1] - DAY).days: (r[2] - DAY).days for r in C.drug_era_exit(entries, eras, 2).collect()}
    assert ends == {4: 99, 5: 11, 9: 11, 10: 99, 20: 22, 21: 99}


def test_exclusions_and_first_occurrences(spark, clinic, tmp_path):
    without = definition()
    without["ConceptSets"] = [{"id": 0, "expression": {"items": [
        {"concept": {"CONCEPT_ID": 1}, "includeDescendants": True}, {"concept": {"CONCEPT_ID": 2}, "includeDescendants": True, "isExcluded": True}]}}]
    first = definition()
    first["PrimaryCriteria"] = {"CriteriaList": [{"ConditionOccurrence": {"CodesetId": 0, "First": True}}], "PrimaryCriteriaLimit": {"Type": "All"}}
    _, _, rows = build(spark, clinic, tmp_path, c1=without, c2=first)
    assert rows[1] == [(10, 10, 200), (11, 60, 400)]
    # Person 11's first condition ever lies before observation, so there is no entry.
    assert rows[2] == [(10, 10, 200)]


def test_files_that_cannot_be_built_are_named_and_the_others_built(spark, clinic, tmp_path):
    nobody = definition()
    nobody["ConceptSets"] = [{"id": 0, "expression": {"items": [{"concept": {"CONCEPT_ID": 77}}]}}]
    library, counts, rows = build(
        spark, clinic, tmp_path, c1=definition(), c2="<html>503</html>", c3=definition(AdditionalCriteria={"Type": "ALL"}),
        c4=nobody, c5=definition(EndStrategy={"DateOffset": {"DateField": "EndDate", "Offset": 1}}),
    )
    assert counts == {1: 2, 4: 0} and set(rows) == {1}
    assert set(library.rejected) == {"2.json", "3.json", "5.json"}
    assert "AdditionalCriteria" in library.rejected["3.json"] and "DateField" in library.rejected["5.json"]


def test_end_strategy_job_matches_the_library_statement(spark):
    location = sf_dir("0.01")
    _, expected = rows_of_duck(duck(location), reference_sql("cohort_library_build"))
    expected = [r for r in expected if r[0] in cohort_library.END_STRATEGY_COHORTS]
    assert expected and sorted(rows_of_spark(cohort_library.cohort_end_strategy(spark, location))) == sorted(expected)


def test_repeated_numbers_are_rejected(spark):
    files = spark.createDataFrame([("a/7.json", json.dumps(definition())), ("b/7.json", json.dumps(definition()))], "path string, content string")
    assert list(parse_library(files.withColumn("modified_at", F.current_timestamp())).rejected) == ["b/7.json"]
