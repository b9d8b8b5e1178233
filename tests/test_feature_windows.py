"""Features over several windows against the features of each window by itself."""

from __future__ import annotations

from conftest import sf_dir
from helpers import normalize
from pyspark.sql import functions as F

from orrery.jobs import clinical
from orrery.jobs import common as S
from orrery.operators import features as X
from orrery.operators.feature_windows import windowed_features
from orrery.plans.prediction import extract_features
from orrery.sources.cdm import Cdm

COLUMNS = [*X.FEATURE_COLUMNS, "visit_count"]


def test_each_window_equals_its_own_extraction(spark):
    location = sf_dir("0.001")
    cdm, target = Cdm(spark, location), S.target_cohort(spark, location)
    rows = clinical.feature_matrix_time_windows(spark, location).collect()
    for days in (30, 180, 365):
        visits = X.visit_features(target, cdm.table("visit_occurrence"), days)
        alone = extract_features(cdm, target, days, S.REF_YEAR).join(visits, X.KEYS, "left")
        want = {r.subject_id: normalize(tuple(r)) for r in alone.select(*COLUMNS).collect()}
        got = {r.subject_id: normalize(tuple(r[c] for c in COLUMNS)) for r in rows if r.window_days == days}
        assert got == want


def test_entries_without_events_and_chosen_domains(spark):
    cdm = Cdm(spark, sf_dir("0.001"))
    cohort = S.target_cohort(spark, sf_dir("0.001"))
    early = cohort.limit(5).withColumn("cohort_start_date", F.to_date(F.lit("1990-01-01")))
    found = windowed_features(cdm, early, (10, 20), ("visit", "drug"), hot_rows=50)
    assert "visit_count" in found.columns and "condition_count" not in found.columns
    rows = found.collect()
    assert len(rows) == 10 and all(r.visit_count is None and r.drug_count is None for r in rows)


def test_persons_with_many_events_are_split_alike(spark):
    cdm, cohort = Cdm(spark, sf_dir("0.001")), S.target_cohort(spark, sf_dir("0.001"))
    whole, split = (windowed_features(cdm, cohort, (90, 365), ref_year=2025, hot_rows=n) for n in (10**9, 20))
    key = lambda df: sorted(str(normalize(tuple(r))) for r in df.select(*X.KEYS, "window_days", *COLUMNS[1:]).collect())
    assert key(whole) == key(split)
