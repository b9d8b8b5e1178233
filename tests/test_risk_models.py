"""Stored models, later patients, tuning and the whole study.  The feature rows are made up for the tests."""

from __future__ import annotations

import random
from datetime import date, timedelta

import pytest
from conftest import sf_dir
from pyspark.sql import functions as F
from test_models_stream_plans import planted

from orrery.jobs import common as S
from orrery.operators import features as X
from orrery.operators import models as M
from orrery.operators.prep import Preparation
from orrery.plans import prediction
from orrery.plans.risk_model import RiskModel, current_risks, validate_over_time
from orrery.sources.cdm import Cdm


def feature_rows(spark, n=300, seed=0):
    """Subjects whose outcome follows their number of conditions, from 2015 to 2024."""
    pick = random.Random(seed)
    rows = []
    for i in range(n):
        conditions = pick.randrange(20)
        values = [pick.choice([1, 2, None]), 5, 6, pick.randrange(20, 80), conditions, None, 3, 1.5, 2, None, 4, pick.randrange(5), 1, None]
        rows.append((1, date(2015, 1, 1) + timedelta(days=12 * i), i, *values, int(conditions + pick.random() * 4 > 12)))
    types = ", ".join(f"{c} {X.FEATURE_TYPES[c]}" for c in X.FEATURE_COLUMNS)
    return spark.createDataFrame(rows, f"cohort_definition_id int, cohort_start_date date, {types}, outcome int")


def test_a_stored_model_scores_as_the_fitted_one_without_a_fit(spark, tmp_path, monkeypatch):
    rows = feature_rows(spark)
    fitted = RiskModel.fit(rows, M.random_forest(trees=5, depth=3))
    fitted.save(spark, str(tmp_path / "model"))
    want = sorted(fitted.risks(rows).collect())
    monkeypatch.setattr(M, "fit", lambda *a, **k: pytest.fail("a stored model needs no fit"))
    stored = RiskModel.load(spark, str(tmp_path / "model"))
    assert stored.preparation == fitted.preparation
    assert sorted(stored.risks(rows).collect()) == want


def test_levels_unseen_in_training_get_no_column(spark):
    rows = feature_rows(spark, 40)
    other = rows.withColumn("gender_concept_id", F.lit(99).cast("bigint"))
    rows, other = (r.drop("cohort_definition_id", "cohort_start_date") for r in (rows, other))
    preparation = Preparation.fit(rows.drop("subject_id", "outcome"))
    assert preparation.apply(other).columns == preparation.apply(rows).columns
    assert not any(c.endswith("_99") for c in preparation.apply(other).columns)


def test_later_rows_don_t_change_the_fit(spark):
    rows = feature_rows(spark)
    late = F.col("cohort_start_date") >= "2021-01-01"
    changed = rows.withColumn("age", F.when(late, 5000).otherwise(F.col("age"))).withColumn("outcome", F.when(late, 0).otherwise(F.col("outcome")))
    fits = [Preparation.fit(r.filter(~late).select(*X.FEATURE_COLUMNS[1:])) for r in (rows, changed)]
    assert fits[0] == fits[1]
    models = {"forest": M.random_forest(trees=10, depth=4), "lasso": M.logistic_l1()}
    found = {r.model: r for r in validate_over_time(rows, "2021-01-01", models).collect()}
    for row in found.values():
        assert row.n_train + row.n_test == 300 and row.auc > 0.9
        assert abs(row.expected_outcomes - row.n_test_outcomes) < 0.35 * row.n_test_outcomes
    one_class = validate_over_time(changed, "2021-01-01", {"lasso": M.logistic_l1()}).first()
    assert one_class.auc is None and one_class.n_test_outcomes == 0
    nothing = validate_over_time(rows, "2000-01-01", {"lasso": M.logistic_l1()}).first()
    assert (nothing.n_train, nothing.expected_outcomes, nothing.auc) == (0, None, None)


def test_current_risks_rank_present_subjects_by_their_past(spark):
    location = sf_dir("0.001")
    cdm, target = Cdm(spark, location), S.target_cohort(spark, location)
    model = RiskModel.fit(feature_rows(spark), M.random_forest(trees=5, depth=3))
    day = date(2020, 1, 1)
    rows = current_risks(cdm, target, model, str(day)).collect()
    assert {r.subject_id for r in rows} == {r.subject_id for r in target.collect() if r.cohort_start_date <= day <= r.cohort_end_date}
    assert all(r.risk_rank == 1 + sum(other.risk > r.risk for other in rows) for r in rows)


def test_models_don_t_depend_on_partitions(spark):
    train, test = planted(spark, seed=1), planted(spark, seed=2)
    risks = []
    for n in (1, 7):
        model = M.fit(train.repartition(n), M.random_forest(trees=8, depth=4, seed=3), "outcome", ["subject_id"])
        risks.append(sorted(M.score(model, test, ["subject_id"]).collect()))
    assert risks[0] == risks[1]


def test_tuning_finds_the_better_setting(spark):
    found = M.tune(planted(spark), M.logistic_l1(), {"regParam": [0.01, 5.0]}, "outcome", ["subject_id"])
    by_setting = {setting["regParam"]: auc for setting, auc in found}
    assert by_setting[0.01] > 0.9 > 0.6 > by_setting[5.0]


def test_the_study_gives_the_same_results_on_other_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(M, "study_models", lambda seed: {"lasso": M.logistic_l1(), "forest": M.random_forest(trees=5, depth=3, seed=seed)})
    before, results = spark.conf.get("spark.sql.shuffle.partitions"), []
    for n in ("3", "8"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        out = tmp_path / n
        settings = prediction.StudySettings(sf_dir("0.01"), str(out / "study"), str(out / "cohort"))
        results.append({r.model: r.auc for r in prediction.run_study(spark, settings).collect()})
        assert {p.name for p in (out / "study").iterdir()} == {"plp_features", "plp_final", "train", "test"}
    spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1] and set(results[0]) == {"lasso", "forest"}
