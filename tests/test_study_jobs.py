"""Study jobs without a SQL statement: split sizes, assembled rows, scores and model quality."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import sf_dir
from orrery.functions.ranking import rounded_share
from orrery.jobs import modeling
from orrery.operators import models as M


def test_preprocessed_rows_and_exact_split(spark):
    df = modeling.preprocess_features(spark, sf_dir("0.01"))
    n = df.count()
    counts = {r.split: r["count"] for r in df.groupBy("split").count().collect()}
    assert counts["train"] == rounded_share(n, 0.8) and counts["test"] == n - counts["train"]
    assert df.columns[:11] == [
        "subject_id", "age", "condition_count", "drug_count", "total_days_supply", "max_common_route",
        "max_measurement_value", "max_common_unit", "procedure_count", "observation_count", "outcome",
    ]
    assert df.columns[-1] == "split"
    assert all(t == "double" for c, t in df.dtypes if c not in ("subject_id", "outcome", "split"))
    nulls = df.select([F.count_if(F.col(c).isNull()).alias(c) for c in df.columns]).collect()[0]
    assert sum(nulls) == 0
    again = {r.subject_id: r.split for r in modeling.train_test_split(spark, sf_dir("0.01")).collect()}
    assert again == {r.subject_id: r.split for r in df.select("subject_id", "split").collect()}


def test_assembled_features_follow_column_order(spark):
    loc = sf_dir("0.01")
    arrays = modeling.assemble_features(spark, loc)
    cast = modeling.cast_features(spark, loc)
    feature_cols = [c for c in cast.columns if c not in ("subject_id", "outcome")]
    row = cast.orderBy("subject_id").first()
    arr = arrays.filter(F.col("subject_id") == row.subject_id).first()
    assert arr.label == float(row.outcome)
    assert arr.features == [row[c] for c in feature_cols]


def test_risk_scores_are_probabilities_and_fit_train_rows(spark):
    scores = modeling.risk_scores(spark, sf_dir("0.01")).cache()
    assert scores.filter((F.col("risk") < 0) | (F.col("risk") > 1)).count() == 0
    train = M.roc_auc(scores.filter("split = 'train'"), "risk", "outcome")
    test = M.roc_auc(scores.filter("split = 'test'"), "risk", "outcome")
    assert train >= test - 0.05


@pytest.mark.parametrize("scale", ["0.1"])
def test_model_comparison_reaches_expected_auc(spark, scale):
    got = {r.model: r.auc for r in modeling.model_comparison(spark, sf_dir(scale)).collect()}
    assert set(got) == {"logistic_l1", "random_forest", "gradient_boosting"}
    assert got["random_forest"] >= 0.55 and got["gradient_boosting"] >= 0.55 and got["logistic_l1"] >= 0.48
