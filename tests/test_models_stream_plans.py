"""Models on planted signal and on noise, exact AUC and ROC, streaming, and plan shapes."""

from __future__ import annotations

import os
import random
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import sf_dir
from orrery.jobs import clinical
from orrery.operators import models as M


def planted(spark, n=400, seed=1, signal=True):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        x1, x2 = rng.gauss(0, 1), rng.gauss(0, 1)
        y = int((x1 + 0.3 * rng.gauss(0, 1)) > 0) if signal else int(rng.random() < 0.5)
        rows.append((i, x1, x2, y))
    return spark.createDataFrame(rows, "subject_id bigint, x1 double, x2 double, outcome int")


@pytest.mark.parametrize(
    "make", [lambda: M.logistic_l1(), lambda: M.random_forest(seed=3), lambda: M.gradient_boosting(seed=3)]
)
def test_models_find_planted_signal(spark, make):
    train, test = planted(spark, seed=1), planted(spark, seed=2)
    model = M.fit(train, make(), "outcome", ["subject_id"])
    scores = M.score(model, test, ["subject_id", "outcome"])
    assert scores.filter((F.col("risk") < 0) | (F.col("risk") > 1)).count() == 0
    assert M.roc_auc(scores, "risk", "outcome") > 0.85


def test_lasso_on_noise_gives_equal_risks(spark):
    model = M.fit(planted(spark, signal=False), M.logistic_l1(), "outcome", ["subject_id"])
    risks = {round(r.risk, 9) for r in M.score(model, planted(spark, seed=5, signal=False), ["subject_id"]).collect()}
    assert len(risks) == 1


def test_auc_example_and_brute_force(spark):
    df = spark.createDataFrame([(0.9, 1), (0.5, 1), (0.5, 0), (0.1, 0)], "risk double, outcome int")
    assert M.roc_auc(df) == pytest.approx(0.875)
    rng = random.Random(9)
    rows = [(float(rng.randint(0, 30)), rng.randint(0, 1)) for _ in range(500)]
    big = spark.createDataFrame(rows, "risk double, outcome int")
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    brute = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    assert M.roc_auc(big) == pytest.approx(brute)
    curve = sorted((r.threshold, r.fpr, r.tpr) for r in M.roc_curve(big).collect())
    for t, fpr, tpr in curve:
        assert tpr == pytest.approx(sum(s >= t for s in pos) / len(pos))
        assert fpr == pytest.approx(sum(s >= t for s in neg) / len(neg))
    pts = [(1.0, 1.0)] + [(f, t) for _, f, t in curve] + [(0.0, 0.0)]
    trapezoid = sum((x1 - x2) * (y1 + y2) / 2 for (x1, y1), (x2, y2) in zip(pts, pts[1:]))
    assert trapezoid == pytest.approx(brute)
    one_class = spark.createDataFrame([(0.3, 1), (0.4, 1)], "risk double, outcome int")
    assert M.roc_auc(one_class) is None


def test_stream_job_starts_afresh_on_rewritten_records(spark, tmp_path):
    stored, loc = sf_dir("0.001"), str(tmp_path)
    for name in ("observation_period", "concept_ancestor", "study_files"):
        shutil.copy(f"{stored}/{name}.parquet", tmp_path)
    conditions = pq.read_table(f"{stored}/condition_occurrence.parquet")
    for part in (conditions.slice(0, conditions.num_rows // 2), conditions):
        pq.write_table(part, tmp_path / "condition_occurrence.parquet")
        streamed = sorted(map(tuple, clinical.cohort_entry_stream(spark, loc).collect()))
        expected = clinical.cohort_build(spark, loc).where("cohort_definition_id = 1")
        assert streamed and streamed == sorted(map(tuple, expected.collect()))


def test_stream_matches_batch_and_resumes(spark):
    loc = sf_dir("0.01")
    from orrery.session import work_path
    from orrery.sources.cohort_table import read_cohorts
    from orrery.streaming.cohort_stream import start_cohort_stream

    src = tempfile.mkdtemp(prefix="orrery-stream-src-")
    conditions = spark.read.parquet(f"{loc}/condition_occurrence.parquet")
    n = conditions.count()
    # arrival batches in stored order, the late tail last
    indexed = conditions.withColumn("_i", F.monotonically_increasing_id())
    ordered = indexed.withColumn("_part", (F.row_number().over(Window.orderBy("_i")) * 6 / (n + 1)).cast("int"))
    parts = [ordered.filter(F.col("_part") == k).drop("_i", "_part") for k in range(6)]
    table = work_path(spark, "test-stream-cohort")
    ckpt = work_path(spark, "test-stream-progress")
    for k in range(3):
        parts[k].coalesce(1).write.parquet(os.path.join(src, f"part{k}"))
    glob = os.path.join(src, "part*")
    start_cohort_stream(spark, loc, "definitions/target_pressure.json", 1, table, ckpt, source=glob, max_files_per_trigger=1).awaitTermination()
    for k in range(3, 6):
        parts[k].coalesce(1).write.parquet(os.path.join(src, f"part{k}"))
    parts[5].coalesce(1).write.parquet(os.path.join(src, "part6"))  # a repeated delivery
    start_cohort_stream(spark, loc, "definitions/target_pressure.json", 1, table, ckpt, source=glob, max_files_per_trigger=2).awaitTermination()
    streamed = read_cohorts(spark, table).filter("cohort_definition_id = 1")
    batch = clinical.cohort_build(spark, loc).filter("cohort_definition_id = 1")
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_plans_have_no_cross_join_or_python(spark):
    loc = sf_dir("0.01")
    plan = _plan(clinical.feature_matrix(spark, loc))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan
    scan = spark.read.parquet(f"{loc}/drug_exposure.parquet")
    assert "sig" not in _plan(clinical.drug_features(spark, loc))  # unused wide text column is pruned
    assert scan.count() > 0


def test_cohort_selection_prunes_partitions_and_builds_have_no_cross_join(spark):
    loc = sf_dir("0.01")
    from orrery.jobs import census
    from orrery.sources.cohort_table import read_cohorts, select_cohort, write_cohort

    path = os.path.join(tempfile.mkdtemp(), "cohort")
    cohorts = clinical.cohort_build(spark, loc)
    write_cohort(cohorts, path, [1, 2])
    selected = select_cohort(read_cohorts(spark, path), 1)
    plan = _plan(selected)
    assert "PartitionFilters: [isnotnull(cohort_definition_id" in plan and "(cohort_definition_id" in plan
    assert selected.count() == cohorts.filter("cohort_definition_id = 1").count()
    for df in (cohorts, clinical.multi_domain_cohort(spark, loc), census.minmax_normalize(spark, loc)):
        text = _plan(df)
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_one_class_training_rows_still_give_two_class_scores(spark):
    rows = spark.createDataFrame([(i, float(i), 0) for i in range(12)], "subject_id bigint, x double, outcome int")
    model = M.fit(rows, M.random_forest(trees=5, depth=2, seed=1), "outcome", ["subject_id"])
    risks = [r.risk for r in M.score(model, rows, ["subject_id"]).collect()]
    assert len(risks) == 12 and all(r == 0.0 for r in risks)
