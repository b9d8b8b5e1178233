"""Features, labels, preprocessing and ranking on small hand-built tables."""

from __future__ import annotations

import datetime as dt
import random

from orrery.functions.ranking import exact_split, rounded_share, running_totals
from orrery.operators import features as X
from orrery.operators import prep as P

D = dt.date


def cohort_of(spark, rows):
    return spark.createDataFrame(
        [(1, s, d) for s, d in rows], "cohort_definition_id int, subject_id bigint, cohort_start_date date"
    )


def hierarchy(spark):
    # ancestors: 10 has {10, 20, 30}, 11 has {11, 20}, 12 has none
    pairs = [(10, 10), (20, 10), (30, 10), (11, 11), (20, 11)]
    return X.Hierarchy(spark.createDataFrame(pairs, "ancestor_concept_id bigint, descendant_concept_id bigint"))


def drug_rows(spark):
    rows = [
        (1, 10, D(2019, 6, 30), 7, 1.0, 4),
        (1, 10, D(2019, 7, 1), 30, 2.0, 3),
        (1, 12, D(2020, 1, 1), 9, 4.0, 9),
        (1, 11, D(2020, 6, 30), 5, None, None),
        (1, 10, D(2020, 7, 1), 3, 8.0, 8),
    ]
    return spark.createDataFrame(
        rows,
        "person_id bigint, drug_concept_id bigint, drug_exposure_start_date date, days_supply int, quantity double, route_concept_id bigint",
    )


def test_drug_features_fan_out_and_not(spark):
    cohort = cohort_of(spark, [(1, D(2020, 6, 30))])
    fan = X.drug_features(cohort, drug_rows(spark), hierarchy(spark)).collect()[0]
    assert (fan.drug_count, fan.total_days_supply, fan.total_quantity, fan.max_common_route) == (4, 100, 6.0, 3)
    once = X.drug_features(cohort, drug_rows(spark), hierarchy(spark), fan_out=False).collect()[0]
    assert (once.drug_count, once.total_days_supply, once.total_quantity) == (4, 35, 2.0)


def test_labels_ever_and_at_risk(spark):
    outcomes = [D(2020, 1, 1), D(2020, 6, 30), D(2021, 6, 30), D(2021, 7, 1), None]
    cohort = cohort_of(spark, [(i, D(2020, 6, 30)) for i in range(5)])
    outcome = spark.createDataFrame(
        [(i, d) for i, d in enumerate(outcomes) if d is not None], "subject_id bigint, cohort_start_date date"
    )
    ever = {r.subject_id: r.outcome for r in X.label_ever(cohort, outcome).collect()}
    risk = {r.subject_id: r.outcome for r in X.label_at_risk(cohort, outcome).collect()}
    assert [ever[i] for i in range(5)] == [1, 1, 1, 1, 0]
    assert [risk[i] for i in range(5)] == [0, 1, 1, 0, 0]


def test_feature_matrix_keeps_subjects_missing_from_blocks(spark):
    a = spark.createDataFrame([(1, 1, D(2020, 1, 1), 5)], "cohort_definition_id int, subject_id bigint, cohort_start_date date, x bigint")
    b = spark.createDataFrame([(1, 2, D(2020, 1, 1), 7.0)], "cohort_definition_id int, subject_id bigint, cohort_start_date date, y double")
    got = sorted(X.feature_matrix([a, b], X.KEYS + ["x", "y"]).select("subject_id", "x", "y").collect())
    assert [tuple(r) for r in got] == [(1, 5, None), (2, None, 7.0)]


def test_impute_one_hot_levels_sort_as_text(spark):
    df = spark.createDataFrame([(1, 8527), (2, None), (3, 38003600)], "subject_id bigint, race_concept_id bigint")
    out = P.one_hot(P.impute(df), ["race_concept_id"])
    assert out.columns == ["subject_id", "race_concept_id_0", "race_concept_id_38003600", "race_concept_id_8527"]
    assert [tuple(r) for r in out.orderBy("subject_id").collect()] == [(1, 0.0, 0.0, 1.0), (2, 1.0, 0.0, 0.0), (3, 0.0, 1.0, 0.0)]


def test_standardize_leaves_constant_columns(spark):
    df = spark.createDataFrame([(1, None, 5), (2, 2, 5), (3, 4, 5)], "subject_id bigint, a bigint, b bigint")
    out = P.standardize(P.impute(df), ["a", "b"]).orderBy("subject_id").collect()
    assert [r.a for r in out] == [-1.0, 0.0, 1.0]
    assert [r.b for r in out] == [5.0, 5.0, 5.0]
    single = P.standardize(spark.createDataFrame([(1, 3)], "subject_id bigint, a bigint"), ["a"]).collect()
    assert single[0].a == 3.0


def test_profile_exact_and_approximate_median(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (4,), (None,)], "v bigint")
    row = P.feature_profile(df).collect()[0]
    assert (row.variable, row.mean, row.min, row.median, row.max, row.nmissing, row.eltype) == ("v", 2.5, 1.0, 2.5, 4.0, 1, "bigint")
    values = [random.Random(7).randint(0, 50) for _ in range(401)]
    big = spark.createDataFrame([(v,) for v in values], "v bigint")
    exact = sorted(values)[200]
    assert P.feature_profile(big).collect()[0].median == float(exact)
    approx = P.feature_profile(big, approx=True).collect()[0].median
    rank_lo = sum(1 for v in values if v < approx)
    rank_hi = sum(1 for v in values if v <= approx)
    assert rank_lo - 0.01 * 401 <= 200.5 <= rank_hi + 0.01 * 401
    empty = P.feature_profile(spark.createDataFrame([(None,), (None,)], "v double")).collect()[0]
    assert (empty.mean, empty.median, empty.nmissing) == (None, None, 2)


def test_exact_split_sizes_and_reproducibility(spark):
    assert rounded_share(269_607, 0.8) == 215_686
    df = spark.range(0, 269_607).withColumnRenamed("id", "subject_id")
    split = exact_split(df, "subject_id", 0.8, seed=3)
    counts = {r.split: r["count"] for r in split.groupBy("split").count().collect()}
    assert counts == {"train": 215_686, "test": 53_921}
    small = spark.range(0, 1001).withColumnRenamed("id", "subject_id")
    a = {r.subject_id for r in exact_split(small, "subject_id", 0.8, 11).filter("split = 'train'").collect()}
    b = {r.subject_id for r in exact_split(small.repartition(7), "subject_id", 0.8, 11).filter("split = 'train'").collect()}
    c = {r.subject_id for r in exact_split(small, "subject_id", 0.8, 12).filter("split = 'train'").collect()}
    assert a == b and len(a) == 801 and a != c


def test_running_totals_match_cumulative_sums(spark):
    rng = random.Random(5)
    rows = [(float(i), rng.randint(0, 9), "g" + str(i % 3)) for i in range(300)]
    df = spark.createDataFrame(rows, "x double, n bigint, g string")
    got = {(r.g, r.x): r.n_cum for r in running_totals(df, "x", ["n"], group_col="g", buckets=8).collect()}
    for g in ("g0", "g1", "g2"):
        acc = 0
        for x, n, gg in sorted(rows):
            if gg == g:
                acc += n
                assert got[(g, x)] == acc


def test_hot_person_salting_gives_the_same_matrix(spark):
    from conftest import sf_dir
    from helpers import rows_of_spark, sort_key
    from orrery.functions.skew import hot_keys
    from orrery.jobs.common import target_cohort
    from orrery.plans.prediction import extract_features
    from orrery.sources.cdm import Cdm

    loc = sf_dir("0.01")
    cdm = Cdm(spark, loc)
    hot = hot_keys({"c": cdm.table("condition_occurrence")}, "person_id", 20)["c"]
    assert hot and all(n >= 2 for n in hot.values())  # the budget of 20 rows makes some persons hot
    target = target_cohort(spark, loc)
    plain = rows_of_spark(extract_features(cdm, target))
    salted = rows_of_spark(extract_features(cdm, target, hot_rows=20))
    # double sums may differ in the last bits with the summation order; values are compared to 6 digits
    assert sorted(plain, key=sort_key) == sorted(salted, key=sort_key)
