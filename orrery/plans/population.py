"""Who is in a study and how groups of its subjects differ."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orrery.functions.skew import HOT_KEY_ROWS, hot_keys
from orrery.operators import features as X
from orrery.operators.cohorts import DOMAINS
from orrery.session import materialize
from orrery.sources.cdm import Cdm

HISTORY_DOMAINS = ("ConditionOccurrence", "DrugExposure", "ProcedureOccurrence")


def characterize(cdm: Cdm, labelled: DataFrame, days: int = 365, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """How many subjects with and without the outcome have each concept in their history.

    ``labelled`` has the cohort keys and ``outcome``.  A subject has a concept
    if a record of the ``days`` before entry has it as ancestor.  Records are
    reduced to distinct concepts of a subject before the hierarchy multiplies
    them, and subjects are added up on the map side, so that a concept which
    nearly everybody has is no larger than others when it is shuffled.
    Returns ``(domain, concept_id, n_outcome, n_other, share_outcome,
    share_other, smd)``; a share of an empty group is null.
    """
    labelled = materialize(labelled.select(*X.KEYS, "outcome"), "groups")
    n_outcome, n_all = labelled.agg(F.coalesce(F.sum("outcome"), F.lit(0)), F.count(F.lit(1))).first()
    hierarchy = X.Hierarchy(cdm.table("concept_ancestor"))
    domains = [DOMAINS[name] for name in HISTORY_DOMAINS]
    tables = {d.name: cdm.table(d.table, ["person_id", d.concept_col, d.date_col]) for d in domains}
    hot = hot_keys(tables, "person_id", hot_rows)
    parts = [
        X.lookback(labelled, tables[d.name], d.date_col, days, hot[d.name]).select(F.lit(d.name).alias("domain"), *X.KEYS, F.col(d.concept_col).alias("concept_id"))
        for d in domains
    ]
    pairs = reduce(DataFrame.unionByName, parts).distinct()
    rolled = pairs.join(hierarchy.pairs, F.col("concept_id") == F.col("descendant_concept_id"))
    subjects = rolled.select("domain", *X.KEYS, F.col("ancestor_concept_id").alias("concept_id")).distinct().join(labelled, X.KEYS)
    counts = subjects.groupBy("domain", "concept_id").agg(
        F.count_if(F.col("outcome") == 1).alias("n_outcome"), F.count_if(F.col("outcome") == 0).alias("n_other")
    )
    shares = counts.withColumn("share_outcome", F.try_divide("n_outcome", F.lit(int(n_outcome)))).withColumn(
        "share_other", F.try_divide("n_other", F.lit(int(n_all - n_outcome)))
    )
    p, q = F.col("share_outcome"), F.col("share_other")
    return shares.withColumn("smd", F.try_divide(p - q, F.sqrt((p * (1 - p) + q * (1 - q)) / 2)))


def study_population(
    cdm: Cdm, target: DataFrame, outcome: DataFrame, history_days: int = 365, follow_up_days: int = 365
) -> DataFrame:
    """Every subject of ``target`` with the first rule that excludes them, null if none does.

    ``short_history``: observed for fewer than ``history_days`` before entry.
    ``prior_outcome``: the outcome started before entry.  ``short_follow_up``:
    observed for fewer than ``follow_up_days`` after entry without the
    outcome, so nobody knows whether it came.
    """
    entry, start, end = F.col("cohort_start_date"), F.col("observation_period_start_date"), F.col("observation_period_end_date")
    periods = cdm.table("observation_period")
    holds = (F.col("subject_id") == F.col("person_id")) & entry.between(start, end)
    history = target.join(periods, holds).groupBy(*X.KEYS).agg(F.date_diff(F.max("cohort_start_date"), F.min(start)).alias("days_before"))
    first = outcome.groupBy("subject_id").agg(F.min("cohort_start_date").alias("first_outcome"))
    joined = target.join(history, X.KEYS, "left").join(X.label_at_risk(target, outcome, 0, follow_up_days), X.KEYS).join(first, "subject_id", "left")
    days_after = F.date_diff("cohort_end_date", "cohort_start_date")
    excluded = (
        F.when(F.coalesce("days_before", F.lit(0)) < history_days, "short_history")
        .when(F.col("first_outcome") < entry, "prior_outcome")
        .when((days_after < follow_up_days) & (F.col("outcome") == 0), "short_follow_up")
    )
    return joined.select("subject_id", "cohort_start_date", "days_before", days_after.alias("days_after"), "outcome", excluded.alias("excluded_by"))


def attrition(population: DataFrame) -> DataFrame:
    """``(rule, n_subjects, n_outcomes)`` that remain before any rule and after each one."""
    rules = ["short_history", "prior_outcome", "short_follow_up"]
    steps = F.array(*[F.struct(F.lit(i).alias("step"), F.lit(name).alias("rule")) for i, name in enumerate(["all", *rules])])
    passed = F.coalesce(F.array_position(F.array(*map(F.lit, rules)), F.col("excluded_by")) - 1, F.lit(len(rules)))
    remaining = population.select("outcome", passed.alias("passed"), F.inline(steps)).filter("step <= passed")
    counts = remaining.groupBy("step", "rule").agg(F.count(F.lit(1)).alias("n_subjects"), F.sum("outcome").alias("n_outcomes"))
    return counts.orderBy("step").drop("step")
