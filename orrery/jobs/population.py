"""Jobs that look at a study's data and subjects before a model is fitted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orrery.jobs import common as S
from orrery.operators import features as X
from orrery.operators.quality import quality_report
from orrery.plans import population as plan
from orrery.plans import usage
from orrery.sources.cdm import Cdm


def cdm_quality_report(spark: SparkSession, location: str) -> DataFrame:
    """Records of each event table that a study would miss, double or misdate."""
    return quality_report(Cdm(spark, location))


def outcome_characterization(spark: SparkSession, location: str) -> DataFrame:
    """History of subjects who develop the outcome within a year against that of the others, by concept."""
    target = S.target_cohort(spark, location)
    labelled = X.label_at_risk(target, S.outcome_cohort(spark, location))
    return plan.characterize(Cdm(spark, location), labelled, S.LOOKBACK_DAYS)


def study_population(spark: SparkSession, location: str) -> DataFrame:
    """Target subjects fit for the prediction, and why the others are not; the fit ones are stored as a table."""
    cdm, target, outcome = Cdm(spark, location), S.target_cohort(spark, location), S.outcome_cohort(spark, location)
    population = S.materialize(plan.study_population(cdm, target, outcome), "population")
    plan.attrition(population).show(truncate=False)
    kept = population.filter("excluded_by is null").drop("excluded_by")
    kept.write.mode("overwrite").parquet(S.output_path(spark, location, "study_population"))
    return population


def concept_usage_counts(spark: SparkSession, location: str) -> DataFrame:
    """Records and persons of every concept, alone and with its descendants, for choosing a definition's concepts."""
    return usage.concept_usage(Cdm(spark, location))


def incidence_rates(spark: SparkSession, location: str) -> DataFrame:
    """How often the outcome newly occurs in the target cohort per 1,000 person-years, by gender, age and year."""
    return usage.incidence_rates(Cdm(spark, location), S.target_cohort(spark, location), S.outcome_cohort(spark, location))


def treatment_pathways(spark: SparkSession, location: str) -> DataFrame:
    """Which drug classes follow the target diagnosis, in what order and how soon."""
    return usage.treatment_pathways(Cdm(spark, location), S.target_cohort(spark, location), S.DRUG_CLASSES_ROOT)
