"""The shipped study's settings and shared steps of the clinical jobs."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from orrery.plans.cohort_build import build_cohort
from orrery.session import materialize as write_and_read
from orrery.session import work_path
from orrery.sources.cdm import Cdm
from orrery.sources.study_files import read_study_files

TARGET_DEFINITION = "definitions/target_pressure.json"
OUTCOME_DEFINITION = "definitions/outcome_airway_infection.json"
PRIOR_DRUG_DEFINITION = "definitions/target_with_prior_drug.json"
CENSORED_DEFINITION = "definitions/target_censored_by_infection.json"
MULTI_DOMAIN_DEFINITION = "definitions/multi_domain_entry.json"
TARGET_ID, OUTCOME_ID, PRIOR_DRUG_ID, CENSORED_ID, MULTI_DOMAIN_ID = 1, 2, 3, 4, 5
LOOKBACK_DAYS = 365
# The concept right above the drug classes that treatment pathways tell apart.
DRUG_CLASSES_ROOT = 5000000
REF_YEAR = 2025
SEED = 42


def location_key(location: str) -> str:
    return hashlib.sha1(location.rstrip("/").encode()).hexdigest()[:12]


def cohort_table_path(spark: SparkSession, location: str) -> str:
    """The shared cohort table of a data location."""
    return work_path(spark, "cohort", location_key(location))


def output_path(spark: SparkSession, location: str, name: str) -> str:
    return work_path(spark, "output", location_key(location), name)


def context(spark: SparkSession, location: str) -> tuple[Cdm, DataFrame]:
    return Cdm(spark, location), read_study_files(spark, location)


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` to the shared folder and read it back: computed once, lineage cut."""
    return write_and_read(df, name)


def built_cohort(spark: SparkSession, location: str, definition: str, cohort_id: int) -> DataFrame:
    cdm, files = context(spark, location)
    return materialize(build_cohort(cdm, files, definition, cohort_id))


def target_cohort(spark: SparkSession, location: str) -> DataFrame:
    return built_cohort(spark, location, TARGET_DEFINITION, TARGET_ID)


def outcome_cohort(spark: SparkSession, location: str) -> DataFrame:
    return built_cohort(spark, location, OUTCOME_DEFINITION, OUTCOME_ID)
