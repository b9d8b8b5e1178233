"""Jobs over downloaded cohort definitions (``definition_library``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orrery.jobs import common as S
from orrery.plans.cohort_build import build_parsed
from orrery.plans.cohort_library import build_library, parse_library
from orrery.sources.cdm import Cdm
from orrery.sources.cohort_table import read_cohorts
from orrery.sources.study_files import read_study_files

# A cohort that ends 90 days after entry, and one that ends with the use of a drug.
END_STRATEGY_COHORTS = (1793001, 1793002)


def cohort_library_build(spark: SparkSession, location: str) -> DataFrame:
    """Every definition of the library that can be built, stored in the shared cohort table."""
    files = read_study_files(spark, location, "definition_library")
    table = S.cohort_table_path(spark, location)
    library, counts = build_library(Cdm(spark, location), files, table)
    counts.orderBy("cohort_definition_id").show(len(library.cohort_ids), truncate=False)
    return read_cohorts(spark, table).filter(F.col("cohort_definition_id").isin(library.cohort_ids))


def cohort_end_strategy(spark: SparkSession, location: str) -> DataFrame:
    """Cohorts whose definitions end membership after a fixed time or with continuous use of a drug."""
    files = read_study_files(spark, location, "definition_library")
    wanted = [d for d in parse_library(files).definitions if d[1] in END_STRATEGY_COHORTS]
    return build_parsed(Cdm(spark, location), files, wanted)
