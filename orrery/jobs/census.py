"""Jobs of the census education map."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orrery.jobs.common import location_key
from orrery.operators import census as G
from orrery.plans import census_map as plan
from orrery.session import materialize, work_path
from orrery.sources.cdm import read_table
from orrery.sources.study_files import codebook_variables as variables_of
from orrery.sources.study_files import extract_metadata as metadata_of
from orrery.sources.study_files import read_study_files

EXTRACT = "cx2021"
COUNTRY = "Aurelia"
# Census rounds that are compared, by year.
ROUNDS = {"2011": "cx2011", "2021": "cx2021"}


def _settings(spark: SparkSession, location: str, output: bool = False) -> plan.CensusSettings:
    out = work_path(spark, "census", location_key(location), "map") if output else None
    return plan.CensusSettings(location=location, extract_id=EXTRACT, country=COUNTRY, output=out)


def codebook_variables(spark: SparkSession, location: str) -> DataFrame:
    return variables_of(read_study_files(spark, location))


def extract_metadata(spark: SparkSession, location: str) -> DataFrame:
    return metadata_of(read_study_files(spark, location))


def microdata_scan(spark: SparkSession, location: str) -> DataFrame:
    return plan.records(spark, _settings(spark, location))


def region_code_counts(spark: SparkSession, location: str) -> DataFrame:
    return plan.region_code_counts(spark, _settings(spark, location))


def education_recode(spark: SparkSession, location: str) -> DataFrame:
    return G.recode(region_code_counts(spark, location), plan.CODE)


def drop_unmapped_codes(spark: SparkSession, location: str) -> DataFrame:
    return G.drop_unmapped(education_recode(spark, location))


def region_level_counts(spark: SparkSession, location: str) -> DataFrame:
    return G.sum_by_level(drop_unmapped_codes(spark, location), plan.REGION)


def boundary_filter(spark: SparkSession, location: str) -> DataFrame:
    return G.filter_boundaries(read_table(spark, location, "region_boundaries"), COUNTRY)


def region_key_cast(spark: SparkSession, location: str) -> DataFrame:
    return G.cast_region_key(read_table(spark, location, "region_boundaries"))


def region_boundary_join(spark: SparkSession, location: str) -> DataFrame:
    s = _settings(spark, location)
    counts = materialize(region_level_counts(spark, location), "level-counts")  # small, and read several times below
    return G.join_boundaries(counts, plan.shapes(spark, s), list(s.levels), plan.REGION)


def minmax_normalize(spark: SparkSession, location: str) -> DataFrame:
    return G.minmax(region_boundary_join(spark, location)).select("level", "region_code", "count", "norm")


def census_indicator_map(spark: SparkSession, location: str) -> DataFrame:
    """The education map table of the country, written to the working folder."""
    return plan.indicator_map(spark, _settings(spark, location, output=True))


def choropleth_layer(spark: SparkSession, location: str) -> DataFrame:
    """Fill colours per level and region plus the base panel, written as a layer table."""
    s = _settings(spark, location)
    layer = G.choropleth_layer(plan.indicator_map(spark, s), plan.shapes(spark, s))
    out = work_path(spark, "census", location_key(location), "layer")
    layer.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def census_level_counts_by_extract(spark: SparkSession, location: str) -> DataFrame:
    return plan.level_counts_by_extract(spark, location, G.EDUCATION_LEVELS)


def census_level_shares(spark: SparkSession, location: str) -> DataFrame:
    """Share of each education level among all records of a region, so regions of any size compare."""
    return G.level_shares(region_code_counts(spark, location), G.EDUCATION_LEVELS, plan.REGION, plan.CODE)


def census_indicator_change(spark: SparkSession, location: str) -> DataFrame:
    """How each region's education levels shifted between two census rounds, weighted to the population."""
    rounds = {year: plan.CensusSettings(location=location, extract_id=extract, country=COUNTRY) for year, extract in ROUNDS.items()}
    return G.level_share_change({year: plan.records(spark, s) for year, s in rounds.items()})


def regional_risk_ranking(spark: SparkSession, location: str) -> DataFrame:
    """The country's regions ranked by low education, unemployment and low wages."""
    boundaries = read_table(spark, location, "region_boundaries")
    regions = G.cast_region_key(boundaries.where(boundaries["CNTRY_NAME"] == COUNTRY))
    return G.rank_regions(plan.records(spark, _settings(spark, location)), regions)
