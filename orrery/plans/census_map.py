"""Census education map, end to end.

Records of one extract are cut by the layout in its codebook, counted per
region and education code, recoded to levels, summed per level, matched to
the country's region shapes, scaled 0-1 per level and written as a map
table.  The inputs are tables of a data location, or the files that a user
downloads: an XML codebook, a file of fixed-width records and a shapefile.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql.utils import AnalysisException

from orrery.operators import census as G
from orrery.session import materialize
from orrery.sources.cdm import read_table
from orrery.sources.microdata import cut_by_extract, cut_records, read_microdata
from orrery.sources.shapefile import read_boundaries
from orrery.sources.study_files import codebook_layout, codebook_variables, read_codebook_file, read_study_files

REGION = "ENUTS2_2013"
CODE = "EDUCPL"


@dataclass(frozen=True)
class CensusSettings:
    """Where the codebooks, records and boundaries live, and what to map."""

    location: str
    extract_id: str = "cx2021"
    country: str = "Aurelia"
    output: str | None = None
    records_table: str = "census_lines"
    boundaries_table: str = "region_boundaries"
    mapping: tuple = tuple((k, tuple(v)) for k, v in G.EDUCATION_LEVELS.items())

    @property
    def levels(self) -> dict[str, list[int]]:
        return {k: list(v) for k, v in self.mapping}


@dataclass(frozen=True)
class CensusFiles:
    """The three files behind a map, the country to map and the folder that receives the map table."""

    codebook: str
    records: str
    boundaries: str
    country: str
    output: str
    mapping: tuple = tuple((k, tuple(v)) for k, v in G.EDUCATION_LEVELS.items())


def records(spark: SparkSession, s: CensusSettings) -> DataFrame:
    """The extract's records cut into typed columns by its codebook."""
    study_files = read_study_files(spark, s.location)
    layout = codebook_layout(study_files, s.extract_id)
    lines = read_table(spark, s.location, s.records_table)
    return read_microdata(lines, layout, s.extract_id)


def region_code_counts(spark: SparkSession, s: CensusSettings) -> DataFrame:
    return G.count_by(records(spark, s).select(REGION, CODE), REGION, CODE)


def region_level_counts(counts: DataFrame, mapping: dict[str, list[int]]) -> DataFrame:
    return G.sum_by_level(G.drop_unmapped(G.recode(counts, CODE, mapping)), REGION)


def shapes(spark: SparkSession, s: CensusSettings) -> DataFrame:
    """The country's regions with a shape, keyed by integer region code."""
    b = read_table(spark, s.location, s.boundaries_table)
    return G.cast_region_key(G.filter_boundaries(b, s.country))


def scaled_map(code_counts: DataFrame, regions: DataFrame, mapping: dict[str, list[int]], output: str | None) -> DataFrame:
    """``(level, region_code, region_name, count, norm, geometry)`` for each region with a shape.

    Min and max are taken over every count of the level, including regions
    without a shape; rows without a shape are dropped afterwards.
    """
    joined = G.join_boundaries(region_level_counts(code_counts, mapping), regions, list(mapping), REGION)
    scaled = G.minmax(joined, "count", "level", "norm")
    out = scaled.filter(F.col("geometry").isNotNull()).select(
        "level", "region_code", "region_name", "count", "norm", "geometry"
    )
    if output:
        out.write.mode("overwrite").parquet(output)
        out = out.sparkSession.read.parquet(output)
    return out


def indicator_map(spark: SparkSession, s: CensusSettings) -> DataFrame:
    """The map of one extract of a data location.

    The records are read once; what follows works on their counts.  An
    extract without records or a country without shapes raises ``ValueError``
    before anything is written.
    """
    regions = shapes(spark, s)
    if regions.isEmpty():
        raise ValueError(f"no region of {s.country!r} has a shape in {s.boundaries_table!r}")
    counts = materialize(region_code_counts(spark, s), "code-counts")
    if counts.isEmpty():
        raise ValueError(f"{s.records_table!r} has no records of extract {s.extract_id!r}")
    return scaled_map(counts, regions, s.levels, s.output)


def indicator_map_from_files(spark: SparkSession, files: CensusFiles) -> DataFrame:
    """The map of a codebook, record file and shapefile, written to ``files.output``.

    A missing or empty input raises ``ValueError`` with its path, and an
    older map stays as it is.
    """
    try:
        book = read_codebook_file(spark, files.codebook)
        layout = [v.asDict() for v in codebook_variables(book).filter(F.col("name").isin(REGION, CODE)).collect()]
    except AnalysisException as exc:
        raise ValueError(f"no codebook at {files.codebook}") from exc
    if {v["name"] for v in layout} != {REGION, CODE}:
        raise ValueError(f"the codebook {files.codebook} doesn't describe {REGION} and {CODE}")
    try:
        lines = spark.read.text(files.records, lineSep="\n").withColumnRenamed("value", "line")
    except AnalysisException as exc:
        raise ValueError(f"no records at {files.records}") from exc
    try:
        boundaries = read_boundaries(spark, files.boundaries)
    except FileNotFoundError as exc:
        raise ValueError(str(exc)) from exc
    regions = materialize(G.cast_region_key(G.filter_boundaries(boundaries, files.country)), "regions")
    if regions.isEmpty():
        raise ValueError(f"no region of {files.country!r} has a shape in {files.boundaries}")
    counts = materialize(G.count_by(cut_records(lines, layout), REGION, CODE), "code-counts")
    if counts.isEmpty():
        raise ValueError(f"{files.records} has no records")
    return scaled_map(counts, regions, {level: list(codes) for level, codes in files.mapping}, files.output)


def level_counts_by_extract(spark: SparkSession, location: str, mapping: dict[str, list[int]], records_table: str = "census_lines") -> DataFrame:
    """Level counts per region for every extract, each cut by its own codebook."""
    study_files = read_study_files(spark, location)
    lines = read_table(spark, location, records_table)
    cut = cut_by_extract(lines, codebook_variables(study_files), [REGION, CODE])
    coded = G.drop_unmapped(G.recode(cut, CODE, mapping))
    return coded.groupBy("extract_id", REGION, "level").agg(F.count(F.lit(1)).alias("count"))
