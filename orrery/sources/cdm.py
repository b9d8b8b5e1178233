"""Reading OMOP Common Data Model tables.

A data location is a folder holding one Parquet table per CDM table, stored
either as ``<table>.parquet`` or as a ``<table>/`` folder.  Each table has
declared column types; a read selects the columns a job needs (so the scan
reads only those) and fails clearly when the table or a column is absent or
has another type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


class MissingTableError(FileNotFoundError):
    """A required table is not present at the data location."""


class SchemaMismatchError(ValueError):
    """A required column is missing or has an unexpected type."""


# Declared column types of the CDM tables the jobs read (Spark type names).
CDM_SCHEMAS: dict[str, dict[str, str]] = {
    "person": {
        "person_id": "bigint",
        "gender_concept_id": "bigint",
        "year_of_birth": "int",
        "month_of_birth": "int",
        "race_concept_id": "bigint",
        "ethnicity_concept_id": "bigint",
        "person_source_value": "string",
    },
    "observation_period": {
        "observation_period_id": "bigint",
        "person_id": "bigint",
        "observation_period_start_date": "date",
        "observation_period_end_date": "date",
        "period_type_concept_id": "bigint",
    },
    "visit_occurrence": {
        "visit_occurrence_id": "bigint",
        "person_id": "bigint",
        "visit_concept_id": "bigint",
        "visit_start_date": "date",
        "visit_end_date": "date",
        "visit_source_value": "string",
    },
    "condition_occurrence": {
        "condition_occurrence_id": "bigint",
        "person_id": "bigint",
        "condition_concept_id": "bigint",
        "condition_start_date": "date",
        "condition_end_date": "date",
        "condition_type_concept_id": "bigint",
        "visit_occurrence_id": "bigint",
        "condition_source_value": "string",
    },
    "drug_exposure": {
        "drug_exposure_id": "bigint",
        "person_id": "bigint",
        "drug_concept_id": "bigint",
        "drug_exposure_start_date": "date",
        "drug_exposure_end_date": "date",
        "days_supply": "int",
        "quantity": "double",
        "route_concept_id": "bigint",
        "sig": "string",
    },
    "measurement": {
        "measurement_id": "bigint",
        "person_id": "bigint",
        "measurement_concept_id": "bigint",
        "measurement_date": "date",
        "value_as_number": "double",
        "unit_concept_id": "bigint",
        "value_source_value": "string",
    },
    "procedure_occurrence": {
        "procedure_occurrence_id": "bigint",
        "person_id": "bigint",
        "procedure_concept_id": "bigint",
        "procedure_date": "date",
        "quantity": "int",
    },
    "observation": {
        "observation_id": "bigint",
        "person_id": "bigint",
        "observation_concept_id": "bigint",
        "observation_date": "date",
        "value_as_number": "double",
        "value_as_string": "string",
    },
    "concept_ancestor": {
        "ancestor_concept_id": "bigint",
        "descendant_concept_id": "bigint",
        "min_levels_of_separation": "int",
        "max_levels_of_separation": "int",
    },
}

# Columns each table contributes to the feature extraction, the default read.
FEATURE_COLUMNS: dict[str, list[str]] = {
    "person": ["person_id", "year_of_birth", "gender_concept_id", "race_concept_id", "ethnicity_concept_id"],
    "observation_period": [
        "observation_period_id",
        "person_id",
        "observation_period_start_date",
        "observation_period_end_date",
    ],
    "visit_occurrence": ["visit_occurrence_id", "person_id", "visit_start_date"],
    "condition_occurrence": ["condition_occurrence_id", "person_id", "condition_concept_id", "condition_start_date"],
    "drug_exposure": [
        "person_id",
        "drug_concept_id",
        "drug_exposure_start_date",
        "days_supply",
        "quantity",
        "route_concept_id",
    ],
    "measurement": ["person_id", "measurement_concept_id", "measurement_date", "value_as_number", "unit_concept_id"],
    "procedure_occurrence": ["person_id", "procedure_concept_id", "procedure_date"],
    "observation": ["person_id", "observation_concept_id", "observation_date", "value_as_number"],
    "concept_ancestor": ["ancestor_concept_id", "descendant_concept_id"],
}

# Table names of the OMOP CDM v5.4 standard (clinical, health system,
# economics, derived, metadata, vocabulary and results tables).
CDM_TABLE_NAMES = frozenset(
    """
    person observation_period visit_occurrence visit_detail condition_occurrence drug_exposure
    procedure_occurrence device_exposure measurement observation death note note_nlp specimen
    fact_relationship location care_site provider payer_plan_period cost drug_era dose_era
    condition_era episode episode_event metadata cdm_source concept vocabulary domain
    concept_class concept_relationship relationship concept_synonym concept_ancestor
    source_to_concept_map drug_strength cohort cohort_definition
    """.split()
)


def table_path_candidates(location: str, table: str) -> list[str]:
    base = location.rstrip("/")
    return [f"{base}/{table}.parquet", f"{base}/{table}"]




def read_parquet(spark: SparkSession, path: str) -> DataFrame | None:
    """Read a Parquet table with the schema that its files have now; None when it does not exist."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    if not hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath):
        return None
    return spark.read.parquet(path)


def read_table(spark: SparkSession, location: str, table: str) -> DataFrame:
    """Read ``table`` from ``location``; a missing table raises ``MissingTableError``."""
    for path in table_path_candidates(location, table):
        try:
            df = read_parquet(spark, path)
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" not in str(exc) and "Path does not exist" not in str(exc):
                raise
            df = None
        if df is not None:
            return df
    raise MissingTableError(f"table {table!r} not found at {location}")


def check_columns(df: DataFrame, table: str, required: dict[str, str]) -> None:
    """Raise ``SchemaMismatchError`` unless every required column has its declared type."""
    actual = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    for column, declared in required.items():
        if column not in actual:
            raise SchemaMismatchError(f"table {table!r} lacks required column {column!r}")
        if actual[column] != declared:
            raise SchemaMismatchError(
                f"table {table!r} column {column!r} has type {actual[column]}, expected {declared}"
            )


def read_cdm(spark: SparkSession, location: str, table: str, columns: list[str] | None = None) -> DataFrame:
    """Read the ``columns`` (default: those the feature extraction uses) of a CDM table."""
    if table not in CDM_SCHEMAS:
        raise KeyError(f"no declared schema for CDM table {table!r}")
    wanted = list(columns) if columns is not None else FEATURE_COLUMNS[table]
    declared = CDM_SCHEMAS[table]
    unknown = [c for c in wanted if c not in declared]
    if unknown:
        raise KeyError(f"columns {unknown} are not declared for table {table!r}")
    df = read_table(spark, location, table)
    check_columns(df, table, {c: declared[c] for c in wanted})
    return df.select(*wanted)


class Cdm:
    """A CDM data location: ``cdm.table("person")`` reads the feature columns."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    def table(self, name: str, columns: list[str] | None = None) -> DataFrame:
        return read_cdm(self.spark, self.location, name, columns)

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.location, name)


def list_location_tables(spark: SparkSession, location: str) -> list[str]:
    """Names of the tables stored at ``location`` (``x.parquet`` files or ``x/`` folders)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(location)
    fs = path.getFileSystem(conf)
    names = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith((".", "_")):
            continue
        if name.endswith(".parquet"):
            names.append(name[: -len(".parquet")])
        elif status.isDirectory():
            names.append(name)
    return sorted(set(names))


def table_inventory(spark: SparkSession, location: str, tables: frozenset[str] = CDM_TABLE_NAMES) -> DataFrame:
    """One row per CDM table at ``location`` not starting with ``stg_``: name and row count.

    Each count is a separate scan without columns; the results are unioned
    into one small frame.
    """
    names = [n for n in list_location_tables(spark, location) if n.lower() in tables and not n.lower().startswith("stg_")]
    parts = [
        read_table(spark, location, n).agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(n.lower()).alias("table_name"), F.col("n_rows").cast("bigint")
        )
        for n in names
    ]
    if not parts:
        return spark.createDataFrame([], "table_name string, n_rows bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
