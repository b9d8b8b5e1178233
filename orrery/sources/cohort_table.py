"""The shared cohort table, partitioned by ``cohort_definition_id``.

Rebuilding a cohort overwrites exactly its own partition folder: rows of
other cohorts are never touched, and an empty rebuild leaves the cohort with
no rows (a dynamic partition overwrite would keep the stale rows, because an
empty result names no partition).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

COHORT_SCHEMA = "subject_id bigint, cohort_start_date date, cohort_end_date date, cohort_definition_id int"
COHORT_COLUMNS = ["cohort_definition_id", "subject_id", "cohort_start_date", "cohort_end_date"]


def write_cohort(cohort: DataFrame, table_path: str, cohort_ids: list[int]) -> None:
    """Replace the rows of ``cohort_ids`` in the table at ``table_path`` with ``cohort``'s rows.

    ``cohort`` holds the cohort columns; its rows of other ids are ignored.
    Each id is a static partition overwrite, so rerunning is idempotent.
    """
    base = table_path.rstrip("/")
    for cid in sorted(set(int(c) for c in cohort_ids)):
        part = cohort.filter(F.col("cohort_definition_id") == cid).select(
            F.col("subject_id").cast("bigint"),
            F.col("cohort_start_date").cast("date"),
            F.col("cohort_end_date").cast("date"),
        )
        part.write.mode("overwrite").parquet(f"{base}/cohort_definition_id={cid}")


def read_cohorts(spark: SparkSession, table_path: str) -> DataFrame:
    """The whole cohort table; filters on ``cohort_definition_id`` prune partitions."""
    try:
        df = spark.read.schema(COHORT_SCHEMA).option("basePath", table_path).parquet(table_path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return spark.createDataFrame([], COHORT_SCHEMA).select(*COHORT_COLUMNS)
        raise
    return df.select(*COHORT_COLUMNS)


def select_cohort(cohorts: DataFrame, cohort_id: int) -> DataFrame:
    """Rows of one cohort."""
    return cohorts.filter(F.col("cohort_definition_id") == int(cohort_id))


def cohort_counts(spark: SparkSession, cohorts: DataFrame, cohort_ids: list[int]) -> DataFrame:
    """Rows per requested id, 0 for an empty or unknown cohort."""
    wanted = spark.createDataFrame([(int(c),) for c in sorted(set(cohort_ids))], "cohort_definition_id int")
    counts = cohorts.filter(F.col("cohort_definition_id").isin([int(c) for c in cohort_ids])).groupBy(
        "cohort_definition_id"
    ).agg(F.count(F.lit(1)).alias("n_rows"))
    return (
        wanted.join(F.broadcast(counts), "cohort_definition_id", "left")
        .select("cohort_definition_id", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"))
    )
