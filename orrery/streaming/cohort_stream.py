"""Keeping a first-event cohort current while condition records stream in.

The stream of condition records is filtered to the definition's expanded
concept set (static, broadcast after a size check) and joined to the static
observation periods.  A streaming aggregation keeps, per person, the minimum
of ``(entry date, -period end)``: the earliest entry inside observation and,
for that day, the latest end among the periods containing it.  ``min`` is
order-free and idempotent, so late rows with old dates replace a person's
start, repeated rows change nothing, and the result does not depend on how
the stream is cut into batches.

Progress and the aggregation state live in the checkpoint folder, so a
restarted query resumes where it stopped.  Each batch rewrites the cohort's
partition of the cohort table with the full current state (a static
partition overwrite), which is idempotent when a batch is replayed.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orrery.functions.dates import inside_period
from orrery.operators.cohorts import DOMAINS, codeset_concepts
from orrery.plans.cohort_build import expanded_codesets
from orrery.plans.cohort_spec import UnsupportedDefinition, parse_definition
from orrery.sources.cdm import Cdm, table_path_candidates
from orrery.sources.cohort_table import write_cohort
from orrery.sources.study_files import definition_text, read_study_files

EPOCH = F.lit("1970-01-01").cast("date")


def first_entry_state(entries: DataFrame) -> DataFrame:
    """Per person, ``min(struct(date, -days(period_end)))`` as a streaming-safe aggregation."""
    key = F.struct(
        F.col("event_date").alias("d"),
        (-F.datediff(F.col("period_end"), EPOCH)).alias("neg_end"),
    )
    return entries.groupBy("person_id").agg(F.min(key).alias("first"))


def state_to_cohort(state: DataFrame, cohort_id: int) -> DataFrame:
    return state.select(
        F.lit(int(cohort_id)).cast("int").alias("cohort_definition_id"),
        F.col("person_id").alias("subject_id"),
        F.col("first.d").alias("cohort_start_date"),
        F.date_add(EPOCH, -F.col("first.neg_end")).alias("cohort_end_date"),
    )


def input_version(spark: SparkSession, location: str, definition: str) -> str:
    """A key of the definition's text and of the stored files it is evaluated on (path, size, time of change)."""
    parts = [definition_text(read_study_files(spark, location), definition)]
    for table in ("condition_occurrence", "observation_period", "concept_ancestor"):
        stored = spark.read.parquet(_existing(spark, location, table))
        files = stored.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
        parts.append(str(files.agg(F.count(F.lit(1)), F.sum(F.xxhash64("*").cast("decimal(38,0)"))).first()))
    return hashlib.sha256("\n".join(parts).encode()).hexdigest()[:16]


def start_cohort_stream(
    spark: SparkSession,
    location: str,
    definition: str,
    cohort_id: int,
    cohort_table: str,
    checkpoint: str,
    source: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start the streaming query; returns the ``StreamingQuery``.

    ``source`` is the folder (or file) the condition records arrive in;
    by default the location's ``condition_occurrence`` table.
    """
    cdm = Cdm(spark, location)
    files = read_study_files(spark, location)
    spec = parse_definition(definition_text(files, definition))
    if [c.domain for c in spec.primary] != ["ConditionOccurrence"] or spec.primary_limit != "First":
        raise UnsupportedDefinition("streaming maintains first-condition cohorts only")
    if spec.inclusion_rules or spec.censoring or spec.censor_start or spec.censor_end:
        raise UnsupportedDefinition("streaming does not evaluate inclusion rules, censoring or censor windows")
    dom = DOMAINS["ConditionOccurrence"]
    concepts = codeset_concepts(expanded_codesets(cdm, files, definition), spec.primary[0].codeset_id)
    periods = cdm.table("observation_period").select(
        F.col("person_id").alias("_pp"), "observation_period_start_date", "observation_period_end_date"
    )
    schema = cdm.raw(dom.table).schema
    path = source or _existing(spark, location, dom.table)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    stream = reader.parquet(path)
    events = stream.select(
        "person_id", F.col(dom.concept_col).alias("_c"), F.col(dom.date_col).alias("event_date")
    ).join(concepts, F.col("_c") == F.col("concept_id"), "left_semi")
    cond = (F.col("person_id") == F.col("_pp")) & inside_period(
        F.col("event_date"), F.col("observation_period_start_date"), F.col("observation_period_end_date"),
        spec.prior_days, spec.post_days,
    )
    entries = events.join(periods, cond, "inner").select(
        "person_id", "event_date", F.col("observation_period_end_date").alias("period_end")
    )
    state = first_entry_state(entries)

    def publish(batch: DataFrame, _epoch: int) -> None:
        write_cohort(state_to_cohort(batch, cohort_id), cohort_table, [cohort_id])

    writer = state.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(publish)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _existing(spark: SparkSession, location: str, table: str) -> str:
    """A streamable path of a stored table: its folder, or a glob naming its single file."""
    from orrery.sources.cdm import read_table

    read_table(spark, location, table)  # raises when absent
    folder_form, file_form = table_path_candidates(location, table)[1], table_path_candidates(location, table)[0]
    try:
        spark.read.parquet(file_form)
    except Exception:
        return folder_form
    # a file source streams folders or globs; a glob matching the one file keeps it a file
    return file_form[:-1] + "[t]"
