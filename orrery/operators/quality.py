"""What a study would miss, count twice or misdate in the clinical event tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orrery.functions.sizing import broadcast_if_small
from orrery.operators.cohorts import DOMAINS, Domain, collapse_intervals
from orrery.session import materialize
from orrery.sources.cdm import Cdm

CHECKS = [
    "n_rows", "n_repeated", "n_unknown_person", "n_outside_observation", "n_unmapped", "n_outside_hierarchy", "n_end_before_start",
]

# Records that one task groups by id or by person and day; most groups have one record, so this bounds the task's memory.
TASK_ROWS = 500_000
# Parts in which the records of one person and day are counted.
DAY_PARTS = 16


def _counted(records: DataFrame, n_rows: int) -> DataFrame:
    """The distinct rows of ``records`` with their number ``n``, grouped in as many tasks as ``n_rows`` needs.

    Left to itself, adaptive execution sizes these tasks by compressed bytes,
    and ids compress so well that millions of groups would meet in one task.
    """
    keys = records.columns
    return records.repartition(1 + n_rows // TASK_ROWS, *keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def _table_checks(domain: Domain, events: DataFrame, persons: DataFrame, spans: DataFrame, known: DataFrame | None) -> list[DataFrame]:
    """Rows of counts, each holding some of ``CHECKS`` for one part of the records.

    Records are counted by person and day, and by concept, before they meet
    the other tables, so a person or concept with very many records weighs no
    more than any other.  A person's observation spans don't overlap, so no
    count is matched twice.  Counts stream past the persons and spans, which
    are hashed, so that the many need no sorting.
    """
    rows = F.count(F.lit(1))
    plain = [rows.alias("n_rows"), F.count_if(F.col(domain.concept_col) == 0).alias("n_unmapped")]
    if domain.end_col:
        plain.append(F.count_if(F.col(domain.end_col) < F.col(domain.date_col)).alias("n_end_before_start"))
    n_rows = events.count()
    repeated = _counted(events.select(domain.id_col), n_rows).select((F.col("n") - 1).alias("n_repeated"))
    part = F.pmod(F.hash(domain.id_col), F.lit(DAY_PARTS)).alias("part")
    days = _counted(events.select("person_id", F.col(domain.date_col).alias("day"), part), n_rows)
    observed = (F.col("person_id") == F.col("observed")) & F.col("day").between(F.col("era_start"), F.col("era_end"))
    checked = days.join(persons.hint("shuffle_hash"), F.col("person_id") == F.col("known"), "left").join(spans.hint("shuffle_hash"), observed, "left")
    lost = lambda found: F.when(F.col(found).isNull(), F.col("n")).otherwise(0)
    parts = [events.agg(*plain), repeated, checked.select(lost("known").alias("n_unknown_person"), lost("observed").alias("n_outside_observation"))]
    if known is not None:
        concepts = events.groupBy(F.col(domain.concept_col).alias("concept_id")).agg(rows.alias("n_outside_hierarchy"))
        parts.append(concepts.filter("concept_id <> 0").join(known, "concept_id", "left_anti").select("n_outside_hierarchy"))
    return [part.select(F.lit(domain.table).alias("table_name"), "*") for part in parts]


def quality_report(cdm: Cdm) -> DataFrame:
    """``table_name`` and ``CHECKS`` for each event table, an empty one included.

    A record can count in several columns.  ``n_repeated`` counts the rows
    beyond the first of each record id.  ``n_outside_hierarchy`` is null for
    visits, which the hierarchy doesn't cover, and ``n_end_before_start`` for
    tables without an end date.
    """
    start, end = "observation_period_start_date", "observation_period_end_date"
    periods = cdm.table("observation_period").filter(F.col(start) <= F.col(end))
    spans = materialize(collapse_intervals(periods, ["person_id"], start, end, 0), "observed-spans")
    spans = spans.select(F.col("person_id").alias("observed"), "era_start", "era_end")
    persons = cdm.table("person", ["person_id"]).select(F.col("person_id").alias("known")).distinct()
    hierarchy = cdm.table("concept_ancestor").select(F.col("descendant_concept_id").alias("concept_id")).distinct()
    hierarchy = broadcast_if_small(materialize(hierarchy, "known-concepts"))
    parts = []
    for domain in DOMAINS.values():
        columns = [domain.id_col, "person_id", domain.concept_col, domain.date_col, *([domain.end_col] if domain.end_col else [])]
        covered = hierarchy if domain.name != "visit" else None
        parts += _table_checks(domain, cdm.table(domain.table, columns), persons, spans, covered)
    counts = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)

    def total(check: str) -> Column:
        without = {
            "n_outside_hierarchy": [d.table for d in DOMAINS.values() if d.name == "visit"],
            "n_end_before_start": [d.table for d in DOMAINS.values() if not d.end_col],
        }.get(check, [])
        return F.when(~F.col("table_name").isin(without), F.coalesce(F.sum(check), F.lit(0))).cast("bigint").alias(check)

    return counts.groupBy("table_name").agg(*[total(check) for check in CHECKS])
