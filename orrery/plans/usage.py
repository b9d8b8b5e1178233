"""How often concepts, outcomes and treatments occur: counts that describe a study before anything is predicted."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orrery.functions.sizing import broadcast_if_small
from orrery.operators import features as X
from orrery.operators.cohorts import DOMAINS
from orrery.session import materialize
from orrery.sources.cdm import Cdm

USAGE_DOMAINS = ("ConditionOccurrence", "DrugExposure", "Measurement", "ProcedureOccurrence", "Observation")
DAYS_PER_YEAR = 365.25


def concept_usage(cdm: Cdm) -> DataFrame:
    """``(domain, concept_id, n_records, n_persons, n_records_below, n_persons_below)`` of the clinical event tables.

    The first two counts are of records with exactly the concept, the last two
    of those with it or any descendant.  A record id counts once per concept,
    however often it was sent and by however many ways it reaches an ancestor.
    Records with one concept are counted before the hierarchy multiplies them;
    only ids that were sent with different concepts are followed one by one.
    """
    domains = [DOMAINS[name] for name in USAGE_DOMAINS]
    records = reduce(
        DataFrame.unionByName,
        [
            cdm.table(d.table, [d.id_col, "person_id", d.concept_col]).select(
                F.lit(d.name).alias("domain"), F.col(d.id_col).alias("id"), "person_id", F.col(d.concept_col).cast("bigint").alias("concept_id")
            )
            for d in domains
        ],
    )
    hierarchy = X.Hierarchy(cdm.table("concept_ancestor").select("ancestor_concept_id", "descendant_concept_id").distinct())

    def with_ancestors(rows: DataFrame) -> DataFrame:
        above = rows.join(hierarchy.pairs, F.col("concept_id") == F.col("descendant_concept_id")).where("ancestor_concept_id <> concept_id")
        return rows.unionByName(above.withColumn("concept_id", F.col("ancestor_concept_id").cast("bigint")).select(rows.columns))

    ids = records.groupBy("domain", "id").agg(F.min("concept_id").alias("concept_id"), F.max("concept_id").alias("other"))
    ranges = materialize(ids.groupBy("domain", "concept_id", "other").agg(F.count(F.lit(1)).alias("n")), "concept-records")
    own = ranges.where("concept_id = other").select("domain", "concept_id", "n")
    below = with_ancestors(own)
    if not ranges.where("concept_id <> other").isEmpty():
        several = records.join(ids.where("concept_id <> other").select("domain", "id"), ["domain", "id"], "left_semi").select("domain", "id", "concept_id")
        several = materialize(several.distinct(), "records-of-several-concepts")
        count = F.count(F.lit(1)).alias("n")
        own = own.unionByName(several.groupBy("domain", "concept_id").agg(count))
        below = below.unionByName(with_ancestors(several).distinct().groupBy("domain", "concept_id").agg(count))
    persons = materialize(records.select("domain", "person_id", "concept_id").distinct(), "concept-persons")
    one = F.lit(1).cast("bigint")
    counts = {
        "n_records": own, "n_persons": persons.withColumn("n", one),
        "n_records_below": below, "n_persons_below": with_ancestors(persons).distinct().withColumn("n", one),
    }
    parts = [rows.select("domain", "concept_id", *(F.col("n").alias(c) if c == name else F.lit(0).cast("bigint").alias(c) for c in counts)) for name, rows in counts.items()]
    return reduce(DataFrame.unionByName, parts).groupBy("domain", "concept_id").agg(*(F.sum(c).alias(c) for c in counts))


def incidence_rates(cdm: Cdm, target: DataFrame, outcome: DataFrame, days: int = 365) -> DataFrame:
    """New outcomes per 1,000 person-years of the target cohort, for all and by gender, age group and calendar year.

    Subjects with an earlier outcome aren't at risk.  The others are from their
    index date until ``days`` later, the end of their membership or the
    outcome, whichever comes first, both ends counted.  A missing gender or age
    is ``unknown``.  The row for all is there even without subjects.
    """
    first = outcome.groupBy("subject_id").agg(F.min("cohort_start_date").alias("outcome_date"))
    person = cdm.table("person", ["person_id", "gender_concept_id", "year_of_birth"]).withColumnRenamed("person_id", "subject_id")
    index = F.col("cohort_start_date")
    at_risk = (
        target.select("subject_id", "cohort_start_date", "cohort_end_date")
        .join(first, "subject_id", "left")
        .where(F.col("outcome_date").isNull() | (F.col("outcome_date") >= index))
        .join(person, "subject_id", "left")
        .withColumn("last", F.least(F.date_add(index, days), "cohort_end_date", "outcome_date"))
    )
    age_group = (F.floor((F.year(index) - F.col("year_of_birth")) / 10) * 10).cast("string")
    strata = {"all": F.lit("all"), "gender": F.col("gender_concept_id").cast("string"), "age_group": age_group, "index_year": F.year(index).cast("string")}
    rows = at_risk.select(
        F.explode(F.array(*(F.struct(F.lit(name).alias("stratum"), F.coalesce(value, F.lit("unknown")).alias("value")) for name, value in strata.items()))).alias("s"),
        F.lit(1).alias("subject"),
        F.coalesce(F.col("outcome_date") == F.col("last"), F.lit(False)).cast("int").alias("new_case"),
        (F.datediff("last", index) + 1).alias("days"),
    ).select("s.*", "subject", "new_case", "days")
    nobody = cdm.spark.range(1).select(F.lit("all").alias("stratum"), F.lit("all").alias("value"), *(F.lit(0).alias(c) for c in ("subject", "new_case", "days")))
    return (
        rows.unionByName(nobody)
        .groupBy("stratum", "value")
        .agg(F.sum("subject").alias("n_subjects"), F.sum("new_case").alias("n_cases"), F.sum("days").alias("person_days"))
        .withColumn("rate", F.try_divide(F.col("n_cases") * F.lit(1000 * DAYS_PER_YEAR), F.col("person_days")))
    )


def treatment_pathways(cdm: Cdm, target: DataFrame, root_concept: int, days: int = 365) -> DataFrame:
    """``(step, classes, next_classes, n_subjects, mean_days)``: the order in which subjects start classes of drugs.

    Classes are the concepts right below ``root_concept``.  A subject starts
    one with its first exposure from the index date to ``days`` later; classes
    started on one day make one step.  Step 0 is the index date (``diagnosis``),
    and ``none`` follows the last step.
    """
    hierarchy = cdm.table("concept_ancestor")
    classes = hierarchy.where((F.col("ancestor_concept_id") == root_concept) & (F.col("min_levels_of_separation") == 1))
    members = hierarchy.join(classes.select(F.col("descendant_concept_id").alias("ancestor_concept_id")).distinct(), "ancestor_concept_id")
    members = members.select(F.col("ancestor_concept_id").alias("class"), F.col("descendant_concept_id").alias("drug_concept_id")).distinct()
    exposures = cdm.table("drug_exposure", ["person_id", "drug_concept_id", "drug_exposure_start_date"])
    # A person has few days and classes, however many exposures.
    used = exposures.join(broadcast_if_small(members), "drug_concept_id").select(F.col("person_id").alias("subject_id"), "class", F.col("drug_exposure_start_date").alias("date")).distinct()
    index = F.col("cohort_start_date")
    starts = (
        target.select("subject_id", "cohort_start_date")
        .join(used, "subject_id")
        .where(F.col("date").between(index, F.date_add(index, days)))
        .groupBy("subject_id", "class")
        .agg(F.min("date").alias("date"))
    )
    together = F.array_join(F.transform(F.array_sort(F.collect_set("class")), lambda c: c.cast("string")), "+")
    steps = starts.groupBy("subject_id", "date").agg(together.alias("classes")).withColumn("started", F.lit(1))
    begin = target.select("subject_id", index.alias("date"), F.lit("diagnosis").alias("classes"), F.lit(0).alias("started"))
    order = Window.partitionBy("subject_id").orderBy("started", "date")
    return (
        begin.unionByName(steps)
        .select(
            (F.row_number().over(order) - 1).alias("step"), "classes",
            F.coalesce(F.lead("classes").over(order), F.lit("none")).alias("next_classes"),
            F.datediff(F.lead("date").over(order), "date").alias("days"),
        )
        .groupBy("step", "classes", "next_classes")
        .agg(F.count(F.lit(1)).alias("n_subjects"), F.avg("days").alias("mean_days"))
    )
