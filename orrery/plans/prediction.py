"""The patient-level prediction study, end to end.

Target and outcome cohorts are built from their definitions and stored in the
shared cohort table (replacing only their ids), a year of history becomes a
15-column feature matrix, each subject is labelled, the matrix is
preprocessed and split 80/20, and three classifiers are compared by test AUC.
Each stage's output is written (CSV for the stage tables, Parquet for the
cohort table) and read back, which cuts the lineage between stages.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orrery.functions.skew import HOT_KEY_ROWS, hot_keys
from orrery.operators import features as X
from orrery.operators import models as M
from orrery.operators import prep as P
from orrery.plans.cohort_build import CohortBuildError, build_cohorts
from orrery.session import materialize
from orrery.sources.cdm import Cdm
from orrery.sources.cohort_table import cohort_counts, read_cohorts, select_cohort, write_cohort
from orrery.sources.csvio import read_csv, write_csv
from orrery.sources.study_files import read_study_files

@dataclass(frozen=True)
class StudySettings:
    """Settings of one prediction study.

    ``location`` holds the CDM tables and the study-file table; definitions
    are paths inside the study files; ``output`` receives the stage tables
    and ``cohort_table`` the shared cohort table.
    """

    location: str
    output: str
    cohort_table: str
    target_definition: str = "definitions/target_pressure.json"
    outcome_definition: str = "definitions/outcome_airway_infection.json"
    target_id: int = 1
    outcome_id: int = 2
    target_label: str = "target"
    outcome_label: str = "outcome"
    lookback_days: int = 365
    ref_year: int | None = 2025
    seed: int = 42
    train_fraction: float = 0.8


def generate_cohorts(
    spark: SparkSession, cdm: Cdm, study_files: DataFrame, definitions: list[tuple], cohort_table: str
) -> DataFrame:
    """Build each ``(definition, id[, label])``, replace those ids in the cohort table, report counts.

    A failure names the cohort's label and id.
    """
    labels = {d[1]: (d[2] if len(d) > 2 else d[0]) for d in definitions}
    try:
        cohorts = build_cohorts(cdm, study_files, [(d[0], d[1]) for d in definitions])
    except CohortBuildError as exc:
        named = ", ".join(f"{labels[cid]!r} (id {cid})" for cid in labels)
        raise CohortBuildError(f"generating cohorts {named} failed: {exc}") from exc
    for cid in labels:
        try:
            write_cohort(cohorts, cohort_table, [cid])
        except Exception as exc:
            raise CohortBuildError(f"cohort {labels[cid]!r} (id {cid}) could not be generated: {exc}") from exc
    counts = cohort_counts(spark, read_cohorts(spark, cohort_table), [d[1] for d in definitions])
    for r in counts.collect():
        print(f"cohort {labels[r['cohort_definition_id']]} (id {r['cohort_definition_id']}): {r['n_rows']} rows")
    return counts


def feature_blocks(
    cdm: Cdm, cohort: DataFrame, days: int = 365, fan_out: bool = True, hot_rows: int = HOT_KEY_ROWS
) -> dict[str, DataFrame]:
    """The per-domain feature blocks, keyed by ``features.KEYS``.

    Persons with more than ``hot_rows`` rows in an event table are found in
    one pass over all five tables and split across tasks in the lookback join.
    """
    h = X.Hierarchy(cdm.table("concept_ancestor"))
    tables = {
        "condition": cdm.table("condition_occurrence"),
        "drug": cdm.table("drug_exposure"),
        "measurement": cdm.table("measurement"),
        "procedure": cdm.table("procedure_occurrence"),
        "observation": cdm.table("observation"),
    }
    hot = hot_keys(tables, "person_id", hot_rows)
    return {
        "condition": X.condition_features(cohort, tables["condition"], h, days, hot["condition"]),
        "drug": X.drug_features(cohort, tables["drug"], h, days, fan_out, hot["drug"]),
        "measurement": X.measurement_features(cohort, tables["measurement"], h, days, hot["measurement"]),
        "procedure": X.procedure_features(cohort, tables["procedure"], h, days, hot["procedure"]),
        "observation": X.observation_features(cohort, tables["observation"], days, hot["observation"]),
    }


def extract_features(
    cdm: Cdm,
    cohort: DataFrame,
    days: int = 365,
    ref_year: int | None = 2025,
    age_at_index: bool = False,
    hot_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Keyed 15-column feature matrix: one row per cohort entry found in any block."""
    demo = X.demographics(cohort, cdm.table("person"))
    demo = X.with_age_at_index(demo) if age_at_index else X.with_age(demo, ref_year)
    blocks = [demo, *feature_blocks(cdm, cohort, days, hot_rows=hot_rows).values()]
    matrix = X.feature_matrix(blocks, X.KEYS + X.FEATURE_COLUMNS[1:])
    return matrix.select(*X.KEYS, *[F.col(c).cast(X.FEATURE_TYPES[c]).alias(c) for c in X.FEATURE_COLUMNS[1:]])


def attach_outcome(features: DataFrame, target: DataFrame, outcome: DataFrame, at_risk: bool = False) -> DataFrame:
    """Features of every target entry plus ``outcome`` (ever, or within 0-365 days after index)."""
    labels = X.label_at_risk(target, outcome) if at_risk else X.label_ever(target, outcome)
    return features.join(labels, X.KEYS, "inner")


def preprocess(labelled: DataFrame, seed: int = 42, fraction: float = 0.8) -> DataFrame:
    """Drop, impute, one-hot, standardize, cast and split, in that order; adds ``split``.

    ``labelled`` is read several times (levels, statistics, split), so pass
    a persisted or written-and-read-back frame.
    """
    x = P.drop_columns(labelled, P.LOW_SIGNAL_COLUMNS)
    x = P.impute(x)
    x = P.one_hot(x, P.DEMOGRAPHIC_COLUMNS)
    x = P.standardize(x, P.SCALED_COLUMNS)
    x = P.cast_features(x, ["subject_id", "outcome"])
    return P.split(x, "subject_id", fraction, seed)


def run_study(spark: SparkSession, s: StudySettings) -> DataFrame:
    """Run the whole study and return ``(model, auc)`` per classifier."""
    cdm = Cdm(spark, s.location)
    for table in ("person", "observation_period", "condition_occurrence", "drug_exposure", "measurement",
                  "procedure_occurrence", "observation", "concept_ancestor"):
        cdm.table(table)  # fails early when a required table or column is absent
    study_files = read_study_files(spark, s.location)
    generate_cohorts(
        spark,
        cdm,
        study_files,
        [(s.target_definition, s.target_id, s.target_label), (s.outcome_definition, s.outcome_id, s.outcome_label)],
        s.cohort_table,
    )
    cohorts = read_cohorts(spark, s.cohort_table)
    target = select_cohort(cohorts, s.target_id)
    outcome = select_cohort(cohorts, s.outcome_id)

    features = materialize(extract_features(cdm, target, s.lookback_days, s.ref_year), "features")
    out = s.output.rstrip("/")
    write_csv(features.select(*X.FEATURE_COLUMNS), f"{out}/plp_features")
    feats = read_csv(spark, f"{out}/plp_features", X.feature_schema(X.FEATURE_COLUMNS))
    feats.transform(P.feature_profile).show(truncate=False)

    labelled = attach_outcome(features, target, outcome).select(*X.FEATURE_COLUMNS, "outcome")
    write_csv(labelled, f"{out}/plp_final")
    final = read_csv(spark, f"{out}/plp_final", X.feature_schema(X.FEATURE_COLUMNS + ["outcome"]))

    prepared = preprocess(final, s.seed, s.train_fraction)
    write_csv(prepared.filter(F.col("split") == "train").drop("split"), f"{out}/train")
    write_csv(prepared.filter(F.col("split") == "test").drop("split"), f"{out}/test")
    schema = prepared.drop("split").schema
    train = read_csv(spark, f"{out}/train", schema).cache()
    test = read_csv(spark, f"{out}/test", schema).cache()
    n_features = len(schema.fields) - 2
    print(f"train rows {train.count()}, test rows {test.count()}, features {n_features}")

    results = M.compare_models(train, test, M.study_models(s.seed), "outcome", ["subject_id"])
    train.unpersist()
    test.unpersist()
    return spark.createDataFrame(results, "model string, auc double")
