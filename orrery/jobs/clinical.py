"""Jobs of the prediction study up to the labelled feature matrix."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orrery.functions.skew import hot_keys
from orrery.jobs import common as S
from orrery.operators import cohorts as C
from orrery.operators import features as X
from orrery.operators.concepts import expand_concepts, with_ancestors
from orrery.operators.feature_windows import WINDOW, windowed_features
from orrery.operators.prep import feature_profile as profile_of
from orrery.plans import prediction as study
from orrery.plans.cohort_build import (
    all_events,
    build_cohort,
    build_cohorts,
    evaluate,
    expanded_codesets,
    qualified_entries,
)
from orrery.plans.cohort_spec import parse_definition
from orrery.session import fresh_work_path
from orrery.sources import cdm as cdm_source
from orrery.sources.cohort_table import cohort_counts as counts_of
from orrery.sources.cohort_table import read_cohorts, select_cohort
from orrery.sources.csvio import read_csv, write_csv
from orrery.sources.study_files import (
    concept_set_items as items_of,
    definition_text,
    invalid_definitions,
)

# --- sources -----------------------------------------------------------------


def cdm_scan(spark: SparkSession, location: str) -> DataFrame:
    """The drug exposure columns the features use, types checked."""
    return cdm_source.read_cdm(spark, location, "drug_exposure")


def cdm_table_inventory(spark: SparkSession, location: str) -> DataFrame:
    """CDM tables at the location with their row counts."""
    return cdm_source.table_inventory(spark, location)


def concept_set_items(spark: SparkSession, location: str) -> DataFrame:
    """Concepts named by every stored definition; invalid files are logged."""
    _, files = S.context(spark, location)
    invalid_definitions(files)
    return items_of(files)


def concept_set_expand(spark: SparkSession, location: str) -> DataFrame:
    """Every definition's concept sets expanded with descendants."""
    cdm, files = S.context(spark, location)
    return expand_concepts(items_of(files), cdm.table("concept_ancestor"))


# --- cohort steps ------------------------------------------------------------


def _target_entry_events(spark: SparkSession, location: str) -> DataFrame:
    cdm, files = S.context(spark, location)
    codesets = expanded_codesets(cdm, files, S.TARGET_DEFINITION)
    dom = C.DOMAINS["ConditionOccurrence"]
    events = cdm.table(dom.table, [dom.id_col, "person_id", dom.concept_col, dom.date_col])
    return C.entry_events(events, dom.concept_col, C.codeset_concepts(codesets, 0))


def cohort_entry_events(spark: SparkSession, location: str) -> DataFrame:
    """Condition records in the target definition's concept set."""
    return _target_entry_events(spark, location).select(
        "condition_occurrence_id", "person_id", "condition_concept_id", "condition_start_date"
    )


def cohort_entry_multi_domain(spark: SparkSession, location: str) -> DataFrame:
    """Entry events of a definition with condition, drug and measurement criteria."""
    cdm, files = S.context(spark, location)
    spec = parse_definition(definition_text(files, S.MULTI_DOMAIN_DEFINITION))
    codesets = expanded_codesets(cdm, files, S.MULTI_DOMAIN_DEFINITION)
    return all_events(cdm, spec.primary, codesets)


def observation_window_filter(spark: SparkSession, location: str) -> DataFrame:
    """Target entry events paired with each observation period containing them."""
    cdm, _ = S.context(spark, location)
    ev = _target_entry_events(spark, location).select("condition_occurrence_id", "person_id", "condition_start_date")
    return C.events_in_observation(ev, cdm.table("observation_period"), "condition_start_date").select(
        "condition_occurrence_id",
        "person_id",
        "condition_start_date",
        "observation_period_id",
        "observation_period_start_date",
        "observation_period_end_date",
    )


def _target_first_entries(spark: SparkSession, location: str) -> DataFrame:
    cdm, files = S.context(spark, location)
    spec = parse_definition(definition_text(files, S.TARGET_DEFINITION))
    entries, _ = qualified_entries(cdm, spec, expanded_codesets(cdm, files, S.TARGET_DEFINITION))
    return entries


def first_event_limit(spark: SparkSession, location: str) -> DataFrame:
    """Each person's earliest entry event inside observation."""
    return _target_first_entries(spark, location).select("person_id", F.col("event_date").alias("first_date"))


def cohort_exit(spark: SparkSession, location: str) -> DataFrame:
    """First entries ending with the observation span containing them."""
    return C.default_exit(_target_first_entries(spark, location))


def cohort_build(spark: SparkSession, location: str) -> DataFrame:
    """Target (1) and outcome (2) cohorts."""
    cdm, files = S.context(spark, location)
    return build_cohorts(cdm, files, [(S.TARGET_DEFINITION, S.TARGET_ID), (S.OUTCOME_DEFINITION, S.OUTCOME_ID)])


def cohort_inclusion_rules(spark: SparkSession, location: str) -> DataFrame:
    """Target entries with a drug of a class in the year before entry (id 3)."""
    cdm, files = S.context(spark, location)
    return build_cohort(cdm, files, S.PRIOR_DRUG_DEFINITION, S.PRIOR_DRUG_ID)


def cohort_censor_events(spark: SparkSession, location: str) -> DataFrame:
    """Target cohort ended at the first airway infection on or after entry (id 4), no calendar clip."""
    cdm, files = S.context(spark, location)
    spec = parse_definition(definition_text(files, S.CENSORED_DEFINITION))
    unclipped = replace(spec, censor_start=None, censor_end=None)
    return evaluate(cdm, files, S.CENSORED_DEFINITION, unclipped, S.CENSORED_ID)


def cohort_censor_window(spark: SparkSession, location: str) -> DataFrame:
    """The censored cohort clipped to its definition's calendar window (id 4)."""
    cdm, files = S.context(spark, location)
    return build_cohort(cdm, files, S.CENSORED_DEFINITION, S.CENSORED_ID)


def multi_domain_cohort(spark: SparkSession, location: str) -> DataFrame:
    """Cohort entered by condition, drug or lab events, all entries merged into eras (id 5)."""
    cdm, files = S.context(spark, location)
    return build_cohort(cdm, files, S.MULTI_DOMAIN_DEFINITION, S.MULTI_DOMAIN_ID)


def era_collapse(spark: SparkSession, location: str) -> DataFrame:
    """Drug exposure eras per person and concept with a 30-day gap allowance."""
    cdm, _ = S.context(spark, location)
    drugs = cdm.table("drug_exposure", ["person_id", "drug_concept_id", "drug_exposure_start_date", "drug_exposure_end_date"])
    eras = C.collapse_intervals(C.drug_intervals(drugs), ["person_id", "drug_concept_id"], "start", "end", 30)
    return eras.select("person_id", "drug_concept_id", "era_start", "era_end", "n_rows")


# --- the cohort table --------------------------------------------------------


def _fresh_table_with_study_cohorts(spark: SparkSession, location: str) -> str:
    cdm, files = S.context(spark, location)
    path = fresh_work_path(spark, "cohort-table")
    study.generate_cohorts(spark, cdm, files, [(S.TARGET_DEFINITION, S.TARGET_ID), (S.OUTCOME_DEFINITION, S.OUTCOME_ID)], path)
    return path


def cohort_generation(spark: SparkSession, location: str) -> DataFrame:
    """Build cohorts 1 and 2 into the location's shared cohort table; return the table."""
    cdm, files = S.context(spark, location)
    path = S.cohort_table_path(spark, location)
    study.generate_cohorts(spark, cdm, files, [(S.TARGET_DEFINITION, S.TARGET_ID), (S.OUTCOME_DEFINITION, S.OUTCOME_ID)], path)
    return read_cohorts(spark, path)


def cohort_select(spark: SparkSession, location: str) -> DataFrame:
    """Cohort 1's rows of a cohort table holding cohorts 1 and 2."""
    return select_cohort(read_cohorts(spark, _fresh_table_with_study_cohorts(spark, location)), S.TARGET_ID)


def cohort_counts(spark: SparkSession, location: str) -> DataFrame:
    """Rows of cohorts 1, 2 and 3 in a table holding cohorts 1 and 2."""
    path = _fresh_table_with_study_cohorts(spark, location)
    return counts_of(spark, read_cohorts(spark, path), [S.TARGET_ID, S.OUTCOME_ID, S.PRIOR_DRUG_ID])


def cohort_overlap_counts(spark: SparkSession, location: str) -> DataFrame:
    """Target and outcome sizes and how many target subjects each label marks positive."""
    target = S.target_cohort(spark, location)
    outcome = S.outcome_cohort(spark, location)
    ever = X.label_ever(target, outcome)
    risk = X.label_at_risk(target, outcome)
    first_outcome = outcome.groupBy(F.col("subject_id").alias("_s")).agg(F.min("cohort_start_date").alias("_o"))
    before = target.join(first_outcome, F.col("subject_id") == F.col("_s"), "inner").filter(
        F.col("_o") < F.col("cohort_start_date")
    )
    parts = [
        target.agg(F.count(F.lit(1)).alias("v")).select(F.lit("n_target").alias("k"), "v"),
        outcome.agg(F.count(F.lit(1)).alias("v")).select(F.lit("n_outcome").alias("k"), "v"),
        ever.agg(F.sum("outcome").alias("v")).select(F.lit("n_positive_ever").alias("k"), "v"),
        before.agg(F.countDistinct("subject_id").alias("v")).select(F.lit("n_positive_before_index").alias("k"), "v"),
        risk.agg(F.sum("outcome").alias("v")).select(F.lit("n_positive_at_risk").alias("k"), "v"),
    ]
    long = parts[0]
    for p in parts[1:]:
        long = long.unionByName(p)
    names = ["n_target", "n_outcome", "n_positive_ever", "n_positive_before_index", "n_positive_at_risk"]
    wide = long.groupBy().pivot("k", names).agg(F.first("v"))
    return wide.select(*[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in names])


# --- features ----------------------------------------------------------------


def _target(spark: SparkSession, location: str):
    cdm, _ = S.context(spark, location)
    return cdm, S.target_cohort(spark, location)


def demographics_features(spark: SparkSession, location: str) -> DataFrame:
    cdm, target = _target(spark, location)
    return X.demographics(target, cdm.table("person")).select(
        "subject_id", "year_of_birth", "gender_concept_id", "race_concept_id", "ethnicity_concept_id"
    )


def lookback_join(spark: SparkSession, location: str) -> DataFrame:
    cdm, target = _target(spark, location)
    ev = cdm.table("condition_occurrence")
    return X.lookback(target, ev, "condition_start_date", S.LOOKBACK_DAYS).select(
        "subject_id", "cohort_start_date", "condition_occurrence_id", "condition_concept_id", "condition_start_date"
    )


def ancestor_rollup_join(spark: SparkSession, location: str) -> DataFrame:
    cdm, _ = S.context(spark, location)
    rolled = with_ancestors(lookback_join(spark, location), "condition_concept_id", cdm.table("concept_ancestor"))
    return rolled.select("subject_id", "condition_occurrence_id", "condition_concept_id", "ancestor_concept_id")


BLOCK_TABLES = {
    "condition": "condition_occurrence",
    "drug": "drug_exposure",
    "measurement": "measurement",
    "procedure": "procedure_occurrence",
    "observation": "observation",
    "visit": "visit_occurrence",
}


def _block(spark: SparkSession, location: str, name: str, fan_out: bool = True) -> DataFrame:
    cdm, target = _target(spark, location)
    h = X.Hierarchy(cdm.table("concept_ancestor"))
    days = S.LOOKBACK_DAYS
    events = cdm.table(BLOCK_TABLES[name])
    hot = hot_keys({name: events}, "person_id")[name]
    if name == "condition":
        return X.condition_features(target, events, h, days, hot)
    if name == "drug":
        return X.drug_features(target, events, h, days, fan_out, hot)
    if name == "measurement":
        return X.measurement_features(target, events, h, days, hot)
    if name == "procedure":
        return X.procedure_features(target, events, h, days, hot)
    if name == "observation":
        return X.observation_features(target, events, days, hot)
    return X.visit_features(target, events, days, hot)


def condition_features(spark: SparkSession, location: str) -> DataFrame:
    return _block(spark, location, "condition").select("subject_id", "condition_count")


def drug_features(spark: SparkSession, location: str) -> DataFrame:
    return _block(spark, location, "drug").select(
        "subject_id", "drug_count", "total_days_supply", "total_quantity", "max_common_route"
    )


def drug_features_no_fan_out(spark: SparkSession, location: str) -> DataFrame:
    return _block(spark, location, "drug", fan_out=False).select(
        "subject_id", "drug_count", "total_days_supply", "total_quantity", "max_common_route"
    )


def measurement_features(spark: SparkSession, location: str) -> DataFrame:
    return _block(spark, location, "measurement").select("subject_id", "max_measurement_value", "max_common_unit")


def procedure_features(spark: SparkSession, location: str) -> DataFrame:
    return _block(spark, location, "procedure").select("subject_id", "procedure_count")


def observation_features(spark: SparkSession, location: str) -> DataFrame:
    return _block(spark, location, "observation").select("subject_id", "observation_count", "max_observation_value")


def visit_features(spark: SparkSession, location: str) -> DataFrame:
    return _block(spark, location, "visit").select("subject_id", "visit_count")


def age_feature(spark: SparkSession, location: str) -> DataFrame:
    cdm, target = _target(spark, location)
    return X.with_age(X.demographics(target, cdm.table("person")), S.REF_YEAR).select("subject_id", "age")


def age_at_index(spark: SparkSession, location: str) -> DataFrame:
    cdm, target = _target(spark, location)
    return X.with_age_at_index(X.demographics(target, cdm.table("person"))).select("subject_id", "age")


def _features(spark: SparkSession, location: str, age_at_index: bool = False) -> tuple[DataFrame, DataFrame]:
    cdm, target = _target(spark, location)
    return study.extract_features(cdm, target, S.LOOKBACK_DAYS, S.REF_YEAR, age_at_index), target


def feature_matrix(spark: SparkSession, location: str) -> DataFrame:
    """Demographic and per-domain blocks joined into one row per subject."""
    return _features(spark, location)[0].select(*X.FEATURE_COLUMNS)


def feature_extraction(spark: SparkSession, location: str) -> DataFrame:
    """The study's 15-column matrix, also written as ``plp_features`` CSV."""
    features = _features(spark, location)[0].select(*X.FEATURE_COLUMNS)
    path = S.output_path(spark, location, "plp_features")
    write_csv(features, path)
    return read_csv(spark, path, X.feature_schema(X.FEATURE_COLUMNS))


def csv_sink(spark: SparkSession, location: str) -> DataFrame:
    """Write the feature matrix as headed CSV and read it back with declared types."""
    features = feature_matrix(spark, location)
    path = fresh_work_path(spark, "plp_features")
    write_csv(features, path)
    return read_csv(spark, path, X.feature_schema(X.FEATURE_COLUMNS))


def outcome_label(spark: SparkSession, location: str) -> DataFrame:
    target = S.target_cohort(spark, location)
    return X.label_ever(target, S.outcome_cohort(spark, location)).select("subject_id", "outcome")


def outcome_label_time_at_risk(spark: SparkSession, location: str) -> DataFrame:
    target = S.target_cohort(spark, location)
    return X.label_at_risk(target, S.outcome_cohort(spark, location)).select("subject_id", "outcome")


def labelled_matrix(spark: SparkSession, location: str, at_risk: bool = False, age_at_index: bool = False) -> DataFrame:
    features, target = _features(spark, location, age_at_index)
    outcome = S.outcome_cohort(spark, location)
    return study.attach_outcome(features, target, outcome, at_risk).select(*X.FEATURE_COLUMNS, "outcome")


def keyed_labelled_at_risk(session: SparkSession, location: str) -> DataFrame:
    """The matrix of :func:`labelled_features_at_risk` with the cohort keys, the index date among them."""
    features, target = _features(session, location, True)
    return study.attach_outcome(features, target, S.outcome_cohort(session, location), at_risk=True)


def outcome_attach(spark: SparkSession, location: str) -> DataFrame:
    """Feature rows plus the ever-outcome label, also written as ``plp_final`` CSV."""
    labelled = labelled_matrix(spark, location)
    path = S.output_path(spark, location, "plp_final")
    write_csv(labelled, path)
    return read_csv(spark, path, X.feature_schema(X.FEATURE_COLUMNS + ["outcome"]))


def labelled_features_at_risk(spark: SparkSession, location: str) -> DataFrame:
    """The matrix with age at index and a 0-365-day time-at-risk outcome."""
    return labelled_matrix(spark, location, at_risk=True, age_at_index=True)


def feature_matrix_multi_cohort(spark: SparkSession, location: str) -> DataFrame:
    """Feature matrices of cohorts 1, 3 and 4 in one pass, keyed by cohort and subject."""
    cdm, files = S.context(spark, location)
    definitions = [
        (S.TARGET_DEFINITION, S.TARGET_ID),
        (S.PRIOR_DRUG_DEFINITION, S.PRIOR_DRUG_ID),
        (S.CENSORED_DEFINITION, S.CENSORED_ID),
    ]
    cohorts = S.materialize(build_cohorts(cdm, files, definitions))
    features = study.extract_features(cdm, cohorts, S.LOOKBACK_DAYS, S.REF_YEAR)
    return features.select("cohort_definition_id", *X.FEATURE_COLUMNS)


def feature_matrix_time_windows(spark: SparkSession, location: str) -> DataFrame:
    """Features of each target subject over the last 30, 180 and 365 days, visits included."""
    cdm, target = _target(spark, location)
    features = windowed_features(cdm, target, (30, 180, 365), ref_year=S.REF_YEAR)
    types = X.FEATURE_TYPES | {"visit_count": "bigint"}
    return features.select("subject_id", WINDOW, *[F.col(c).cast(types[c]) for c in [*X.FEATURE_COLUMNS[1:], "visit_count"]])


def feature_profile(spark: SparkSession, location: str) -> DataFrame:
    """Mean, min, exact median, max, missing count and type of each feature column."""
    return profile_of(S.materialize(feature_matrix(spark, location)))


def feature_profile_approx(spark: SparkSession, location: str) -> DataFrame:
    """The profile with an approximate median."""
    return profile_of(S.materialize(feature_matrix(spark, location)), approx=True)


def table_preview(spark: SparkSession, location: str) -> DataFrame:
    """Three person columns, the 20 smallest person ids."""
    person = cdm_source.read_cdm(spark, location, "person", ["person_id", "year_of_birth", "gender_concept_id"])
    return person.orderBy("person_id").limit(20)


def cohort_entry_stream(spark: SparkSession, location: str) -> DataFrame:
    """Stream the condition records into the target cohort and return the cohort's stored rows.

    Progress belongs to the definition and the input files: running the job
    again on the same ones resumes from where it stopped, and a changed
    definition or a new or rewritten file starts afresh.
    """
    from orrery.session import work_path
    from orrery.streaming.cohort_stream import input_version, start_cohort_stream

    version = f"{S.location_key(location)}-{input_version(spark, location, S.TARGET_DEFINITION)}"
    table = work_path(spark, "stream-cohort", version)
    checkpoint = work_path(spark, "stream-progress", version)
    query = start_cohort_stream(spark, location, S.TARGET_DEFINITION, S.TARGET_ID, table, checkpoint)
    query.awaitTermination()
    return select_cohort(read_cohorts(spark, table), S.TARGET_ID)
