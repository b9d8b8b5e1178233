"""Jobs of the prediction study from the labelled matrix to model AUCs."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orrery.jobs import clinical
from orrery.jobs import common as S
from orrery.operators import models as M
from orrery.operators import prep as P
from orrery.plans import prediction as study
from orrery.plans import risk_model
from orrery.session import fresh_work_path
from orrery.sources.csvio import write_csv

TRAIN_BEFORE = "2020-01-01"
SCORING_DATE = "2023-01-01"


def _labelled(spark: SparkSession, location: str) -> DataFrame:
    return S.materialize(clinical.labelled_matrix(spark, location))


def drop_low_signal_columns(spark: SparkSession, location: str) -> DataFrame:
    return P.drop_columns(_labelled(spark, location), P.LOW_SIGNAL_COLUMNS)


def impute_missing(spark: SparkSession, location: str) -> DataFrame:
    return P.impute(drop_low_signal_columns(spark, location))


def one_hot_encode(spark: SparkSession, location: str) -> DataFrame:
    return P.one_hot(S.materialize(impute_missing(spark, location)), P.DEMOGRAPHIC_COLUMNS)


def standardize(spark: SparkSession, location: str) -> DataFrame:
    return P.standardize(S.materialize(one_hot_encode(spark, location)), P.SCALED_COLUMNS)


def cast_features(spark: SparkSession, location: str) -> DataFrame:
    return P.cast_features(standardize(spark, location), ["subject_id", "outcome"])


def preprocessed(spark: SparkSession, location: str, seed: int = S.SEED) -> DataFrame:
    """All preprocessing steps plus ``split``, materialized once."""
    return S.materialize(study.preprocess(_labelled(spark, location), seed))


def train_test_split_report(prepared: DataFrame) -> None:
    """Print the train and test sizes and the feature count of a split frame."""
    sizes = {r["split"]: r["n"] for r in prepared.groupBy("split").agg(F.count(F.lit(1)).alias("n")).collect()}
    n_features = len(prepared.columns) - 3
    print(f"train rows {sizes.get('train', 0)}, test rows {sizes.get('test', 0)}, features {n_features}")


def train_test_split(spark: SparkSession, location: str) -> DataFrame:
    """Subject ids with their exact-size seeded split; sizes and feature count are printed."""
    prepared = preprocessed(spark, location)
    train_test_split_report(prepared)
    return prepared.select("subject_id", "split")


def assemble_features(spark: SparkSession, location: str) -> DataFrame:
    return M.assembled_arrays(S.materialize(cast_features(spark, location)), "outcome", "subject_id")


def preprocess_features(spark: SparkSession, location: str) -> DataFrame:
    """Preprocessed rows with ``split``; train and test are also written as CSV."""
    prepared = preprocessed(spark, location)
    train_test_split_report(prepared)
    out = S.output_path(spark, location, "split")
    write_csv(prepared.filter(F.col("split") == "train").drop("split"), f"{out}/train")
    write_csv(prepared.filter(F.col("split") == "test").drop("split"), f"{out}/test")
    return prepared


def _fit_and_score(spark: SparkSession, location: str, estimator) -> DataFrame:
    prepared = preprocessed(spark, location)
    train = prepared.filter(F.col("split") == "train").drop("split")
    test = prepared.filter(F.col("split") == "test").drop("split")
    model = M.fit(train, estimator, "outcome", ["subject_id"])
    return M.score(model, test, ["subject_id", "outcome"])


def logistic_l1(spark: SparkSession, location: str) -> DataFrame:
    return _fit_and_score(spark, location, M.logistic_l1())


def random_forest(spark: SparkSession, location: str) -> DataFrame:
    return _fit_and_score(spark, location, M.random_forest(seed=S.SEED))


def gradient_boosting(spark: SparkSession, location: str) -> DataFrame:
    return _fit_and_score(spark, location, M.gradient_boosting(seed=S.SEED))


def risk_scores(spark: SparkSession, location: str) -> DataFrame:
    """A forest fitted on the train rows scores every row, train and test."""
    prepared = preprocessed(spark, location)
    train = prepared.filter(F.col("split") == "train").drop("split")
    model = M.fit(train, M.random_forest(seed=S.SEED), "outcome", ["subject_id", "split"])
    return M.score(model, prepared, ["subject_id", "split", "outcome"])


def _condition_scores(spark: SparkSession, location: str) -> DataFrame:
    labelled = clinical.labelled_matrix(spark, location)
    return labelled.select(F.coalesce("condition_count", F.lit(0)).cast("double").alias("score"), "outcome")


def roc_curve(spark: SparkSession, location: str) -> DataFrame:
    """ROC points of the condition count against the ever-outcome label."""
    return M.roc_curve(S.materialize(_condition_scores(spark, location)), "score", "outcome")


def roc_auc(spark: SparkSession, location: str) -> DataFrame:
    """Exact AUC of the condition count against the ever-outcome label."""
    auc = M.roc_auc(S.materialize(_condition_scores(spark, location)), "score", "outcome")
    return spark.createDataFrame([(auc,)], "auc double")


def model_comparison(spark: SparkSession, location: str) -> DataFrame:
    """Test AUC of the three study models fitted on one split."""
    prepared = preprocessed(spark, location)
    train = prepared.filter(F.col("split") == "train").drop("split")
    test = prepared.filter(F.col("split") == "test").drop("split")
    results = M.compare_models(train, test, M.study_models(S.SEED), "outcome", ["subject_id"])
    return spark.createDataFrame(results, "model string, auc double")


def model_tuning(spark: SparkSession, location: str) -> DataFrame:
    """Cross-validated AUC of forest settings on the train rows (3 folds by hashed subject id)."""
    prepared = preprocessed(spark, location)
    train = prepared.filter(F.col("split") == "train").drop("split")
    grid = {"numTrees": [20, 50], "maxDepth": [3, 5]}
    results = M.tune(train, M.random_forest(seed=S.SEED), grid, "outcome", ["subject_id"], folds=3, seed=S.SEED)
    rows = [("random_forest", int(p["numTrees"]), int(p["maxDepth"]), float(auc)) for p, auc in results]
    return spark.createDataFrame(rows, "model string, num_trees int, max_depth int, cv_auc double")


def temporal_validation(spark: SparkSession, location: str) -> DataFrame:
    """The study's models fitted on index dates before 2020 and held against later outcomes."""
    labelled = S.materialize(clinical.keyed_labelled_at_risk(spark, location))
    return risk_model.validate_over_time(labelled, TRAIN_BEFORE, M.study_models(S.SEED))


def current_risk_scores(spark: SparkSession, location: str) -> DataFrame:
    """Subjects in the target cohort on the scoring date, ranked by their risk of the outcome in the year after."""
    labelled = S.materialize(clinical.keyed_labelled_at_risk(spark, location))
    known = labelled.filter(F.date_add("cohort_start_date", 365) <= F.to_date(F.lit(SCORING_DATE)))
    path = S.output_path(spark, location, "risk-model")
    risk_model.RiskModel.fit(known, M.random_forest(seed=S.SEED)).save(spark, path)
    cdm, _ = S.context(spark, location)
    target = S.target_cohort(spark, location)
    return risk_model.current_risks(cdm, target, risk_model.RiskModel.load(spark, path), SCORING_DATE)


def prediction_study(spark: SparkSession, location: str) -> DataFrame:
    """The whole study: cohorts, features, labels, preprocessing, three models, test AUCs."""
    settings = study.StudySettings(
        location=location,
        output=fresh_work_path(spark, "study"),
        cohort_table=S.cohort_table_path(spark, location),
        seed=S.SEED,
        ref_year=S.REF_YEAR,
    )
    return study.run_study(spark, settings)

