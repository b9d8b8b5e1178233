"""Using the study's models on patients they were not fitted on: later ones, and those of today.

A model is stored with the values that its preparation took from the training
rows, so it can score new subjects without those rows.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orrery.functions.ranking import running_totals
from orrery.operators import features as X
from orrery.operators import models as M
from orrery.operators.prep import Preparation
from orrery.plans.prediction import extract_features
from orrery.session import materialize
from orrery.sources.cdm import Cdm

INPUT = X.FEATURE_COLUMNS


@dataclass(frozen=True)
class RiskModel:
    """A fitted classifier and the preparation it was fitted with."""

    preparation: Preparation
    model: PipelineModel

    @classmethod
    def fit(cls, labelled: DataFrame, estimator, preparation: Preparation | None = None) -> RiskModel:
        """Fit on feature rows with ``outcome``; nothing but these rows is looked at."""
        rows = labelled.select(*INPUT, "outcome")
        preparation = preparation or Preparation.fit(rows.drop("subject_id", "outcome"))
        return cls(preparation, M.fit(preparation.apply(rows), estimator, "outcome", ["subject_id"]))

    def risks(self, features: DataFrame, keep: tuple[str, ...] = ("subject_id",)) -> DataFrame:
        """The columns in ``keep`` plus ``risk``, the probability of the outcome."""
        rows = features.select(*dict.fromkeys([*INPUT, *keep]))
        return M.score(self.model, self.preparation.apply(rows, tuple({"subject_id", *keep})), list(keep))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write to ``path``, replacing an older model."""
        self.model.write().overwrite().save(f"{path}/model")
        values = spark.createDataFrame([(self.preparation.to_json(),)], "value string")
        values.coalesce(1).write.mode("overwrite").text(f"{path}/preparation")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RiskModel:
        values = spark.read.text(f"{path}/preparation", wholetext=True).first()[0]
        return cls(Preparation.from_json(values), PipelineModel.load(f"{path}/model"))


def current_risks(cdm: Cdm, cohort: DataFrame, model: RiskModel, day: str) -> DataFrame:
    """``(subject_id, risk, risk_rank)`` of the subjects in ``cohort`` on ``day``, from their history up to that day.

    ``risk_rank`` is 1 plus the number of subjects with a higher risk.  It
    comes from running totals over the distinct risks, not from one sorted window.
    """
    today = F.to_date(F.lit(day))
    present = cohort.filter((F.col("cohort_start_date") <= today) & (F.col("cohort_end_date") >= today))
    present = materialize(present.withColumn("cohort_start_date", today), "present")
    features = X.cohort_index(present).join(extract_features(cdm, present, age_at_index=True), X.KEYS, "left")
    scored = materialize(model.risks(features), "risks")
    counts = materialize(scored.groupBy("risk").agg(F.count(F.lit(1)).alias("n")), "risk-counts")
    total = scored.count()
    ranks = running_totals(counts, "risk", ["n"]).select("risk", (F.lit(total + 1) - F.col("n_cum")).cast("bigint").alias("risk_rank"))
    return scored.join(ranks, "risk").select("subject_id", "risk", "risk_rank")


def validate_over_time(labelled: DataFrame, train_before: str, models: dict) -> DataFrame:
    """Each model fitted on index dates before ``train_before``, held against the outcomes of later ones.

    ``labelled`` has the cohort keys, the features and ``outcome``, and is read
    several times.  The preparation is fitted on the earlier rows too.  Returns
    ``(model, n_train, n_test, n_test_outcomes, expected_outcomes, auc)``;
    ``auc`` is null when earlier or later rows hold one class, and so is
    ``expected_outcomes`` without earlier rows.
    """
    earlier = F.col("cohort_start_date") < F.to_date(F.lit(train_before))
    train, test = labelled.filter(earlier), labelled.filter(~earlier)
    count = lambda rows: rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("outcome"), F.lit(0))).first()
    (n_train, train_outcomes), (n_test, test_outcomes) = count(train), count(test)
    preparation = Preparation.fit(train.select(*INPUT[1:])) if n_train else None

    def validate(item: tuple) -> tuple:
        name, estimator = item
        expected = auc = None
        if n_train:
            scored = RiskModel.fit(train, estimator, preparation).risks(test, ("subject_id", "outcome")).cache()
            expected = scored.agg(F.coalesce(F.sum("risk"), F.lit(0.0))).first()[0]
            if 0 < train_outcomes < n_train:
                auc = M.roc_auc(scored)
            scored.unpersist()
        return name, n_train, n_test, int(test_outcomes), expected, auc

    with ThreadPoolExecutor(max_workers=max(1, len(models))) as pool:
        rows = list(pool.map(validate, models.items()))
    schema = "model string, n_train bigint, n_test bigint, n_test_outcomes bigint, expected_outcomes double, auc double"
    return labelled.sparkSession.createDataFrame(rows, schema)
