"""Classifiers, scores and ROC evaluation with Spark MLlib.

AUC is computed exactly (ties count one half) from per-score class counts
and bucket-offset running totals, so neither a single-partition sort nor
score binning is involved.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orrery.functions.ranking import running_totals, split_hash

# Hyperparameters of the study's three models.
LOGISTIC_REG = 0.0428
LOGISTIC_MAX_ITER = 5000
FOREST_TREES = 100
FOREST_DEPTH = 10
BOOST_ROUNDS = 100
BOOST_DEPTH = 5
BOOST_ETA = 0.1
ROWS_PER_TASK = 50_000  # training rows that a task holds


# Label metadata declaring a binary nominal attribute, so a training set that
# happens to hold one class still yields two-class models.
BINARY_LABEL = {"ml_attr": {"type": "nominal", "num_vals": 2, "name": "label"}}


def binary_label(column: str):
    return F.col(column).cast("double").alias("label", metadata=BINARY_LABEL)


def feature_columns(df: DataFrame, exclude: list[str]) -> list[str]:
    return [c for c in df.columns if c not in exclude]


def assemble(df: DataFrame, label: str = "outcome", exclude: list[str] | None = None, keep: list[str] | None = None) -> DataFrame:
    """``label`` as double and the other columns (minus ``exclude``) as a ``features`` vector."""
    exclude = list(exclude or []) + [label]
    cols = feature_columns(df, exclude)
    vec = VectorAssembler(inputCols=cols, outputCol="features", handleInvalid="keep")
    out = vec.transform(df.withColumn("label", F.col(label).cast("double")))
    return out.select(*(keep or []), "label", "features")


def assembled_arrays(df: DataFrame, label: str = "outcome", key: str = "subject_id") -> DataFrame:
    """``(key, label, features array<double>)`` in the input's column order."""
    out = assemble(df, label, exclude=[key, "split"], keep=[key])
    return out.select(key, "label", vector_to_array("features").alias("features"))


def logistic_l1(reg: float = LOGISTIC_REG, max_iter: int = LOGISTIC_MAX_ITER) -> LogisticRegression:
    """Lasso logistic regression; the penalty is against the mean log loss, features not rescaled."""
    return LogisticRegression(
        elasticNetParam=1.0, regParam=reg, maxIter=max_iter, standardization=False, family="binomial"
    )


def random_forest(trees: int = FOREST_TREES, depth: int = FOREST_DEPTH, seed: int = 42) -> RandomForestClassifier:
    return RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed)


def gradient_boosting(
    rounds: int = BOOST_ROUNDS, depth: int = BOOST_DEPTH, eta: float = BOOST_ETA, seed: int = 42
) -> GBTClassifier:
    """Boosted trees for log loss, standing in for XGBoost with the same settings."""
    return GBTClassifier(maxIter=rounds, maxDepth=depth, stepSize=eta, seed=seed, lossType="logistic")


def study_models(seed: int = 42) -> dict:
    return {
        "logistic_l1": logistic_l1(),
        "random_forest": random_forest(seed=seed),
        "gradient_boosting": gradient_boosting(seed=seed),
    }


def in_fixed_order(rows: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """The same rows in the same partitions and order, however they arrive.

    Estimators draw samples and add up floats partition by partition, so
    that a model would otherwise depend on how its training rows were dealt.
    """
    tasks = max(1, -(-rows.count() // rows_per_task))
    return rows.repartition(tasks, *rows.columns).sortWithinPartitions(*rows.columns)


def fit(train: DataFrame, estimator, label: str = "outcome", exclude: list[str] | None = None) -> PipelineModel:
    """Fit ``estimator`` on ``train`` (features: all columns but ``label`` and ``exclude``)."""
    exclude = list(exclude or []) + [label]
    cols = feature_columns(train, exclude)
    pipe = Pipeline(stages=[VectorAssembler(inputCols=cols, outputCol="features", handleInvalid="keep"), estimator])
    return pipe.fit(in_fixed_order(train).withColumn("label", binary_label(label)))


def score(model: PipelineModel, df: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns plus ``risk``, the positive-class probability."""
    out = model.transform(df)
    return out.select(*keep, vector_to_array("probability").getItem(1).alias("risk"))


def class_counts(scores: DataFrame, score_col: str, label_col: str) -> DataFrame:
    """``(score, pos, neg)``: positives and negatives per distinct score."""
    positive = F.col(label_col).cast("double") == 1.0
    return scores.groupBy(F.col(score_col).cast("double").alias("score")).agg(
        F.count(F.when(positive, 1)).alias("pos"), F.count(F.when(~positive, 1)).alias("neg")
    )


def roc_curve(scores: DataFrame, score_col: str = "risk", label_col: str = "outcome") -> DataFrame:
    """``(threshold, fpr, tpr)`` for each distinct score: shares of each class scoring >= threshold."""
    counts = class_counts(scores, score_col, label_col)
    totals = counts.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N")).collect()[0]
    p, n = F.lit(int(totals["P"] or 0)).cast("double"), F.lit(int(totals["N"] or 0)).cast("double")
    cum = running_totals(counts, "score", ["pos", "neg"])
    # at or above the threshold = total - strictly below
    tp = p - (F.col("pos_cum") - F.col("pos"))
    fp = n - (F.col("neg_cum") - F.col("neg"))
    return cum.select(
        F.col("score").alias("threshold"),
        F.try_divide(fp, n).alias("fpr"),
        F.try_divide(tp, p).alias("tpr"),
    )


def roc_auc(scores: DataFrame, score_col: str = "risk", label_col: str = "outcome") -> float | None:
    """Chance that a random positive outscores a random negative, ties one half; None for one class.

    The per-score class counts (one row per distinct score) are cached for
    the three passes of the running totals, so scoring runs once.
    """
    counts = class_counts(scores, score_col, label_col).cache()
    cum = running_totals(counts, "score", ["neg"])
    below = F.col("neg_cum") - F.col("neg")
    row = cum.agg(
        F.sum(F.col("pos") * below + F.col("pos") * F.col("neg") * F.lit(0.5)).alias("num"),
        F.sum("pos").alias("P"),
        F.sum("neg").alias("N"),
    ).collect()[0]
    counts.unpersist()
    p, n = row["P"] or 0, row["N"] or 0
    if p == 0 or n == 0:
        return None
    return float(row["num"]) / (float(p) * float(n))


def compare_models(
    train: DataFrame, test: DataFrame, models: dict, label: str = "outcome", exclude: list[str] | None = None
) -> list[tuple[str, float | None]]:
    """Fit each model on ``train``, score ``test``, and report its test AUC rounded to 4 decimals.

    The models are fitted concurrently from separate driver threads: each
    fit is a sequence of small Spark jobs, and the scheduler interleaves the
    tasks of the three sequences on the cluster.
    """
    from concurrent.futures import ThreadPoolExecutor

    exclude = list(exclude or [])

    def evaluate(item):
        name, estimator = item
        model = fit(train, estimator, label, exclude)
        auc = roc_auc(score(model, test, [label]), "risk", label)
        return name, None if auc is None else round(auc, 4)

    with ThreadPoolExecutor(max_workers=max(1, len(models))) as pool:
        return list(pool.map(evaluate, models.items()))


def tune(
    train: DataFrame,
    estimator,
    grid: dict,
    label: str = "outcome",
    exclude: list[str] | None = None,
    folds: int = 3,
    seed: int = 42,
    key: str = "subject_id",
) -> list[tuple[dict, float]]:
    """Cross-validated AUC of each parameter combination; folds come from a seeded hash of ``key``."""
    exclude = list(exclude or []) + [label]
    cols = feature_columns(train, exclude + ["_fold"])
    data = VectorAssembler(inputCols=cols, outputCol="features", handleInvalid="keep").transform(
        in_fixed_order(train).withColumn("label", binary_label(label)).withColumn(
            "_fold", F.pmod(split_hash(F.col(key), seed), F.lit(folds)).cast("int")
        )
    )
    builder = ParamGridBuilder()
    for param_name, values in grid.items():
        builder = builder.addGrid(estimator.getParam(param_name), values)
    maps = builder.build()
    cv = CrossValidator(
        estimator=estimator,
        estimatorParamMaps=maps,
        evaluator=BinaryClassificationEvaluator(metricName="areaUnderROC", numBins=0),
        numFolds=folds,
        foldCol="_fold",
        seed=seed,
    )
    fitted = cv.fit(data)
    out = []
    for pm, metric in zip(maps, fitted.avgMetrics):
        out.append(({p.name: v for p, v in pm.items()}, float(metric)))
    return out
