"""Heart checks: a saved risk model, its scores and its weights."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import MinMaxScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import models as M
from strata.operators.features import assign_folds
from strata.operators.relational import drop_incomplete
from strata.session import new_location
from strata.sources.files import read_table

MEASURES = ["age", "sex", "cp", "trestbps", "chol", "fbs", "restecg", "thalach", "exang", "oldpeak", "slope", "ca", "thal"]


def checks(spark: SparkSession, folder: str) -> DataFrame:
    """The checks, repeated ones once."""
    return read_table(spark, folder, "heart_checks").dropDuplicates(["check_id"])


def fit_risk_model(people: DataFrame) -> PipelineModel:
    """Logistic model of ``target`` on the measures scaled to 0..1, fitted to the rows that miss nothing.

    It minimises the summed log loss plus half the squared weights; the intercept isn't penalised.
    """
    clean = drop_incomplete(people, [*MEASURES, "target"])
    estimator = M.logistic(1.0, clean.count(), max_iter=1000).setFeaturesCol("scaled").setLabelCol("target").setTol(1e-10)
    return Pipeline(stages=[VectorAssembler(inputCols=MEASURES, outputCol="measures"),
                            MinMaxScaler(inputCol="measures", outputCol="scaled"), estimator]).fit(clean)


def heart_risk_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Save the model with its scaling and score everyone whose measures are complete; the others are written apart."""
    people, run = checks(spark, folder), new_location(spark, "heart_risk")
    fit_risk_model(people).write().save(f"{run}/model")
    complete = drop_incomplete(people, MEASURES)
    people.join(complete, "check_id", "left_anti").write.parquet(f"{run}/not_scored")
    scored = M.predict(complete, M.load_model(f"{run}/model"), "predicted", "probability")
    return scored.select("check_id", "probability", F.col("predicted").cast("int").alias("predicted"))


def heart_feature_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Weight of each measure in the risk model, by name."""
    model = fit_risk_model(checks(spark, folder)).stages[-1]
    return M.feature_weights(model, MEASURES).where("feature <> '(intercept)'")


def heart_feature_ablation(spark: SparkSession, folder: str) -> DataFrame:
    """How much accuracy the risk model loses in cross-validation without each measure."""
    clean = drop_incomplete(checks(spark, folder), [*MEASURES, "target"])
    vectors = VectorAssembler(inputCols=MEASURES, outputCol="measures").transform(clean)
    scaled = MinMaxScaler(inputCol="measures", outputCol=M.FEATURES).fit(vectors).transform(vectors)
    folds = assign_folds(scaled.withColumn(M.LABEL, F.col("target").cast("double")), "check_id", 5, stratify="target")
    rows = M.training_table(folds.select(M.FEATURES, M.LABEL, "fold"))
    losses = M.ablate_features(rows, MEASURES, lambda n: M.logistic(1.0, n))
    rows.unpersist()
    return losses
