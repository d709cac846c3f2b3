"""Calibrate a model's predicted probabilities using its historical scores and observed outcomes."""

from functools import reduce

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, lit

from lapsewatch.models.classifier import run_concurrently
from lapsewatch.operators.scores import (
    BATCH_KEYS,
    get_latest_checkpoints,
    get_valid_scores,
)
from lapsewatch.sources.scratch import materialize


def calibrate_scores(past_scores: DataFrame, labelled_scores: DataFrame) -> DataFrame:
    """Return each model's latest batch with a `calibrated_proba` column that is monotonic in the original score.

    Calibration uses an isotonic regression of label on score, fitted on the model's earlier batches. The result is
    null for a model with no history. MLlib pools each score range in parallel, then merges only the pooled results.
    """
    model_name = col("model_name")
    latest_checkpoints = get_latest_checkpoints(past_scores)
    outcomes = materialize(
        labelled_scores.join(
            latest_checkpoints.withColumnRenamed("checkpoint_day", "latest_day"),
            "model_name",
        )
        .where(col("checkpoint_day") < col("latest_day"))
        .groupBy("model_name", "pred_proba")
        .agg(avg("label").alias("label"), count("*").cast("double").alias("weight"))
    )
    latest_scores = materialize(
        get_valid_scores(
            past_scores.join(latest_checkpoints, list(BATCH_KEYS), "left_semi")
        )
    )

    def calibrate_model(name: str) -> DataFrame:
        regression = IsotonicRegression(
            featuresCol="pred_proba",
            weightCol="weight",
            predictionCol="calibrated_proba",
        )
        return regression.fit(outcomes.where(model_name == name)).transform(
            latest_scores.where(model_name == name)
        )

    models_with_history = [
        row.model_name for row in outcomes.select(model_name).distinct().collect()
    ]
    uncalibrated = latest_scores.where(
        ~model_name.isin(models_with_history)
    ).withColumn("calibrated_proba", lit(None).cast("double"))
    batches = reduce(
        DataFrame.unionByName,
        run_concurrently(calibrate_model, models_with_history),
        uncalibrated,
    )
    return batches.select(
        "model_name", "user_id", "checkpoint_day", "pred_proba", "calibrated_proba"
    )
