"""Retrain each model family's best logged run on current data, and promote the best model."""

import ast
import json
from collections.abc import Mapping
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import coalesce, col, lit, when

from lapsewatch.functions.rules import FEATURES, MODEL_NAMES, TARGET
from lapsewatch.models.classifier import ChurnModel, run_concurrently
from lapsewatch.models.examples import Examples, Split
from lapsewatch.models.families import ESTIMATOR_NAMES, HyperparameterError, ModelSpec
from lapsewatch.operators.experiments import best_runs
from lapsewatch.plans.training import build_run_params
from lapsewatch.sources.files import Location
from lapsewatch.sources.literals import create_local_df
from lapsewatch.sources.run_log import RUN_SETTINGS, RunLog, new_run_id
from lapsewatch.sources.scratch import materialize


class _RefitResult(NamedTuple):
    source_run_id: str
    refused_param: str | None
    roc_auc: float | None = None
    model: ChurnModel | None = None


def retrain_best_runs(
    run_metrics: DataFrame,
    run_params: DataFrame,
    features: DataFrame,
    checkpoint: date,
    log: RunLog,
    folder: str,
) -> DataFrame:
    """Refit the best run for each logged model name, and return one row each with its ROC AUC at the checkpoint.

    Parameters are used exactly as logged; `refused_param` reports the first invalid one. Each refit is recorded in
    `log` as a new run. The `promoted` model is saved as `model` in the new `folder`, along with an `origin.json`.
    """
    spark = features.sparkSession
    source_runs = materialize(best_runs(run_metrics, run_params))
    split = Examples.around(features, [checkpoint]).split(checkpoint).checked()
    supported_runs = source_runs.where(
        col("model_name").isin(*MODEL_NAMES, *ESTIMATOR_NAMES)
    ).collect()
    refits = run_concurrently(
        lambda run: _refit(run, split, checkpoint, log), supported_runs
    )

    successful_refits = [refit for refit in refits if refit.model]
    best = min(
        successful_refits,
        key=lambda refit: (-refit.roc_auc, refit.source_run_id.encode()),
        default=None,
    )
    if best:
        lineage = {"source_run_id": best.source_run_id, "checkpoint": str(checkpoint)}
        Location(spark, f"{folder}/origin.json").create(
            json.dumps(lineage | {"features": best.model.feature_names})
        )
        best.model.save(f"{folder}/model")

    results = [(*refit[:3], refit is best) for refit in refits]
    results = create_local_df(
        spark,
        results,
        "run_id string, refused_param string, roc_auc double, promoted boolean",
    )
    return source_runs.join(results, "run_id", "left").select(
        "model_name",
        "run_id",
        "logged_auc",
        *(
            lit(size).cast("bigint").alias(name)
            for name, size in zip(("n_train", "n_test"), split.sizes)
        ),
        when(col("promoted").isNull(), "model_name")
        .otherwise(col("refused_param"))
        .alias("refused_param"),
        "roc_auc",
        coalesce("promoted", lit(False)).alias("promoted"),
    )


def _refit(run: Row, split: Split, checkpoint: date, log: RunLog) -> _RefitResult:
    feature_names = _parse_logged_features(run.params)
    if not feature_names or run.params.get("target") != TARGET:
        return _RefitResult(run.run_id, "target" if feature_names else "features")
    try:
        spec = ModelSpec(
            run.model_name,
            {
                name: run.params[name]
                for name in sorted(run.params.keys() - RUN_SETTINGS)
            },
        )
        model = ChurnModel.fit(spec, split.train.using(feature_names))
    except HyperparameterError as exc:
        return _RefitResult(run.run_id, exc.param)
    evaluation = model.evaluate(split.test)
    log.record(
        new_run_id(),
        evaluation.metrics,
        build_run_params(spec, checkpoint, feature_names, TARGET),
    )
    return _RefitResult(run.run_id, None, evaluation.roc_auc, model)


def _parse_logged_features(params: Mapping[str, str | None]) -> list[str] | None:
    """Parse the logged feature list. Return None if it is malformed or contains unknown or duplicate names."""
    try:
        names = ast.literal_eval(params.get("features") or "")
    except (SyntaxError, TypeError, ValueError):
        return None
    is_valid = isinstance(names, list) and all(
        name in FEATURES and names.count(name) == 1 for name in names
    )
    return names if is_valid else None
