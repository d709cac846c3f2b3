"""Train a single model from a feature table or a configuration file, with optional experiment tracking."""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.config import ConfigError, JobConfig, read_config
from lapsewatch.functions.rules import FEATURES, TARGET
from lapsewatch.models.backtests import METRICS_SCHEMA, SIZES_SCHEMA
from lapsewatch.models.classifier import ChurnModel, Evaluation
from lapsewatch.models.examples import Examples, Split
from lapsewatch.models.families import ModelSpec
from lapsewatch.plans.feature_table import features_from_exports
from lapsewatch.sources.literals import create_local_df
from lapsewatch.sources.run_log import RUN_SETTINGS, RunLog, new_run_id
from lapsewatch.sources.scratch import scratch_scope


class Experiment(NamedTuple):
    """The result of a completed training run."""

    run_id: str
    split: Split
    model: ChurnModel
    evaluation: Evaluation


def build_features_from_config(
    spark: SparkSession, config: JobConfig, multiline: bool = True
) -> DataFrame:
    """Compute features from the exports specified in `config`."""
    paths = config.submissions_path, config.course_structure_path
    return features_from_exports(
        spark, *paths, config.first_course_day, config.admin_ids, multiline
    )


def build_run_params(
    spec: ModelSpec, checkpoint: date, feature_names: Sequence[str], target: str
) -> dict[str, object]:
    """Return the parameters to log for a run: its settings and explicitly set hyperparameters."""
    return (
        dict(
            zip(
                RUN_SETTINGS, (checkpoint, spec.model_name, list(feature_names), target)
            )
        )
        | spec.params
    )


def run_experiment(
    features: DataFrame,
    checkpoint: date,
    spec: ModelSpec,
    feature_names: Sequence[str] = FEATURES,
    target: str = TARGET,
    log: RunLog | None = None,
) -> Experiment:
    """Fit before the checkpoint and evaluate on it. With a `log`, record the run once its evaluation is done."""
    split = (
        Examples.around(features, [checkpoint], feature_names, target)
        .split(checkpoint)
        .checked()
    )
    model = ChurnModel.fit(spec, split.train)
    run = Experiment(new_run_id(), split, model, model.evaluate(split.test))
    if log:
        log.record(
            run.run_id,
            run.evaluation.metrics,
            build_run_params(spec, checkpoint, feature_names, target),
        )
    return run


@scratch_scope()
def train_and_evaluate(
    spark: SparkSession,
    config_path: str,
    log_path: str | None = None,
    model_path: str | None = None,
    multiline: bool = True,
) -> DataFrame:
    """Backtest the model defined in a configuration file, and return one row with the split sizes and five metrics.

    The run is logged to `log_path` only if the configuration enables tracking, and the model is saved only if
    `model_path` is given. Labels are derived from the full submission log, so leakage makes the metrics optimistic;
    `models.backtests.leak_free_backtest` measures the bias.
    """
    config = read_config(spark, config_path)
    if config.use_tracking and not log_path:
        raise ConfigError(
            "Tracking is switched on, but no folder was given for the run log"
        )
    log = RunLog(spark, log_path) if config.use_tracking else None
    features = build_features_from_config(spark, config, multiline)
    run = run_experiment(
        features, config.checkpoint, config.recipe, config.features, config.target, log
    )
    if model_path:
        run.model.save(model_path)
    row = (*run.split.sizes, *run.evaluation.metrics.values())
    return create_local_df(spark, [row], f"{SIZES_SCHEMA}, {METRICS_SCHEMA}")
