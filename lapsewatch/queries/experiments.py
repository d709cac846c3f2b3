"""Queries for training configurations and experiment tracking."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.models.families import SEED, ModelSpec
from lapsewatch.operators import configs, experiments
from lapsewatch.plans import retraining
from lapsewatch.plans.config_batch import ConfigBatch
from lapsewatch.plans.training import run_experiment
from lapsewatch.queries.programme import Programme
from lapsewatch.sources.run_log import RunLog


def check_train_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each training configuration and report its train and test set sizes."""
    programme = Programme(spark, data_dir)
    return configs.check_train_configs(
        programme.table("train_configs"), programme.daily_submits(since=date.min)
    )


def run_config_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all valid training configurations as one batch and return their metrics."""
    programme = Programme(spark, data_dir)
    batch = ConfigBatch(spark, programme.state_path("batch"), _copy_run_log(programme))
    return batch.run(
        programme.table("train_configs"), programme.daily_counts(since=date.min)
    )


def tracked_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record a new random forest run in a writable copy of the run log and return its entries."""
    programme = Programme(spark, data_dir)
    run_log = _copy_run_log(programme)
    spec = ModelSpec(
        "random_forest", {"random_state": SEED, "n_estimators": 100, "max_depth": 10}
    )
    return run_log.entries(
        run_experiment(
            programme.features(), programme.checkpoint, spec, log=run_log
        ).run_id
    )


def retrain_best_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain each model family on current data with its best logged parameters and save the best model."""
    programme = Programme(spark, data_dir)
    run_tables = programme.table("run_metrics"), programme.table("run_params")
    run_log = _copy_run_log(programme)
    output_dir = programme.new_path("promoted")
    return retraining.retrain_best_runs(
        *run_tables, programme.features(), programme.checkpoint, run_log, output_dir
    )


def run_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three logged runs for each checkpoint and model family."""
    programme = Programme(spark, data_dir)
    return experiments.run_leaderboard(
        programme.table("run_metrics"), programme.table("run_params")
    )


def hyperparameter_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the ROC AUC of logged runs by hyperparameter value."""
    programme = Programme(spark, data_dir)
    return experiments.hyperparameter_effects(
        programme.table("run_metrics"), programme.table("run_params")
    )


def _copy_run_log(programme: Programme) -> RunLog:
    run_log = RunLog(programme.spark, programme.state_path("run_log"))
    run_log.start_from(programme.table("run_metrics"), programme.table("run_params"))
    return run_log
