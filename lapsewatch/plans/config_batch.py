"""Run a table of training configurations as a single resumable batch."""

import logging
import threading
from collections import defaultdict
from collections.abc import Sequence
from datetime import date
from itertools import islice

from py4j.protocol import Py4JJavaError
from pyspark.errors import IllegalArgumentException, PySparkException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col

from lapsewatch.models.backtests import METRICS_SCHEMA, backtest
from lapsewatch.models.classifier import Evaluation, run_concurrently
from lapsewatch.models.examples import Examples
from lapsewatch.models.families import HyperparameterError, ModelSpec
from lapsewatch.operators.configs import OK, check_train_configs
from lapsewatch.operators.features import churn_features
from lapsewatch.operators.metrics import METRICS
from lapsewatch.plans.training import build_run_params
from lapsewatch.sources.literals import create_local_df
from lapsewatch.sources.run_log import RunLog, new_run_id
from lapsewatch.sources.tables import KeyedTable

logger = logging.getLogger(__name__)

_CONFIGS_PER_CHUNK = 32


class BatchError(RuntimeError):
    """Some runs failed for reasons unrelated to their configuration. All other runs completed and were persisted."""


class ConfigBatch:
    """A resumable training batch that persists each configuration's validation status and each run's result.

    A result is persisted with its run id before it is logged, and logging is idempotent. After an interruption at any
    point, a restart fits only the unfinished configurations, and every tracked run is logged exactly once.
    """

    def __init__(self, spark: SparkSession, path: str, log: RunLog):
        self.spark = spark
        self.log = log
        self.verdicts = KeyedTable(
            spark,
            f"{path}/verdicts",
            "config_id bigint, verdict string, n_train bigint, n_test bigint",
            ["config_id"],
        )
        self.results = KeyedTable(
            spark,
            f"{path}/results",
            f"config_id bigint, run_id string, {METRICS_SCHEMA}, error string",
            ["config_id"],
        )
        self._writing = threading.Lock()

    def run(self, configs: DataFrame, daily: DataFrame) -> DataFrame:
        """Return split sizes and metrics per valid configuration. Metrics are null if a hyperparameter is invalid.

        `daily` must be a persisted `daily_counts` table that goes back to the earliest configured start date.
        """
        self.verdicts.replace(new_run_id(), check_train_configs(configs, daily))
        valid = configs.join(
            self.verdicts.read().where(col("verdict") == OK), "config_id"
        )
        config_iter = (
            valid.join(self.results.read(), "config_id", "left")
            .orderBy("first_course_day")
            .toLocalIterator()
        )
        failed_ids = []
        while chunk := list(islice(config_iter, _CONFIGS_PER_CHUNK)):
            for config in chunk:
                if config.run_id and not config.error:
                    self._track(
                        config, config.run_id, {name: config[name] for name in METRICS}
                    )
            failed_ids += self._fit_all(
                [config for config in chunk if not config.run_id], daily
            )
        if failed_ids:
            raise BatchError(
                f"Configurations {failed_ids} broke off; start the batch again to retry them"
            )
        is_logged = col("use_tracking") & col("error").isNull()
        return valid.join(self.results.read(), "config_id").select(
            "config_id",
            "model_name",
            "n_train",
            "n_test",
            *METRICS,
            is_logged.alias("logged"),
        )

    def _fit_all(self, configs: Sequence[Row], daily: DataFrame) -> list[int]:
        """Fit the configurations and return the failed ids. Configurations with the same start date share examples."""
        checkpoints = defaultdict(set)
        for config in configs:
            checkpoints[config.first_course_day].add(
                date.fromisoformat(config.checkpoint_day)
            )

        def build_examples(start_day: str) -> Examples:
            features = churn_features(
                daily.where(col("day") >= date.fromisoformat(start_day))
            )
            return Examples.around(features, checkpoints[start_day])

        examples = dict(zip(checkpoints, run_concurrently(build_examples, checkpoints)))
        finished = run_concurrently(
            lambda config: self._fit(config, examples[config.first_course_day]), configs
        )
        return [config.config_id for config, done in zip(configs, finished) if not done]

    def _fit(self, config: Row, examples: Examples) -> bool:
        split = examples.using(config.feature_names).split(
            date.fromisoformat(config.checkpoint_day)
        )
        result, error = Evaluation(), None
        try:
            result = backtest(_recipe_from_config(config), split)
        except (HyperparameterError, IllegalArgumentException) as exc:
            error = str(exc)
        except (PySparkException, Py4JJavaError):
            logger.exception("Configuration %s broke off", config.config_id)
            return False
        run_id = new_run_id()
        row = (config.config_id, run_id, *result.metrics.values(), error)
        with self._writing:
            self.results.upsert(
                run_id, create_local_df(self.spark, [row], self.results.schema)
            )
            if not error:
                self._track(config, run_id, result.metrics)
        return True

    def _track(self, config: Row, run_id: str, metrics: dict[str, float]) -> None:
        if config.use_tracking:
            params = build_run_params(
                _recipe_from_config(config),
                config.checkpoint_day,
                config.feature_names,
                config.target_name,
            )
            self.log.record(run_id, metrics, params)


def _recipe_from_config(config: Row) -> ModelSpec:
    """Build a `ModelSpec` from a config row. Duplicate parameters take the last value; nulls use the default."""
    params = dict(entry for entry in config.model_params if entry is not None)
    return ModelSpec(
        config.model_name,
        {name: value for name, value in params.items() if value is not None},
    )
