"""Reports on the experiment log. Duplicate log rows are counted once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    desc,
    map_from_entries,
    struct,
    when,
)

from lapsewatch.functions.numbers import finite_or_null, safe_divide
from lapsewatch.functions.rules import is_probability
from lapsewatch.operators.ordering import top_n_per_group
from lapsewatch.sources.run_log import RUN_SETTINGS
from lapsewatch.sources.scratch import materialize


def run_leaderboard(
    run_metrics: DataFrame, run_params: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the `top_n` runs by ROC AUC for each checkpoint and model family, with their precision and recall."""
    true_positives = finite_or_null(col("true_positive"))
    metrics = _pivot_by_run(
        run_metrics,
        "metric",
        "roc_auc",
        "true_positive",
        "false_positive",
        "false_negative",
    )
    runs = materialize(
        metrics.where(is_probability(col("roc_auc")))
        .join(
            _pivot_by_run(run_params, "param", "checkpoint", "model_name").dropna(),
            "run_id",
        )
        .select(
            col("checkpoint").alias("checkpoint_text"),
            "model_name",
            "run_id",
            "roc_auc",
            safe_divide(
                true_positives, true_positives + finite_or_null(col("false_positive"))
            ).alias("churn_precision"),
            safe_divide(
                true_positives, true_positives + finite_or_null(col("false_negative"))
            ).alias("churn_recall"),
        )
    )
    group_cols = ["checkpoint_text", "model_name"]
    return (
        top_n_per_group(runs, group_cols, [desc("roc_auc"), "run_id"], top_n)
        .join(runs.groupBy(group_cols).agg(count("*").alias("n_runs")), group_cols)
        .select(
            *group_cols,
            "place",
            "run_id",
            "roc_auc",
            "churn_precision",
            "churn_recall",
            "n_runs",
        )
    )


def best_runs(run_metrics: DataFrame, run_params: DataFrame) -> DataFrame:
    """Return each model's run with the highest `logged_auc` across checkpoints, with a map of all its `params`."""
    runs = (
        _pivot_by_run(run_metrics, "metric", "roc_auc")
        .where(is_probability(col("roc_auc")))
        .join(
            _pivot_by_run(run_params, "param", "checkpoint", "model_name").dropna(),
            "run_id",
        )
    )
    return (
        top_n_per_group(runs, ["model_name"], [desc("roc_auc"), "run_id"], 1)
        .join(run_params, "run_id")
        .groupBy("model_name", "run_id", col("roc_auc").alias("logged_auc"))
        .agg(
            map_from_entries(collect_set(struct("param", "param_value"))).alias(
                "params"
            )
        )
    )


def hyperparameter_effects(run_metrics: DataFrame, run_params: DataFrame) -> DataFrame:
    """Return ROC AUC summary statistics and the best run for each model family and hyperparameter value."""
    runs = (
        _pivot_by_run(run_metrics, "metric", "roc_auc")
        .where(is_probability(col("roc_auc")))
        .join(_pivot_by_run(run_params, "param", "model_name").dropna(), "run_id")
    )
    hyperparameters = run_params.where(
        ~col("param").isin(*RUN_SETTINGS) & col("param_value").isNotNull()
    )
    best_run = F.min(struct(-col("roc_auc"), "run_id"))
    return (
        hyperparameters.select("run_id", "param", "param_value")
        .distinct()
        .join(runs, "run_id")
        .groupBy("model_name", "param", "param_value")
        .agg(
            count("*").alias("n_runs"),
            avg("roc_auc").alias("mean_auc"),
            F.min("roc_auc").alias("min_auc"),
            F.max("roc_auc").alias("max_auc"),
            best_run["run_id"].alias("best_run_id"),
        )
    )


def _pivot_by_run(run_log: DataFrame, key_col: str, *names: str) -> DataFrame:
    """Pivot the log to one row per run, with a column for each named metric or param."""

    def aggregate_value(name: str) -> Column:
        return F.max(when(col(key_col) == name, col(f"{key_col}_value"))).alias(name)

    return (
        run_log.where(col(key_col).isin(*names))
        .groupBy("run_id")
        .agg(*map(aggregate_value, names))
    )
