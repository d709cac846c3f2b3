"""Logged runs are retrained with their exact parameters, or rejected with the unsupported parameter's name."""

import json

from lapsewatch.models.classifier import ChurnModel
from lapsewatch.plans.retraining import retrain_best_runs
from lapsewatch.sources.literals import create_local_df
from lapsewatch.sources.run_log import RunLog
from lapsewatch.sources.schemas import TABLES
from tests.support import CHECKPOINT, collect_sorted_tuples

SETTINGS = {
    "checkpoint": "2023-05-01",
    "features": "['solved_total', 'days_offline']",
    "target": "target_14d",
}
RUNS = {
    "a": (0.9, {"model_name": "logistic_regression", "C": "0.5", "max_iter": None}),
    "b": (0.9, {"model_name": "logistic_regression", "C": "nonsense"}),
    "c": (float("nan"), {"model_name": "logistic_regression"}),
    "d": (
        0.8,
        {"model_name": "CatBoost", "iterations": "2", "depth": "2", "rsm": "0.5"},
    ),
    "e": (0.7, {"model_name": "random_forest", "max_depth": None}),
    "f": (0.7, {"model_name": "boosted_trees", "features": "['shoe_size']"}),
    "g": (0.7, {"model_name": "nearest_neighbours"}),
    "h": (1.0, {"model_name": "random_forest", "checkpoint": None}),
}


def test_retrains_or_rejects_each_family_and_saves_best_model(spark, awkward, tmp_path):
    metrics = [(run_id, "roc_auc", auc) for run_id, (auc, _) in RUNS.items()]
    params = [
        (run_id, *entry)
        for run_id, (_, overrides) in RUNS.items()
        for entry in (SETTINGS | overrides).items()
    ]
    rows_by_table = {"run_metrics": metrics, "run_params": params}
    tables = [
        create_local_df(spark, rows * 2, TABLES[name])
        for name, rows in rows_by_table.items()
    ]
    log = RunLog(spark, str(tmp_path / "log"))
    result = retrain_best_runs(
        *tables, awkward.features(), CHECKPOINT, log, str(tmp_path / "best")
    )

    assert collect_sorted_tuples(
        result.select("run_id", "refused_param", result.roc_auc.isNull())
    ) == [
        ("a", None, False),
        ("d", None, False),
        ("e", "max_depth", True),
        ("f", "features", True),
        ("g", "model_name", True),
    ]
    (promoted,) = result.where("promoted").collect()
    assert promoted.roc_auc == max(
        row.metric_value for row in log.metrics().where("metric = 'roc_auc'").collect()
    )
    logged_params = collect_sorted_tuples(
        log.params()
        .where("param IN ('C', 'rsm', 'checkpoint')")
        .select("param", "param_value")
    )
    assert logged_params == [
        ("C", "0.5"),
        ("checkpoint", "2024-03-15"),
        ("checkpoint", "2024-03-15"),
        ("rsm", "0.5"),
    ]
    origin = json.loads((tmp_path / "best" / "origin.json").read_text())
    assert (origin["source_run_id"], origin["checkpoint"]) == (
        promoted.run_id,
        "2024-03-15",
    )
    assert ChurnModel.load(str(tmp_path / "best" / "model")).feature_names == [
        "solved_total",
        "days_offline",
    ]
