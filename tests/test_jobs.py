"""End-to-end job tests using input files, configs and the CLI."""

import csv
from datetime import date
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
import yaml
from pyspark.errors import PySparkRuntimeError

from lapsewatch.cli import main
from lapsewatch.config import ConfigError, JobConfig, parse_config, read_config
from lapsewatch.models.examples import SplitError
from lapsewatch.operators.metrics import METRICS
from lapsewatch.plans.config_batch import BatchError, ConfigBatch
from lapsewatch.plans.feature_table import build_feature_table
from lapsewatch.plans.scoring import score_at_checkpoint
from lapsewatch.plans.training import train_and_evaluate
from lapsewatch.queries import (
    experiments,
    features_sql,
    modelling,
    monitoring_sql,
    stages_sql,
    upkeep,
)
from lapsewatch.sources.run_log import RUN_SETTINGS, RunLog
from tests.awkward import ADMIN, START
from tests.support import (
    assert_same_rows,
    get_file_mtimes,
    run_sql,
    run_sql_to_pandas,
    collect_sorted_tuples,
)

EXAMPLE_CONFIG_PATH = Path(__file__).parents[1] / "configs" / "backtest.example.yaml"


@pytest.fixture(scope="module")
def exports(awkward_dir, tmp_path_factory):
    paths = {}
    for name in ("submissions", "course_structure", "gradebook"):
        table = pq.read_table(f"{awkward_dir}/{name}.parquet")
        paths[name] = str(tmp_path_factory.mktemp("exports") / f"{name}.csv")
        with open(paths[name], "w", newline="", encoding="utf-8") as file:
            writer = csv.DictWriter(file, sorted(table.column_names))
            writer.writeheader()
            writer.writerows(table.to_pylist())
    return paths


@pytest.fixture
def config_file(exports, tmp_path):
    def write_config(**overrides):
        settings = yaml.safe_load(EXAMPLE_CONFIG_PATH.read_text()) | {
            "submissions_path": exports["submissions"],
            "course_structure_path": exports["course_structure"],
            "admin_ids": [ADMIN],
            "model_name": "logistic_regression",
            "model_params": {"C": 0.5, "random_state": None},
        }
        (tmp_path / "job.yaml").write_text(yaml.safe_dump(settings | overrides))
        return str(tmp_path / "job.yaml")

    return write_config


def test_example_config_is_valid(spark):
    config = read_config(spark, str(EXAMPLE_CONFIG_PATH))
    assert (config.checkpoint, config.admin_ids, config.use_tracking) == (
        date(2024, 3, 15),
        (1001, 1002),
        False,
    )


def test_config_validation_reports_all_errors():
    settings = yaml.safe_load(EXAMPLE_CONFIG_PATH.read_text())
    for name in settings:
        with pytest.raises(ConfigError, match=f"^{name} is missing$"):
            parse_config(settings | {name: None})
    invalid = {
        "admin_ids": [1, True],
        "checkpoint": "2024-02-30",
        "features": "all",
        "use_tracking": 1,
        "depth": 3,
    }
    with pytest.raises(ConfigError) as exc_info:
        parse_config(settings | invalid)
    assert {error.split()[0] for error in str(exc_info.value).split("; ")} == set(
        invalid
    )
    with pytest.raises(ConfigError, match="Unknown model"):
        parse_config(settings | {"model_name": "catboost"})


def test_config_accepts_catboost_and_mlflow_aliases():
    settings = yaml.safe_load(
        EXAMPLE_CONFIG_PATH.read_text().replace(
            "use_tracking: false", "use_mlflow: true"
        )
    )
    config = parse_config(settings | {"model_name": "CatBoost"})
    assert (config.model_name, config.use_tracking) == ("boosted_trees", True)


def test_feature_table_from_csv(spark, exports, awkward_dir, tmp_path):
    output_path = str(tmp_path / "features")
    build_feature_table(
        spark,
        exports["submissions"],
        exports["course_structure"],
        START,
        [ADMIN],
        output_path,
    )
    assert_same_rows(
        spark.read.parquet(output_path),
        run_sql(awkward_dir, features_sql.FEATURE_TABLE),
    )


def test_run_is_logged_only_when_tracked_and_successful(
    spark, awkward, config_file, tmp_path
):
    log = RunLog(spark, str(tmp_path / "log"))
    log.start_from(awkward.table("run_metrics"), awkward.table("run_params"))
    untracked_metrics = train_and_evaluate(spark, config_file(), log.path).first()
    with pytest.raises(SplitError):
        train_and_evaluate(
            spark, config_file(use_tracking=True, checkpoint="2024-01-10"), log.path
        )
    with pytest.raises(ConfigError, match="no folder was given"):
        train_and_evaluate(spark, config_file(use_tracking=True))
    assert_same_rows(log.metrics(), awkward.table("run_metrics"))
    assert_same_rows(log.params(), awkward.table("run_params"))

    main(["train", "--config", config_file(use_tracking=True), "--run-log", log.path])
    ((run_id,),) = collect_sorted_tuples(
        log.metrics()
        .select("run_id")
        .subtract(awkward.table("run_metrics").select("run_id"))
    )
    assert_same_rows(
        log.params().where(f"run_id <> '{run_id}'"), awkward.table("run_params")
    )
    assert {
        row.name: row[f"{row.kind}_value"] for row in log.entries(run_id).collect()
    } == {
        **{name: pytest.approx(untracked_metrics[name]) for name in METRICS},
        "checkpoint": "2024-03-15",
        "model_name": "logistic_regression",
        "features": "['days_offline', 'solved_total', 'success_rate_14d', 'avg_submits_14d']",
        "target": "target_14d",
        "C": "0.5",
        "random_state": None,
    }


def test_scoring_covers_all_users_at_checkpoint(
    spark, awkward_dir, config_file, tmp_path
):
    main(
        [
            "score",
            "--config",
            config_file(features=["days_offline"]),
            "--output",
            str(tmp_path / "scores"),
        ]
    )
    scores = spark.read.parquet(str(tmp_path / "scores")).toPandas()
    assert sorted(scores.user_id) == sorted(
        run_sql_to_pandas(awkward_dir, stages_sql.CHECKPOINT_LABELS).user_id
    )
    assert (scores.target_14d == (scores.pred_proba > 0.5)).all()


def test_risk_report_from_csv(spark, exports, awkward_dir, tmp_path):
    path_args = [f"--{name.replace('_', '-')}={path}" for name, path in exports.items()]
    options = [
        f"--first-course-day={START}",
        f"--admin-ids={ADMIN}",
        "--checkpoint=2024-03-15",
        "--threshold=80",
    ]
    main(["report", *path_args, *options, f"--output={tmp_path / 'report'}"])
    report = pq.read_table(tmp_path / "report")
    expected = run_sql(awkward_dir, monitoring_sql.RISK_REPORT_FROM_SCORES)
    assert_same_rows(
        report.select(["user_id", "points"]), expected.select(["user_id", "points"])
    )
    report_pdf = report.to_pandas()
    checkpoint_users = set(
        run_sql_to_pandas(awkward_dir, stages_sql.CHECKPOINT_LABELS).user_id
    )
    assert list(report_pdf.row_index) == list(range(len(report_pdf)))
    assert list(report_pdf.churn_probability > 0) == [
        int(user) in checkpoint_users for user in report_pdf.user_id
    ]
    sort_keys = list(
        zip(
            -report_pdf.points,
            -report_pdf.churn_probability,
            map(int, report_pdf.user_id),
        )
    )
    assert sort_keys == sorted(sort_keys)


def test_streaming_scores_with_saved_model(spark, awkward, config_file, tmp_path):
    awkward.table("submissions").write.parquet(
        str(tmp_path / "landing" / "submissions")
    )
    main(
        [
            "train",
            "--config",
            config_file(features=["days_offline"]),
            f"--save-model={tmp_path / 'model'}",
        ]
    )
    path_args = [
        f"--{name}={tmp_path / name}"
        for name in ("landing", "state", "model", "output")
    ]
    main(["stream", "risk_scores", awkward.data_dir, *path_args])
    scores = pq.read_table(tmp_path / "output").to_pandas().sort_values("days_offline")
    assert sorted(scores.user_id) == sorted(
        run_sql_to_pandas(awkward.data_dir, stages_sql.DISTINCT_USERS).user_id
    )
    assert scores.pred_proba.is_monotonic_increasing


def test_named_queries_use_session_settings(spark, awkward_dir, with_settings, capsys):
    with_settings({"spark.lapsewatch.firstCourseDay": "2024-04-29"})
    main(["list"])
    assert "cohort_retention" in capsys.readouterr().out
    main(["query", "distinct_days", awkward_dir])
    assert capsys.readouterr().out.count("2024-") == 1


def test_named_queries_reuse_persisted_state(
    spark, awkward_dir, with_settings, tmp_path
):
    with_settings({"spark.lapsewatch.stateDir": str(tmp_path)})
    for query in (modelling.score_with_saved_model, upkeep.refresh_daily_stats):
        first_result = collect_sorted_tuples(query(spark, awkward_dir))
        mtimes_before = get_file_mtimes(tmp_path)
        assert collect_sorted_tuples(query(spark, awkward_dir)) == first_result
        assert get_file_mtimes(tmp_path) == mtimes_before

    with_settings({"spark.lapsewatch.checkpoint": "2024-04-20"})
    assert min(
        row.day
        for row in modelling.score_with_saved_model(spark, awkward_dir).collect()
    ) == date(2024, 4, 20)
    assert len(list(tmp_path.glob("*/model"))) == 2


def test_job_config_constructor_accepts_catboost_alias(spark, exports):
    settings = (
        exports["submissions"],
        exports["course_structure"],
        START,
        [ADMIN],
        date(2024, 3, 15),
    )
    params = {"random_state": 2023, "verbose": False, "rsm": 0.5, "iterations": 2}
    scores = score_at_checkpoint(
        spark, JobConfig(*settings, model_name="CatBoost", model_params=params)
    ).toPandas()
    assert len(scores) > 0 and scores.pred_proba.between(0, 1).all()


def test_each_tracked_experiment_appends_one_run(
    spark, awkward, with_settings, tmp_path
):
    with_settings({"spark.lapsewatch.stateDir": str(tmp_path)})
    first, second = (
        experiments.tracked_experiment(spark, awkward.data_dir).collect()
        for _ in range(2)
    )
    assert len({row.run_id for row in first + second}) == 2
    assert {row.name for row in second} == {
        *METRICS,
        *RUN_SETTINGS,
        "random_state",
        "n_estimators",
        "max_depth",
    }
    log = RunLog(spark, str(tmp_path / "run_log"))
    assert log.metrics().count() == awkward.table("run_metrics").count() + 2 * 5
    assert log.params().count() == awkward.table("run_params").count() + 2 * 7


def test_cli_reports_config_error_without_traceback(spark, config_file, capsys):
    with pytest.raises(SystemExit, match="1"):
        main(["train", "--config", config_file(target=None)])
    assert capsys.readouterr().err == "lapsewatch: target is missing\n"


def test_cli_no_multiline_flag_rejects_multiline_records(spark, config_file, capsys):
    with pytest.raises(SystemExit, match="1"):
        main(["score", "--config", config_file(), "--no-multiline"])
    assert (
        "submissions.csv has a quote that is never closed on its line"
        in capsys.readouterr().err
    )


def test_batch_completes_each_run_exactly_once_across_failures(
    spark, awkward, tmp_path
):
    configs_df = awkward.table("train_configs")
    daily_df = awkward.daily_counts(since=date.min)
    log = RunLog(spark, str(tmp_path / "log"))
    batch = ConfigBatch(spark, str(tmp_path / "batch"), log)

    cluster_failure = patch(
        "lapsewatch.plans.config_batch.backtest",
        side_effect=PySparkRuntimeError("cluster lost"),
    )
    with cluster_failure, pytest.raises(BatchError, match=r"\[1, 2\]"):
        batch.run(configs_df, daily_df)
    assert collect_sorted_tuples(batch.results.read().select("config_id")) == [(3,)]
    assert batch.verdicts.read().count() == configs_df.count()

    with patch.object(RunLog, "record", side_effect=OSError), pytest.raises(OSError):
        batch.run(configs_df, daily_df)
    with cluster_failure:
        batch.run(configs_df, daily_df)
        tracked, untracked, invalid = (
            batch.run(configs_df, daily_df).orderBy("config_id").collect()
        )

    assert [run.logged for run in (tracked, untracked, invalid)] == [True, False, False]
    assert [invalid[name] for name in METRICS] == [None] * 5
    assert all(
        sum(run[name] for name in METRICS[1:]) == run.n_test
        for run in (tracked, untracked)
    )
    assert collect_sorted_tuples(log.metrics().drop("run_id")) == sorted(
        (name, tracked[name]) for name in METRICS
    )
    assert collect_sorted_tuples(
        log.params().where("param in ('C', 'max_iter')").drop("run_id")
    ) == [("C", "0.5")]
