"""One query per pipeline stage from the exports to the report, for tracing how a value is derived."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lapsewatch.functions import dates, rules
from lapsewatch.models import backtests, examples, scoring
from lapsewatch.models.logistic import LOGISTIC
from lapsewatch.operators import activity, metrics, panel, report, scores
from lapsewatch.plans.training import run_experiment
from lapsewatch.queries.features import daily_stats
from lapsewatch.queries.programme import Programme
from lapsewatch.sources.run_log import RunLog
from lapsewatch.sources.schemas import GRADEBOOK_COLUMNS


def join_step_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join submissions to their step cost, dropping those with an unknown step."""
    programme = Programme(spark, data_dir)
    joined = activity.join_step_cost(
        programme.table("submissions"), programme.table("course_structure")
    )
    return joined.select("submission_id", "step_id", "user_id", "step_cost")


def epoch_to_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each submission's epoch time to a UTC date."""
    day = dates.to_utc_date(col("submission_time")).alias("day")
    return (
        Programme(spark, data_dir)
        .table("submissions")
        .select("submission_id", "submission_time", day)
    )


def filter_course_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return submissions made on or after the first course day."""
    programme = Programme(spark, data_dir)
    filtered = activity.filter_from_course_start(
        programme.table("submissions"), programme.first_course_day
    )
    return filtered.select("submission_id", "user_id", "day")


def exclude_admins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out submissions from course admins."""
    programme = Programme(spark, data_dir)
    submissions = programme.table("submissions").select("submission_id", "user_id")
    return activity.exclude_admins(submissions, programme.table("course_admins"))


def project_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned activity rows built from the Parquet tables."""
    return Programme(spark, data_dir).activity()


def weighted_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each activity row's score, weighted by step cost."""
    return project_activity(spark, data_dir).select("submission_id", "step_id", "score")


def flag_solved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each activity row solves its step."""
    return project_activity(spark, data_dir).select(
        "submission_id", "step_id", rules.is_solved().alias("solved")
    )


def distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct learners with any activity."""
    return user_first_day(spark, data_dir).select("user_id")


def distinct_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct observed days."""
    return project_activity(spark, data_dir).select("day").distinct()


def user_first_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each learner's first active day."""
    return panel.get_first_active_days(project_activity(spark, data_dir))


def daily_submits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count submissions per learner and active day."""
    return activity.daily_submits(
        activity.drop_null_users(project_activity(spark, data_dir))
    )


def daily_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct attempted steps per learner and active day."""
    return daily_stats(spark, data_dir).select("user_id", "day", "n_tasks")


def daily_solved_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct solved steps per learner and active day."""
    return daily_stats(spark, data_dir).select("user_id", "day", "n_solved_tasks")


def learner_day_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cross join of learners and observed days."""
    return grid_with_first_day(spark, data_dir).drop("first_day")


def grid_with_first_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cross join of learners and observed days, with each learner's first active day."""
    return panel.learner_day_grid(Programme(spark, data_dir).daily_submits())


def trim_before_first_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per learner and observed day, starting at the learner's first active day."""
    return join_daily_stats(spark, data_dir).select("user_id", "day")


def join_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the panel with null counts on inactive days."""
    return panel.expand_to_daily_panel(Programme(spark, data_dir).daily_counts())


def fill_inactive_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zero-filled panel. Row order is not guaranteed."""
    return panel.user_day_panel(Programme(spark, data_dir).daily_counts())


def running_solved_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running total of solved steps as of each panel day."""
    return _select_panel_column(spark, data_dir, "solved_total")


def trailing_submits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum submissions over a trailing window of 14 panel rows."""
    return _select_panel_column(spark, data_dir, "sum_submits_14d")


def trailing_solved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum solved steps over a trailing window of 14 panel rows."""
    return _select_panel_column(spark, data_dir, "sum_solved_14d")


def trailing_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum attempted steps over a trailing window of 14 panel rows."""
    return _select_panel_column(spark, data_dir, "sum_tasks_14d")


def future_submits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum submissions over the next 14 panel rows; the sum is null on each learner's last row."""
    return _select_panel_column(spark, data_dir, "sum_submits_future14d")


def last_active_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest active day as of each panel day."""
    return _select_panel_column(spark, data_dir, "last_active_day")


def days_offline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of calendar days since the latest active day."""
    return _select_feature_column(spark, data_dir, "days_offline")


def avg_submits_14d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average submissions per day over the trailing window."""
    return _select_feature_column(spark, data_dir, "avg_submits_14d")


def success_rate_14d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratio of solved to attempted steps over the trailing window."""
    return _select_feature_column(spark, data_dir, "success_rate_14d")


def churn_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the churn label: whether the learner has no submissions in the next 14 observed days."""
    return _select_feature_column(spark, data_dir, rules.TARGET)


def select_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every feature row to the model input format."""
    return examples.model_inputs(Programme(spark, data_dir).features())


def checkpoint_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the learners in the test set with their true labels."""
    programme = Programme(spark, data_dir)
    return (
        programme.features()
        .where(col("day") == programme.checkpoint)
        .select("user_id", rules.TARGET)
    )


def train_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the model family specified in the session config."""
    programme = Programme(spark, data_dir)
    results = backtests.compare_model_families(
        programme.features(), programme.checkpoint, [programme.scoring_model]
    )
    return results.drop("is_best")


def predict_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logistic model's churn probability for each learner at the checkpoint."""
    return _logistic_scores(spark, data_dir).select("user_id", "pred_proba")


def predict_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logistic model's predicted class for each learner at the checkpoint."""
    return _logistic_scores(spark, data_dir).select("user_id", "pred_class")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC AUC over all its past scores."""
    ranked = metrics.add_cumulative_label_counts(
        _pooled_score_counts(spark, data_dir), ["model_name"]
    )
    return ranked.groupBy("model_name").agg(metrics.roc_auc())


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix counts over all its past scores."""
    return (
        _pooled_score_counts(spark, data_dir)
        .groupBy("model_name")
        .agg(*metrics.confusion_counts())
    )


def log_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track a logistic regression run in a new run log and return the logged metrics."""
    return _log_logistic_run(spark, data_dir).metrics()


def log_run_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track a logistic regression run in a new run log and return the logged parameters."""
    return _log_logistic_run(spark, data_dir).params()


def logged_checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged run's checkpoint parameter, parsed as a date."""
    params = (
        Programme(spark, data_dir)
        .table("run_params")
        .where(col("param") == "checkpoint")
    )
    return params.select(
        "run_id", dates.parse_iso_date(col("param_value")).alias("checkpoint_day")
    ).distinct()


def project_gradebook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the four required gradebook columns, converting NaN totals to null."""
    gradebook = Programme(spark, data_dir).table("gradebook").select(*GRADEBOOK_COLUMNS)
    return gradebook.replace(float("nan"), None, "total")


def round_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round each account's total to two decimal places."""
    return report.get_rounded_totals(Programme(spark, data_dir).table("gradebook"))


def filter_below_certificate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts whose total is below the certificate threshold."""
    return report.filter_below_threshold(
        round_total(spark, data_dir), Programme(spark, data_dir).certificate_threshold
    )


def join_gradebook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each account's total to its latest stored score."""
    programme = Programme(spark, data_dir)
    latest_scores = scores.get_latest_scores(
        programme.table("past_scores"), programme.scoring_model
    )
    return report.join_predictions(round_total(spark, data_dir), latest_scores)


def sort_by_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all accounts in the report's sort order."""
    return join_gradebook(spark, data_dir).orderBy(report.risk_sort_order())


def fill_missing_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's total and score, filling missing scores with 0."""
    return report.fill_unscored(join_gradebook(spark, data_dir))


def project_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the report columns for all accounts."""
    return report.format_for_display(fill_missing_predictions(spark, data_dir))


def user_id_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the account IDs cast to strings, as shown in the report."""
    return report.format_for_display(round_total(spark, data_dir)).select("user_id")


def _select_panel_column(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return panel.compute_panel_features(fill_inactive_days(spark, data_dir)).select(
        "user_id", "day", name
    )


def _select_feature_column(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return Programme(spark, data_dir).features().select("user_id", "day", name)


def _logistic_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    programme = Programme(spark, data_dir)
    return scoring.score_checkpoint(
        programme.features(), programme.checkpoint, LOGISTIC
    )


def _pooled_score_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.count_labels_by_score(
        Programme(spark, data_dir).labelled_scores(), ["model_name"]
    )


def _log_logistic_run(spark: SparkSession, data_dir: str) -> RunLog:
    programme = Programme(spark, data_dir)
    log = RunLog(spark, programme.new_path("run_log"))
    run_experiment(programme.features(), programme.checkpoint, LOGISTIC, log=log)
    return log
