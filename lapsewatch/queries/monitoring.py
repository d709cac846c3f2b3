"""Queries that monitor past churn scores and build staff reports from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lapsewatch.models import calibration
from lapsewatch.operators import (
    diagnostics,
    engagement,
    follow_up,
    monitoring,
    report,
    scores,
    sketches,
)
from lapsewatch.queries.programme import Programme
from lapsewatch.sources.scratch import write_table


def evaluate_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact ROC AUC and confusion matrix counts for each batch of past scores."""
    return monitoring.evaluate_batches(Programme(spark, data_dir).labelled_scores())


def recency_baseline_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily metrics for ranking by days offline alone, the baseline a model must outperform."""
    return diagnostics.recency_baseline_backtest(
        Programme(spark, data_dir).daily_submits()
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's full ROC and precision-recall curves."""
    return monitoring.threshold_sweep(Programme(spark, data_dir).labelled_scores())


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted probabilities with observed churn rates in ten bins."""
    return monitoring.calibration_table(Programme(spark, data_dir).labelled_scores())


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure score drift between each model's consecutive batches. Does not require labels."""
    return monitoring.score_drift(
        scores.get_valid_scores(Programme(spark, data_dir).table("past_scores"))
    )


def lift_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lift and the cumulative share of churners captured by risk decile for each batch."""
    return monitoring.lift_deciles(Programme(spark, data_dir).labelled_scores())


def paired_auc_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ROC AUC for each model pair on the same learners, with the standard error of the difference."""
    return monitoring.paired_auc_comparison(
        Programme(spark, data_dir).labelled_scores()
    )


def bootstrap_auc_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each model's latest ROC AUC."""
    return monitoring.bootstrap_auc_interval(
        Programme(spark, data_dir).labelled_scores()
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's cumulative ROC AUC from stored sketches."""
    programme = Programme(spark, data_dir)
    sketches_df = sketches.score_sketches(programme.labelled_scores())
    return sketches.cumulative_roc_auc(
        write_table(sketches_df, programme.new_path("score_sketches"))
    )


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate each model's latest scores using its earlier labelled scores."""
    programme = Programme(spark, data_dir)
    return calibration.calibrate_scores(
        programme.table("past_scores"), programme.labelled_scores()
    )


def risk_report_from_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the at-risk report from the gradebook and the latest stored scores, without training a model."""
    programme = Programme(spark, data_dir)
    latest_scores_df = scores.get_latest_scores(
        programme.table("past_scores"), programme.scoring_model
    )
    gradebook_df = programme.table("gradebook")
    admins_df = programme.table("course_admins")
    return report.risk_report(
        gradebook_df, latest_scores_df, admins_df, programme.certificate_threshold
    )


def outreach_shortlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 recently active learners most likely to churn for each scoring day and course."""
    programme = Programme(spark, data_dir)
    scores_df = scores.get_valid_scores(
        programme.table("past_scores").where(
            col("model_name") == programme.scoring_model
        )
    )
    return scores.outreach_shortlist(scores_df, programme.activity("course_id"))


def outreach_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare return rates of contacted and uncontacted at-risk learners by channel, adjusting for churn risk."""
    programme = Programme(spark, data_dir)
    scores_df = programme.table("past_scores").where(
        col("model_name") == programme.scoring_model
    )
    labelled_df = scores.labelled_scores(
        scores_df, programme.activity(), only_final=True
    )
    return follow_up.outreach_effect(labelled_df, programme.table("outreach"))


def warning_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether past scores flagged each churn event, and the lead time over a 14-day inactivity rule."""
    programme = Programme(spark, data_dir)
    spells_df = engagement.activity_spells(programme.daily_submits())
    return follow_up.warning_lead_time(
        scores.get_valid_scores(programme.table("past_scores")), spells_df
    )
