"""Learner progress queries: engagement, retention, step difficulty and points."""

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.models import dropout_chain, ratings
from lapsewatch.operators import engagement, points, sketches, steps
from lapsewatch.queries.programme import Programme
from lapsewatch.sources.scratch import write_table


def daily_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of submissions, active learners and new learners, with the upcoming churn rate."""
    return engagement.daily_engagement(Programme(spark, data_dir).daily_submits())


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly retention rate of each start-week cohort, based on submissions."""
    return engagement.cohort_retention(Programme(spark, data_dir).daily_submits())


def activity_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each learner's periods of activity and the outcome of each."""
    return engagement.activity_spells(Programme(spark, data_dir).daily_submits())


def survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the survival curve for time to first churn, by start month."""
    return engagement.survival_curve(activity_spells(spark, data_dir))


def return_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of time until a learner's next active day, by month."""
    return engagement.return_curve(Programme(spark, data_dir).daily_submits())


def study_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each learner's activity, starting a new session after a gap of more than 30 minutes."""
    return engagement.study_sessions(
        Programme(spark, data_dir).activity("submission_time")
    )


def approx_active_learners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, 14-day and all-time distinct learners per course from persisted daily sketches."""
    programme = Programme(spark, data_dir)
    daily_sketches = sketches.learner_sketches(programme.activity("course_id"))
    return sketches.active_learners(
        write_table(daily_sketches, programme.new_path("learner_sketches"))
    )


def step_difficulty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of learners who solved each step and the attempts they needed."""
    programme = Programme(spark, data_dir)
    return steps.step_difficulty(
        programme.activity("submission_time"), programme.table("course_structure")
    )


def dropout_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last steps attempted by churned learners."""
    return steps.dropout_steps(Programme(spark, data_dir).activity("submission_time"))


def step_dropout_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each step's eventual dropout probability and expected number of remaining steps."""
    return dropout_chain.step_dropout_chain(
        Programme(spark, data_dir).activity("submission_time")
    )


def ability_and_difficulty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jointly estimate learner ability and step difficulty."""
    return ratings.fit_ability_and_difficulty(
        Programme(spark, data_dir).activity("submission_time")
    )


def module_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the learners who started and completed each module."""
    programme = Programme(spark, data_dir)
    return steps.module_funnel(
        programme.activity(), programme.table("course_structure")
    )


def gradebook_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile gradebook totals against the points earned in the submission log."""
    programme = Programme(spark, data_dir)
    gradebook = programme.table("gradebook")
    admins = programme.table("course_admins")
    return points.gradebook_reconciliation(programme.activity(), gradebook, admins)


def certificate_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each learner's points by day and when they reached the certificate threshold."""
    programme = Programme(spark, data_dir)
    return points.certificate_progress(
        programme.activity(), programme.certificate_threshold
    )


def certificate_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the days each learner needs to earn the certificate, based on their pace up to the checkpoint."""
    programme = Programme(spark, data_dir)
    return points.certificate_forecast(
        programme.activity(), programme.checkpoint, programme.certificate_threshold
    )
