"""Queries for daily counts, the user-day panel, feature table variants and feature diagnostics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lapsewatch.models import examples
from lapsewatch.operators import activity, diagnostics, features, panel, point_in_time
from lapsewatch.queries.programme import Programme


def daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count submissions, attempted steps and solved steps per learner and active day."""
    programme = Programme(spark, data_dir)
    return activity.daily_stats(
        programme.activity(), programme.table("course_structure")
    )


def user_day_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return zero-filled daily counts since each learner's first activity, ordered by learner and day."""
    return panel.user_day_panel(Programme(spark, data_dir).daily_counts(), ordered=True)


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the four engagement features and the 14-day churn label per learner and observed day."""
    return Programme(spark, data_dir).features()


def churn_features_by_course(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features and labels for all courses, using a separate calendar per course."""
    return Programme(spark, data_dir).course_features()


def churn_features_calendar_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features over calendar days; labels are null where the horizon extends past the end of the log."""
    return features.build_calendar_day_features(
        Programme(spark, data_dir).daily_counts()
    )


def churn_features_multi_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build trailing-window features and labels for 7-, 14- and 28-day horizons."""
    return features.build_multi_horizon_features(
        Programme(spark, data_dir).daily_counts()
    )


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features as of each past scoring day and flag rows restated by late-arriving exports."""
    programme = Programme(spark, data_dir)
    return point_in_time.point_in_time_features(
        programme.activity("exported_at"), programme.table("past_scores")
    )


def split_at_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the feature table into training and test rows at the checkpoint."""
    programme = Programme(spark, data_dir)
    return examples.split_at_checkpoint(programme.features(), programme.checkpoint)


def label_leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the training labels per day that depend on activity after the checkpoint."""
    programme = Programme(spark, data_dir)
    return diagnostics.label_leakage_audit(
        programme.daily_submits(), programme.checkpoint
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson and Spearman correlations of the features and label on the training set."""
    programme = Programme(spark, data_dir)
    return diagnostics.feature_correlations(
        programme.features().where(col("day") < programme.checkpoint)
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily feature drift against the training set, from the checkpoint onward."""
    programme = Programme(spark, data_dir)
    return diagnostics.feature_drift(programme.features(), programme.checkpoint)


def churn_rate_by_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the observed churn rate for each value of each feature."""
    daily_df = Programme(spark, data_dir).daily_counts()
    return diagnostics.churn_rate_by_feature(
        features.churn_features(daily_df, bounded_tasks=True), daily_df
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily percentiles of each feature for dashboards and alert thresholds."""
    return diagnostics.feature_quantiles(Programme(spark, data_dir).features())
