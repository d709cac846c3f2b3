"""Queries that train, compare, explain and apply churn models at the programme's checkpoint."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lapsewatch.models import backtests, explain, logistic, scoring, segments
from lapsewatch.models.backtests import BOOSTED_TREES
from lapsewatch.models.classifier import ChurnModel
from lapsewatch.models.examples import Examples
from lapsewatch.models.families import ModelSpec
from lapsewatch.operators.calendar import list_observed_days
from lapsewatch.operators.features import churn_features
from lapsewatch.plans.scoring import DailyScores
from lapsewatch.queries.programme import Programme
from lapsewatch.sources.files import Location


def train_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a logistic regression and return its coefficients and objective value."""
    programme = Programme(spark, data_dir)
    return logistic.coefficients(programme.features(), programme.checkpoint)


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a random forest and return learner scores and true labels at the checkpoint."""
    programme = Programme(spark, data_dir)
    return scoring.score_checkpoint(
        programme.features(), programme.checkpoint, ModelSpec("random_forest")
    )


def train_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train boosted trees and return learner scores and true labels at the checkpoint."""
    programme = Programme(spark, data_dir)
    return scoring.score_checkpoint(
        programme.features(), programme.checkpoint, BOOSTED_TREES
    )


def compare_model_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all three model families on the same train/test split."""
    programme = Programme(spark, data_dir)
    return backtests.compare_model_families(programme.features(), programme.checkpoint)


def rolling_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """A backtest every two weeks, from four weeks before the checkpoint to four weeks after it."""
    programme = Programme(spark, data_dir)
    checkpoints = [
        programme.weeks_from_checkpoint(weeks) for weeks in (-4, -2, 0, 2, 4)
    ]
    return backtests.rolling_backtest(programme.features(), checkpoints)


def leak_free_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the standard backtest with one that trains only on labels known at the checkpoint."""
    programme = Programme(spark, data_dir)
    daily_df = programme.daily_counts()
    return backtests.leak_free_backtest(
        churn_features(daily_df), list_observed_days(daily_df), programme.checkpoint
    )


def tune_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """A search over depth and learning rate two weeks before the checkpoint, and the winner's test at it."""
    programme = Programme(spark, data_dir)
    return backtests.tune_boosted_trees(
        programme.features(), programme.weeks_from_checkpoint(-2), programme.checkpoint
    )


def cross_validate_by_learner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the logistic regression on the training set, using five folds grouped by learner."""
    programme = Programme(spark, data_dir)
    return logistic.cross_validate_by_learner(
        programme.features().where(col("day") < programme.checkpoint)
    )


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drop in logistic regression performance when each feature is removed."""
    programme = Programme(spark, data_dir)
    return logistic.feature_ablation(programme.features(), programme.checkpoint)


def score_by_course(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score learners with a separate boosted-tree model per course."""
    programme = Programme(spark, data_dir)
    return scoring.score_by_course(
        programme.course_features(), programme.checkpoint, BOOSTED_TREES
    )


def score_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill daily learner scores from the checkpoint onward with a saved model, training it first if missing."""
    programme = Programme(spark, data_dir)
    scoring_dir = programme.state_path(
        f"scoring-{programme.first_course_day}-to-{programme.checkpoint}"
    )
    daily_df = programme.daily_counts()
    model_path = f"{scoring_dir}/model"
    features_df = churn_features(daily_df)
    if not Location(spark, model_path).exists():
        scoring.fit_on_history(features_df, programme.checkpoint, BOOSTED_TREES).save(
            model_path
        )
    daily_scores = DailyScores(spark, model_path, f"{scoring_dir}/daily_scores")
    daily_scores.backfill(
        features_df,
        [day for day in list_observed_days(daily_df) if day >= programme.checkpoint],
    )
    return daily_scores.read()


def learner_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group learners at the checkpoint into five engagement segments and report each segment's churn rate."""
    programme = Programme(spark, data_dir)
    return segments.segment_learners(
        programme.features().where(col("day") == programme.checkpoint)
    )


def explain_learner_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature contributions to each learner's boosted-tree score, relative to a typical retained learner."""
    programme = Programme(spark, data_dir)
    train, test = Examples.for_scoring(programme.features(), programme.checkpoint)
    test_df = test.require_rows("test").rows
    return explain.explain_risk(
        ChurnModel.fit(BOOSTED_TREES, train),
        test_df,
        explain.compute_retained_baseline(train),
    )
