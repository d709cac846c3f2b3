"""Scoring jobs: predictions at a checkpoint, the at-risk report, and daily scores from a saved model."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lapsewatch.config import JobConfig
from lapsewatch.functions.rules import TARGET
from lapsewatch.models.classifier import ChurnModel
from lapsewatch.models.scoring import score_checkpoint
from lapsewatch.operators import report
from lapsewatch.plans.training import build_features_from_config
from lapsewatch.sources.csv_exports import read_gradebook
from lapsewatch.sources.tables import DayPartitionedTable


def score_at_checkpoint(
    spark: SparkSession, config: JobConfig, multiline: bool = True
) -> DataFrame:
    """Train a new model and score every learner present at the checkpoint. `target_14d` holds the predicted class."""
    spec = config.recipe
    features = build_features_from_config(spark, config, multiline)
    predictions = score_checkpoint(
        features, config.checkpoint, spec, config.features, config.target
    )
    return predictions.select("user_id", col("pred_class").alias(TARGET), "pred_proba")


def risk_report(
    spark: SparkSession,
    submissions_path: str,
    course_structure_path: str,
    gradebook_path: str,
    first_course_day: date,
    admin_ids: Sequence[int],
    checkpoint: date,
    threshold: float,
    display_names: Mapping[str, str] = report.DISPLAY_NAMES,
    multiline: bool = True,
) -> DataFrame:
    """Rank learners below the certificate threshold, with boosted-tree churn scores, from the three CSV exports."""
    gradebook = read_gradebook(spark, gradebook_path)
    config = JobConfig(
        submissions_path, course_structure_path, first_course_day, admin_ids, checkpoint
    )
    return report.risk_report(
        gradebook,
        score_at_checkpoint(spark, config, multiline),
        admin_ids,
        threshold,
        display_names,
    )


class DailyScores:
    """A table of daily churn scores per learner, populated from a saved model without retraining."""

    def __init__(self, spark: SparkSession, model_path: str, table_path: str):
        self.model = ChurnModel.load(model_path)
        self.table = DayPartitionedTable(
            spark,
            table_path,
            "user_id bigint, day date, pred_proba double, pred_class int",
        )

    def score_days(self, features: DataFrame, days: Iterable[date]) -> None:
        """Score the given days and overwrite their partitions."""
        self.table.replace_days(
            self.model.score(features.where(col("day").isin(list(days))))
        )

    def backfill(
        self, features: DataFrame, days: Iterable[date], days_per_load: int = 60
    ) -> list[date]:
        """Score and return the `days` missing from the table. An interruption loses at most one load's work."""
        missing_days = sorted(set(days) - self.table.days())
        for start in range(0, len(missing_days), days_per_load):
            self.score_days(features, missing_days[start : start + days_per_load])
        return missing_days

    def read(self) -> DataFrame:
        return self.table.read()
