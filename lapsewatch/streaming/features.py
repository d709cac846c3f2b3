"""Streaming jobs that maintain each learner's current features and churn risk."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lapsewatch.models.classifier import ChurnModel
from lapsewatch.operators.features import compute_features_for_day
from lapsewatch.sources.tables import KeyedTable
from lapsewatch.streaming.activity import DailyStatsStream
from lapsewatch.streaming.base import ObservedWindowTracker


class LearnerFeaturesStream(DailyStatsStream):
    """Maintains each learner's features as of the latest observed day.

    Most batches upsert only the learners they contain. A batch that shifts the 14-day window triggers a full refresh.
    """

    _SCHEMA = (
        "user_id bigint, day date, last_active_day date, solved_total bigint, days_offline int, "
        "success_rate_14d double, avg_submits_14d double"
    )

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.current = KeyedTable(spark, f"{path}/current", self._SCHEMA, ["user_id"])
        self._frames = ObservedWindowTracker(spark, f"{path}/frames")

    def read(self) -> DataFrame:
        return self.current.read()

    def _follow(self, load_id: str) -> None:
        updated_df = self.state.written_by(load_id)
        previous_window, window = self._frames.advance(load_id, updated_df)
        if not window:
            return
        window_changed = window != previous_window
        counts = self.state.read(
            None if window_changed else updated_df.select("user_id")
        )
        write = self.current.replace if window_changed else self.current.upsert
        write(
            load_id,
            self._from_features(
                compute_features_for_day(counts, lit(window[-1]), lit(window[0]))
            ),
        )

    def _from_features(self, features: DataFrame) -> DataFrame:
        return features


class RiskScoresStream(LearnerFeaturesStream):
    """Scores each learner's churn risk as of the latest observed day, using a saved model without retraining it."""

    _SCHEMA = (
        "user_id bigint, day date, days_offline int, pred_proba double, pred_class int"
    )

    def __init__(self, spark: SparkSession, path: str, model_path: str):
        super().__init__(spark, path)
        self.model = ChurnModel.load(model_path)

    def _from_features(self, features: DataFrame) -> DataFrame:
        return self.model.score(features)
