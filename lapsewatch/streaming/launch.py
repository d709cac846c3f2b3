"""Launch a programme's streaming jobs by name."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lapsewatch.queries.programme import Programme
from lapsewatch.streaming.activity import (
    ActivityStream,
    DailyStatsStream,
    StepWindowsStream,
)
from lapsewatch.streaming.base import AVAILABLE_NOW_TRIGGER, Trigger, read_stream
from lapsewatch.streaming.deadlines import InactivityAlertsStream, ScoreOutcomesStream
from lapsewatch.streaming.features import LearnerFeaturesStream, RiskScoresStream

STREAMS = {
    "clean_activity": ActivityStream,
    "daily_stats": DailyStatsStream,
    "learner_features": LearnerFeaturesStream,
    "risk_scores": RiskScoresStream,
    "inactivity_alerts": InactivityAlertsStream,
    "score_outcomes": ScoreOutcomesStream,
    "step_windows": StepWindowsStream,
}


def run_stream(
    name: str,
    programme: Programme,
    landing_dir: str,
    path: str,
    model_path: str | None = None,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> DataFrame:
    """Run a job, or resume it from its checkpoint under `path`, and return its output once the query terminates.

    New Parquet files are read from the `submissions` and `past_scores` subdirectories of `landing_dir`. The course
    structure and admins come from `programme`.
    """
    if name == "risk_scores" and not model_path:
        raise ValueError("The risk_scores stream needs a saved model")
    spark = programme.spark
    job = (
        RiskScoresStream(spark, path, model_path)
        if name == "risk_scores"
        else STREAMS[name](spark, path)
    )
    _start(job, programme, landing_dir, trigger).awaitTermination()
    return job.read()


def _start(
    job, programme: Programme, landing_dir: str, trigger: Trigger
) -> StreamingQuery:
    def read_source(table: str) -> DataFrame:
        return read_stream(programme.spark, f"{landing_dir}/{table}", table)

    if isinstance(job, StepWindowsStream):
        return job.start(
            read_source("submissions"), programme.first_course_day, trigger
        )
    activity = programme.activity(submissions=read_source("submissions"))
    if isinstance(job, ScoreOutcomesStream):
        return job.start(read_source("past_scores"), activity, trigger)
    return job.start(activity, trigger)
