"""Access to a study programme's Parquet tables (one per export) and its date and threshold settings."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.operators.activity import clean_activity, daily_counts, daily_submits
from lapsewatch.operators.features import churn_features
from lapsewatch.operators.scores import labelled_scores
from lapsewatch.sources.schemas import TABLES
from lapsewatch.sources.scratch import materialize, scratch_folder

# Each default can be overridden in the Spark session config, under the prefix `spark.lapsewatch.`.
DEFAULT_SETTINGS = {
    "firstCourseDay": "2024-01-02",
    "checkpoint": "2024-03-15",
    "certificateThreshold": "80",
    "secondLoadFrom": "2024-04-01",
    "scoringModel": "boosted_trees",
    "stateDir": "",
}


class Programme:
    """Reads the `<table>.parquet` tables in `data_dir` and builds the intermediate DataFrames most queries use."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")
        settings = {
            name: spark.conf.get(f"spark.lapsewatch.{name}", value)
            for name, value in DEFAULT_SETTINGS.items()
        }
        self.first_course_day = date.fromisoformat(settings["firstCourseDay"])
        self.checkpoint = date.fromisoformat(settings["checkpoint"])
        self.certificate_threshold = float(settings["certificateThreshold"])
        self.second_load_from = date.fromisoformat(settings["secondLoadFrom"])
        self.scoring_model = settings["scoringModel"]
        self.state_dir = settings["stateDir"].rstrip("/")

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLES[name]).parquet(
            f"{self.data_dir}/{name}.parquet"
        )

    def weeks_from_checkpoint(self, weeks: int) -> date:
        return self.checkpoint + timedelta(weeks=weeks)

    def state_path(self, name: str) -> str:
        """Return the path of a table that persists across runs. If `stateDir` is unset, each run starts empty."""
        return f"{self.state_dir or scratch_folder(self.spark)}/{name}"

    def new_path(self, name: str) -> str:
        """Return a new timestamped path in the state directory, for a table that is rebuilt on every run."""
        return self.state_path(f"{name}-{datetime.now(UTC):%Y%m%dT%H%M%S%f}")

    def activity(
        self,
        *extra_cols: str,
        submissions: DataFrame | None = None,
        since: date | None = None,
    ) -> DataFrame:
        """Apply `clean_activity`, retaining `extra_cols`. Defaults to all submissions since the first course day."""
        submissions_df = (
            self.table("submissions") if submissions is None else submissions
        )
        steps_df = self.table("course_structure")
        admins_df = self.table("course_admins")
        return clean_activity(
            submissions_df,
            steps_df,
            since or self.first_course_day,
            admins_df,
            extra_cols,
        )

    def daily_counts(self, since: date | None = None) -> DataFrame:
        return materialize(
            daily_counts(self.activity(since=since), self.table("course_structure"))
        )

    def daily_submits(self, since: date | None = None) -> DataFrame:
        return materialize(daily_submits(self.activity(since=since)))

    def features(self) -> DataFrame:
        return churn_features(self.daily_counts())

    def course_features(self) -> DataFrame:
        keys = ["course_id"]
        return churn_features(
            materialize(
                daily_counts(self.activity(*keys), self.table("course_structure"), keys)
            ),
            keys,
        )

    def labelled_scores(self) -> DataFrame:
        return labelled_scores(self.table("past_scores"), self.activity())
