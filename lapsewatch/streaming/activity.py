"""Streaming jobs for cleaned activity, daily counts, and each step's share of correct answers."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, timestamp_seconds, unix_micros
from pyspark.sql.streaming import StreamingQuery

from lapsewatch.functions.dates import validate_epoch_seconds, is_on_or_after
from lapsewatch.functions.numbers import safe_divide
from lapsewatch.functions.rules import CORRECT_STATUS
from lapsewatch.operators.activity import (
    ACTIVITY_COLUMNS,
    count_step_sets,
    daily_step_sets,
    drop_null_users,
)
from lapsewatch.sources.scratch import materialize, scratch_scope
from lapsewatch.sources.tables import AppendTable, KeyedTable
from lapsewatch.streaming.base import AVAILABLE_NOW_TRIGGER, AggregatingStream, Trigger

_ACTIVITY_SCHEMA = "submission_id bigint, step_id bigint, user_id bigint, day date, status string, score double, step_cost double"


class ActivityStream:
    """Appends a `clean_activity` stream to a Parquet table. The file sink's log guarantees exactly-once writes."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def start(
        self, activity_df: DataFrame, trigger: Trigger = AVAILABLE_NOW_TRIGGER
    ) -> StreamingQuery:
        writer = (
            activity_df.select(*ACTIVITY_COLUMNS)
            .writeStream.format("parquet")
            .trigger(**trigger)
        )
        return writer.option("checkpointLocation", f"{self.path}/checkpoint").start(
            f"{self.path}/activity"
        )

    def read(self) -> DataFrame:
        return self.spark.read.schema(_ACTIVITY_SCHEMA).parquet(f"{self.path}/activity")


class DailyStatsStream(AggregatingStream):
    """Maintains `daily_stats` incrementally.

    The steps for each learner and day stay in the state store, so late-arriving rows are counted correctly.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = "user_id bigint, day date, n_submits bigint, n_tasks bigint, n_solved_tasks bigint"
        super().__init__(
            spark, path, KeyedTable(spark, f"{path}/daily", schema, ["user_id", "day"])
        )

    def start(
        self, activity_df: DataFrame, trigger: Trigger = AVAILABLE_NOW_TRIGGER
    ) -> StreamingQuery:
        return self._start(count_step_sets(daily_step_sets(activity_df)), trigger)

    def read(self) -> DataFrame:
        return drop_null_users(self.state.read())


class StepWindowsStream:
    """Counts submissions and correct answers per step in 24-hour windows that slide every six hours, in UTC.

    Rows are deduplicated within each export, however late a duplicate arrives. This requires a history of every row,
    which is stored as Parquet rather than in a state store: duplicates share an export time, and each load id encodes
    its export time range, so a micro-batch reads only the few earlier loads that overlap its own range.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        counted_schema = "submission_id bigint, export_time bigint, step_id bigint, submission_time bigint, correct boolean"
        self.counted = AppendTable(spark, f"{path}/counted", counted_schema)
        windows_schema = (
            "step_id bigint, window_start timestamp, n_submits bigint, n_correct bigint"
        )
        self.windows = KeyedTable(
            spark, f"{path}/windows", windows_schema, ["step_id", "window_start"]
        )

    def start(
        self,
        submissions_df: DataFrame,
        first_course_day: date,
        trigger: Trigger = AVAILABLE_NOW_TRIGGER,
    ) -> StreamingQuery:
        """Start aggregating a stream of raw submissions, including all steps and accounts."""
        submission_time = col("submission_time")
        valid_df = submissions_df.where(
            col("step_id").isNotNull()
            & is_on_or_after(submission_time, first_course_day)
        ).select(
            "submission_id",
            unix_micros("exported_at").alias("export_time"),
            "step_id",
            validate_epoch_seconds(submission_time).alias("submission_time"),
            (col("status") == CORRECT_STATUS).alias("correct"),
        )
        writer = valid_df.writeStream.foreachBatch(self._take_batch).trigger(**trigger)
        return writer.option("checkpointLocation", f"{self.path}/checkpoint").start()

    def read(self) -> DataFrame:
        return self.windows.read().withColumn(
            "correct_share", safe_divide("n_correct", "n_submits")
        )

    @scratch_scope()
    def _take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        min_time, max_time = (
            bound or 0
            for bound in batch_df.agg(
                F.min("export_time"), F.max("export_time")
            ).first()
        )
        load_id = f"batch_{batch_id}_exported_{min_time}_{max_time}"
        key_columns = self.windows.key

        def overlaps_batch(other_load_id: str) -> bool:
            other_min_time, other_max_time = map(int, other_load_id.split("_")[-2:])
            return other_min_time <= max_time and min_time <= other_max_time

        seen_df = self.counted.read(overlaps_batch).where(
            col("export_time").between(min_time, max_time)
        )
        self.counted.append(
            load_id,
            batch_df.distinct().join(
                seen_df, ["submission_id", "export_time"], "left_anti"
            ),
        )

        window = F.window(timestamp_seconds("submission_time"), "24 hours", "6 hours")
        new_counts_df = materialize(
            self.counted.written_by(load_id)
            .groupBy("step_id", window["start"].alias("window_start"))
            .agg(count("*").alias("n_submits"), count_if("correct").alias("n_correct"))
        )
        sum_exprs = (F.sum(name).alias(name) for name in ("n_submits", "n_correct"))
        self.windows.upsert(
            load_id,
            new_counts_df.unionByName(
                self.windows.read(new_counts_df.select(key_columns))
            )
            .groupBy(key_columns)
            .agg(*sum_exprs),
        )
