"""Streaming jobs match the batch results on out-of-order input and recover from mid-batch failures."""

from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_seconds

from lapsewatch.models.logistic import LOGISTIC
from lapsewatch.models.scoring import fit_on_history
from lapsewatch.operators.activity import daily_counts
from lapsewatch.operators.features import churn_features
from lapsewatch.queries import features_sql, stages_sql
from lapsewatch.sources.literals import create_local_df
from lapsewatch.sources.schemas import TABLES
from lapsewatch.sources.scratch import materialize
from lapsewatch.streaming.activity import (
    ActivityStream,
    DailyStatsStream,
    StepWindowsStream,
)
from lapsewatch.streaming.base import read_stream
from lapsewatch.streaming.deadlines import InactivityAlertsStream, ScoreOutcomesStream
from lapsewatch.streaming.features import LearnerFeaturesStream, RiskScoresStream
from tests.support import (
    assert_same_rows,
    split_by_export_time,
    run_sql,
    stopped_before_publishing,
    collect_sorted_tuples,
)

START = date(2024, 1, 2)


def day(number):
    return START + timedelta(number)


class LandingFolder:
    """A landing directory that acts as the streaming file source for one table."""

    def __init__(self, spark, base_dir, table):
        self.spark = spark
        self.path = str(base_dir / table)
        self.table = table
        (base_dir / table).mkdir()

    def land(self, rows):
        rows = (
            create_local_df(self.spark, rows, TABLES[self.table])
            if isinstance(rows, list)
            else rows
        )
        rows.coalesce(1).write.parquet(self.path, mode="append")

    def stream(self):
        return read_stream(self.spark, self.path, self.table, files_per_batch=1)


@pytest.fixture(autouse=True)
def few_state_stores(with_settings):
    with_settings({"spark.sql.shuffle.partitions": "2"})


@pytest.fixture
def inbox(spark, tmp_path):
    return LandingFolder(spark, tmp_path, "submissions")


@pytest.fixture
def catch_up(awkward, inbox):
    return lambda job: job.start(
        awkward.activity(submissions=inbox.stream())
    ).awaitTermination()


def make_submission(user_id, day_offset, number=0, hour=0, status="correct"):
    event_time = datetime(2024, 1, 2, hour, tzinfo=UTC) + timedelta(day_offset)
    return (
        number,
        1,
        user_id,
        int(event_time.timestamp()),
        status,
        1.0,
        None,
        event_time,
    )


def get_latest_features(dataset, submissions):
    daily = daily_counts(
        dataset.activity(submissions=submissions), dataset.table("course_structure")
    )
    batch_features = churn_features(materialize(daily))
    return batch_features.where(
        col("day") == batch_features.agg(F.max("day")).first()[0]
    ).drop("target_14d")


def test_activity_is_appended_exactly_once(spark, awkward, inbox, catch_up, tmp_path):
    early, middle, late = split_by_export_time(awkward.table("submissions"))
    job = ActivityStream(spark, str(tmp_path / "job"))
    inbox.land(late)
    inbox.land(early)
    catch_up(job)
    inbox.land(middle)
    catch_up(job)
    catch_up(job)
    assert_same_rows(job.read(), run_sql(awkward.data_dir, stages_sql.PROJECT_ACTIVITY))


def test_daily_stats_recover_from_failure_before_batch_commit(
    spark, awkward, inbox, catch_up, tmp_path
):
    for export_df in reversed(split_by_export_time(awkward.table("submissions"))):
        inbox.land(export_df)
    with stopped_before_publishing("daily", loads_allowed=1):
        catch_up(DailyStatsStream(spark, str(tmp_path / "job")))
    restarted_job = DailyStatsStream(spark, str(tmp_path / "job"))
    catch_up(restarted_job)
    assert_same_rows(
        restarted_job.read(), run_sql(awkward.data_dir, features_sql.DAILY_STATS)
    )


def test_features_are_current_after_every_batch(
    spark, awkward, inbox, catch_up, tmp_path
):
    early, middle, late = split_by_export_time(awkward.table("submissions"))
    job = LearnerFeaturesStream(spark, str(tmp_path / "job"))
    inbox.land([])
    inbox.land(middle)
    catch_up(job)
    assert_same_rows(
        job.read().drop("last_active_day"), get_latest_features(awkward, middle)
    )
    inbox.land(late)
    with stopped_before_publishing("current"):
        catch_up(job)
    inbox.land(early)
    catch_up(job)
    assert_same_rows(
        job.read().drop("last_active_day"),
        get_latest_features(awkward, awkward.table("submissions")),
    )
    assert job.current.written_by("batch-3").count() < job.read().count()


def test_risk_scores_match_saved_model_predictions(
    spark, awkward, inbox, catch_up, tmp_path
):
    model = fit_on_history(awkward.features(), awkward.checkpoint, LOGISTIC)
    model.save(str(tmp_path / "model"))
    for export_df in reversed(split_by_export_time(awkward.table("submissions"))):
        inbox.land(export_df)
    job = RiskScoresStream(spark, str(tmp_path / "job"), str(tmp_path / "model"))
    catch_up(job)
    expected = model.score(get_latest_features(awkward, awkward.table("submissions")))
    assert_same_rows(job.read(), expected.select(job.read().columns))


def test_alerts_are_raised_closed_updated_and_retracted(
    spark, inbox, catch_up, tmp_path
):
    job = InactivityAlertsStream(spark, str(tmp_path / "job"))
    inbox.land(
        [
            make_submission(1, 0),
            make_submission(2, 0),
            make_submission(3, 0),
            make_submission(None, 13),
        ]
    )
    catch_up(job)
    assert collect_sorted_tuples(job.read()) == []

    inbox.land([make_submission(None, 14)])
    with stopped_before_publishing("alerts"):
        catch_up(job)
    catch_up(job)
    assert collect_sorted_tuples(job.read()) == [
        (user_id, day(0), day(14), None) for user_id in (1, 2, 3)
    ]

    inbox.land([make_submission(1, 15), make_submission(2, 14), make_submission(3, 1)])
    inbox.land([make_submission(1, 15)])
    catch_up(job)
    assert collect_sorted_tuples(job.read()) == [
        (1, day(0), day(14), day(15)),
        (3, day(1), day(15), None),
    ]
    assert job.alerts.written_by("batch-3").isEmpty()


def test_outcomes_are_independent_of_stream_arrival_order(
    spark, awkward, inbox, tmp_path
):
    scores = LandingFolder(spark, tmp_path, "past_scores")
    job = ScoreOutcomesStream(spark, str(tmp_path / "job"))

    def run_and_collect():
        job.start(
            scores.stream(), awkward.activity(submissions=inbox.stream())
        ).awaitTermination()
        return collect_sorted_tuples(
            job.read().select("user_id", "return_day", "outcome")
        )

    scores.land(
        [(user_id, day(0), "forest", 0.5) for user_id in (1, 1, 2, 3)]
        + [(5, day(0), "forest", float("nan"))]
    )
    assert run_and_collect() == [(user_id, None, "pending") for user_id in (1, 2, 3)]
    inbox.land([make_submission(1, 14), make_submission(2, 0), make_submission(4, 3)])
    assert run_and_collect() == [
        (1, day(14), "stayed"),
        (2, None, "churned"),
        (3, None, "churned"),
    ]
    inbox.land([make_submission(1, 2), make_submission(2, 15), make_submission(3, 9)])
    scores.land([(4, day(0), "forest", 1.0), (2, day(0), "forest", 0.5)])
    with stopped_before_publishing("outcomes"):
        run_and_collect()
    assert run_and_collect() == [
        (1, day(2), "stayed"),
        (2, None, "churned"),
        (3, day(9), "stayed"),
        (4, day(3), "stayed"),
    ]


def test_step_windows_deduplicate_submissions(spark, inbox, tmp_path):
    job = StepWindowsStream(spark, str(tmp_path / "job"))
    inbox.land(
        [
            make_submission(1, 0, number=1, hour=6),
            make_submission(1, -1, number=2, hour=23),
        ]
    )
    inbox.land(
        [
            make_submission(1, 0, number=1, hour=6),
            make_submission(None, 0, number=3, hour=5, status="Correct"),
        ]
    )
    job.start(inbox.stream(), START).awaitTermination()
    offset_hours = (unix_seconds("window_start") - make_submission(1, 0)[3]) / 3600
    assert collect_sorted_tuples(
        job.read().select(offset_hours, "n_submits", "n_correct", "correct_share")
    ) == [
        (-18, 1, 0, 0.0),
        *((hour, 2, 1, 0.5) for hour in (-12, -6, 0)),
        (6, 1, 1, 1.0),
    ]
