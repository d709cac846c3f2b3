"""Incrementally refreshed tables match a full rebuild, regardless of load order or where a job fails."""

import re
import shutil
from datetime import date

import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lapsewatch.operators.calendar import list_observed_days
from lapsewatch.operators.exports import with_validation_status
from lapsewatch.plans.export_loads import LoadOrderError
from lapsewatch.plans.ingest import audit_submissions
from lapsewatch.plans.refresh import (
    CurrentSubmissions,
    LatestRisk,
    DailyStatsTable,
    FeatureTable,
)
from lapsewatch.queries import features_sql, upkeep, upkeep_sql
from tests.support import (
    assert_same_rows,
    split_by_export_time,
    get_file_mtimes,
    run_sql,
    stopped_before_publishing,
    collect_sorted_tuples,
)


@pytest.fixture
def loads(awkward):
    early, middle, late = split_by_export_time(awkward.table("submissions"))
    return {"middle": middle, "late": late, "early": early}


def test_submissions_merge_in_any_order(spark, awkward, loads, tmp_path):
    current = CurrentSubmissions(spark, str(tmp_path / "current"))
    current.apply("middle", loads["middle"])
    with stopped_before_publishing("current"):
        current.apply("late", loads["late"])
    for load_id, export_df in loads.items():
        CurrentSubmissions(spark, str(tmp_path / "current")).apply(load_id, export_df)
    current.apply("all over again", awkward.table("submissions"))
    assert current.table.written_by("all over again").isEmpty()
    assert_same_rows(
        current.read(), run_sql(awkward.data_dir, upkeep_sql.MERGE_SUBMISSION_EXPORTS)
    )


def test_daily_stats_merge_late_rows_without_rewriting_existing_files(
    spark, awkward, loads, tmp_path
):
    stats = DailyStatsTable(spark, str(tmp_path / "daily"))
    for load_id, export_df in loads.items():
        mtimes_before = get_file_mtimes(tmp_path)
        activity = awkward.activity(submissions=export_df)
        with stopped_before_publishing("daily"):
            stats.apply(load_id, activity)
        stats.apply(load_id, activity)
        stats.apply(load_id, activity)
        assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()
        assert (
            stats.touched_by(load_id).count()
            == activity.select("user_id", "day").distinct().count()
        )
    assert_same_rows(stats.read(), run_sql(awkward.data_dir, features_sql.DAILY_STATS))


def test_features_recover_from_failure_between_table_commits(
    spark, awkward, loads, tmp_path
):
    features = FeatureTable(spark, str(tmp_path))
    features.apply("middle", awkward.activity(submissions=loads["middle"]))
    with stopped_before_publishing("features"):
        features.apply("late", awkward.activity(submissions=loads["late"]))
    for load_id in ("early", "late", "middle"):
        FeatureTable(spark, str(tmp_path)).apply(
            load_id, awkward.activity(submissions=loads[load_id])
        )
    assert_same_rows(
        features.read(), run_sql(awkward.data_dir, features_sql.FEATURE_TABLE)
    )


def test_load_without_new_days_updates_only_affected_learners(spark, awkward, tmp_path):
    is_late = col("user_id").eqNullSafe(100) & (col("day") < date(2024, 4, 20))
    features = FeatureTable(spark, str(tmp_path))
    features.apply("most", awkward.activity().where(~is_late))
    features.apply("rest", awkward.activity().where(is_late))
    assert collect_sorted_tuples(
        features.changes("rest").select("user_id").distinct()
    ) == [(100,)]
    assert_same_rows(
        features.read(), run_sql(awkward.data_dir, features_sql.FEATURE_TABLE)
    )


def test_latest_risk_upsert_is_idempotent_and_order_independent(
    spark, awkward, tmp_path
):
    scores = awkward.table("past_scores")
    risk = LatestRisk(spark, str(tmp_path / "risk"))
    month = F.month("checkpoint_day")
    risk.apply("spring", scores.where(month.between(3, 4)))
    with stopped_before_publishing("risk"):
        risk.apply("others", scores.where(month != 3))
    risk.apply("others", scores.where(month != 3))
    risk.apply("spring, sent again", scores.where(month.between(3, 4)))
    assert_same_rows(
        risk.read(), run_sql(awkward.data_dir, upkeep_sql.UPSERT_LATEST_RISK)
    )


def test_quarantine_contains_every_invalid_row_with_all_columns(
    spark, awkward, tmp_path
):
    submissions, steps, admins = map(
        awkward.table, ("submissions", "course_structure", "course_admins")
    )
    audit = audit_submissions(
        submissions,
        steps,
        awkward.first_course_day,
        admins,
        str(tmp_path / "quarantine"),
    )
    verdict_counts = dict(audit.groupBy("verdict").sum("n_rows").collect())
    quarantine = spark.read.parquet(str(tmp_path / "quarantine"))
    assert sum(verdict_counts.values()) == submissions.count()
    assert verdict_counts.keys() == {
        "no_time",
        "before_start",
        "unknown_step",
        "admin",
        "no_user",
        "usable",
    }
    assert quarantine.columns == [*submissions.columns, "verdict"]
    assert (
        dict(quarantine.groupBy("verdict").count().collect())
        | {"usable": verdict_counts["usable"]}
        == verdict_counts
    )


def test_only_null_timestamps_are_flagged_no_time(awkward):
    millis_df = awkward.table("submissions").withColumn(
        "submission_time", col("submission_time") * 1000
    )
    steps = awkward.table("course_structure")
    admins = awkward.table("course_admins")
    validated_df = with_validation_status(
        millis_df, steps, awkward.first_course_day, admins
    )
    assert validated_df.where(
        "(verdict = 'no_time') <> (submission_time IS NULL)"
    ).isEmpty()


def test_single_day_load_reads_only_partitions_needed_by_window_frames(
    spark, awkward, tmp_path, monkeypatch
):
    activity = awkward.activity()
    features = FeatureTable(spark, str(tmp_path))
    days = [str(day) for day in list_observed_days(activity)]
    is_late = (col("day") == days[-2]) & (col("submission_id") % 2 == 0)
    features.apply("history", activity.where((col("day") < days[-1]) & ~is_late))

    paths_read = []
    read_parquet = DataFrameReader.parquet
    monkeypatch.setattr(
        DataFrameReader,
        "parquet",
        lambda reader, *paths: paths_read.extend(paths) or read_parquet(reader, *paths),
    )

    def get_days_read(table):
        history_paths = [
            path for path in paths_read if f"/{table}/load_no=000000000/" in path
        ]
        return sorted({re.sub(".*/day=", "", path) for path in history_paths})

    features.daily.apply("late", activity.where(is_late))
    assert get_days_read("daily") == days[-2:-1]
    features.apply("late", activity.where(is_late))
    paths_read.clear()
    features.apply("today", activity.where(col("day") == days[-1]))
    assert (get_days_read("daily"), get_days_read("features")) == (
        days[-28:-1],
        [days[-29], *days[-15:-1]],
    )
    features.apply("nothing", activity.limit(0))
    assert_same_rows(
        features.read(), run_sql(awkward.data_dir, features_sql.FEATURE_TABLE)
    )


def test_named_queries_process_new_exports_incrementally(
    spark, awkward, with_settings, tmp_path
):
    data_dir = tmp_path / "data"
    state_dir = tmp_path / "state"
    shutil.copytree(
        awkward.data_dir, data_dir, ignore=shutil.ignore_patterns("submissions*")
    )
    with_settings(
        {
            "spark.lapsewatch.stateDir": str(state_dir),
            "spark.lapsewatch.secondLoadFrom": "2024-02-10",
        }
    )
    early, middle, late = split_by_export_time(awkward.table("submissions"))

    def append_and_run(export_df):
        export_df.write.parquet(str(data_dir / "submissions.parquet"), mode="append")
        queries = (
            upkeep.merge_submission_exports,
            upkeep.refresh_daily_stats,
            upkeep.refresh_churn_features,
        )
        return [query(spark, str(data_dir)) for query in queries]

    append_and_run(early.union(middle))
    merged_df, _, _ = append_and_run(late)
    for actual_df, sql in (
        (merged_df, upkeep_sql.MERGE_SUBMISSION_EXPORTS),
        (
            DailyStatsTable(spark, str(state_dir / "daily_stats")).read(),
            features_sql.DAILY_STATS,
        ),
        (
            FeatureTable(spark, str(state_dir / "churn_features")).read(),
            features_sql.FEATURE_TABLE,
        ),
    ):
        assert_same_rows(actual_df, run_sql(awkward.data_dir, sql))
    mtimes_before = get_file_mtimes(state_dir)
    append_and_run(late.limit(0))
    assert get_file_mtimes(state_dir) == mtimes_before
    with pytest.raises(LoadOrderError):
        append_and_run(early)
