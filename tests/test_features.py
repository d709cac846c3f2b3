"""Tests for the activity, panel and feature logic, using courses small enough to verify by hand."""

from datetime import date, timedelta

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, explode, lit, sequence

from lapsewatch.functions.dates import day_start_epoch_seconds
from lapsewatch.functions.numbers import round2
from lapsewatch.operators.activity import MAX_BITMAP_STEPS, clean_activity, daily_counts
from lapsewatch.operators.features import (
    churn_features,
    compute_features_for_day,
    build_multi_horizon_features,
)
from lapsewatch.operators.panel import compute_panel_features, user_day_panel
from lapsewatch.plans.feature_table import features_from_panel
from lapsewatch.queries import features_sql
from lapsewatch.sources.literals import create_local_df
from lapsewatch.sources.schemas import STEP_COLUMNS, SUBMISSION_COLUMNS, to_ddl
from tests.support import assert_same_rows, run_sql, collect_sorted_tuples

START = date(2024, 1, 2)
DAILY_SCHEMA = (
    "user_id bigint, day date, n_submits bigint, n_tasks bigint, n_solved_tasks bigint"
)


def day(day_offset):
    return START + timedelta(day_offset)


def timestamp_at(day_offset, seconds=0):
    return day_start_epoch_seconds(day(day_offset)) + seconds


def compute_daily_counts(
    spark, submissions, steps=((101, 2.0), (102, 5.0), (103, 0.0)), admins=(9,)
):
    """Compute daily counts from (step_id, user_id, submission_time, status, score) rows."""
    submissions_df = create_local_df(
        spark,
        [(submission_id, *row) for submission_id, row in enumerate(submissions)],
        to_ddl(SUBMISSION_COLUMNS),
    )
    structure_df = create_local_df(spark, steps, to_ddl(STEP_COLUMNS))
    return daily_counts(
        clean_activity(submissions_df, structure_df, START, admins), structure_df
    )


def test_computes_panel_and_features_for_small_course(spark):
    daily_df = compute_daily_counts(
        spark,
        [
            (101, 1, timestamp_at(0, -1), "correct", 1.0),
            (101, 1, timestamp_at(0), "wrong", 0.0),
            (101, 1, timestamp_at(0, 3600), "correct", 1.0),
            (102, 1, timestamp_at(0, 7200), "correct", 0.5),
            (101, 1, timestamp_at(1), "correct", 1.0),
            (103, 2, timestamp_at(1, 3600), "correct", 0.5),
            (101, 9, timestamp_at(2), "correct", 1.0),
            (999, 2, timestamp_at(3), "correct", 1.0),
            (102, 2, timestamp_at(4), "wrong", 0.0),
            (102, 3, timestamp_at(5), "correct", 1.0),
        ],
    )
    assert collect_sorted_tuples(
        user_day_panel(daily_df).join(churn_features(daily_df), ["user_id", "day"])
    ) == [
        (1, day(0), 3, 2, 1, 1, 0, 0.5, 0.21, 0),
        (1, day(1), 1, 1, 1, 2, 0, 0.67, 0.29, 1),
        (1, day(4), 0, 0, 0, 2, 3, 0.67, 0.29, 1),
        (1, day(5), 0, 0, 0, 2, 4, 0.67, 0.29, 0),
        (2, day(1), 1, 1, 1, 1, 0, 1.0, 0.07, 0),
        (2, day(4), 1, 1, 0, 1, 0, 0.5, 0.14, 1),
        (2, day(5), 0, 0, 0, 1, 1, 0.5, 0.14, 0),
        (3, day(5), 1, 1, 1, 1, 0, 1.0, 0.07, 0),
    ]


def test_window_frame_and_horizon_boundaries(spark):
    active_days_by_user = {1: range(20), 2: (0, 15), 3: (0, 14)}
    daily_df = compute_daily_counts(
        spark,
        [
            (101, user_id, timestamp_at(day_offset), "correct", 1.0)
            for user_id in active_days_by_user
            for day_offset in active_days_by_user[user_id]
        ],
    )
    features_by_user_day = {
        (user_id, feature_day): values
        for user_id, feature_day, _, *values in collect_sorted_tuples(
            churn_features(daily_df)
        )
    }
    assert features_by_user_day[2, day(0)] == [0, 1.0, 0.07, 1]
    assert features_by_user_day[3, day(0)] == [0, 1.0, 0.07, 0]
    assert features_by_user_day[2, day(13)] == [13, 1.0, 0.07, 0]
    assert features_by_user_day[2, day(14)] == [14, 0.0, 0.0, 0]


def test_null_user_id_adds_panel_day_but_no_learner(spark):
    daily_df = compute_daily_counts(
        spark,
        [
            (101, 9, timestamp_at(0), "wrong", 0.0),
            (101, None, timestamp_at(3), "wrong", 0.0),
        ],
        admins=[],
    )
    assert collect_sorted_tuples(user_day_panel(daily_df)) == [
        (9, day(0), 1, 1, 0),
        (9, day(3), 0, 0, 0),
    ]


def test_duplicate_step_doubles_only_submission_count(spark):
    daily_df = compute_daily_counts(
        spark,
        [(101, 1, timestamp_at(0), "correct", 1.0)],
        steps=[(101, 2.0), (101, 3.0), (None, 1.0)],
    )
    assert collect_sorted_tuples(daily_df) == [(1, day(0), 2, 1, 1)]


@pytest.mark.parametrize("time", [timestamp_at(0) * 1000, 2**63 - 1])
def test_out_of_range_timestamp_raises(spark, time):
    with pytest.raises(
        SparkRuntimeException, match=f"no time in epoch seconds: {time}"
    ):
        compute_daily_counts(
            spark,
            [(101, 1, timestamp_at(0), "wrong", 0.0), (101, 1, time, "wrong", 0.0)],
        ).collect()


def test_filters_out_null_and_pre_course_timestamps(spark):
    timestamps = [timestamp_at(0), 0, -(2**63), None]
    assert collect_sorted_tuples(
        compute_daily_counts(
            spark, [(101, 1, timestamp, "wrong", 0.0) for timestamp in timestamps]
        )
    ) == [(1, day(0), 1, 1, 0)]


@pytest.mark.parametrize("n_steps", [63, 64, MAX_BITMAP_STEPS, MAX_BITMAP_STEPS + 1])
def test_distinct_step_counts_are_exact_for_any_course_size(spark, n_steps):
    steps = [(i * 1000, 1.0) for i in range(n_steps)]
    wrong_submissions = [
        (step_id, 1, timestamp_at(0), "wrong", 0.0) for step_id, _ in steps
    ]
    correct_submissions = [
        (step_id, 1, timestamp_at(0), "correct", 1.0) for step_id, _ in steps[::3]
    ]
    expected = (
        1,
        day(0),
        n_steps + 2 * len(correct_submissions),
        n_steps,
        len(correct_submissions),
    )
    assert collect_sorted_tuples(
        compute_daily_counts(spark, wrong_submissions + correct_submissions * 2, steps)
    ) == [expected]


def test_round2_matches_numpy_for_small_ratios(spark):
    ratios_df = spark.range(1, 401).select(
        explode(sequence(lit(0), "id")).alias("part"), "id"
    )
    table = ratios_df.select(
        (col("part") / col("id")).alias("ratio"), round2(col("ratio")).alias("short")
    ).toArrow()
    np.testing.assert_array_equal(
        table["short"], np.round(table["ratio"].to_numpy(), 2)
    )


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(
    st.dictionaries(
        st.tuples(st.sampled_from([None, 1, 2, 3]), st.integers(0, 70)),
        st.tuples(st.integers(0, 3), st.integers(1, 3), st.integers(0, 40)),
        min_size=1,
    ),
    st.sets(st.integers(0, 70), min_size=25),
)
def test_all_feature_implementations_agree(spark, counts, other_days):
    counts = {(None, day_offset): (0, 1, 0) for day_offset in other_days} | counts
    rows = [
        (
            user_id,
            day(day_offset),
            solved + unsolved + retries,
            solved + unsolved,
            solved,
        )
        for (user_id, day_offset), (solved, unsolved, retries) in counts.items()
    ]
    daily_df = create_local_df(spark, rows, DAILY_SCHEMA)
    event_features_df = churn_features(daily_df)
    expected = collect_sorted_tuples(
        compute_panel_features(user_day_panel(daily_df)).select(
            event_features_df.columns
        )
    )
    assert collect_sorted_tuples(event_features_df) == expected

    window_dates = sorted({row[1] for row in rows})[-14:]
    latest_features_df = compute_features_for_day(
        daily_df, lit(window_dates[-1]), lit(window_dates[0])
    ).drop("last_active_day")
    assert collect_sorted_tuples(latest_features_df) == [
        row[:-1] for row in expected if row[1] == window_dates[-1]
    ]


def test_features_are_independent_of_session_config(awkward, with_settings):
    with_settings(
        {
            "spark.sql.ansi.enabled": "false",
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.shuffle.partitions": "3",
        }
    )
    assert_same_rows(
        awkward.features(), run_sql(awkward.data_dir, features_sql.FEATURE_TABLE)
    )


@pytest.mark.parametrize("day_type", ["string", "date"])
def test_features_from_stored_panel_match_reference_sql(
    spark, awkward, tmp_path, day_type
):
    panel_df = user_day_panel(awkward.daily_counts()).withColumn(
        "day", col("day").cast(day_type)
    )
    panel_df.repartition(3).write.parquet(str(tmp_path / "panel"))
    expected = run_sql(awkward.data_dir, features_sql.FEATURE_TABLE)
    assert_same_rows(
        features_from_panel(spark, str(tmp_path / "panel")).select(
            expected.column_names
        ),
        expected,
    )


def test_malformed_panel_date_raises(spark):
    panel_df = create_local_df(
        spark,
        [(1, "02.01.2024", 1, 1, 1)],
        DAILY_SCHEMA.replace("day date", "day string"),
    )
    with pytest.raises(SparkRuntimeException, match="Not a yyyy-MM-dd day: 02.01.2024"):
        compute_panel_features(panel_df).collect()


@pytest.mark.parametrize("horizons", [(0, 7), (7, 7)])
def test_rejects_non_positive_or_duplicate_horizons(spark, horizons):
    with pytest.raises(ValueError, match="distinct and positive"):
        build_multi_horizon_features(create_local_df(spark, [], DAILY_SCHEMA), horizons)
