"""Check the physical plans of performance-critical queries for scans, shuffles and JVM-only execution."""

import re

import pytest
from pyspark.sql.functions import col, desc, spark_partition_id

from lapsewatch.models.families import ModelSpec
from lapsewatch.models.scoring import score_by_course
from lapsewatch.operators import skew
from lapsewatch.operators.activity import daily_counts
from lapsewatch.operators.ordering import top_n_per_group
from lapsewatch.operators.panel import compute_panel_features, user_day_panel
from lapsewatch.queries import engagement, engagement_sql, monitoring, monitoring_sql
from lapsewatch.sources import scratch
from lapsewatch.sources.scratch import materialize
from tests.support import assert_same_rows, run_sql


def get_query_plan(df, capsys):
    df.explain()
    plan = capsys.readouterr().out
    assert not re.search("Cartesian|NestedLoop|Python", plan)
    return plan


def find_shuffles(plan):
    return re.findall(r"Exchange (hash|range)partitioning", plan)


def test_daily_counts_pushes_down_filter_and_shuffles_once(
    awkward, with_settings, capsys
):
    with_settings({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_query_plan(
        daily_counts(awkward.activity(), awkward.table("course_structure")), capsys
    )
    assert "GreaterThanOrEqual(submission_time,1704153600)" in plan
    assert "reply" not in plan
    assert plan.count("submissions.parquet") == 1
    assert find_shuffles(plan) == ["hash"]
    assert plan.index("Exchange hashpartitioning") < plan.index("partial_count")


def test_course_structure_above_threshold_is_not_broadcast(awkward, spread_out, capsys):
    assert "Broadcast" not in get_query_plan(awkward.activity(), capsys)


def test_features_explode_days_after_last_shuffle_and_sort(awkward, spread_out, capsys):
    plan = get_query_plan(awkward.features(), capsys)
    assert find_shuffles(plan) == ["hash"]
    assert not re.search("Exchange|Sort|Window", plan[: plan.index("explode(sequence")])


def test_ordered_panel_shuffles_only_before_explode(awkward, spread_out, capsys):
    plan = get_query_plan(user_day_panel(awkward.daily_counts(), ordered=True), capsys)
    assert find_shuffles(plan) == ["range"]
    assert plan.index("explode(sequence") < plan.index("Exchange rangepartitioning")


def test_window_frames_over_materialized_panel_share_one_sort(awkward, capsys):
    plan = get_query_plan(
        compute_panel_features(materialize(user_day_panel(awkward.daily_counts()))),
        capsys,
    )
    assert (plan.count("Sort "), plan.count("Window "), find_shuffles(plan)) == (
        1,
        1,
        ["hash"],
    )


def test_top_n_per_group_applies_partial_limit_before_shuffle(awkward, capsys):
    plan = get_query_plan(
        top_n_per_group(
            awkward.table("past_scores"), ["model_name"], [desc("pred_proba")], 50
        ),
        capsys,
    )
    assert plan.index("Exchange hashpartitioning") < plan.index("50, Partial")


@pytest.mark.parametrize(
    "query", [engagement.study_sessions, engagement.step_difficulty]
)
def test_hot_key_handling_adds_one_submissions_scan(
    spark, awkward_dir, with_settings, monkeypatch, capsys, query
):
    with_settings({"spark.sql.maxMetadataStringLength": "1000"})
    original_write = scratch.write_table
    monkeypatch.setattr(
        scratch,
        "write_table",
        lambda df, *args: df.explain() or original_write(df, *args),
    )
    assert (
        get_query_plan(query(spark, awkward_dir), capsys).count("submissions.parquet")
        == 2
    )


def test_scores_for_all_courses_are_read_in_one_scan(awkward, capsys):
    scores_df = score_by_course(
        awkward.course_features(),
        awkward.checkpoint,
        ModelSpec("boosted_trees", {"iterations": 1}),
    )
    assert (
        len(re.findall("FileScan.*pred_proba", get_query_plan(scores_df, capsys))) == 1
    )
    assert scores_df.dropna().select("course_id").distinct().count() > 1


def test_skew_join_keeps_hot_key_distributed_across_partitions(spark, spread_out):
    skewed_df = spark.range(40_000, numPartitions=8).withColumn(
        "key", col("id") % 2 * col("id")
    )
    lookup_df = materialize(skewed_df.where("id <> 1").groupBy("key").count())
    joined_df = skew.join_skewed(skewed_df, lookup_df, ["key"], "count")
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key"))
    assert (
        max(
            size
            for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
        )
        < 4000
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(
            engagement.study_sessions, engagement_sql.STUDY_SESSIONS, id="sessions"
        ),
        pytest.param(
            engagement.step_difficulty, engagement_sql.STEP_DIFFICULTY, id="difficulty"
        ),
        pytest.param(
            monitoring.paired_auc_comparison,
            monitoring_sql.PAIRED_AUC_COMPARISON,
            id="paired areas",
        ),
    ],
)
def test_results_match_sql_with_hot_keys(spark, awkward_dir, monkeypatch, query, sql):
    monkeypatch.setattr(skew, "LEAST_HOT_ROWS", 2)
    monkeypatch.setattr(skew, "MOST_HOT_KEYS", 40)
    assert_same_rows(query(spark, awkward_dir), run_sql(awkward_dir, sql))
