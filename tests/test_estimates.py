"""Tests that sketches, intervals and iterative fits match brute-force results within their stated error bounds."""

from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, date_add, exp, floor, lit, rand, randn, when

from lapsewatch.functions.dates import day_start_epoch_seconds
from lapsewatch.functions.rules import FEATURES
from lapsewatch.models.dropout_chain import step_dropout_chain
from lapsewatch.models.ratings import fit_ability_and_difficulty
from lapsewatch.operators import diagnostics, monitoring, sketches
from lapsewatch.queries import engagement
from lapsewatch.queries.monitoring import approx_roc_auc, calibrate_scores
from lapsewatch.queries.programme import Programme
from lapsewatch.queries.programme_sql import ACTIVITY, LABELLED, SCORES
from lapsewatch.sources.literals import create_local_df
from tests.support import (
    exact_auc,
    get_test_data_dir,
    run_sql_to_pandas,
    collect_sorted_tuples,
)

MONDAY = date(2024, 1, 8)


@pytest.fixture(params=["awkward", "sf0.001"])
def data_dir(request, awkward_dir):
    return (
        awkward_dir if request.param == "awkward" else get_test_data_dir(request.param)
    )


def load_activity_rows(data_dir):
    """Load activity into pandas, casting user IDs to strings so nulls do not force a lossy conversion to float."""
    return run_sql_to_pandas(
        data_dir,
        f"WITH {ACTIVITY} SELECT * REPLACE (user_id::VARCHAR AS user_id) FROM activity",
    )


def load_labelled_rows(data_dir):
    return run_sql_to_pandas(data_dir, f"WITH {LABELLED} SELECT * FROM labelled")


def make_activity_df(spark, rows):
    """Build an activity DataFrame from (user_id, step_id, day_offset, solved) rows, one second apart in input order."""
    schema = (
        "user_id bigint, step_id bigint, day date, submission_time bigint, "
        "status string, score double, step_cost double"
    )
    dated_rows = [
        (user_id, step_id, MONDAY + timedelta(day_offset), solved)
        for user_id, step_id, day_offset, solved in rows
    ]
    timestamped_rows = [
        (*row[:3], day_start_epoch_seconds(row[2]) + i, "correct", float(row[3]), 1.0)
        for i, row in enumerate(dated_rows)
    ]
    return create_local_df(spark, timestamped_rows, schema)


def test_approx_active_learners_is_close_to_exact_counts(spark, data_dir):
    activity_pdf = load_activity_rows(data_dir).dropna(subset="user_id")
    estimates = engagement.approx_active_learners(spark, data_dir).collect()
    assert len(estimates) == len(activity_pdf.drop_duplicates(["course_id", "day"]))
    for course_id, day, *approx_counts in estimates:
        history_pdf = activity_pdf[
            (activity_pdf.course_id == course_id) & (activity_pdf.day <= day)
        ]
        exact_counts = [
            history_pdf.user_id[
                history_pdf.day > day - timedelta(window_days)
            ].nunique()
            for window_days in (1, 14, 9999)
        ]
        assert approx_counts == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_learner_sketches_stay_small_at_high_cardinality(spark):
    day = date_add(lit(MONDAY), floor(col("id") / 200_000).cast("int") * 10)
    activity_df = spark.range(600_000).select(
        lit(1).alias("course_id"), col("id").alias("user_id"), day.alias("day")
    )
    sketches_df = sketches.learner_sketches(activity_df)
    assert all(len(row.learners) < 20_000 for row in sketches_df.collect())
    assert collect_sorted_tuples(sketches.active_learners(sketches_df))[-1][
        2:
    ] == pytest.approx((200_000, 400_000, 600_000), rel=0.03)


def test_quantiles_are_observed_values_within_rank_error(spark):
    skewed_cols = [
        floor(exp(randn(seed) * seed)).alias(name) for seed, name in enumerate(FEATURES)
    ]
    day = when(col("id") > 0, MONDAY).otherwise(date(2024, 1, 1))
    features_df = spark.range(300_001).select(day.alias("day"), *skewed_cols)
    features_by_day = dict(list(features_df.toPandas().groupby("day")))
    estimates = collect_sorted_tuples(diagnostics.feature_quantiles(features_df))
    assert len(estimates) == 2 * 4 * 6
    for day, feature, percentile, n_rows, estimate in estimates:
        column = features_by_day[day][feature]
        assert n_rows == len(column)
        assert (column == estimate).any()
        assert (
            (column < estimate).mean() - 0.005
            <= percentile / 100
            <= (column <= estimate).mean() + 0.005
        )


def test_finds_heavy_submitters_when_accounts_exceed_sketch_capacity(spark):
    heavy_hitter_counts = {-1: 150_000, -2: 5000, -3: 2499}
    user_id_col = col("id")
    for user_id, upper_bound in reversed(
        list(
            zip(
                heavy_hitter_counts,
                np.cumsum(list(heavy_hitter_counts.values())).tolist(),
            )
        )
    ):
        user_id_col = when(col("id") < upper_bound, user_id).otherwise(user_id_col)
    sunday_night = lit(day_start_epoch_seconds(MONDAY) - 1).alias("submission_time")
    submissions_df = (
        spark.range(500_000)
        .repartition(6)
        .select(user_id_col.alias("user_id"), sunday_night)
    )
    assert collect_sorted_tuples(
        sketches.heavy_submitters(submissions_df, date(2024, 1, 2))
    ) == [
        (
            date(2024, 1, 1),
            user_id,
            pytest.approx(heavy_hitter_counts[user_id], abs=250),
            500_000,
        )
        for user_id in (-2, -1)
    ]


def assert_cumulative_areas(estimates, labelled_pdf):
    assert len(estimates) == len(
        labelled_pdf.drop_duplicates(["model_name", "checkpoint_day"])
    )
    for model_name, checkpoint, n_scores, n_churned, auc in estimates:
        cumulative_pdf = labelled_pdf[
            (labelled_pdf.model_name == model_name)
            & (labelled_pdf.checkpoint_day <= checkpoint)
        ]
        assert (n_scores, n_churned) == (
            len(cumulative_pdf),
            cumulative_pdf.label.sum(),
        )
        if cumulative_pdf.label.nunique() == 1:
            assert auc is None
        else:
            assert auc == pytest.approx(
                exact_auc(cumulative_pdf.label, cumulative_pdf.pred_proba), abs=0.003
            )


def test_cumulative_auc_is_close_to_exact_auc(spark, data_dir):
    assert_cumulative_areas(
        approx_roc_auc(spark, data_dir).collect(), load_labelled_rows(data_dir)
    )


def test_cumulative_auc_handles_tightly_clustered_scores(spark):
    week = floor(col("id") / 50_000).cast("int")
    labelled_df = spark.range(150_000).select(
        lit("forest").alias("model_name"),
        date_add(lit(MONDAY), week * 7).alias("checkpoint_day"),
        (rand(1) < week / 3).cast("int").alias("label"),
    )
    labelled_df = labelled_df.withColumn(
        "pred_proba", 0.5 + (randn(2) + col("label")) * 1e-9
    )
    estimates = sketches.cumulative_roc_auc(
        sketches.score_sketches(labelled_df)
    ).collect()
    assert_cumulative_areas(estimates, labelled_df.toPandas())


def test_bootstrap_interval_matches_naive_resampling(spark):
    rng = np.random.default_rng(5)
    scores = rng.random(900).round(2)
    labels = (rng.random(900) < scores).astype(int)
    rows = [("forest", MONDAY, *row) for row in zip(scores.tolist(), labels.tolist())]
    rows += [("forest", date(2024, 1, 1), 0.1, 1), ("lonely", MONDAY, 0.4, 1)]
    labelled_df = create_local_df(
        spark,
        rows,
        "model_name string, checkpoint_day date, pred_proba double, label int",
    )
    forest_result, single_class_result = collect_sorted_tuples(
        monitoring.bootstrap_auc_interval(labelled_df, block_size=16)
    )
    bootstrap_aucs = [
        exact_auc(labels[indices], scores[indices])
        for indices in rng.integers(900, size=(3000, 900))
    ]
    assert forest_result[:4] == (
        "forest",
        MONDAY,
        900,
        pytest.approx(exact_auc(labels, scores)),
    )
    assert forest_result[4:] == pytest.approx(
        np.percentile(bootstrap_aucs, [2.5, 97.5]), abs=0.7 * np.std(bootstrap_aucs)
    )
    assert single_class_result == ("lonely", MONDAY, 1, None, None, None)


def pool_adjacent_violators(history_pdf):
    """Return the distinct scores and their fitted isotonic regression values."""
    label_stats = history_pdf.groupby("pred_proba").label.agg(["sum", "size"])
    pools = []
    for n_churned, n_rows in label_stats.to_numpy():
        pools.append(np.array([n_churned, n_rows, 1]))
        while (
            len(pools) > 1 and pools[-2][0] / pools[-2][1] > pools[-1][0] / pools[-1][1]
        ):
            pools.append(pools.pop() + pools.pop())
    return label_stats.index, [
        n_churned / n_rows
        for n_churned, n_rows, n_distinct_scores in pools
        for _ in range(n_distinct_scores)
    ]


def test_calibration_matches_isotonic_fit_on_earlier_batches(
    spark, data_dir, spread_out
):
    labelled_pdf = load_labelled_rows(data_dir)
    scores_pdf = run_sql_to_pandas(data_dir, f"WITH {SCORES} SELECT * FROM scores")
    calibrated_pdf = calibrate_scores(spark, data_dir).toPandas()
    for model_name, latest_checkpoint in (
        scores_pdf.groupby("model_name").checkpoint_day.max().items()
    ):
        batch_pdf = calibrated_pdf[calibrated_pdf.model_name == model_name]
        in_batch = (scores_pdf.model_name == model_name) & (
            scores_pdf.checkpoint_day == latest_checkpoint
        )
        assert sorted(batch_pdf.user_id) == sorted(scores_pdf.user_id[in_batch])
        history_pdf = labelled_pdf[
            (labelled_pdf.model_name == model_name)
            & (labelled_pdf.checkpoint_day < latest_checkpoint)
        ]
        expected = (
            np.interp(batch_pdf.pred_proba, *pool_adjacent_violators(history_pdf))
            if len(history_pdf)
            else np.nan
        )
        np.testing.assert_allclose(batch_pdf.calibrated_proba, expected, atol=1e-12)


def assert_exact_ratings(ratings_df, activity_pdf, tolerance):
    activity_pdf = activity_pdf.dropna(subset="user_id")
    first_attempts_pdf = activity_pdf[
        activity_pdf.submission_time
        == activity_pdf.groupby(["user_id", "step_id"]).submission_time.transform("min")
    ]
    trials_pdf = first_attempts_pdf.groupby(
        ["user_id", "step_id"], as_index=False
    ).solved.max()
    design_pdf = pd.concat(
        {
            "learner": pd.get_dummies(trials_pdf.user_id, dtype=float),
            "step": -pd.get_dummies(trials_pdf.step_id, dtype=float),
        },
        axis=1,
    )
    design_matrix, labels, weights = (
        design_pdf.to_numpy(),
        trials_pdf.solved.to_numpy(float),
        np.zeros(design_pdf.shape[1]),
    )
    for _ in range(20):
        proba = 1 / (1 + np.exp(-design_matrix @ weights))
        hessian = (design_matrix.T * proba * (1 - proba)) @ design_matrix + np.eye(
            len(weights)
        )
        weights -= np.linalg.solve(
            hessian, design_matrix.T @ (proba - labels) + weights
        )
    expected = {
        (entity_type, int(entity_id)): (
            n_trials,
            n_successes,
            pytest.approx(np.exp(rating), rel=tolerance),
        )
        for (entity_type, entity_id), n_trials, n_successes, rating in zip(
            design_pdf.columns,
            np.abs(design_matrix).sum(axis=0),
            labels @ np.abs(design_matrix),
            weights,
        )
    }
    assert {row[:2]: row[2:] for row in collect_sorted_tuples(ratings_df)} == expected


def test_ratings_match_exact_solution(spark, data_dir):
    assert_exact_ratings(
        engagement.ability_and_difficulty(spark, data_dir),
        load_activity_rows(data_dir),
        0.004,
    )


def test_ratings_handle_imbalanced_courses_with_disjoint_learners(spark):
    easy_course_rows = [
        (user_id, step_id, 0, True) for user_id in range(40) for step_id in range(60)
    ]
    hard_course_rows = [
        (user_id, step_id, 0, user_id == step_id)
        for user_id in range(100, 300)
        for step_id in range(100, 104)
    ]
    activity_df = make_activity_df(spark, easy_course_rows + hard_course_rows)
    assert_exact_ratings(
        fit_ability_and_difficulty(activity_df),
        activity_df.toPandas().eval("solved = score == 1"),
        0.004,
    )


def test_ratings_fall_back_to_joins_above_vector_limit(spark):
    activity_df = make_activity_df(
        spark,
        [
            (user_id, step_id, 0, user_id > step_id)
            for user_id in range(4)
            for step_id in range(2)
        ],
    )
    ratings_df = fit_ability_and_difficulty(activity_df, vector_limit=1)
    assert_exact_ratings(
        ratings_df, activity_df.toPandas().eval("solved = score == 1"), 0.004
    )


def test_dropout_chain_matches_fixed_point_iteration(spark, data_dir):
    activity_pdf = load_activity_rows(data_dir)
    churn_cutoff_day = sorted(set(activity_pdf.day))[-15]
    transitions = defaultdict(Counter)
    for _, history_pdf in activity_pdf.sort_values(
        ["submission_time", "step_id"]
    ).groupby("user_id"):
        path = [
            *history_pdf.step_id.unique(),
            "left" if history_pdf.day.max() <= churn_cutoff_day else "staying",
        ]
        for step_id, next_state in zip(path, path[1:]):
            transitions[step_id][next_state] += 1
    step_ids = sorted(transitions)
    transition_matrix = np.array(
        [
            [
                transitions[step_id][next_state] / transitions[step_id].total()
                for next_state in [*step_ids, "left"]
            ]
            for step_id in step_ids
        ]
    )
    dropout_proba, remaining_steps = np.zeros((2, len(step_ids)))
    for _ in range(5000):
        dropout_proba = transition_matrix @ np.append(dropout_proba, 1)
        remaining_steps = transition_matrix @ np.append(remaining_steps + 1, 0)
    result = collect_sorted_tuples(engagement.step_dropout_chain(spark, data_dir))
    assert [row[:2] for row in result] == [
        (step_id, transitions[step_id].total()) for step_id in step_ids
    ]
    np.testing.assert_allclose(
        [row[2:] for row in result],
        np.column_stack([dropout_proba, remaining_steps]),
        rtol=1e-9,
    )


@pytest.mark.parametrize("matrix_limit", [100, 1])
def test_small_dropout_chain_with_both_solvers(spark, matrix_limit):
    churned_rows = [(1, 1, 0), (1, 2, 0), (2, 1, 0)]
    retained_rows = [
        (3, 1, 0),
        (3, 2, 0),
        (3, 3, 0),
        *((3, 4, day_offset) for day_offset in range(15)),
    ]
    chain_df = step_dropout_chain(
        make_activity_df(spark, [(*row, True) for row in churned_rows + retained_rows]),
        matrix_limit,
    )
    assert collect_sorted_tuples(chain_df) == [
        pytest.approx((1, 3, 2 / 3, 4 / 3)),
        (2, 2, 0.5, 1),
        (3, 1, 0, 1),
        (4, 1, 0, 0),
    ]


def test_dropout_chain_block_solver_converges_within_40_passes(spark):
    activity_df = Programme(spark, get_test_data_dir("sf0.01")).activity(
        "submission_time"
    )
    blockwise_df = step_dropout_chain(
        activity_df, matrix_limit=0, block_size=150, max_passes=40
    )
    np.testing.assert_allclose(
        collect_sorted_tuples(blockwise_df),
        collect_sorted_tuples(step_dropout_chain(activity_df)),
        rtol=1e-8,
    )
    with pytest.raises(ArithmeticError, match="not settled after 1 passes"):
        step_dropout_chain(activity_df, matrix_limit=0, block_size=150, max_passes=1)
