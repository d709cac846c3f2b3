"""Check backtests and other experiments against NumPy reference implementations and the days-offline baseline."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from lapsewatch.functions.rules import FEATURES, TARGET
from lapsewatch.models import backtests, logistic
from lapsewatch.models.examples import SplitError
from lapsewatch.models.segments import segment_learners
from lapsewatch.sources.literals import create_local_df
from tests.support import (
    CHECKPOINT,
    assert_valid_backtest,
    baseline_auc,
    exact_auc,
    predict_logistic_proba,
    fit_reference_logistic,
    split_train_test,
)


def test_logistic_coefficients_minimise_the_objective(features, feature_rows):
    train, _ = split_train_test(feature_rows)
    weights, min_objective = fit_reference_logistic(train, FEATURES)
    n_train, *coefficients, objective = logistic.coefficients(
        features, CHECKPOINT
    ).first()
    assert n_train == len(train)
    assert objective == pytest.approx(min_objective, rel=1e-10)
    np.testing.assert_allclose(coefficients, weights, atol=1e-6)


def test_logistic_fit_converges_with_outlier_user(spark, feature_rows):
    train = split_train_test(feature_rows)[0].copy()
    is_outlier = train.user_id == train.user_id[train.solved_total.idxmax()]
    train.loc[is_outlier, "avg_submits_14d"] *= 1_000_000
    train.loc[is_outlier, "solved_total"] *= 100
    _, min_objective = fit_reference_logistic(train, FEATURES)
    assert logistic.coefficients(
        spark.createDataFrame(train), CHECKPOINT
    ).first().objective == pytest.approx(min_objective)


def test_constant_feature_has_zero_weight(features):
    coefficients = logistic.coefficients(
        features.withColumn("solved_total", lit(3)), CHECKPOINT
    ).first()
    assert coefficients.w_solved_total == pytest.approx(0, abs=1e-8)


def test_each_ablation_matches_reference_fit(features, feature_rows):
    train, test = split_train_test(feature_rows)
    results = logistic.feature_ablation(features, CHECKPOINT).collect()
    assert [result.left_out for result in results] == ["none", *FEATURES]
    for left_out, *metrics in results:
        feature_names = [name for name in FEATURES if name != left_out]
        weights, min_objective = fit_reference_logistic(train, feature_names)
        auc = exact_auc(
            test[TARGET], predict_logistic_proba(test, feature_names, weights)
        )
        assert metrics == pytest.approx([len(train), len(test), min_objective, auc])


def test_cross_validation_folds_are_grouped_by_learner(features, feature_rows):
    rows = (
        split_train_test(feature_rows)[0]
        .query("user_id % 5 != 0")
        .eval("user_id = -user_id")
    )
    history = features.where((col("day") < CHECKPOINT) & (col("user_id") % 5 != 0))
    empty_fold, *results = logistic.cross_validate_by_learner(
        history.withColumn("user_id", -col("user_id"))
    ).collect()
    assert empty_fold == (0, len(rows), 0, 0, None, None)
    for fold, *metrics in results:
        train = rows[rows.user_id % 5 != fold]
        test = rows[rows.user_id % 5 == fold]
        proba = predict_logistic_proba(
            test, FEATURES, fit_reference_logistic(train, FEATURES)[0]
        )
        expected_scores = [
            exact_auc(test[TARGET], proba),
            ((proba - test[TARGET]) ** 2).mean(),
        ]
        assert metrics == pytest.approx(
            [len(train), len(test), test.user_id.nunique(), *expected_scores], rel=1e-7
        )


def test_best_model_family_is_flagged(features, feature_rows):
    results = backtests.compare_model_families(
        features, CHECKPOINT, ["logistic_regression", "boosted_trees"]
    ).collect()
    for result in results:
        assert_valid_backtest(result, *split_train_test(feature_rows))
    assert [result for result in results if result.is_best] == [
        max(results, key=lambda result: result.roc_auc)
    ]


def test_rolling_backtest_returns_null_metrics_for_untestable_checkpoints(
    features, feature_rows
):
    valid_checkpoints = [date(2024, 3, 1), date(2024, 3, 2)]
    last_day = feature_rows.day.max()
    results = backtests.rolling_backtest(
        features, [*valid_checkpoints, date(2023, 1, 1), last_day]
    ).collect()
    for checkpoint, result in zip(valid_checkpoints, results):
        train, test = split_train_test(feature_rows, checkpoint)
        assert_valid_backtest(result, train, test)
        assert result.baseline_auc == pytest.approx(baseline_auc(test))
    assert results[2] == (date(2023, 1, 1), 0, 0, 0, *[None] * 6)
    assert results[3] == (
        last_day,
        *map(len, split_train_test(feature_rows, last_day)),
        0,
        *[None] * 6,
    )


def test_closed_labels_end_fourteen_observed_days_before_the_checkpoint(
    features, feature_rows
):
    days = sorted(set(feature_rows.day))
    history, test = split_train_test(feature_rows)
    closed_history = history[history.day <= days[days.index(CHECKPOINT) - 14]]
    results = backtests.leak_free_backtest(features, days, CHECKPOINT).collect()
    for result, variant, train in zip(
        results,
        ["all_history", "closed_labels"],
        [history, closed_history],
        strict=True,
    ):
        assert result[:-1] == (
            variant,
            len(train),
            train[TARGET].sum(),
            train.day.max(),
            len(test),
        )
        assert result.roc_auc > baseline_auc(test) - 0.03
    with pytest.raises(SplitError, match="no label is final"):
        backtests.leak_free_backtest(features, days, days[13])


def test_tuning_evaluates_only_best_trial_on_test_set(features, feature_rows):
    validation_day = date(2024, 3, 1)
    (train, valid), (_, test) = split_train_test(
        feature_rows, validation_day
    ), split_train_test(feature_rows)
    results = backtests.tune_boosted_trees(
        features, validation_day, CHECKPOINT, depths=[3]
    ).collect()
    sizes = len(train), len(valid)
    assert [result[:5] for result in results] == [
        (1, 3, 0.1, *sizes),
        (2, 3, 0.3, *sizes),
    ]
    worst_trial, best_trial = sorted(results, key=lambda result: result.valid_auc)
    assert (worst_trial.is_best, worst_trial.test_auc, best_trial.is_best) == (
        False,
        None,
        True,
    )
    assert worst_trial.valid_auc > baseline_auc(valid) - 0.05
    assert best_trial.test_auc > baseline_auc(test) - 0.05


def best_kmeans_inertia(points, n_clusters, n_init=40):
    """Return the lowest within-cluster sum of squares from `n_init` randomly initialised runs of Lloyd's algorithm."""
    rng, inertias = np.random.default_rng(0), []
    for _ in range(n_init):
        centroids = rng.choice(np.unique(points, axis=0), n_clusters, replace=False)
        for _ in range(40):
            distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            labels = distances.argmin(axis=1)
            centroids = np.array(
                [
                    points[labels == cluster].mean(axis=0)
                    for cluster in np.unique(labels)
                ]
            )
        inertias.append(distances.min(axis=1).sum())
    return min(inertias)


def test_segmentation_converges_with_low_inertia(features, feature_rows):
    segments = segment_learners(features.where(col("day") == CHECKPOINT)).toPandas()
    rows = split_train_test(feature_rows)[1].merge(
        segments, on="user_id", how="outer", validate="1:1"
    )
    log_features = np.log1p(rows[list(FEATURES)])
    points = (log_features - log_features.mean()) / log_features.std(ddof=0)
    distances = (
        (points.to_numpy()[:, None] - points.groupby(rows.segment).mean().to_numpy())
        ** 2
    ).sum(axis=2)
    assigned_distances = distances[np.arange(len(rows)), rows.segment]
    assert set(rows.segment) == set(range(5))
    assert (assigned_distances <= distances.min(axis=1)).mean() > 0.98
    assert assigned_distances.sum() < 1.25 * best_kmeans_inertia(points.to_numpy(), 5)
    assert (
        rows.segment_size == rows.groupby("segment").segment.transform("size")
    ).all()
    np.testing.assert_allclose(
        rows.segment_churn_rate, rows.groupby("segment")[TARGET].transform("mean")
    )


@pytest.mark.parametrize("gaps", [[], [4], [0, 1, 50], [0, 1, 2, 3, 4, 100_000]])
def test_segment_count_is_capped_by_distinct_points(spark, gaps):
    rows = [(user_id, gap, 3.0, 0.1, 0.1, 1) for user_id, gap in enumerate(gaps * 3)]
    schema = f"user_id bigint, {', '.join(f'{name} double' for name in FEATURES)}, {TARGET} int"
    segments = [
        row.segment
        for row in segment_learners(create_local_df(spark, rows, schema))
        .orderBy("user_id")
        .collect()
    ]
    assert segments == segments[: len(gaps)] * 3
    assert set(segments) == set(range(min(len(gaps), 5)))
