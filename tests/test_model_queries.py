"""Run the named model queries unmodified on the edge-case dataset and validate them against its feature table."""

from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import numpy as np
import pytest

from lapsewatch.cli import discover_queries
from lapsewatch.functions.rules import FEATURES, MODEL_NAMES, TARGET
from lapsewatch.operators.metrics import CONFUSION_COUNTS
from lapsewatch.queries import features_sql
from tests.support import (
    CHECKPOINT,
    exact_auc,
    predict_logistic_proba,
    fit_reference_logistic,
    split_train_test,
    run_sql_to_pandas,
)

# The test set has only about 50 learners, so just require an AUC clearly above chance.
MIN_AUC = 0.65


@pytest.fixture(scope="module")
def started(request, spark, awkward_dir):
    """Run the selected tests' queries concurrently and yield their futures. Tests must be named test_<query name>."""

    def run_query(test_name):
        return (
            discover_queries()[test_name.removeprefix("test_")](spark, awkward_dir)
            .toArrow()
            .to_pandas()
        )

    test_names = [
        item.name for item in request.session.items if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(run_query, name) for name in test_names}


@pytest.fixture
def result(request, started):
    return started[request.node.name].result()


@pytest.fixture(scope="module")
def rows(awkward_dir):
    return run_sql_to_pandas(awkward_dir, features_sql.FEATURE_TABLE)


@pytest.fixture(scope="module")
def exact_scores(rows):
    """Return the checkpoint rows with probabilities from the exact reference logistic regression."""
    train, test = split_train_test(rows)
    probabilities = predict_logistic_proba(
        test, FEATURES, fit_reference_logistic(train, FEATURES)[0]
    )
    return test.assign(exact=probabilities)


def join_expected_and_actual(expected, actual, join_keys=("user_id",)):
    """Join the expected and actual rows, asserting that their keys match one-to-one."""
    joined = expected.merge(
        actual, on=list(join_keys), validate="1:1", suffixes=("", "_returned")
    )
    assert len(joined) == len(expected) == len(actual)
    return joined


def assert_valid_scores(scored):
    assert (scored.pred_class == (scored.pred_proba > 0.5)).all()
    assert scored.groupby(list(FEATURES)).pred_proba.nunique().max() == 1
    assert exact_auc(scored[TARGET], scored.pred_proba) > MIN_AUC


def assert_valid_metrics(result, rows, checkpoints):
    for row, checkpoint in zip(result.itertuples(), checkpoints, strict=True):
        train, test = split_train_test(rows, checkpoint)
        assert (row.n_train, row.n_test) == (len(train), len(test))
        assert (
            row.true_positive + row.false_negative
            == row.n_test_churned
            == test[TARGET].sum()
        )
        assert sum(getattr(row, name) for name in CONFUSION_COUNTS) == len(test)
        assert row.roc_auc > MIN_AUC


def test_train_logistic_regression(result, rows):
    train, _ = split_train_test(rows)
    weights, min_objective = fit_reference_logistic(train, FEATURES)
    np.testing.assert_allclose(
        result, [[len(train), *weights, min_objective]], rtol=1e-8
    )


def test_predict_probability(result, exact_scores):
    scored = join_expected_and_actual(exact_scores, result)
    np.testing.assert_allclose(scored.pred_proba, scored.exact, rtol=1e-8)


def test_predict_class(result, exact_scores):
    scored = join_expected_and_actual(exact_scores, result)
    assert (scored.pred_class == (scored.exact > 0.5)).all()


def test_log_run_metrics(result, exact_scores):
    logged_metrics = result.set_index("metric").metric_value
    assert logged_metrics["roc_auc"] == pytest.approx(
        exact_auc(exact_scores[TARGET], exact_scores.exact)
    )
    assert logged_metrics[list(CONFUSION_COUNTS)].sum() == len(exact_scores)


def test_log_run_params(result):
    assert dict(zip(result.param, result.param_value)) == {
        "checkpoint": str(CHECKPOINT),
        "model_name": "logistic_regression",
        "features": str(list(FEATURES)),
        "target": TARGET,
    }


def test_cross_validate_by_learner(result, rows):
    history, _ = split_train_test(rows)
    assert list(result.fold) == list(range(5))
    for fold in result.itertuples():
        train = history[history.user_id % 5 != fold.fold]
        test = history[history.user_id % 5 == fold.fold]
        probabilities = predict_logistic_proba(
            test, FEATURES, fit_reference_logistic(train, FEATURES)[0]
        )
        assert (fold.n_test, fold.roc_auc) == (
            len(test),
            pytest.approx(exact_auc(test[TARGET], probabilities)),
        )


def test_feature_ablation(result, rows):
    train, _ = split_train_test(rows)
    feature_subsets = {
        excluded: [name for name in FEATURES if name != excluded]
        for excluded in ("none", *FEATURES)
    }
    expected = {
        excluded: fit_reference_logistic(train, names)[1]
        for excluded, names in feature_subsets.items()
    }
    assert dict(zip(result.left_out, result.objective)) == pytest.approx(
        expected, rel=1e-10
    )


def test_train_random_forest(result, rows):
    scored = join_expected_and_actual(split_train_test(rows)[1], result)
    assert (scored.label == scored[TARGET]).all()
    assert_valid_scores(scored)


def test_train_boosted_trees(result, rows):
    assert_valid_scores(join_expected_and_actual(split_train_test(rows)[1], result))


def test_score_with_saved_model(result, rows):
    assert_valid_scores(
        join_expected_and_actual(
            rows[rows.day >= CHECKPOINT], result, ["user_id", "day"]
        )
    )


def test_score_by_course(result, awkward_dir):
    _, test = split_train_test(
        run_sql_to_pandas(awkward_dir, features_sql.CHURN_FEATURES_BY_COURSE)
    )
    for _, scored in join_expected_and_actual(
        test, result, ["course_id", "user_id"]
    ).groupby("course_id"):
        assert (scored.label == scored[TARGET]).all()
        assert_valid_scores(scored)


def test_train_by_name(result, rows):
    assert list(result.model_name) == ["boosted_trees"]
    assert_valid_metrics(result, rows, [CHECKPOINT])


def test_compare_model_families(result, rows):
    assert tuple(result.model_name) == MODEL_NAMES
    assert list(result.index[result.is_best]) == [result.roc_auc.idxmax()]
    assert_valid_metrics(result, rows, [CHECKPOINT] * 3)


def test_rolling_backtest(result, rows):
    checkpoints = [CHECKPOINT + timedelta(days) for days in range(-28, 29, 14)]
    assert list(result.checkpoint_day) == checkpoints
    assert_valid_metrics(result, rows, checkpoints)


def test_leak_free_backtest(result, rows):
    observed_days = sorted(set(rows.day[rows.day <= CHECKPOINT]))
    assert list(result.last_train_day) == [observed_days[-2], observed_days[-15]]
    assert list(result.n_train) == [
        (rows.day <= day).sum() for day in result.last_train_day
    ]
    assert (result.roc_auc > MIN_AUC).all()


def test_tune_boosted_trees(result, rows):
    assert list(zip(result.depth, result.learning_rate)) == [
        (3, 0.1),
        (3, 0.3),
        (6, 0.1),
        (6, 0.3),
    ]
    assert set(result.n_valid) == {(rows.day == CHECKPOINT - timedelta(14)).sum()}
    assert list(result.test_auc.dropna().index) == [result.valid_auc.idxmax()]
    assert result.test_auc.max() > MIN_AUC


def test_explain_learner_risk(result, rows):
    explained = join_expected_and_actual(split_train_test(rows)[1], result)
    np.testing.assert_allclose(
        explained.filter(like="from_").sum(axis=1),
        explained.pred_proba - explained.base_proba,
    )
    assert exact_auc(explained[TARGET], explained.pred_proba) > MIN_AUC


def test_learner_segments(result, rows):
    segmented = join_expected_and_actual(split_train_test(rows)[1], result)
    assert set(segmented.segment) == set(range(5))
    assert segmented.groupby(list(FEATURES)).segment.nunique().max() == 1
