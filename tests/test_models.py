"""Test training and scoring for the three model families."""

from datetime import date
from itertools import permutations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from lapsewatch.functions.rules import FEATURES, MODEL_NAMES, TARGET
from lapsewatch.models import classifier, newton
from lapsewatch.models.classifier import ChurnModel
from lapsewatch.models.examples import (
    LabelCounts,
    Examples,
    SplitError,
    split_at_checkpoint,
)
from lapsewatch.models.explain import explain_risk, compute_retained_baseline
from lapsewatch.models.families import HyperparameterError, ModelSpec
from lapsewatch.models.scoring import score_by_course, score_checkpoint
from lapsewatch.plans.scoring import DailyScores
from lapsewatch.sources.literals import create_local_df
from tests.support import (
    assert_same_rows,
    exact_auc,
    fit_reference_logistic,
    stopped_before_publishing,
    collect_sorted_tuples,
)

CHECKPOINT = date(2024, 3, 15)
DAY_BEFORE_CHECKPOINT = date(2024, 3, 14)
FEATURE_SCHEMA = (
    "course_id bigint, user_id bigint, day date, days_offline int, solved_total bigint, success_rate_14d double, "
    "avg_submits_14d double, target_14d int"
)


@pytest.fixture(scope="module")
def split(features):
    return Examples.around(features, [CHECKPOINT]).split(CHECKPOINT)


@pytest.fixture(scope="module")
def boosted(split):
    return ChurnModel.fit(ModelSpec("boosted_trees"), split.train)


def make_features_df(spark, *rows):
    """Build a feature DataFrame from (course_id, user_id, day, days_offline, label) tuples."""
    return create_local_df(
        spark, [(*row[:4], 0, 0.0, 0.0, row[4]) for row in rows], FEATURE_SCHEMA
    )


def test_deduplicated_examples_preserve_counts_and_quantiles(split, feature_rows):
    train = feature_rows[feature_rows.day < CHECKPOINT]
    assert split.train.census == (len(train), train[TARGET].sum())
    assert split.train.rows.count() == len(train.drop_duplicates([*FEATURES, TARGET]))
    expected = {
        name: sorted(
            set(np.quantile(train[name], np.arange(1, 8) / 8, method="inverted_cdf"))
        )
        for name in FEATURES
    }
    assert split.train.quantiles(8) == expected


@pytest.mark.parametrize("model_name", MODEL_NAMES)
def test_model_scores_and_metrics_on_holdout_day(features, split, boosted, model_name):
    model = (
        boosted
        if model_name == "boosted_trees"
        else ChurnModel.fit(ModelSpec(model_name), split.train)
    )
    scored = model.score(features.where(col("day") == CHECKPOINT)).toPandas()
    label = scored[TARGET] == 1
    pred = scored.pred_proba > 0.5
    assert scored.pred_proba.between(0, 1).all()
    assert (scored.pred_class == pred).all()
    assert scored.groupby(list(FEATURES)).pred_proba.nunique().max() == 1
    assert abs(scored.pred_proba.mean() - label.mean()) < 0.1
    assert (
        exact_auc(label, scored.pred_proba)
        > exact_auc(label, scored.days_offline) - 0.03
    )
    assert model.evaluate(split.test) == pytest.approx(
        (
            exact_auc(label, scored.pred_proba),
            *(
                mask.sum()
                for mask in (label & pred, ~label & ~pred, ~label & pred, label & ~pred)
            ),
            ((scored.pred_proba - label) ** 2).mean(),
        )
    )


def test_seeded_fit_is_independent_of_partitioning(features, split):
    spec = ModelSpec(
        "random_forest", {"n_estimators": 5, "max_depth": 3, "random_state": 7}
    )
    repartitioned = Examples.of(features.where(col("day") < CHECKPOINT).repartition(5))
    first, second = (
        ChurnModel.fit(spec, train).score(split.test.rows)
        for train in (split.train, repartitioned)
    )
    assert collect_sorted_tuples(first) == collect_sorted_tuples(second)


def test_regularization_and_class_weights_match_reference_fit(split, feature_rows):
    train = feature_rows[feature_rows.day < CHECKPOINT]
    expected, _ = fit_reference_logistic(
        pd.concat([train, train[train[TARGET] == 0]]), FEATURES, c=0.001
    )
    spec = ModelSpec("logistic_regression", {"C": "0.001", "class_weight": {0: 2}})
    model = ChurnModel.fit(spec, split.train).classifier
    np.testing.assert_allclose(
        [model.intercept, *model.coefficients], expected, atol=1e-5
    )


@pytest.mark.parametrize(
    ("model_name", "given", "expected"),
    [
        (
            "boosted_trees",
            {"iterations": "7", "depth": 3.0, "verbose": "False"},
            {"maxIter": 7, "maxDepth": 3},
        ),
        (
            "boosted_trees",
            {"random_seed": 5, "learning_rate": "0.05"},
            {"seed": 5, "stepSize": 0.05},
        ),
        (
            "CatBoost",
            {"rsm": 1, "l2_leaf_reg": 0, "depth": None},
            {"featureSubsetStrategy": "1.0", "maxDepth": 5},
        ),
        (
            "RandomForest",
            {"n_estimators": None, "n_jobs": -1},
            {"maxDepth": 10, "numTrees": 100, "seed": 2023},
        ),
        (
            "random_forest",
            {"max_depth": 30, "maxBins": "16"},
            {"maxDepth": 30, "maxBins": 16},
        ),
        (
            "random_forest",
            {"max_features": None, "min_samples_split": 2},
            {"featureSubsetStrategy": "all"},
        ),
        ("random_forest", {"max_features": "0.5"}, {"featureSubsetStrategy": "0.5"}),
        ("LogisticRegression", {"penalty": None}, {"regParam": 0}),
        ("random_forest", {"min_samples_leaf": 5}, {"minWeightFractionPerNode": 0.045}),
        (
            "logistic_regression",
            {"C": 0.5, "random_state": 1},
            {"regParam": 0.02, "elasticNetParam": 0.0},
        ),
        (
            "logistic_regression",
            {"penalty": "l1", "fit_intercept": "False"},
            {"elasticNetParam": 1, "fitIntercept": 0},
        ),
    ],
)
def test_hyperparameters_map_to_estimator_params(spark, model_name, given, expected):
    estimator = ModelSpec(model_name, given).estimator(LabelCounts(100, 25))
    assert {name: estimator.getOrDefault(name) for name in expected} == expected


@pytest.mark.parametrize(
    "given",
    [
        *(
            {"n_estimators": 0},
            {"max_depth": "2.5"},
            {"random_state": "soon"},
            {"C": 1},
            {"labelCol": "x"},
            {None: 1},
        ),
        *(
            {"max_depth": 99},
            {"maxDepth": 31},
            {"max_depth": None},
            {"depth": 3, "max_depth": 4},
        ),
        *(
            {"min_samples_leaf": 51},
            {"min_samples_split": 10},
            {"class_weight": "balanced_subsample"},
            {"rsm": 2},
        ),
    ],
)
def test_invalid_hyperparameter_raises_with_param_name(given):
    with pytest.raises(HyperparameterError) as exc_info:
        ModelSpec("random_forest", given).estimator(LabelCounts(100, 25))
    assert exc_info.value.param == list(given)[-1]


def test_random_forest_supports_row_level_bootstrap(split):
    def count_bootstrap_rows(bootstrap_pieces):
        spec = ModelSpec("random_forest", {"bootstrap_pieces": bootstrap_pieces})
        return classifier._prepare_training_rows(
            split.train.rows, ["days_offline"], spec, split.train.census
        ).count()

    assert (
        count_bootstrap_rows(10)
        < 1000
        < count_bootstrap_rows(10**9)
        == split.train.census.n_rows
    )


def test_logistic_fit_raises_when_not_converged(split, monkeypatch):
    monkeypatch.setattr(newton, "_MOST_STEPS", 1)
    monkeypatch.setattr(newton, "_SETTLED", 0.0)
    with pytest.raises(ArithmeticError, match="not converged"):
        ChurnModel.fit(ModelSpec("logistic_regression"), split.train)


@pytest.mark.parametrize("model_name", ["Boosted_Trees", "nearest_neighbours", ""])
def test_rejects_unknown_model_names(model_name):
    with pytest.raises(ValueError, match="Unknown model"):
        ModelSpec(model_name)


@pytest.mark.parametrize(
    ("days", "complaint"),
    [
        ([DAY_BEFORE_CHECKPOINT], "test set is empty"),
        ([CHECKPOINT], "training set is empty"),
        ([], "is empty"),
    ],
)
def test_empty_split_raises_split_error(spark, days, complaint):
    df = make_features_df(
        spark, *((1, label, day, 0, label) for day in days for label in (0, 1))
    )
    with pytest.raises(SplitError, match=complaint):
        split_at_checkpoint(df, CHECKPOINT)
    with pytest.raises(SplitError, match=complaint):
        score_checkpoint(df, CHECKPOINT, ModelSpec("boosted_trees"))


def test_single_class_raises_split_error(spark):
    df = make_features_df(
        spark,
        (1, 1, DAY_BEFORE_CHECKPOINT, 0, 0),
        (1, 2, DAY_BEFORE_CHECKPOINT, 9, 1),
        (1, 1, CHECKPOINT, 1, 1),
    )
    with pytest.raises(SplitError, match="test set has only one class"):
        Examples.around(df, [CHECKPOINT]).split(CHECKPOINT).checked()
    with pytest.raises(SplitError, match="training set has only one class"):
        score_checkpoint(
            df.where("user_id = 1"), CHECKPOINT, ModelSpec("random_forest")
        )


@pytest.mark.parametrize(
    ("names", "target"),
    [(["hours_watched"], TARGET), (["day"], TARGET), (FEATURES, "target_30d")],
)
def test_rejects_unknown_columns(spark, names, target):
    with pytest.raises(ValueError, match="Unknown columns"):
        split_at_checkpoint(make_features_df(spark), CHECKPOINT, names, target)


def test_rejects_non_binary_target(spark):
    with pytest.raises(Exception, match="days_offline must be 0 or 1"):
        Examples.of(
            make_features_df(spark, (1, 1, DAY_BEFORE_CHECKPOINT, 2, 0)),
            ["solved_total"],
            "days_offline",
        )


def test_courses_train_independently_and_untrainable_courses_score_null(spark):
    labels = {1: (0, 1), 2: (1, 0), 3: (1, 1)}
    train = [
        (course, user, DAY_BEFORE_CHECKPOINT, user * 9, labels[course][user])
        for course in labels
        for user in (0, 1)
    ]
    test = [
        (course, user, CHECKPOINT, user * 9, 0)
        for course in (1, 2, 3, 4)
        for user in (0, 1)
    ]
    scored_df = score_by_course(
        make_features_df(spark, *train, *test),
        CHECKPOINT,
        ModelSpec("boosted_trees", {"iterations": 2}),
    )
    assert [row[-1] for row in collect_sorted_tuples(scored_df)] == [
        0,
        1,
        1,
        0,
        None,
        None,
        None,
        None,
    ]


def test_saved_model_backfills_only_missing_days(spark, features, boosted, tmp_path):
    boosted.save(str(tmp_path / "model"))
    days = [date(2024, 3, day) for day in (15, 16, 17)]
    scores = DailyScores(spark, str(tmp_path / "model"), str(tmp_path / "scores"))
    assert scores.model.feature_names == list(FEATURES)
    with stopped_before_publishing("scores", loads_allowed=1):
        scores.backfill(features, days, days_per_load=2)
    assert scores.backfill(features, days) == days[2:]
    assert scores.backfill(features, days) == []
    expected_df = boosted.score(features.where(col("day").isin(days))).select(
        scores.read().columns
    )
    assert collect_sorted_tuples(scores.read()) == collect_sorted_tuples(expected_df)

    is_active = col("days_offline") == 0
    scores.score_days(features.where(is_active), days[:1])
    remaining_df = features.where(
        col("day").isin(days[1:]) | (is_active & (col("day") == days[0]))
    )
    assert_same_rows(
        scores.read().select("user_id", "day"), remaining_df.select("user_id", "day")
    )


def test_contributions_are_additive_shapley_values(
    spark, features, feature_rows, split, boosted
):
    baseline = compute_retained_baseline(split.train)
    retained = feature_rows[
        (feature_rows.day < CHECKPOINT) & (feature_rows[TARGET] == 0)
    ]
    assert baseline == {
        name: np.quantile(retained[name], 0.5, method="inverted_cdf")
        for name in FEATURES
    }

    test_df = features.where(col("day") == CHECKPOINT)
    explained = (
        explain_risk(boosted, test_df, baseline)
        .toPandas()
        .set_index("user_id")
        .sort_index()
    )
    contributions = explained[[f"from_{name}" for name in FEATURES]].set_axis(
        FEATURES, axis=1
    )
    assert list(explained.pred_proba.items()) == collect_sorted_tuples(
        boosted.score(test_df).select("user_id", "pred_proba")
    )
    np.testing.assert_allclose(
        explained.base_proba + contributions.sum(axis=1), explained.pred_proba
    )
    assert explained.main_reason.fillna("").equals(
        contributions.idxmax(axis=1).where(contributions.max(axis=1) > 0, "")
    )

    coalitions = [
        explained[list(order[:size])].assign(
            **{name: baseline[name] for name in order[size:]},
            order=order_id,
            taken=size,
            last=order[size - 1],
        )
        for order_id, order in enumerate(permutations(FEATURES))
        for size in range(5)
    ]
    scored = (
        boosted.score(spark.createDataFrame(pd.concat(coalitions).reset_index()))
        .toPandas()
        .sort_values("taken")
    )
    scored["gain"] = scored.groupby(["user_id", "order"]).pred_proba.diff()
    expected = scored.pivot_table("gain", "user_id", "last")[list(FEATURES)]
    np.testing.assert_allclose(contributions, expected, atol=1e-12)
