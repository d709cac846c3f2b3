"""Backtests of model quality. Each builds its examples in one pass and fits its models concurrently.

`features` is the output of `operators.features.churn_features`.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.functions.rules import HORIZON, MODEL_NAMES
from lapsewatch.models.classifier import (
    ChurnModel,
    Evaluation,
    run_concurrently,
    evaluate_scores,
)
from lapsewatch.models.examples import Examples, Split, SplitError
from lapsewatch.models.families import ModelSpec
from lapsewatch.sources.literals import create_local_df
from lapsewatch.sources.scratch import scratch_scope

SIZES_SCHEMA = "n_train bigint, n_test bigint, n_test_churned bigint"
METRICS_SCHEMA = "roc_auc double, true_positive bigint, true_negative bigint, false_positive bigint, false_negative bigint"
BOOSTED_TREES = ModelSpec("boosted_trees")


def backtest(recipe: ModelSpec, split: Split) -> Evaluation:
    """Fit on the training set and evaluate on the test set. Raises `SplitError` if either lacks a class."""
    train, test = split.checked()
    return ChurnModel.fit(recipe, train).evaluate(test)


@scratch_scope()
def compare_model_families(
    features: DataFrame, checkpoint: date, model_names: Sequence[str] = MODEL_NAMES
) -> DataFrame:
    """Evaluate each model family on one split. `is_best` marks the highest ROC AUC, with ties broken alphabetically."""
    spark = features.sparkSession
    specs = [ModelSpec(name) for name in sorted(model_names)]
    split = Examples.around(features, [checkpoint]).split(checkpoint).checked()
    results = run_concurrently(lambda recipe: backtest(recipe, split), specs)
    best_idx = _best_result_index(results)
    rows = [
        (spec.model_name, *split.sizes, *result.metrics.values(), i == best_idx)
        for i, (spec, result) in enumerate(zip(specs, results))
    ]
    return create_local_df(
        spark,
        rows,
        f"model_name string, {SIZES_SCHEMA}, {METRICS_SCHEMA}, is_best boolean",
    )


@scratch_scope()
def rolling_backtest(
    features: DataFrame, checkpoints: Sequence[date], recipe: ModelSpec = BOOSTED_TREES
) -> DataFrame:
    """A fresh fit at each checkpoint, beside the ROC AUC of `days_offline` alone.

    A checkpoint whose split is empty or has one class keeps its row, with null metrics.
    """
    examples = Examples.around(features, checkpoints)

    def evaluate_checkpoint(checkpoint: date) -> tuple:
        split = examples.split(checkpoint)
        baseline = result = Evaluation()
        if split.is_usable:
            baseline = evaluate_scores(split.test.rows, "days_offline")
            result = backtest(recipe, split)
        return checkpoint, *split.sizes, baseline.roc_auc, *result.metrics.values()

    schema = (
        f"checkpoint_day date, {SIZES_SCHEMA}, baseline_auc double, {METRICS_SCHEMA}"
    )
    return create_local_df(
        features.sparkSession,
        run_concurrently(evaluate_checkpoint, checkpoints),
        schema,
    )


@scratch_scope()
def leak_free_backtest(
    features: DataFrame,
    observed_days: Sequence[date],
    checkpoint: date,
    recipe: ModelSpec = BOOSTED_TREES,
) -> DataFrame:
    """Compare the standard backtest, `all_history`, with one trained only on labels finalized by the checkpoint."""
    closed_days = [day for day in observed_days if day <= checkpoint][:-HORIZON]
    if not closed_days:
        raise SplitError(
            f"The training set is empty: no label is final by {checkpoint}"
        )
    first_open_day = closed_days[-1] + timedelta(days=1)
    examples = Examples.around(features, [first_open_day, checkpoint])
    test = examples.split(checkpoint).test.require_both_labels("test")

    def evaluate_variant(variant: tuple[str, date]) -> tuple:
        name, train_cutoff = variant
        train = examples.split(train_cutoff).train
        result = backtest(recipe, Split(train, test))
        (last_day,) = train.rows.agg(F.max("day")).first()
        return (
            name,
            train.census.n_rows,
            train.census.n_churned,
            last_day,
            test.census.n_rows,
            result.roc_auc,
        )

    rows = run_concurrently(
        evaluate_variant,
        [("all_history", checkpoint), ("closed_labels", first_open_day)],
    )
    schema = "variant string, n_train bigint, n_train_churned bigint, last_train_day date, n_test bigint, roc_auc double"
    return create_local_df(features.sparkSession, rows, schema)


@scratch_scope()
def tune_boosted_trees(
    features: DataFrame,
    validation_day: date,
    checkpoint: date,
    depths: Sequence[int] = (3, 6),
    learning_rates: Sequence[float] = (0.1, 0.3),
) -> DataFrame:
    """Tune depth and learning rate on `validation_day`, then refit and test the best candidate at the checkpoint."""
    if validation_day >= checkpoint:
        raise ValueError("The validation day must come before the checkpoint")
    grid = [(depth, rate) for depth in depths for rate in learning_rates]
    specs = [
        ModelSpec("boosted_trees", {"depth": depth, "learning_rate": rate})
        for depth, rate in grid
    ]
    examples = Examples.around(features, [validation_day, checkpoint])
    val_split = examples.split(validation_day).checked()
    test_split = examples.split(checkpoint).checked()
    results = run_concurrently(lambda recipe: backtest(recipe, val_split), specs)
    best_idx = _best_result_index(results)
    test_auc = backtest(specs[best_idx], test_split).roc_auc
    rows = [
        (
            i + 1,
            *grid[i],
            *val_split.sizes[:2],
            result.roc_auc,
            i == best_idx,
            test_auc if i == best_idx else None,
        )
        for i, result in enumerate(results)
    ]
    schema = (
        "candidate int, depth int, learning_rate double, n_train bigint, n_valid bigint, "
        "valid_auc double, is_best boolean, test_auc double"
    )
    return create_local_df(features.sparkSession, rows, schema)


def _best_result_index(results: Sequence[Evaluation]) -> int:
    auc_scores = [result.roc_auc for result in results]
    return auc_scores.index(max(auc_scores))
