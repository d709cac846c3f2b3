"""Analyses based on logistic regression, whose objective has a unique minimum and so gives reproducible results.

The objective is the log loss summed over the training rows, plus half the sum of the squared weights.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from lapsewatch.functions.rules import FEATURES
from lapsewatch.models.backtests import backtest
from lapsewatch.models.classifier import ChurnModel, Evaluation, run_concurrently
from lapsewatch.models.examples import Examples, Split
from lapsewatch.models.families import ModelSpec
from lapsewatch.models.newton import log_loss
from lapsewatch.sources.literals import create_local_df
from lapsewatch.sources.scratch import scratch_scope

LOGISTIC = ModelSpec("logistic_regression")


def objective(model: ChurnModel, train: Examples) -> float:
    """Evaluate the objective at a fitted logistic model's coefficients."""
    (loss,) = train.rows.agg(
        F.sum(col("weight") * log_loss(model.classifier.margin()))
    ).first()
    return loss + sum(weight**2 for weight in model.classifier.coefficients) / 2


@scratch_scope()
def coefficients(
    features: DataFrame, checkpoint: date, feature_names: Sequence[str] = FEATURES
) -> DataFrame:
    """Fit on all rows before `checkpoint` and return one row with the intercept, `w_` feature weights and objective."""
    train = Examples.of(features.where(col("day") < checkpoint), feature_names)
    model = ChurnModel.fit(LOGISTIC, train)
    classifier = model.classifier
    row = (
        train.census.n_rows,
        classifier.intercept,
        *classifier.coefficients,
        objective(model, train),
    )
    weight_fields = ", ".join(f"w_{name} double" for name in feature_names)
    return create_local_df(
        features.sparkSession,
        [row],
        f"n_train bigint, intercept double, {weight_fields}, objective double",
    )


@scratch_scope()
def feature_ablation(
    features: DataFrame, checkpoint: date, feature_names: Sequence[str] = FEATURES
) -> DataFrame:
    """Return the objective and test ROC AUC with all features, and with each one `left_out` in turn."""
    train, test = (
        Examples.around(features, [checkpoint], feature_names)
        .split(checkpoint)
        .checked()
    )

    def evaluate_without(excluded_feature: str) -> tuple:
        model = ChurnModel.fit(
            LOGISTIC,
            train.using(name for name in feature_names if name != excluded_feature),
        )
        return (
            excluded_feature,
            train.census.n_rows,
            test.census.n_rows,
            objective(model, train),
            model.evaluate(test).roc_auc,
        )

    rows = run_concurrently(evaluate_without, ["none", *feature_names])
    schema = "left_out string, n_train bigint, n_test bigint, objective double, roc_auc double"
    return create_local_df(features.sparkSession, rows, schema)


@scratch_scope()
def cross_validate_by_learner(
    features: DataFrame, folds: int = 5, recipe: ModelSpec = LOGISTIC
) -> DataFrame:
    """Return each fold's ROC AUC and Brier score on held-out learners. Folds are assigned by `user_id`.

    A fold that cannot be fitted or evaluated is still returned, with null metrics.
    """
    fold_column = pmod("user_id", lit(folds)).alias("fold")
    examples = Examples.of(features, by=[fold_column])
    learner_counts = dict(
        features.select("user_id").distinct().groupBy(fold_column).count().collect()
    )

    def evaluate_fold(fold: int) -> tuple:
        split = Split(
            examples.where(col("fold") != fold), examples.where(col("fold") == fold)
        )
        result = backtest(recipe, split) if split.is_usable else Evaluation()
        return (
            fold,
            *split.sizes[:2],
            learner_counts.get(fold, 0),
            result.roc_auc,
            result.brier,
        )

    schema = "fold int, n_train bigint, n_test bigint, n_test_learners bigint, roc_auc double, brier double"
    return create_local_df(
        features.sparkSession, run_concurrently(evaluate_fold, range(folds)), schema
    )
