"""Refine a logistic regression fit with Newton's method.

MLlib scales each feature by its standard deviation. One shared account with millions of submissions a day inflates it
so much that the feature is nearly constant for all other users, and the optimiser stops before the minimum. Newton
steps are scale-invariant. Each takes one aggregation, and two or three are usually enough from MLlib's solution.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.ml import Transformer
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, greatest, lit, log1p, when

_MOST_STEPS = 100
# Convergence tolerance on a step, relative to a coefficient or in its effect on any margin. The remaining error is
# about its square.
_SETTLED = 1e-5


class LogisticScorer(
    Transformer, HasInputCols, DefaultParamsReadable, DefaultParamsWritable
):
    """A pipeline stage that adds `pred_proba` as a native column expression."""

    terms = Param(
        Params._dummy(),
        "terms",
        "the intercept, then a weight per input",
        TypeConverters.toListFloat,
    )

    @classmethod
    def of(cls, input_columns: Sequence[str], terms: np.ndarray) -> "LogisticScorer":
        return cls()._set(inputCols=list(input_columns), terms=terms.tolist())

    @property
    def intercept(self) -> float:
        return self.getOrDefault(self.terms)[0]

    @property
    def coefficients(self) -> list[float]:
        return self.getOrDefault(self.terms)[1:]

    def margin(self) -> Column:
        """Return the log odds of churn."""
        weighted_inputs = (
            col(name) * weight
            for name, weight in zip(self.getInputCols(), self.coefficients)
        )
        return sum(weighted_inputs, lit(self.intercept))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn("pred_proba", _sigmoid(self.margin()))


def log_loss(margin: Column) -> Column:
    """Return the per-row log loss against `label`, in a form that does not overflow on extreme feature values."""
    wrong_class_margin = when(col("label") == 1, -margin).otherwise(margin)
    return greatest(wrong_class_margin, lit(0.0)) + log1p(
        exp(-F.abs(wrong_class_margin))
    )


def refine_fit(
    model: LogisticRegressionModel,
    train_df: DataFrame,
    input_columns: Sequence[str],
    keep_limit: bool,
) -> LogisticScorer:
    """Refine a fit with an intercept and a plain L2 penalty to its exact minimiser, or raise `ArithmeticError`.

    Any other fit is left unchanged. With `keep_limit`, so is one that has reached its iteration limit.
    """
    terms = np.array([model.intercept, *model.coefficients])
    is_ridge = (
        model.getRegParam() > 0
        and model.getElasticNetParam() == 0
        and not model.getStandardization()
    )
    reached_max_iter = (
        keep_limit and model.summary.totalIterations >= model.getMaxIter()
    )
    if is_ridge and model.getFitIntercept() and not reached_max_iter:
        terms = _minimise_loss(train_df, input_columns, terms, model.getRegParam())
    return LogisticScorer.of(input_columns, terms)


def _minimise_loss(
    train_df: DataFrame,
    input_columns: Sequence[str],
    terms: np.ndarray,
    reg_param: float,
) -> np.ndarray:
    """Minimise the mean loss plus `reg_param` times half the squared weights, halving any step that overshoots."""
    regressors = [lit(1.0), *map(col, input_columns)]
    margin = col("margin")
    weight = col("weight")
    upper_indices = np.triu_indices(len(regressors))
    aggregates = [
        F.sum(weight),
        array([F.max(F.abs(regressor)).cast("double") for regressor in regressors]),
        F.sum(weight * log_loss(margin)),
        array([F.sum(col("slope") * regressor) for regressor in regressors]),
        array(
            [
                F.sum(col("bend") * regressors[i] * regressors[j])
                for i, j in zip(*upper_indices)
            ]
        ),
    ]
    derivatives = {
        "slope": weight * (_sigmoid(margin) - col("label")),
        "bend": weight * _sigmoid(margin) * _sigmoid(-margin),
    }
    penalty = np.diag([0.0] + [reg_param] * len(input_columns))
    step = np.zeros(len(terms))
    best_objective = np.inf
    for _ in range(_MOST_STEPS):
        candidate = terms + step
        derivatives_df = train_df.withColumn(
            "margin", LogisticScorer.of(input_columns, candidate).margin()
        ).withColumns(derivatives)
        total_weight, max_abs_values, loss, gradient, hessian_upper = (
            derivatives_df.agg(*aggregates).first()
        )
        objective = loss / total_weight + candidate @ penalty @ candidate / 2
        if objective > best_objective * (1 + 1e-12):
            step /= 2
            continue
        terms, best_objective = candidate, objective
        hessian = np.zeros_like(penalty)
        hessian[upper_indices] = hessian_upper
        hessian += np.triu(hessian, 1).T
        step = -np.linalg.solve(
            hessian / total_weight + penalty,
            np.array(gradient) / total_weight + penalty @ terms,
        )
        if np.all(
            np.abs(step * max_abs_values)
            <= _SETTLED * (1 + np.abs(terms * max_abs_values))
        ):
            return terms + step
    raise ArithmeticError(
        f"The logistic fit has not converged after {_MOST_STEPS} Newton steps"
    )


def _sigmoid(margin: Column) -> Column:
    return 1 / (1 + exp(-margin))
