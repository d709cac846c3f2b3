"""Exact binary classification metrics, optionally computed per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from lapsewatch.functions.numbers import safe_divide, sum_if
from lapsewatch.functions.rules import RISK_CUTOFF
from lapsewatch.operators.ordering import add_running_totals

CONFUSION_COUNTS = (
    "true_positive",
    "true_negative",
    "false_positive",
    "false_negative",
)
METRICS = ("roc_auc", *CONFUSION_COUNTS)


def count_labels_by_score(
    predictions: DataFrame,
    group_cols: Sequence[str] = (),
    score: str = "pred_proba",
    label: str = "label",
    weight: str | None = None,
) -> DataFrame:
    """Count positive (`churned`) and negative (`stayed`) labels per distinct `score`, as input to all metrics here."""
    row_weight = col(weight) if weight else lit(1)
    return predictions.groupBy(*group_cols, col(score).alias("score")).agg(
        F.sum(row_weight * col(label)).alias("churned"),
        F.sum(row_weight * (1 - col(label))).alias("stayed"),
    )


def add_cumulative_label_counts(
    counts: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add running totals of both labels, in ascending score order, to the output of `count_labels_by_score`."""
    return add_running_totals(counts, group_cols, ["score"], ["churned", "stayed"])


def negatives_ranked_below() -> Column:
    """Count the negatives ranked below each score in `add_cumulative_label_counts` output, counting ties as half."""
    return col("stayed_through") - col("stayed") / 2


def roc_auc() -> Column:
    """Return the ROC AUC aggregate over the output of `add_cumulative_label_counts`.

    This is the fraction of correctly ranked positive-negative pairs, or null if only one class is present.
    """
    n_pairs = F.sum("churned").cast("double") * F.sum("stayed")
    return safe_divide(F.sum(col("churned") * negatives_ranked_below()), n_pairs).alias(
        "roc_auc"
    )


def confusion_counts(cutoff: float = RISK_CUTOFF) -> list[Column]:
    """Return confusion matrix aggregates over `count_labels_by_score` output, predicting churn above `cutoff`."""
    is_predicted_positive = col("score") > cutoff
    return [
        sum_if(is_predicted_positive, "churned").alias("true_positive"),
        sum_if(~is_predicted_positive, "stayed").alias("true_negative"),
        sum_if(is_predicted_positive, "stayed").alias("false_positive"),
        sum_if(~is_predicted_positive, "churned").alias("false_negative"),
    ]


def brier_score() -> Column:
    """Return the Brier score (mean squared error of probabilities) aggregate over `count_labels_by_score` output."""
    squared_error = (
        col("churned") * (1 - col("score")) ** 2 + col("stayed") * col("score") ** 2
    )
    return safe_divide(
        F.sum(squared_error), F.sum(col("churned") + col("stayed"))
    ).alias("brier")


def evaluate(
    counts: DataFrame, group_cols: Sequence[str] = (), cutoff: float = RISK_CUTOFF
) -> DataFrame:
    """Compute ROC AUC and confusion counts per group from `count_labels_by_score`, without binning or sampling."""
    return (
        add_cumulative_label_counts(counts, group_cols)
        .groupBy(*group_cols)
        .agg(roc_auc(), *confusion_counts(cutoff))
    )
