"""Single source of truth for the business rules that define solved steps, churn and valid scores."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, datediff, least, lit, when

from lapsewatch.functions.numbers import nan_to_null, round2, safe_divide

HORIZON = 14
FEATURES = ("days_offline", "solved_total", "success_rate_14d", "avg_submits_14d")
TARGET = "target_14d"
MODEL_NAMES = ("boosted_trees", "logistic_regression", "random_forest")
CORRECT_STATUS = "correct"
RISK_CUTOFF = 0.5


def weighted_score(score: Column, step_cost: Column) -> Column:
    """Return the points earned: the fractional score multiplied by the step's point value."""
    return nan_to_null(score * step_cost)


def is_solved() -> Column:
    """Check whether an activity row is correct and earned full points. Never returns null.

    The comparison is in points, so any correct answer with a non-null score solves a zero-point step.
    """
    return coalesce(
        (col("status") == CORRECT_STATUS) & (col("score") == col("step_cost")),
        lit(False),
    )


def days_offline(
    day: Column | str = "day", last_active_day: Column | str = "last_active_day"
) -> Column:
    """Return the number of calendar days since the last activity, or 0 on an active day."""
    return datediff(day, last_active_day)


def avg_submits(sum_submits: Column, horizon: int = HORIZON) -> Column:
    """Return average daily submissions over the trailing window. Partial windows still divide by the full horizon."""
    return round2(sum_submits / horizon)


def success_rate(sum_solved: Column, sum_attempted: Column) -> Column:
    """Return the ratio of solved to attempted steps, each counted once per day, or 0 if there were no attempts."""
    return round2(coalesce(safe_divide(sum_solved, sum_attempted), lit(0.0)))


def churn_label(future_submits: Column) -> Column:
    """Return 1 if the look-ahead window has no submissions, else 0. The sum is null on the last day, which gives 0."""
    return when(future_submits == 0, 1).otherwise(0)


def churn_label_from_gap(
    day_no: Column, gap_end_day_no: Column, last_day_no: Column, horizon: int = HORIZON
) -> Column:
    """Compute `churn_label` from day indices, for a learner with no submissions in (`day_no`, `gap_end_day_no`]."""
    return (
        (day_no < last_day_no)
        & (gap_end_day_no >= least(day_no + horizon, last_day_no))
    ).cast("int")


def is_probability(value: Column) -> Column:
    """Check whether a value is in [0, 1]. Returns false for NaN."""
    return value.between(0.0, 1.0)


def predicted_class(probability: Column) -> Column:
    """Return 1 if the churn probability exceeds 0.5, else 0."""
    return (probability > RISK_CUTOFF).cast("int")
