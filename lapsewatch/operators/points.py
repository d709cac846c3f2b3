"""Points derived from the submission log. A learner's total is the sum of their best score on each step."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, greatest, lag, lit, when

from lapsewatch.functions.numbers import nan_to_null, safe_divide
from lapsewatch.functions.rules import HORIZON
from lapsewatch.operators.activity import Admins, exclude_admins, drop_null_users

# Absolute tolerance for comparing floating-point sums of points.
POINT_TOLERANCE = 1e-6


def gradebook_reconciliation(
    activity_df: DataFrame, gradebook_df: DataFrame, admins: Admins
) -> DataFrame:
    """Reconcile each learner's gradebook total with their points in the log, recording the outcome in `verdict`."""
    log_points_df = (
        drop_null_users(activity_df)
        .groupBy("user_id", "step_id")
        .agg(F.max(coalesce("score", lit(0.0))).alias("best"))
        .groupBy("user_id")
        .agg(F.sum("best").alias("log_points"))
    )
    gradebook_points_df = exclude_admins(gradebook_df, admins).select(
        "user_id",
        nan_to_null(col("total")).alias("gradebook_points"),
        lit(True).alias("booked"),
    )
    difference = col("gradebook_points") - col("log_points")
    verdict = (
        when(col("booked").isNull(), "not_in_gradebook")
        .when(col("gradebook_points").isNull(), "no_total")
        .when(col("log_points").isNull(), "no_activity")
        .when(F.abs(difference) <= POINT_TOLERANCE, "match")
        .when(difference > 0, "gradebook_higher")
        .otherwise("log_higher")
    )
    return (
        log_points_df.join(gradebook_points_df, "user_id", "full")
        .withColumn("verdict", verdict)
        .drop("booked")
    )


def certificate_progress(activity_df: DataFrame, threshold: float) -> DataFrame:
    """Compute each learner's cumulative points at the end of each active day and flag the day they reach the threshold.

    After aggregating to one row per learner, step and day, all remaining windows and sums share a single shuffle.
    """
    preceding_window = (
        Window.partitionBy("user_id", "step_id")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    previous_best = coalesce(F.max("best").over(preceding_window), lit(0.0))
    gain = when(col("best") > col("record"), col("best") - col("record")).otherwise(0.0)
    user_window = Window.partitionBy("user_id").orderBy("day")
    min_points = threshold - POINT_TOLERANCE
    already_reached = coalesce(
        lag("points").over(user_window) >= min_points, lit(False)
    )
    return (
        drop_null_users(activity_df)
        .groupBy("user_id", "step_id", "day")
        .agg(F.max(greatest("score", lit(0.0))).alias("best"))
        .repartition("user_id")
        .withColumn("record", previous_best)
        .groupBy("user_id", "day")
        .agg(F.sum(gain).alias("gain"))
        .select("user_id", "day", F.sum("gain").over(user_window).alias("points"))
        .withColumn("reached_today", (col("points") >= min_points) & ~already_reached)
    )


def certificate_forecast(
    activity_df: DataFrame,
    as_of_date: date,
    threshold: float,
    lookback_days: int = HORIZON,
) -> DataFrame:
    """Estimate the days each learner below the threshold on `as_of_date` needs to reach it at their recent pace.

    `recent_points` is the points gained in the last `lookback_days` calendar days. If it is zero, `days_to_go` is null.
    """
    score = greatest("score", lit(0.0))
    baseline_score = when(
        col("day") <= as_of_date - timedelta(lookback_days), score
    ).otherwise(0.0)
    remaining_points = threshold - POINT_TOLERANCE - col("points")
    return (
        drop_null_users(activity_df)
        .where(col("day") <= as_of_date)
        .groupBy("user_id", "step_id")
        .agg(
            F.max(score).alias("best"),
            (F.max(score) - F.max(baseline_score)).alias("gain"),
        )
        .groupBy("user_id")
        .agg(F.sum("best").alias("points"), F.sum("gain").alias("recent_points"))
        .where(remaining_points > 0)
        .withColumn(
            "days_to_go",
            ceil(safe_divide(remaining_points * lookback_days, "recent_points")),
        )
    )
