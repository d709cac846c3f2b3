"""Build the zero-filled panel of learners by observed days, and compute features from any such panel."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat_ws, explode, lit, raise_error, when
from pyspark.sql.types import StringType

from lapsewatch.functions.dates import parse_iso_date
from lapsewatch.functions.rules import (
    HORIZON,
    avg_submits,
    churn_label,
    days_offline,
    success_rate,
)
from lapsewatch.operators.activity import COUNT_COLUMNS, drop_null_users
from lapsewatch.operators.calendar import (
    explode_day_ranges,
    observed_calendar,
    observed_days,
    with_inactivity_gaps,
)


def get_first_active_days(daily_df: DataFrame) -> DataFrame:
    """Return each learner's earliest active day."""
    return (
        drop_null_users(daily_df)
        .groupBy("user_id")
        .agg(F.min("day").alias("first_day"))
    )


def learner_day_grid(daily_df: DataFrame) -> DataFrame:
    """Build a balanced panel grid: one row per learner and observed day, including days before their `first_day`."""
    return get_first_active_days(daily_df).select(
        "user_id", explode(observed_days(daily_df)).alias("day"), "first_day"
    )


def expand_to_daily_panel(daily_df: DataFrame, ordered: bool = False) -> DataFrame:
    """Return one row per learner and observed day from their first active day, with null counts on inactive days.

    Each active day is exploded over the inactivity gap that follows it, so only active days are shuffled. This also
    holds when the result is `ordered` by learner and day: learners are range-partitioned and sorted within partitions.
    """
    calendar_df = observed_calendar(daily_df)
    active_days_df = (
        drop_null_users(daily_df).repartitionByRange("user_id") if ordered else daily_df
    )
    gaps_df = (
        with_inactivity_gaps(active_days_df, calendar_df)
        .drop("day")
        .withColumnRenamed("day_no", "start")
    )
    is_active = F.col("day_no") == F.col("start")
    panel_df = explode_day_ranges(
        gaps_df, "start", "quiet_through", calendar_df
    ).select(
        "user_id",
        "day",
        *(when(is_active, F.col(col)).alias(col) for col in COUNT_COLUMNS)
    )
    return panel_df.orderBy("user_id", "day") if ordered else panel_df


def user_day_panel(daily_df: DataFrame, ordered: bool = False) -> DataFrame:
    """Expand `daily_counts` into a zero-filled panel, from each learner's first day to the last observed day."""
    return expand_to_daily_panel(daily_df, ordered).fillna(
        0, subset=list(COUNT_COLUMNS)
    )


def cast_day_to_date(panel_df: DataFrame) -> DataFrame:
    """Parse `day` as a date if it is a string column. Strings not in yyyy-MM-dd format fail the job."""
    if not isinstance(panel_df.schema["day"].dataType, StringType):
        return panel_df
    parse_error = raise_error(concat_ws(": ", lit("Not a yyyy-MM-dd day"), "day"))
    return panel_df.withColumn(
        "day", coalesce(parse_iso_date(F.col("day")), parse_error)
    )


def compute_panel_features(panel_df: DataFrame) -> DataFrame:
    """Compute running, trailing and forward sums, the four features and the label for any daily panel.

    Window frames are row-based and make no assumptions about which days a learner has, so externally built panels
    also work. For raw activity, `features.churn_features` computes the same values more efficiently.
    """
    user_window = Window.partitionBy("user_id").orderBy("day")
    running_window = user_window.rowsBetween(Window.unboundedPreceding, 0)
    trailing_window = user_window.rowsBetween(1 - HORIZON, 0)
    sums_df = cast_day_to_date(panel_df).select(
        "user_id",
        "day",
        F.sum("n_submits").over(trailing_window).alias("sum_submits_14d"),
        F.sum("n_solved_tasks").over(trailing_window).alias("sum_solved_14d"),
        F.sum("n_tasks").over(trailing_window).alias("sum_tasks_14d"),
        F.sum("n_submits")
        .over(user_window.rowsBetween(1, HORIZON))
        .alias("sum_submits_future14d"),
        F.max(when(F.col("n_submits") > 0, F.col("day")))
        .over(running_window)
        .alias("last_active_day"),
        F.sum("n_solved_tasks").over(running_window).alias("solved_total"),
    )
    return sums_df.withColumns(
        {
            "days_offline": days_offline(),
            "success_rate_14d": success_rate(
                F.col("sum_solved_14d"), F.col("sum_tasks_14d")
            ),
            "avg_submits_14d": avg_submits(F.col("sum_submits_14d")),
            "target_14d": churn_label(F.col("sum_submits_future14d")),
        }
    )
