"""Build the course calendar: a sequential index of the days with at least one submission.

Trailing windows and label horizons are measured in observed days, so days with no course-wide activity do not count
as learner inactivity. A calendar has at most one row per date regardless of log size, so it is safe to broadcast.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    date_from_unix_date,
    explode,
    lead,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    transform,
    try_element_at,
    unix_date,
)

from lapsewatch.functions.rules import HORIZON
from lapsewatch.operators.activity import drop_null_users
from lapsewatch.sources.literals import create_local_df
from lapsewatch.sources.scratch import materialize


def observed_calendar(daily: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return each distinct `day` with its zero-based index `day_no` and the maximum index `last_day_no`.

    With `group_cols`, build one calendar per group. The number of groups is unbounded, so the result is materialized
    and Spark decides whether to broadcast it based on its actual size.
    """
    calendar = _explode_with_day_index(
        _aggregate_distinct_days(daily, group_cols), group_cols
    )
    return materialize(calendar) if group_cols else broadcast(calendar)


def calendar_from_days(spark: SparkSession, days: Sequence[date]) -> DataFrame:
    """Build a calendar with the `observed_calendar` schema from dates sorted in ascending order."""
    return broadcast(
        _explode_with_day_index(
            create_local_df(spark, [(list(days),)], "days array<date>"), ()
        )
    )


def full_calendar(daily: DataFrame) -> DataFrame:
    """Build a calendar with the `observed_calendar` schema for all dates from the first to the last observed day."""
    date_range = daily.agg(
        unix_date(F.min("day")).alias("first"), unix_date(F.max("day")).alias("last")
    )
    dates = date_range.select(
        transform(sequence("first", "last"), date_from_unix_date).alias("days")
    )
    return broadcast(_explode_with_day_index(dates, ()))


def observed_days(daily: DataFrame) -> Column:
    """Return a scalar subquery for the sorted array of distinct days."""
    return _aggregate_distinct_days(daily, ()).scalar()


def list_observed_days(daily: DataFrame) -> list[date]:
    """Collect the distinct days to the driver as a sorted list."""
    return _aggregate_distinct_days(daily, ()).first().days


def last_observed_day(daily: DataFrame) -> Column:
    """Return a scalar subquery for the latest observed day."""
    return daily.agg(F.max("day")).scalar()


def last_closed_day(daily: DataFrame) -> Column:
    """Return the latest day with final labels (followed by 14 observed days), or null if there is none."""
    return try_element_at(observed_days(daily), lit(-HORIZON - 1))


def with_inactivity_gaps(
    daily: DataFrame, calendar: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Join each learner's active days to the calendar and add the end of the inactivity gap after each one.

    `quiet_through` is the day index before the learner's next active day, or the last index if there is none.
    The inclusive ranges from `day_no` to `quiet_through` therefore cover a learner's history without overlap.
    `daily` has one row per learner and day, so window partition size is bounded by the calendar length.
    """
    learner_window = Window.partitionBy(*group_cols, "user_id").orderBy("day_no")
    return (
        drop_null_users(daily)
        .join(calendar, [*group_cols, "day"])
        .withColumn(
            "quiet_through",
            coalesce(lead("day_no").over(learner_window) - 1, col("last_day_no")),
        )
    )


def explode_day_ranges(
    ranges: DataFrame,
    start_col: str,
    end_col: str,
    calendar: DataFrame,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Explode each inclusive index range from `start_col` to `end_col` into one row per `day_no` and `day`."""
    exploded = ranges.withColumn("day_no", explode(sequence(start_col, end_col)))
    return exploded.join(
        calendar.select(*group_cols, "day_no", "day"), [*group_cols, "day_no"]
    )


def _aggregate_distinct_days(daily: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return daily.groupBy(*group_cols).agg(sort_array(collect_set("day")).alias("days"))


def _explode_with_day_index(
    day_arrays: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    return day_arrays.select(
        *group_cols,
        posexplode("days").alias("day_no", "day"),
        (size("days") - 1).alias("last_day_no")
    )
