"""Engagement features and churn labels for every learner and day.

Activity is sparse, so aggregates are computed without a dense learner-day grid. A learner's sums change only when an
active day enters or leaves the trailing window. A running sum over those events yields intervals of constant values,
which are exploded into daily rows as the last step. The single shuffle and all sorts process only active days.

The `daily` argument is the output of `activity.daily_counts`. It is read more than once, so materialize it first.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    date_sub,
    explode,
    greatest,
    lead,
    lit,
    struct,
    when,
)

from lapsewatch.functions.numbers import sum_if
from lapsewatch.functions.rules import (
    HORIZON,
    TARGET,
    avg_submits,
    churn_label_from_gap,
    days_offline,
    success_rate,
)
from lapsewatch.operators.activity import COUNT_COLUMNS, drop_null_users
from lapsewatch.operators.calendar import (
    explode_day_ranges,
    full_calendar,
    observed_calendar,
    with_inactivity_gaps,
)
from lapsewatch.operators.sizing import repartition_for_row_count

FEATURE_COLUMNS = (
    "solved_total",
    "days_offline",
    "success_rate_14d",
    "avg_submits_14d",
)


def churn_features(
    daily: DataFrame, group_cols: Sequence[str] = (), bounded_tasks: bool = False
) -> DataFrame:
    """Build the four features and the label for each learner on every observed day from their first active day.

    `target_14d` is 1 when there is no submission in the next 14 observed days, or in the remaining days if fewer.
    It is 0 for everyone on the last day, which has no following days. With `group_cols`, such as `course_id`, each
    group has its own calendar and learner histories.

    Set `bounded_tasks` if the result will be grouped by learner. This costs an extra pass over `daily`, but sizes
    partitions by the output row count rather than by the much smaller number of input rows.
    """
    learner_days = _build_learner_day_rows(
        daily,
        observed_calendar(daily, group_cols),
        group_cols,
        [HORIZON],
        bounded_tasks=bounded_tasks,
    )
    return learner_days.select(*group_cols, "user_id", "day", *FEATURE_COLUMNS, TARGET)


def incremental_churn_features(
    daily: DataFrame, prior_features: DataFrame, calendar: DataFrame, first_day_no: int
) -> DataFrame:
    """Compute `churn_features` from index `first_day_no` of the full course `calendar` without reading older history.

    `daily` must begin at the start of that day's trailing window. `prior_features` holds the feature rows for the
    observed day before that window. Each row summarizes a learner's history as one active day outside the window.
    """
    last_active_day = date_sub("day", "days_offline")
    zero = lit(0).cast("bigint")
    history_summary = prior_features.select(
        "user_id", last_active_day, zero, zero, "solved_total"
    ).toDF("user_id", "day", *COUNT_COLUMNS)
    learner_days = _build_learner_day_rows(
        daily.unionByName(history_summary), calendar, (), [HORIZON], first_day_no
    )
    return learner_days.select("user_id", "day", *FEATURE_COLUMNS, TARGET)


def build_calendar_day_features(daily: DataFrame) -> DataFrame:
    """Compute `churn_features` over all calendar dates, with a null label where fewer than 14 dates follow."""
    label = when(col("day_no") + HORIZON <= col("last_day_no"), col(TARGET))
    learner_days = _build_learner_day_rows(daily, full_calendar(daily), (), [HORIZON])
    return learner_days.select("user_id", "day", *FEATURE_COLUMNS, label.alias(TARGET))


def build_multi_horizon_features(
    daily: DataFrame, horizons: Sequence[int] = (7, 14, 28)
) -> DataFrame:
    """Build the trailing-window feature and label columns for multiple horizons in a single pass."""
    if min(horizons) < 1 or len(set(horizons)) < len(horizons):
        raise ValueError(f"Horizons must be distinct and positive: {horizons}")
    columns = [
        f"{name}_{horizon}d"
        for horizon in horizons
        for name in ("avg_submits", "success_rate", "target")
    ]
    return _build_learner_day_rows(
        daily, observed_calendar(daily), (), horizons
    ).select("user_id", "day", *columns)


def compute_features_for_day(
    counts: DataFrame, day: Column, window_start: Column
) -> DataFrame:
    """Aggregate each learner's features as of `day`, using a trailing window that begins at `window_start`.

    `counts` must not contain rows after `day`. It may contain multiple partial counts per learner and day.
    """
    in_window = col("day") >= window_start
    return (
        drop_null_users(counts)
        .groupBy("user_id", day.alias("as_of"))
        .agg(
            F.max("day").alias("last_active_day"),
            F.sum("n_solved_tasks").alias("solved_total"),
            success_rate(
                sum_if(in_window, "n_solved_tasks"), sum_if(in_window, "n_tasks")
            ).alias("success_rate_14d"),
            avg_submits(sum_if(in_window, "n_submits")).alias("avg_submits_14d"),
        )
        .withColumn("days_offline", days_offline("as_of"))
        .select(
            "user_id", col("as_of").alias("day"), "last_active_day", *FEATURE_COLUMNS
        )
    )


def count_rows_by_recency(daily: DataFrame) -> DataFrame:
    """Count the rows of `churn_features` as `n_rows` without building them. Requires only `user_id` and `day`.

    Learners with the same inactivity gap share `days_offline` and labels throughout it, so gaps are aggregated
    before being exploded. The output size depends on the calendar length rather than the number of learners.
    """
    calendar = observed_calendar(daily)
    gap_counts = (
        with_inactivity_gaps(daily, calendar)
        .groupBy(
            col("day").alias("last_active_day"),
            col("day_no").alias("start"),
            "quiet_through",
            "last_day_no",
        )
        .agg(count("*").alias("n_rows"))
    )
    return explode_day_ranges(
        gap_counts, "start", "quiet_through", calendar
    ).withColumns(
        {"days_offline": days_offline(), TARGET: _churn_label_for_horizon(HORIZON)}
    )


def _build_learner_day_rows(
    daily: DataFrame,
    calendar: DataFrame,
    group_cols: Sequence[str],
    horizons: Sequence[int],
    first_day_no: int = 0,
    bounded_tasks: bool = False,
) -> DataFrame:
    learner_keys = [*group_cols, "user_id"]
    if bounded_tasks:
        estimated_row_count = daily.agg(
            count_distinct(struct(learner_keys)) * count_distinct("day")
        ).first()[0]
        repartitioned = repartition_for_row_count(
            drop_null_users(daily), learner_keys, estimated_row_count
        )
    else:
        repartitioned = drop_null_users(daily).repartition(*learner_keys)
    intervals = _build_constant_sum_intervals(
        with_inactivity_gaps(repartitioned, calendar, group_cols), group_cols, horizons
    )
    if first_day_no:
        start = greatest("start", lit(first_day_no))
        intervals = intervals.where(col("end") >= first_day_no).withColumn(
            "start", start
        )
    labels = {
        f"target_{horizon}d": _churn_label_for_horizon(horizon) for horizon in horizons
    }
    return explode_day_ranges(
        intervals, "start", "end", calendar, group_cols
    ).withColumns({"days_offline": days_offline(), **labels})


def _build_constant_sum_intervals(
    active_days: DataFrame, group_cols: Sequence[str], horizons: Sequence[int]
) -> DataFrame:
    """Return the inclusive day index intervals, `start` to `end`, over which all of a learner's sums are constant."""
    day_offset = col("age")
    events = (
        active_days.withColumn("age", explode(lit([0, *horizons])))
        .withColumn("start", col("day_no") + day_offset)
        .where(col("start") <= col("last_day_no"))
    )
    learner_window = Window.partitionBy(*group_cols, "user_id").orderBy("start", "age")
    cumulative_window = learner_window.rowsBetween(Window.unboundedPreceding, 0)

    def compute_rolling_sum(count_col: str, horizon: int) -> Column:
        return F.sum(
            when(day_offset == 0, col(count_col)).when(
                day_offset == horizon, -col(count_col)
            )
        ).over(cumulative_window)

    rate_cols = []
    for horizon in horizons:
        n_solved = compute_rolling_sum("n_solved_tasks", horizon)
        n_tasks = compute_rolling_sum("n_tasks", horizon)
        rate_cols.append(
            success_rate(n_solved, n_tasks).alias(f"success_rate_{horizon}d")
        )
        rate_cols.append(
            avg_submits(compute_rolling_sum("n_submits", horizon), horizon).alias(
                f"avg_submits_{horizon}d"
            )
        )
    return events.select(
        *group_cols,
        "user_id",
        "last_day_no",
        "start",
        coalesce(lead("start").over(learner_window) - 1, col("last_day_no")).alias(
            "end"
        ),
        F.max("day").over(cumulative_window).alias("last_active_day"),
        F.max("quiet_through").over(cumulative_window).alias("quiet_through"),
        F.sum(when(day_offset == 0, col("n_solved_tasks")))
        .over(cumulative_window)
        .alias("solved_total"),
        *rate_cols,
    ).where(col("start") <= col("end"))


def _churn_label_for_horizon(horizon: int) -> Column:
    return churn_label_from_gap(
        col("day_no"), col("quiet_through"), col("last_day_no"), horizon
    )
