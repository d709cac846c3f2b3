"""Clean raw submissions into activity records and aggregate them per learner and day."""

import math
from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    lit,
    nullif,
    size,
    when,
)

from lapsewatch.functions.dates import is_on_or_after, to_utc_date
from lapsewatch.functions.numbers import nan_to_null
from lapsewatch.functions.rules import is_solved, weighted_score
from lapsewatch.sources.literals import create_local_df

Admins = DataFrame | Iterable[int]

ACTIVITY_COLUMNS = (
    "submission_id",
    "step_id",
    "user_id",
    "day",
    "status",
    "score",
    "step_cost",
)
COUNT_COLUMNS = ("n_submits", "n_tasks", "n_solved_tasks")

MAX_BITMAP_STEPS = 1000
_BITS_PER_WORD = 63


def join_step_cost(
    submissions: DataFrame,
    course_structure: DataFrame,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Join each step's cost and `extra_columns` from the course structure onto the submissions.

    Unknown steps are dropped, and a step listed twice duplicates its rows. There is no broadcast hint: Spark broadcasts
    the structure when its files are small enough, and otherwise shuffles and splits the skewed partitions.
    """
    steps = course_structure.select(
        "step_id", nan_to_null(col("step_cost")).alias("step_cost"), *extra_columns
    )
    return submissions.drop("step_cost", *extra_columns).join(steps, "step_id")


def filter_from_course_start(
    submissions: DataFrame, first_course_day: date
) -> DataFrame:
    """Keep submissions made on or after the first course day, and add their UTC `day`."""
    submission_time = col("submission_time")
    return submissions.where(
        is_on_or_after(submission_time, first_course_day)
    ).withColumn("day", to_utc_date(submission_time))


def exclude_admins(df: DataFrame, admins: Admins) -> DataFrame:
    """Drop rows from admin accounts, given as ids or as a DataFrame with `user_id`. Rows with a null user are kept."""
    if isinstance(admins, DataFrame):
        return df.join(admins.select("user_id"), "user_id", "left_anti").select(
            df.columns
        )
    return df.where(~coalesce(col("user_id").isin(list(admins)), lit(False)))


def clean_activity(
    submissions: DataFrame,
    course_structure: DataFrame,
    first_course_day: date,
    admins: Admins,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Return submissions with a `day` and a `score` in points, excluding admins, unknown steps and pre-course rows.

    Rows are not deduplicated. `extra_columns` lists additional columns to keep from either input. `submissions` may be
    a streaming DataFrame.
    """
    structure_columns = [
        name for name in extra_columns if name in course_structure.columns
    ]
    filtered_submissions = exclude_admins(
        filter_from_course_start(submissions, first_course_day), admins
    )
    return (
        join_step_cost(filtered_submissions, course_structure, structure_columns)
        .withColumns(
            {
                "status": nullif(col("status"), lit("")),
                "score": weighted_score(col("score"), col("step_cost")),
            }
        )
        .select(*ACTIVITY_COLUMNS, *extra_columns)
    )


def drop_null_users(df: DataFrame) -> DataFrame:
    """Drop rows with a null `user_id`."""
    return df.where(col("user_id").isNotNull())


def daily_counts(
    activity: DataFrame, course_structure: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return exact counts of submissions, attempted steps and solved steps per user and day.

    Activity without a user is counted under a null `user_id`, because it still marks its day as observed.
    In most jobs this is the only stage that scans every submission. `course_structure` must be the one used to clean
    `activity`, and determines how distinct steps are counted.
    """
    step_rows = course_structure.select("step_id").dropna().take(MAX_BITMAP_STEPS + 1)
    if 0 < len(step_rows) <= MAX_BITMAP_STEPS:
        return _count_with_bitmaps(
            activity,
            [*by, "user_id", "day"],
            sorted({row.step_id for row in step_rows}),
        )
    return _count_by_step(activity, [*by, "user_id", "day"])


def _count_with_bitmaps(
    activity: DataFrame, keys: Sequence[str], step_ids: Sequence[int]
) -> DataFrame:
    """Count using one bit per step, so each learner-day is partially aggregated to one row before the only shuffle."""
    word_columns = [
        f"word_{index}" for index in range(math.ceil(len(step_ids) / _BITS_PER_WORD))
    ]
    bitmap_rows = [[step_id] + [0] * len(word_columns) for step_id in step_ids]
    for index, row in enumerate(bitmap_rows):
        word, bit = divmod(index, _BITS_PER_WORD)
        row[1 + word] = 1 << bit
    step_bitmaps = create_local_df(
        activity.sparkSession,
        bitmap_rows,
        ", ".join(f"{name} bigint" for name in ("step_id", *word_columns)),
    )

    def count_distinct_steps(mask: Column) -> Column:
        return sum(
            bit_count(bit_or(mask.bitwiseAND(col(word)))) for word in word_columns
        ).cast("bigint")

    return (
        activity.withColumn("if_solved", -is_solved().cast("bigint"))
        .join(broadcast(step_bitmaps), "step_id")
        .groupBy(*keys)
        .agg(
            count("submission_id").alias("n_submits"),
            count_distinct_steps(lit(-1)).alias("n_tasks"),
            count_distinct_steps(col("if_solved")).alias("n_solved_tasks"),
        )
    )


def _count_by_step(activity: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pre-aggregate by step so that both distinct counts become plain counts. Handles any number of steps."""
    step_stats = activity.groupBy(*keys, "step_id").agg(
        count("submission_id").alias("n_submits"), F.max(is_solved()).alias("solved")
    )
    return step_stats.groupBy(*keys).agg(
        F.sum("n_submits").alias("n_submits"),
        count("*").alias("n_tasks"),
        count_if("solved").alias("n_solved_tasks"),
    )


def daily_stats(activity: DataFrame, course_structure: DataFrame) -> DataFrame:
    """Return `daily_counts` for non-null users: one row per learner and active day."""
    return daily_counts(drop_null_users(activity), course_structure)


def daily_submits(activity: DataFrame) -> DataFrame:
    """Return `daily_counts` with only `n_submits`. Saves a shuffle for jobs that only need each user's active days."""
    return activity.groupBy("user_id", "day").agg(
        count("submission_id").alias("n_submits")
    )


def daily_step_sets(activity: DataFrame) -> DataFrame:
    """Return `daily_counts` with sets of step ids instead of step counts, so that later rows can be merged in.

    Set size is bounded by the number of steps in the course structure, regardless of the account's activity.
    """
    return activity.groupBy("user_id", "day").agg(
        count("submission_id").alias("n_submits"),
        collect_set("step_id").alias("steps"),
        collect_set(when(is_solved(), col("step_id"))).alias("solved_steps"),
    )


def count_step_sets(
    step_sets: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Convert the output of `daily_step_sets` to the `daily_counts` schema."""
    return step_sets.select(
        "user_id",
        "day",
        "n_submits",
        size("steps").cast("bigint").alias("n_tasks"),
        size("solved_steps").cast("bigint").alias("n_solved_tasks"),
        *extra_columns,
    )
