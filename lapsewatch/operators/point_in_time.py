"""Point-in-time features: values as of past days, before late-arriving exports changed them."""

from bisect import bisect_left, bisect_right
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    count,
    count_if,
    explode,
    expr,
    greatest,
    lead,
    sequence,
    struct,
    unix_seconds,
    when,
)

from lapsewatch.functions.dates import to_utc_date
from lapsewatch.functions.numbers import sum_if
from lapsewatch.functions.rules import (
    HORIZON,
    avg_submits,
    days_offline,
    is_solved,
    success_rate,
)
from lapsewatch.operators.activity import COUNT_COLUMNS, drop_null_users
from lapsewatch.operators.calendar import (
    calendar_from_days,
    explode_day_ranges,
    list_observed_days,
)
from lapsewatch.operators.features import FEATURE_COLUMNS
from lapsewatch.sources.literals import create_local_df
from lapsewatch.sources.scratch import materialize


def point_in_time_features(
    activity_df: DataFrame, checkpoints_df: DataFrame
) -> DataFrame:
    """Compute the features for each `checkpoint_day` from the data available at the end of that day.

    `restated` flags learners whose features for that day were changed by later exports. `activity_df` must include
    `exported_at`. The log is read once, regardless of the number of checkpoints.
    """
    counts_df = materialize(_counts_by_arrival(activity_df))
    first_arrivals = dict(counts_df.groupBy("day").agg(F.min("known_from")).collect())
    requested_days = list_observed_days(
        checkpoints_df.select(F.col("checkpoint_day").alias("day"))
    )
    checkpoints = [day for day in requested_days if first_arrivals.get(day) == day]
    as_of_df = _compute_features_as_of(checkpoints, counts_df, first_arrivals)
    current_df = _compute_features_as_of(
        checkpoints,
        counts_df.withColumn("known_from", F.col("day")),
        {day: day for day in first_arrivals},
    )
    features = struct(*FEATURE_COLUMNS)
    return as_of_df.join(
        current_df.select("user_id", "day", features.alias("now")), ["user_id", "day"]
    ).select(
        F.col("day").alias("checkpoint_day"),
        "user_id",
        *FEATURE_COLUMNS,
        (features != F.col("now")).alias("restated"),
    )


def _counts_by_arrival(activity_df: DataFrame) -> DataFrame:
    """Aggregate daily counts by `known_from`, the first day by the end of which they had been exported.

    A step is attributed to the first export that shows it as attempted, or solved, so the partial counts sum exactly.
    """
    just_before_export = F.col("exported_at") - expr("interval 1 microsecond")
    known_from = greatest("day", to_utc_date(unix_seconds(just_before_export))).alias(
        "known_from"
    )
    step_day_window = Window.partitionBy("user_id", "day", "step_id")
    return (
        activity_df.groupBy("user_id", "day", "step_id", known_from)
        .agg(
            count("submission_id").alias("n_submits"),
            F.max(is_solved()).alias("solved"),
        )
        .repartition("user_id", "day")
        .withColumns(
            {
                "first_tried": F.min("known_from").over(step_day_window),
                "first_solved": F.min(when(F.col("solved"), F.col("known_from"))).over(
                    step_day_window
                ),
            }
        )
        .groupBy("user_id", "day", "known_from")
        .agg(
            F.sum("n_submits").alias("n_submits"),
            count_if(F.col("known_from") == F.col("first_tried")).alias("n_tasks"),
            count_if(F.col("known_from") == F.col("first_solved")).alias(
                "n_solved_tasks"
            ),
        )
    )


def _compute_features_as_of(
    checkpoints: Sequence[date],
    counts_df: DataFrame,
    first_arrivals: Mapping[date, date],
) -> DataFrame:
    """Compute the features at each checkpoint from the counts available by then.

    `first_arrivals` maps each observed day to the day its data first arrived. Each count is assigned to the first
    checkpoint at which it is available, and to later ones whose trailing window still includes its day (at most 14).
    Totals are carried forward with a running sum.
    """
    spark = counts_df.sparkSession
    window_starts = [
        sorted(
            day
            for day, arrival_day in first_arrivals.items()
            if arrival_day <= checkpoint
        )[-HORIZON:][0]
        for checkpoint in checkpoints
    ]
    arrival_days = list_observed_days(
        counts_df.select(F.col("known_from").alias("day"))
    )
    first_indices = [(day, bisect_left(checkpoints, day)) for day in arrival_days]
    last_indices = [
        (day, bisect_right(window_starts, day) - 1) for day in first_arrivals
    ]
    # Both lookup tables have at most one row per date, so they are small enough to broadcast.
    first_index_df = create_local_df(spark, first_indices, "known_from date, first int")
    last_index_df = create_local_df(spark, last_indices, "day date, last int")

    checkpoint_index = F.col("place")
    user_window = Window.partitionBy("user_id").orderBy("place")
    ranges_df = (
        drop_null_users(counts_df)
        .join(
            broadcast(first_index_df.where(F.col("first") < len(checkpoints))),
            "known_from",
        )
        .join(broadcast(last_index_df), "day")
        .repartition("user_id")
        .withColumn("place", explode(sequence("first", greatest("first", "last"))))
        .groupBy("user_id", "place")
        .agg(
            F.max("day").alias("latest_day"),
            sum_if(checkpoint_index == F.col("first"), "n_solved_tasks").alias(
                "newly_solved"
            ),
            *(
                sum_if(checkpoint_index <= F.col("last"), col).alias(col)
                for col in COUNT_COLUMNS
            ),
        )
        .withColumns(
            {
                "last_active_day": F.max("latest_day").over(user_window),
                "solved_total": F.sum("newly_solved").over(user_window),
                "through": lead(checkpoint_index, default=len(checkpoints)).over(
                    user_window
                )
                - 1,
            }
        )
    )
    submits, tasks, solved = (
        when(F.col("day_no") == checkpoint_index, F.col(col)).otherwise(0)
        for col in COUNT_COLUMNS
    )
    return explode_day_ranges(
        ranges_df, "place", "through", calendar_from_days(spark, checkpoints)
    ).withColumns(
        {
            "days_offline": days_offline(),
            "success_rate_14d": success_rate(solved, tasks),
            "avg_submits_14d": avg_submits(submits),
        }
    )
