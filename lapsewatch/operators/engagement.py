"""Learner engagement reports: daily metrics, cohort retention, activity spells and sessions.

`daily` is a materialized table with `user_id`, `day` and `n_submits`, including rows with a null `user_id`.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    floor,
    lag,
    lit,
    map_from_entries,
    product,
    sequence,
    struct,
    trunc,
    try_element_at,
    when,
)

from lapsewatch.functions.dates import week_start
from lapsewatch.functions.numbers import safe_divide, sum_if
from lapsewatch.functions.rules import HORIZON, TARGET, is_solved
from lapsewatch.operators.activity import drop_null_users
from lapsewatch.operators.calendar import (
    last_observed_day,
    observed_calendar,
    with_inactivity_gaps,
)
from lapsewatch.operators.features import count_rows_by_recency
from lapsewatch.operators.sizing import repartition_for_row_count
from lapsewatch.operators.skew import join_skewed, split_hot_keys
from lapsewatch.sources.scratch import materialize


def daily_engagement(daily: DataFrame) -> DataFrame:
    """Compute submission counts, active, new and started learner counts, and the churn rate per observed day."""
    activity_counts = daily.groupBy("day").agg(
        F.sum("n_submits").alias("n_submits"), count("user_id").alias("n_active")
    )
    new_learner_counts = (
        drop_null_users(daily)
        .groupBy("user_id")
        .agg(F.min("day").alias("day"))
        .groupBy("day")
        .agg(count("*").alias("n_new"))
    )
    churn_counts = (
        count_rows_by_recency(daily)
        .groupBy("day")
        .agg(
            F.sum("n_rows").alias("n_started"),
            sum_if(col(TARGET) == 1, "n_rows").alias("n_churning"),
        )
    )
    return (
        activity_counts.join(new_learner_counts, "day", "left")
        .join(churn_counts, "day", "left")
        .fillna(0)
        .withColumn("churn_rate", safe_divide("n_churning", "n_started"))
    )


def cohort_retention(daily: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts defined by first active week, including weeks with no activity."""
    active_weeks = (
        drop_null_users(daily)
        .groupBy("user_id")
        .agg(collect_set(week_start(col("day"))).alias("weeks"))
    )
    cohorts = (
        active_weeks.select(
            array_min("weeks").alias("cohort_week"), explode("weeks").alias("week")
        )
        .groupBy("cohort_week", "week")
        .count()
        .groupBy("cohort_week")
        .agg(
            map_from_entries(collect_list(struct("week", "count"))).alias(
                "active_by_week"
            )
        )
        .withColumn("last_week", week_start(last_observed_day(daily)))
    )
    last_offset = (datediff("last_week", "cohort_week") / 7).cast("int")
    week = date_add("cohort_week", col("week_offset") * 7)
    return (
        cohorts.withColumn("week_offset", explode(sequence(lit(0), last_offset)))
        .select(
            "cohort_week",
            "week_offset",
            try_element_at("active_by_week", "cohort_week").alias("cohort_size"),
            coalesce(try_element_at("active_by_week", week), lit(0)).alias("n_active"),
        )
        .withColumn("retention", safe_divide("n_active", "cohort_size"))
    )


def activity_spells(daily: DataFrame) -> DataFrame:
    """Group each learner's active days into spells separated by at least 14 observed days of inactivity.

    A spell's `outcome` is `returned` if another spell follows, `churned` if the learner reaches the inactivity
    threshold and never returns, and `open` if the log ends before the threshold is reached.
    """
    is_lapsed = col("quiet_through") - col("day_no") >= HORIZON
    preceding_window = (
        Window.partitionBy("user_id")
        .orderBy("day_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    outcome = (
        when(F.max("quiet_through") < F.max("last_day_no"), "returned")
        .when(F.max(is_lapsed), "churned")
        .otherwise("open")
    )
    return (
        with_inactivity_gaps(daily, observed_calendar(daily))
        .withColumn(
            "spell_no",
            (count(when(is_lapsed, 1)).over(preceding_window) + 1).cast("int"),
        )
        .groupBy("user_id", "spell_no")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            count("*").alias("n_active_days"),
            F.sum("n_submits").alias("n_submits"),
            outcome.alias("outcome"),
        )
    )


def survival_curve(spells: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier survival curve of first spells by starting month. Open spells are right-censored."""
    is_censored = col("outcome") == "open"
    durations = (
        spells.where(col("spell_no") == 1)
        .groupBy(
            trunc("first_day", "month").alias("cohort_month"),
            datediff("last_day", "first_day").alias("duration_days"),
        )
        .agg(
            count_if(~is_censored).alias("n_churned"),
            count_if(is_censored).alias("n_censored"),
        )
    )
    cohort_window = Window.partitionBy("cohort_month")
    n_at_risk = F.sum(col("n_churned") + col("n_censored")).over(
        cohort_window.orderBy(desc("duration_days"))
    )
    survival = product(1 - col("n_churned") / col("n_at_risk")).over(
        cohort_window.orderBy("duration_days")
    )
    return durations.withColumn("n_at_risk", n_at_risk).select(
        "cohort_month",
        "duration_days",
        "n_at_risk",
        "n_churned",
        "n_censored",
        survival.alias("survival"),
    )


def return_curve(daily: DataFrame) -> DataFrame:
    """Estimate the time to return after an active day, to help choose the inactivity threshold for churn.

    Return one row per `month` of the active day and gap length, in observed days, with at least one return.
    `n_waiting` counts the gaps that lasted at least that long, and `still_away` is the Kaplan-Meier estimate of the
    fraction that last longer.
    """
    has_returned = col("quiet_through") < col("last_day_no")
    gap_days = col("quiet_through") - col("day_no") + has_returned.cast("int")
    gap_counts = (
        with_inactivity_gaps(daily, observed_calendar(daily))
        .groupBy(trunc("day", "month").alias("month"), gap_days.alias("days_waited"))
        .agg(count("*").alias("n_waiting"), count_if(has_returned).alias("n_returned"))
    )
    month_window = Window.partitionBy("month")
    survival = product(1 - col("n_returned") / col("n_waiting")).over(
        month_window.orderBy("days_waited")
    )
    return (
        gap_counts.withColumn(
            "n_waiting",
            F.sum("n_waiting").over(month_window.orderBy(desc("days_waited"))),
        )
        .where(col("n_returned") > 0)
        .withColumn("still_away", survival)
    )


def study_sessions(activity: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Sessionize each learner's submissions, starting a new session after a gap longer than `gap_seconds`.

    `activity` must include `submission_time`. Non-skewed learners need one shuffle and one window. Hot keys are
    aggregated into time buckets of `gap_seconds`. All submissions in a bucket belong to the same session, so the
    window runs over the buckets while the raw rows stay distributed across tasks.
    """
    time = col("submission_time")
    submissions = drop_null_users(activity).select(
        "user_id", "submission_id", "step_id", time, is_solved().alias("solved")
    )
    hot_rows, regular_rows = split_hot_keys(submissions, ["user_id"])
    # Size partitions for twice the row count: the aggregation explodes each row into a submission and a step.
    regular_rows = repartition_for_row_count(
        regular_rows, ["user_id"], 2 * regular_rows.count()
    )
    sessionized = _with_session_start(
        regular_rows.withColumns({"first_time": time, "last_time": time}), gap_seconds
    )

    hot_rows = hot_rows.withColumn("slot", floor(time / gap_seconds))
    time_buckets = hot_rows.groupBy("user_id", "slot").agg(
        F.min(time).alias("first_time"),
        F.max(time).alias("last_time"),
        count("*").alias("n_rows"),
    )
    sessionized_hot = join_skewed(
        hot_rows,
        materialize(_with_session_start(time_buckets, gap_seconds)),
        ["user_id", "slot"],
        "n_rows",
    )
    return _aggregate_sessions(sessionized).unionByName(
        _aggregate_sessions(sessionized_hot)
    )


def _with_session_start(intervals: DataFrame, gap_seconds: int) -> DataFrame:
    """Add the session `start_time` to each of a learner's intervals, defined by `first_time` and `last_time`."""
    learner_window = Window.partitionBy("user_id").orderBy("first_time")
    is_same_session = (
        col("first_time") - lag("last_time").over(learner_window) <= gap_seconds
    )
    with_boundaries = intervals.withColumn(
        "opening", when(is_same_session, None).otherwise(col("first_time"))
    )
    return with_boundaries.withColumn(
        "start_time", F.max("opening").over(learner_window)
    )


def _aggregate_sessions(sessionized: DataFrame) -> DataFrame:
    """Aggregate by session, stacking submission and step IDs in one column to get both distinct counts in one pass."""
    is_step = col("is_step")
    entity_id = when(is_step, col("step_id")).otherwise(col("submission_id"))
    return (
        sessionized.withColumn("is_step", explode(lit([False, True])))
        .groupBy("user_id", "start_time", "is_step", entity_id)
        .agg(F.max("last_time").alias("last_time"), F.max("solved").alias("solved"))
        .groupBy("user_id", "start_time")
        .agg(
            F.max("last_time").alias("end_time"),
            count_if(~is_step).alias("n_submissions"),
            count_if(is_step).alias("n_tasks"),
            count_if(is_step & col("solved")).alias("n_solved_tasks"),
        )
    )
