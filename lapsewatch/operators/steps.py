"""Step difficulty, dropout and module funnel metrics for a course.

`activity_df` is the output of `clean_activity` with `submission_time` retained.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    dense_rank,
    lit,
    struct,
    when,
)

from lapsewatch.functions.dates import to_utc_date
from lapsewatch.functions.numbers import nan_to_null, safe_divide
from lapsewatch.functions.rules import is_solved
from lapsewatch.operators.activity import drop_null_users
from lapsewatch.operators.calendar import last_closed_day
from lapsewatch.operators.skew import split_hot_keys
from lapsewatch.sources.scratch import materialize


def has_left(last_submission_time: Column, activity_df: DataFrame) -> Column:
    """Return whether at least 14 observed days follow the day of a learner's last submission."""
    return coalesce(
        to_utc_date(last_submission_time) <= last_closed_day(activity_df), lit(False)
    )


def step_difficulty(
    activity_df: DataFrame, course_structure_df: DataFrame
) -> DataFrame:
    """Compute how many learners attempted and solved each step, and how many attempts they needed.

    Attempts are submissions deduplicated across exports. The number of the first successful attempt is found by
    counting the attempts up to it, so the rows of a hot learner-step key are never sorted in a single task.
    """
    keys = ["user_id", "step_id"]
    attempt_order = struct("submission_time", "submission_id")
    solved = col("solved")
    attempts_df = drop_null_users(activity_df).select(
        *keys, "submission_id", "submission_time", is_solved().alias("solved")
    )
    hot_df, non_hot_df = (
        df.groupBy(*keys, "submission_id").agg(
            F.min("submission_time").alias("submission_time"),
            F.max(solved).alias("solved"),
        )
        for df in split_hot_keys(attempts_df, keys)
    )
    first_attempt_aggs = {
        "first": F.min(attempt_order),
        "first_solved": F.min(when(solved, attempt_order)),
    }
    # Safe to broadcast: there is one row per hot key, and `split_hot_keys` caps the number of hot keys.
    hot_first_attempts_df = hot_df.groupBy(keys).agg(
        *(expr.alias(name) for name, expr in first_attempt_aggs.items())
    )
    step_stats_df = (
        non_hot_df.withColumns(
            {
                name: expr.over(Window.partitionBy(keys))
                for name, expr in first_attempt_aggs.items()
            }
        )
        .unionByName(hot_df.join(broadcast(hot_first_attempts_df), keys))
        .groupBy("step_id")
        .agg(
            count_if(attempt_order == col("first")).alias("n_learners"),
            count("*").alias("n_attempts"),
            count_if(attempt_order == col("first_solved")).alias("n_solvers"),
            count_if(solved & (attempt_order == col("first"))).alias("n_first_try"),
            count_if(attempt_order <= col("first_solved")).alias("n_needed"),
        )
    )
    return (
        course_structure_df.select("step_id")
        .distinct()
        .join(step_stats_df, "step_id", "left")
        .fillna(0)
        .withColumn("mean_attempts_to_solve", safe_divide("n_needed", "n_solvers"))
        .drop("n_needed")
    )


def dropout_steps(activity_df: DataFrame) -> DataFrame:
    """For each attempted step, count the churned learners who attempted it last, and how many of them never solved it."""
    learner_steps_df = materialize(
        drop_null_users(activity_df)
        .groupBy("user_id", "step_id")
        .agg(
            F.max(struct("submission_time", "submission_id")).alias("latest"),
            F.max(is_solved()).alias("solved"),
        )
    )
    dropouts_df = (
        learner_steps_df.groupBy("user_id")
        .agg(F.max(struct("latest", "step_id", "solved")).alias("exit"))
        .select("exit.*")
        .where(has_left(col("latest.submission_time"), activity_df))
        .groupBy("step_id")
        .agg(
            count("*").alias("n_left"),
            count_if(~col("solved")).alias("n_left_unsolved"),
        )
    )
    return (
        learner_steps_df.groupBy("step_id")
        .agg(count("*").alias("n_learners"))
        .join(dropouts_df, "step_id", "left")
        .fillna(0)
        .withColumn("leave_rate", safe_divide("n_left", "n_learners"))
    )


def module_funnel(activity_df: DataFrame, course_structure_df: DataFrame) -> DataFrame:
    """Count the learners who started each module, completed it, and completed it along with all preceding modules.

    A started module is complete once the learner has solved all its graded steps (those worth points).
    """
    module_keys = ["course_id", "module_position"]
    is_graded = coalesce(nan_to_null(col("step_cost")) > 0, lit(False))
    module_steps_df = (
        course_structure_df.groupBy(*module_keys, "step_id")
        .agg(F.max(is_graded).alias("graded"))
        .withColumn(
            "module_no",
            dense_rank().over(
                Window.partitionBy("course_id").orderBy("module_position")
            ),
        )
        .withColumn(
            "n_graded_steps",
            count(when(col("graded"), 1)).over(Window.partitionBy(module_keys)),
        )
    )
    # A learner has skipped no modules if their running count of completed modules is n at the course's n-th module.
    user_course_window = Window.partitionBy("user_id", "course_id").orderBy("module_no")
    cumulative_completed = count(when(col("completed"), 1)).over(user_course_window)
    funnel_df = (
        drop_null_users(activity_df)
        .groupBy("user_id", "step_id")
        .agg(F.max(is_solved()).alias("solved"))
        .join(module_steps_df, "step_id")
        .groupBy("user_id", *module_keys, "module_no")
        .agg(
            (count_if(col("graded") & col("solved")) == F.max("n_graded_steps")).alias(
                "completed"
            )
        )
        .withColumn("through", cumulative_completed == col("module_no"))
        .groupBy(module_keys)
        .agg(
            count("*").alias("n_started"),
            count_if("completed").alias("n_completed"),
            count_if("through").alias("n_completed_through"),
        )
    )
    return (
        module_steps_df.select(*module_keys, "n_graded_steps")
        .distinct()
        .join(funnel_df, module_keys, "left")
        .fillna(0)
    )
