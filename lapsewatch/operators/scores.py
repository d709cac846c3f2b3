"""Validate and label past churn scores, and select learners for outreach."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    broadcast,
    col,
    collect_set,
    date_sub,
    desc,
    explode,
    least,
    lit,
    size,
    when,
)

from lapsewatch.functions.rules import HORIZON, churn_label, is_probability
from lapsewatch.operators.activity import drop_null_users
from lapsewatch.operators.calendar import observed_calendar
from lapsewatch.operators.ordering import top_n_per_group
from lapsewatch.sources.scratch import materialize

BATCH_KEYS = ("checkpoint_day", "model_name")
SCORE_COLUMNS = ("user_id", *BATCH_KEYS, "pred_proba")


def get_valid_scores(past_scores_df: DataFrame) -> DataFrame:
    """Keep the scores that are valid probabilities and deduplicate them."""
    return (
        past_scores_df.select(*SCORE_COLUMNS)
        .where(is_probability(col("pred_proba")))
        .distinct()
    )


def get_latest_checkpoints(scores_df: DataFrame) -> DataFrame:
    """Return each model's latest `checkpoint_day`, materialized so that join planning has an accurate size estimate."""
    return materialize(
        scores_df.groupBy("model_name").agg(
            F.max("checkpoint_day").alias("checkpoint_day")
        )
    )


def get_latest_scores(past_scores_df: DataFrame, model_name: str) -> DataFrame:
    """Return the valid scores from the given model's latest batch."""
    scores_df = past_scores_df.where(col("model_name") == model_name)
    return get_valid_scores(
        scores_df.where(
            col("checkpoint_day") == scores_df.agg(F.max("checkpoint_day")).scalar()
        )
    )


def labelled_scores(
    past_scores_df: DataFrame, activity_df: DataFrame, only_final: bool = False
) -> DataFrame:
    """Return the valid scores of learners who had a feature row on the scoring day, with that row's target as `label`.

    Labels depend only on a learner's active days, so no features are computed. Each score is checked against the
    learner's array of active days, whose size is bounded by the calendar. `only_final` excludes scoring days followed
    by fewer than 14 observed days.
    """
    active_days_df = materialize(
        activity_df.groupBy("user_id").agg(collect_set("day").alias("active_days"))
    )
    calendar_df = observed_calendar(
        active_days_df.select(explode("active_days").alias("day"))
    )
    scoring_days_df = (
        calendar_df.where(col("day_no") + HORIZON <= col("last_day_no"))
        if only_final
        else calendar_df
    )
    horizons_df = scoring_days_df.select(
        col("day").alias("checkpoint_day"),
        least(col("day_no") + HORIZON, "last_day_no").alias("day_no"),
    ).join(calendar_df.select("day_no", col("day").alias("horizon_end")), "day_no")
    checkpoint = col("checkpoint_day")
    horizon_end = col("horizon_end")
    n_future_active_days = size(
        F.filter("active_days", lambda day: (day > checkpoint) & (day <= horizon_end))
    )
    return (
        get_valid_scores(past_scores_df)
        .join(broadcast(horizons_df), "checkpoint_day")
        .join(active_days_df, "user_id")
        .where(array_min("active_days") <= checkpoint)
        .select(
            *SCORE_COLUMNS,
            churn_label(when(horizon_end > checkpoint, n_future_active_days)).alias(
                "label"
            )
        )
    )


def outreach_shortlist(
    scores_df: DataFrame,
    activity_df: DataFrame,
    top_n: int = 50,
    lookback_days: int = HORIZON,
) -> DataFrame:
    """Return the highest-risk learners per scoring day and course, among those active in it in the last `lookback_days` days.

    `scores_df` is the output of `get_valid_scores` for a single model, and `activity_df` must include `course_id`.
    """
    checkpoint = col("checkpoint_day")
    # At most `lookback_days` rows per date, so this is small enough to broadcast.
    lookback_df = (
        scores_df.select("checkpoint_day")
        .distinct()
        .withColumn("days_back", explode(lit(list(range(lookback_days)))))
        .select(checkpoint, date_sub(checkpoint, "days_back").alias("day"))
    )
    recent_activity_df = (
        drop_null_users(activity_df)
        .join(broadcast(lookback_df), "day")
        .groupBy("user_id", "checkpoint_day", "course_id")
        .agg(F.max("day").alias("last_active_day"))
    )
    candidates_df = recent_activity_df.join(scores_df, ["user_id", "checkpoint_day"])
    return top_n_per_group(
        candidates_df,
        ["checkpoint_day", "course_id"],
        [desc("pred_proba"), "user_id"],
        top_n,
    ).select(
        "checkpoint_day",
        "course_id",
        "place",
        "user_id",
        "pred_proba",
        "last_active_day",
    )
