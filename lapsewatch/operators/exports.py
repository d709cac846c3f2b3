"""Data quality checks for the hourly exports: row validation, late-arriving data and regraded submissions."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    max_by,
    min_by,
    struct,
    unix_seconds,
    when,
)

from lapsewatch.functions.dates import SECONDS_PER_DAY, is_on_or_after, to_utc_date
from lapsewatch.functions.numbers import nan_to_null, sum_if
from lapsewatch.functions.rules import CORRECT_STATUS, is_probability
from lapsewatch.operators.ordering import add_running_totals
from lapsewatch.sources.sieve import split_by_candidate_keys

USABLE = "usable"


def with_validation_status(
    submissions: DataFrame,
    course_structure: DataFrame,
    first_course_day: date,
    admins: DataFrame,
) -> DataFrame:
    """Add `verdict`: the first reason to exclude a row from the features, or `usable`. Preserves the row count."""
    step_lookup = course_structure.select(
        "step_id", lit(True).alias("known_step")
    ).distinct()
    admin_lookup = admins.select("user_id", lit(True).alias("is_admin")).distinct()
    time = col("submission_time")
    validation_status = (
        when(time.isNull(), "no_time")
        .when(~is_on_or_after(time, first_course_day), "before_start")
        .when(col("known_step").isNull(), "unknown_step")
        .when(col("is_admin"), "admin")
        .when(col("user_id").isNull(), "no_user")
        .otherwise(USABLE)
    )
    enriched = submissions.join(step_lookup, "step_id", "left").join(
        admin_lookup, "user_id", "left"
    )
    return enriched.select(*submissions.columns, validation_status.alias("verdict"))


def count_by_validation_status(validated: DataFrame) -> DataFrame:
    """Count rows, distinct submissions and scores not in [0, 1] per export day and validation status.

    `validated` is the output of `with_validation_status`.
    """
    return validated.groupBy(
        to_utc_date(unix_seconds("exported_at")).alias("export_day"), "verdict"
    ).agg(
        count("*").alias("n_rows"),
        count_distinct("submission_id").alias("n_submissions"),
        (count("*") - count_if(is_probability(col("score")))).alias("n_bad_scores"),
    )


def newest_versions(submissions: DataFrame) -> DataFrame:
    """Deduplicate submissions, keeping the latest exported version (nulls included) and the first export time.

    Duplicate IDs are identified first to avoid shuffling the answer text of submissions with only one row.
    """
    duplicate_ids = submissions.groupBy("submission_id").count().where(col("count") > 1)
    candidate_rows, unique_rows = split_by_candidate_keys(
        submissions.withColumn("score", nan_to_null(col("score"))),
        duplicate_ids,
        ["submission_id"],
    )
    return (
        candidate_rows.groupBy("submission_id")
        .agg(
            max_by(
                struct(submissions.drop("submission_id").columns), "exported_at"
            ).alias("newest"),
            F.min("exported_at").alias("first_exported_at"),
        )
        .select("submission_id", "newest.*", "first_exported_at")
        .unionByName(unique_rows.withColumn("first_exported_at", col("exported_at")))
    )


def regrade_report(submissions: DataFrame) -> DataFrame:
    """Count re-exported submissions per step, and those whose status changed to or from `correct`.

    Features count every exported version, so the steps with the highest counts distort them the most.
    """
    is_correct = col("status").eqNullSafe(CORRECT_STATUS)
    first_is_correct = col("at_first")
    latest_is_correct = col("at_last")
    return (
        submissions.where(col("step_id").isNotNull())
        .groupBy("step_id", "submission_id")
        .agg(
            (F.min("exported_at") < F.max("exported_at")).alias("exported_again"),
            min_by(is_correct, "exported_at").alias("at_first"),
            max_by(is_correct, "exported_at").alias("at_last"),
        )
        .groupBy("step_id")
        .agg(
            count("*").alias("n_submissions"),
            count_if("exported_again").alias("n_exported_again"),
            count_if(~first_is_correct & latest_is_correct).alias("n_upgraded"),
            count_if(first_is_correct & ~latest_is_correct).alias("n_downgraded"),
        )
    )


def export_lateness(submissions: DataFrame, first_course_day: date) -> DataFrame:
    """Report the latency from submission to first export per submission day, with exact percentiles."""
    time = col("submission_time")
    delay_counts = (
        submissions.groupBy("submission_id")
        .agg(
            F.min("exported_at").alias("exported_at"),
            min_by(time, "exported_at").alias("submission_time"),
        )
        .where(is_on_or_after(time, first_course_day))
        .groupBy(
            to_utc_date(time).alias("day"),
            (unix_seconds("exported_at") - time).alias("delay"),
        )
        .agg(count("*").alias("n"))
    )

    def compute_percentile(percent: int) -> Column:
        return F.min(
            when(col("n_through") * 100 >= col("n_total") * percent, col("delay"))
        )

    return (
        add_running_totals(delay_counts, ["day"], ["delay"], ["n"])
        .groupBy("day")
        .agg(
            F.sum("n").alias("n_submissions"),
            sum_if(col("delay") > SECONDS_PER_DAY, "n").alias("n_late"),
            compute_percentile(50).alias("p50_seconds"),
            compute_percentile(99).alias("p99_seconds"),
            F.max("delay").alias("max_seconds"),
        )
    )
