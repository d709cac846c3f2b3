"""The at-risk report: learners below the certificate threshold, sorted by points descending, with their churn risk."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, col, desc_nulls_last

from lapsewatch.functions.numbers import nan_to_null, round2
from lapsewatch.operators.activity import Admins, exclude_admins
from lapsewatch.operators.ordering import add_row_index

DISPLAY_NAMES = {"total": "points", "pred_proba": "churn_probability"}


def get_rounded_totals(gradebook_df: DataFrame) -> DataFrame:
    """Return each account's total rounded to two decimals, or null if unknown. Learner names are dropped here."""
    return gradebook_df.select(
        "user_id", round2(nan_to_null(col("total"))).alias("total")
    )


def filter_below_threshold(totals_df: DataFrame, threshold: float) -> DataFrame:
    """Keep accounts whose total is non-null and strictly below the threshold."""
    return totals_df.where(col("total") < threshold)


def join_predictions(totals_df: DataFrame, predictions_df: DataFrame) -> DataFrame:
    """Left-join each account's `pred_proba`, null if unscored. `predictions_df` must have one row per account."""
    return totals_df.join(
        predictions_df.select("user_id", "pred_proba"), "user_id", "left"
    )


def risk_sort_order() -> list[Column]:
    """Return the sort order: points, then risk, both descending with nulls last. The numeric user ID breaks ties."""
    return [desc_nulls_last("total"), desc_nulls_last("pred_proba"), asc("user_id")]


def fill_unscored(df: DataFrame) -> DataFrame:
    """Set `pred_proba` to 0 for unscored accounts."""
    return df.fillna(0.0, subset=["pred_proba"])


def format_for_display(
    df: DataFrame, display_names: Mapping[str, str] = DISPLAY_NAMES
) -> DataFrame:
    """Rename columns to their display names and cast IDs to strings so that viewers do not format them as numbers."""
    return df.withColumn("user_id", col("user_id").cast("string")).withColumnsRenamed(
        dict(display_names)
    )


def risk_report(
    gradebook_df: DataFrame,
    predictions_df: DataFrame,
    admins: Admins,
    threshold: float,
    display_names: Mapping[str, str] = DISPLAY_NAMES,
) -> DataFrame:
    """Return all learners below the certificate threshold, sorted by `risk_sort_order` with a zero-based `row_index`.

    Totals are rounded to two decimals first, so 79.999 counts as 80.
    """
    learners_df = exclude_admins(
        filter_below_threshold(get_rounded_totals(gradebook_df), threshold), admins
    )
    ranked_df = add_row_index(
        join_predictions(learners_df, predictions_df), risk_sort_order(), "row_index"
    )
    return format_for_display(
        fill_unscored(ranked_df).select("row_index", "user_id", "total", "pred_proba"),
        display_names,
    )
