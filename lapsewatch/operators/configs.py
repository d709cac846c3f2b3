"""Validate a table of training configurations against the data before any model is fitted."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_except, col, explode, lit, size, when

from lapsewatch.functions.dates import parse_iso_date
from lapsewatch.functions.numbers import sum_if
from lapsewatch.functions.rules import FEATURES, MODEL_NAMES, TARGET
from lapsewatch.operators.calendar import observed_days
from lapsewatch.operators.features import count_rows_by_recency

OK = "ok"

_SPAN_COLUMNS = ("start", "checkpoint")


def check_train_configs(configs: DataFrame, daily: DataFrame) -> DataFrame:
    """Return each configuration's train/test split sizes and `verdict`: its first validation error, or `ok`.

    `daily` must contain the active days from the earliest configured start date onward.
    """
    validation_error = (
        when(
            reduce(or_, (col(name).isNull() for name in configs.columns)),
            "missing_field",
        )
        .when(col("start").isNull() | col("checkpoint").isNull(), "bad_date")
        .when(~col("model_name").isin(*MODEL_NAMES), "unknown_model")
        .when(
            (col("target_name") != TARGET)
            | (size("feature_names") == 0)
            | (size(array_except("feature_names", lit(list(FEATURES)))) > 0),
            "bad_columns",
        )
    )
    parsed = configs.withColumns(
        {
            "start": parse_iso_date(col("first_course_day")),
            "checkpoint": parse_iso_date(col("checkpoint_day")),
        }
    ).select("config_id", *_SPAN_COLUMNS, validation_error.alias("fault"))
    is_well_formed = col("fault").isNull()
    split_sizes = _compute_split_sizes(
        parsed.where(is_well_formed).select(*_SPAN_COLUMNS).distinct(), daily
    )
    n_train = col("n_train")
    n_test = col("n_test")
    validation_status = (
        when(~is_well_formed, col("fault"))
        .when((n_train == 0) | (n_test == 0), "empty_split")
        .when(
            col("train_churned").isin(0, n_train) | col("test_churned").isin(0, n_test),
            "one_class",
        )
        .otherwise(OK)
    )
    return (
        parsed.join(split_sizes, list(_SPAN_COLUMNS), "left")
        .fillna(0, ["n_train", "n_test"])
        .select(
            "config_id",
            validation_status.alias("verdict"),
            when(is_well_formed, n_train).alias("n_train"),
            when(is_well_formed, n_test).alias("n_test"),
        )
    )


def _compute_split_sizes(date_ranges: DataFrame, daily: DataFrame) -> DataFrame:
    """Count the total and churned rows in each train and test set without building features.

    Labels are forward-looking, so a later start date does not change them. It only excludes rows whose last active
    day precedes it. A single aggregation by last active day can therefore be reused for every configuration.
    """
    counts = (
        count_rows_by_recency(daily)
        .groupBy("last_active_day", "day")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            sum_if(col(TARGET) == 1, "n_rows").alias("n_churned"),
        )
    )
    is_train = col("day") < col("checkpoint")
    is_test = col("day") == col("checkpoint")
    return (
        date_ranges.withColumn("last_active_day", explode(observed_days(daily)))
        .where(col("last_active_day").between(col("start"), col("checkpoint")))
        .join(counts, "last_active_day")
        .groupBy(*_SPAN_COLUMNS)
        .agg(
            sum_if(is_train, "n_rows").alias("n_train"),
            sum_if(is_test, "n_rows").alias("n_test"),
            sum_if(is_train, "n_churned").alias("train_churned"),
            sum_if(is_test, "n_churned").alias("test_churned"),
        )
    )
