"""Build the feature table from raw CSV exports or a stored panel.

`multiline=False` makes large submission files splittable, but requires that they contain no quoted line breaks.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.operators.activity import Admins, clean_activity, daily_counts
from lapsewatch.operators.features import churn_features
from lapsewatch.operators.panel import compute_panel_features
from lapsewatch.sources.csv_exports import (
    Paths,
    read_course_structure,
    read_submissions,
)
from lapsewatch.sources.scratch import materialize, write_table


def activity_from_exports(
    spark: SparkSession,
    submissions_path: Paths,
    course_structure_path: Paths,
    first_course_day: date,
    admins: Admins,
    multiline: bool = True,
) -> DataFrame:
    """Read the submission and course structure exports and return the cleaned activity."""
    submissions = read_submissions(spark, submissions_path, multiline)
    return clean_activity(
        submissions,
        read_course_structure(spark, course_structure_path),
        first_course_day,
        admins,
    )


def features_from_exports(
    spark: SparkSession,
    submissions_path: Paths,
    course_structure_path: Paths,
    first_course_day: date,
    admins: Admins,
    multiline: bool = True,
) -> DataFrame:
    """Compute features from the exports. Daily counts are materialized so the CSV is parsed only once."""
    steps = read_course_structure(spark, course_structure_path)
    activity = clean_activity(
        read_submissions(spark, submissions_path, multiline),
        steps,
        first_course_day,
        admins,
    )
    return churn_features(materialize(daily_counts(activity, steps)))


def build_feature_table(
    spark: SparkSession,
    submissions_path: Paths,
    course_structure_path: Paths,
    first_course_day: date,
    admins: Admins,
    output_path: str,
    multiline: bool = True,
) -> DataFrame:
    """Compute features from the exports, write them to a new Parquet table, and return it."""
    paths = submissions_path, course_structure_path
    return write_table(
        features_from_exports(spark, *paths, first_course_day, admins, multiline),
        output_path,
    )


def features_from_panel(spark: SparkSession, panel_path: str) -> DataFrame:
    """Compute sums, features and the label from a Parquet panel whose `day` is a date or a yyyy-MM-dd string."""
    return compute_panel_features(spark.read.parquet(panel_path))
