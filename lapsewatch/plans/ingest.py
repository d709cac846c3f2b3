"""Ingest submission exports into a typed table and quarantine invalid rows."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lapsewatch.operators.exports import (
    USABLE,
    count_by_validation_status,
    with_validation_status,
)
from lapsewatch.sources.csv_exports import Paths, read_submissions
from lapsewatch.sources.scratch import write_table


def import_submissions(
    spark: SparkSession, csv_paths: Paths, output_path: str
) -> DataFrame:
    """Write CSV exports to a new, typed Parquet table, and return it."""
    return write_table(read_submissions(spark, csv_paths), output_path)


def audit_submissions(
    submissions: DataFrame,
    course_structure: DataFrame,
    first_course_day: date,
    admins: DataFrame,
    quarantine_path: str,
) -> DataFrame:
    """Write invalid rows and their validation status to a new quarantine table. Return counts of all rows by status."""
    validated = with_validation_status(
        submissions, course_structure, first_course_day, admins
    )
    write_table(validated.where(col("verdict") != USABLE), quarantine_path)
    return count_by_validation_status(validated)
