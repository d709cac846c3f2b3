"""Date expressions. Dates are always in UTC, regardless of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    date_sub,
    floor,
    lit,
    raise_error,
    weekday,
    when,
)

SECONDS_PER_DAY = 86_400
EPOCH = date(1970, 1, 1)


def day_start_epoch_seconds(day: date) -> int:
    """Return the start of a UTC day in epoch seconds."""
    return (day - EPOCH).days * SECONDS_PER_DAY


def is_on_or_after(epoch_seconds: Column, start_date: date) -> Column:
    """Check whether a timestamp is on or after `start_date`. Compares raw seconds for Parquet predicate pushdown."""
    return epoch_seconds >= day_start_epoch_seconds(start_date)


def validate_epoch_seconds(epoch_seconds: Column) -> Column:
    """Return the timestamp unchanged, or fail the job if it is past year 9999 (most likely in milliseconds)."""
    error_message = concat(
        lit("This is no time in epoch seconds: "), epoch_seconds.cast("string")
    )
    exceeds_max_date = (
        epoch_seconds >= day_start_epoch_seconds(date.max) + SECONDS_PER_DAY
    )
    return when(exceeds_max_date, raise_error(error_message)).otherwise(epoch_seconds)


def to_utc_date(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date after checking them with `validate_epoch_seconds`."""
    return date_from_unix_date(
        floor(validate_epoch_seconds(epoch_seconds) / SECONDS_PER_DAY).try_cast("int")
    )


def week_start(day: Column) -> Column:
    """Truncate a date to the Monday of its week."""
    return date_sub(day, weekday(day))


def parse_iso_date(text: Column) -> Column:
    """Parse a strict yyyy-MM-dd date, returning null for invalid dates and other formats."""
    return when(text.rlike(r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"), text.try_cast("date"))
