"""Arithmetic that gives the same result with ANSI mode on or off."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, nanvl, rint, try_divide, when


def round2(value: Column) -> Column:
    """Round to two decimals in double arithmetic: multiply by 100, round half to even, divide by 100.

    `F.round` and `F.bround` use the decimal representation instead, and differ on values such as 1/8 and 23/40.
    """
    return rint(value * 100) / 100


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null, since Spark treats NaN as equal to itself and greater than every number."""
    return nanvl(value, lit(None).cast("double"))


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < float("inf"), value)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide `numerator` by `denominator`, returning null on division by zero."""
    return try_divide(numerator, denominator)


def sum_if(condition: Column, count_col: str) -> Column:
    """Sum `count_col` over the rows matching `condition`, returning 0 if none match."""
    return coalesce(F.sum(when(condition, col(count_col))), lit(0))
