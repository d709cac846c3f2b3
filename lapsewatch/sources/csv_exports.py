"""Read the platform's CSV exports, resolving each file's columns from its own header.

Spark applies one schema by position to all files in a scan, and would silently misread a file with a different
column order. Files are therefore inspected first and grouped by layout, with one scan per layout.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    inline,
    left,
    length,
    lit,
    lower,
    nullif,
    raise_error,
    regexp_extract,
    replace,
    struct,
    trim,
    url_decode,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from lapsewatch.functions.numbers import nan_to_null, round2
from lapsewatch.sources.csv_inspection import (
    CsvFile,
    CsvLayout,
    Paths,
    inspect_files,
    escape_glob_paths,
)
from lapsewatch.sources.csv_parts import compute_part_sizes, write_parts
from lapsewatch.sources.schemas import (
    GRADEBOOK_COLUMNS,
    STEP_COLUMNS,
    SUBMISSION_COLUMNS,
)
from lapsewatch.sources.scratch import scratch_folder

# Lowercase tokens that spreadsheets and dataframe libraries use for missing numeric values.
NUMERIC_NULL_TOKENS = ("", "nan", "na", "n/a", "#n/a", "<na>", "null", "none")


class ExportError(ValueError):
    """Raised when an export cannot be read as the expected table."""


def read_submissions(
    spark: SparkSession, paths: Paths, multiline: bool = True
) -> DataFrame:
    """Read the submission log as one typed row per exported row, including duplicates."""
    return read_export(spark, paths, SUBMISSION_COLUMNS, multiline)


def read_course_structure(
    spark: SparkSession, paths: Paths, multiline: bool = True
) -> DataFrame:
    """Read the course steps and their point values."""
    return read_export(spark, paths, STEP_COLUMNS, multiline)


def read_gradebook(
    spark: SparkSession, paths: Paths, multiline: bool = True
) -> DataFrame:
    """Read the gradebook, preserving names verbatim and rounding total points to two decimal places."""
    return read_export(spark, paths, GRADEBOOK_COLUMNS, multiline).withColumn(
        "total", round2(col("total"))
    )


def read_export(
    spark: SparkSession,
    paths: Paths,
    columns: Mapping[str, str],
    multiline: bool = True,
) -> DataFrame:
    """Read `columns` (name to bigint, double, timestamp or string) from UTF-8 CSV files, directories or globs.

    Empty strings and NaN become null. A missing column or an unclosed quote raises `ExportError` immediately; a
    malformed numeric field fails the job that reads it.

    Quoted line breaks make a file unsplittable, so large files are first copied to scratch space in parts that can be
    read in parallel. Pass `multiline=False` for exports without quoted line breaks to split every file in place.
    """
    files = inspect_files(spark, paths, list(columns), multiline)
    if not files:
        raise ExportError(f"No CSV files in {paths}")
    for file in files:
        if file.fault:
            raise ExportError(f"{file.path} {file.fault}")
    return typed(read_fields(spark, files, list(columns), multiline), columns)


def read_fields(
    spark: SparkSession,
    files: Sequence[CsvFile],
    names: Sequence[str],
    multiline: bool = True,
) -> DataFrame:
    """Read the named columns from valid files as strings, adding each row's `source_file`."""
    file_groups = defaultdict(list)
    for file, part_size in zip(files, compute_part_sizes(spark, files)):
        file_groups[file.layout, part_size if multiline else None].append(file)
    scans = []
    for (layout, part_size), group in file_groups.items():
        unsplit_paths = {file.path for file in group}
        if part_size and (
            split_paths := write_parts(
                spark, group, folder := f"{scratch_folder(spark)}/parts"
            )
        ):
            scans.append(_scan_parts(spark, folder, split_paths, layout, names))
            unsplit_paths -= set(split_paths)
        if unsplit_paths:
            scans.append(
                _scan(
                    spark,
                    escape_glob_paths(sorted(unsplit_paths)),
                    layout,
                    names,
                    multiline,
                )
            )
    return reduce(DataFrame.unionByName, scans)


def typed(raw_df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Cast string fields to the types in `columns`, once per row regardless of downstream filters."""
    row = struct(
        [
            _cast_field(col(name), name, dtype).alias(name)
            for name, dtype in columns.items()
        ]
    )
    # Spark inlines a plain projection's casts into every downstream filter; using a generator prevents that.
    return raw_df.select(inline(array(row)))


def is_malformed(text: Column, dtype: str) -> Column:
    """Check whether a field is neither a valid `dtype` value nor a null token."""
    return (
        lit(False)
        if dtype == "string"
        else _try_parse(text, dtype).isNull() & _has_value(text)
    )


def _scan(
    spark: SparkSession,
    paths: list[str],
    layout: CsvLayout,
    names: Sequence[str],
    multiline: bool,
) -> DataFrame:
    # Disambiguate empty or duplicate column names by appending their index.
    schema, seen_names = StructType(), {""}
    for index, name in enumerate(layout.names):
        schema.add(
            StructField(
                f"{name} #{index}" if name.lower() in seen_names else name, StringType()
            )
        )
        seen_names.add(name.lower())
    # Set lineSep explicitly, because auto-detection also rewrites line endings inside quoted values.
    line_options = {"multiLine": True, "lineSep": layout.line_end} if multiline else {}
    raw_df = spark.read.options(
        escape='"', recursiveFileLookup=True, **line_options
    ).csv(paths, schema, header=True)
    uri = raw_df.metadataColumn("_metadata")["file_path"]
    raw_df = raw_df.select("*", url_decode(replace(uri, lit("+"), lit("%2B"))))
    positional_df = raw_df.toDF(*map(str, range(len(layout.names))), "source_file")
    return positional_df.select(
        *(col(str(layout.names.index(name))).alias(name) for name in names),
        "source_file",
    )


def _scan_parts(
    spark: SparkSession,
    folder: str,
    paths: list[str],
    layout: CsvLayout,
    names: Sequence[str],
) -> DataFrame:
    raw_df = _scan(spark, escape_glob_paths([folder]), layout, names, multiline=True)
    file_no = regexp_extract("source_file", r"/file_no=(\d+)/[^/]+$", 1).cast("int")
    return raw_df.withColumn("source_file", lit(paths)[file_no])


def _cast_field(text: Column, name: str, dtype: str) -> Column:
    if dtype == "string":
        return nullif(text, lit(""))
    parse_error = raise_error(
        concat(lit(f"Column {name} holds a value that is no {dtype}: "), text)
    )
    value = coalesce(_try_parse(text, dtype), when(_has_value(text), parse_error))
    return nan_to_null(value) if dtype == "double" else value


def _has_value(text: Column) -> Column:
    return ~lower(trim(text)).isin(*NUMERIC_NULL_TOKENS)


def _try_parse(text: Column, dtype: str) -> Column:
    if dtype == "timestamp":
        # Parse timestamps without a time zone as UTC rather than in the session time zone.
        utc_suffix = (
            when(~text.contains(":"), "T00:00:00Z")
            .when(text.rlike(r"[ T][0-9:.]+\z"), "Z")
            .otherwise("")
        )
        return concat(text, utc_suffix).try_cast(dtype)
    return _parse_bigint(text) if dtype == "bigint" else text.try_cast(dtype)


def _parse_bigint(text: Column) -> Column:
    """Parse a 64-bit integer, including forms like 17.0 or 1.7e1, without a lossy cast to double."""
    integer_text = when(~text.contains("."), text).when(
        text.endswith(".0"), left(text, length(text) - 2)
    )
    decimal = text.try_cast("decimal(38, 18)")
    return coalesce(
        integer_text.try_cast("bigint"),
        when(decimal % 1 == 0, decimal.try_cast("bigint")),
    )
