"""Tests that CSV exports are read losslessly, with columns resolved by header name. All names and answers are synthetic."""

import csv
import gzip
import io
import random

import pytest
from pyspark.errors import SparkRuntimeException

from lapsewatch.plans.ingest import import_submissions
from lapsewatch.sources.csv_exports import (
    ExportError,
    read_course_structure,
    read_gradebook,
    read_submissions,
)
from lapsewatch.sources.csv_inspection import inspect_files
from lapsewatch.sources.files import Location
from lapsewatch.sources.schemas import SUBMISSION_COLUMNS
from tests.support import collect_sorted_tuples

EDGE_CASE_TEXTS = [
    " padded ",
    'say "hi", twice',
    '"',
    "ends in \\",
    '\\"',
    "two\nlines",
    "two\r\nlines",
    "bare\rreturn",
    "# no comment",
    "NA",
    "Привет é 🙂",
    "long " * 20_000,
]


def write_csv(path, rows, line_end="\n", encoding="utf-8"):
    with open(path, "w", newline="", encoding=encoding) as file:
        csv.writer(
            file, lineterminator=line_end, quoting=csv.QUOTE_NONNUMERIC
        ).writerows(rows)
    return str(path)


def test_resolves_columns_from_each_file_header(spark, tmp_path):
    header = [*SUBMISSION_COLUMNS, "reply"]
    rows = [
        (2**63 - 1 - i, 5, 2**53 + 1, 17, " Correct ", 0.1, text)
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    float_formatted_rows = [
        [f"{value}.0" if isinstance(value, int) else value for value in row]
        for row in rows
    ]
    exports_dir = tmp_path / "exports"
    exports_dir.mkdir()
    write_csv(exports_dir / "plain.csv", [header, *rows])
    write_csv(
        exports_dir / "other [copy] 100%.csv",
        [row[::-1] for row in [header, *float_formatted_rows]],
        "\r\n",
    )
    imported_df = import_submissions(spark, str(exports_dir), str(tmp_path / "typed"))
    assert dict(imported_df.dtypes) == SUBMISSION_COLUMNS
    assert collect_sorted_tuples(imported_df) == sorted(row[:-1] for row in rows * 2)


@pytest.mark.parametrize(
    ("line_end", "encoding"), [("\n", "utf-8"), ("\r\n", "utf-8-sig"), ("\r", "utf-8")]
)
def test_preserves_special_characters_in_names(spark, tmp_path, line_end, encoding):
    rows = [
        (text, "extra", "extra", "extra", 1.0, user_id, text)
        for user_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    header = [
        "first_name",
        'an "odd",\nheader.',
        "",
        "Total",
        "total",
        "user_id",
        "last_name",
    ]
    path = write_csv(tmp_path / "gradebook.csv", [header, *rows], line_end, encoding)
    assert collect_sorted_tuples(read_gradebook(spark, path)) == [
        (user_id, text, text, 1.0) for user_id, text in enumerate(EDGE_CASE_TEXTS)
    ]


def test_rounds_totals_and_reads_missing_values_as_null(spark, tmp_path):
    path = tmp_path / "gradebook.csv"
    path.write_text(
        'user_id,last_name,first_name,total\n1,"",,0.125\n2,a,b,79.999\n3,a,b,NaN\n4,a,b,\n5,a,b,N/A'
    )
    assert collect_sorted_tuples(read_gradebook(spark, str(path))) == [
        (1, None, None, 0.12),
        (2, "a", "b", 80.0),
        *((user_id, "a", "b", None) for user_id in (3, 4, 5)),
    ]


def test_parses_integers_in_decimal_and_scientific_notation(spark, tmp_path):
    path = tmp_path / "steps.csv"
    path.write_text(
        "step_id,step_cost\n-17.0,1\n9007199254740993.00,2\n1.7e1,3\n1e3,4\nnan,5\n"
    )
    assert [
        step_id for step_id, _ in read_course_structure(spark, str(path)).collect()
    ] == [-17, 2**53 + 1, 17, 1000, None]


@pytest.mark.parametrize(
    "line", ["seven,1", "1.5,1", "99999999999999999999,1", "1,much"]
)
def test_invalid_numeric_value_raises(spark, tmp_path, line):
    path = tmp_path / "steps.csv"
    path.write_text(f"step_id,step_cost\n{line}\n")
    with pytest.raises(SparkRuntimeException, match="holds a value that is no"):
        read_course_structure(spark, str(path)).collect()


def test_filters_do_not_duplicate_casts_in_query_plan(spark, tmp_path, capsys):
    steps_df = read_course_structure(
        spark, write_csv(tmp_path / "steps.csv", [["step_id", "step_cost"], [1, 2.0]])
    )

    def count_casts(df):
        df.explain()
        return capsys.readouterr().out.count("try_cast")

    assert (
        count_casts(steps_df.where("step_id BETWEEN 1 AND 9 AND step_cost > 0"))
        == count_casts(steps_df)
        > 0
    )


def test_missing_columns_raise_with_file_name(spark, tmp_path):
    write_csv(tmp_path / "good.csv", [list(SUBMISSION_COLUMNS)])
    write_csv(
        tmp_path / "short.csv",
        [["submission_id", "step_id", "User_Id", "submission_time", "status"]],
    )
    with pytest.raises(
        ExportError, match="short.csv lacks required columns: user_id, score"
    ):
        read_submissions(spark, str(tmp_path))


def test_empty_directory_raises(spark, tmp_path):
    with pytest.raises(ExportError, match="No CSV files"):
        read_submissions(spark, str(tmp_path))


def test_reads_compressed_and_header_only_files(spark, tmp_path):
    (tmp_path / "a.csv.gz").write_bytes(gzip.compress(b"step_cost,step_id\n2.5,1\n"))
    (tmp_path / "b.csv").write_text("step_id,step_cost")
    assert collect_sorted_tuples(
        read_course_structure(spark, f"{tmp_path}/*.csv*")
    ) == [(1, 2.5)]


def test_splits_non_multiline_file_across_partitions(spark, tmp_path, with_settings):
    with_settings({"spark.sql.files.maxPartitionBytes": "2000"})
    rows = [(step_id, 1.0) for step_id in range(1000)]
    steps_df = read_course_structure(
        spark, write_csv(tmp_path / "s.csv", [["step_id", "step_cost"], *rows]), False
    )
    assert steps_df.rdd.getNumPartitions() > 1
    assert collect_sorted_tuples(steps_df) == rows


@pytest.fixture(params=["401", "128m"])
def any_split_size(request, with_settings):
    with_settings({"spark.sql.files.maxPartitionBytes": request.param})


def write_hundred_steps(path, titles):
    records = (f"{step_id},1,{titles.get(step_id, 'ok')}\n" for step_id in range(100))
    path.write_text('step_id,step_cost,size in "\n' + "".join(records))
    return str(path)


@pytest.mark.parametrize(
    ("line_end", "encoding"), [("\n", "utf-8"), ("\r\n", "utf-8-sig")]
)
def test_reads_multiline_values_spanning_multiple_blocks(
    spark, tmp_path, any_split_size, line_end, encoding
):
    header = ["user_id", "last_name", "first_name", "total"]
    # Include values that look like CSV records, one of which spans several blocks.
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        f"{line_end}1,a,b,2.0{line_end}",
        f'7,"x",y,1{line_end}{line_end}' * 90,
    ]
    rows = [(i, texts[i % 13], texts[i % 7], 1.0) for i in range(80)]
    path = write_csv(tmp_path / "gradebook.csv", [header, *rows], line_end, encoding)
    assert collect_sorted_tuples(read_gradebook(spark, path)) == rows


@pytest.mark.parametrize("multiline", [True, False])
@pytest.mark.parametrize("steps", [[10], [10, 90]])
def test_treats_quote_in_unquoted_value_as_literal(
    spark, tmp_path, any_split_size, steps, multiline
):
    path = write_hundred_steps(tmp_path / "steps.csv", dict.fromkeys(steps, '5" disk'))
    assert collect_sorted_tuples(read_course_structure(spark, path, multiline)) == [
        (step_id, 1.0) for step_id in range(100)
    ]


@pytest.mark.parametrize(
    "titles", [{10: '"cut off'}, {99: '"cut ""off""'}, {10: '"cut off', 90: '"whole"'}]
)
def test_unclosed_quote_raises_with_file_name(spark, tmp_path, any_split_size, titles):
    write_hundred_steps(tmp_path / "sound.csv", {})
    write_hundred_steps(tmp_path / "cut.csv", titles)
    with pytest.raises(ExportError, match="cut.csv has a quote that is never closed"):
        read_course_structure(spark, str(tmp_path))


def is_strict_csv(text):
    try:
        return bool(list(csv.reader(io.StringIO(text, newline=""), strict=True)))
    except csv.Error:
        return False


@pytest.mark.parametrize(
    ("split_bytes", "batch_lines"), [("16", "2"), ("128m", "3"), ("128m", "10000")]
)
def test_quote_validation_matches_strict_csv_parser(
    spark, tmp_path, with_settings, split_bytes, batch_lines
):
    with_settings(
        {
            "spark.sql.files.maxPartitionBytes": split_bytes,
            "spark.sql.execution.arrow.maxRecordsPerBatch": batch_lines,
        }
    )
    tokens = ["a", ",", '"', '""', ',"', '",', "\n", "\n", "\r\n"]
    texts = [
        "id\n" + "".join(random.Random(seed).choices(tokens, k=20))
        for seed in range(30)
    ]
    for i, text in enumerate(texts):
        (tmp_path / f"{i:02}.csv").write_bytes(text.encode())
    expected = list(map(is_strict_csv, texts))
    assert 5 <= sum(expected) <= 25
    assert [
        file.fault is None for file in inspect_files(spark, str(tmp_path), ["id"])
    ] == expected


def test_inspection_tolerates_invalid_utf8(spark, tmp_path):
    (tmp_path / "steps.csv").write_bytes(
        b'step_id,step_cost,caf\xe9\n1,2,"\xff\n\xfe"\n'
    )
    assert collect_sorted_tuples(read_course_structure(spark, str(tmp_path))) == [
        (1, 2.0)
    ]


def test_quoted_newline_raises_when_multiline_is_disabled(spark, tmp_path):
    with pytest.raises(ExportError, match="never closed on its line"):
        read_course_structure(
            spark,
            write_hundred_steps(tmp_path / "steps.csv", {10: '"two\nlines"'}),
            multiline=False,
        )


def test_reads_headers_on_executors(spark, tmp_path, monkeypatch):
    monkeypatch.delattr(Location, "chunks")
    assert (
        read_course_structure(
            spark, write_hundred_steps(tmp_path / "steps.csv", {})
        ).count()
        == 100
    )
