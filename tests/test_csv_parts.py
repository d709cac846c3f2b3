"""Tests that splitting a large CSV file across tasks yields the same rows as an unsplit read. All data is synthetic."""

import bz2
import csv
import gzip
import io
import random

import pytest
from pyspark.errors import PythonException
from pyspark.sql import SparkSession
from pyspark.sql.functions import spark_partition_id

from lapsewatch.sources.csv_exports import read_fields
from lapsewatch.sources.csv_inspection import inspect_files

BLOCK_BYTES = 500
SPLIT_CSV_SETTINGS = {
    "spark.lapsewatch.wholeCsvBytes": "100",
    "spark.sql.files.maxPartitionBytes": str(BLOCK_BYTES),
}
COLUMN_NAMES = ["id", "reply", "note"]
ANSWERS = [
    "42",
    'say "hi",\n"twice"',
    "\n1,a,b\n",
    "two\r\nlines",
    "\n\n",
    '"\n"',
    "ends in \\",
    "Привет\né 🙂",
]


def csv_bytes(rows, line_end="\n", encoding="utf-8"):
    buffer = io.StringIO(newline="")
    csv.writer(buffer, lineterminator=line_end).writerows(rows)
    return buffer.getvalue().encode(encoding)


def make_answer_rows(n_rows):
    return [(str(i), ANSWERS[i % 8], ANSWERS[i % 7]) for i in range(n_rows)]


def read_csv_fields(spark, path):
    return read_fields(
        spark, inspect_files(spark, str(path), COLUMN_NAMES), COLUMN_NAMES
    )


def collect_sorted_rows(df, columns=COLUMN_NAMES):
    return sorted(map(tuple, df.select(columns).collect()), key=repr)


@pytest.mark.parametrize(
    ("line_end", "encoding"), [("\n", "utf-8"), ("\r\n", "utf-8-sig")]
)
def test_partition_size_does_not_grow_with_file_size(
    spark, tmp_path, with_settings, line_end, encoding
):
    with_settings(SPLIT_CSV_SETTINGS)
    for n_rows in (60, 240):
        path = tmp_path / f"{n_rows}.csv"
        path.write_bytes(
            csv_bytes(
                [COLUMN_NAMES, *make_answer_rows(n_rows)], line_end, encoding
            ).removesuffix(line_end.encode())
        )
        df = read_csv_fields(spark, path)
        assert collect_sorted_rows(df) == sorted(make_answer_rows(n_rows), key=repr)
        assert (
            max(n for _, n in df.groupBy(spark_partition_id()).count().collect()) < 25
        )


@pytest.mark.parametrize("batch_lines", ["2", "10000"])
def test_preserves_records_spanning_multiple_blocks(
    spark, tmp_path, with_settings, batch_lines
):
    with_settings(
        SPLIT_CSV_SETTINGS
        | {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_lines}
    )
    plain_text, text_with_quotes = (
        "".join(f"{i},{value},b\n" for i in range(150)) for value in ("a", '"a"')
    )
    rows = [
        *make_answer_rows(9),
        ("a", plain_text, text_with_quotes),
        ("b", "x" * 1200, f"\n{'y' * 1200}\nz"),
        *make_answer_rows(9),
    ]
    (tmp_path / "log.csv").write_bytes(csv_bytes([COLUMN_NAMES, *rows]))
    df = read_csv_fields(spark, tmp_path)
    assert collect_sorted_rows(df) == sorted(rows, key=repr)
    assert df.rdd.getNumPartitions() > 1


@pytest.mark.parametrize(
    ("line_end", "other_break"), [(b"\n", b"\r"), (b"\r\n", b"\n"), (b"\r\n", b"\r")]
)
def test_split_read_matches_unsplit_read_for_irregular_records(
    spark, tmp_path, with_settings, line_end, other_break
):
    values = [
        b"",
        b'5" disk',
        b' "b',
        b'""',
        b'"\n"',
        b'",\n""\n,"',
        b'"c\r\n" ',
        b'"\xff\n\xfe"',
        b"\xef\xbb\xbf",
    ]
    values += [b"d%be" % other_break, b'f%b"g"' % other_break, b'"h"%b' % other_break]
    rng = random.Random(0)
    records = (b",".join(rng.choices(values, k=rng.randint(0, 4))) for _ in range(1500))
    (tmp_path / "log.csv").write_bytes(
        line_end.join([b"id,reply,note", *records, b"no,line,end"])
    )
    unsplit_rows = collect_sorted_rows(read_csv_fields(spark, tmp_path))
    with_settings(SPLIT_CSV_SETTINGS)
    df = read_csv_fields(spark, tmp_path)
    assert collect_sorted_rows(df) == unsplit_rows
    assert df.rdd.getNumPartitions() > 10


def test_does_not_split_file_with_ambiguous_record_boundaries(
    spark, tmp_path, with_settings
):
    (tmp_path / "mixed.csv").write_bytes(
        csv_bytes([COLUMN_NAMES], "\r\n") + csv_bytes(make_answer_rows(60))
    )
    (tmp_path / "sound.csv").write_bytes(
        csv_bytes([COLUMN_NAMES, *make_answer_rows(60)], "\r\n")
    )
    unsplit_rows = collect_sorted_rows(
        read_csv_fields(spark, tmp_path), [*COLUMN_NAMES, "source_file"]
    )
    with_settings(SPLIT_CSV_SETTINGS)
    df = read_csv_fields(spark, tmp_path)
    assert collect_sorted_rows(df, [*COLUMN_NAMES, "source_file"]) == unsplit_rows
    assert [
        path.rpartition("/")[2] for path in df.inputFiles() if str(tmp_path) in path
    ] == ["mixed.csv"]


def test_split_read_preserves_source_file_and_header_mapping(
    spark, tmp_path, with_settings
):
    table = [COLUMN_NAMES, *make_answer_rows(60)]
    file_contents = {
        "a [copy] 100%+.csv": csv_bytes(table),
        "no quotes.csv": csv_bytes([COLUMN_NAMES, *[("1", "a", "b")] * 300]),
        "reversed.csv": csv_bytes(
            [['an "odd",\nname', *row[::-1]] for row in table], "\r\n"
        ),
        "late_header.csv": b"\n" * 1200 + csv_bytes(table),
        "returns.csv": csv_bytes(table, "\r"),
        "small.csv": csv_bytes(table[:2]),
        "packed.csv.gz": gzip.compress(
            csv_bytes([COLUMN_NAMES, *make_answer_rows(400)])
        ),
        "packed.csv.bz2": bz2.compress(
            csv_bytes([COLUMN_NAMES, *make_answer_rows(400)])
        ),
    }
    for name, content in file_contents.items():
        (tmp_path / name).write_bytes(content)
    unsplit_rows = collect_sorted_rows(
        read_csv_fields(spark, tmp_path), [*COLUMN_NAMES, "source_file"]
    )
    assert {row[-1].rpartition("/")[2] for row in unsplit_rows} == file_contents.keys()
    with_settings(SPLIT_CSV_SETTINGS)
    df = read_csv_fields(spark, f"file://{tmp_path}")
    assert collect_sorted_rows(df, [*COLUMN_NAMES, "source_file"]) == unsplit_rows
    directly_read_files = {
        path.rpartition("/")[2] for path in df.inputFiles() if str(tmp_path) in path
    }
    assert directly_read_files == {
        "late_header.csv",
        "returns.csv",
        "small.csv",
        "packed.csv.gz",
    }


def test_split_read_uses_inspected_blocks_and_preserves_session_config(
    spark, tmp_path, with_settings
):
    with_settings(SPLIT_CSV_SETTINGS)
    (tmp_path / "log.csv").write_bytes(
        csv_bytes([COLUMN_NAMES, *make_answer_rows(100)])
    )
    files = inspect_files(spark, str(tmp_path), COLUMN_NAMES)
    with_settings({"spark.sql.files.maxPartitionBytes": "333"})
    original_conf = spark.conf.getAll
    df = read_fields(spark, files, COLUMN_NAMES)
    assert (spark.conf.getAll, SparkSession.active().conf.getAll) == (
        original_conf,
        original_conf,
    )
    assert collect_sorted_rows(df) == sorted(make_answer_rows(100), key=repr)
    assert df.rdd.getNumPartitions() > 1


def test_rejects_file_that_grows_after_inspection(spark, tmp_path, with_settings):
    with_settings(SPLIT_CSV_SETTINGS)
    (tmp_path / "log.csv").write_bytes(csv_bytes([COLUMN_NAMES, *make_answer_rows(60)]))
    files = inspect_files(spark, str(tmp_path), COLUMN_NAMES)
    (tmp_path / "log.csv").write_bytes(csv_bytes([COLUMN_NAMES, *make_answer_rows(61)]))
    with pytest.raises(PythonException, match="log.csv no longer has the size"):
        read_fields(spark, files, COLUMN_NAMES)
