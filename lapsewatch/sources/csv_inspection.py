"""Validate CSV files on the executors before their rows are parsed.

Spark's parser treats an unclosed quote as the start of one long value and silently drops all later rows. This
validation detects such files and reads every file's header in the same pass. It does not return any records.
"""

import codecs
import csv
import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import closing
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col

from lapsewatch.sources.files import Location

Paths = str | Sequence[str]

# Quote state at the end of a line: between records, inside a quoted value, or malformed (text after a closing quote).
_QUOTE_STATES = _OUTSIDE, _INSIDE, _BROKEN = range(3)
_QUOTED_TEXT = r'"(?:[^"]++|"")*+'
_FIELD = rf'(?:{_QUOTED_TEXT}" *+|(?!")[^,\r\n]*+)'

_FIRST_RECORD = re.compile(
    rf"[\r\n]*+({_FIELD}(?:,{_FIELD})*+)(\r\n|\n|\r(?=.))", re.DOTALL
)
_GLOB_CHARACTER = re.compile(r"[][{}*?\\]")


class CsvLayout(NamedTuple):
    names: tuple[str, ...]
    line_end: str


class FileBlocks(NamedTuple):
    """The start offsets of a file's blocks, in bytes; `starts.stop` is the file size.

    `continued` maps each block that starts inside a quoted value to the block where that record starts.
    """

    uri: str
    starts: range
    continued: dict[int, int]


class CsvFile(NamedTuple):
    """The inspection result for one file: its layout and its validation error, if any.

    `starts` holds the byte offsets of the splits used during inspection, up to the file size.
    """

    path: str
    layout: CsvLayout | None
    fault: str | None
    starts: range = range(0)


def list_files(spark: SparkSession, paths: Paths) -> list[str]:
    return sorted(
        map(_normalise_uri, spark.read.text(_to_reader_paths(paths)).inputFiles())
    )


def escape_glob_paths(paths: Sequence[str]) -> list[str]:
    """Escape glob characters so that Spark readers treat the file paths literally."""
    return [_GLOB_CHARACTER.sub(r"\\\g<0>", path) for path in paths]


def inspect_files(
    spark: SparkSession,
    paths: Paths,
    required_columns: Sequence[str],
    multiline: bool = True,
) -> list[CsvFile]:
    """Validate the quoting and header of every file in `paths`. A quote inside an unquoted value is valid text.

    If `multiline` is false, a quote must be closed on the line where it opens.
    """
    lines_df = spark.read.text(_to_reader_paths(paths), lineSep="\n")
    first_lines = {}
    quote_states = {}
    block_starts = defaultdict(lambda: range(0))
    for split in sorted(_summarise_splits(lines_df, multiline).collect()):
        path = _normalise_uri(split.uri)
        first_lines.setdefault(path, split.first_line or "")
        quote_states[path] = split.end_states[quote_states.get(path, _OUTSIDE)]
        if split.first_line.strip("\r"):
            block_starts[path] = range(0, split.file_bytes, split.n_bytes)

    def validate_file(path: str) -> CsvFile:
        if quote_states.get(path, _OUTSIDE) != _OUTSIDE:
            return CsvFile(
                path,
                None,
                f"has a quote that is never closed{'' if multiline else ' on its line'}",
            )
        if path not in quote_states or not (
            layout := _parse_layout(first_lines[path])
            or _parse_layout(_read_file_head(spark, path))
        ):
            return CsvFile(path, None, "has no header")
        missing = ", ".join(
            name for name in required_columns if name not in layout.names
        )
        return CsvFile(
            path,
            layout,
            f"lacks required columns: {missing}" if missing else None,
            block_starts[path],
        )

    return [
        validate_file(path)
        for path in sorted(map(_normalise_uri, lines_df.inputFiles()))
    ]


def find_blocks(lines_df: DataFrame, files: Sequence[CsvFile]) -> dict[str, FileBlocks]:
    """Return the blocks of each file whose quotes are all closed in `lines_df`, keyed by path.

    `lines_df` must use the same splits as the inspection of `files`.
    """
    splits_by_path = defaultdict(list)
    for split in sorted(_summarise_splits(lines_df, multiline=True).collect()):
        splits_by_path[_normalise_uri(split.uri)].append(split)
    return {
        file.path: blocks
        for file in files
        if (blocks := _blocks_from_splits(file.starts, splits_by_path[file.path]))
    }


def with_block_metadata(lines_df: DataFrame) -> DataFrame:
    """Return the lines of a text scan as binary, with their file and block metadata."""
    return lines_df.select(
        col("_metadata.file_path").alias("uri"),
        col("_metadata.file_block_start").alias("start"),
        col("_metadata.file_block_length").alias("n_bytes"),
        col("_metadata.file_size").alias("file_bytes"),
        col("value").cast("binary").alias("line"),
    )


def make_block_joiner(
    line_sep: bytes = b"\n",
) -> Callable[[pa.RecordBatch], Iterator[tuple]]:
    """Return a function that concatenates the lines in a `with_block_metadata` batch into one row per block."""

    def join_block_lines(batch: pa.RecordBatch) -> Iterator[tuple]:
        group_keys = batch.schema.names[:-1]
        blocks = (
            pa.table(batch)
            .group_by(group_keys, use_threads=False)
            .aggregate([("line", "list")])
        )
        columns = *blocks.select(group_keys).columns, pc.binary_join(
            blocks["line_list"], line_sep
        )
        return zip(*(column.to_pylist() for column in columns))

    return join_block_lines


def make_record_end_finder() -> Callable[[bytes], int | None]:
    """Return a function that finds the end offset of the current record, or None if it continues past the input.

    The input must be complete lines that start inside a quoted value.
    """
    _, closed_or_literal = _quote_patterns(multiline=True)
    record_tail_pattern = re.compile(
        rf'(?:{closed_or_literal}[^"\n]*+)++(?![^\n])'.encode()
    )

    def find_record_end(text: bytes) -> int | None:
        match = record_tail_pattern.match(b'"' + text)
        return match.end() - 1 if match else None

    return find_record_end


def _blocks_from_splits(
    block_starts: range, splits: Sequence[Row]
) -> FileBlocks | None:
    """Build one file's blocks from its split summaries. A split without quotes may have no summary."""
    summaries = {split.start: split for split in splits}
    state = _OUTSIDE
    record_start = 0
    continuations = {}
    for start in block_starts:
        if state == _INSIDE:
            continuations[start] = record_start
        if split := summaries.get(start):
            if state == _OUTSIDE or split.ends_record:
                record_start = start
            state = split.end_states[state]
    return (
        FileBlocks(splits[0].uri, block_starts, continuations)
        if state == _OUTSIDE
        else None
    )


def _summarise_splits(lines_df: DataFrame, multiline: bool) -> DataFrame:
    """Summarise each file split: the file's first line, if present, and the final quote state for each initial state.

    `ends_record` is true if a record ends in the split, assuming the split starts inside a quoted value. Each task
    holds one batch of lines in memory at a time, and there is no shuffle.
    """
    scan_quotes = _make_quote_scanner(multiline)
    max_header_length = csv.field_size_limit()
    join_block_lines = make_block_joiner()
    find_record_end = make_record_end_finder()

    def summarise_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summaries = {}
        for batch in batches:
            for uri, start, n_bytes, file_bytes, text in join_block_lines(batch):
                if (uri, start) not in summaries:
                    header = (
                        ""
                        if start
                        else text.partition(b"\n")[0].decode(errors="replace")[
                            :max_header_length
                        ]
                    )
                    metadata = {
                        "uri": uri,
                        "start": start,
                        "n_bytes": n_bytes,
                        "file_bytes": file_bytes,
                    }
                    summaries[uri, start] = metadata | {
                        "first_line": header,
                        "end_states": _QUOTE_STATES,
                        "ends_record": False,
                    }
                summary = summaries[uri, start]
                summary["end_states"] = [
                    scan_quotes(state, text) for state in summary["end_states"]
                ]
                summary["ends_record"] = (
                    summary["ends_record"] or find_record_end(text) is not None
                )
        if summaries:
            yield pa.RecordBatch.from_pylist(list(summaries.values()))

    line = col("value")
    start = col("_metadata.file_block_start")
    return with_block_metadata(
        lines_df.where(line.contains('"') | ((start == 0) & ~line.isin("", "\r")))
    ).mapInArrow(
        summarise_partition,
        "uri string, start bigint, n_bytes bigint, file_bytes bigint, "
        "first_line string, end_states array<bigint>, ends_record boolean",
    )


def _quote_patterns(multiline: bool) -> tuple[str, str]:
    """Return two regexes: one for an unclosed quoted value, and one for a closed value or a literal quote."""
    non_quote_text = '[^"]*+' if multiline else r'[^"\n]*+'
    open_value = f'"{non_quote_text}(?:""{non_quote_text})*+'
    literal_quote = r'(?<=[^,\r\n])"'
    closed_value = rf'{open_value}" *+(?![^,\r\n])'
    return open_value, f"(?:{literal_quote}|{closed_value})"


def _make_quote_scanner(multiline: bool) -> Callable[[int, bytes], int]:
    """Return a function that advances the quote state over a chunk of complete lines."""
    open_value, closed_or_literal = _quote_patterns(multiline)
    valid_pattern = re.compile(
        f'[^"]*+(?:{closed_or_literal}[^"]*+)*+({open_value})?'.encode()
    )

    def scan_quotes(state: int, text: bytes) -> int:
        match = state != _BROKEN and valid_pattern.fullmatch(
            b'"' + text if state == _INSIDE else text
        )
        if match and match[1] is None:
            return _OUTSIDE
        return _INSIDE if match and multiline else _BROKEN

    return scan_quotes


def _normalise_uri(uri: str) -> str:
    """Normalise and decode a URI. Spark reports URIs without a host with either one slash or three."""
    return unquote(uri.replace(":///", ":/", 1))


def _to_reader_paths(paths: Paths) -> str | list[str]:
    return paths if isinstance(paths, str) else list(paths)


def _parse_layout(file_head: str) -> CsvLayout | None:
    header = _FIRST_RECORD.match(file_head + "\n")
    return header and CsvLayout(tuple(next(csv.reader([header[1]]))), header[2])


def _read_file_head(spark: SparkSession, path: str) -> str:
    """Read enough of a file to cover its header, for the rare case of column names that contain line breaks."""
    text = ""
    with closing(Location(spark, path).chunks()) as chunks:
        for chunk in codecs.iterdecode(chunks, "utf-8-sig", errors="replace"):
            text += chunk
            if _FIRST_RECORD.match(text) or len(text) > csv.field_size_limit():
                break
    return text
