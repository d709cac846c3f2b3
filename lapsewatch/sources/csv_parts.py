"""Split large CSV files into part files that each contain the header and complete records.

Spark reads a multiline CSV file in a single task, but splits files that it reads as text lines. Tracking the quote
state shows which of those blocks start mid-record. Moving their leading lines to the block where that record starts
turns each block into a standalone CSV file that the regular parser can read.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, replace

from lapsewatch.sources.csv_inspection import (
    FileBlocks,
    CsvFile,
    make_block_joiner,
    find_blocks,
    escape_glob_paths,
    with_block_metadata,
    make_record_end_finder,
)
from lapsewatch.sources.literals import create_local_df

WHOLE_FILE_SETTING = "spark.lapsewatch.wholeCsvBytes"
WHOLE_FILE_BYTES = 256 << 20

_CHUNK_SCHEMA = (
    "file_no bigint, block_no bigint, start bigint, batch_no bigint, text binary"
)


def compute_part_sizes(
    spark: SparkSession, files: Sequence[CsvFile]
) -> list[int | None]:
    """Return the part size for each valid file, or None if it is small enough for one task or is not splittable."""
    max_file_bytes = int(spark.conf.get(WHOLE_FILE_SETTING, str(WHOLE_FILE_BYTES)))

    def get_part_size(file: CsvFile) -> int | None:
        is_large = file.starts.stop > max_file_bytes and len(file.starts) > 1
        return file.starts.step if is_large and file.layout.line_end != "\r" else None

    return list(map(get_part_size, files))


def write_parts(
    spark: SparkSession, files: Sequence[CsvFile], output_path: str
) -> list[str]:
    """Split files that share a layout and part size into part files, and return their source paths.

    The parts of the nth returned path are written to `output_path`, under `file_no=n`. A file is skipped if its quotes
    only close when line endings other than the header's are also treated as record separators.
    """
    layout = files[0].layout
    session = _session_with_split_size(spark, files[0].starts.step)
    lines_df = session.read.text(
        escape_glob_paths([file.path for file in files]), lineSep=layout.line_end
    )
    # Spark's parser only ends a record at the header's line ending; other line breaks count as whitespace.
    normalised_line = replace(
        replace("value", lit("\r"), lit(" ")), lit("\n"), lit(" ")
    )
    blocks_by_path = find_blocks(lines_df.withColumn("value", normalised_line), files)
    if not blocks_by_path:
        return []

    lines_df = session.read.text(
        escape_glob_paths(list(blocks_by_path)), lineSep=layout.line_end
    )
    header = ",".join(
        '"' + name.replace('"', '""') + '"' for name in layout.names
    ).encode()
    block_counts = [len(file_blocks.starts) for file_blocks in blocks_by_path.values()]
    header_rows = [
        (file_no, block_no, -1, 0, header)
        for file_no, n in enumerate(block_counts)
        for block_no in range(1, n)
    ]
    partition_id = lit([0, *accumulate(block_counts)])[col("file_no")] + col("block_no")
    (
        _build_chunks(lines_df, list(blocks_by_path.values()), layout.line_end)
        .unionByName(create_local_df(spark, header_rows, _CHUNK_SCHEMA))
        .repartitionById(sum(block_counts), partition_id.cast("int"))
        .sortWithinPartitions("file_no", "start", "batch_no")
        .select("file_no", col("text").cast("string"))
        .write.partitionBy("file_no")
        .text(output_path, compression="lz4", lineSep=layout.line_end)
    )
    return list(blocks_by_path)


def _build_chunks(
    lines_df: DataFrame, files: Sequence[FileBlocks], line_sep: str
) -> DataFrame:
    """Group consecutive lines into chunks, each with its file position and the `block_no` where its records start."""
    files_by_uri = {
        file.uri: (file_no, file.starts, file.continued)
        for file_no, file in enumerate(files)
    }
    separator = line_sep.encode()
    newlines_to_spaces = bytes.maketrans(b"\r\n", b"  ")
    join_block_lines = make_block_joiner(separator)
    find_record_end = make_record_end_finder()

    def split_first_record(text: bytes) -> tuple[bytes, bytes | None]:
        raw_lines = text.split(separator)
        normalised_text = b"\n".join(
            line.translate(newlines_to_spaces) for line in raw_lines
        )
        if (end := find_record_end(normalised_text)) is None:
            return text, None
        n_lines = normalised_text.count(b"\n", 0, end) + 1
        return separator.join(raw_lines[:n_lines]), separator.join(raw_lines[n_lines:])

    def chunk_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligned_blocks = set()
        for batch_no, batch in enumerate(batches):
            chunks = []
            for uri, start, n_bytes, file_bytes, text in join_block_lines(batch):
                file_no, block_starts, continuations = files_by_uri[uri]
                if (file_bytes, n_bytes) != (
                    block_starts.stop,
                    min(block_starts.step, block_starts.stop - start),
                ):
                    raise RuntimeError(
                        f"{uri} no longer has the size and the blocks that were checked"
                    )
                position = {
                    "file_no": file_no,
                    "block_no": block_starts.index(start),
                    "start": start,
                    "batch_no": batch_no,
                }
                if start in continuations and (uri, start) not in aligned_blocks:
                    record_tail, text = split_first_record(text)
                    chunks.append(
                        position
                        | {
                            "block_no": block_starts.index(continuations[start]),
                            "text": record_tail,
                        }
                    )
                    if text is None:
                        continue
                    aligned_blocks.add((uri, start))
                chunks.append(position | {"text": text})
            yield pa.RecordBatch.from_pylist(chunks)

    return with_block_metadata(lines_df).mapInArrow(chunk_partition, _CHUNK_SCHEMA)


def _session_with_split_size(spark: SparkSession, split_bytes: int) -> SparkSession:
    """Return a session configured like `spark` with a fixed split size, regardless of file and executor counts."""
    session = spark.newSession()
    for name, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(name, value)
    session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    session.conf.set("spark.sql.files.openCostInBytes", split_bytes)
    return session
