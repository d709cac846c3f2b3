"""Read and write web pages as WARC archives."""

import gzip
import io
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    make_valid_utf8,
    sha2,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from lapsewatch.llm.staging import store
from lapsewatch.llm.warc_records import (
    Gap,
    Record,
    format_record,
    recover_records,
    sha1_base32,
)
from lapsewatch.llm.words import SLICE_BYTES, SLICE_ROWS, byte_lengths, iter_slices
from lapsewatch.operators.skew import join_skewed
from lapsewatch.sources.files import Location, staging_folder

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_PAGE_URN = "urn:lapsewatch:page:"
_ENTRY_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "start": pa.int64(),
        "stop": pa.int64(),
        "reason": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "date": pa.string(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


@dataclass(frozen=True)
class WarcScan:
    """The result of scanning WARC archives. `entries` holds both the records and the gaps, which have a `reason`.

    Materialize `entries` to use both without scanning twice.
    """

    entries: DataFrame

    @property
    def records(self) -> DataFrame:
        return self.entries.where(col("reason").isNull()).drop("reason")

    @property
    def gaps(self) -> DataFrame:
        """The quarantine log of byte ranges that contained no valid record."""
        return self.entries.where(col("reason").isNotNull()).select(
            "file", "start", "stop", "reason"
        )


def write_warc(
    pages: DataFrame,
    folder: str,
    fetched_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    compress: bool = True,
) -> None:
    """Atomically write a new `folder` of archives, with one record per row of `page_id`, `url` and `html`.

    The payload is the UTF-8 encoded HTML, or empty if it is null. Identical payloads of at least `min_revisit_bytes`
    are deduplicated: the smallest id gets a response record and the others get revisit records that refer to it. A row
    with a null id is always a response, and duplicate rows produce duplicate records. Spaces and control characters
    in a URL are percent-encoded. Other columns are ignored. Each task writes one file, with one gzip member per record
    unless `compress` is false.
    """
    spark = pages.sparkSession
    folder = folder.rstrip("/")
    if Location(spark, folder).exists():
        raise FileExistsError(f"{folder} already exists")
    payload = coalesce(col("html").cast("string"), lit("")).cast("binary")
    df = pages.select(
        col("page_id").cast("long"),
        make_valid_utf8("url").alias("url"),
        payload.alias("payload"),
    )
    df = df.withColumn("content", unhex(sha2("payload", 256)))
    df = df.join(
        _find_revisits(df, min_revisit_bytes), ["page_id", "content"], "left"
    ).drop("content")

    # Spark's text writer copies bytes unchanged and handles task failures. The line separator it appends to
    # each row supplies the last byte of the record.
    last_byte, extension = ("\0", ".warc.gz") if compress else ("\n", ".warc")
    date = f"{(fetched_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    records = df.mapInArrow(partial(_format_pages, date, compress), "record binary")
    with staging_folder(spark, folder.rpartition("/")[0] or ".") as staging:
        staged_path = f"{staging.path}/archives"
        records.select(col("record").cast("string")).write.text(
            staged_path, compression="none", lineSep=last_byte
        )
        for name in Location(spark, staged_path).names():
            if name.startswith("part-"):
                staging.hand_over(
                    f"archives/{name}",
                    f"{staged_path}/{name.removesuffix('.txt')}{extension}",
                )
        staging.hand_over("archives", folder)


def read_warc(
    spark: SparkSession,
    path: str,
    with_payloads: bool = True,
    max_record_bytes: int = 256 << 20,
    max_loaded_bytes: int = 64 << 20,
) -> WarcScan:
    """Read WARC archives from a file, folder or glob. Corrupt data is reported as a gap and never fails the job.

    The payload is the body for HTTP records and the whole block for all others. `payload_bytes` and `payload_digest`
    (base32 SHA-1) describe the full payload, even for revisit records, which do not contain it. `page_id` and
    `refers_to` are null for records not written by `write_warc`. Empty files and folders produce no rows.

    Spark loads files of up to `max_loaded_bytes` into memory. Larger ones are streamed through Arrow's file
    systems, with the same result, so memory usage scales with the largest record rather than the largest file.
    """
    files = spark.read.format("binaryFile").load(path)
    loaded = files.where(col("length") <= max_loaded_bytes).select("path", "content")
    streamed = files.where(col("length") > max_loaded_bytes).select("path", lit(None))
    scan = partial(_scan_files, with_payloads, max_record_bytes)
    return WarcScan(
        loaded.union(streamed).mapInArrow(scan, from_arrow_schema(_ENTRY_SCHEMA))
    )


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return pages whose payload duplicates that of a page with a smaller id. Only ids and digests are shuffled."""
    eligible = pages.where(
        col("page_id").isNotNull() & (length("payload") >= min_bytes)
    )
    digests = store(eligible.select("page_id", "content"))
    originals = digests.groupBy("content").agg(
        F.min("page_id").alias("refers_to"), count("*").alias("copies")
    )
    duplicates = join_skewed(
        digests, store(originals.where(col("copies") > 1)), ["content"], "copies"
    )
    return store(
        duplicates.where(col("page_id") != col("refers_to")).drop("copies").distinct()
    )


def _format_pages(
    date: str, compress: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Serialize each page as a WARC record, omitting the last byte, which the text writer appends."""
    for batch in batches:
        for row_slice in iter_slices(byte_lengths(batch["payload"])):
            records = (
                _format_page_record(date, **page)
                for page in batch[row_slice].to_pylist()
            )
            encoded = map(_compress_gzip_member, records) if compress else records
            yield pa.record_batch(
                {"record": pa.array([record[:-1] for record in encoded], pa.binary())}
            )


def _format_page_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    refers_to: int | None,
) -> bytes:
    digest = sha1_base32(payload)
    urn = f"{_PAGE_URN}{page_id if page_id is not None else 'sha1-' + sha1_base32(f'{url} {digest}'.encode())}"
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": (
            urn
            if url is None
            else re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url)
        ),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    if refers_to is None:
        return format_record(fields, headers.encode() + payload)
    revisit_fields = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": f"<{_PAGE_URN}{refers_to}>",
    }
    return format_record(fields | revisit_fields, headers.encode())


def _compress_gzip_member(record: bytes) -> bytes:
    """Gzip a record so that the output always ends in a zero byte.

    The last byte is the high byte of the uncompressed size, which is zero below 16 MiB. When it is nonzero, an empty
    gzip member is appended.
    """
    member = gzip.compress(record, compresslevel=3, mtime=0)
    return member if member.endswith(b"\0") else member + gzip.compress(b"", mtime=0)


def _scan_files(
    with_payloads: bool, max_record_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, n_bytes = [], 0
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            with _open_archive(path, content) as archive:
                for entry in recover_records(archive, max_record_bytes):
                    row = (
                        {"reason": entry.reason}
                        if isinstance(entry, Gap)
                        else _record_to_row(entry, with_payloads)
                    )
                    rows.append(
                        {"file": path, "start": entry.start, "stop": entry.stop, **row}
                    )
                    n_bytes += len(row.get("payload") or b"")
                    if n_bytes >= SLICE_BYTES or len(rows) >= SLICE_ROWS:
                        yield pa.RecordBatch.from_pylist(rows, _ENTRY_SCHEMA)
                        rows, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _ENTRY_SCHEMA)


def _open_archive(path: str, content: pa.BinaryScalar) -> io.BufferedReader:
    if content.is_valid:
        return io.BufferedReader(pa.BufferReader(content.as_buffer()), SLICE_BYTES)
    file_system, file_path = pyarrow.fs.FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", path), safe="/:@")
    )
    return io.BufferedReader(file_system.open_input_file(file_path), SLICE_BYTES)


def _record_to_row(record: Record, with_payload: bool) -> dict:
    fields = record.fields
    headers = b""
    payload = record.block
    if fields.get("content-type", "").startswith("application/http"):
        headers, _, payload = record.block.partition(b"\r\n\r\n")
    if fields["warc-type"] == "revisit":
        length_match = re.search(rb"(?im)^content-length: *([0-9]{1,18})\s*$", headers)
        algorithm, _, digest = (
            fields.get("warc-payload-digest", "").upper().partition(":")
        )
        payload = None
        size = length_match and int(length_match[1])
        digest = digest if algorithm == "SHA1" else None
    else:
        size, digest = len(payload), sha1_base32(payload)
    url = fields.get("warc-target-uri")
    return {
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "date": fields["warc-date"],
        "url": None if f"<{url}>" == fields["warc-record-id"] else url,
        "page_id": _parse_page_id(fields["warc-record-id"]),
        "refers_to": _parse_page_id(fields.get("warc-refers-to", "")),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload if with_payload else None,
    }


def _parse_page_id(record_id: str) -> int | None:
    match = re.fullmatch(f"<{_PAGE_URN}(-?[0-9]{{1,19}})>", record_id)
    return int(match[1]) if match and -(2**63) <= int(match[1]) < 2**63 else None
