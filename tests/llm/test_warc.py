"""Tests for WARC reading and writing, using synthetic pages and deliberately corrupted archives."""

import gzip
import io
import random
import zlib
from datetime import UTC, datetime
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lapsewatch.llm.gzip_members import PAGE_BYTES
from lapsewatch.llm.warc import read_warc, write_warc
from lapsewatch.llm.warc_records import (
    Gap,
    Record,
    format_record,
    recover_records,
    sha1_base32,
)
from tests.llm.corpora import generate_text, table, with_conflicting_columns
from tests.support import collect_sorted_tuples

SCHEMA = "page_id long, url string, html string"


def record(number, block=None):
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<urn:test:{number}>",
        "WARC-Date": "2024-01-01T00:00:00Z",
    }
    return format_record(fields, block or generate_text(number, 60).encode())


def entries(data, max_record_bytes=10**6):
    return list(recover_records(io.BytesIO(data), max_record_bytes))


@pytest.mark.parametrize("compress", [True, False])
def test_round_trip_deduplicates_payloads(spark, spread_out, tmp_path, compress):
    nested_record_html = f"<pre>\r\n\r\n{record(0).decode()}</pre>é🙂\0"
    pages = [
        (5, "http://a.example/", nested_record_html),
        (-3, "http://b.example/a b\r\nX: y", nested_record_html),
        (7, None, None),
    ]
    pages += [
        (8, "", ""),
        (8, "", ""),
        (None, "http://c.example/é", nested_record_html),
    ]
    pages += [(9, "http://d.example/", "x" * (17 << 20))]
    input_df = with_conflicting_columns(
        table(spark, pages, SCHEMA), "payload", "content", "refers_to"
    )
    write_warc(
        input_df,
        str(tmp_path / "out"),
        datetime(2024, 5, 6, tzinfo=UTC),
        compress=compress,
    )

    def build_expected_row(page_id, url, html, refers_to=None):
        payload = html.encode()
        is_response = refers_to is None
        record_type = "response" if is_response else "revisit"
        return (
            page_id,
            url,
            record_type,
            refers_to,
            len(payload),
            sha1_base32(payload),
            payload if is_response else None,
        )

    scan = read_warc(spark, str(tmp_path / "out"))
    columns = (
        "page_id",
        "url",
        "record_type",
        "refers_to",
        "payload_bytes",
        "payload_digest",
        "payload",
    )
    assert collect_sorted_tuples(
        scan.records.where("date = '2024-05-06T00:00:00Z'").select(*columns)
    ) == [
        build_expected_row(*pages[5]),
        build_expected_row(
            -3, "http://b.example/a%20b%0D%0AX:%20y", nested_record_html
        ),
        build_expected_row(*pages[0], refers_to=-3),
        build_expected_row(7, None, ""),
        *[build_expected_row(8, "", "", refers_to=7)] * 2,
        build_expected_row(*pages[6]),
    ]
    assert scan.gaps.isEmpty()
    archive_bytes = b"".join(
        file.read_bytes()
        for file in (tmp_path / "out").glob("*.warc.gz" if compress else "*.warc")
    )
    assert (gzip.decompress(archive_bytes) if compress else archive_bytes).count(
        b"WARC-Target-URI"
    ) == len(pages)


def test_write_skips_revisits_for_small_payloads_and_refuses_overwrite(spark, tmp_path):
    pages_df = table(
        spark,
        [(page_id, "u", "abcd"[: 3 + page_id % 2]) for page_id in range(4)],
        SCHEMA,
    )
    write_warc(pages_df, str(tmp_path / "out"), min_revisit_bytes=4)
    actual_df = read_warc(spark, str(tmp_path / "out")).records.select(
        "page_id", "refers_to"
    )
    assert collect_sorted_tuples(actual_df) == [(0, None), (1, None), (2, None), (3, 1)]
    with pytest.raises(FileExistsError):
        write_warc(pages_df, str(tmp_path / "out"))


def test_empty_input(spark, tmp_path):
    write_warc(table(spark, [], SCHEMA), str(tmp_path / "out"))
    assert read_warc(spark, str(tmp_path / "out")).entries.collect() == []


@settings(deadline=None, max_examples=400)
@given(st.booleans(), st.floats(0, 1), st.integers(0, 700), st.binary(max_size=40))
def test_recovers_all_records_outside_corrupted_range(
    compress, relative_offset, n_deleted_bytes, inserted_bytes
):
    parts = [
        gzip.compress(record(number)) if compress else record(number)
        for number in range(8)
    ]
    offsets = list(accumulate(map(len, parts), initial=0))
    archive = b"".join(parts)
    start = int(relative_offset * len(archive))
    corrupted = archive[:start] + inserted_bytes + archive[start + n_deleted_bytes :]
    recovered = entries(corrupted)
    blocks = {entry.block for entry in recovered if isinstance(entry, Record)}
    intact_ids = [
        number
        for number in range(8)
        if offsets[number + 1] <= start or offsets[number] >= start + n_deleted_bytes
    ]
    assert (
        {generate_text(number, 60).encode() for number in intact_ids}
        <= blocks
        <= {generate_text(n, 60).encode() for n in range(8)}
    )
    assert [0, *(entry.stop for entry in recovered)] == [
        *(entry.start for entry in recovered),
        len(corrupted),
    ]


@pytest.mark.parametrize(
    ("damaged", "reason"),
    [
        (
            record(1).replace(b"Content-Length: ", b"Content-Length: 99"),
            "truncated record",
        ),
        (record(1)[:-9], "wrong length"),
        (record(1, b"some block").replace(b"some", b"same"), "wrong block digest"),
        (record(1).replace(b"WARC-Date", b"WARC-Gate"), "incomplete header"),
        (record(1)[:40], "malformed header"),
        (random.Random(0).randbytes(100_000), "no version line"),
        (gzip.compress(record(1))[:-6] + bytes(6), "corrupt gzip member"),
        (gzip.compress(record(1, bytes(2 * 10**6))), "oversized record"),
        (gzip.compress(b"a sound member without a record"), "no version line"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_validation_failure_reports_gap_with_byte_range_and_reason(damaged, reason):
    first, gap, last = entries(record(0) + damaged + gzip.compress(record(2)))
    assert gap == Gap(len(record(0)), len(record(0)) + len(damaged), reason)
    assert [entry.fields["warc-record-id"] for entry in (first, last)] == [
        "<urn:test:0>",
        "<urn:test:2>",
    ]


def test_parses_single_member_gzip_and_folded_headers():
    folded_record = (
        record(1)
        .replace(b"WARC-Type: resource", b"warc-type:\r\n\tresource")
        .replace(b"WARC/1.1", b"WARC/1.0")
    )
    assert [
        entry.fields["warc-type"]
        for entry in entries(gzip.compress(record(0) + folded_record))
    ] == ["resource"] * 2


@pytest.mark.parametrize("level", [0, 1, 9])
@pytest.mark.parametrize("later", [[], [99]])
def test_recovers_complete_records_from_truncated_single_member_gzip(level, later):
    parts = list(map(record, range(8)))
    archive = gzip.compress(b"".join(parts), level, mtime=0)
    for length in range(len(archive) // 2, len(archive), 13):
        decompressed = zlib.decompressobj(wbits=31).decompress(archive[:length])
        n_complete = sum(part in decompressed for part in parts)
        recovered = entries(
            archive[:length]
            + b"".join(gzip.compress(record(number), mtime=0) for number in later)
        )
        ids = [
            int(entry.fields["warc-record-id"][10:-1])
            for entry in recovered
            if isinstance(entry, Record)
        ]
        # The bytes that follow may happen to complete the truncated record.
        assert ids in (
            [*range(n_complete), *later],
            [*range(n_complete + len(later)), *later],
        )
        assert [entry.stop for entry in recovered if isinstance(entry, Gap)] == [length]


def test_corrupt_gzip_member_yields_only_digest_verified_records():
    parts = [
        record(0),
        record(1, b"some block"),
        record(2).replace(b"Block-Digest", b"Remark"),
        record(3),
    ]
    recovered = entries(
        gzip.compress(b"".join(parts), compresslevel=0).replace(
            b"some block", b"same block"
        )
    )
    actual = [
        entry.reason if isinstance(entry, Gap) else entry.fields["warc-record-id"]
        for entry in recovered
    ]
    assert actual == [
        "<urn:test:0>",
        "wrong block digest",
        "corrupt gzip member",
        "<urn:test:3>",
        "corrupt gzip member",
    ]


def test_gzip_member_can_exceed_max_record_bytes(spark, tmp_path):
    archive = gzip.compress(
        b"".join(record(number, bytes(PAGE_BYTES // 3)) for number in range(20))
    )
    (tmp_path / "whole.warc.gz").write_bytes(archive)
    scan = read_warc(
        spark, str(tmp_path), with_payloads=False, max_record_bytes=PAGE_BYTES
    )
    assert (
        collect_sorted_tuples(scan.entries.select("payload_bytes", "start", "stop"))
        == [(PAGE_BYTES // 3, 0, len(archive))] * 20
    )


@pytest.mark.parametrize("max_loaded_bytes", [0, 10**6])
def test_recovers_corrupted_file_whether_loaded_or_streamed(
    spark, tmp_path, max_loaded_bytes
):
    first, second, third = (gzip.compress(record(number)) for number in range(3))
    (tmp_path / "cut off 100%.warc.gz").write_bytes(
        first + second[:50] + third + first[:30]
    )
    (tmp_path / "empty.warc").touch()
    scan = read_warc(spark, str(tmp_path), max_loaded_bytes=max_loaded_bytes)
    assert collect_sorted_tuples(scan.records.select("record_id", "page_id")) == [
        ("<urn:test:0>", None),
        ("<urn:test:2>", None),
    ]
    end = len(first) + 50 + len(third)
    assert collect_sorted_tuples(scan.gaps.select("start", "stop")) == [
        (len(first), len(first) + 50),
        (end, end + 30),
    ]
