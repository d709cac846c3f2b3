"""WARC record (ISO 28500) serialization, and a reader that recovers records from corrupt archives."""

import base64
import hashlib
import io
import re
from collections import deque
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, replace
from typing import BinaryIO

from lapsewatch.llm.gzip_members import GZIP_MAGIC, GzipMember

_VERSION_LINE = re.compile(rb"WARC/\d\.\d{1,2}\r\n")
_RECORD_OR_MEMBER_START = re.compile(GZIP_MAGIC + b"|" + _VERSION_LINE.pattern)
_FIELD = re.compile(r"([!#-'*+.0-9A-Z^-z|~-]+):(.*)\r\n", re.DOTALL)
_REQUIRED_FIELDS = {"warc-type", "warc-record-id", "warc-date", "content-length"}
_DIGEST = re.compile("(md5|sha1|sha256|sha512):(.*?)=*", re.DOTALL)
_RECORD_END = b"\r\n\r\n"
_CHUNK_BYTES = 16_384


@dataclass(frozen=True)
class Record:
    """A validated record. `start` and `stop` are the file offsets of the record, or of its gzip member."""

    start: int
    stop: int
    # Header fields, keyed by lowercase name.
    fields: Mapping[str, str]
    block: bytes


@dataclass(frozen=True)
class Gap:
    """A skipped byte range and the first validation error found in it."""

    start: int
    stop: int
    reason: str


class _CorruptRecordError(Exception):
    pass


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def format_record(fields: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a record, adding the block digest and content length to the given header fields."""
    fields = {
        **fields,
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"".join([f"WARC/1.1\r\n{header}\r\n".encode(), block, _RECORD_END])


def recover_records(
    archive: BinaryIO, max_record_bytes: int, in_member: bool = False
) -> Iterator[Record | Gap]:
    """Yield the valid records of a seekable plain or gzipped archive, and the gaps between them, in file order.

    A gzip member must decompress and match its checksum. A record must have a version line, a well-formed and complete
    header, the declared length, trailing blank lines and, if it declares one, a matching block digest. After a
    validation failure, scanning resumes at the next byte and looks for a valid gzip member or record. Records larger
    than `max_record_bytes` also become gaps. Corruption inside a member is reported with that member's byte range.

    Members can be any size, e.g. when the whole file is a single member. If a multi-record member is corrupt, records
    that still decompress and match their block digests are kept, although no checksum then covers their headers.
    """
    size = archive.seek(0, io.SEEK_END)
    position = 0
    gap = None
    while position < size:
        archive.seek(position)
        try:
            if not in_member and archive.read(len(GZIP_MAGIC)) == GZIP_MAGIC:
                member = GzipMember(archive, position)
                entries = _read_member(member, max_record_bytes)
                stop, fault = member.stop, member.fault
            else:
                entries = [_read_record(archive, position, size, max_record_bytes)]
                stop, fault = archive.tell(), None
        except _CorruptRecordError as error:
            gap = gap or Gap(position, size, str(error))
            position = _find_next_start(
                archive,
                position + 1,
                _VERSION_LINE if in_member else _RECORD_OR_MEMBER_START,
            )
            continue
        if gap:
            yield replace(gap, stop=position)
        for entry in entries:
            yield replace(entry, start=position, stop=stop)
        position = stop
        gap = fault and Gap(stop, size, fault)
    if gap:
        yield gap


def _find_next_start(
    archive: BinaryIO, position: int, start_pattern: re.Pattern
) -> int:
    overlap = 16
    while True:
        archive.seek(position)
        chunk = archive.read(_CHUNK_BYTES)
        if match := start_pattern.search(chunk):
            return position + match.start()
        if len(chunk) < _CHUNK_BYTES:
            return position + len(chunk)
        position += _CHUNK_BYTES - overlap


def _read_member(member: GzipMember, max_bytes: int) -> Iterable[Record | Gap]:
    """Return a gzip member's records and gaps. A corrupt member is truncated after its last digest-verified record."""

    def iter_entries() -> Iterator[Record | Gap]:
        for entry in recover_records(member.content(), max_bytes, in_member=True):
            is_unverified = (
                member.fault
                and isinstance(entry, Record)
                and not _parse_block_digest(entry.fields)
            )
            yield Gap(entry.start, entry.stop, member.fault) if is_unverified else entry

    if member.fault:
        end_offsets = deque(
            (entry.stop for entry in iter_entries() if isinstance(entry, Record)),
            maxlen=2,
        )
        # If a member's only record has a valid block, the corruption may well be in its header.
        if len(end_offsets) < 2:
            raise _CorruptRecordError(member.fault)
        member.cut(end_offsets[-1])
    return iter_entries()


def _read_record(
    archive: BinaryIO, start: int, archive_size: int, max_bytes: int
) -> Record:
    archive.seek(start)
    if not _VERSION_LINE.fullmatch(archive.readline(16)):
        raise _CorruptRecordError("no version line")
    fields = _read_fields(archive, start + max_bytes)
    if _REQUIRED_FIELDS - fields.keys() or not re.fullmatch(
        "[0-9]{1,18}", fields["content-length"]
    ):
        raise _CorruptRecordError("incomplete header")
    block_start = archive.tell()
    length = int(fields["content-length"])
    if block_start + length > archive_size:
        raise _CorruptRecordError("truncated record")
    if block_start + length - start > max_bytes:
        raise _CorruptRecordError("oversized record")
    block = archive.read(length)
    if archive.read(len(_RECORD_END)) != _RECORD_END:
        raise _CorruptRecordError("wrong length")
    if not _is_digest_valid(fields, block):
        raise _CorruptRecordError("wrong block digest")
    return Record(start, archive.tell(), fields, block)


def _read_fields(archive: BinaryIO, max_offset: int) -> dict[str, str]:
    fields, name = {}, None
    while (
        line := archive.readline(max(max_offset - archive.tell(), 0)).decode(
            errors="replace"
        )
    ) != "\r\n":
        if name and line.startswith((" ", "\t")):
            fields[name] = f"{fields[name]} {line.strip()}".lstrip()
        elif field := _FIELD.fullmatch(line):
            name = field[1].lower()
            # A duplicate required field indicates a truncated header that runs into the next record's header.
            if name in fields and name in _REQUIRED_FIELDS:
                raise _CorruptRecordError("malformed header")
            fields[name] = field[2].strip(" \t")
        else:
            raise _CorruptRecordError("malformed header")
    return fields


def _parse_block_digest(fields: Mapping[str, str]) -> re.Match | None:
    """Parse the block digest into its algorithm and value. Return None if it is missing or unsupported."""
    return _DIGEST.fullmatch(fields.get("warc-block-digest", "").lower())


def _is_digest_valid(fields: Mapping[str, str], block: bytes) -> bool:
    """Check the block against its base32 or hex digest. Missing or unsupported digests are treated as valid."""
    if not (expected := _parse_block_digest(fields)):
        return True
    digest = hashlib.new(expected[1], block).digest()
    return expected[2] in (
        base64.b32encode(digest).decode().lower().rstrip("="),
        digest.hex(),
    )
