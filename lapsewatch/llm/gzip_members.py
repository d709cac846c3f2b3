"""Read gzip members of any size in bounded memory, including corrupt or truncated ones."""

import io
import math
import zlib
from collections import deque
from typing import Any, BinaryIO, NamedTuple

GZIP_MAGIC = b"\x1f\x8b\x08"
PAGE_BYTES = 1 << 20

_CHUNK_BYTES = 16_384
# Each checkpoint takes about 40 KB. Seeking back more pages than this restarts from the beginning of the member.
_MOST_MARKS = 256
_LONGEST_SYMBOL_BYTES = 6


class _Mark(NamedTuple):
    """A decompression checkpoint: the uncompressed `offset`, the file `position` and the zlib state."""

    offset: int
    position: int
    inflater: Any


class _Page(NamedTuple):
    start: _Mark
    stop: _Mark
    data: bytes
    fault: str | None


class GzipMember:
    """The gzip member that begins at `start` in a seekable file.

    It decompresses to `size` bytes and ends at `stop`. If `fault` is set, both indicate where decompression stopped.
    """

    def __init__(self, file: BinaryIO, start: int):
        self._file = file
        self._marks = deque(maxlen=_MOST_MARKS)
        self._beginning = _Mark(0, start, zlib.decompressobj(wbits=31))
        self._page = _inflate(file, self._beginning, PAGE_BYTES)
        while not (self._page.fault or self._page.stop.inflater.eof):
            self._turn_page()
        self.size, self.stop, self.fault = (
            self._page.stop.offset,
            self._page.stop.position,
            self._page.fault,
        )

    def content(self) -> BinaryIO:
        """Return the decompressed bytes as a seekable stream. Reading it moves the underlying file's position."""
        if self.size <= PAGE_BYTES:
            return io.BytesIO(self.piece(0, self.size))
        return io.BufferedReader(_MemberReader(self), _CHUNK_BYTES)

    def piece(self, offset: int, length: int) -> bytes:
        """Read up to `length` decompressed bytes from `offset`. The result is empty only at the end of the member."""
        if offset >= self.size:
            return b""
        page = self._page_at(offset)
        return page.data[
            offset
            - page.start.offset : min(offset + length, self.size)
            - page.start.offset
        ]

    def cut(self, size: int) -> None:
        """Truncate the content to `size` bytes and move `stop` to just before their last DEFLATE symbol.

        If the member was truncated mid-symbol, the rest of that symbol is actually the start of the following data.
        """
        checkpoint = self._page_at(size - 1).start
        last_symbol_end = _inflate(
            self._file, checkpoint, size - 1 - checkpoint.offset
        ).stop.position
        self.size, self.stop = size, last_symbol_end - _LONGEST_SYMBOL_BYTES

    def _page_at(self, offset: int) -> _Page:
        if offset < self._page.start.offset:
            while self._marks and self._marks[-1].offset > offset:
                self._marks.pop()
            self._page = _inflate(
                self._file,
                self._marks.pop() if self._marks else self._beginning,
                PAGE_BYTES,
            )
        while offset >= self._page.stop.offset:
            self._turn_page()
        return self._page

    def _turn_page(self) -> None:
        self._marks.append(self._page.start)
        self._page = _inflate(self._file, self._page.stop, PAGE_BYTES)


class _MemberReader(io.RawIOBase):
    def __init__(self, member: GzipMember):
        self._member, self._offset = member, 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        self._offset = (
            offset
            + {
                io.SEEK_SET: 0,
                io.SEEK_CUR: self._offset,
                io.SEEK_END: self._member.size,
            }[whence]
        )
        return self._offset

    def readinto(self, buffer: memoryview) -> int:
        chunk = self._member.piece(self._offset, len(buffer))
        buffer[: len(chunk)] = chunk
        self._offset += len(chunk)
        return len(chunk)


def _inflate(
    file: BinaryIO, start: _Mark, size: int, bytewise_from: float = math.inf
) -> _Page:
    """Decompress the next `size` bytes, stopping early at the end of the member or at corrupt or truncated data."""
    inflater = start.inflater.copy()
    position = start.position
    parts = []
    remaining = size
    error = None
    while remaining and not (error or inflater.eof):
        file.seek(position)
        chunk = file.read(_CHUNK_BYTES if position < bytewise_from else 1)
        try:
            parts.append(inflater.decompress(chunk, remaining))
        except zlib.error:
            # zlib discards all output of a failing chunk, so retry byte by byte to recover the data before the error.
            if len(chunk) > 1:
                return _inflate(file, start, size, bytewise_from=position)
            error = "corrupt gzip member"
        else:
            remaining -= len(parts[-1])
            position += len(chunk) - len(
                inflater.unused_data if inflater.eof else inflater.unconsumed_tail
            )
            error = (
                None if chunk or parts[-1] or inflater.eof else "truncated gzip member"
            )
    return _Page(
        start,
        _Mark(start.offset + size - remaining, position, inflater),
        b"".join(parts),
        error,
    )
