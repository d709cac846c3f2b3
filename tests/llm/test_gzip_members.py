"""Tests for reading gzip members. All content is synthetic, and some members are intentionally corrupted."""

import gzip
import io
import random
import tracemalloc

import pytest

from lapsewatch.llm import gzip_members
from lapsewatch.llm.gzip_members import PAGE_BYTES, GzipMember
from tests.llm.corpora import generate_text


@pytest.mark.parametrize("size", [0, 1, 99, 100, 101, 200, 60_000])
def test_content_supports_random_access_reads(monkeypatch, size):
    monkeypatch.setattr(gzip_members, "PAGE_BYTES", 100)
    data = generate_text(1, 20_000).encode()[:size]
    rng = random.Random(size)
    compressed = gzip.compress(data)
    member = GzipMember(io.BytesIO(b"before" + compressed + b"after"), len(b"before"))
    assert (member.size, member.stop, member.fault) == (
        size,
        len(b"before" + compressed),
        None,
    )
    content = member.content()
    for _ in range(50):
        start = content.seek(rng.randint(0, size))
        length = rng.randint(0, 500)
        assert content.read(length) == data[start : start + length]


@pytest.mark.parametrize(
    ("ending", "fault"),
    [(bytes(8), "corrupt gzip member"), (b"", "truncated gzip member")],
)
def test_decompresses_data_before_corrupt_or_missing_trailer(ending, fault):
    data = generate_text(2, 20_000).encode()
    member = GzipMember(io.BytesIO(gzip.compress(data)[:-8] + ending), 0)
    assert (member.fault, member.content().read()) == (fault, data)


def test_peak_memory_is_bounded_for_large_member():
    file = io.BytesIO(gzip.compress(bytes(64 * PAGE_BYTES), compresslevel=1))
    tracemalloc.start()
    try:
        content = GzipMember(file, 0).content()
        n_bytes = sum(map(len, iter(lambda: content.read(100_000), b"")))
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert n_bytes == 64 * PAGE_BYTES and peak < 10 * PAGE_BYTES
