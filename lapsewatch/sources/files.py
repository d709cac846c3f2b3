"""File operations built on the Hadoop FileSystem API, so that any path Spark can read is supported."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from functools import cached_property

from pyspark.sql import SparkSession

_READ_BYTES = 4096


class Location:
    """A file or folder on any file system configured for the session."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._spark, self._jvm = spark, spark._jvm
        self._conf = spark._jsc.hadoopConfiguration()
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")(path)
        self._fs = self._path.getFileSystem(self._conf)

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries, or an empty list if it does not exist."""
        return sorted(entry.getPath().getName() for entry in self._entries())

    def count(self) -> int:
        """Return the number of entries. Much cheaper than calling `names`."""
        return len(self._entries())

    def create(self, text: str = "") -> None:
        """Create a small text file. Fails if it already exists."""
        with closing(self._fs.create(self._path, False)) as stream:
            stream.write(bytearray(text, "utf-8"))

    def chunks(self) -> Iterator[bytes]:
        """Lazily read the file in chunks, decompressing it if its extension matches a codec."""
        raw_stream = self._fs.open(self._path)
        with closing(
            raw_stream
            if self._codec is None
            else self._codec.createInputStream(raw_stream)
        ) as stream:
            while chunk := stream.readNBytes(_READ_BYTES):
                yield chunk

    def text(self) -> str:
        """Return the contents of a small text file."""
        return b"".join(self.chunks()).decode("utf-8-sig")

    @cached_property
    def _codec(self):
        codec_factory = getattr(
            self._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )(self._conf)
        return codec_factory.getCodec(self._path)

    def _entries(self) -> Sequence:
        return self._fs.listStatus(self._path) if self.exists() else []


class ManagedFolder(Location):
    """A temporary folder that is deleted on application exit.

    This is the only location that supports removal, because it creates and owns its folder.
    """

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}{uuid.uuid4().hex}")
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

    def hand_over(self, name: str, destination: str) -> None:
        """Atomically publish a finished file or subfolder by renaming it to `destination`, which must not exist."""
        source, target = (
            Location(self._spark, path) for path in (f"{self.path}/{name}", destination)
        )
        if target.exists():
            raise FileExistsError(f"{destination} already exists")
        if not self._fs.rename(source._path, target._path):
            raise OSError(f"Could not create {destination}")

    def keep(self) -> None:
        """Cancel the folder's deletion on application exit."""
        self._fs.cancelDeleteOnExit(self._path)

    def remove(self) -> None:
        self._fs.cancelDeleteOnExit(self._path)
        self._fs.delete(self._path, True)


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[ManagedFolder]:
    """Yield a temporary folder for uncommitted output, named so that readers of `parent` ignore it."""
    folder = ManagedFolder(spark, parent, prefix="_staging-")
    try:
        yield folder
    finally:
        folder.remove()
