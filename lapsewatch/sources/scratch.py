"""Store intermediate results in the cluster's shared checkpoint directory, where they survive executor loss."""

import tempfile
import threading
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.sources.files import ManagedFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_checkpoint_root_lock = threading.Lock()
_scoped_folders: ContextVar[list[ManagedFolder]] = ContextVar("made_in_scope")


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's shared checkpoint directory. Only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    with _checkpoint_root_lock:
        root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
        if not root:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
                )
            root = ManagedFolder(
                spark, tempfile.gettempdir(), prefix="lapsewatch-"
            ).path
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
    return root


def scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder that is deleted when the enclosing `scratch_scope` exits, or else on application exit."""
    return _new_folder(spark).path


def _new_folder(spark: SparkSession) -> ManagedFolder:
    folder = ManagedFolder(spark, checkpoint_root(spark), prefix="lapsewatch-")
    _scoped_folders.get([]).append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created inside a block or decorated function when it exits.

    DataFrames that read from those folders must not be used afterwards.
    """
    folders = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Compute `rows` once, write them to a scratch table and read them back.

    Unlike caching, this survives executor loss. It also gives Spark accurate size statistics, so a join broadcasts
    the result only if it really is small, and shuffles it otherwise.
    """
    path = f"{scratch_folder(rows.sparkSession)}/rows"
    return write_table(rows, path, partition_by)


class IterationStateTable:
    """Materializes the state of an iterative algorithm. Storing a new version deletes the previous one."""

    def __init__(self):
        self._folder: ManagedFolder | None = None

    def store(self, rows: DataFrame) -> DataFrame:
        previous_folder, self._folder = self._folder, _new_folder(rows.sparkSession)
        stored_df = write_table(rows, f"{self._folder.path}/rows")
        if previous_folder:
            previous_folder.remove()
        return stored_df


def checkpoint_partitions(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` so that the partitioning and the row order within each partition stay stable."""
    checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if the path already exists."""
    rows.write.parquet(path, partitionBy=list(partition_by) or None)
    stored_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return stored_df.select(rows.columns) if partition_by else stored_df
