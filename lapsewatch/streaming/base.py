"""Shared streaming utilities: file sources, exactly-once upserts and tracking of the latest observed days."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import date
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lapsewatch.functions.rules import HORIZON
from lapsewatch.operators.calendar import list_observed_days
from lapsewatch.sources.literals import create_local_df
from lapsewatch.sources.schemas import TABLES
from lapsewatch.sources.tables import KeyedTable

Trigger = Mapping[str, Any]

# Process all available data, then stop. Pass {"processingTime": "1 hour"} to keep a job running instead.
AVAILABLE_NOW_TRIGGER: Trigger = {"availableNow": True}

# State grows with the number of learners, so store it on disk in RocksDB rather than on the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_stream(
    spark: SparkSession, path: str, table: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read a directory of Parquet files as a stream, using the declared schema of the given input table."""
    # By default Spark skips files whose modification time is a week behind the newest.
    options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": "36500d"}
    return spark.readStream.schema(TABLES[table]).options(**options).parquet(path)


class AggregatingStream(ABC):
    """A streaming aggregation that upserts its updated groups into `state` after every micro-batch.

    Every write in a micro-batch uses a load ID derived from the batch ID. This makes replays idempotent: after a
    restart, a batch only performs the writes it had not yet committed.
    """

    def __init__(self, spark: SparkSession, path: str, state: KeyedTable):
        self.spark = spark
        self.path = path
        self.state = state

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's output as of the last completed micro-batch."""

    def _follow(self, load_id: str) -> None:
        """Propagate the given load of `state` to the downstream tables."""

    def _start(self, aggregated_df: DataFrame, trigger: Trigger) -> StreamingQuery:
        writer = (
            aggregated_df.writeStream.outputMode("update")
            .foreachBatch(self._take_batch)
            .trigger(**trigger)
        )
        with _with_default_settings(self.spark, _STATE_SETTINGS):
            return writer.option(
                "checkpointLocation", f"{self.path}/checkpoint"
            ).start()

    def _take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        load_id = f"batch-{batch_id}"
        if self.state.has(load_id):
            # The aggregation must still run so that Spark commits its state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.state.upsert(load_id, batch_df)
        self._follow(load_id)


class WindowTransition(NamedTuple):
    """The last 14 observed days, in ascending order, before and after a micro-batch."""

    before: list[date]
    after: list[date]


class ObservedWindowTracker:
    """Tracks the last 14 observed days incrementally across micro-batches, without rescanning earlier rows."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(
            spark, path, "before array<date>, after array<date>", key=()
        )

    def advance(self, load_id: str, batch_df: DataFrame) -> WindowTransition:
        """Update the window from a batch's `day` column. Replaying the latest batch returns the same transition."""
        latest = WindowTransition(*(self.table.read().first() or ([], [])))
        if self.table.has(load_id):
            return latest
        transition = WindowTransition(
            latest.after,
            sorted({*latest.after, *list_observed_days(batch_df)})[-HORIZON:],
        )
        if transition.after != transition.before:
            self.table.replace(
                load_id,
                create_local_df(self.table.spark, [transition], self.table.schema),
            )
        return transition


@contextmanager
def _with_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are unset in the session. A streaming query copies them when it starts."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
