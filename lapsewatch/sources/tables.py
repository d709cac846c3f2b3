"""Parquet tables with idempotent, atomic writes.

Each load is written to its own folder and then committed with an empty marker file. Data is never rewritten in place,
so a failed job leaves the table unchanged. Only `SnapshotTable` deletes data; writes to the other tables never affect
concurrent readers. Loads are identified by id, and writing the same id again is a no-op. A table supports only one
writer at a time.
"""

import uuid
from collections.abc import Callable, Container, Iterable, Sequence
from datetime import date
from functools import reduce
from operator import and_
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, max_by
from pyspark.sql.types import StructType

from lapsewatch.sources.files import Location, ManagedFolder
from lapsewatch.sources.literals import create_local_df
from lapsewatch.sources.sieve import split_by_candidate_keys


class _Load(NamedTuple):
    """A committed load. If `whole` is true, it is a full snapshot of the table at the time of the write."""

    number: int
    folder: str
    whole: bool
    load_id: str


class _LoadBasedTable:
    def __init__(
        self, spark: SparkSession, path: str, schema: str, by_day: bool = False
    ):
        self.spark = spark
        self.by_day = by_day
        self.path = path.rstrip("/")
        self.schema = schema
        self.columns = StructType.fromDDL(schema).names
        self._known_loads: list[_Load] = []

    def load_ids(self) -> set[str]:
        """Return the ids of the committed loads."""
        return {load.load_id for load in self._loads() if load.load_id}

    def has(self, load_id: str) -> bool:
        if not load_id:
            raise ValueError("A load needs an id")
        return load_id in self.load_ids()

    def written_by(self, load_id: str) -> DataFrame:
        """Return the rows written by one committed load."""
        loads = [load for load in self._loads() if load.load_id == load_id]
        if not loads:
            raise KeyError(f"{self.path} has no load {load_id!r}")
        return self._scan(loads).select(self.columns)

    def _loads(self) -> list[_Load]:
        markers = Location(self.spark, f"{self.path}/_loads")
        # Commit markers are append-only, so the cached loads are valid while the count is unchanged.
        if markers.count() != len(self._known_loads):
            self._known_loads = [self._load_of(marker) for marker in markers.names()]
        return self._known_loads

    def _load_of(self, marker: str) -> _Load:
        load_no, attempt_id, load_type, load_id = marker.split(".", 3)
        folder = f"{self.path}/load_no={load_no}/attempt={attempt_id}"
        return _Load(int(load_no), folder, load_type == "whole", unquote(load_id))

    def _publish(self, load_id: str, df: DataFrame, whole: bool = False) -> None:
        previous_loads = self._loads()
        marker = f"{len(previous_loads):09d}.{uuid.uuid4().hex}.{'whole' if whole else 'part'}.{quote(load_id, safe='')}"
        load = self._load_of(marker)
        if self.by_day:
            # Rebalance by day to avoid small files, while still splitting days that are too large for one task.
            df.select(self.columns).hint("rebalance", "day").write.parquet(
                load.folder, partitionBy="day"
            )
        else:
            df.select(self.columns).write.parquet(load.folder)
        Location(self.spark, f"{self.path}/_loads/{marker}").create()
        self._known_loads = [*previous_loads, load]

    def _days_of(self, load: _Load) -> list[date]:
        names = Location(self.spark, load.folder).names()
        return [
            date.fromisoformat(name.removeprefix("day="))
            for name in names
            if name.startswith("day=")
        ]

    def _scan(
        self, loads: Iterable[_Load], days: Container[date] | None = None
    ) -> DataFrame:
        """Read `loads` with a `load_no` column. If `days` is given, other partitions are pruned before file listing."""
        schema = f"{self.schema}, load_no int, attempt string"
        if days is None:
            folders = [load.folder for load in loads]
        else:
            folders = [
                f"{load.folder}/day={day}"
                for load in loads
                for day in self._days_of(load)
                if day in days
            ]
        if not folders:
            return create_local_df(self.spark, [], schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*folders)
        )


class AppendTable(_LoadBasedTable):
    """An append-only table that commits each load id only once."""

    def append(self, load_id: str, df: DataFrame) -> None:
        if not self.has(load_id):
            self._publish(load_id, df)

    def read(self, load_filter: Callable[[str], bool] = bool) -> DataFrame:
        """Read all loads, or only those whose id passes `load_filter`."""
        return self._scan(
            load for load in self._loads() if load_filter(load.load_id)
        ).select(self.columns)


class KeyedTable(_LoadBasedTable):
    """A merge-on-read table with one row per key, where an upsert writes only the changed rows.

    Reads merge the later loads (deltas) into the latest full snapshot. After `compact_after` deltas, the table is
    compacted into a new snapshot, which keeps reads cheap as loads accumulate. With `by_day`, the table is
    partitioned by `day`, which must be a non-null key column.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        compact_after: int = 24,
        by_day: bool = False,
    ):
        super().__init__(spark, path, schema, by_day)
        self.key = list(key)
        self.compact_after = compact_after

    def upsert(self, load_id: str, df: DataFrame) -> None:
        """Insert or replace the rows in `df`, whose keys must be unique."""
        if self.has(load_id):
            return
        live_loads = self._live_loads()
        if len(live_loads) > self.compact_after:
            self._publish("", self.read(), whole=True)
        self._publish(load_id, df, whole=not live_loads)

    def replace(self, load_id: str, df: DataFrame) -> None:
        """Overwrite the table with `df`."""
        if not self.has(load_id):
            self._publish(load_id, df, whole=True)

    def days(
        self, load_filter: Callable[[str], bool] = lambda load_id: True
    ) -> set[date]:
        """List the partitions of a `by_day` table from folder names, for live loads whose id passes `load_filter`."""
        return {
            day
            for load in self._live_loads()
            if load_filter(load.load_id)
            for day in self._days_of(load)
        }

    def read(
        self,
        keys_df: DataFrame | None = None,
        days: Container[date] | None = None,
        wide: bool = False,
    ) -> DataFrame:
        """Return the current rows, optionally only those matching `keys_df`, which has a subset of the key columns.

        For a `by_day` table, `days` selects the partitions to read. Set `wide` when rows are much larger than their
        keys: the keys are then compared first, so only rows that may match or be replaced are shuffled.
        """

        def scan_loads(loads: Sequence[_Load]) -> DataFrame:
            df = self._scan(loads, days)
            if wide and keys_df is not None:
                df, _ = split_by_candidate_keys(df, keys_df, keys_df.columns)
            return (
                df
                if keys_df is None
                else null_safe_filter_join(
                    df, keys_df.distinct(), keys_df.columns, "left_semi"
                )
            )

        live_loads = self._live_loads()
        base_df = scan_loads(live_loads[:1]).select(self.columns)
        if len(live_loads) <= 1:
            return base_df
        delta_df = scan_loads(live_loads[1:])
        if len(live_loads) > 2:
            value_columns = [name for name in self.columns if name not in self.key]
            delta_df = delta_df.groupBy(self.key).agg(
                *(max_by(name, "load_no").alias(name) for name in value_columns)
            )
        delta_df = delta_df.select(self.columns)
        if wide and keys_df is None:
            updated_keys_df = null_safe_filter_join(
                base_df.select(self.key), delta_df, self.key, "left_semi"
            )
            candidates_df, unchanged_df = split_by_candidate_keys(
                base_df, updated_keys_df, self.key
            )
            return (
                null_safe_filter_join(candidates_df, delta_df, self.key, "left_anti")
                .unionByName(unchanged_df)
                .unionByName(delta_df)
            )
        return null_safe_filter_join(
            base_df, delta_df, self.key, "left_anti"
        ).unionByName(delta_df)

    def superseded_folders(self) -> list[str]:
        """Return the folders that `read` no longer needs, for a retention policy to remove."""
        loads = self._loads()
        return [load.folder for load in loads[: len(loads) - len(self._live_loads())]]

    def _live_loads(self) -> list[_Load]:
        loads = self._loads()
        return loads[
            max((index for index, load in enumerate(loads) if load.whole), default=0) :
        ]


class DayPartitionedTable(_LoadBasedTable):
    """A table partitioned by `day`, with dynamic partition overwrite semantics."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        super().__init__(spark, path, schema, by_day=True)

    def replace_days(self, df: DataFrame) -> None:
        """Overwrite every day partition present in `df`."""
        self._publish("", df)

    def days(self) -> set[date]:
        """List the day partitions from folder names, without reading any data."""
        return set(self._newest_loads())

    def read(self) -> DataFrame:
        """Return the current rows for all days. Overwritten partitions are pruned and never read."""
        latest_loads = self._newest_loads()
        is_current = concat_ws("/", "load_no", "day").isin(
            [f"{load.number}/{day}" for day, load in latest_loads.items()]
        )
        return (
            self._scan(set(latest_loads.values()))
            .where(is_current)
            .select(self.columns)
        )

    def _newest_loads(self) -> dict[date, _Load]:
        return {day: load for load in self._loads() for day in self._days_of(load)}


class SnapshotTable(_LoadBasedTable):
    """A table that is fully overwritten on each write, for data that must not be retained in old versions.

    A superseded version is deleted only if this instance wrote it. Other versions are left for their owners to clean
    up, and are listed by `leftover_folders`.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        super().__init__(spark, path, schema)
        self._own_version: ManagedFolder | None = None

    def exists(self) -> bool:
        return bool(self._loads())

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with `df`, which may be derived from `read`."""
        load_no = f"{len(self._loads()):09d}"
        version = ManagedFolder(
            self.spark, f"{self.path}/load_no={load_no}", prefix="attempt="
        )
        df.select(self.columns).write.parquet(version.path, mode="append")
        version.keep()
        Location(
            self.spark,
            f"{self.path}/_loads/{load_no}.{version.path.rpartition('=')[2]}.whole.",
        ).create()
        previous_version, self._own_version = self._own_version, version
        if previous_version:
            previous_version.remove()

    def read(self) -> DataFrame:
        return self._scan(self._loads()[-1:]).select(self.columns)

    def leftover_folders(self) -> list[str]:
        """Return the folders of superseded or uncommitted versions that still exist."""
        load_paths = [
            f"{self.path}/{name}"
            for name in Location(self.spark, self.path).names()
            if "load_no=" in name
        ]
        version_paths = {
            f"{path}/{attempt}"
            for path in load_paths
            for attempt in Location(self.spark, path).names()
        }
        return sorted(version_paths - {load.folder for load in self._loads()[-1:]})


def null_safe_filter_join(
    left_df: DataFrame, right_df: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe semi or anti join on `join_keys`."""
    right_df = right_df.select([col(name).alias(f"other_{name}") for name in join_keys])
    return left_df.join(
        right_df,
        reduce(
            and_, (col(name).eqNullSafe(col(f"other_{name}")) for name in join_keys)
        ),
        how,
    )
