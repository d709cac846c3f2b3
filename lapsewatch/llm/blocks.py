"""Shuffle small records in compressed blocks.

One Spark row per word would be many times larger than the word itself. Instead, each task packs all its records for
a shard into a single compressed row (a block), and Spark shuffles and sorts the blocks.
"""

import struct
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    length,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from lapsewatch.llm.arrays import sizes_to_offsets, find_run_boundaries
from lapsewatch.llm.staging import store

BLOCK_SCHEMA = "shard long, kind long, payload binary"
RECORDS_PER_BATCH = 250_000
MAX_SKEWED_SHARDS = 100_000

# Records in columnar form. Each column holds integers, doubles or non-null strings.
Columns = Sequence[np.ndarray | pa.StringArray]

# Integers below this take three bytes before compression; all others are appended at full width.
_OVERFLOW_SENTINEL = (1 << 24) - 1


def pack_columns(columns: Columns) -> bytes:
    """Serialize and compress columns, compressing each byte plane of the integers separately."""
    type_codes, sections = bytearray(), []
    for column in columns:
        if isinstance(column, pa.Array):
            offsets = np.frombuffer(
                column.buffers()[1], np.int32, len(column) + 1, 4 * column.offset
            )
            type_codes += b"s"
            sections += [
                *_encode_integers(np.diff(offsets)),
                column.buffers()[2][offsets[0] : offsets[-1]],
            ]
        elif column.dtype.kind == "f":
            type_codes += b"d"
            sections.append(column.astype("<f8").tobytes())
        else:
            type_codes += b"q"
            sections += _encode_integers(column)
    sections.insert(
        0, struct.pack("<IB", len(columns[0]), len(type_codes)) + type_codes
    )
    stream = zstandard.ZstdCompressor(level=1).compressobj(size=sum(map(len, sections)))
    parts = [
        stream.compress(section) + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for section in sections
    ]
    return b"".join([*parts, stream.flush()])


def unpack_columns(payload: bytes) -> Columns:
    reader = pa.BufferReader(zstandard.decompress(payload))
    n_records, n_columns = struct.unpack("<IB", reader.read(5))
    columns = []
    for type_code in reader.read(n_columns).decode():
        if type_code == "s":
            offsets = sizes_to_offsets(_decode_integers(reader, n_records)).astype(
                np.int32
            )
            columns.append(
                pa.StringArray.from_buffers(
                    n_records, pa.py_buffer(offsets), reader.read_buffer(offsets[-1])
                )
            )
        elif type_code == "d":
            columns.append(np.frombuffer(reader.read(8 * n_records), "<f8"))
        else:
            columns.append(_decode_integers(reader, n_records))
    return columns


def _encode_integers(values: np.ndarray) -> list[bytes]:
    values = values.astype("<u8")
    capped = np.minimum(values, _OVERFLOW_SENTINEL)
    return [
        *(capped.view(np.uint8)[byte::8].tobytes() for byte in range(3)),
        values[capped == _OVERFLOW_SENTINEL].tobytes(),
    ]


def _decode_integers(reader: pa.BufferReader, n_records: int) -> np.ndarray:
    values = np.zeros(n_records, "<i8")
    for byte in range(3):
        values.view(np.uint8)[byte::8] = np.frombuffer(reader.read(n_records), np.uint8)
    overflow_indices = np.flatnonzero(values == _OVERFLOW_SENTINEL)
    values[overflow_indices] = np.frombuffer(
        reader.read(8 * len(overflow_indices)), "<i8"
    )
    return values


def concat_columns(parts: Sequence[Columns]) -> Columns:
    return [
        (
            pa.concat_arrays(chunks)
            if isinstance(chunks[0], pa.Array)
            else np.concatenate(chunks)
        )
        for chunks in zip(*parts, strict=True)
    ]


def block(shard: int, kind: int, columns: Columns) -> pa.RecordBatch:
    """Pack columns into a single-row batch matching `BLOCK_SCHEMA`."""
    return _build_block_batch([shard], kind, [pack_columns(columns)])


def _build_block_batch(
    shard_ids: Sequence[int], kind: int, payloads: Sequence[bytes]
) -> pa.RecordBatch:
    key_columns = [
        pa.array(values, pa.int64()) for values in (shard_ids, [kind] * len(shard_ids))
    ]
    return pa.record_batch(
        [*key_columns, pa.array(payloads, pa.binary())], ["shard", "kind", "payload"]
    )


def read_blocks(
    batches: Iterable[pa.RecordBatch], batch_size: int = RECORDS_PER_BATCH
) -> Iterator[tuple[int, int, Columns]]:
    """Yield (shard, kind, columns), merging adjacent blocks with the same key until they reach `batch_size` records."""
    current_key, parts, n_records = None, [], 0
    for batch in batches:
        for shard, kind, payload in zip(
            batch["shard"].to_pylist(), batch["kind"].to_pylist(), batch["payload"]
        ):
            if parts and (current_key != (shard, kind) or n_records >= batch_size):
                merged = concat_columns(parts)
                parts = []
                n_records = 0
                yield *current_key, merged
            current_key = shard, kind
            parts.append(unpack_columns(payload.as_buffer()))
            n_records += len(parts[-1][0])
    if parts:
        yield *current_key, concat_columns(parts)


def repartition_by_shard(*block_dfs: DataFrame) -> DataFrame:
    """Union the blocks, repartition by shard, and sort each partition by shard and kind."""
    return (
        reduce(DataFrame.unionByName, block_dfs)
        .repartition("shard")
        .sortWithinPartitions("shard", "kind")
    )


@dataclass(frozen=True)
class ShardRouter:
    """Routes each record to one of `shards` shards.

    Each pass splits records at most `fan_out` ways, so blocks stay large regardless of the shard count. Each
    additional factor of `fan_out` shards adds one shuffle, which subdivides the shard ranges.
    """

    shards: int
    fan_out: int = 1024

    def send(
        self, kind: int, shard_ids: np.ndarray, columns: Columns
    ) -> pa.RecordBatch:
        """Partition records into blocks by `shard_ids` for the first routing pass. Runs on executors."""
        return _partition_records(self._strides()[0], kind, shard_ids, columns)

    def deliver(self, sent_df: DataFrame, *stored_dfs: DataFrame) -> DataFrame:
        """Route the blocks produced by `send` and co-locate them with `stored_dfs` using `repartition_by_shard`."""
        return repartition_by_shard(self._routed(sent_df), *stored_dfs)

    def deliver_evenly(
        self, sent_df: DataFrame, stored_df: DataFrame, bytes_per_task: int
    ) -> DataFrame:
        """Like `deliver`, but handle skew. Records may depend on their shard's stored blocks, but not on each other.

        Shards that receive more than `bytes_per_task` are salted across several tasks, with their stored blocks
        replicated to each. Measuring shard sizes requires materializing the sent blocks as an extra table.
        """
        n_tasks = int(sent_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        routed_df = store(self._routed(sent_df).withColumn("bytes", length("payload")))
        task_counts_df = routed_df.groupBy("shard").agg(
            ceil(F.sum("bytes") / bytes_per_task).alias("need")
        )
        skewed_df = broadcast(
            store(
                task_counts_df.where("need > 1")
                .orderBy(desc("need"))
                .limit(MAX_SKEWED_SHARDS)
            )
        )
        n_salts = least(coalesce("need", lit(1)), lit(n_tasks))

        def add_salt(blocks_df: DataFrame, salt: Column) -> DataFrame:
            return blocks_df.join(skewed_df, "shard", "left").select(
                "shard", "kind", "payload", salt.alias("copy")
            )

        salted_df = add_salt(routed_df, pmod(xxhash64("payload"), n_salts))
        replicated_df = add_salt(stored_df, explode(sequence(lit(0), n_salts - 1)))
        # Assign replicas to consecutive partitions so that no task receives a shard's stored blocks twice.
        partition_id = pmod(col("shard") + col("copy"), lit(n_tasks)).cast("int")
        return (
            salted_df.union(replicated_df)
            .repartitionById(n_tasks, partition_id)
            .drop("copy")
            .sortWithinPartitions("shard", "kind")
        )

    def _routed(self, blocks_df: DataFrame) -> DataFrame:
        for stride, next_stride in pairwise(self._strides()):
            shuffled_df = blocks_df.repartition(
                "shard", pmod(xxhash64("payload"), lit(stride))
            )
            blocks_df = shuffled_df.sortWithinPartitions("shard", "kind").mapInArrow(
                partial(_repartition_blocks, next_stride), BLOCK_SCHEMA
            )
        return blocks_df

    def _strides(self) -> list[int]:
        strides = [1]
        while strides[0] * self.fan_out < self.shards:
            strides.insert(0, strides[0] * self.fan_out)
        return strides


def _partition_records(
    stride: int, kind: int, shard_ids: np.ndarray, columns: Columns
) -> pa.RecordBatch:
    shard_ids = shard_ids.astype(np.int64)
    bucket_ids = shard_ids // stride
    order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0))), kind="stable"
    )
    columns = [
        column.take(order)
        for column in ([shard_ids, *columns] if stride > 1 else columns)
    ]
    bounds = find_run_boundaries(bucket_ids[order])
    payloads = [
        pack_columns([column[start:stop] for column in columns])
        for start, stop in pairwise(bounds.tolist())
    ]
    return _build_block_batch(bucket_ids[order[bounds[:-1]]], kind, payloads)


def _repartition_blocks(
    stride: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for _, kind, (shard_ids, *columns) in read_blocks(batches):
        yield _partition_records(stride, kind, shard_ids, columns)
