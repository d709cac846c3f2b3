"""Executor-side NumPy and Arrow helpers shared by several operators."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which every input bit affects every output bit."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def hash_rows(
    columns: Iterable[np.ndarray], shape: int | tuple[int, ...]
) -> np.ndarray:
    """Compute a uint64 hash for each row of integer columns. With no columns, all rows get the same hash."""
    hashes = np.zeros(shape, np.uint64)
    for column in columns:
        hashes = splitmix64_mix(hashes + column.astype(np.uint64) + _ODD_MULTIPLIER)
    return hashes


def run_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of `window_size` consecutive hashes."""
    n_windows = max(len(hashes) - window_size + 1, 0)
    combined = np.zeros(n_windows, np.uint64)
    for offset in range(window_size):
        combined *= _ODD_MULTIPLIER
        combined += hashes[offset : offset + n_windows]
    return splitmix64_mix(combined)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive group, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def members(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group index and position within its group, given the sizes of consecutive groups."""
    group_ids = np.repeat(np.arange(len(sizes)), sizes)
    return group_ids, np.arange(len(group_ids)) - sizes_to_offsets(sizes)[group_ids]


def find_run_boundaries(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the end offset of the last."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def sum_by_key(
    keys: Sequence[np.ndarray], values: Sequence[np.ndarray]
) -> list[np.ndarray]:
    """Group rows by the hash of `keys` and return the key columns followed by the sums of each column in `values`."""
    n_rows = len(values[0])
    group_ids, unique_hashes = pd.factorize(hash_rows(keys, n_rows))
    representative_rows = np.empty(len(unique_hashes), np.int64)
    representative_rows[group_ids] = np.arange(n_rows)
    sums = [
        np.bincount(group_ids, column, len(unique_hashes)).astype(column.dtype)
        for column in values
    ]
    return [key[representative_rows] for key in keys] + sums


def to_numpy_columns(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by integer keys so no group spans batches. Yield each batch with its group boundaries."""
    pending = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        bounds = find_run_boundaries(*to_numpy_columns(batch, *keys))
        if len(bounds) > 2:
            yield batch.slice(0, bounds[-2]), bounds[:-1]
        pending = [batch.slice(bounds[-2])]
    for batch in pending:
        yield batch, np.array([0, len(batch)])
