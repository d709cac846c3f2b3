"""Executor-side lookup and routing for the partitioned tables of a backoff language model.

Each order has an n-gram count table and a context table. Both are sharded by context, so a single shard can return
an n-gram's probability or its context's backoff weight. To limit skew, two size-bounded lookups are broadcast to
every task: frequent n-grams, which then need no shard lookup, and hot contexts, whose n-grams are salted across
several shards.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa

from lapsewatch.llm.arrays import members, sizes_to_offsets, hash_rows, splitmix64_mix
from lapsewatch.llm.blocks import Columns, ShardRouter, read_blocks
from lapsewatch.llm.words import Words

# End-of-text token. Also pads the context at the start of a text.
END = 0

# Block kinds, in the order a shard must process them. QUESTIONS blocks hold lookup requests.
COUNTS, CONTEXTS, QUESTIONS, SUMS = range(4)


class NgramLookup:
    """A lookup table keyed by the 64-bit hash of each row of token ids."""

    def __init__(self, ids: Columns = (), values: Columns = ()):
        self.ids, self.values = ids, values
        self._index = pd.Index(hash_rows(ids, len(values[0]) if values else 0))

    def get(self, keys: np.ndarray, *defaults: float | np.ndarray) -> list[np.ndarray]:
        """Look up `hash_rows` keys in the first `len(defaults)` value columns, using `defaults` for missing keys."""
        if self._index.empty:
            return [np.broadcast_to(default, keys.shape) for default in defaults]
        row_idx = self._index.get_indexer(keys)
        return [
            np.where(row_idx >= 0, column[row_idx], default)
            for column, default in zip(self.values, defaults)
        ]


def ngrams(
    texts: pa.Array, order: int, short_ids: NgramLookup
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each token's text index and the ids of the n-gram ending at that token.

    Words in `short_ids` use their short id, which compresses better. Other words use their hash with the sign bit set.
    """
    words = Words.of(texts, lower=True)
    codes, vocabulary = words.coded()
    hashes = (
        Words(vocabulary, np.array([len(vocabulary)])).hashes() | np.uint64(1 << 63)
    ).view(np.int64)
    (word_ids,) = short_ids.get(hash_rows([hashes], len(hashes)), hashes)
    tokens = np.insert(word_ids[codes], sizes_to_offsets(words.counts)[1:], END)
    text_idx, position = members(words.counts + 1)
    return text_idx, [
        np.where(position >= lag, np.roll(tokens, lag), END)
        for lag in range(order - 1, -1, -1)
    ]


def good_turing_discounts(types_by_count: Sequence[int]) -> np.ndarray:
    """Compute Katz's discount factors for counts 0 to k + 1 from the number of n-grams with each count.

    Counts above k are not discounted. If any factor falls outside (0, 1), as happens on tiny or repetitive corpora,
    k is lowered. If no k is valid, falls back to absolute discounting by 0.5.
    """
    types = np.asarray(types_by_count, float)
    factors = np.ones(len(types))
    with np.errstate(divide="ignore", invalid="ignore"):
        for k in range(len(types) - 2, 1, -1):
            count = np.arange(1, k + 1)
            correction = (k + 1) * types[k + 1] / types[1]
            candidates = (
                (count + 1) * types[count + 1] / (count * types[count]) - correction
            ) / (1 - correction)
            if ((candidates > 0) & (candidates < 1)).all():
                factors[count] = candidates
                return factors
    factors[1:-1] -= 0.5 / np.arange(1, len(types) - 1)
    return factors


@dataclass(frozen=True)
class NgramLevel:
    """Routing, discounts and broadcast lookups for one n-gram order, populated as its tables are built."""

    order: int
    router: ShardRouter
    # Number of shards that each hot context is salted across.
    spreads: NgramLookup
    discounts: np.ndarray | None = None
    # Context table rows for hot contexts: total count and backoff weight.
    busy: NgramLookup = field(default_factory=NgramLookup)
    # Frequent n-grams with their count and probability.
    frequent: NgramLookup = field(default_factory=NgramLookup)

    def context_shard(self, context: Columns, n_rows: int) -> np.ndarray:
        return hash_rows(context, n_rows) % np.uint64(self.router.shards)

    def shard(self, ids: Columns) -> np.ndarray:
        context_hash = hash_rows(ids[:-1], len(ids[-1]))
        (n_salts,) = self.spreads.get(context_hash, 1)
        return (
            context_hash + splitmix64_mix(ids[-1]) % n_salts.astype(np.uint64)
        ) % np.uint64(self.router.shards)

    def discounted(self, count: np.ndarray) -> np.ndarray:
        return count * self.discounts.take(count, mode="clip")

    def known(self, ids: Columns) -> list[np.ndarray]:
        """Return each n-gram's count and probability from the frequent n-gram lookup, or zeros if it is absent."""
        return self.frequent.get(hash_rows(ids, len(ids[0])), 0, 0.0)

    def ask(
        self, ids: Columns, metadata: Columns, wanted: np.ndarray
    ) -> pa.RecordBatch:
        """Route lookup requests for the `wanted` n-grams to their shards, passing the `metadata` columns through."""
        columns = [column[wanted] for column in (*ids, *metadata)]
        return self.router.send(QUESTIONS, self.shard(columns[: self.order]), columns)

    def shards(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple["Shard", int, Columns]]:
        """Yield (shard, kind, columns) for incoming blocks, where the shard holds the tables loaded so far."""
        shard = None
        for shard_id, kind, columns in read_blocks(batches):
            if shard is None or shard.number != shard_id:
                shard = Shard(self, shard_id)
            if kind == COUNTS:
                shard.counts = NgramLookup(columns[:-1], columns[-1:])
            elif kind == CONTEXTS:
                shard.contexts = NgramLookup(columns[:-2], columns[-2:])
            yield shard, kind, columns


@dataclass
class Shard:
    level: NgramLevel
    number: int
    counts: NgramLookup = field(default_factory=NgramLookup)
    contexts: NgramLookup = field(default_factory=NgramLookup)

    def answer(self, ids: Columns) -> tuple[np.ndarray, np.ndarray]:
        """Return each n-gram's count, and its probability if seen in training or its context's backoff weight if not."""
        context_hash = hash_rows(ids[:-1], len(ids[-1]))
        total, backoff = self.contexts.get(
            context_hash, *self.level.busy.get(context_hash, 1, 1.0)
        )
        (count,) = self.counts.get(hash_rows(ids, len(context_hash)), 0)
        return count, np.where(count > 0, self.level.discounted(count) / total, backoff)
