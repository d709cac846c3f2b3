"""Byte-level BPE by dynamic programming over prefixes (van Antwerpen and Neubeck, 2024).

A token sequence is a valid BPE encoding if and only if every adjacent pair is the encoding of its own bytes. Each
prefix of a byte string therefore has exactly one valid last token: the one compatible with the last token of the
preceding prefix. Storing these tokens means an append only adds entries, and an edit only changes nearby entries.
"""

import math
from collections.abc import Callable, Hashable, Mapping
from functools import cached_property

MAX_CACHE_SIZE = 400_000
# Byte strings up to this length use the shared prefix cache. Longer ones get their own `PrefixTable`.
MAX_SHARED_LENGTH = 64
# Sentinel for the last token of the empty prefix.
START = -1

# A prime larger than any token id, used to pack a pair of ids into one integer.
_PAIR_BASE = 2_654_435_761


class BoundedCache(dict):
    """A memoization cache for a single-argument function, cleared whenever it is full."""

    def __init__(self, compute: Callable):
        super().__init__()
        self._compute = compute

    def __missing__(self, key: Hashable):
        if len(self) >= MAX_CACHE_SIZE:
            self.clear()
        result = self[key] = self._compute(key)
        return result


class Vocabulary:
    """A BPE vocabulary whose ranks serve as both token ids and merge order."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()} | {START: b""}
        self.longest = max(map(len, ranks))
        self._valid_pairs = BoundedCache(self._merges_back_into)
        self._last_tokens = BoundedCache(self._shared_last_token)

    def encode(self, data: bytes) -> list[int]:
        if len(data) > MAX_SHARED_LENGTH:
            return PrefixTable(self, data).ids()
        ids = []
        last_tokens = self._last_tokens
        tokens = self.tokens
        while data:
            ids.append(last_id := last_tokens[data])
            data = data.removesuffix(tokens[last_id])
        return ids[::-1]

    def last_token(
        self, suffix: bytes, get_previous_token: Callable[[int], int]
    ) -> int:
        """Return the valid last token of a prefix ending in `suffix`.

        `get_previous_token(n)` must return the last token of the prefix that is `n` bytes shorter.
        """
        for length in self._lengths_by_ending.get(suffix[-3:], (2, 1)):
            if (
                length <= len(suffix)
                and (token := self.ranks.get(suffix[-length:])) is not None
            ):
                if self._valid_pairs[get_previous_token(length) * _PAIR_BASE + token]:
                    return token
        return START

    @cached_property
    def _lengths_by_ending(self) -> dict[bytes, list[int]]:
        lengths_by_suffix = {}
        for token in filter(None, self.ranks):
            lengths_by_suffix.setdefault(token[-3:], {2, 1}).add(len(token))
        return {
            suffix: sorted(lengths, reverse=True)
            for suffix, lengths in lengths_by_suffix.items()
        }

    def _shared_last_token(self, prefix: bytes) -> int:
        return self.last_token(
            prefix, lambda length: self._last_tokens[prefix[:-length]]
        )

    def _merges_back_into(self, pair: int) -> bool:
        """Return whether BPE-encoding the concatenated bytes of two tokens yields the same two tokens."""
        left, right = map(self.tokens.get, divmod(pair, _PAIR_BASE))
        data, get_rank = left + right, self.ranks.get
        bounds = list(range(len(data) + 1))
        merges = [get_rank(data[i : i + 2], math.inf) for i in range(len(data) - 1)]
        while (
            merges
            and (min_rank := min(merges)) < math.inf
            and bounds[(i := merges.index(min_rank)) + 1] != len(left)
        ):
            del bounds[i + 1], merges[i]
            for neighbour in (i - 1, i):
                if 0 <= neighbour < len(merges):
                    merges[neighbour] = get_rank(
                        data[bounds[neighbour] : bounds[neighbour + 2]], math.inf
                    )
        return merges == ([math.inf] if left else [])


class PrefixTable:
    """A byte string of any length, with the last token of each of its prefixes."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.data = bytearray()
        self._vocabulary = vocabulary
        self._last_tokens = [START]
        self.append(data)

    def ids(self, length: int | None = None) -> list[int]:
        """Return the token ids of the first `length` bytes, or of all bytes by default."""
        ids = []
        end = len(self.data) if length is None else length
        while end:
            ids.append(self._last_tokens[end])
            end -= len(self._vocabulary.tokens[ids[-1]])
        return ids[::-1]

    def append(self, data: bytes) -> None:
        self.data += data
        self._fill(len(self.data))

    def replace(self, start: int, stop: int, replacement: bytes) -> int:
        """Replace the bytes from `start` to `stop` and return the number of entries recomputed.

        An entry depends only on a window of earlier entries, bounded by the maximum token length. Recomputation
        stops once a full window matches its old values, since all later entries are then unchanged.
        """
        old_entries = self._last_tokens[stop + 1 :]
        window = self._vocabulary.longest
        n_done = 0
        self.data[start:stop] = replacement
        del self._last_tokens[start + 1 :]
        while True:
            n_done = min(n_done + window, len(old_entries))
            self._fill(start + len(replacement) + n_done)
            if (
                n_done == len(old_entries)
                or self._last_tokens[-window:] == old_entries[n_done - window : n_done]
            ):
                self._last_tokens += old_entries[n_done:]
                return len(replacement) + n_done

    def _fill(self, stop: int) -> None:
        vocabulary = self._vocabulary
        entries = self._last_tokens
        for end in range(len(entries), stop + 1):
            suffix = bytes(self.data[max(end - vocabulary.longest, 0) : end])
            entries.append(
                vocabulary.last_token(suffix, lambda length: entries[-length])
            )
