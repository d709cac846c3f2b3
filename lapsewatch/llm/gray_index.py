"""A hierarchical Hamming index over fingerprints in Gray order (Tang et al., 2015).

Neighbours in Gray order share many bits. Each node stores the bits common to all fingerprints in its subtree,
excluding those stored by an ancestor. A search accumulates the Hamming distance as it descends and prunes a subtree
once the distance exceeds the limit.
"""

from collections.abc import Iterator

import numpy as np

FAN_OUT = 4
_VISITS_PER_BATCH = 1 << 16


def find_common_bits(
    codes: np.ndarray, group_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mask and values of the bits shared by each group of consecutive codes."""
    starts = np.arange(0, len(codes), group_size)
    and_bits = np.bitwise_and.reduceat(codes, starts)
    or_bits = np.bitwise_or.reduceat(codes, starts)
    return ~(and_bits ^ or_bits), and_bits


class GrayIndex:
    """An index over one page: a bounded, non-empty sequence of unsigned codes in Gray order."""

    def __init__(self, codes: np.ndarray):
        self._spans = [1]
        while self._spans[0] < len(codes):
            self._spans.insert(0, self._spans[0] * FAN_OUT)
        self._levels = []
        parent_mask = np.zeros(1, np.uint64)
        for span in self._spans:
            mask, pattern = find_common_bits(codes, span)
            self._levels.append(
                (mask & ~parent_mask[np.arange(len(mask)) // FAN_OUT], pattern)
            )
            parent_mask = mask

    def search(
        self,
        queries: np.ndarray,
        max_distance: int,
        exact_bits: int,
        first_place: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (query indices, code indices) for pairs within Hamming distance `max_distance`, in bounded chunks.

        A code must match its query on the `exact_bits` mask, and its index must be at least that query's `first_place`.
        """
        zeros = np.zeros(len(queries), np.int64)
        stack = [(0, np.arange(len(queries)), zeros, zeros.astype(np.uint8))]
        while stack:
            depth, query, node, distance = stack.pop()
            mask, pattern = self._levels[depth]
            diff_bits = (queries[query] ^ pattern.take(node, mode="clip")) & mask.take(
                node, mode="clip"
            )
            distance = distance + np.bitwise_count(diff_bits)
            in_range = (node < len(mask)) & (
                (node + 1) * self._spans[depth] > first_place[query]
            )
            active = np.flatnonzero(
                in_range
                & (distance <= max_distance)
                & (diff_bits & np.uint64(exact_bits) == 0)
            )
            if depth == len(self._levels) - 1:
                yield query[active], node[active]
                continue
            for start in range(0, len(active), _VISITS_PER_BATCH):
                chunk = active[start : start + _VISITS_PER_BATCH]
                children = (node[chunk, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
                stack.append(
                    (
                        depth + 1,
                        query[chunk].repeat(FAN_OUT),
                        children,
                        distance[chunk].repeat(FAN_OUT),
                    )
                )
