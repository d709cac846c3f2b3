"""Compact document fingerprints using one-permutation MinHash.

Each shingle is hashed once. The hash selects a bin, and each bin keeps its minimum (Li, Owen and Zhang, 2012). Empty
bins are filled from others by optimal densification (Shrivastava, 2017). Only the lowest bits of each bin are stored
(Li and König, 2010).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    conv,
    greatest,
    lit,
    sequence,
    shiftright,
    substring,
    transform,
    when,
)

from lapsewatch.llm.arrays import hash_rows, splitmix64_mix
from lapsewatch.llm.words import Words, map_texts

_EMPTY_BIN = np.iinfo(np.uint64).max
_PROBES_PER_BATCH = 1 << 16


@dataclass(frozen=True)
class OnePermutationMinHash:
    """Computes fingerprints of `bins` values, `bits` bits each, over shingles of `shingle_words` words.

    `fingerprint` and `similarity` return column expressions, so they preserve rows and other columns and need no
    shuffle.
    """

    bins: int = 256
    bits: int = 4
    shingle_words: int = 5
    seed: int = 0

    def __post_init__(self):
        if self.bits not in (1, 2, 4, 8) or self.bins < 1 or self.bins * self.bits % 32:
            raise ValueError(
                "bits must be 1, 2, 4 or 8, and bins times bits a positive multiple of 32"
            )

    def fingerprint(self, text: Column) -> Column:
        """Return the packed binary fingerprint of the whole text, with ASCII letters lowercased.

        Text shorter than `shingle_words` forms a single shingle. Null texts and texts without words all share
        the same fingerprint.
        """
        return map_texts(self.fingerprints, text, "binary")

    def similarity(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity (0 to 1) of two texts' shingles. Returns null if either fingerprint is null.

        The estimate is corrected for chance collisions: bins with different minima still match once in 2**bits times.
        """
        low_bit_mask = sum(1 << bit for bit in range(0, 32, self.bits))

        def xor_chunks(byte_pos: Column) -> Column:
            left_chunk, right_chunk = (
                conv(F.hex(substring(side, byte_pos, 4)), 16, 10).cast("long")
                for side in (left, right)
            )
            return left_chunk.bitwiseXOR(right_chunk)

        def add_mismatches(acc: Column, diff_bits: Column) -> Column:
            folded = diff_bits
            for shift in range(1, self.bits):
                folded = folded.bitwiseOR(shiftright(diff_bits, shift))
            return acc + bit_count(folded.bitwiseAND(low_bit_mask))

        byte_positions = sequence(lit(1), lit(self.bins * self.bits // 8), lit(4))
        n_mismatches = aggregate(
            transform(byte_positions, xor_chunks), lit(0), add_mismatches
        )
        estimate = 1 - n_mismatches / (self.bins * (1 - 2.0**-self.bits))
        return when(left.isNotNull() & right.isNotNull(), greatest(estimate, lit(0.0)))

    def fingerprints(self, texts: pa.Array) -> pa.Array:
        """Compute fingerprints for a batch of texts. This is the executor-side implementation of `fingerprint`."""
        signatures = self._densified(self._minima(Words.of(texts, lower=True)))
        # Hash each value with its bin index so collisions stay independent across bins densified from the same value.
        low_bytes = splitmix64_mix(
            signatures + np.arange(self.bins, dtype=np.uint64)
        ).astype(np.uint8)
        bits = np.unpackbits(
            low_bytes[:, :, None], axis=2, count=self.bits, bitorder="little"
        )
        return pa.array(
            map(bytes, np.packbits(bits.reshape(len(texts), -1), axis=1)), pa.binary()
        )

    def _minima(self, words: Words) -> np.ndarray:
        text_idx, starts, lengths = words.shingles(self.shingle_words)
        word_hashes = words.hashes() + np.uint64(self.seed)
        offsets = range(self.shingle_words)
        hashes = hash_rows(
            (
                word_hashes.take(starts + i, mode="clip") * (i < lengths)
                for i in offsets
            ),
            len(starts),
        )
        minima = np.full((len(words.counts), self.bins), _EMPTY_BIN)
        bin_idx = ((hashes >> 32) * np.uint64(self.bins) >> 32).astype(np.int64)
        np.minimum.at(minima.ravel(), text_idx * self.bins + bin_idx, hashes >> 1)
        minima[words.counts == 0] = 0
        return minima

    def _densified(self, minima: np.ndarray) -> np.ndarray:
        """Fill each empty bin from the first non-empty bin in its probe sequence, which is the same for all texts."""
        densified = minima.copy()
        is_occupied = minima != _EMPTY_BIN
        text_idx, empty_bin = np.nonzero(~is_occupied)
        n_probes = 0
        while len(text_idx):
            attempts = np.arange(
                n_probes,
                n_probes + min(max(_PROBES_PER_BATCH // len(text_idx), 1), self.bins),
            )
            probe_hashes = hash_rows(
                [np.arange(self.bins)[:, None], attempts], (self.bins, len(attempts))
            )
            probed_bins = (probe_hashes % np.uint64(self.bins)).astype(np.int64)[
                empty_bin
            ]
            source_bin = probed_bins[
                np.arange(len(text_idx)),
                is_occupied[text_idx[:, None], probed_bins].argmax(axis=1),
            ]
            densified[text_idx, empty_bin] = minima[text_idx, source_bin]
            still_empty = ~is_occupied[text_idx, source_bin]
            text_idx = text_idx[still_empty]
            empty_bin = empty_bin[still_empty]
            n_probes = n_probes + len(attempts)
        return densified
