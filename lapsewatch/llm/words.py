"""Whitespace tokenization. A word is a run of characters other than ASCII whitespace; null text has no words."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, regexp_count

from lapsewatch.llm.arrays import members, sizes_to_offsets, find_run_boundaries

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Limit how much text a task processes at once, regardless of Spark's batch size. A slice may run over by one text.
SLICE_BYTES = 2 << 20
SLICE_ROWS = 2048


def word_count(text: Column) -> Column:
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def iter_slices(row_sizes: np.ndarray) -> Iterator[slice]:
    """Yield consecutive row ranges sized by `SLICE_BYTES` and `SLICE_ROWS`, given each row's size in bytes."""
    bounds = find_run_boundaries(sizes_to_offsets(row_sizes)[:-1] // SLICE_BYTES)
    for start, stop in pairwise(bounds.tolist()):
        for slice_start in range(start, stop, SLICE_ROWS):
            yield slice(slice_start, min(slice_start + SLICE_ROWS, stop))


def iter_text_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each batch with `iter_slices`, based on the byte lengths of its `text` column."""
    for batch in batches:
        for row_slice in iter_slices(byte_lengths(batch["text"])):
            yield batch[row_slice]


def map_texts(
    transform: Callable[[pa.Array], pa.Array], text: Column, result_type: str
) -> Column:
    """Apply `transform` to slices of a text column, producing one value per row. Nulls are treated as empty strings."""

    @arrow_udf(result_type)
    def transform_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in iter_slices(byte_lengths(texts)):
                yield transform(texts[row_slice])

    # Marked nondeterministic only so the optimizer does not evaluate the UDF again for a filter on its result.
    return transform_batches.asNondeterministic()(
        coalesce(text.cast("string"), lit(""))
    )


def byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy()


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts, stored as a flat array of words and a word count per text."""

    flat: pa.StringArray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, lower: bool = False) -> "Words":
        """Tokenize `texts`. `lower` lowercases ASCII letters only."""
        trimmed = pc.ascii_trim_whitespace(
            (pc.ascii_lower(texts) if lower else texts).cast(pa.string())
        )
        word_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        return cls(
            word_lists.flatten(),
            pc.list_value_length(word_lists).fill_null(0).to_numpy().astype(np.int64),
        )

    def coded(self) -> tuple[np.ndarray, pa.StringArray]:
        """Dictionary-encode the words and return the indices and the vocabulary."""
        encoded = self.flat.dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def hashes(self) -> np.ndarray:
        indices, vocab = self.coded()
        vocab_bytes = vocab.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )[indices]

    def shingles(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each shingle's text index, start offset and word count.

        A text with fewer than `length` words produces one shingle; an empty text produces none.
        """
        text_idx, position = members(
            np.maximum(self.counts - length + 1, self.counts > 0)
        )
        return (
            text_idx,
            sizes_to_offsets(self.counts)[text_idx] + position,
            np.minimum(self.counts, length)[text_idx],
        )

    def phrases(self, starts: np.ndarray, lengths: np.ndarray) -> pa.StringArray:
        """Return the space-joined words of each span defined by `starts` and `lengths`."""
        phrase_idx, position = members(lengths)
        return Words(self.flat.take(starts[phrase_idx] + position), lengths).joined()

    def where(self, mask: np.ndarray) -> "Words":
        return Words(
            self.flat.filter(mask),
            np.diff(sizes_to_offsets(mask)[sizes_to_offsets(self.counts)]),
        )

    def joined(self) -> pa.StringArray:
        """Join each text's words with single spaces."""
        return pc.binary_join(
            pa.ListArray.from_arrays(
                sizes_to_offsets(self.counts).astype(np.int32), self.flat
            ),
            " ",
        )
