"""Exact substring deduplication across documents, using super-k-mer partitioning.

A window is a fixed number of consecutive words. Its minimiser is the smallest hash of its word n-grams, so identical
windows have the same minimiser, and adjacent windows usually do too. A run of windows with the same minimiser (a
super-k-mer) is shuffled to that minimiser's bucket as a single string, so each word is shuffled about three times
instead of once per window. Each bucket expands its super-k-mers into windows, sorts them and compares their words.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, collect_set, desc, struct

from lapsewatch.llm.arrays import (
    to_numpy_columns,
    members,
    sizes_to_offsets,
    hash_rows,
    find_run_boundaries,
    run_hashes,
    splitmix64_mix,
    sum_by_key,
)
from lapsewatch.llm.blocks import BLOCK_SCHEMA, ShardRouter, read_blocks
from lapsewatch.llm.staging import store
from lapsewatch.llm.words import Words, byte_lengths, iter_slices, iter_text_slices

MOST_HOT_MINIMISERS = 1_000_000

# Approximate number of samples that load estimation draws for a minimiser that would fill a whole bucket.
_SIGHTINGS_PER_BUCKET = 256
_FINDING_SCHEMA = "doc_id long, start long, stop long, window string"


def remove_repeated_passages(
    documents: DataFrame,
    window: int = 13,
    minimiser_words: int = 3,
    bucket_size: int = 50_000,
) -> DataFrame:
    """Remove each word covered by a window of `window` words that also occurs in a document with a smaller `doc_id`.

    Windows are compared on the original input, word for word and case-sensitively. Returns all rows and columns, with
    `text` holding the remaining words joined by single spaces, plus `n_words` (before removal), `n_removed` and
    `removed_spans` (ranges of removed word positions). Existing columns with those names are replaced.

    A null text has no words and becomes an empty string. Repeats within one id are kept. Rows that share an id are
    treated as duplicates and have the same word positions removed. Rows with a null id are excluded from matching.

    A bucket holds about `bucket_size` super-k-mers. A sampling pass finds hot minimisers, which are salted across
    extra buckets. A bucket that still overflows is processed in chunks. In both cases, each chunk emits only its
    first occurrence of a window as a candidate, and a final comparison of the candidates keeps the result exact.
    """
    if not 1 <= minimiser_words <= window:
        raise ValueError("minimiser_words must lie between 1 and the window's length")
    cutter = _SuperKmerSplitter(window, minimiser_words)
    texts = documents.where(col("doc_id").isNotNull())
    texts = texts.select(col("doc_id").cast("long"), col("text").cast("string"))
    buckets = _plan_buckets(texts, cutter, bucket_size)
    blocks = texts.mapInArrow(partial(_emit_super_kmers, cutter, buckets), BLOCK_SCHEMA)
    results = store(
        buckets.router.deliver(blocks).mapInArrow(
            partial(_find_repeats, window, buckets), _FINDING_SCHEMA
        )
    )

    min_doc_id = F.min("doc_id").over(Window.partitionBy("window")).alias("first_owner")
    candidates = results.where(col("window").isNotNull()).select("*", min_doc_id)
    cross_chunk_repeats = candidates.where(col("doc_id") > col("first_owner")).drop(
        "first_owner"
    )
    spans = store(
        cross_chunk_repeats.union(results.where(col("window").isNull()))
        .groupBy(col("doc_id").alias("owner"))
        .agg(collect_set(struct("start", "stop")).alias("spans"))
    )

    joined = documents.join(spans, documents["doc_id"] == spans["owner"], "left")
    deduped = joined.select(
        struct(documents["*"]).alias("row"),
        _remove_spans(col("text"), spans["spans"]).alias("cut"),
    )
    output_columns = {
        name: deduped["cut"][name]
        for name in ("text", "n_words", "n_removed", "removed_spans")
    }
    return (
        deduped.select("row.*", "cut").withColumns(output_columns).drop(deduped["cut"])
    )


@dataclass(frozen=True)
class _SuperKmerSplitter:
    window: int
    minimiser_words: int

    def super_kmers(
        self, words: Words
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return each super-k-mer's text index, start position within that text, word count and minimiser."""
        text_idx, start = members(np.maximum(words.counts - self.window + 1, 0))
        ngram_hashes = run_hashes(words.hashes(), self.minimiser_words)
        ngrams_per_window = self.window - self.minimiser_words + 1
        min_hashes = ngram_hashes[
            : max(len(ngram_hashes) - ngrams_per_window + 1, 0)
        ].copy()
        for shift in range(1, ngrams_per_window):
            np.minimum(
                min_hashes,
                ngram_hashes[shift : shift + len(min_hashes)],
                out=min_hashes,
            )
        minimiser = min_hashes[sizes_to_offsets(words.counts)[text_idx] + start]
        # Also split long runs, since a text that repeats one phrase has the same minimiser throughout.
        _, position_in_run = members(np.diff(find_run_boundaries(text_idx, minimiser)))
        first = np.flatnonzero(position_in_run % (2 * self.window) == 0)
        n_windows = np.diff(first, append=len(text_idx))
        return (
            text_idx[first],
            start[first],
            n_windows + self.window - 1,
            splitmix64_mix(minimiser[first]).view(np.int64),
        )


@dataclass(frozen=True)
class _BucketPlan:
    """The first `plain` buckets are partitioned by minimiser. The `hot` minimisers are salted across the rest."""

    size: int
    plain: int
    hot: np.ndarray
    router: ShardRouter

    def of(
        self, minimiser: np.ndarray, doc_id: np.ndarray, start: np.ndarray
    ) -> np.ndarray:
        salt = hash_rows([doc_id, start], len(start)).view(np.int64) % (
            self.router.shards - self.plain
        )
        is_hot = np.searchsorted(self.hot, minimiser, "right") > np.searchsorted(
            self.hot, minimiser
        )
        return np.where(is_hot, self.plain + salt, minimiser % self.plain)


def _plan_buckets(
    texts: DataFrame, cutter: _SuperKmerSplitter, bucket_size: int
) -> _BucketPlan:
    """Plan buckets by estimating each minimiser's load from a uniform sample of all super-k-mers.

    The estimate affects only load balancing, not correctness.
    """
    sample_every = max(bucket_size // _SIGHTINGS_PER_BUCKET, 1)

    def sample_loads(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            text_idx, start, _, minimiser = cutter.super_kmers(Words.of(batch["text"]))
            sample = minimiser[
                hash_rows([batch["doc_id"].to_numpy()[text_idx], start], len(text_idx))
                % sample_every
                == 0
            ]
            yield pa.record_batch(
                sum_by_key([sample], [np.full(len(sample), sample_every)]),
                ["minimiser", "load"],
            )

    partial_loads = texts.mapInArrow(sample_loads, "minimiser long, load long")
    loads = store(partial_loads.groupBy("minimiser").agg(F.sum("load").alias("load")))
    hot = (
        loads.where(col("load") > bucket_size / 2)
        .orderBy(desc("load"))
        .limit(MOST_HOT_MINIMISERS)
        .toArrow()
    )
    total_load = loads.agg(F.sum("load")).first()[0] or 0
    hot_load = int(hot["load"].to_numpy().sum())
    n_plain, n_salted = (
        max(math.ceil(load / bucket_size), 1)
        for load in (total_load - hot_load, hot_load)
    )
    return _BucketPlan(
        bucket_size,
        n_plain,
        np.sort(hot["minimiser"].to_numpy()),
        ShardRouter(n_plain + n_salted),
    )


def _emit_super_kmers(
    cutter: _SuperKmerSplitter, buckets: _BucketPlan, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_slices(batches):
        words = Words.of(batch["text"])
        text_idx, start, length, minimiser = cutter.super_kmers(words)
        doc_id = batch["doc_id"].to_numpy()[text_idx]
        super_kmers = words.phrases(
            sizes_to_offsets(words.counts)[text_idx] + start, length
        )
        yield buckets.router.send(
            0, buckets.of(minimiser, doc_id, start), [doc_id, start, super_kmers]
        )


def _find_repeats(
    window: int, buckets: _BucketPlan, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield repeated spans, plus candidate windows (with their text) that may have an earlier copy in another chunk."""
    previous_bucket = None
    for (bucket, _, columns), next_chunk in pairwise(
        chain(read_blocks(batches, 2 * buckets.size), [(None,)])
    ):
        doc_ids, starts, super_kmers = columns
        words = Words.of(super_kmers)
        row, offset = members(words.counts - window + 1)
        doc_id = doc_ids[row]
        start = starts[row] + offset
        first_word = sizes_to_offsets(words.counts)[row] + offset
        is_repeat = _has_earlier_copy(words.coded()[0], first_word, doc_id, window)

        repeat_ids = doc_id[is_repeat]
        positions = start[is_repeat]
        bounds = find_run_boundaries(repeat_ids, positions - np.arange(len(positions)))
        first, last = bounds[:-1], bounds[1:] - 1
        yield _build_repeats_batch(
            repeat_ids[first],
            positions[first],
            positions[last] + window,
            pa.nulls(len(first), pa.string()),
        )
        if bucket >= buckets.plain or bucket in (previous_bucket, next_chunk[0]):
            candidates = np.flatnonzero(~is_repeat)
            for indices in np.split(
                candidates, range(buckets.size, len(candidates), buckets.size)
            ):
                window_texts = words.phrases(
                    first_word[indices], np.full(len(indices), window)
                )
                yield _build_repeats_batch(
                    doc_id[indices],
                    start[indices],
                    start[indices] + window,
                    window_texts,
                )
        previous_bucket = bucket


def _build_repeats_batch(*columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    return pa.record_batch(list(columns), ["doc_id", "start", "stop", "window"])


def _has_earlier_copy(
    codes: np.ndarray, first_word: np.ndarray, doc_id: np.ndarray, window: int
) -> np.ndarray:
    """Return a mask of the windows that also occur in a document with a smaller id.

    Windows are sorted by hash, falling back to a sort by their words on a hash collision.
    """
    hashes = run_hashes(splitmix64_mix(codes + 1), window)[first_word]
    order = np.argsort(hashes)
    group_sizes = np.diff(find_run_boundaries(hashes[order]))
    order = order[np.repeat(group_sizes > 1, group_sizes)]

    def get_word_codes(indices: np.ndarray) -> list[np.ndarray]:
        starts = first_word[indices]
        return [codes[starts + shift] for shift in range(window)]

    bounds = find_run_boundaries(*get_word_codes(order))
    if len(bounds) - 1 > np.count_nonzero(group_sizes > 1):
        order = order[np.lexsort(get_word_codes(order))]
        bounds = find_run_boundaries(*get_word_codes(order))
    is_repeat = np.zeros(len(hashes), bool)
    is_repeat[order] = doc_id[order] > np.repeat(
        np.minimum.reduceat(doc_id[order], bounds[:-1]), np.diff(bounds)
    )
    return is_repeat


def _remove_spans(text: Column, spans: Column) -> Column:
    @arrow_udf(
        "text string, n_words long, n_removed long, removed_spans array<struct<start: long, stop: long>>"
    )
    def remove_spans_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, span_lists in batches:
            for row_slice in iter_slices(byte_lengths(texts)):
                yield _remove_spans_from_slice(
                    Words.of(texts[row_slice]), span_lists[row_slice]
                )

    return remove_spans_udf.asNondeterministic()(text.cast("string"), spans)


def _remove_spans_from_slice(words: Words, spans: pa.ListArray) -> pa.StructArray:
    offsets, (text_idx, position) = sizes_to_offsets(words.counts), members(
        words.counts
    )
    span_text_idx, _ = members(spans.value_lengths().fill_null(0).to_numpy())
    start_counts, stop_counts = (
        np.bincount(
            offsets[span_text_idx] + np.minimum(pos, words.counts[span_text_idx]),
            minlength=len(text_idx) + 1,
        )
        for pos in to_numpy_columns(
            pa.RecordBatch.from_struct_array(spans.flatten()), "start", "stop"
        )
    )
    is_removed = np.cumsum(start_counts - stop_counts)[:-1] > 0
    remaining_words = words.where(~is_removed)

    bounds = find_run_boundaries(text_idx, is_removed)
    first, length = (
        values[is_removed[bounds[:-1]]] for values in (bounds[:-1], np.diff(bounds))
    )
    merged_spans = pa.ListArray.from_arrays(
        np.searchsorted(first, offsets).astype(np.int32),
        pa.StructArray.from_arrays(
            [position[first], position[first] + length], ["start", "stop"]
        ),
    )
    fields = [
        remaining_words.joined(),
        words.counts,
        words.counts - remaining_words.counts,
        merged_spans,
    ]
    return pa.StructArray.from_arrays(
        fields, ["text", "n_words", "n_removed", "removed_spans"]
    )
