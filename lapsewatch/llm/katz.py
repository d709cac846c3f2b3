"""Distributed training and scoring of a word n-gram language model with Katz backoff (Katz, 1987).

    P(w | h) = d(c) * c / total(h)     if the n-gram h w was seen c times
             = backoff(h) * P(w | h')  otherwise, where h' is h without its first word

d is the Good-Turing discount, and backoff(h) normalizes the probabilities given h to sum to exactly 1. The mass
discounted from unigrams is assigned to a single unknown word. If a context has no discounted mass, its total is
incremented by one, so no token ever has zero probability. N-grams are not pruned.

A text is tokenized into words, with ASCII letters lowercased, plus one end token. Null text is treated as empty.
"""

import json
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, nullif, octet_length
from pyspark.sql.types import StructType

from lapsewatch.llm.arrays import hash_rows, splitmix64_mix, sum_by_key
from lapsewatch.llm.blocks import (
    BLOCK_SCHEMA,
    Columns,
    ShardRouter,
    block,
    repartition_by_shard,
    concat_columns,
    read_blocks,
    unpack_columns,
)
from lapsewatch.llm.ngram_tables import (
    CONTEXTS,
    COUNTS,
    END,
    QUESTIONS,
    SUMS,
    NgramLevel,
    NgramLookup,
    good_turing_discounts,
    ngrams,
)
from lapsewatch.llm.staging import store
from lapsewatch.llm.words import iter_text_slices
from lapsewatch.sources.files import Location
from lapsewatch.sources.scratch import scratch_folder

_MIN_FREQUENT_COUNT = 32
_MIN_CONTEXTS_PER_SHARD = 8
_DOCUMENTS_PER_SHARD = 20_000
# Represents a null `doc_id` inside blocks.
_NULL_ID_SENTINEL = -(2**63)

# Maps an n-gram order and the output of `Shard.answer` to each token's contribution to its document's sums.
Measure = Callable[[int, np.ndarray, np.ndarray], list[np.ndarray]]
Batches = Iterable[pa.RecordBatch]


@dataclass(frozen=True)
class KatzSettings:
    """Model settings. `order` and `max_discounted` (Katz's k) define the model; the rest only affect table layout.

    Each shard holds the n-grams of about `shard_size` tokens. A frequent n-gram accounts for at least one in
    `max_frequent` tokens, so at most `max_frequent` n-grams per order are broadcast to the tasks.
    """

    order: int = 2
    max_discounted: int = 5
    shard_size: int = 1_000_000
    max_frequent: int = 2_000_000


@dataclass(frozen=True)
class _Tables:
    level: NgramLevel
    counts: DataFrame
    contexts: DataFrame

    def beside(
        self, requests: DataFrame, bytes_per_task: int | None = None
    ) -> DataFrame:
        if bytes_per_task:
            return self.level.router.deliver_evenly(
                requests, self.counts.union(self.contexts), bytes_per_task
            )
        return self.level.router.deliver(requests, self.counts, self.contexts)


@dataclass(frozen=True)
class KatzModel:
    """A model fitted on `n_tokens` tokens (`n_types` distinct), with tables for each order in ascending order.

    Both scoring methods return one row per distinct `doc_id`, including null. Texts that share an id are scored
    separately and summed. Other columns are ignored.

    Lookups can be skewed: the scored corpus may be much larger than the training corpus, or repeat a phrase unseen
    in training. A shard that receives more than `question_bytes` of lookup requests is therefore replicated to
    several tasks, which split the requests.
    """

    n_tokens: int
    n_types: int
    short_ids: NgramLookup
    tables: Sequence[_Tables]
    question_bytes: int | None = 32 << 20

    def for_own_corpus(self) -> "KatzModel":
        """Return a copy without skew handling, for cheaper scoring of a corpus that is mostly training data.

        Scores are unchanged. N-grams common in such a corpus are already broadcast and generate no lookup
        requests, so there is no need to measure the load on each shard.
        """
        return replace(self, question_bytes=None)

    def score(self, documents: DataFrame) -> DataFrame:
        """Return each document's `n_tokens` and log10 probability `score`. A model fitted on no texts scores 0."""

        def measure(
            order: int, count: np.ndarray, factor: np.ndarray
        ) -> list[np.ndarray]:
            return [(count > 0) | (order == 1), np.log10(factor)]

        return self._sum_over_tokens(
            documents, self.tables, measure, "n_tokens long, score double"
        )

    def unigram_baseline(
        self, documents: DataFrame, smoothing: float = 0.1
    ) -> DataFrame:
        """Return each document's in-vocabulary token count `n_known` and unigram log10 probability `base_score`.

        Uses additive smoothing: `smoothing` is added to every count, including that of the unknown word.
        """
        total = self.n_tokens + smoothing * (self.n_types + 1)

        def measure(
            order: int, count: np.ndarray, factor: np.ndarray
        ) -> list[np.ndarray]:
            return [count > 0, np.log10((count + smoothing) / total)]

        return self._sum_over_tokens(
            documents, self.tables[:1], measure, "n_known long, base_score double"
        )

    def _sum_over_tokens(
        self,
        documents: DataFrame,
        order_tables: Sequence[_Tables],
        measure: Measure,
        sums_schema: str,
    ) -> DataFrame:
        """Sum `measure` per document, starting each token at the highest order and backing off on unseen n-grams."""
        emit_requests = partial(
            _emit_lookup_requests, order_tables[-1].level, self.short_ids, measure
        )
        requests = _select_texts(documents).mapInArrow(emit_requests, BLOCK_SCHEMA)
        partial_sums = []
        to_documents = ShardRouter(documents.count() // _DOCUMENTS_PER_SHARD + 1)
        for tables in reversed(order_tables):
            lower = (
                order_tables[tables.level.order - 2].level
                if tables.level.order > 1
                else None
            )
            serve_requests = partial(
                _serve_lookup_requests, tables.level, lower, measure, to_documents
            )
            responses = store(
                tables.beside(requests, self.question_bytes).mapInArrow(
                    serve_requests, BLOCK_SCHEMA
                )
            )
            partial_sums.append(responses.where(col("kind") == SUMS))
            requests = responses.where(col("kind") == QUESTIONS)
        schema = StructType.fromDDL(f"doc_id long, {sums_schema}")
        totals = to_documents.deliver(reduce(DataFrame.union, partial_sums)).mapInArrow(
            partial(_sum_by_document, schema.names), schema
        )
        return store(
            totals.withColumn("doc_id", nullif("doc_id", lit(_NULL_ID_SENTINEL)))
        )


def fit_katz(
    documents: DataFrame,
    settings: KatzSettings = KatzSettings(),
    folder: str | None = None,
) -> KatzModel:
    """Fit a model on `text`, including duplicate rows. Tables are written to a new `folder`, or to scratch space."""
    if settings.order < 1:
        raise ValueError("The order must be at least 1")
    spark = documents.sparkSession
    texts = documents.select(col("text").cast("string"))
    folder = folder or scratch_folder(spark)
    # Unigrams repeat far more often than longer n-grams, so a unigram shard can cover much more text.
    n_unigram_shards = (texts.agg(F.sum(octet_length("text"))).first()[0] or 0) // (
        32 * settings.shard_size
    ) + 1
    model = _build_model(
        texts,
        settings,
        n_unigram_shards,
        lambda name, df: store(df, f"{folder}/{name}"),
    )
    Location(spark, f"{folder}/model.json").create(
        json.dumps([asdict(settings), n_unigram_shards])
    )
    return model


def load_katz(spark: SparkSession, folder: str) -> KatzModel:
    """Load the model that `fit_katz` saved to `folder`."""
    settings, n_unigram_shards = json.loads(
        Location(spark, f"{folder}/model.json").text()
    )
    empty_df = spark.range(0).select(lit("").alias("text"))

    def load_table(name: str, _: DataFrame) -> DataFrame:
        return spark.read.schema(BLOCK_SCHEMA).parquet(f"{folder}/{name}")

    return _build_model(
        empty_df, KatzSettings(**settings), n_unigram_shards, load_table
    )


def _build_model(
    texts: DataFrame,
    settings: KatzSettings,
    n_unigram_shards: int,
    materialize: Callable[[str, DataFrame], DataFrame],
) -> KatzModel:
    """Build each order from unigrams up. `materialize` maps a table's name and lazy DataFrame to the stored table."""
    level = NgramLevel(
        1,
        ShardRouter(n_unigram_shards),
        spreads=NgramLookup([], [np.array([n_unigram_shards])]),
    )
    short_ids, order_tables = NgramLookup(), []
    for order in range(1, settings.order + 1):
        partial_counts = texts.mapInArrow(
            partial(_emit_partial_counts, level, short_ids), BLOCK_SCHEMA
        )
        merged_counts = level.router.deliver(partial_counts).mapInArrow(
            partial(_merge_counts, level), BLOCK_SCHEMA
        )
        counts = materialize(f"counts-{order}", merged_counts)
        types_by_count, n_tokens = _compute_count_histogram(
            counts, settings.max_discounted + 2
        )
        level = replace(level, discounts=good_turing_discounts(types_by_count[:-1]))
        contexts = materialize(
            f"contexts-{order}",
            _compute_backoff_weights(
                level, counts, order_tables[-1] if order_tables else None
            ),
        )
        level = _with_broadcast_lookups(
            level,
            counts,
            contexts,
            max(n_tokens / settings.max_frequent, _MIN_FREQUENT_COUNT),
        )
        if order == 1:
            n_types = int(types_by_count.sum())
            short_ids = _assign_short_ids(level.frequent)
            level = replace(
                level, frequent=NgramLookup(short_ids.values, level.frequent.values)
            )
        order_tables.append(_Tables(level, counts, contexts))
        level = _build_next_level(
            level, order_tables[0].level, n_tokens, settings.shard_size
        )
    return KatzModel(n_tokens, n_types, short_ids, order_tables)


def _with_broadcast_lookups(
    level: NgramLevel, counts: DataFrame, contexts: DataFrame, least_count: float
) -> NgramLevel:
    """Attach the lookups broadcast to every task: hot contexts, and n-grams seen at least `least_count` times."""
    *ids, total, backoff = _collect_records(
        contexts, partial(_filter_hot_contexts, level), level.order + 1
    )
    level = replace(level, busy=NgramLookup(ids, [total, backoff]))
    filter_frequent = partial(_filter_frequent_ngrams, level, least_count)
    *ids, count, probability = _collect_records(
        repartition_by_shard(counts, contexts), filter_frequent, level.order + 2
    )
    return replace(level, frequent=NgramLookup(ids, [count, probability]))


def _assign_short_ids(frequent_words: NgramLookup) -> NgramLookup:
    """Assign ids to the frequent words in descending order of count, starting at 1."""
    (hashes,), (count, _) = frequent_words.ids, frequent_words.values
    return NgramLookup(
        [hashes],
        [np.where(hashes == END, END, np.argsort(np.lexsort([hashes, -count])) + 1)],
    )


def _build_next_level(
    level: NgramLevel, unigram_level: NgramLevel, n_tokens: int, shard_size: int
) -> NgramLevel:
    """Build the next order's shard layout, salting hot contexts across several shards.

    An n-gram's count is its frequency as a context in the next order. Each text also starts with an all-`END` context.
    """
    n_texts, _ = unigram_level.known([np.array([END])])
    contexts = [np.append(column, END) for column in level.frequent.ids]
    *contexts, context_counts = sum_by_key(
        contexts, [np.append(level.frequent.values[0], n_texts)]
    )
    router = ShardRouter(max(math.ceil(n_tokens / shard_size), 1))
    n_salts = np.minimum(
        _MIN_CONTEXTS_PER_SHARD * context_counts // shard_size + 1, router.shards
    )
    return NgramLevel(
        level.order + 1,
        router,
        NgramLookup(
            [column[n_salts > 1] for column in contexts], [n_salts[n_salts > 1]]
        ),
    )


def _select_texts(documents: DataFrame) -> DataFrame:
    doc_id = coalesce(col("doc_id").cast("long"), lit(_NULL_ID_SENTINEL))
    return documents.select(doc_id.alias("doc_id"), col("text").cast("string"))


def _collect_records(
    blocks: DataFrame, filter_fn: Callable[[Batches], Batches], n_columns: int
) -> Columns:
    """Collect the records selected by `filter_fn` to the driver. The selection must be bounded in size."""
    payloads = blocks.mapInArrow(filter_fn, BLOCK_SCHEMA).toArrow()["payload"]
    return concat_columns(
        [
            [np.zeros(0, np.int64)] * n_columns,
            *(unpack_columns(payload.as_buffer()) for payload in payloads),
        ]
    )


def _sum_by_shard(batches: Batches, n_keys: int) -> Iterator[tuple[int, Columns]]:
    """Sum each shard's records by key incrementally, so memory scales with distinct keys rather than record count."""

    def merge_chunks(chunks: list[Columns]) -> Columns:
        columns = concat_columns(chunks)
        return sum_by_key(columns[:n_keys], columns[n_keys:])

    for shard_id, shard_blocks in groupby(read_blocks(batches), itemgetter(0)):
        buffer = []
        for *_, columns in shard_blocks:
            if sum(len(chunk[0]) for chunk in buffer[1:]) > 2 * sum(
                len(chunk[0]) for chunk in buffer[:1]
            ):
                buffer = [merge_chunks(buffer)]
            buffer.append(columns)
        yield shard_id, merge_chunks(buffer)


def _emit_partial_counts(
    level: NgramLevel, short_ids: NgramLookup, batches: Batches
) -> Batches:
    for batch in iter_text_slices(batches):
        text_idx, ids = ngrams(batch["text"], level.order, short_ids)
        partial_counts = sum_by_key(ids, [np.ones(len(text_idx), np.int64)])
        yield level.router.send(
            COUNTS, level.shard(partial_counts[:-1]), partial_counts
        )


def _merge_counts(level: NgramLevel, batches: Batches) -> Batches:
    for shard_id, columns in _sum_by_shard(batches, level.order):
        by_first_word = np.argsort(columns[0])
        yield block(shard_id, COUNTS, [column[by_first_word] for column in columns])


def _compute_count_histogram(
    counts: DataFrame, max_count: int
) -> tuple[np.ndarray, int]:
    """Return a histogram of n-gram counts, clipped at `max_count`, and the total token count."""

    def emit_partial_histograms(batches: Batches) -> Batches:
        for *_, (*_, count) in read_blocks(batches):
            yield pa.record_batch(
                sum_by_key(
                    [np.minimum(count, max_count)], [np.ones_like(count), count]
                ),
                names,
            )

    names = ["count", "types", "tokens"]
    types_by_count = np.zeros(max_count + 1, np.int64)
    n_tokens = 0
    partial_histograms = counts.mapInArrow(
        emit_partial_histograms, "count long, types long, tokens long"
    )
    for count, types, tokens in (
        partial_histograms.groupBy("count").sum("types", "tokens").collect()
    ):
        types_by_count[count], n_tokens = types, n_tokens + tokens
    return types_by_count, n_tokens


def _compute_backoff_weights(
    level: NgramLevel, counts: DataFrame, lower_tables: _Tables | None
) -> DataFrame:
    """Compute each context's total count and backoff weight.

    The weight is the mass reserved by discounting, divided by the lower-order mass of words unseen in the context.
    """
    lower = lower_tables and lower_tables.level

    def route_context_sums(context: Columns, *values: np.ndarray) -> pa.RecordBatch:
        sums = sum_by_key(context, values)
        return level.router.send(
            SUMS, level.context_shard(sums[: len(context)], len(sums[-1])), sums
        )

    def emit_local_sums(batches: Batches) -> Batches:
        for *_, (*ids, count) in read_blocks(batches):
            lower_mass = lower.known(ids[1:])[1] if lower else np.zeros(len(count))
            yield route_context_sums(
                ids[:-1], count, count - level.discounted(count), lower_mass
            )

    def emit_lower_order_requests(batches: Batches) -> Batches:
        for *_, (first_id, *suffix_ids, _) in read_blocks(batches):
            yield lower.ask(
                suffix_ids, [first_id], wanted=lower.known(suffix_ids)[0] == 0
            )

    def emit_lower_order_sums(batches: Batches) -> Batches:
        for shard, kind, (*suffix_ids, first_id) in lower.shards(batches):
            if kind == QUESTIONS:
                zeros = np.zeros(len(first_id), np.int64)
                yield route_context_sums(
                    [first_id, *suffix_ids[:-1]],
                    zeros,
                    zeros.astype(float),
                    shard.answer(suffix_ids)[1],
                )

    def normalize(batches: Batches) -> Batches:
        for shard_id, (*context, total, reserved_count, lower_mass) in _sum_by_shard(
            batches, level.order - 1
        ):
            total = total + (reserved_count == 0)
            reserved_count = reserved_count + (reserved_count == 0)
            yield block(
                shard_id,
                CONTEXTS,
                [*context, total, reserved_count / total / (1 - lower_mass)],
            )

    partial_sums = counts.mapInArrow(emit_local_sums, BLOCK_SCHEMA)
    if lower:
        routed_requests = lower_tables.beside(
            counts.mapInArrow(emit_lower_order_requests, BLOCK_SCHEMA)
        )
        partial_sums = partial_sums.union(
            routed_requests.mapInArrow(emit_lower_order_sums, BLOCK_SCHEMA)
        )
    return level.router.deliver(partial_sums).mapInArrow(normalize, BLOCK_SCHEMA)


def _filter_hot_contexts(level: NgramLevel, batches: Batches) -> Batches:
    for shard_id, kind, columns in read_blocks(batches):
        (n_salts,) = level.spreads.get(hash_rows(columns[:-2], len(columns[-1])), 1)
        if (n_salts > 1).any():
            yield block(shard_id, kind, [column[n_salts > 1] for column in columns])


def _filter_frequent_ngrams(
    level: NgramLevel, least_count: float, batches: Batches
) -> Batches:
    for shard_id, shard_blocks in groupby(
        level.shards(batches), lambda shard_block: shard_block[0].number
    ):
        *_, (shard, _, _) = shard_blocks
        if (
            shard.counts.values
            and (is_frequent := shard.counts.values[0] >= least_count).any()
        ):
            ids = [column[is_frequent] for column in shard.counts.ids]
            yield block(shard_id, COUNTS, [*ids, *shard.answer(ids)])


def _resolve_or_request_ngrams(
    level: NgramLevel,
    measure: Measure,
    ids: Columns,
    doc_id: np.ndarray,
    term_freq: np.ndarray,
) -> tuple[Columns, pa.RecordBatch]:
    """Return per-document sums for frequent n-grams, and a lookup request for each other (document, n-gram) pair."""
    *ids, doc_id, term_freq = sum_by_key([*ids, doc_id], [term_freq])
    count, probability = level.known(ids)
    is_frequent = count > 0
    metrics = measure(level.order, count[is_frequent], probability[is_frequent])
    sums = sum_by_key(
        [doc_id[is_frequent]], [metric * term_freq[is_frequent] for metric in metrics]
    )
    return sums, level.ask(ids, [doc_id, term_freq], wanted=~is_frequent)


def _emit_lookup_requests(
    level: NgramLevel, short_ids: NgramLookup, measure: Measure, batches: Batches
) -> Batches:
    for batch in iter_text_slices(batches):
        text_idx, ids = ngrams(batch["text"], level.order, short_ids)
        doc_id = batch["doc_id"].to_numpy()[text_idx]
        sums, requests = _resolve_or_request_ngrams(
            level, measure, ids, doc_id, np.ones(len(text_idx), np.int64)
        )
        yield requests
        arbitrary_shard = hash_rows([doc_id[:1]], 1) % np.uint64(level.router.shards)
        yield level.router.send(SUMS, arbitrary_shard.repeat(len(sums[0])), sums)


def _serve_lookup_requests(
    level: NgramLevel,
    lower: NgramLevel | None,
    measure: Measure,
    to_documents: ShardRouter,
    batches: Batches,
) -> Batches:
    def route_document_sums(sums: Columns) -> pa.RecordBatch:
        return to_documents.send(
            SUMS, splitmix64_mix(sums[0]) % np.uint64(to_documents.shards), sums
        )

    for shard, kind, columns in level.shards(batches):
        if kind == SUMS:
            yield route_document_sums(columns)
        elif kind == QUESTIONS:
            *ids, doc_id, term_freq = columns
            count, factor = shard.answer(ids)
            yield route_document_sums(
                sum_by_key(
                    [doc_id],
                    [
                        metric * term_freq
                        for metric in measure(level.order, count, factor)
                    ],
                )
            )
            if lower:
                *suffix_ids, doc_id, term_freq = (
                    column[count == 0] for column in columns[1:]
                )
                sums, requests = _resolve_or_request_ngrams(
                    lower, measure, suffix_ids, doc_id, term_freq
                )
                yield route_document_sums(sums)
                yield requests


def _sum_by_document(names: Sequence[str], batches: Batches) -> Batches:
    for _, columns in _sum_by_shard(batches, n_keys=1):
        yield pa.record_batch(columns, names)
