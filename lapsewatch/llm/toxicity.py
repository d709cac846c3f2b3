"""Toxicity scoring that is robust to obfuscated spelling.

Each text is first restored by the `Deobfuscator`. Its words are then matched against cues: word prefixes that are far
more frequent in toxic texts than in others. Logistic regression maps the count, strength and density of the matches
to a probability. Everything is learned from labelled texts, so the model needs no word list and is language-agnostic.
"""

import json
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    exp,
    explode,
    greatest,
    lit,
    log,
    log1p,
    make_valid_utf8,
    median,
)

from lapsewatch.llm.arrays import (
    to_numpy_columns,
    members,
    sizes_to_offsets,
    run_hashes,
)
from lapsewatch.llm.deobfuscation import Deobfuscator, character_counts
from lapsewatch.llm.staging import store
from lapsewatch.llm.words import Words, map_texts, iter_text_slices
from lapsewatch.sources.files import Location
from lapsewatch.sources.scratch import scratch_folder, scratch_scope
from lapsewatch.sources.sieve import split_by_candidate_keys

# Cue lengths in characters. A cue matches longer words by prefix or, if it ends in a space, one exact word.
CUE_LENGTHS = range(3, 13)
# Minimum ratio of a cue's frequency in toxic texts to its frequency in clean texts.
MIN_LIFT = 10

# Cap each stem's count per text (at most two per distinct word) so that a single text cannot create a cue.
_MAX_USES_PER_TEXT = 5
_SKETCH_SIZE = 9
# Without any evidence a text scores about 0.05.
_PRIOR_COEFFICIENTS = (-3.0, 0.0, 0.0, 0.0, 0.0)


@dataclass(frozen=True)
class ToxicityModel:
    deobfuscator: Deobfuscator
    cues: Mapping[str, float]
    coefficients: Sequence[float]

    def score(self, text: Column) -> Column:
        """Return the probability that each text is toxic.

        The score uses the full text and depends on no other input. Null and empty texts match no cues.
        """
        return map_texts(self._score_slice, make_valid_utf8(text), "double")

    def _score_slice(self, texts: pa.Array) -> pa.Array:
        # Avoid a matrix product, whose rounding would depend on the row's position in the slice.
        terms = (
            _extract_features(self.cues, self.deobfuscator.restore_slice(texts))
            * self.coefficients
        )
        return pa.array(_sigmoid(terms.sum(axis=1)))


@scratch_scope()
def fit_toxicity(
    documents: DataFrame, labels: DataFrame, *, max_cues: int = 20_000
) -> ToxicityModel:
    """Fit a model on all `documents` whose `doc_id` has a `toxic` value of 0 or 1 in `labels`.

    The character model, cues and coefficients come from Spark aggregations over the full training set. Examples are
    weighted so that a group of near-duplicates counts as one text. Null ids and other label values are ignored. An id
    with both labels is treated as toxic, and one with several texts uses the lexicographically greatest. Unless both
    classes are present, no cues are learned and all texts get the same score.
    """
    deobfuscator, examples = _prepare_examples(
        documents, labels, f"{scratch_folder(documents.sparkSession)}/rows"
    )
    cues = _learn_cues(examples, max_cues)
    features = map_texts(
        partial(_extract_feature_lists, cues), col("text"), "array<double>"
    ).alias("features")
    grouped_examples = examples.select("toxic", "weight", features).groupBy(
        "toxic", "features"
    )
    coefficients = _fit_logistic(
        store(grouped_examples.agg(F.sum("weight").alias("weight")))
    )
    return ToxicityModel(deobfuscator, cues, coefficients.tolist())


def save_model(spark: SparkSession, model: ToxicityModel, path: str) -> None:
    """Write the model as a new JSON file."""
    params = {
        "characters": model.deobfuscator.counts,
        "cues": model.cues,
        "coefficients": model.coefficients,
    }
    Location(spark, path).create(json.dumps(params))


def load_model(spark: SparkSession, path: str) -> ToxicityModel:
    params = json.loads(Location(spark, path).text())
    return ToxicityModel(
        Deobfuscator(params["characters"]), params["cues"], params["coefficients"]
    )


@scratch_scope()
def _prepare_examples(
    documents: DataFrame, labels: DataFrame, path: str
) -> tuple[Deobfuscator, DataFrame]:
    """Return a deobfuscator fitted on the labelled texts, and the restored, weighted examples as a table at `path`."""
    restored_path = f"{scratch_folder(documents.sparkSession)}/rows"
    with scratch_scope():
        texts = store(_join_labels(documents, labels))
        deobfuscator = Deobfuscator(character_counts(texts))
        restored = store(
            texts.withColumn("text", deobfuscator.restore(col("text"))), restored_path
        )
    weighted = restored.join(
        store(_compute_duplicate_weights(restored)), "doc_id", "left"
    ).fillna({"weight": 1.0})
    return deobfuscator, store(weighted, path)


def _join_labels(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one `text` and label per labelled id. Unlabelled texts are filtered out before the shuffle."""
    valid_labels = store(
        labels.where(col("doc_id").isNotNull() & col("toxic").cast("int").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("int")).alias("toxic"))
    )
    candidates, _ = split_by_candidate_keys(
        documents.select("doc_id", col("text").cast("string")), valid_labels, ["doc_id"]
    )
    return (
        candidates.join(valid_labels, "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.max("text").alias("text"))
    )


def _compute_duplicate_weights(examples: DataFrame) -> DataFrame:
    """Weight each example by the inverse of the median document frequency of the shingles in its bottom-k sketch.

    Only weights below 1 are returned.
    """

    def compute_sketches(texts: pa.Array) -> pa.Array:
        words = Words.of(texts)
        hashes_by_text = np.split(words.hashes(), sizes_to_offsets(words.counts)[1:-1])
        bottom_k = [
            np.unique(run_hashes(hashes, 4))[:_SKETCH_SIZE].view(np.int64)
            for hashes in hashes_by_text
        ]
        return pa.array(bottom_k, pa.list_(pa.int64()))

    sketches = examples.select(
        "doc_id",
        map_texts(compute_sketches, col("text"), "array<long>").alias("sketch"),
    )
    shingles = store(sketches.select("doc_id", explode("sketch").alias("phrase")))
    # Join with materialized counts because, unlike a window, a join can be split when a common shingle causes skew.
    counts = store(
        shingles.groupBy("phrase")
        .agg(count("*").alias("sharers"))
        .where(col("sharers") > 1)
    )
    doc_freqs = shingles.join(counts, "phrase", "left").fillna({"sharers": 1})
    return (
        doc_freqs.groupBy("doc_id")
        .agg((1 / median("sharers")).alias("weight"))
        .where(col("weight") < 1)
    )


def _learn_cues(examples: DataFrame, max_cues: int) -> dict[str, float]:
    """Return cues mapped to their log lift. Each passes a likelihood-ratio test corrected for multiple comparisons."""
    stems = store(
        examples.mapInArrow(
            _count_stems, "stem string, in_toxic double, in_clean double"
        )
        .groupBy("stem")
        .agg(
            *(F.round(F.sum(name), 6).alias(name) for name in ("in_toxic", "in_clean"))
        )
    )
    in_toxic = col("in_toxic")
    in_clean = col("in_clean")
    is_tested = in_toxic + in_clean > _MAX_USES_PER_TEXT
    n_tested, total_toxic, total_clean = stems.agg(
        count_if(is_tested), F.sum(in_toxic), F.sum(in_clean)
    ).first()
    if not (n_tested and total_toxic and total_clean):
        return {}
    toxic_share = round(total_toxic / (total_toxic + total_clean), 9)
    log_likelihood_ratio = sum(
        coalesce(
            observed * log(observed / (in_toxic + in_clean) / expected_share), lit(0.0)
        )
        for observed, expected_share in (
            (in_toxic, toxic_share),
            (in_clean, 1 - toxic_share),
        )
    )
    lift = (in_toxic / toxic_share) / ((in_clean + 0.5) / (1 - toxic_share))
    candidates = (
        stems.where(in_toxic > _MAX_USES_PER_TEXT)
        .select("stem", lift.alias("lift"), log_likelihood_ratio.alias("surprise"))
        .where((col("lift") >= MIN_LIFT) & (col("surprise") >= math.log(n_tested)))
        .orderBy(desc("surprise"), desc(F.length("stem")), "stem")
        .limit(max_cues)
    )
    # If one stem matches every word that another does, keep only the more significant of the two.
    cues, selected_prefixes = {}, set()
    for stem, stem_lift, _ in candidates.collect():
        stem_prefixes = {
            stem[:length] for length in CUE_LENGTHS if stem[length:] != " "
        }
        if stem not in selected_prefixes and stem_prefixes.isdisjoint(cues):
            cues[stem] = math.log(stem_lift)
            selected_prefixes |= stem_prefixes
    return cues


def _count_stems(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield weighted stem counts by class for each slice of restored texts."""
    for batch in iter_text_slices(batches):
        toxic, weight = to_numpy_columns(batch, "toxic", "weight")
        words = Words.of(batch["text"])
        codes, vocab = words.coded()
        *pairs, counts = _count_pairs(members(words.counts)[0], codes)
        text_idx, word_idx = (
            np.repeat(column, np.minimum(counts, 2)) for column in pairs
        )
        padded = pc.binary_join_element_wise(vocab, "", " ")
        word_lengths = pc.utf8_length(vocab).to_numpy()
        for length in CUE_LENGTHS:
            has_stem = (word_lengths > length) | (word_lengths + 1 == length)
            if not has_stem.any():
                continue
            stems = pc.utf8_slice_codeunits(
                padded.filter(has_stem), 0, length
            ).dictionary_encode()
            word_to_stem = stems.indices.to_numpy()[np.cumsum(has_stem) - 1]
            mask = has_stem[word_idx]
            row_idx, stem_idx, counts = _count_pairs(
                text_idx[mask], word_to_stem[word_idx[mask]]
            )
            weighted = weight[row_idx] * np.minimum(counts, _MAX_USES_PER_TEXT)
            in_toxic, in_clean = (
                np.bincount(stem_idx, weighted * (toxic[row_idx] == label))
                for label in (1, 0)
            )
            yield pa.record_batch(
                {"stem": stems.dictionary, "in_toxic": in_toxic, "in_clean": in_clean}
            )


def _count_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct pairs in two columns of 32-bit codes, with their counts."""
    pairs, counts = np.unique(left.astype(np.int64) << 32 | right, return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def _extract_features(cues: Mapping[str, float], restored: pa.Array) -> np.ndarray:
    """Return features per text: intercept, indicators for 1+ and 2+ matches, and log total and per-word strength."""
    words = Words.of(restored)
    codes, vocab = words.coded()
    prefixes = pa.array({cue[: CUE_LENGTHS[0]] for cue in cues}, pa.string())
    padded = pc.binary_join_element_wise(vocab, "", " ")
    candidates = pc.indices_nonzero(
        pc.is_in(pc.utf8_slice_codeunits(padded, 0, CUE_LENGTHS[0]), prefixes)
    ).to_numpy()
    padded = padded.take(candidates)
    strength = np.zeros(len(vocab))
    stems = pa.array(cues, pa.string())
    log_lifts = np.array([*cues.values(), 0.0])
    word_lengths = pc.utf8_length(padded).to_numpy() - 1
    for length in set(map(len, cues)):
        cue_idx = (
            pc.index_in(pc.utf8_slice_codeunits(padded, 0, length), stems)
            .fill_null(-1)
            .to_numpy()
        )
        strength[candidates] = np.maximum(
            strength[candidates], log_lifts[cue_idx] * (word_lengths != length)
        )

    matches = np.flatnonzero(strength[codes])
    text_idx = members(words.counts)[0][matches]
    n_matches = np.bincount(text_idx, minlength=len(restored))
    total_strength = np.bincount(text_idx, strength[codes[matches]], len(restored))
    density = np.log1p(100 * total_strength / (words.counts + 20))
    return np.column_stack(
        [
            np.ones(len(restored)),
            n_matches >= 1,
            n_matches >= 2,
            np.log1p(total_strength),
            density,
        ]
    )


def _extract_feature_lists(cues: Mapping[str, float], restored: pa.Array) -> pa.Array:
    return pa.array(list(_extract_features(cues, restored)), pa.list_(pa.float64()))


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def _fit_logistic(examples: DataFrame) -> np.ndarray:
    """Minimise log loss with damped Newton steps and a unit Gaussian prior centred on `_PRIOR_COEFFICIENTS`.

    Each step is one aggregation over the materialized `features`, `toxic` and `weight` columns. Only the sums are
    collected to the driver.
    """
    prior = np.array(_PRIOR_COEFFICIENTS)
    dim = len(_PRIOR_COEFFICIENTS)
    features = [col("features")[i] for i in range(dim)]
    label = col("toxic")
    margin = col("margin")
    probability = 1 / (1 + exp(-margin))
    error = probability - label
    variance = probability * (1 - probability)
    terms = [
        greatest((1 - 2 * label) * margin, lit(0.0)) + log1p(exp(-F.abs(margin))),
        *(error * x for x in features),
        *(variance * x_i * x_j for x_i in features for x_j in features),
    ]
    sums = array([coalesce(F.sum(col("weight") * term), lit(0.0)) for term in terms])

    def compute_loss_gradient_and_step(
        candidate: np.ndarray,
    ) -> tuple[float, np.ndarray, np.ndarray]:
        scored = examples.withColumn(
            "margin", sum(x * coef for x, coef in zip(features, candidate.tolist()))
        )
        (loss,), gradient, hessian = np.split(
            np.array(scored.agg(sums).first()[0]), [1, 1 + dim]
        )
        offset = candidate - prior
        step = np.linalg.solve(
            hessian.reshape(dim, dim) + np.eye(dim), gradient + offset
        )
        return loss + offset @ offset / 2, gradient + offset, step

    coefficients = prior
    loss, gradient, step = compute_loss_gradient_and_step(prior)
    while gradient @ step > 1e-12 * loss:
        trial = compute_loss_gradient_and_step(coefficients - step)
        if trial[0] < loss:
            coefficients, (loss, gradient, step) = coefficients - step, trial
        else:
            step = step / 2
    # Round off the last digits, which depend on the order in which the tasks' partial sums are added.
    return (coefficients - step).round(10)
