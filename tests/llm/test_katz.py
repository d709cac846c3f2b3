import math
from collections import Counter, defaultdict
from dataclasses import replace
from functools import cache

import numpy as np
import pytest

from lapsewatch.llm.katz import KatzSettings, fit_katz, load_katz
from lapsewatch.llm.ngram_tables import good_turing_discounts
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
    words_of,
)
from tests.support import collect_sorted_tuples

TRAINING_TEXTS = [
    *EDGE_CASE_TEXTS,
    *(generate_text(seed, 5 * seed, 20_000) for seed in range(60)),
    *["always the same words"] * 50,
]
SCORING_TEXTS = [
    *TRAINING_TEXTS[:25],
    *(generate_text(seed, 80, 20_000) for seed in range(100, 120)),
    "always the unheard",
    "words same",
]


class ReferenceKatzModel:
    """Dictionary-based reference implementation of Katz backoff. None is the end token."""

    def __init__(self, texts, order):
        self.order = order
        self.successors = defaultdict(Counter)
        for text in texts:
            for *history, word in self.ngrams(text):
                for start in range(order):
                    self.successors[tuple(history[start:])][word] += 1
        counts_of_counts = [Counter() for _ in range(order)]
        for history, counts in self.successors.items():
            counts_of_counts[len(history)].update(counts.values())
        self.discounts = [
            good_turing_discounts([spectrum[count] for count in range(7)])
            for spectrum in counts_of_counts
        ]
        self.after = cache(self.after)

    def ngrams(self, text):
        tokens = [None] * (self.order - 1) + words_of(text, lower=True) + [None]
        return [
            tokens[start : start + self.order]
            for start in range(len(tokens) - self.order + 1)
        ]

    def after(self, history):
        counts = self.successors[history]
        discounted = {
            word: count * self.discounts[len(history)][min(count, 6)]
            for word, count in counts.items()
        }
        total = counts.total() + (discounted == counts)
        seen_probs = {word: count / total for word, count in discounted.items()}
        lower_order_mass = (
            sum(self.chance(history[1:], word) for word in seen_probs) if history else 0
        )
        return seen_probs, (1 - sum(seen_probs.values())) / (1 - lower_order_mass)

    def chance(self, history, word):
        seen_probs, backoff = self.after(history)
        return seen_probs.get(word) or backoff * (
            self.chance(history[1:], word) if history else 1
        )

    def score(self, text):
        return sum(
            math.log10(self.chance(tuple(history), word))
            for *history, word in self.ngrams(text)
        )


def test_discounted_mass_equals_good_turing_unseen_mass():
    counts_of_counts = np.array([0, 10_000, 2800, 1250, 700, 450, 310])
    discounts = good_turing_discounts(counts_of_counts)
    assert ((1 - discounts) * np.arange(7) * counts_of_counts).sum() == pytest.approx(
        counts_of_counts[1]
    )
    assert (
        discounts[1] == pytest.approx((0.56 - 0.186) / (1 - 0.186))
        and discounts[6] == 1
    )


@pytest.mark.parametrize(
    "types", [[0] * 7, [0, 0, 9, 0, 4, 0, 1], [0, 100, 30, 12, 50, 0, 0]]
)
def test_discounts_are_valid_for_irregular_counts(types):
    discounts = good_turing_discounts(types)
    assert ((discounts > 0) & (discounts <= 1)).all() and discounts[1] < 1


def test_reference_probabilities_sum_to_one_per_context():
    reference = ReferenceKatzModel(TRAINING_TEXTS, order=3)
    vocabulary = [*reference.successors[()], "never seen"]
    for history in [
        *list(reference.successors)[::150],
        ("the", "same"),
        (None, None),
        ("never", "seen"),
    ]:
        assert sum(
            reference.chance(history, word) for word in vocabulary
        ) == pytest.approx(1, abs=1e-12)


@pytest.mark.parametrize(
    "settings",
    [
        KatzSettings(),
        KatzSettings(order=1, shard_size=300),
        KatzSettings(order=3, shard_size=300, max_frequent=60),
    ],
    ids=["bigrams in one shard", "words in many shards", "trigrams in many shards"],
)
def test_scores_match_reference(spark, settings):
    reference = ReferenceKatzModel(TRAINING_TEXTS, settings.order)
    model = fit_katz(documents(spark, TRAINING_TEXTS), settings)
    expected = [
        (doc_id, len(words_of(text)) + 1, reference.score(text))
        for doc_id, text in enumerate(SCORING_TEXTS)
    ]
    np.testing.assert_allclose(
        collect_sorted_tuples(model.score(documents(spark, SCORING_TEXTS))),
        expected,
        rtol=1e-9,
    )


def test_scores_match_reference_when_only_scoring_data_is_skewed(spark):
    reference = ReferenceKatzModel(TRAINING_TEXTS, order=2)
    model = fit_katz(documents(spark, TRAINING_TEXTS), KatzSettings(shard_size=3000))
    texts = [*SCORING_TEXTS, *["buy these unheard words now"] * 600]
    expected = [
        (doc_id, len(words_of(text)) + 1, reference.score(text))
        for doc_id, text in enumerate(texts)
    ]
    for scorer in (replace(model, question_bytes=200), model.for_own_corpus()):
        np.testing.assert_allclose(
            collect_sorted_tuples(scorer.score(documents(spark, texts))),
            expected,
            rtol=1e-9,
        )


def test_loaded_model_scores_edge_case_rows(spark, tmp_path):
    model_dir = str(tmp_path / "model")
    reference = ReferenceKatzModel(TRAINING_TEXTS, order=2)
    fit_katz(documents(spark, TRAINING_TEXTS), KatzSettings(shard_size=500), model_dir)
    model = load_katz(spark, model_dir)
    counts = reference.successors[()]
    assert (model.n_tokens, model.n_types) == (counts.total(), len(counts))

    input_df = table(
        spark, [(None, None, None), (7, "One unheard", "a"), (7, "One unheard", "a")]
    )
    input_df = with_conflicting_columns(input_df, "score", "shard", "kind")
    assert collect_sorted_tuples(model.score(input_df)) == [
        (None, 1, pytest.approx(reference.score(""))),
        (7, 6, pytest.approx(2 * reference.score("one unheard"))),
    ]
    total = counts.total() + 0.1 * (len(counts) + 1)
    end_score, one_score, unheard_score = (
        math.log10((counts[word] + 0.1) / total) for word in (None, "one", "unheard")
    )
    expected = [
        (None, 1, pytest.approx(end_score)),
        (7, 4, pytest.approx(2 * (one_score + unheard_score + end_score))),
    ]
    assert collect_sorted_tuples(model.unigram_baseline(input_df)) == expected


def test_empty_input(spark):
    model = fit_katz(documents(spark, []))
    assert model.score(documents(spark, [])).collect() == []
    assert collect_sorted_tuples(model.score(documents(spark, ["two words"]))) == [
        (0, 3, 0.0)
    ]
