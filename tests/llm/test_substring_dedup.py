import random

import numpy as np
import pytest

from lapsewatch.llm import substring_dedup
from lapsewatch.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    mutate_text,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
    words_of,
)
from tests.support import collect_sorted_tuples


def brute_force_dedup(texts, window=13):
    seen = set()
    for doc_id, words in enumerate(map(words_of, texts)):
        ngrams = [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        removed_indices = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram in seen
            for offset in range(window)
        }
        seen.update(ngrams)
        yield doc_id, len(words), len(removed_indices), " ".join(
            word for index, word in enumerate(words) if index not in removed_indices
        )


def corpus():
    passage = generate_text(0, 60)
    original = generate_text(1, 400)
    texts = [
        *EDGE_CASE_TEXTS,
        "echo " * 20,
        original,
        original.upper(),
        original.replace(" ", " \n"),
        f"{generate_text(2, 30)} " * 3,
    ]
    texts += [mutate_text(original, seed, 12) for seed in range(10)]
    texts += [" ".join(passage.split()[:length]) for length in (12, 13, 14)]
    texts += [
        f"{generate_text(seed, seed % 40)} {passage} {generate_text(-seed, 9)}"
        for seed in range(100, 250)
    ]
    return random.Random(0).sample(texts, len(texts))


def results(df):
    return collect_sorted_tuples(df.select("doc_id", "n_words", "n_removed", "text"))


@pytest.mark.parametrize(
    ("bucket_size", "most_hot"),
    [(50_000, 1000), (40, 1000), (8, 0)],
    ids=["one bucket", "salted", "overflowing"],
)
def test_dedup_matches_brute_force(spark, monkeypatch, bucket_size, most_hot):
    monkeypatch.setattr(substring_dedup, "MOST_HOT_MINIMISERS", most_hot)
    actual_df = remove_repeated_passages(
        documents(spark, corpus()), bucket_size=bucket_size
    )
    assert results(actual_df) == list(brute_force_dedup(corpus()))


def test_short_windows_with_small_vocabulary(spark):
    texts = [generate_text(seed, 40, vocabulary=9) for seed in range(40)]
    actual_df = remove_repeated_passages(
        documents(spark, texts), window=5, minimiser_words=1, bucket_size=100
    )
    assert results(actual_df) == list(brute_force_dedup(texts, window=5))


def test_hash_collisions_do_not_affect_results(monkeypatch):
    codes = np.random.default_rng(0).integers(0, 3, 300)
    args = codes, np.arange(296), np.arange(296) // 10, 5
    expected = substring_dedup._has_earlier_copy(*args)
    monkeypatch.setattr(
        substring_dedup, "run_hashes", lambda hashes, length: hashes % 2
    )
    assert (
        0 < expected.mean() < 1
        and (substring_dedup._has_earlier_copy(*args) == expected).all()
    )


def test_handles_duplicate_ids_null_ids_and_conflicting_columns(spark):
    rows = [
        (None, "a b c", "s"),
        (-5, "a b c", "s"),
        (-5, "a b c", "s"),
        (2**62, "x a b c y a b c", None),
    ]
    input_df = with_conflicting_columns(
        table(spark, rows), "spans", "owner", "row", "cut", "n_words"
    )
    actual_df = remove_repeated_passages(input_df, window=3)
    assert actual_df.columns == [*input_df.columns, "n_removed", "removed_spans"]
    assert results(actual_df) == [
        (None, 3, 0, "a b c"),
        (-5, 3, 0, "a b c"),
        (-5, 3, 0, "a b c"),
        (2**62, 8, 6, "x y"),
    ]
    row = actual_df.where("n_removed > 0").first()
    assert (row.removed_spans, row.spans, row.cut, row.row) == (
        [(1, 4), (5, 8)],
        "mine",
        "mine",
        "mine",
    )


def test_empty_input(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
