import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from lapsewatch.llm.minhash import OnePermutationMinHash
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    mutate_text,
    documents,
    generate_text,
    table,
    words_of,
)
from tests.support import collect_sorted_tuples


def jaccard(*texts):
    left, right = (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        for words in map(words_of, texts)
    )
    return len(left & right) / len(left | right)


def estimate_similarities(spark, pairs, minhash=OnePermutationMinHash()):
    pairs_df = table(
        spark,
        [(pair_id, *pair) for pair_id, pair in enumerate(pairs)],
        "number long, a string, b string",
    )
    pairs_df = pairs_df.withColumns(
        {side: minhash.fingerprint(col(side)) for side in "ab"}
    )
    return np.array(
        [
            value
            for _, value in collect_sorted_tuples(
                pairs_df.select("number", minhash.similarity(col("a"), col("b")))
            )
        ]
    )


@pytest.mark.parametrize("bits", [1, 4, 8])
@pytest.mark.parametrize("n_words", [24, 1200])
def test_estimates_are_unbiased_for_dense_and_sparse_bins(spark, bits, n_words):
    texts = [generate_text(seed, n_words) for seed in range(150)]
    pairs = [
        (text, mutate_text(text, seed, n_words // 24 * (1 + seed % 2)))
        for seed, text in enumerate(texts)
    ]
    errors = estimate_similarities(spark, pairs, OnePermutationMinHash(bits=bits)) - [
        jaccard(*pair) for pair in pairs
    ]
    assert abs(errors.mean()) < 0.015
    assert errors.std() < (0.075 if bits == 1 else 0.05)


def test_unrelated_texts_have_near_zero_similarity(spark):
    similarities = estimate_similarities(
        spark,
        [
            (generate_text(seed, 6 + seed), generate_text(-seed - 1000, 200))
            for seed in range(100)
        ],
    )
    assert (
        similarities.min() == 0
        and similarities.mean() < 0.015
        and similarities.max() < 0.08
    )


def test_similarity_of_edge_case_texts(spark):
    equivalent_pairs = [
        *zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS),
        (None, " "),
        ("Two  WORDS\n", "two words"),
    ]
    similarities = estimate_similarities(
        spark, [*equivalent_pairs, ("", "one"), ("one", "two"), ("a b", "b a")]
    )
    assert (similarities[: len(equivalent_pairs)] == 1).all() and (
        similarities[len(equivalent_pairs) :] < 0.1
    ).all()


def test_fingerprint_covers_full_text_and_is_independent_of_batch():
    minhash = OnePermutationMinHash()
    texts = ["one", "echo " * 50_000, "echo " * 50_000 + "end", generate_text(1, 40)]
    batch_fingerprints = minhash.fingerprints(pa.array(texts)).to_pylist()
    assert batch_fingerprints == [
        minhash.fingerprints(pa.array([text]))[0].as_py() for text in texts
    ]
    assert len(set(batch_fingerprints)) == len(texts) and set(
        map(len, batch_fingerprints)
    ) == {128}


def test_empty_input_and_null_fingerprints(spark):
    minhash = OnePermutationMinHash()
    assert documents(spark, []).select(minhash.fingerprint(col("text"))).collect() == []
    assert collect_sorted_tuples(
        spark.range(1).select(
            minhash.similarity(lit(None).cast("binary"), lit(bytes(128)))
        )
    ) == [(None,)]
