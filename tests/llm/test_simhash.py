import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col

from lapsewatch.llm import simhash as simhash_module
from lapsewatch.llm.gray_index import GrayIndex
from lapsewatch.llm.simhash import (
    drop_simhash_duplicates,
    add_fingerprint_components,
    simhash,
    find_simhash_duplicates,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    mutate_text,
    components,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
    words_of,
)
from tests.support import collect_sorted_tuples


def plain_simhash(text):
    words = words_of(text, lower=True)
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(codes, max_distance=4):
    nodes = range(len(codes))
    edges = [
        (a, b)
        for a, b in combinations(nodes, 2)
        if (codes[a] ^ codes[b]).bit_count() <= max_distance
    ]
    return components(nodes, edges)


def generate_clustered_codes(seed):
    """Generate unrelated codes, random walks of 3-6 bit flips per step, a dense cluster and exact duplicates."""
    rng = random.Random(seed)

    def flip_bits(code, n_bits):
        return code ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    codes = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(100))]
    for _ in range(400):
        codes.append(flip_bits(rng.choice(codes), rng.randint(3, 6)))
    return (
        codes
        + [flip_bits(codes[5], rng.randint(2, 7)) for _ in range(250)]
        + codes[::9]
    )


def test_fingerprints_match_reference(spark):
    texts = [*EDGE_CASE_TEXTS, "a b c d e", generate_text(1, 3000)]
    actual_df = documents(spark, texts).select("doc_id", simhash(col("text")))
    assert [code % 2**64 for _, code in collect_sorted_tuples(actual_df)] == list(
        map(plain_simhash, texts)
    )


def test_gray_index_finds_exactly_the_codes_within_hamming_distance():
    codes = np.array(sorted(set(generate_clustered_codes(1))), np.uint64)
    chunks = GrayIndex(codes).search(
        codes, 4, exact_bits=0, first_place=np.zeros(len(codes), int)
    )
    actual_pairs = sorted(
        pair for chunk in chunks for pair in np.column_stack(chunk).tolist()
    )
    assert (
        actual_pairs
        == np.argwhere(np.bitwise_count(codes[:, None] ^ codes) <= 4).tolist()
    )


@pytest.mark.parametrize(
    ("max_distance", "page_size", "strangers"),
    [(4, 4096, 512), (4, 16, 512), (6, 64, 0)],
)
def test_components_match_brute_force(
    spark, spread_out, monkeypatch, max_distance, page_size, strangers
):
    monkeypatch.setattr(simhash_module, "_STRANGERS_PER_KEY", strangers)
    codes = generate_clustered_codes(2)
    signed_codes = np.array(codes, np.uint64).view(np.int64).tolist()
    input_df = table(
        spark, list(enumerate(signed_codes)), "doc_id long, fingerprint long"
    )
    actual_df = add_fingerprint_components(input_df, max_distance, page_size).select(
        "doc_id", "component_id"
    )
    assert collect_sorted_tuples(actual_df) == sorted(
        reference_components(codes, max_distance).items()
    )


def test_deduplicates_edge_case_rows(spark):
    original = generate_text(2, 1500)
    texts = [
        *EDGE_CASE_TEXTS,
        original,
        original.upper(),
        *(mutate_text(original, seed, seed) for seed in range(12)),
    ]
    expected = reference_components(list(map(plain_simhash, texts)))
    input_df = documents(spark, texts).union(
        table(spark, [(3, texts[3], None), (None, "nameless", None)])
    )
    input_df = with_conflicting_columns(input_df, "fingerprint", "component_id", "node")
    actual_df = find_simhash_duplicates(input_df).select("doc_id", "component_id")
    assert collect_sorted_tuples(actual_df) == [
        (None, None),
        *sorted([*expected.items(), (3, 3)]),
    ]
    deduplicated_df = drop_simhash_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert collect_sorted_tuples(deduplicated_df.select("doc_id", "text")) == [
        (root, texts[root]) for root in sorted(set(expected.values()))
    ]


def test_empty_input(spark):
    assert find_simhash_duplicates(documents(spark, [])).collect() == []
