import random
from collections import Counter

import numpy as np
import pytest

from lapsewatch.llm.mixing import (
    apply_mix,
    cyclic_weights,
    pivotal_sample,
    fixed_weights,
    plan_mix,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, table, with_conflicting_columns, words_of
from tests.support import collect_sorted_tuples


def corpus(doc_counts_by_source):
    rng = random.Random(1)
    sources = Counter(doc_counts_by_source).elements()
    return [
        (doc_id, "word " * rng.randint(1, 60), source)
        for doc_id, source in enumerate(sources)
    ]


def reference_targets(sizes, weights):
    targets = {}
    while True:
        remaining_budget, uncapped_sources = (
            sum(sizes.values()) - sum(targets.values()),
            sizes.keys() - targets.keys(),
        )
        shares = {
            source: remaining_budget
            * weights[source]
            / sum(map(weights.get, uncapped_sources))
            for source in uncapped_sources
        }
        capped_targets = {
            source: 3 * sizes[source]
            for source in uncapped_sources
            if shares[source] > 3 * sizes[source]
        }
        if not capped_targets:
            return targets | shares
        targets |= capped_targets


def test_pivotal_sample_preserves_total_and_expected_values():
    rng = random.Random(0)
    sizes = [50, 3, 20, 20, 1, 7]
    initial_masses = [0.3 * 50, 0.9 * 3, 0.0, 0.5 * 20, 0.2, 0.75 * 7]
    outcomes = []
    for _ in range(20_000):
        masses = list(initial_masses)
        residual_index = pivotal_sample(
            range(6), sizes, masses, [rng.random() for _ in sizes]
        )
        assert all(
            mass in (0, size)
            for index, (mass, size) in enumerate(zip(masses, sizes))
            if index != residual_index
        )
        outcomes.append(masses)
    np.testing.assert_allclose(np.sum(outcomes, axis=1), sum(initial_masses))
    np.testing.assert_allclose(
        np.mean(outcomes, axis=0) / sizes, np.divide(initial_masses, sizes), atol=0.015
    )


@pytest.mark.parametrize("fan_in", [8, 512])
def test_each_source_meets_its_target_within_half_a_document(spark, fan_in):
    rows = corpus({"B": 900, "a": 100, "b10": 3, "b2": 200, "é": 170, None: 400})
    weights = dict(zip(["B", "a", "b10", "b2", "é", None], [1, 2, 3] * 2))
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(words_of(text))
    targets = reference_targets(sizes, weights)
    sampled_sizes = Counter()
    plan = plan_mix(
        table(spark, rows), cyclic_weights(1, 2, 3), fan_in=fan_in
    ).collect()
    assert sorted(row.doc_id for row in plan) == list(range(len(rows)))
    for row in plan:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert abs(row.copies - row.target / row.source_size) < 1 and row.copies <= 3
        sampled_sizes[row.source] += row.copies * row.size
    assert all(
        abs(sampled_sizes[source] - target) <= 30 for source, target in targets.items()
    )


def test_sampling_depends_on_seed_not_partitioning(spark):
    input_df = table(spark, corpus({"a": 150, "b": 90}))
    weighting = fixed_weights({"a": 1, "b": 2})
    baseline, repartitioned, reseeded = (
        collect_sorted_tuples(
            plan_mix(df, weighting, seed=seed, fan_in=16).select("doc_id", "copies")
        )
        for df, seed in ((input_df, 0), (input_df.repartition(7), 0), (input_df, 1))
    )
    assert baseline == repartitioned != reseeded


def test_handles_edge_case_rows(spark):
    rows = [(doc_id, text, "odd") for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (None, "no id", None),
        (20, "twice", None),
        (20, "twice", None),
        (21, "", "hollow"),
        (22, "x", "unwanted"),
    ]
    input_df = with_conflicting_columns(
        table(spark, rows), "size", "unit", "source_key", "copies", "col"
    )
    mixed_df = apply_mix(
        input_df,
        plan_mix(input_df, fixed_weights({"odd": 1, None: 1, "hollow": 1}), budget=10),
    )
    assert mixed_df.columns == input_df.columns
    expected = [
        (*row, *["mine"] * 5)
        for row in rows
        if words_of(row[1]) and row[2] != "unwanted"
    ]
    assert Counter(map(tuple, mixed_df.collect())) == Counter(expected * 3)


def test_empty_input(spark):
    empty_df = table(spark, [])
    assert (
        apply_mix(empty_df, plan_mix(empty_df, cyclic_weights(1, 2, 3))).collect() == []
    )
