"""Tests for utilities shared by several operators: word tokenization, shuffle blocks and connected components."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from lapsewatch.llm.arrays import rebatch_by_group
from lapsewatch.llm.blocks import (
    BLOCK_SCHEMA,
    ShardRouter,
    pack_columns,
    read_blocks,
    unpack_columns,
)
from lapsewatch.llm.components import EDGE_SCHEMA, connected_components
from lapsewatch.llm.staging import store
from lapsewatch.llm.words import SLICE_BYTES, SLICE_ROWS, Words, iter_slices
from tests.llm.corpora import components, table, words_of

LONGS = st.integers(-(2**63), 2**63 - 1) | st.just(2**24 - 1)


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text(" \t\n\x0b\x0c\r\x1c\x85\xa0aZÉ🙂", max_size=12)),
    st.booleans(),
)
def test_word_tokenization_matches_regex(texts, lower):
    words = Words.of(pa.array(texts, pa.string()), lower)
    assert words.joined().to_pylist() == [
        " ".join(words_of(text, lower)) for text in texts
    ]
    assert words.counts.tolist() == [len(words_of(text)) for text in texts]


def test_slices_cover_all_rows_and_are_bounded():
    sizes = np.array([0] * 5000 + [3 * SLICE_BYTES] + [SLICE_BYTES // 3] * 20)
    chunks = list(iter_slices(sizes))
    assert [row for chunk in chunks for row in range(chunk.start, chunk.stop)] == list(
        range(len(sizes))
    )
    assert all(
        len(sizes[chunk]) <= SLICE_ROWS and sizes[chunk][:-1].sum() <= SLICE_BYTES
        for chunk in chunks
    )


@settings(deadline=None)
@given(st.lists(st.tuples(LONGS, st.floats(allow_nan=False), st.text())))
def test_pack_and_unpack_columns_round_trip(records):
    ints, floats, texts = ([record[i] for record in records] for i in range(3))
    columns = unpack_columns(
        pack_columns(
            [
                np.array(ints, np.int64),
                np.array(floats, float),
                pa.array(["cut", *texts])[1:],
            ]
        )
    )
    assert [column.tolist() for column in columns] == [ints, floats, texts]


def test_groups_are_never_split_between_batches():
    batches = [
        pa.record_batch({"key": keys}) for keys in ([1, 1], [1], [1, 2, 3], [3, 4])
    ]
    groups = [
        batch["key"][start:stop].to_pylist()
        for batch, bounds in rebatch_by_group(batches, "key")
        for start, stop in zip(bounds, bounds[1:])
    ]
    assert groups == [[1, 1, 1, 1], [2], [3, 3], [4]]


@pytest.mark.parametrize("fan_out", [4, 1024])
def test_records_are_routed_to_correct_shard_for_any_fan_out(spark, fan_out):
    router = ShardRouter(37, fan_out)

    def emit_blocks(batches):
        for batch in batches:
            yield router.send(
                5,
                batch["id"].to_numpy() % 37,
                [batch["id"].to_numpy(), batch["id"].cast("string")],
            )

    routed_blocks = router.deliver(
        spark.range(2000, numPartitions=3).mapInArrow(emit_blocks, BLOCK_SCHEMA)
    ).toArrow()
    shards = [
        (shard, kind, sorted(zip(ids, texts.tolist())))
        for shard, kind, (ids, texts) in read_blocks([routed_blocks])
    ]
    assert sorted(shards) == [
        (shard, 5, [(n, str(n)) for n in range(shard, 2000, 37)]) for shard in range(37)
    ]


@pytest.mark.parametrize("edges_per_task", [20, 10_000])
def test_connected_components_handles_chains_stars_and_duplicate_edges(
    spark, with_settings, spread_out, edges_per_task
):
    with_settings({"spark.sql.shuffle.partitions": "4"})
    chain = random.Random(1).sample(range(-50, 50), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(200, 280)),
        (500, 501),
        (501, 500),
        (600, 600),
    ]
    expected = components({node for edge in edges for node in edge}, edges)
    actual = connected_components(
        table(spark, edges, EDGE_SCHEMA), edges_per_task
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_store_preserves_session_settings(spark):
    original_settings = spark.conf.getAll
    assert store(spark.range(10).repartition(2, "id")).count() == 10
    assert spark.conf.getAll == original_settings


def test_skewed_shard_is_split_across_tasks_with_replicated_lookup_table(spark):
    probe_blocks = [(0, 1, b"question %d" % i) for i in range(400)] + [
        (1, 1, b"one"),
        (1, 1, b"two"),
    ]
    lookup_df = table(spark, [(shard, 0, b"table") for shard in range(3)], BLOCK_SCHEMA)
    routed_df = ShardRouter(3).deliver_evenly(
        table(spark, probe_blocks, BLOCK_SCHEMA), lookup_df, bytes_per_task=1000
    )
    kinds_by_shard_task = {}
    for shard, task, kind in routed_df.select(
        "shard", spark_partition_id(), "kind"
    ).collect():
        kinds_by_shard_task.setdefault((shard, task), []).append(kind)
    assert sorted(shard for shard, _ in kinds_by_shard_task) == [0, 0, 0, 0, 0, 1, 2]
    assert all(
        kinds == [0] + [1] * (len(kinds) - 1) and len(kinds) < 120
        for kinds in kinds_by_shard_task.values()
    )
    assert sum(map(sum, kinds_by_shard_task.values())) == len(probe_blocks)
