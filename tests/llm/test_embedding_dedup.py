import numpy as np
import pytest

from lapsewatch.llm import embedding_dedup
from lapsewatch.llm.e8 import (
    LatticeHash,
    find_nearest_lattice_points,
    build_neighbour_offsets,
)
from lapsewatch.llm.embedding_dedup import find_embedding_duplicates
from tests.llm.corpora import components, table, with_conflicting_columns
from tests.support import collect_sorted_tuples

SCHEMA = "vec_id long, embedding array<double>, label int"


def rotate_vectors(vectors, cosine, rng):
    """Return unit vectors rotated in random directions to the given cosine similarity with the originals."""
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.normal(size=units.shape)
    orthogonal -= (orthogonal * units).sum(axis=1, keepdims=True) * units
    return cosine * units + np.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal, axis=1, keepdims=True
    )


def brute_force_dedup(vectors, labels):
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (units @ units.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(units), dtype=bool)
    )
    roots = components(range(len(units)), np.argwhere(np.triu(adjacency)).tolist())
    return [
        (node, int(adjacency[node].sum()), roots[node], roots[node] == node)
        for node in range(len(units))
    ]


def embeddings(spark, vectors, labels):
    return table(
        spark, list(zip(range(len(vectors)), vectors.tolist(), labels.tolist())), SCHEMA
    )


def test_decoded_lattice_point_is_nearest_among_neighbours():
    points = np.random.default_rng(0).normal(0, 3, (2000, 8))
    offsets = build_neighbour_offsets()
    nearest = find_nearest_lattice_points(points)
    assert offsets.shape == (240, 8) and (np.square(offsets).sum(axis=1) == 2).all()
    assert (nearest.sum(axis=1) % 2 == 0).all() and (
        nearest % 1 == nearest[:, :1] % 1
    ).all()
    assert ((points - nearest) @ offsets.T <= 1 + 1e-9).all()


def test_multiprobe_needs_fewer_hash_tables_and_larger_groups_use_finer_buckets():
    unprobed, probed, large = (
        LatticeHash.tuned(0.98, 0.99, *case, 0)
        for case in ((5000, 0), (5000, 3), (10**9, 3))
    )
    assert probed.tables < 0.7 * unprobed.tables
    assert large.blocks > probed.blocks


@pytest.mark.parametrize("tile_size", [7, 1024])
def test_link_counts_and_components_match_brute_force(spark, tile_size):
    rng = np.random.default_rng(1)
    unrelated = rng.normal(size=(120, 32))
    cluster = rotate_vectors(np.repeat(unrelated[:1], 70, axis=0), 0.997, rng)
    basis_x, basis_y = np.linalg.qr(rng.normal(size=(32, 2)))[0].T
    chain = np.array(
        [
            np.cos(0.12 * step) * basis_x + np.sin(0.12 * step) * basis_y
            for step in range(12)
        ]
    )
    near_duplicates = rotate_vectors(unrelated[:30], 0.995, rng)
    below_threshold = rotate_vectors(unrelated[30:60], 0.9799, rng)
    vectors = rng.permutation(
        np.vstack(
            [
                unrelated,
                cluster,
                cluster[:9],
                cluster[:9],
                chain,
                5 * near_duplicates,
                below_threshold,
            ]
        )
    )
    labels = (rng.random(len(vectors)) < 0.15).astype(int)
    actual = find_embedding_duplicates(
        embeddings(spark, vectors, labels), tile_size=tile_size
    )
    assert collect_sorted_tuples(actual) == brute_force_dedup(vectors, labels)


def test_recall_at_similarity_threshold(spark):
    rng = np.random.default_rng(2)
    originals = rng.normal(size=(1000, 64))
    vectors = np.vstack([originals, rotate_vectors(originals, 0.9801, rng)])
    actual = find_embedding_duplicates(
        embeddings(spark, vectors, np.zeros(2000, int)), within=None
    ).toPandas()
    assert actual.n_links.max() == 1 and actual.n_links.mean() >= 0.99


def test_pair_colliding_in_every_hash_table_is_shuffled_once(spark, monkeypatch):
    rng = np.random.default_rng(3)
    build_tiles = embedding_dedup._tiles
    tile_dfs = []
    monkeypatch.setattr(
        embedding_dedup,
        "_tiles",
        lambda *args: tile_dfs.append(build_tiles(*args)) or tile_dfs[-1],
    )
    originals = rng.normal(size=(50, 16))
    duplicates_df = embeddings(
        spark, np.vstack([originals, 2 * originals]), np.arange(100) % 50
    )
    assert collect_sorted_tuples(find_embedding_duplicates(duplicates_df)) == [
        (node, 1, node % 50, node < 50) for node in range(100)
    ]
    assert tile_dfs[0].count() == 100


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (22, [1.0, 2.0, 0.0], 1),
        (None, [1.0, 2.0], 1),
    ]
    rows += [
        (30, [1.0, 2.0], 1),
        (30, [1.0, 2.0], 1),
        (31, [1e300, 2e300], 1),
        (32, [1e-300, 2e-300], 1),
    ]
    actual = find_embedding_duplicates(
        with_conflicting_columns(
            table(spark, rows, SCHEMA), "vector", "node", "kept", "group"
        )
    )
    singletons = [
        (vec_id, 0, vec_id, True) for vec_id in (None, *range(12), 20, 21, 22)
    ]
    assert collect_sorted_tuples(actual) == [
        *singletons,
        (30, 2, 30, True),
        (31, 2, 30, False),
        (32, 2, 30, False),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_embedding_duplicates(table(spark, [], SCHEMA)).collect() == []
