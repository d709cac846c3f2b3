"""Near-duplicate embedding detection: generate candidates with E8 lattice LSH and verify by cosine similarity."""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    array_union,
    arrow_udf,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    exists,
    explode,
    expr,
    first,
    floor,
    forall,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from lapsewatch.llm.arrays import to_numpy_columns, sizes_to_offsets, rebatch_by_group
from lapsewatch.llm.components import UnionFind, connected_components
from lapsewatch.llm.e8 import LatticeHash
from lapsewatch.llm.staging import store
from lapsewatch.operators.skew import join_skewed
from lapsewatch.sources.scratch import scratch_folder, scratch_scope

_HASHED_AT_ONCE = 1024
# Cell keys for all tables are several times larger than the vectors, so only a few tables are on disk at once.
_TABLES_AT_ONCE = 3


def find_embedding_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.98,
    within: str | None = "label",
    recall: float = 0.999,
    probes: int = 3,
    tile_size: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Link (`vec_id`, `embedding`) rows whose double-precision cosine similarity is at least `threshold`.

    Returns `vec_id`, `n_links` (directly linked vectors), `component_id` (the component's smallest id) and `kept`.
    Pairs below the threshold are never linked. Pairs exactly at it are found with probability `recall`, closer pairs
    more often, and exact duplicates always. Each vector searches its home cell and `probes` adjacent cells per table.

    Only vectors with the same length and `within` value are compared. A vector is never linked if that value or its
    id is null, or if it is null, empty, zero or has a null or non-finite component. Rows with the same id are
    deduplicated, keeping the greatest vector. Other columns are ignored, and empty input produces empty output.

    Exact duplicates are merged first. Large cells are split into tiles of about `tile_size` by `tile_size` vectors,
    which are distributed across tasks. Each tile emits one row per linked vector rather than one per pair.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("The threshold must lie in (0, 1] and the recall in (0, 1)")
    keyed_ids, distinct = _deduplicate_vectors(
        _add_content_key(embeddings, col(within) if within else lit(0))
    )
    max_group_size = (
        distinct.groupBy("group").count().agg(F.max("count")).first()[0] or 0
    )
    lattice = LatticeHash.tuned(threshold, recall, max_group_size, probes, seed)
    compare = partial(_compare_tiles, lattice, threshold)
    links = store(
        _tiles(distinct, lattice, tile_size).mapInArrow(
            compare, "node long, parent long, links long"
        )
    )

    degrees = links.groupBy("node").agg(F.sum("links").alias("links"))
    nodes = distinct.join(degrees, "node", "left").join(
        connected_components(links), "node", "left"
    )
    n_links = (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links")
    component_id = coalesce("component_id", "node").alias("component_id")
    nodes = store(nodes.select("content", "copies", n_links, component_id))
    valid_rows = join_skewed(keyed_ids, nodes, ["content"], "copies").select(
        "vec_id", "n_links", "component_id"
    )
    invalid_rows = keyed_ids.where(col("content").isNull()).select(
        "vec_id", lit(0), "vec_id"
    )
    return valid_rows.union(invalid_rows).withColumn(
        "kept", col("vec_id").eqNullSafe(col("component_id"))
    )


def _add_content_key(embeddings: DataFrame, label: Column) -> DataFrame:
    """Return one row per id, with a 128-bit `content` hash that is null for rows that cannot be compared."""
    max_record = F.max(
        struct(col("embedding").alias("vector"), label.alias("label"))
    ).alias("chosen")
    rows = (
        embeddings.groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(max_record)
        .select("vec_id", "chosen.*")
    )
    is_valid = (
        col("vec_id").isNotNull()
        & col("label").isNotNull()
        & forall("vector", lambda component: F.abs(component) < float("inf"))
        & exists("vector", lambda component: component != 0)
    )
    content_key = struct(
        *(
            xxhash64(lit(half), "label", "vector").alias(half)
            for half in ("high", "low")
        )
    )
    group_key = xxhash64("label", array_size("vector"))
    return rows.select(
        "vec_id",
        "vector",
        group_key.alias("group"),
        when(is_valid, content_key).alias("content"),
    )


def _deduplicate_vectors(keyed_vectors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the id-to-`content` mapping and the distinct vectors. No other copy of the vectors stays on disk."""
    folder = scratch_folder(keyed_vectors.sparkSession)
    with scratch_scope():
        rows = store(keyed_vectors)
        distinct = (
            rows.where(col("content").isNotNull())
            .groupBy("content", "group")
            .agg(
                F.min("vec_id").alias("node"),
                count("*").alias("copies"),
                first("vector").alias("vector"),
            )
        )
        return store(rows.select("vec_id", "content"), f"{folder}/ids"), store(
            distinct, f"{folder}/vectors"
        )


def _to_unit_vectors(flat_values: np.ndarray, n_vectors: int) -> np.ndarray:
    vectors = flat_values.astype(np.float64).reshape(n_vectors, -1)
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _compute_cell_keys(
    lattice: LatticeHash, tables: range, vectors: pa.Array, groups: pa.Array
) -> np.ndarray:
    """Apply `LatticeHash.cells` to vectors of mixed lengths."""
    keys = np.empty((len(vectors), len(tables), lattice.probes + 1), np.int64)
    lengths = vectors.value_lengths().to_numpy()
    for length in np.unique(lengths):
        matching_rows = np.flatnonzero(lengths == length)
        for rows in np.split(
            matching_rows, range(_HASHED_AT_ONCE, len(matching_rows), _HASHED_AT_ONCE)
        ):
            unit_vectors = _to_unit_vectors(
                vectors.take(rows).flatten().to_numpy(), len(rows)
            )
            keys[rows] = lattice.cells(
                unit_vectors, groups.take(rows).to_numpy(), tables
            )
    return keys


def _tiles(distinct: DataFrame, lattice: LatticeHash, tile_size: int) -> DataFrame:
    """Return vectors partitioned and sorted by tile. A tile produced by several tables is assigned to the first."""
    folder = scratch_folder(distinct.sparkSession)
    assignments = []
    for start in range(0, lattice.tables, _TABLES_AT_ONCE):
        with scratch_scope():
            entries = _entries(
                distinct,
                lattice,
                range(lattice.tables)[start : start + _TABLES_AT_ONCE],
            )
            assignments.append(
                store(_assign_tiles(entries, tile_size), f"{folder}/from_table_{start}")
            )
    return (
        reduce(DataFrame.union, assignments)
        .groupBy("node", "tile", "is_host", "is_guest")
        .agg(F.min("table").alias("table"))
        .join(distinct.drop("content"), "node")
        .repartition("tile")
        .sortWithinPartitions("tile", "group")
    )


def _entries(distinct: DataFrame, lattice: LatticeHash, tables: range) -> DataFrame:
    """Return one row per vector, table and probed cell, with `own` marking the home cell."""
    cells_per_table = lattice.probes + 1

    @arrow_udf("array<long>")
    def hash_vectors(vectors: pa.Array, groups: pa.Array) -> pa.Array:
        offsets = (
            np.arange(len(vectors) + 1, dtype=np.int32) * len(tables) * cells_per_table
        )
        return pa.ListArray.from_arrays(
            offsets, _compute_cell_keys(lattice, tables, vectors, groups).ravel()
        )

    hashed = store(
        distinct.select("node", hash_vectors("vector", "group").alias("cells"))
    )
    table = tables.start + expr(f"slot div {cells_per_table}")
    is_home_cell = col("slot") % cells_per_table == 0
    exploded = hashed.select("node", posexplode("cells").alias("slot", "cell"))
    return exploded.select(
        "node", "cell", table.alias("table"), is_home_cell.alias("own")
    )


def _assign_tiles(entries: DataFrame, tile_size: int) -> DataFrame:
    """Assign vectors to tiles as the smaller id of a pair (`is_host`), the larger id (`is_guest`), or both.

    A pair is compared in the host's home cell if the guest hashes to that cell or probes it. Cell sizes are computed
    from ids alone, so a vector is only shuffled to cells where it has candidates. Tile keys are derived from the
    cell's members, so they are identical in all tables that group the same vectors together.
    """
    cell_stats = entries.groupBy("cell").agg(
        count("*").alias("entries"),
        count_if("own").alias("residents"),
        F.min(when(col("own"), col("node"))).alias("first_host"),
        F.max("node").alias("last_guest"),
        bit_xor(xxhash64("node", "own")).alias("members"),
    )
    cell_stats = store(cell_stats.where(col("first_host") < col("last_guest")))
    n_rows, n_columns = (
        ceil(col(count_col) / tile_size) for count_col in ("residents", "entries")
    )
    row = when(
        col("own") & (col("node") < col("last_guest")), pmod(xxhash64("node"), n_rows)
    )
    column = when(col("node") > col("first_host"), pmod(xxhash64("node"), n_columns))
    row_tiles = sequence(row * n_columns, (row + 1) * n_columns - 1)
    column_tiles = sequence(column, n_rows * n_columns - 1, n_columns)
    indices = array_union(
        *(
            coalesce(tiles, array().cast("array<long>"))
            for tiles in (row_tiles, column_tiles)
        )
    )
    return (
        join_skewed(entries, cell_stats, ["cell"], "entries")
        .withColumn("place", explode(indices))
        .select(
            "node",
            "table",
            xxhash64("members", "first_host", "place").alias("tile"),
            row.eqNullSafe(floor(col("place") / n_columns)).alias("is_host"),
            column.eqNullSafe(col("place") % n_columns).alias("is_guest"),
        )
    )


def _compare_tiles(
    lattice: LatticeHash, threshold: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each tile, yield every linked vector's link count and the smallest id in its tile-local component."""
    for batch, bounds in rebatch_by_group(batches, "tile", "group"):
        node, copies, table, is_host, is_guest = to_numpy_columns(
            batch, "node", "copies", "table", "is_host", "is_guest"
        )
        # Recompute the cell keys to avoid shuffling them with the vectors.
        cells = _compute_cell_keys(
            lattice, range(max(table.max(), 1)), batch["vector"], batch["group"]
        )
        flat_values = batch["vector"].flatten().to_numpy()
        offsets = sizes_to_offsets(batch["vector"].value_lengths().to_numpy())
        parent = node.copy()
        link_counts = np.zeros(len(batch), np.int64)
        for start, stop in pairwise(bounds.tolist()):
            tile = slice(start, stop)
            unit_vectors = _to_unit_vectors(
                flat_values[offsets[start] : offsets[stop]], stop - start
            )
            left_rows = np.flatnonzero(is_host[tile])
            right_rows = np.flatnonzero(is_guest[tile])
            is_similar = (
                unit_vectors[left_rows] @ unit_vectors[right_rows].T >= threshold
            )
            left, right = np.nonzero(
                is_similar & (node[tile][left_rows, None] < node[tile][right_rows])
            )
            left, right = _drop_seen_pairs(
                left_rows[left], right_rows[right], cells[tile, : table[start]]
            )
            if len(left):
                np.add.at(link_counts[tile], left, copies[tile][right])
                np.add.at(link_counts[tile], right, copies[tile][left])
                union_find = UnionFind(node[tile])
                union_find.link(left, right)
                parent[tile] = union_find.roots()
        yield pa.record_batch(
            {"node": node, "parent": parent, "links": link_counts}
        ).filter(link_counts > 0)


def _drop_seen_pairs(
    left: np.ndarray, right: np.ndarray, earlier_cells: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Drop pairs that already collided in an earlier table, so that each link is counted once."""
    for cells in earlier_cells.transpose(1, 0, 2):
        if not len(left):
            break
        is_new = (cells[right] != cells[left, :1]).all(axis=1)
        left, right = left[is_new], right[is_new]
    return left, right
