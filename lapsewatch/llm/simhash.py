"""SimHash near-duplicate detection. Finds every pair of fingerprints within a given Hamming distance.

The 64 bits are split into more blocks than the maximum distance, so a matching pair has some identical blocks. For
each combination of blocks, one table moves them to the front and sorts the distinct fingerprints by Gray rank. The
sorted tables are split into pages, which form the top level of a hierarchical index: Spark pairs only pages whose
common bits allow a match, and a task then probes the `GrayIndex` of one page with the fingerprints of the other.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    posexplode,
    shiftleft,
    shiftrightunsigned,
)

from lapsewatch.llm.arrays import (
    to_numpy_columns,
    sizes_to_offsets,
    find_run_boundaries,
)
from lapsewatch.llm.components import EDGE_SCHEMA, UnionFind, connected_components
from lapsewatch.llm.gray_index import GrayIndex, find_common_bits
from lapsewatch.llm.staging import store
from lapsewatch.llm.words import Words, byte_lengths, map_texts
from lapsewatch.operators.skew import join_skewed

SHINGLE_SEED = 42

# Use longer keys, and therefore more tables, once more than this many unrelated fingerprints would share a key.
_STRANGERS_PER_KEY = 512
_PAGE_SCHEMA = "table long, page long, keys array<long>, mask long, pattern long, codes array<long>, nodes array<long>"


def simhash(text: Column, shingle_words: int = 4) -> Column:
    """Return the SimHash fingerprint as a long. A bit is set if over half of the shingles' XXH64 hashes have it set.

    ASCII letters are lowercased, and a shingle's words are joined by spaces. A text with fewer than `shingle_words`
    words is a single shingle. A null text or one without words has fingerprint zero.
    """
    return map_texts(partial(_compute_fingerprints, shingle_words), text, "long")


def find_simhash_duplicates(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    page_size: int = 4096,
) -> DataFrame:
    """Cluster near-duplicate documents, returning `doc_id`, `fingerprint` and `component_id` for each input row.

    Documents within Hamming distance `max_distance` are linked, and `component_id` is the smallest id in the connected
    component. Rows that share an id are in the same component. A row with a null id is never linked and has a null
    component. Texts without words are linked like any other. Other columns are ignored.
    """
    fingerprint = simhash(col("text"), shingle_words).alias("fingerprint")
    fingerprints = store(documents.select(col("doc_id").cast("long"), fingerprint))
    return add_fingerprint_components(fingerprints, max_distance, page_size)


def drop_simhash_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Deduplicate `documents`, keeping one row with the smallest id per component. Rows with a null id are dropped."""
    components = find_simhash_duplicates(documents, shingle_words, max_distance)
    canonical_ids = components.where(col("doc_id") == col("component_id")).select(
        "doc_id"
    )
    return documents.join(canonical_ids, "doc_id", "left_semi").dropDuplicates(
        ["doc_id"]
    )


def add_fingerprint_components(
    df: DataFrame, max_distance: int = 4, page_size: int = 4096
) -> DataFrame:
    """Add `component_id` to a materialized DataFrame of `doc_id` and `fingerprint`.

    Fingerprints are deduplicated first. Each task holds at most two pages of `page_size` fingerprints at a time and
    emits a spanning forest of its matches rather than every matching pair.
    """
    if not 0 <= max_distance < 32:
        raise ValueError("max_distance must lie between 0 and 31")
    with_id = df.where(col("doc_id").isNotNull())
    distinct = store(
        with_id.groupBy("fingerprint").agg(
            F.min("doc_id").alias("node"), count("*").alias("copies")
        )
    )
    tables = _Tables.sized_for(distinct.count(), max_distance)
    pages = store(
        tables.in_gray_order(distinct).mapInArrow(
            partial(_split_into_pages, tables, page_size), _PAGE_SCHEMA
        )
    )
    edges = _find_candidate_page_pairs(pages, max_distance).mapInArrow(
        partial(_search_pages, tables), EDGE_SCHEMA
    )
    clusters = distinct.join(connected_components(edges), "node", "left")
    clusters = store(
        clusters.select(
            "fingerprint",
            "copies",
            coalesce("component_id", "node").alias("component_id"),
        )
    )
    joined = join_skewed(with_id, clusters, ["fingerprint"], "copies").select(
        "doc_id", "fingerprint", "component_id"
    )
    return joined.union(
        df.where(col("doc_id").isNull()).select("doc_id", "fingerprint", lit(None))
    )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    words = Words.of(texts, lower=True)
    text_idx, first, length = words.shingles(shingle_words)
    joined_bytes = (
        Words(words.flat, np.array([len(words.flat)]))
        .joined()[0]
        .as_buffer()
        .to_pybytes()
    )
    offsets = sizes_to_offsets(byte_lengths(words.flat) + 1)
    spans = zip(offsets[first].tolist(), (offsets[first + length] - 1).tolist())
    hash_fn = xxhash.xxh64_intdigest
    hashes = np.array(
        [hash_fn(joined_bytes[start:stop], SHINGLE_SEED) for start, stop in spans],
        "<u8",
    )
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    ).astype(float)
    bit_counts = [
        np.bincount(text_idx * 256 + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = (
        2 * np.hstack(bit_counts) > np.bincount(text_idx, minlength=len(texts))[:, None]
    )
    return pa.array(
        np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
    )


@dataclass(frozen=True)
class _Tables:
    """Permutation tables, one per combination of `key_blocks` out of `max_distance + key_blocks` bit blocks."""

    max_distance: int
    key_blocks: int

    @classmethod
    def sized_for(cls, n_fingerprints: int, max_distance: int) -> "_Tables":
        tables = cls(max_distance, 1)
        while n_fingerprints >> tables.key_bits > _STRANGERS_PER_KEY:
            tables = cls(max_distance, tables.key_blocks + 1)
        return tables

    @property
    def key_bits(self) -> int:
        """The number of leading bits that a matching pair is guaranteed to share in at least one table."""
        return 64 // (self.max_distance + self.key_blocks) * self.key_blocks

    def in_gray_order(self, fingerprints: DataFrame) -> DataFrame:
        n_blocks = self.max_distance + self.key_blocks
        blocks = list(pairwise(64 * i // n_blocks for i in range(n_blocks + 1)))
        orders = [
            sorted(blocks, key=lambda block: block not in key)
            for key in combinations(blocks, self.key_blocks)
        ]
        codes = array(*(_permute_bits(col("fingerprint"), order) for order in orders))
        df = fingerprints.select(
            "node", posexplode(codes).alias("table", "code")
        ).withColumn("rank", col("code"))
        for shift in (1, 2, 4, 8, 16, 32):
            df = df.withColumn(
                "rank", col("rank").bitwiseXOR(shiftrightunsigned("rank", shift))
            )
        sort_keys = "table", col("rank").bitwiseXOR(lit(-(2**63)))
        return (
            df.repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .select("table", "code", "node")
        )


def _permute_bits(fingerprint: Column, blocks: list[tuple[int, int]]) -> Column:
    """Concatenate the given bit ranges, with the first range in the most significant position."""
    parts, shift = [], 64
    for low, high in blocks:
        shift -= high - low
        bits = shiftrightunsigned(shiftleft(fingerprint, 64 - high), 64 - high + low)
        parts.append(shiftleft(bits, shift))
    return reduce(lambda left, right: left.bitwiseOR(right), parts)


def _split_into_pages(
    tables: _Tables, page_size: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split sorted rows into pages, each identified by its first code.

    A page never spans tables and ends on a key boundary where possible.
    """

    def take_page(rows: pa.RecordBatch) -> tuple[pa.RecordBatch, pa.RecordBatch]:
        table_ids, codes, nodes = to_numpy_columns(
            rows[: page_size + 1], "table", "code", "node"
        )
        keys = codes[: find_run_boundaries(table_ids)[1]] >> (64 - tables.key_bits)
        size = (
            len(keys)
            if len(keys) <= page_size
            else int(find_run_boundaries(keys)[-2]) or page_size
        )
        mask, pattern = find_common_bits(codes[:size], size)
        page = {
            "table": [int(table_ids[0])],
            "page": codes[:1],
            "keys": [np.unique(keys[[0, size - 1]])],
            "mask": mask,
            "pattern": pattern,
            "codes": [codes[:size]],
            "nodes": [nodes[:size]],
        }
        return pa.record_batch(page), rows[size:]

    pending = None
    for batch in batches:
        pending = pa.concat_batches([pending, batch]) if pending else batch
        while len(pending) > page_size:
            page, pending = take_page(pending)
            yield page
    while pending:
        page, pending = take_page(pending)
        yield page


def _find_candidate_page_pairs(pages: DataFrame, max_distance: int) -> DataFrame:
    """Pair pages that share a boundary key and whose common bits allow a match within `max_distance`.

    Each page is also returned unpaired, to be searched against itself.
    """
    headers = pages.select(
        "table", explode("keys").alias("key"), "page", "mask", "pattern"
    )
    other_headers = headers.withColumnsRenamed(
        {name: f"other_{name}" for name in ("page", "mask", "pattern")}
    )
    distance_lower_bound = expr(
        "bit_count((pattern ^ other_pattern) & mask & other_mask)"
    )
    pairs = (
        headers.join(other_headers, ["table", "key"])
        .where(
            (col("page") < col("other_page")) & (distance_lower_bound <= max_distance)
        )
        .select("table", "page", "other_page")
    )
    contents = pages.select("table", "page", "codes", "nodes")
    other_contents = contents.toDF("table", "other_page", "other_codes", "other_nodes")
    paired = pairs.join(contents, ["table", "page"]).join(
        other_contents, ["table", "other_page"]
    )
    return paired.unionByName(contents, allowMissingColumns=True)


def _search_pages(
    tables: _Tables, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    key_mask = (1 << 64) - (1 << (64 - tables.key_bits))
    for batch in batches:
        for row in zip(
            *batch.select(["codes", "nodes", "other_codes", "other_nodes"]).columns
        ):
            codes, nodes, *other_page = (
                field.values.to_numpy() for field in row if field.is_valid
            )
            queries, query_nodes = other_page or (codes, nodes)
            start_idx = (
                np.zeros(len(queries), np.int64)
                if other_page
                else np.arange(len(codes)) + 1
            )
            forest = UnionFind(np.concatenate([nodes, query_nodes]))
            index = GrayIndex(codes.view(np.uint64))
            for query_idx, match_idx in index.search(
                queries.view(np.uint64), tables.max_distance, key_mask, start_idx
            ):
                forest.link(query_idx + len(nodes), match_idx)
            yield forest.edges()
