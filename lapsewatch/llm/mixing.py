"""Resample sources to target weights using pivotal sampling (Deville and Tillé, 1998).

All documents in a source have the same expected number of copies. The integer part is guaranteed. Fractional parts
are rounded pairwise: mass, measured in words, is transferred at random between two documents, preserving each one's
expectation, until one is fully included or excluded. The other carries over to the next pair. Total mass per source
is conserved, so the only deviation from the target comes from rounding the last remaining document.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    floor,
    least,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    when,
    xxhash64,
)

from lapsewatch.llm.arrays import to_numpy_columns, rebatch_by_group
from lapsewatch.llm.staging import store
from lapsewatch.llm.words import word_count
from lapsewatch.operators.ordering import add_row_index
from lapsewatch.operators.skew import join_skewed
from lapsewatch.sources.literals import create_local_df

# Adds a `weight` column to a DataFrame with one row per `source` and its `source_size`.
Weighting = Callable[[DataFrame], DataFrame]


def fixed_weights(weights: Mapping[str | None, float]) -> Weighting:
    """Return a weighting that looks up sources in `weights`. None matches the null source; unlisted sources get 0."""
    if not all(0 <= weight < math.inf for weight in weights.values()):
        raise ValueError("Weights must be finite and not negative")

    def add_weights(sources: DataFrame) -> DataFrame:
        weights_df = create_local_df(
            sources.sparkSession, list(weights.items()), "name string, weight double"
        )
        return sources.join(
            weights_df, col("source").eqNullSafe(col("name")), "left"
        ).fillna({"weight": 0.0})

    return add_weights


def cyclic_weights(*weights: float) -> Weighting:
    """Return a weighting that assigns `weights` round-robin to sources sorted by code point, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        indexed = add_row_index(sources, [asc_nulls_last("source")], "place")
        return indexed.withColumn(
            "weight",
            lit(list(map(float, weights)))[(col("place") % len(weights)).cast("int")],
        )

    return add_weights


def plan_mix(
    documents: DataFrame,
    weighting: Weighting,
    budget: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    fan_in: int = 512,
) -> DataFrame:
    """Compute the number of `copies` to sample for each (`doc_id`, `source`, `text`) row.

    The result also has `doc_id`, `source`, `size` (word count), `source_size`, the source's `target`, and the hash
    keys `source_key` and `unit` that identify the row. A total of `budget` times the corpus word count is allocated
    to sources by weight. Each target is capped at `max_copies` times the source's size, and the excess is
    redistributed to the other sources. A source's sampled word count is within half a document of its target.

    Null is treated as a regular source. Null texts and texts without words get zero copies. Duplicates across all
    three columns are sampled as one unit and each get the same number of copies. Other columns are ignored.
    Sampling depends only on the rows and `seed`, not on row order or partitioning.

    Sampling runs as a tree reduction, so a source of any size is distributed across all tasks. Each leaf holds
    about `fan_in` documents, and each parent receives the one residual document from each of its `fan_in` children.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    size = word_count(col("text")).alias("size")
    doc_sizes = store(
        documents.select(
            "doc_id", col("source").cast("string"), size, *_build_row_keys()
        )
    )
    sources = doc_sizes.groupBy("source", "source_key").agg(
        F.sum("size").alias("source_size"), count("*").alias("rows")
    )
    weighted_sources = store(
        weighting(store(sources)).select("source_key", "source_size", "rows", "weight")
    )
    targets = _with_targets(weighted_sources, budget, max_copies)

    units = (
        doc_sizes.where(col("size") > 0)
        .groupBy("source_key", "unit")
        .agg(F.sum("size").alias("size"))
    )
    expected_copies = least(col("target") / col("source_size"), lit(max_copies))
    leaves = join_skewed(units, targets, ["source_key"], "rows").select(
        "source_key",
        "unit",
        "size",
        pmod("unit", ceil(col("rows") / fan_in)).alias("node"),
        floor(expected_copies).alias("sure_copies"),
        (expected_copies % 1 * col("size")).alias("mass"),
    )
    max_leaves = math.ceil(
        (weighted_sources.agg(F.max("rows")).first()[0] or 1) / fan_in
    )
    copies = col("sure_copies") + (2 * col("mass") >= col("size")).cast("long")
    unit_copies = _tree_reduce_units(leaves, max_leaves, fan_in, seed).select(
        "source_key", "unit", copies.alias("copies")
    )
    plan = join_skewed(doc_sizes, targets, ["source_key"], "rows").join(
        unit_copies, ["source_key", "unit"], "left"
    )
    columns = (
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "copies",
        "source_key",
        "unit",
    )
    return plan.fillna({"copies": 0}).select(*columns)


def apply_mix(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Return each row of `documents`, unchanged, as many times as the `plan` from `plan_mix` specifies."""
    sampled = store(
        plan.where(col("copies") > 0).select("source_key", "unit", "copies").distinct()
    )
    sampled = sampled.select("source_key", "unit", explode(sequence(lit(1), "copies")))
    source_key, unit = _build_row_keys()
    return documents.join(
        sampled, (source_key == sampled["source_key"]) & (unit == sampled["unit"])
    ).select(documents["*"])


def _build_row_keys() -> tuple[Column, Column]:
    source = col("source").cast("string")
    return xxhash64(source, source.isNull()).alias("source_key"), xxhash64(
        "doc_id", "text"
    ).alias("unit")


def _with_targets(sources: DataFrame, budget: float, max_copies: int) -> DataFrame:
    """Add `target` by water-filling: raise the words per unit weight until uncapped sources use the remaining budget."""
    cap = col("source_size").cast("double") * max_copies
    words_per_weight = 0.0
    prev_n_capped = -1
    while True:
        is_capped = cap <= col("weight") * words_per_weight
        n_capped, remaining_budget, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum("source_size") * budget - F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources.withColumn(
                "target", least(cap, col("weight") * words_per_weight)
            )
        words_per_weight = remaining_budget / uncapped_weight
        prev_n_capped = n_capped


def _tree_reduce_units(
    units: DataFrame, n_nodes: int, fan_in: int, seed: int
) -> DataFrame:
    """Return all units with `mass` rounded to zero or their full size, except for one residual unit per source."""
    finalized_dfs = []
    while True:
        draw = (
            shiftrightunsigned(xxhash64("unit", lit(seed), lit(len(finalized_dfs))), 11)
            / 2.0**53
        )
        sorted_units = (
            units.withColumns({"draw": draw, "is_left_over": lit(False)}).repartition(
                "source_key", "node"
            )
            # Process large documents first, so the residual document tends to be small.
            .sortWithinPartitions("source_key", "node", desc("size"), "unit")
        )
        rounded_units = store(
            sorted_units.mapInArrow(_sample_within_nodes, sorted_units.schema)
        )
        if n_nodes == 1:
            return reduce(DataFrame.unionByName, finalized_dfs, rounded_units)
        finalized_dfs.append(rounded_units.where(~col("is_left_over")))
        units = rounded_units.where("is_left_over").withColumn(
            "node", expr(f"node div {fan_in:d}")
        )
        n_nodes = math.ceil(n_nodes / fan_in)


def _sample_within_nodes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, bounds in rebatch_by_group(batches, "source_key", "node"):
        sizes, masses, draws = (
            column.tolist()
            for column in to_numpy_columns(batch, "size", "mass", "draw")
        )
        is_residual = np.zeros(len(batch), bool)
        for start, stop in pairwise(bounds.tolist()):
            is_residual[pivotal_sample(range(start, stop), sizes, masses, draws)] = True
        updated_columns = {
            "mass": pa.array(masses, pa.float64()),
            "is_left_over": is_residual,
        }
        yield pa.record_batch(
            {
                name: updated_columns.get(name, batch[name])
                for name in batch.column_names
            }
        )


def pivotal_sample(
    indices: range, sizes: list[int], masses: list[float], draws: list[float]
) -> int:
    """Round all but one of the `masses` at `indices` to zero or full size, in place. Return the residual's index."""
    residual = indices[0]
    for current in indices[1:]:
        total = masses[residual] + masses[current]
        min_mass = max(total - sizes[current], 0)
        max_mass = min(total, sizes[residual])
        residual_gains_mass = (
            draws[current] * (max_mass - min_mass) < masses[residual] - min_mass
        )
        recipient, donor = (
            (residual, current) if residual_gains_mass else (current, residual)
        )
        masses[recipient] = min(total, float(sizes[recipient]))
        masses[donor] = total - masses[recipient]
        residual = donor if total >= sizes[recipient] else recipient
    return residual
