"""Compute the expected total rewards of an absorbing Markov chain by solving x = b + Qx.

Q is a transition table with `step_id`, `next_step_id` and the probability `chance`; b is each step's immediate reward.
"""

import math
import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_prepend, col, expr, lit, posexplode

from lapsewatch.operators.ordering import add_row_index
from lapsewatch.sources.scratch import IterationStateTable, materialize

# Pickle the block solver by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ANDERSON_HISTORY_SIZE = 12
_SETTLED = 1e-12


def solve_walks(
    step_ids: np.ndarray, rewards: np.ndarray, transitions: pa.Table
) -> np.ndarray:
    """Solve the system directly for ascending `step_ids` and the transitions among them, one column per quantity."""
    source, target = (
        np.searchsorted(step_ids, transitions[column])
        for column in ("step_id", "next_step_id")
    )
    system_matrix = np.eye(len(step_ids))
    system_matrix[source, target] -= transitions["chance"].to_numpy()
    # Steps that cannot reach a nonzero reward get exactly 0, rather than the solver's rounding error.
    reaches_reward = rewards != 0
    for mask in reaches_reward.T:
        while len(frontier := source[mask[target] & ~mask[source]]):
            mask[frontier] = True
    return np.where(reaches_reward, np.linalg.solve(system_matrix, rewards), 0.0)


def solve_by_blocks(
    steps: DataFrame,
    transitions: DataFrame,
    quantities: Sequence[str],
    block_size: int,
    max_iterations: int,
) -> DataFrame:
    """Return `step_id` and the solved `quantities` for any number of steps. Raise `ArithmeticError` on non-convergence.

    Uses block Jacobi iteration: each task directly solves a block of steps with a similar `usual_place`, given the
    current values of all other blocks, so transitions within a block need no extra iterations. Anderson acceleration
    then combines the most recent results with weights that minimise the residual.
    """
    indexed_steps = add_row_index(steps, ["usual_place", "step_id"], "place")
    steps = materialize(
        indexed_steps.select(
            "step_id", *quantities, expr(f"place div {block_size:d}").alias("block")
        )
    )
    blocks = steps.select("step_id", "block")
    transitions = materialize(
        transitions.join(blocks, "step_id").join(
            blocks.toDF("next_step_id", "next_block"), "next_step_id"
        )
    )
    intra_block_df = materialize(transitions.where("block = next_block"))
    cross_block_df = transitions.where("block <> next_block")

    def solve_block(block_steps: pa.Table, block_transitions: pa.Table) -> pa.Table:
        block_steps = block_steps.sort_by("step_id")
        rewards = np.column_stack([block_steps[name] for name in quantities])
        values = solve_walks(
            block_steps["step_id"].to_numpy(), rewards, block_transitions
        )
        return pa.table([block_steps["step_id"], *values.T], ["step_id", *quantities])

    empty_array = array().cast("array<double>")
    state_table = IterationStateTable()
    empty_history = (
        empty_array.alias(f"{name}_{suffix}")
        for name in quantities
        for suffix in ("results", "changes")
    )
    state = steps.select("step_id", *empty_history)
    estimates = dict.fromkeys(quantities, lit(0.0))
    for _ in range(max_iterations):
        current_state = state.withColumns(
            {f"{name}_guess": estimate for name, estimate in estimates.items()}
        )
        successors = cross_block_df.join(
            current_state.withColumnRenamed("step_id", "next_step_id"), "next_step_id"
        )
        contributions = successors.withColumns(
            {name: col("chance") * col(f"{name}_guess") for name in quantities}
        )
        grouped_rewards = steps.unionByName(
            contributions.select(steps.columns)
        ).groupBy("block", "step_id")
        block_solutions = (
            grouped_rewards.agg(*(F.sum(name).alias(name) for name in quantities))
            .groupBy("block")
            .cogroup(intra_block_df.groupBy("block"))
            .applyInArrow(solve_block, steps.drop("block").schema)
        )
        history_columns = [
            column for name in quantities for column in _get_history_columns(name)
        ]
        state = state_table.store(
            block_solutions.join(current_state, "step_id").select(
                "step_id", *history_columns
            )
        )
        mixing_weights = _compute_anderson_weights(state, quantities)
        if mixing_weights is None:
            return state.select(
                "step_id",
                *(col(f"{name}_results")[0].alias(name) for name in quantities),
            )
        estimates = {
            name: _dot(col(f"{name}_results"), mixing_weights[name])
            for name in quantities
        }
    raise ArithmeticError(f"The walks have not settled after {max_iterations} passes")


def _get_history_columns(name: str) -> list[Column]:
    """Return array columns of a quantity's recent results and residuals (result minus estimate), newest first."""
    latest_values = {
        f"{name}_results": col(name),
        f"{name}_changes": col(name) - col(f"{name}_guess"),
    }
    return [
        F.slice(array_prepend(column, value), 1, _ANDERSON_HISTORY_SIZE).alias(column)
        for column, value in latest_values.items()
    ]


def _dot(values: Column, weights: np.ndarray) -> Column:
    return sum(values[index] * weight for index, weight in enumerate(weights.tolist()))


def _compute_anderson_weights(
    state: DataFrame, quantities: Sequence[str]
) -> dict[str, np.ndarray] | None:
    """Return per-quantity weights that sum to 1 and minimise the combined residual, or None once all have converged."""
    structs = (
        expr(f"struct({name}_changes AS changes, {name}_results[0] AS result)")
        for name in quantities
    )
    sums = (
        state.select(posexplode(array(*structs)).alias("quantity", "part"))
        .select("quantity", "part.*", posexplode("part.changes").alias("row", "left"))
        .select("*", posexplode("changes").alias("column", "right"))
        .groupBy("quantity", "row", "column")
        .agg(F.sum(col("left") * col("right")), F.sum(col("result") ** 2))
    )
    *_, gram_entries, squared_norms = np.array(sorted(sums.collect())).T.reshape(
        5, len(quantities), -1
    )
    if (gram_entries[:, 0] <= _SETTLED**2 * squared_norms[:, 0]).all():
        return None
    mixing_weights = {}
    history_size = math.isqrt(gram_entries.shape[1])
    for name, gram_matrix in zip(
        quantities, gram_entries.reshape(-1, history_size, history_size)
    ):
        scale = 1 / np.sqrt(np.maximum(gram_matrix.diagonal(), 1e-200))
        weights = scale * np.linalg.solve(
            gram_matrix * scale * scale[:, None] + 1e-12 * np.eye(len(scale)), scale
        )
        mixing_weights[name] = weights / weights.sum()
    return mixing_weights
