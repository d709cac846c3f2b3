"""Model learners' paths through the steps as an absorbing Markov chain that ends in dropout or retention."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lead, least, lit, row_number

from lapsewatch.functions.numbers import sum_if
from lapsewatch.models.walks import solve_by_blocks, solve_walks
from lapsewatch.operators.activity import drop_null_users
from lapsewatch.operators.steps import has_left
from lapsewatch.sources.scratch import materialize

# Up to this many steps, the transition matrix takes at most 128 MB and the chain is solved directly.
MAX_MATRIX_STEPS = 4000

_QUANTITIES = ("leave_chance", "steps_ahead")


def step_dropout_chain(
    activity: DataFrame,
    matrix_limit: int = MAX_MATRIX_STEPS,
    block_size: int = 1000,
    max_passes: int = 200,
) -> DataFrame:
    """Compute the eventual dropout probability and the expected number of remaining steps from each step.

    Transition probabilities are estimated from observed learner paths. `activity` must include `submission_time`.
    Spark aggregates the log into transition counts, whose size does not grow with the number of learners. Above
    `matrix_limit` steps, `solve_by_blocks` converges to the same values, or raises after `max_passes`.
    """
    transitions = materialize(count_transitions(activity))
    has_next_step = col("next_step_id").isNotNull()
    steps = materialize(
        transitions.groupBy("step_id").agg(
            F.sum("n").alias("n_learners"),
            (sum_if(col("leaves"), "n") / F.sum("n")).alias("leave_chance"),
            (sum_if(has_next_step, "n") / F.sum("n")).alias("steps_ahead"),
            (F.sum("places") / F.sum("n")).alias("usual_place"),
        )
    )
    transition_probs = (
        transitions.where(has_next_step)
        .join(steps, "step_id")
        .select(
            "step_id", "next_step_id", (col("n") / col("n_learners")).alias("chance")
        )
    )
    if steps.count() <= matrix_limit:
        solution = _solve_directly(steps, transition_probs)
    else:
        values = solve_by_blocks(
            steps, transition_probs, _QUANTITIES, block_size, max_passes
        )
        solution = steps.drop(*_QUANTITIES).join(values, "step_id")
    return solution.withColumn("leave_chance", least("leave_chance", lit(1.0))).drop(
        "usual_place"
    )


def count_transitions(activity: DataFrame) -> DataFrame:
    """Count the learner paths, `n`, for each step-to-step transition. `leaves` flags paths that end in dropout.

    `places` is the sum of the step's positions in those paths.
    """
    path_window = Window.partitionBy("user_id").orderBy("first_time", "step_id")
    cumulative_window = path_window.rowsBetween(Window.unboundedPreceding, 0)
    visits = (
        drop_null_users(activity)
        .groupBy("user_id", "step_id")
        .agg(
            F.min("submission_time").alias("first_time"),
            F.max("submission_time").alias("last_time"),
        )
        .select(
            "step_id",
            lead("step_id").over(path_window).alias("next_step_id"),
            row_number().over(path_window).alias("place"),
            F.max("last_time").over(cumulative_window).alias("last_time"),
        )
    )
    is_dropout = col("next_step_id").isNull() & has_left(col("last_time"), activity)
    transitions = visits.withColumn("leaves", is_dropout).groupBy(
        "step_id", "next_step_id", "leaves"
    )
    return transitions.agg(count("*").alias("n"), F.sum("place").alias("places"))


def _solve_directly(steps: DataFrame, transition_probs: DataFrame) -> DataFrame:
    table = steps.toArrow().sort_by("step_id")
    rhs = np.column_stack([table[name] for name in _QUANTITIES])
    for name, values in zip(
        _QUANTITIES,
        solve_walks(table["step_id"].to_numpy(), rhs, transition_probs.toArrow()).T,
    ):
        table = table.drop_columns(name).append_column(name, pa.array(values))
    return steps.sparkSession.createDataFrame(table)
