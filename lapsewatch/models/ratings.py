"""Jointly estimate learner ability and step difficulty (a Rasch model with a standard normal prior).

A trial is a learner's first attempt at a step. Its success probability is the sigmoid of ability minus difficulty.
The ratings minimise the log loss over all trials plus half the sum of the squared ratings.
"""

from collections import deque
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    exp,
    lit,
    log1p,
    signum,
    size,
    when,
)

from lapsewatch.functions.rules import is_solved
from lapsewatch.operators.activity import drop_null_users
from lapsewatch.sources.scratch import materialize

# Up to this many steps, the difficulties are sent to the tasks as a single 16 MB vector, like any model's weights.
MAX_VECTOR_STEPS = 1_000_000

_MAX_ITERATIONS = 2000
_ANDERSON_HISTORY_SIZE = 8


def fit_ability_and_difficulty(
    activity: DataFrame, tolerance: float = 0.004, vector_limit: int = MAX_VECTOR_STEPS
) -> DataFrame:
    """Return one row per learner and one per step, with trial and success counts and `odds_factor`, or exp(rating).

    `activity` must include `submission_time`. Every rating is within `tolerance` of the exact minimiser.
    """
    trials = materialize(get_first_trials(activity))
    trials_by_learner = materialize(
        trials.groupBy("user_id").agg(
            collect_list("step_id").alias("steps"),
            F.sum("success").alias("n_successes"),
        )
    )
    steps = materialize(
        trials.groupBy("step_id").agg(
            count("*").alias("n_trials"), F.sum("success").alias("n_successes")
        )
    )
    # Each iteration removes at least 1 / (1 + max_trials / 4) of the remaining error, so an update below this
    # threshold guarantees the tolerance.
    (max_trials,) = trials_by_learner.agg(F.max(size("steps"))).first()
    convergence_threshold = tolerance / (1 + (max_trials or 0) / 4)
    if 0 < steps.count() <= vector_limit:
        learners, steps = _rate_with_vector(
            trials_by_learner, steps, convergence_threshold
        )
    else:
        learners, steps = _rate_with_joins(
            trials, trials_by_learner, steps, convergence_threshold
        )

    def format_ratings(ratings: DataFrame, kind: str, key: str) -> DataFrame:
        return ratings.select(
            lit(kind).alias("kind"),
            col(key).alias("entity_id"),
            col("n_trials").cast("bigint"),
            "n_successes",
            exp("rating").alias("odds_factor"),
        )

    return format_ratings(learners, "learner", "user_id").unionByName(
        format_ratings(steps, "step", "step_id")
    )


def get_first_trials(activity: DataFrame) -> DataFrame:
    """Return one row per learner and step; `success` is 1 if any submission at the pair's earliest time solved it."""
    first_time = F.min("submission_time")
    first_solved_time = F.min(when(is_solved(), col("submission_time")))
    success = first_time.eqNullSafe(first_solved_time).cast("int")
    return (
        drop_null_users(activity)
        .groupBy("user_id", "step_id")
        .agg(success.alias("success"))
    )


def _rate_with_vector(
    trials_by_learner: DataFrame, steps: DataFrame, convergence_threshold: float
) -> tuple[DataFrame, DataFrame]:
    """Fit the ratings with the difficulties held in an in-memory vector.

    Each iteration scans the learners once, solves for their abilities within each task and returns two sums per step.
    """
    step_stats = steps.toArrow().sort_by("step_id")
    step_ids = step_stats["step_id"].to_numpy()
    successes = step_stats["n_successes"].to_numpy()

    def compute_newton_update(difficulty: np.ndarray) -> np.ndarray:
        sums = (
            trials_by_learner.mapInArrow(
                _make_ability_solver(step_ids, difficulty),
                "step_id bigint, expected double, curvature double",
            )
            .groupBy("step_id")
            .agg(
                F.sum("expected").alias("expected"),
                F.sum("curvature").alias("curvature"),
            )
            .toArrow()
            .sort_by("step_id")
        )
        update = (sums["expected"].to_numpy() - successes - difficulty) / (
            sums["curvature"].to_numpy() + 1
        )
        return np.sign(update) * np.log1p(np.abs(update))

    failures = step_stats["n_trials"].to_numpy() - successes
    difficulty = _solve_fixed_point(
        compute_newton_update,
        np.log((failures + 2) / (successes + 2)),
        convergence_threshold,
    )
    learners = trials_by_learner.mapInArrow(
        _make_ability_solver(step_ids, difficulty, emit_learners=True),
        "user_id bigint, n_trials int, n_successes bigint, rating double",
    )
    return learners, steps.sparkSession.createDataFrame(
        step_stats.append_column("rating", pa.array(difficulty))
    )


def _make_ability_solver(
    step_ids: np.ndarray, difficulty: np.ndarray, emit_learners: bool = False
) -> Callable:
    """Return a `mapInArrow` function that finds each learner's optimal ability for the given difficulties.

    Newton updates are damped to log(1 + magnitude), so they converge from any starting point on a logistic loss.
    """

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expected = np.zeros(len(step_ids))
        curvature = np.zeros(len(step_ids))
        for batch in batches:
            trial_counts = batch["steps"].value_lengths()
            learner_idx = np.repeat(np.arange(len(batch)), trial_counts.to_numpy())
            step_idx = np.searchsorted(step_ids, batch["steps"].flatten().to_numpy())
            exp_difficulty = np.exp(difficulty[step_idx])
            successes = batch["n_successes"].to_numpy()
            ability = np.zeros(len(batch))
            update = np.ones(len(batch))
            success_prob = np.zeros(len(step_idx))
            while np.abs(update).max(initial=0) > 1e-8:
                success_prob = 1 / (1 + exp_difficulty * np.exp(-ability)[learner_idx])
                neg_gradient = (
                    successes - np.bincount(learner_idx, success_prob) - ability
                )
                update = neg_gradient / (
                    np.bincount(learner_idx, success_prob * (1 - success_prob)) + 1
                )
                ability += np.sign(update) * np.log1p(np.abs(update))
            if emit_learners:
                columns = [
                    batch["user_id"],
                    trial_counts,
                    batch["n_successes"],
                    ability,
                ]
                yield pa.record_batch(
                    columns, ["user_id", "n_trials", "n_successes", "rating"]
                )
            expected += np.bincount(step_idx, success_prob, len(step_ids))
            curvature += np.bincount(
                step_idx, success_prob * (1 - success_prob), len(step_ids)
            )
        if not emit_learners:
            has_trials = expected > 0
            yield pa.record_batch(
                [step_ids[has_trials], expected[has_trials], curvature[has_trials]],
                ["step_id", "expected", "curvature"],
            )

    return solve


def _solve_fixed_point(
    compute_update: Callable[[np.ndarray], np.ndarray],
    initial_estimate: np.ndarray,
    convergence_threshold: float,
) -> np.ndarray:
    """Iterate to a fixed point, using Anderson acceleration over recent updates to converge faster (Anderson, 1965)."""
    estimate, min_norm = initial_estimate, np.inf
    updates = deque(maxlen=_ANDERSON_HISTORY_SIZE)
    iterates = deque(maxlen=_ANDERSON_HISTORY_SIZE)
    for _ in range(_MAX_ITERATIONS):
        update = compute_update(estimate)
        update_norm = np.abs(update).max()
        if update_norm < convergence_threshold:
            return estimate + update
        if update_norm > 2 * min_norm:
            updates.clear()
            iterates.clear()
        min_norm = min(min_norm, update_norm)
        updates.append(update)
        iterates.append(estimate + update)
        mixing_weights = np.linalg.lstsq(
            np.diff(updates, axis=0).T, update, rcond=1e-8
        )[0]
        estimate = iterates[-1] - mixing_weights @ np.diff(iterates, axis=0)
    raise RuntimeError(f"The ratings did not settle in {_MAX_ITERATIONS} passes")


def _rate_with_joins(
    trials: DataFrame,
    trials_by_learner: DataFrame,
    steps: DataFrame,
    convergence_threshold: float,
) -> tuple[DataFrame, DataFrame]:
    """Fit the ratings by alternately updating two DataFrames. Handles any number of steps but needs more iterations."""
    learners = trials_by_learner.select(
        "user_id",
        size("steps").alias("n_trials"),
        "n_successes",
        lit(0.0).alias("rating"),
    )
    steps = steps.withColumn("rating", lit(0.0))

    def update_ratings(key: str, rating_column: str, sign: int) -> DataFrame:
        success_prob = 1 / (1 + exp(col("difficulty") - col("ability")))
        update = (
            sign * F.sum(col("success") - success_prob) - F.max(rating_column)
        ) / (F.sum(success_prob * (1 - success_prob)) + 1)
        return materialize(
            trials.join(
                steps.select("step_id", col("rating").alias("difficulty")), "step_id"
            )
            .join(learners.select("user_id", col("rating").alias("ability")), "user_id")
            .groupBy(key)
            .agg(
                count("*").alias("n_trials"),
                F.sum("success").alias("n_successes"),
                (F.max(rating_column) + signum(update) * log1p(F.abs(update))).alias(
                    "rating"
                ),
                F.abs(update).alias("moved"),
            )
        )

    for _ in range(_MAX_ITERATIONS):
        steps = update_ratings("step_id", "difficulty", -1)
        learners = update_ratings("user_id", "ability", 1)
        if (
            steps.select("moved")
            .union(learners.select("moved"))
            .where(col("moved") >= convergence_threshold)
            .isEmpty()
        ):
            return learners, steps
    raise RuntimeError(f"The ratings did not settle in {_MAX_ITERATIONS} passes")
