"""Fit on historical data and score the learners present at a checkpoint."""

from collections.abc import Sequence
from datetime import date
from itertools import islice

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import bool_or, col, when

from lapsewatch.functions.numbers import sum_if
from lapsewatch.functions.rules import FEATURES, TARGET
from lapsewatch.models.classifier import ChurnModel, run_concurrently
from lapsewatch.models.examples import LabelCounts, Examples
from lapsewatch.models.families import ModelSpec
from lapsewatch.sources.scratch import materialize, scratch_folder, scratch_scope

_SCORE_COLUMNS = ("user_id", "label", "pred_proba", "pred_class")
_COURSES_PER_BATCH = 60


def fit_on_history(
    features: DataFrame,
    checkpoint: date,
    model_spec: ModelSpec,
    feature_names: Sequence[str] = FEATURES,
    target: str = TARGET,
) -> ChurnModel:
    """A model fitted on all rows before the checkpoint."""
    return ChurnModel.fit(
        model_spec,
        Examples.of(features.where(col("day") < checkpoint), feature_names, target),
    )


def score_checkpoint(
    features: DataFrame,
    checkpoint: date,
    model_spec: ModelSpec,
    feature_names: Sequence[str] = FEATURES,
    target: str = TARGET,
) -> DataFrame:
    """Fit a new model on history and return each checkpoint learner's true `label`, `pred_proba` and `pred_class`."""
    train, test = Examples.for_scoring(features, checkpoint, feature_names, target)
    test.require_rows("test")
    return ChurnModel.fit(model_spec, train).score(test.rows).select(*_SCORE_COLUMNS)


def score_by_course(
    course_features: DataFrame, checkpoint: date, model_spec: ModelSpec
) -> DataFrame:
    """Score learners as in `score_checkpoint`, with a separate model for each course.

    Learners in a course with no history, or with only one class in it, get null predictions. Examples are partitioned
    by course so that each fit reads only its own partition, and all fits write to a single scores table.
    """
    spark = course_features.sparkSession
    course_id = col("course_id")
    is_history = col("day") < checkpoint
    scoring_user_id = when(~is_history, col("user_id")).alias("user_id")
    examples = Examples.of(
        course_features.where(col("day") <= checkpoint),
        by=["course_id", scoring_user_id],
    )
    examples_df = materialize(
        examples.rows.hint("rebalance", "course_id"), partition_by=["course_id"]
    )
    course_stats = examples_df.groupBy(course_id).agg(
        sum_if(is_history, "weight").alias("n_rows"),
        sum_if(is_history & (col("label") == 1), "weight").alias("n_churned"),
        bool_or(~is_history).alias("has_learners"),
    )
    scores_path = scratch_folder(spark)

    @scratch_scope()
    def write_scores(course: Row) -> None:
        course_df = examples_df.where(course_id == course.course_id)
        train = Examples(
            course_df.where(is_history),
            examples.feature_names,
            LabelCounts(course.n_rows, course.n_churned),
        )
        predictions = ChurnModel.fit(model_spec, train).score(
            course_df.where(~is_history)
        )
        predictions.select("user_id", "pred_proba", "pred_class").write.parquet(
            f"{scores_path}/course_id={course.course_id}"
        )

    eligible_courses = course_stats.where(
        "has_learners AND n_churned BETWEEN 1 AND n_rows - 1"
    ).toLocalIterator()
    while batch := list(islice(eligible_courses, _COURSES_PER_BATCH)):
        run_concurrently(write_scores, batch)
    scores = spark.read.schema(
        "course_id bigint, user_id bigint, pred_proba double, pred_class int"
    ).parquet(scores_path)
    return (
        examples_df.where(~is_history)
        .join(scores, ["course_id", "user_id"], "left")
        .select("course_id", *_SCORE_COLUMNS)
    )
