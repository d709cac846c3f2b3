"""Fit, apply, evaluate, save and load a churn classifier."""

import math
import posixpath
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from dataclasses import dataclass
from typing import NamedTuple, Self, TypeVar

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, ceil, col, explode, least, when

from lapsewatch.functions.rules import predicted_class
from lapsewatch.models.examples import LabelCounts, Examples
from lapsewatch.models.families import ModelSpec
from lapsewatch.models.newton import LogisticScorer, refine_fit
from lapsewatch.operators import metrics
from lapsewatch.sources.files import staging_folder
from lapsewatch.sources.scratch import checkpoint_partitions

Task = TypeVar("Task")
Result = TypeVar("Result")

_MAX_CONCURRENT_FITS = 6
# A small fit uses up to _SMALL_FIT_TASKS tasks, provided each gets at least _MIN_WORK_PER_TASK (rows * trees).
_SMALL_FIT_TASKS = 8
_MIN_WORK_PER_TASK = 15_000
_MAX_ROWS_PER_TASK = 200_000


class Evaluation(NamedTuple):
    """A model's test set metrics. All fields are None if the model could not be fitted or evaluated."""

    roc_auc: float | None = None
    true_positive: int | None = None
    true_negative: int | None = None
    false_positive: int | None = None
    false_negative: int | None = None
    brier: float | None = None

    @property
    def metrics(self) -> dict[str, float | None]:
        """The five metrics reported and logged for each run."""
        return {name: getattr(self, name) for name in metrics.METRICS}


@dataclass(frozen=True)
class ChurnModel:
    """A fitted classifier and its ordered feature names."""

    pipeline: PipelineModel

    @classmethod
    def fit(cls, recipe: ModelSpec, train: Examples) -> Self:
        """Fit on all of `train`. Raises `SplitError` if it is empty or has only one class."""
        train.require_both_labels("training")
        fit_stages = (
            _fit_logistic if recipe.model_name == "logistic_regression" else _fit_trees
        )
        return cls(PipelineModel(fit_stages(recipe, train)))

    @classmethod
    def load(cls, path: str) -> Self:
        return cls(PipelineModel.load(path))

    def save(self, path: str) -> None:
        """Save the model atomically in MLlib format. Fails rather than overwriting an existing path."""
        with staging_folder(
            SparkSession.active(), posixpath.dirname(path.rstrip("/")) or "."
        ) as staging:
            self.pipeline.save(f"{staging.path}/model")
            staging.hand_over("model", path)

    @property
    def feature_names(self) -> list[str]:
        return self.pipeline.stages[0].getInputCols()

    @property
    def classifier(self) -> Transformer:
        """The final pipeline stage, which exposes the coefficients or trees."""
        return self.pipeline.stages[-1]

    def score(self, df: DataFrame) -> DataFrame:
        """Add the churn probability `pred_proba` and the class `pred_class`, in one pass and without a shuffle."""
        scored = self.pipeline.transform(df)
        if not isinstance(self.classifier, LogisticScorer):
            scored = scored.withColumn(
                "pred_proba", vector_to_array(col("probability"))[1]
            )
        return scored.select(
            *df.columns,
            "pred_proba",
            predicted_class(col("pred_proba")).alias("pred_class"),
        )

    def evaluate(self, test: Examples) -> Evaluation:
        return evaluate_scores(self.score(test.rows), "pred_proba")


def evaluate_scores(df: DataFrame, score_col: str) -> Evaluation:
    """Evaluate any column of `Examples.rows` as a churn score."""
    ranked = metrics.add_cumulative_label_counts(
        metrics.count_labels_by_score(df, score=score_col, weight="weight")
    )
    return Evaluation(
        *ranked.agg(
            metrics.roc_auc(), *metrics.confusion_counts(), metrics.brier_score()
        ).first()
    )


def run_concurrently(
    func: Callable[[Task], Result], tasks: Iterable[Task]
) -> list[Result]:
    """Run independent fits concurrently. A single fit is a long sequence of short jobs and underuses the cluster."""
    inherit_job_group = inheritable_thread_target(SparkSession.active())
    with ThreadPoolExecutor(_MAX_CONCURRENT_FITS) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_job_group(func), task)
            for task in tasks
        ]
        return [future.result() for future in futures]


def repartition_and_checkpoint(df: DataFrame, work_per_row: int = 1) -> DataFrame:
    """Repartition and checkpoint a materialized DataFrame for an iterative algorithm.

    Partitions are large enough to amortize scheduling overhead and small enough to cache. Partitioning depends only
    on the data, not on the storage layout or the cluster, so seeded sampling is reproducible.
    """
    n_rows = df.count()
    parallelism = min(n_rows * work_per_row // _MIN_WORK_PER_TASK, _SMALL_FIT_TASKS)
    n_partitions = max(1, parallelism, math.ceil(n_rows / _MAX_ROWS_PER_TASK))
    return checkpoint_partitions(
        df.repartition(n_partitions, *df.columns).sortWithinPartitions(df.columns)
    )


def _fit_logistic(recipe: ModelSpec, train: Examples) -> list[Transformer]:
    input_cols = list(train.feature_names)
    df = _prepare_training_rows(train.rows, input_cols, recipe, train.census)
    assembled = VectorAssembler(inputCols=input_cols, outputCol="features").transform(
        df
    )
    return [
        refine_fit(
            recipe.estimator(train.census).fit(assembled),
            df,
            input_cols,
            keep_limit="maxIter" in recipe.chosen,
        )
    ]


def _fit_trees(recipe: ModelSpec, train: Examples) -> list[Transformer]:
    """Fit a tree model on quantile-binned features.

    Trees only split on bins anyway. Binning up front lets rows with identical bins be aggregated, which bounds the
    training set size independently of the size of the log.
    """
    estimator = recipe.estimator(train.census)
    quantiles = train.quantiles(estimator.getMaxBins())
    edges = [
        [-math.inf, *(math.nextafter(q, math.inf) for q in values), math.inf]
        for values in quantiles.values()
    ]
    bin_cols = [f"{name}_bin" for name in quantiles]
    bucketizer = Bucketizer(
        splitsArray=edges, inputCols=list(quantiles), outputCols=bin_cols
    )
    assembler = VectorAssembler(inputCols=bin_cols, outputCol="features")
    df = _prepare_training_rows(
        bucketizer.transform(train.rows), bin_cols, recipe, train.census
    )
    return [bucketizer, assembler, estimator.fit(assembler.transform(df))]


def _prepare_training_rows(
    df: DataFrame, input_cols: list[str], recipe: ModelSpec, counts: LabelCounts
) -> DataFrame:
    # Replace the column metadata so that bins are treated as ordered numbers rather than categories.
    ordered_cols = [
        col(name).alias(name, metadata={"ordered": True}) for name in input_cols
    ]
    grouped = df.groupBy(*ordered_cols, "label").agg(F.sum("weight").alias("weight"))
    if recipe.resamples_rows:
        # Sampling keeps or drops an aggregated row as a unit. Split high-weight rows so every tree sees common values.
        target_replicas = ceil(
            col("weight") * float(recipe.bootstrap_pieces) / counts.n_rows
        )
        n_replicas = least("weight", target_replicas).cast("int")
        grouped = grouped.withColumn(
            "weight", explode(array_repeat(col("weight") / n_replicas, n_replicas))
        )
    retained_weight, churned_weight = recipe.class_weights(counts)
    weight = col("weight") * when(col("label") == 1, churned_weight).otherwise(
        retained_weight
    )
    return repartition_and_checkpoint(
        checkpoint_partitions(grouped.withColumn("weight", weight)),
        recipe.trees_per_pass,
    )
