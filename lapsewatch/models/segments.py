"""Cluster learners with similar features into engagement segments."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    broadcast,
    collect_list,
    count,
    lit,
    log1p,
    sort_array,
    stddev_pop,
    struct,
)

from lapsewatch.functions.rules import FEATURES, TARGET
from lapsewatch.models.classifier import run_concurrently, repartition_and_checkpoint
from lapsewatch.models.families import SEED
from lapsewatch.sources.scratch import materialize

# k-means|| initialisation usually gives the best fit. Random initialisation always yields enough distinct centroids.
_INIT_MODES = ("k-means||", "k-means||", "random")


def segment_learners(
    learners: DataFrame,
    n_segments: int = 5,
    feature_names: Sequence[str] = FEATURES,
    seed: int = SEED,
) -> DataFrame:
    """Assign a single day's feature rows to segments, and add each segment's size and churn rate.

    Runs k-means on the standardised log-transformed features and keeps the best of several initialisations. The label
    is not used for clustering. Learners with identical features are clustered as one weighted point.
    """
    learners = materialize(learners.select("user_id", *feature_names, TARGET))
    standardised_df = learners.withColumn(
        "point", _standardise_features(learners, feature_names)
    )
    points = materialize(
        standardised_df.groupBy("point").agg(count("*").alias("weight"))
    )
    n_points = points.count()
    if n_points > n_segments:
        model = _fit_best_kmeans(repartition_and_checkpoint(points), n_segments, seed)
        assignments = model.transform(
            standardised_df.withColumn("features", array_to_vector("point"))
        )
    else:
        all_points = points.agg(sort_array(collect_list("point"))).scalar()
        assignments = standardised_df.withColumn(
            "segment", (array_position(all_points, F.col("point")) - 1).cast("int")
        )
    summary = assignments.groupBy("segment").agg(
        count("*").alias("segment_size"), avg(TARGET).alias("segment_churn_rate")
    )
    # The summary has one row per segment, so it is small enough to broadcast.
    return assignments.join(broadcast(summary), "segment").select(
        "user_id", *summary.columns
    )


def _standardise_features(learners: DataFrame, feature_names: Sequence[str]) -> Column:
    log_features = [log1p(name) for name in feature_names]
    stats = learners.agg(
        *(
            struct(avg(col), stddev_pop(col), F.min(col) < F.max(col))
            for col in log_features
        )
    ).first()
    return array(
        [
            (col - mean) / stddev if has_variance else lit(0.0)
            for col, (mean, stddev, has_variance) in zip(log_features, stats)
        ]
    )


def _fit_best_kmeans(points: DataFrame, n_segments: int, seed: int) -> KMeansModel:
    vectors = points.select(array_to_vector("point").alias("features"), "weight")

    def fit(attempt: int) -> KMeansModel:
        kmeans = KMeans(
            k=n_segments,
            maxIter=100,
            tol=5e-3,
            weightCol="weight",
            predictionCol="segment",
        )
        return (
            kmeans.setInitMode(_INIT_MODES[attempt])
            .setSeed(seed + attempt)
            .fit(vectors)
        )

    def get_ranking_key(model: KMeansModel) -> tuple[int, float]:
        return (
            n_segments - sum(size > 0 for size in model.summary.clusterSizes),
            model.summary.trainingCost,
        )

    return min(run_concurrently(fit, range(len(_INIT_MODES))), key=get_ranking_key)
