"""Explain a learner's churn probability with per-feature contributions."""

from collections.abc import Mapping
from math import comb

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    explode,
    getbit,
    lit,
    struct,
    when,
)

from lapsewatch.models.classifier import ChurnModel
from lapsewatch.models.examples import Examples


def compute_retained_baseline(train: Examples) -> dict[str, float]:
    """Return the median of each feature over the retained (label 0) training rows."""
    return {
        name: median
        for name, (median,) in train.where(col("label") == 0).quantiles(2).items()
    }


def explain_risk(
    model: ChurnModel, learners: DataFrame, baseline: Mapping[str, float]
) -> DataFrame:
    """Attribute the difference between each learner's churn probability and that of `baseline` to the features.

    Contributions are exact Shapley values: the change in probability when a feature's baseline value is replaced by
    the learner's, averaged over all feature orderings. `base_proba` plus the `from_` columns therefore equals
    `pred_proba`, and a feature at its baseline value contributes 0. `main_reason` is the feature with the largest
    positive contribution, if any. All 2^n feature coalitions are scored per learner and aggregated before any shuffle.
    """
    names = model.feature_names
    coalitions = range(2 ** len(names))
    coalition = col("mix")
    probability = col("pred_proba")

    def is_in_coalition(feature_idx: int) -> Column:
        return getbit(coalition, lit(feature_idx)) == 1

    def compute_shapley_value(feature_idx: int) -> Column:
        coalitions_without_feature = [
            mask for mask in coalitions if not mask >> feature_idx & 1
        ]
        return sum(
            (col("by_mix")[mask | 1 << feature_idx] - col("by_mix")[mask])
            / (len(names) * comb(len(names) - 1, mask.bit_count()))
            for mask in coalitions_without_feature
        )

    exploded = learners.select(
        "user_id",
        struct(names).alias("own"),
        explode(lit(list(coalitions))).alias("mix"),
    )
    exploded = exploded.withColumns(
        {
            name: when(is_in_coalition(i), col("own")[name]).otherwise(baseline[name])
            for i, name in enumerate(names)
        }
    )
    explanations = (
        model.score(exploded)
        .groupBy("user_id", "own")
        .agg(
            array(
                [F.max(when(coalition == mask, probability)) for mask in coalitions]
            ).alias("by_mix")
        )
        .select(
            "user_id",
            "own.*",
            col("by_mix")[coalitions[-1]].alias("pred_proba"),
            col("by_mix")[0].alias("base_proba"),
            *(
                compute_shapley_value(i).alias(f"from_{name}")
                for i, name in enumerate(names)
            ),
        )
    )
    contributions = [
        struct(col(f"from_{name}").alias("part"), lit(name).alias("name"))
        for name in names
    ]
    top_contribution = array_max(array(contributions))
    return explanations.withColumn(
        "main_reason", when(top_contribution["part"] > 0, top_contribution["name"])
    )
