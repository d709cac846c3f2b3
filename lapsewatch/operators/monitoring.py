"""Model monitoring metrics for past churn scores. `labelled_df` is the output of `scores.labelled_scores`."""

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    floor,
    greatest,
    lag,
    least,
    lit,
    log,
    percentile,
    posexplode,
    size,
    sort_array,
    sqrt,
    struct,
    when,
    zip_with,
)

from lapsewatch.functions.numbers import safe_divide
from lapsewatch.operators import metrics
from lapsewatch.operators.ordering import add_row_index, add_running_totals
from lapsewatch.operators.scores import BATCH_KEYS, get_latest_checkpoints
from lapsewatch.operators.skew import join_skewed
from lapsewatch.sources.scratch import materialize

_MODEL_PAIR_KEYS = ("checkpoint_day", "model_a", "model_b")
_SCORES_PER_BLOCK = 20_000


def evaluate_batches(labelled_df: DataFrame) -> DataFrame:
    """Compute the exact ROC AUC and confusion matrix counts for each day and model."""
    return metrics.evaluate(
        metrics.count_labels_by_score(labelled_df, BATCH_KEYS), BATCH_KEYS
    )


def threshold_sweep(labelled_df: DataFrame) -> DataFrame:
    """Compute each model's ROC and precision-recall curves, using every distinct score as an inclusive threshold."""
    counts_df = metrics.count_labels_by_score(labelled_df, ["model_name"])
    true_positives = col("churned_through")
    false_positives = col("stayed_through")
    return add_running_totals(
        counts_df, ["model_name"], [desc("score")], ["churned", "stayed"]
    ).select(
        "model_name",
        col("score").alias("threshold"),
        true_positives.alias("true_positive"),
        false_positives.alias("false_positive"),
        safe_divide(true_positives, true_positives + false_positives).alias(
            "churn_precision"
        ),
        safe_divide(true_positives, "churned_total").alias("churn_recall"),
        safe_divide(false_positives, "stayed_total").alias("false_positive_rate"),
    )


def calibration_table(labelled_df: DataFrame, n_bins: int = 10) -> DataFrame:
    """Compute predicted churn, observed churn and the Brier score for each batch and equal-width probability bin."""
    return labelled_df.groupBy(*BATCH_KEYS, score_band(n_bins).alias("band")).agg(
        count("*").alias("n_scores"),
        avg("pred_proba").alias("mean_proba"),
        avg("label").alias("churn_rate"),
        avg((col("pred_proba") - col("label")) ** 2).alias("brier"),
    )


def score_drift(scores_df: DataFrame, n_bins: int = 10) -> DataFrame:
    """Compute the population stability index (PSI) of each batch against the same model's previous batch.

    `scores_df` is the output of `get_valid_scores`. PSI needs no labels, so it can flag drift two weeks before
    evaluation is possible. A value above 0.25 is commonly treated as a major shift. Each bin count is smoothed by
    adding 0.5, which keeps the index finite when a bin is empty.
    """
    model_window = Window.partitionBy("model_name").orderBy("checkpoint_day")
    bin_shares = [
        (count_if(col("band") == i) + 0.5) / (count("*") + n_bins / 2)
        for i in range(n_bins)
    ]
    psi_terms = zip_with(
        "shares",
        lag("shares").over(model_window),
        lambda curr, prev: (curr - prev) * log(curr / prev),
    )
    return (
        scores_df.withColumn("band", score_band(n_bins))
        .groupBy("model_name", "checkpoint_day")
        .agg(
            count("*").alias("n_scores"),
            avg("pred_proba").alias("mean_proba"),
            array(bin_shares).alias("shares"),
        )
        .withColumn("previous_day", lag("checkpoint_day").over(model_window))
        .withColumn(
            "stability_index",
            aggregate(psi_terms, lit(0.0), lambda acc, term: acc + term),
        )
        .drop("shares")
    )


def score_band(n_bins: int) -> Column:
    """Return the zero-based index of a score's equal-width bin. A score of 1 falls in the last bin."""
    return least(floor(col("pred_proba") * n_bins), lit(n_bins - 1)).cast("int")


def lift_deciles(labelled_df: DataFrame) -> DataFrame:
    """Compute lift and the cumulative share of churners captured for each decile of a batch, highest risk first."""
    ranked_df = add_row_index(
        labelled_df, [*BATCH_KEYS, desc("pred_proba"), "user_id"], "row_no"
    )
    bounds_df = materialize(
        ranked_df.groupBy(*BATCH_KEYS).agg(
            F.min("row_no").alias("first_no"), count("*").alias("size")
        )
    )
    deciles_df = (
        ranked_df.join(bounds_df, list(BATCH_KEYS))
        .groupBy(
            *BATCH_KEYS,
            expr("int((row_no - first_no) * 10 div size) + 1").alias("decile"),
        )
        .agg(count("*").alias("n_scores"), F.sum("label").alias("n_churned"))
    )
    batch_window = Window.partitionBy(*BATCH_KEYS)
    total_churned = F.sum("n_churned").over(batch_window)
    return deciles_df.withColumns(
        {
            "lift": safe_divide(
                safe_divide("n_churned", "n_scores"),
                safe_divide(total_churned, F.sum("n_scores").over(batch_window)),
            ),
            "captured": safe_divide(
                F.sum("n_churned").over(batch_window.orderBy("decile")), total_churned
            ),
        }
    )


def paired_auc_comparison(labelled_df: DataFrame) -> DataFrame:
    """Compare the ROC AUC of each model pair on the learners both scored, with the standard error of the difference.

    Uses the method of DeLong, DeLong and Clarke-Pearson (1988). A learner's placement value under a model is the
    fraction of learners with the opposite label that the model ranks them correctly against.
    """
    pairs_df = materialize(_count_score_pairs(labelled_df))
    unpivoted_df = pairs_df.unpivot(
        [*_MODEL_PAIR_KEYS, "label", "n"], ["a", "b"], "side", "pred_proba"
    )
    side_keys = [*_MODEL_PAIR_KEYS, "side"]
    placements_df = materialize(
        metrics.add_cumulative_label_counts(
            metrics.count_labels_by_score(unpivoted_df, side_keys, weight="n"),
            side_keys,
        ).select(
            *side_keys,
            "score",
            (col("churned") + col("stayed")).alias("n_tied"),
            safe_divide(metrics.negatives_ranked_below(), "stayed_total").alias(
                "if_churned"
            ),
            (
                1
                - safe_divide(
                    col("churned_through") - col("churned") / 2, "churned_total"
                )
            ).alias("if_stayed"),
        )
    )
    is_churned = col("label") == 1
    weight = col("n")
    for side in ("a", "b"):
        lookup_df = placements_df.where(col("side") == side).withColumnRenamed(
            "score", side
        )
        placement = when(is_churned, col("if_churned")).otherwise(col("if_stayed"))
        joined_df = join_skewed(
            pairs_df, lookup_df, [*_MODEL_PAIR_KEYS, side], "n_tied"
        )
        pairs_df = joined_df.select(
            *pairs_df.columns, placement.alias(f"placement_{side}")
        )

    def weighted_mean(value: Column, condition: Column) -> Column:
        return safe_divide(
            F.sum(when(condition, weight * value)), F.sum(when(condition, weight))
        )

    def variance_of_mean(condition: Column) -> Column:
        difference = col("placement_a") - col("placement_b")
        has_variance = F.min(when(condition, difference)) < F.max(
            when(condition, difference)
        )
        variance = when(
            has_variance,
            weighted_mean(difference**2, condition)
            - weighted_mean(difference, condition) ** 2,
        )
        return safe_divide(
            greatest(variance, lit(0.0)), F.sum(when(condition, weight)) - 1
        )

    return (
        pairs_df.groupBy(*_MODEL_PAIR_KEYS)
        .agg(
            F.sum(when(is_churned, weight)).alias("n_churned"),
            F.sum(when(~is_churned, weight)).alias("n_stayed"),
            weighted_mean(col("placement_a"), is_churned).alias("auc_a"),
            weighted_mean(col("placement_b"), is_churned).alias("auc_b"),
            sqrt(variance_of_mean(is_churned) + variance_of_mean(~is_churned)).alias(
                "std_error"
            ),
        )
        .where((col("n_churned") >= 2) & (col("n_stayed") >= 2))
    )


def _count_score_pairs(labelled_df: DataFrame) -> DataFrame:
    """Count the learners (`n`) with score `a` from one model and score `b` from another, by label."""
    learner_scores_df = labelled_df.groupBy("user_id", "checkpoint_day", "label").agg(
        sort_array(collect_list(struct("model_name", "pred_proba"))).alias("scores")
    )
    return (
        learner_scores_df.select("*", posexplode("scores").alias("place", "first"))
        .withColumn(
            "second", explode(F.slice("scores", col("place") + 2, size("scores")))
        )
        .groupBy(
            "checkpoint_day",
            col("first.model_name").alias("model_a"),
            col("second.model_name").alias("model_b"),
            col("first.pred_proba").alias("a"),
            col("second.pred_proba").alias("b"),
            "label",
        )
        .agg(count("*").alias("n"))
    )


def bootstrap_auc_interval(
    labelled_df: DataFrame,
    n_resamples: int = 200,
    seed: int = 2023,
    block_size: int = _SCORES_PER_BLOCK,
) -> DataFrame:
    """Compute the exact ROC AUC of each model's latest labelled batch, with a 95% bootstrap confidence interval.

    Uses the Poisson bootstrap: each score is independently sampled a Poisson(1) number of times. This lets blocks
    of adjacent scores be resampled in parallel, each emitting only three aggregates per resample.
    A block's samples depend only on the seed, the model and the block number, so task retries are deterministic.
    """
    counts_df = materialize(metrics.count_labels_by_score(labelled_df, BATCH_KEYS))
    latest_df = counts_df.join(
        get_latest_checkpoints(counts_df), list(BATCH_KEYS), "left_semi"
    ).withColumn("n", lit(1))
    ranked_df = add_running_totals(latest_df, BATCH_KEYS, ["score"], ["n", "stayed"])

    def resample_block(key: tuple, block_pdf: pd.DataFrame) -> pd.DataFrame:
        model_name, block_no = key
        block_pdf = block_pdf.sort_values("score")
        rng = np.random.default_rng([seed, zlib.crc32(model_name.encode()), block_no])
        churned, stayed = (
            rng.poisson(block_pdf[label], (n_resamples, len(block_pdf)))
            for label in ("churned", "stayed")
        )
        return pd.DataFrame(
            {
                "model_name": model_name,
                "resample": np.arange(n_resamples),
                "block_no": block_no,
                "churned": churned.sum(axis=1),
                "stayed": stayed.sum(axis=1),
                "right_within": (churned * (stayed.cumsum(axis=1) - stayed / 2)).sum(
                    axis=1
                ),
            }
        )

    block_no = expr(f"(n_through - 1) div {block_size:d}").alias("block_no")
    blocks_df = (
        ranked_df.select("model_name", block_no, "score", "churned", "stayed")
        .groupBy("model_name", "block_no")
        .applyInPandas(
            resample_block,
            "model_name string, resample bigint, block_no bigint, churned bigint, stayed bigint, right_within double",
        )
    )
    concordant_pairs = col("right_within") + col("churned").cast("double") * (
        col("stayed_through") - col("stayed")
    )
    intervals_df = (
        add_running_totals(
            materialize(blocks_df), ["model_name", "resample"], ["block_no"], ["stayed"]
        )
        .groupBy("model_name", "resample")
        .agg(
            safe_divide(
                F.sum(concordant_pairs),
                F.sum("churned").cast("double") * F.sum("stayed"),
            ).alias("auc")
        )
        .groupBy("model_name")
        .agg(
            percentile("auc", 0.025).alias("auc_low"),
            percentile("auc", 0.975).alias("auc_high"),
        )
    )
    exact_auc_df = ranked_df.groupBy("model_name", "checkpoint_day").agg(
        F.sum(col("churned") + col("stayed")).alias("n_scores"), metrics.roc_auc()
    )
    return exact_auc_df.join(intervals_df, "model_name")
