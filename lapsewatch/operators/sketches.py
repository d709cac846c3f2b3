"""Approximate dashboard metrics from bounded-size sketches, trading a small known error for a much cheaper job."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    count,
    explode_outer,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    posexplode,
    spark_partition_id,
    unix_date,
    when,
)

from lapsewatch.functions.dates import is_on_or_after, to_utc_date, week_start
from lapsewatch.functions.rules import HORIZON
from lapsewatch.operators import metrics
from lapsewatch.operators.activity import drop_null_users

# 2^14 HyperLogLog registers: 16 KB at most, with a standard error of 0.8%.
_HLL_BITS = 14
# A KLL sketch of this size holds about 12,000 values and has a rank error below 0.1%.
_KLL_SIZE = 4096
_AUC_QUANTILES = 1000
# Per-task KLL sketches are first merged into this many groups, so that no single task has to merge all of them.
_MERGE_GROUPS = 64
# Tracking this many accounts bounds the error of each count to 0.1% of the week's rows.
_TRACKED_ACCOUNTS = 2000
_HEAVY_HITTER_SHARE = 0.0075


def learner_sketches(activity_df: DataFrame) -> DataFrame:
    """Build a mergeable HLL sketch of active learners per course and day. `activity_df` must include `course_id`."""
    sketch = hll_sketch_agg("user_id", _HLL_BITS)
    return (
        drop_null_users(activity_df)
        .groupBy("course_id", "day")
        .agg(sketch.alias("learners"))
    )


def active_learners(sketches_df: DataFrame) -> DataFrame:
    """Estimate daily, trailing 14-day and cumulative distinct learner counts using only `learner_sketches`."""
    course_window = Window.partitionBy("course_id").orderBy(unix_date("day"))

    def estimate_distinct_since(start_offset: int) -> Column:
        return hll_sketch_estimate(
            hll_union_agg("learners").over(course_window.rangeBetween(start_offset, 0))
        )

    return sketches_df.select(
        "course_id",
        "day",
        hll_sketch_estimate("learners").alias("active_1d"),
        estimate_distinct_since(1 - HORIZON).alias("active_14d"),
        estimate_distinct_since(Window.unboundedPreceding).alias("active_ever"),
    )


def score_sketches(labelled_df: DataFrame) -> DataFrame:
    """Compute exact counts and a mergeable KLL sketch of each label's scores, per model and checkpoint."""

    def build_sketch(label: int) -> Column:
        return kll_sketch_agg_double(
            when(F.col("label") == label, F.col("pred_proba")), _KLL_SIZE
        )

    return (
        labelled_df.withColumn("merge_group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("model_name", "checkpoint_day", "merge_group")
        .agg(
            count("*").alias("n_scores"),
            F.sum("label").alias("n_churned"),
            build_sketch(1).alias("churner_scores"),
            build_sketch(0).alias("stayer_scores"),
        )
        .groupBy("model_name", "checkpoint_day")
        .agg(
            *(F.sum(col).alias(col) for col in ("n_scores", "n_churned")),
            *(
                kll_merge_agg_double(col, _KLL_SIZE).alias(col)
                for col in ("churner_scores", "stayer_scores")
            ),
        )
    )


def cumulative_roc_auc(sketches_df: DataFrame) -> DataFrame:
    """Estimate each model's ROC AUC over all its scores up to each checkpoint, using only `score_sketches`.

    Each label's score distribution is approximated by evenly spaced quantiles. The error is a rank error below 0.003
    no matter how tightly the scores cluster, which a fixed-bin histogram cannot guarantee.
    """
    batch_keys = ["model_name", "checkpoint_day"]
    count_cols = ["n_scores", "n_churned"]
    running_window = Window.partitionBy("model_name").orderBy("checkpoint_day")
    merged = [
        kll_merge_agg_double(col, _KLL_SIZE).over(running_window)
        for col in ("stayer_scores", "churner_scores")
    ]
    cumulative_df = sketches_df.select(
        *batch_keys,
        *(F.sum(col).over(running_window).alias(col) for col in count_cols),
        array(merged).alias("by_label"),
    )
    midpoints = ", ".join(
        f"{(i + 0.5) / _AUC_QUANTILES}d" for i in range(_AUC_QUANTILES)
    )
    quantiles = kll_sketch_get_quantile_double("sketch", expr(f"array({midpoints})"))
    has_both_labels = F.col("n_churned").between(1, F.col("n_scores") - 1)
    group_cols = [*batch_keys, *count_cols]
    quantiles_df = cumulative_df.select(
        *group_cols, posexplode("by_label").alias("label", "sketch")
    ).withColumn("pred_proba", explode_outer(when(has_both_labels, quantiles)))
    score_window = Window.partitionBy(batch_keys).orderBy("score")
    return (
        metrics.count_labels_by_score(quantiles_df, group_cols)
        .withColumn("stayed_through", F.sum("stayed").over(score_window))
        .groupBy(group_cols)
        .agg(metrics.roc_auc())
        .withColumn("roc_auc", when(has_both_labels, F.col("roc_auc")))
    )


def heavy_submitters(submissions_df: DataFrame, first_course_day: date) -> DataFrame:
    """Find each week's heavy-hitter accounts by row count, in a single pass that shuffles only sketches.

    Accounts with at least 1% of the week's rows are always reported, and those below 0.5% never are. The threshold
    is the midpoint of the two.
    """
    submission_time = F.col("submission_time")
    top_k = call_function(
        "approx_top_k",
        F.col("user_id"),
        lit(int(1 / _HEAVY_HITTER_SHARE)),
        lit(_TRACKED_ACCOUNTS),
    )
    return (
        drop_null_users(submissions_df)
        .where(is_on_or_after(submission_time, first_course_day))
        .groupBy(week_start(to_utc_date(submission_time)).alias("week_start"))
        .agg(top_k.alias("busiest"), count("*").alias("week_rows"))
        .select("week_start", inline("busiest").alias("user_id", "n_rows"), "week_rows")
        .where(F.col("n_rows") >= F.col("week_rows") * _HEAVY_HITTER_SHARE)
    )
