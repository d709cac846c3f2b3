"""Feature table diagnostics: label leakage, correlations, drift, and churn rate by feature value."""

from collections.abc import Sequence
from datetime import date
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_sub,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    rint,
    signum,
    size,
    sqrt,
    struct,
    when,
)

from lapsewatch.functions.numbers import safe_divide, sum_if
from lapsewatch.functions.rules import FEATURES, HORIZON, TARGET, churn_label_from_gap
from lapsewatch.operators import metrics
from lapsewatch.operators.calendar import last_closed_day, observed_days
from lapsewatch.operators.features import count_rows_by_recency
from lapsewatch.operators.ordering import add_running_totals
from lapsewatch.sources.scratch import materialize


def feature_values(
    features: DataFrame, id_cols: Sequence[str], feature_cols: Sequence[str] = FEATURES
) -> DataFrame:
    """Unpivot `feature_cols` to long format, returning `id_cols`, the `feature` name and its `value` as a double."""
    cast_features = features.select(
        *id_cols, *(col(name).cast("double") for name in feature_cols)
    )
    return cast_features.unpivot(list(id_cols), list(feature_cols), "feature", "value")


def label_leakage_audit(daily: DataFrame, checkpoint: date) -> DataFrame:
    """Count the labels per training day that would change if the log were truncated at the checkpoint.

    These labels depend on activity that was unavailable at training time, which inflates backtest metrics.
    """
    known_days = observed_days(daily.where(col("day") <= checkpoint))
    label_at_checkpoint = churn_label_from_gap(
        col("day_no"), col("quiet_through"), col("last_known_no")
    )
    return (
        count_rows_by_recency(daily)
        .where(col("day") < checkpoint)
        .withColumn("last_known_no", size(known_days) - 1)
        .groupBy("day")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            least(F.max(col("last_known_no") - col("day_no")), lit(HORIZON)).alias(
                "horizon_days"
            ),
            sum_if(col(TARGET) == 1, "n_rows").alias("n_churned"),
            sum_if(label_at_checkpoint == 1, "n_rows").alias("n_churned_cut"),
            sum_if(label_at_checkpoint != col(TARGET), "n_rows").alias("n_flipped"),
        )
    )


def recency_baseline_backtest(daily: DataFrame, grace_days: int = 3) -> DataFrame:
    """Compute daily metrics for a rule-based baseline that predicts churn when `days_offline` exceeds `grace_days`."""
    counts = metrics.count_labels_by_score(
        count_rows_by_recency(daily), ["day"], "days_offline", TARGET, "n_rows"
    )
    return metrics.evaluate(counts, ["day"], cutoff=grace_days)


def churn_rate_by_feature(features: DataFrame, daily: DataFrame) -> DataFrame:
    """Compute the observed churn rate per feature value, using only rows with a complete 14-day label horizon."""
    finalized_rows = features.where(col("day") <= last_closed_day(daily))
    # Rows are already partitioned by learner, so this aggregation needs no shuffle and avoids a distinct count later.
    per_learner = (
        finalized_rows.select(
            "user_id",
            TARGET,
            posexplode(
                array(*(rint(col(name) * 100).cast("bigint") for name in FEATURES))
            ).alias("feature_no", "value_hundredths"),
        )
        .groupBy("user_id", "feature_no", "value_hundredths")
        .agg(count("*").alias("n_rows"), F.sum(TARGET).alias("n_churned"))
    )
    return (
        per_learner.groupBy(
            get(lit(list(FEATURES)), "feature_no").alias("feature"), "value_hundredths"
        )
        .agg(
            F.sum("n_rows").alias("n_rows"),
            count("*").alias("n_learners"),
            F.sum("n_churned").alias("n_churned"),
        )
        .withColumn("churn_rate", safe_divide("n_churned", "n_rows"))
    )


def feature_correlations(
    features: DataFrame, columns: Sequence[str] = (*FEATURES, TARGET)
) -> DataFrame:
    """Compute pairwise Pearson and Spearman correlations, returning null where either column is constant.

    Duplicate rows are collapsed into one weighted row. Ranks are derived from each column's value counts, using the
    average rank for ties, which avoids sorting the input rows.
    """
    weighted_rows = materialize(
        features.groupBy(
            [col(name).cast("double").alias(name) for name in columns]
        ).count()
    )
    value_counts = (
        feature_values(weighted_rows, ["count"], columns)
        .groupBy("feature", "value")
        .agg(
            F.sum("count").alias("n"), F.sum(col("count") * col("value")).alias("mass")
        )
    )
    n, total = col("n"), col("n_total")
    centred = materialize(
        add_running_totals(value_counts, ["feature"], ["value"], ["n", "mass"]).select(
            "feature",
            "value",
            when(n < total, col("value") - col("mass_total") / total).alias("pearson"),
            when(n < total, col("n_through") - (n + total) / 2).alias("spearman"),
        )
    )
    for name in columns:
        lookup = centred.where(col("feature") == name).select(
            col("value").alias(name),
            struct("pearson", "spearman").alias(f"{name}_centred"),
        )
        weighted_rows = weighted_rows.join(lookup, name)

    def compute_correlation(col_a: str, col_b: str, method: str) -> Column:
        a = col(f"{col_a}_centred.{method}")
        b = col(f"{col_b}_centred.{method}")
        weight = col("count")
        corr = safe_divide(
            F.sum(weight * a * b),
            sqrt(F.sum(weight * a * a)) * sqrt(F.sum(weight * b * b)),
        )
        return when(F.abs(corr) > 1, signum(corr)).otherwise(corr).alias(method)

    pairs = [
        struct(
            lit(col_a).alias("column_a"),
            lit(col_b).alias("column_b"),
            coalesce(F.sum("count"), lit(0)).alias("n_rows"),
            compute_correlation(col_a, col_b, "pearson"),
            compute_correlation(col_a, col_b, "spearman"),
        )
        for col_a, col_b in combinations(columns, 2)
    ]
    return weighted_rows.agg(array(pairs).alias("pairs")).select(inline("pairs"))


def feature_quantiles(
    features: DataFrame, percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99)
) -> DataFrame:
    """Compute daily percentiles of each feature using the nearest-rank method.

    The features have low cardinality, so value counts shuffle less data than a quantile sketch per day would. The
    `estimate` is therefore exact.
    """
    scaled_rank = col("percent") * col("n_total")
    return (
        add_running_totals(
            _daily_value_counts(features), ["day", "feature"], ["value"], ["n"]
        )
        .withColumn("percent", explode(lit(list(percentiles))))
        .where(
            ((col("n_through") - col("n")) * 100 < scaled_rank)
            & (scaled_rank <= col("n_through") * 100)
        )
        .select(
            "day",
            "feature",
            "percent",
            col("n_total").alias("n_rows"),
            col("value").alias("estimate"),
        )
    )


def feature_drift(features: DataFrame, checkpoint: date) -> DataFrame:
    """The exact Kolmogorov-Smirnov distance of each later day's features from those before the checkpoint.

    Between two of a day's values its distribution function is flat, so the gap to the training rows is widest
    right at one of those values or just below it. Only those points are compared.
    """
    is_train = col("day") < checkpoint
    pooled_features = features.withColumn(
        "day", greatest("day", date_sub(lit(checkpoint), 1))
    )
    value_counts = materialize(_daily_value_counts(pooled_features))
    train_counts = (
        value_counts.groupBy("feature", "value")
        .agg(sum_if(is_train, "n").alias("train"))
        .withColumn("mass", col("train") * col("value"))
    )
    train_cumulative = add_running_totals(
        train_counts, ["feature"], ["value"], ["train", "mass"]
    )
    daily_cumulative = add_running_totals(
        value_counts.where(~is_train), ["day", "feature"], ["value"], ["n"]
    )
    cdf_diff_at = safe_divide("n_through", "n_total") - safe_divide(
        "train_through", "train_total"
    )
    cdf_diff_below = safe_divide(col("n_through") - col("n"), "n_total") - safe_divide(
        col("train_through") - col("train"), "train_total"
    )
    return (
        daily_cumulative.join(train_cumulative, ["feature", "value"])
        .groupBy("day", "feature")
        .agg(
            F.sum("n").alias("n_rows"),
            safe_divide(F.sum(col("n") * col("value")), F.sum("n")).alias("day_mean"),
            F.max(safe_divide("mass_total", "train_total")).alias("train_mean"),
            F.max(greatest(F.abs(cdf_diff_at), F.abs(cdf_diff_below))).alias(
                "ks_distance"
            ),
        )
    )


def _daily_value_counts(features: DataFrame) -> DataFrame:
    weighted_rows = features.groupBy("day", *FEATURES).count()
    return (
        feature_values(weighted_rows, ["day", "count"])
        .groupBy("day", "feature", "value")
        .agg(F.sum("count").alias("n"))
    )
