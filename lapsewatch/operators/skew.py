"""Helpers for handling data skew caused by hot keys. Results are exact for both hot and non-hot keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, lit

from lapsewatch.sources.scratch import materialize

MOST_HOT_KEYS = 10_000
LEAST_HOT_ROWS = 5_000


def split_hot_keys(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split `df` into the rows with hot keys (at most 10,000 keys) and the remaining rows.

    Each remaining key has few rows or under 1/10,000 of the total, so it is safe to use as a window partition key.
    `df` is read twice and both outputs are materialized, so pass only the required columns.
    """
    keys = list(keys)
    frequent_keys_df = df.groupBy(keys).count().where(col("count") >= LEAST_HOT_ROWS)
    hot_keys_df = (
        frequent_keys_df.orderBy(desc("count"))
        .limit(MOST_HOT_KEYS)
        .select(*keys, lit(1).alias("is_hot"))
    )
    flagged_df = materialize(
        df.join(broadcast(hot_keys_df), keys, "left").fillna({"is_hot": 0}),
        partition_by=["is_hot"],
    )
    return flagged_df.where("is_hot = 1").drop("is_hot"), flagged_df.where(
        "is_hot = 0"
    ).drop("is_hot")


def join_skewed(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], size: str
) -> DataFrame:
    """Inner-join `df` with a materialized `lookup_df` that has one row per join key. `size` names its row count column.

    A key is hot only if it has more than 1/10,000 of all rows, so there are fewer than 10,000 hot keys.
    Their lookup rows are broadcast, and only the rows of the other keys are shuffled. If there are no hot keys, Spark
    prunes the broadcast branch at runtime.
    """
    hot_threshold = lookup_df.agg(F.sum(size) / MOST_HOT_KEYS).scalar()
    hot_lookup_df = broadcast(
        lookup_df.where(col(size) >= LEAST_HOT_ROWS).where(col(size) > hot_threshold)
    )
    keys = list(keys)
    return df.join(hot_lookup_df, keys).unionByName(
        df.join(hot_lookup_df, keys, "left_anti").join(lookup_df, keys)
    )
