"""Running totals and row numbers over groups of any size.

A window function processes each window partition in a single task. These operators range-partition the data,
process each range independently, and add offsets for the preceding ranges from a table with one row per range.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from lapsewatch.sources.scratch import materialize, checkpoint_partitions

# `monotonically_increasing_id` is the partition ID times this value, plus the row's index within its partition.
_IDS_PER_PARTITION = 1 << 33


def add_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    sum_cols: Sequence[str],
) -> DataFrame:
    """Add an inclusive running total, `<col>_through`, and a group total, `<col>_total`, for each of `sum_cols`.

    `order_by` must uniquely order the rows within a group, and `group_cols` must not contain nulls.
    """
    if not group_cols:
        return add_running_totals(
            df.withColumn("group_no", lit(0)), ["group_no"], order_by, sum_cols
        ).drop("group_no")
    partitioned_df = materialize(
        df.repartitionByRange(*group_cols, *order_by).withColumn(
            "range_no", spark_partition_id()
        )
    )
    group_window = Window.partitionBy(*group_cols)
    if len(partitioned_df.inputFiles()) == 1:
        # The input is small enough that Spark produced a single range partition, so no offsets are needed.
        running_window = group_window.orderBy(*order_by).rowsBetween(
            Window.unboundedPreceding, 0
        )
        windows = {"through": running_window, "total": group_window}
        sums = {
            f"{col}_{suffix}": F.sum(col).over(window)
            for suffix, window in windows.items()
            for col in sum_cols
        }
        return partitioned_df.withColumns(sums).drop("range_no")
    preceding_window = group_window.orderBy("range_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = (
        partitioned_df.groupBy(*group_cols, "range_no")
        .agg(*(F.sum(col).alias(col) for col in sum_cols))
        .select(
            *group_cols,
            "range_no",
            *(
                coalesce(F.sum(col).over(preceding_window), lit(0)).alias(
                    f"{col}_through"
                )
                for col in sum_cols
            ),
            *(F.sum(col).over(group_window).alias(f"{col}_total") for col in sum_cols),
        )
    )
    range_window = (
        Window.partitionBy(*group_cols, "range_no")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        f"{col}_through": F.col(f"{col}_through") + F.sum(col).over(range_window)
        for col in sum_cols
    }
    return (
        partitioned_df.join(offsets_df, [*group_cols, "range_no"])
        .withColumns(running_totals)
        .drop("range_no")
    )


def add_row_index(
    df: DataFrame, order_by: Sequence[Column | str], index_col: str
) -> DataFrame:
    """Sort `df` and add a consecutive zero-based row index, in one shuffle. The result preserves the sort order."""
    sorted_df = checkpoint_partitions(
        df.orderBy(*order_by).withColumn("row_id", monotonically_increasing_id())
    )
    partition_id = expr(f"int(row_id div {_IDS_PER_PARTITION})")
    row_counts = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate(
            (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=0
        )
    )
    row_index = get(lit(offsets), partition_id) + F.col("row_id") % _IDS_PER_PARTITION
    return sorted_df.withColumn(index_col, row_index).drop("row_id")


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top `n` rows of each group, with their one-based rank in `place`.

    Spark applies the per-group limit in each task before the shuffle, so this is safe for very large groups.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", row_number).where(F.col("place") <= n)
