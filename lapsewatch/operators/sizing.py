"""Partition sizing by row count, for stages that hold in-memory state for nearly every row.

Spark coalesces shuffle partitions whose compressed size is small, but never splits one for an aggregation.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

ROWS_PER_TASK = 500_000


def repartition_for_row_count(
    df: DataFrame, keys: Sequence[str], n_rows: int
) -> DataFrame:
    """Repartition `df` by `keys` for a stage that holds `n_rows` rows in total, with at least one partition per core."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(math.ceil(n_rows / ROWS_PER_TASK), n_cores), *keys)
