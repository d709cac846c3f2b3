"""Split a growing submission log into incremental loads for a stored table.

Each load id encodes the export-time watermark and the cumulative row count. The table's load history is therefore the
only state required, and it cannot get out of sync with the table's data.
"""

import re
from collections.abc import Callable, Iterable
from datetime import date
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from lapsewatch.functions.dates import day_start_epoch_seconds

_INITIAL_WATERMARK = day_start_epoch_seconds(date.min) * 10**6 - 1


class LoadOrderError(ValueError):
    """The log contains late-arriving rows with export times at or before the table's watermark."""


class _Mark(NamedTuple):
    """Watermark after load `number`: `n_rows` total rows, exported up to `through` (epoch microseconds, inclusive)."""

    number: int
    through: int
    n_rows: int

    @property
    def load_id(self) -> str:
        return f"load_{self.number}_through_{self.through}_rows_{self.n_rows}"

    @classmethod
    def of(cls, load_id: str) -> "_Mark":
        if not (
            match := re.fullmatch(r"load_(\d+)_through_(-?\d+)_rows_(\d+)", load_id)
        ):
            raise LoadOrderError(
                f"Cannot tell which exports the load {load_id!r} held; rebuild in a new folder"
            )
        return cls(*map(int, match.groups()))

    def followed_by(self, latest: int | None, n_added: int) -> "_Mark":
        return _Mark(
            self.number + 1,
            self.through if latest is None else latest,
            self.n_rows + n_added,
        )


def apply_new_exports(
    submissions: DataFrame,
    second_load_from: date,
    applied_ids: Iterable[str],
    apply: Callable[[str, DataFrame], None],
) -> str:
    """Call `apply` with the rows not covered by the loads in `applied_ids`, and return the latest load id.

    A new table gets two loads: rows exported before `second_load_from`, then the rest. Each later run adds at most one
    load with all newer exports. The last applied load is replayed first, in case it was interrupted.
    """
    watermarks = [_Mark(0, _INITIAL_WATERMARK, 0), *sorted(map(_Mark.of, applied_ids))]
    n_applied = len(watermarks) - 1
    export_micros = unix_micros("exported_at")
    is_new = export_micros > watermarks[-1].through
    in_first_load = (
        lit(False)
        if n_applied
        else export_micros < day_start_epoch_seconds(second_load_from) * 10**6
    )

    def aggregate_stats(condition: Column) -> Column:
        return struct(
            F.max(when(condition, export_micros)).alias("latest"),
            count_if(condition).alias("n_rows"),
        )

    agg_exprs = (
        count_if(~is_new),
        aggregate_stats(in_first_load),
        aggregate_stats(is_new & ~in_first_load),
    )
    n_within_watermark, first_load_stats, remaining_stats = submissions.agg(
        *agg_exprs
    ).first()
    if n_within_watermark > watermarks[-1].n_rows:
        raise LoadOrderError(
            "The log has new rows from before the table's latest load; rebuild in a new folder"
        )
    if not n_applied:
        watermarks.append(watermarks[-1].followed_by(*first_load_stats))
    if n_applied < 2 or remaining_stats.n_rows:
        watermarks.append(watermarks[-1].followed_by(*remaining_stats))

    for previous, current in pairwise(watermarks[max(n_applied - 1, 0) :]):
        start, end = (
            timestamp_micros(lit(bound))
            for bound in (previous.through + 1, current.through)
        )
        apply(
            current.load_id, submissions.where(col("exported_at").between(start, end))
        )
    return watermarks[-1].load_id
