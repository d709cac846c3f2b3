"""Erase accounts from stored tables without affecting other accounts' rows or features."""

import logging
from collections.abc import Iterable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from lapsewatch.operators.activity import drop_null_users
from lapsewatch.sources.scratch import materialize, scratch_scope
from lapsewatch.sources.tables import SnapshotTable

# Null out these columns instead of deleting an account's log rows, because observed days are derived from all rows.
PERSONAL_LOG_COLUMNS = ("user_id", "reply")

ERASURE_SCHEMA = (
    "n_erased_accounts bigint, n_erased_rows bigint, n_rows bigint, n_accounts bigint"
)

_log = logging.getLogger(__name__)


class ErasureResult(NamedTuple):
    """Counts of erased accounts and rows, and the table's totals as read back after the erasure."""

    n_erased_accounts: int
    n_erased_rows: int
    n_rows: int
    n_accounts: int


def find_unenrolled_accounts(
    tables: Iterable[DataFrame], gradebook: DataFrame, admins: DataFrame
) -> DataFrame:
    """Return the distinct `user_id` values in `tables` that are in neither `gradebook` nor `admins`."""
    user_ids = drop_null_users(
        reduce(DataFrame.union, (table.select("user_id") for table in tables))
    ).distinct()
    return user_ids.join(
        gradebook.select("user_id").union(admins.select("user_id")),
        "user_id",
        "left_anti",
    )


@scratch_scope()
def erase_accounts(
    table: SnapshotTable, accounts: DataFrame, blank: Sequence[str] = ()
) -> ErasureResult:
    """Delete rows whose `user_id` is in `accounts`. If `blank` is given, null out those columns instead.

    The write is skipped if no account matches, so the job is safe to rerun. Table versions written by other runs are
    never deleted here. They are listed in a warning, and the erasure is incomplete until they are removed.
    """
    if blank and "user_id" not in blank:
        raise ValueError("Rows that stay must lose their user_id")
    df = table.read()
    matched_accounts = materialize(
        df.groupBy("user_id")
        .count()
        .join(accounts.select("user_id"), "user_id", "left_semi")
    )
    n_erased_accounts, n_erased_rows = _count_accounts_and_rows(matched_accounts)
    if n_erased_accounts:
        table.replace(_remove_accounts(df, matched_accounts, blank))
    if stale_folders := table.leftover_folders():
        _log.warning(
            "Erased accounts may remain in these earlier versions until they are deleted: %s",
            stale_folders,
        )
    n_accounts, n_rows = _count_accounts_and_rows(
        table.read().groupBy("user_id").count()
    )
    return ErasureResult(n_erased_accounts, n_erased_rows, n_rows, n_accounts)


def _remove_accounts(
    df: DataFrame, accounts: DataFrame, blank: Sequence[str]
) -> DataFrame:
    """Drop the accounts' rows, or null out their `blank` columns.

    Spark broadcasts the materialized `accounts` if it is small, and otherwise splits skewed partitions.
    """
    erased_ids = accounts.select(col("user_id").alias("erased_id"))
    joined = df.join(
        erased_ids,
        col("user_id") == erased_ids["erased_id"],
        "left" if blank else "left_anti",
    )
    masked_columns = {
        name: when(erased_ids["erased_id"].isNull(), col(name)) for name in blank
    }
    return joined.withColumns(masked_columns).select(df.columns)


def _count_accounts_and_rows(counts: DataFrame) -> tuple[int, int]:
    """Return the number of accounts and total rows, given a row `count` per `user_id`."""
    return tuple(counts.agg(count("user_id"), coalesce(F.sum("count"), lit(0))).first())
