"""Tests for erasing accounts from stored tables. The replies in the sample log are synthetic."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lapsewatch.operators.activity import daily_counts
from lapsewatch.operators.features import churn_features
from lapsewatch.plans.erasure import PERSONAL_LOG_COLUMNS, erase_accounts
from lapsewatch.queries import upkeep_sql
from lapsewatch.queries.programme import Programme
from lapsewatch.queries.upkeep import erase_unenrolled_accounts
from lapsewatch.sources.literals import create_local_df
from lapsewatch.sources.schemas import FEATURE_TABLE, TABLES
from lapsewatch.sources.scratch import materialize
from lapsewatch.sources.tables import SnapshotTable
from tests.support import (
    assert_same_rows,
    get_file_mtimes,
    get_test_data_dir,
    run_sql,
    stopped_before_publishing,
    collect_sorted_tuples,
)

SCHEMA = "user_id bigint, reply string, step_id bigint"
RETAINED_ROWS = [(None, "guest", 3), (2, "stays", 2), (2, "stays", 2)]


@pytest.fixture
def log(spark, tmp_path):
    table = SnapshotTable(spark, f"{tmp_path}/log", SCHEMA)
    table.replace(
        create_local_df(
            spark, [(1, "private", 1), (1, "private", 1), *RETAINED_ROWS], SCHEMA
        )
    )
    return table


@pytest.fixture
def accounts(spark):
    return create_local_df(spark, [(1,), (1,), (None,), (9,)], "user_id bigint")


def read_replies_on_disk(directory):
    return {
        reply
        for file in Path(directory).rglob("*.parquet")
        for reply in pq.read_table(file)["reply"].to_pylist()
    }


@pytest.mark.parametrize(
    ("blank", "traces"), [((), []), (PERSONAL_LOG_COLUMNS, [(None, None, 1)] * 2)]
)
def test_erasure_purges_account_data_from_disk_and_is_idempotent(
    log, accounts, spread_out, blank, traces
):
    assert erase_accounts(log, accounts, blank) == (1, 2, 3 + len(traces), 1)
    assert collect_sorted_tuples(log.read()) == traces + RETAINED_ROWS
    assert (
        read_replies_on_disk(log.path) - {None} == {"guest", "stays"}
        and not log.leftover_folders()
    )
    mtimes_before_rerun = get_file_mtimes(Path(log.path))
    assert erase_accounts(log, accounts, blank) == (0, 0, 3 + len(traces), 1)
    assert get_file_mtimes(Path(log.path)) == mtimes_before_rerun


def test_snapshot_from_another_run_is_logged_but_not_deleted(
    spark, log, accounts, caplog
):
    reopened_table = SnapshotTable(spark, log.path, SCHEMA)
    erase_accounts(reopened_table, accounts)
    (leftover_dir,) = reopened_table.leftover_folders()
    assert (
        "private" in read_replies_on_disk(leftover_dir) and leftover_dir in caplog.text
    )
    assert collect_sorted_tuples(log.read()) == RETAINED_ROWS


def test_nulled_columns_must_include_user_id(log, accounts):
    with pytest.raises(ValueError, match="must lose their user_id"):
        erase_accounts(log, accounts, ["reply"])


def test_restart_completes_erasure_and_keeps_features_consistent_with_log(
    spark, tmp_path, with_settings
):
    with_settings({"spark.lapsewatch.stateDir": str(tmp_path)})
    programme = Programme(spark, get_test_data_dir("sf0.001"))
    with stopped_before_publishing("churn_features", loads_allowed=1):
        erase_unenrolled_accounts(spark, programme.data_dir)
    summary_cols = ["table_name", "n_rows", "n_accounts"]
    expected = run_sql(programme.data_dir, upkeep_sql.ERASE_UNENROLLED_ACCOUNTS)
    assert_same_rows(
        erase_unenrolled_accounts(spark, programme.data_dir).select(summary_cols),
        expected.select(summary_cols),
    )

    submissions_df = SnapshotTable(
        spark, f"{tmp_path}/personal/submissions", TABLES["submissions"]
    ).read()
    daily_df = materialize(
        daily_counts(
            programme.activity(submissions=submissions_df),
            programme.table("course_structure"),
        )
    )
    stored_features_df = SnapshotTable(
        spark, f"{tmp_path}/personal/churn_features", FEATURE_TABLE
    ).read()
    assert_same_rows(stored_features_df, churn_features(daily_df))
