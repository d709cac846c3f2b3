"""Table loads are idempotent and atomic, and never modify existing files."""

from datetime import date
from unittest.mock import Mock

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, current_timestamp

from lapsewatch.sources.files import Location
from lapsewatch.sources.literals import create_local_df
from lapsewatch.sources.scratch import (
    CHECKPOINT_SETTING,
    IterationStateTable,
    materialize,
    scratch_folder,
    scratch_scope,
    write_table,
)
from lapsewatch.sources.tables import AppendTable, DayPartitionedTable, KeyedTable
from tests.support import (
    get_file_mtimes,
    stopped_before_publishing,
    collect_sorted_tuples,
)

SCHEMA = "id bigint, value string"


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path / "table"), SCHEMA, ["id"], compact_after=3)


def upsert_rows(table, load_id, *rows):
    table.upsert(load_id, create_local_df(table.spark, rows, SCHEMA))


def test_upsert_keeps_latest_row_including_null_keys_and_values(table):
    assert collect_sorted_tuples(table.read()) == []
    upsert_rows(table, "a", (1, "a"), (2, "a"), (None, "a"), (0, "a"))
    upsert_rows(table, "b/1.csv", (2, "b"), (3, "b"), (None, "b"))
    upsert_rows(table, "c", (2, None))
    assert collect_sorted_tuples(table.read()) == [
        (None, "b"),
        (0, "a"),
        (1, "a"),
        (2, None),
        (3, "b"),
    ]
    assert collect_sorted_tuples(table.read(table.written_by("c").select("id"))) == [
        (2, None)
    ]
    assert table.load_ids() == {"a", "b/1.csv", "c"}


def test_replayed_load_writes_nothing(table, tmp_path):
    upsert_rows(table, "a", (1, "a"))
    upsert_rows(table, "b", (1, "b"))
    mtimes_before = get_file_mtimes(tmp_path)
    upsert_rows(table, "a", (1, "a"))
    assert get_file_mtimes(tmp_path) == mtimes_before
    assert collect_sorted_tuples(table.read()) == [(1, "b")]


def test_uncommitted_load_is_not_visible(table):
    upsert_rows(table, "a", (1, "a"))
    with stopped_before_publishing("table"):
        upsert_rows(table, "b", (1, "lost"), (2, "lost"))
    assert collect_sorted_tuples(table.read()) == [(1, "a")]
    upsert_rows(table, "b", (1, "b"))
    assert collect_sorted_tuples(table.read()) == [(1, "b")]


def test_compaction_preserves_rows_and_load_ids(table, tmp_path):
    for load_no in range(4):
        upsert_rows(table, str(load_no), (load_no, "own"), (99, str(load_no)))
    mtimes_before = get_file_mtimes(tmp_path)
    upsert_rows(table, "4", (0, "changed"))
    assert len(table.superseded_folders()) == 4
    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()
    assert table.load_ids() == set("01234")
    assert collect_sorted_tuples(table.read()) == [
        (0, "changed"),
        (1, "own"),
        (2, "own"),
        (3, "own"),
        (99, "3"),
    ]


def test_replace_drops_keys_missing_from_new_load(spark, table):
    upsert_rows(table, "a", (1, "a"))
    table.replace("b", create_local_df(spark, [(2, "b")], SCHEMA))
    assert collect_sorted_tuples(table.read()) == [(2, "b")]


def test_replace_days_overwrites_only_matching_partitions(spark, tmp_path):
    monday = date(2024, 1, 1)
    tuesday = date(2024, 1, 2)
    table = DayPartitionedTable(spark, str(tmp_path), "id bigint, day date")
    assert collect_sorted_tuples(table.read()) == []
    table.replace_days(
        create_local_df(spark, [(1, monday), (1, tuesday), (2, tuesday)], table.schema)
    )
    table.replace_days(create_local_df(spark, [(3, tuesday)], table.schema))
    assert table.days() == {monday, tuesday}
    assert collect_sorted_tuples(table.read()) == [(1, monday), (3, tuesday)]


def test_append_table_prunes_files_by_load_id(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    for load_no, load_id in enumerate("abc"):
        table.append(load_id, create_local_df(spark, [(load_no, load_id)], SCHEMA))
    filtered_df = table.read(lambda load_id: load_id == "b")
    assert (
        collect_sorted_tuples(filtered_df) == [(1, "b")]
        and len(filtered_df.inputFiles()) == 1
    )
    assert table.read().count() == 3


def test_iteration_state_table_keeps_only_latest_state(spark):
    state = IterationStateTable()
    initial_df = state.store(spark.range(3))
    assert collect_sorted_tuples(
        state.store(initial_df.select((col("id") + 1).alias("id")))
    ) == [(1,), (2,), (3,)]
    assert not any(Location(spark, file).exists() for file in initial_df.inputFiles())


def test_write_table_fails_if_output_exists(spark, tmp_path):
    write_table(spark.range(3), str(tmp_path / "out"))
    with pytest.raises(AnalysisException, match="already exists"):
        write_table(spark.range(5), str(tmp_path / "out"))


def test_materialize_writes_to_checkpoint_dir_and_computes_once(spark):
    materialized_df = materialize(
        spark.range(5).select(current_timestamp().alias("written_at"))
    )
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        checkpoint_dir.removeprefix("file:") in file
        for file in materialized_df.inputFiles()
    )
    assert collect_sorted_tuples(materialized_df) == collect_sorted_tuples(
        materialized_df.select("*")
    )


def test_scratch_scope_deletes_only_directories_created_inside_it(spark):
    outer_dir = scratch_folder(spark)
    with scratch_scope():
        inner_dir = scratch_folder(spark)
        assert Location(spark, inner_dir).exists()
    assert [Location(spark, path).exists() for path in (outer_dir, inner_dir)] == [
        True,
        False,
    ]


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    session = Mock(
        sparkContext=Mock(master="yarn", getCheckpointDir=lambda: None), conf={}
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        scratch_folder(session)
