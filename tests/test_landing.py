"""Test exactly-once ingestion from a landing directory, using valid and deliberately malformed synthetic exports."""

from datetime import UTC, datetime

from pyspark.sql.functions import substring_index, unix_seconds

from lapsewatch.plans.landing import EXPORT_COLUMNS, ExportIngestor
from tests.support import (
    get_file_mtimes,
    stopped_before_publishing,
    collect_sorted_tuples,
)

HEADER = ",".join(EXPORT_COLUMNS)
NOON = int(datetime(2024, 2, 1, 12, tzinfo=UTC).timestamp())
VALID_FILES = {
    "a b+100%.csv": '1,2,3,4,correct,1,5" disk,2024-02-01 12:00:00\n'
    '2,,,,,," a\\\r\n""b"" ",2024-02-01T13:00:00+01:00\n',
    "no rows.csv": "",
}
MALFORMED_FILES = {
    "open.csv": (
        '3,2,3,4,wrong,0,ok,2024-02-01\n4,2,3,4,wrong,0,"cut',
        "has a quote that is never closed",
    ),
    "short.csv": (
        "5,2,3,4,wrong,0,ok,2024-02-01\n6,2,3",
        "has a record without exported_at",
    ),
    "typo.csv": (
        "7,two,3,4,wrong,0,ok,2024-02-01\n",
        "has a step_id that is no bigint",
    ),
}


def test_ingests_valid_files_once_and_records_rejected_files(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    ingestor = ExportIngestor(spark, str(tmp_path / "intake"))
    landing_dir.mkdir()
    ingestor.run(str(landing_dir))
    for name, text in (
        VALID_FILES | {name: text for name, (text, _) in MALFORMED_FILES.items()}
    ).items():
        (landing_dir / name).write_bytes(f"{HEADER}\n{text}".encode())
    with stopped_before_publishing("ledger"):
        ingestor.run(str(landing_dir))
    assert ingestor.read().isEmpty()
    ingestor.run(str(landing_dir))
    (landing_dir / "later.csv").write_text(f"{HEADER}\n8,2,3,4,wrong,0,,2024-02-01\n")
    ingestor.run(str(landing_dir))
    mtimes_before = get_file_mtimes(tmp_path)
    ingestor.run(str(landing_dir))
    assert get_file_mtimes(tmp_path) == mtimes_before

    name = substring_index("source_file", "/", -1)
    assert collect_sorted_tuples(
        ingestor.read().select(
            "submission_id", "reply", unix_seconds("exported_at"), name
        )
    ) == [
        (1, '5" disk', NOON, "a b+100%.csv"),
        (2, ' a\\\r\n"b" ', NOON, "a b+100%.csv"),
        (8, None, NOON - 12 * 3600, "later.csv"),
    ]
    expected = [(file, "loaded", None) for file in [*VALID_FILES, "later.csv"]]
    expected += [
        (file, "rejected", reason) for file, (_, reason) in MALFORMED_FILES.items()
    ]
    assert collect_sorted_tuples(
        ingestor.ledger().select(name, "verdict", "reason")
    ) == sorted(expected)
