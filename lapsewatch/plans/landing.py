"""Ingest CSV exports from a landing folder into a single table, processing each file exactly once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    monotonically_increasing_id,
    octet_length,
    when,
)

from lapsewatch.operators.sizing import repartition_for_row_count
from lapsewatch.sources.csv_exports import is_malformed, read_fields, typed
from lapsewatch.sources.csv_inspection import (
    CsvFile,
    Paths,
    inspect_files,
    list_files,
    escape_glob_paths,
)
from lapsewatch.sources.literals import create_local_df
from lapsewatch.sources.schemas import SUBMISSION_COLUMNS, to_ddl
from lapsewatch.sources.scratch import materialize, scratch_scope
from lapsewatch.sources.tables import AppendTable

EXPORT_COLUMNS = SUBMISSION_COLUMNS | {"reply": "string", "exported_at": "timestamp"}
_STORED_COLUMNS = EXPORT_COLUMNS | {"source_file": "string"}


class ExportIngestor:
    """Append rows from valid files to a table, and record every file's status in a ledger.

    A run writes its rows first and its ledger entries last, and rows become visible only once their load is committed
    to the ledger. An interrupted run therefore exposes no partial data, and the next run reprocesses its files.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._rows = AppendTable(spark, f"{path}/rows", to_ddl(_STORED_COLUMNS))
        self._ledger = AppendTable(
            spark, f"{path}/ledger", "source_file string, verdict string, reason string"
        )

    @scratch_scope()
    def run(self, paths: Paths) -> None:
        """Ingest files that are not yet in the ledger. Any validation error rejects the entire file."""
        listing = create_local_df(
            self.spark,
            [(path,) for path in list_files(self.spark, paths)],
            "source_file string",
        )
        new_paths = [
            row.source_file
            for row in listing.join(self.ledger(), "source_file", "left_anti").collect()
        ]
        if not new_paths:
            return
        files = inspect_files(
            self.spark, escape_glob_paths(new_paths), list(EXPORT_COLUMNS)
        )
        raw_rows = self._fields([file for file in files if not file.fault])
        errors = {file.path: file.fault for file in files} | _find_malformed_files(
            raw_rows
        )
        ledger_entries = [
            (path, "rejected" if error else "loaded", error)
            for path, error in errors.items()
        ]
        ledger = create_local_df(self.spark, ledger_entries, self._ledger.schema)
        valid_rows = raw_rows.join(
            ledger.where("verdict = 'rejected'"), "source_file", "left_anti"
        )
        load_id = f"run-{len(self._rows.load_ids())}"
        self._rows.append(load_id, typed(valid_rows, _STORED_COLUMNS))
        self._ledger.append(load_id, ledger)

    def ledger(self) -> DataFrame:
        """Return each file's `verdict` (loaded or rejected) and its rejection `reason`, if any."""
        return self._ledger.read()

    def read(self) -> DataFrame:
        """Return all committed rows with their `source_file`."""
        return self._rows.read(self._ledger.load_ids().__contains__)

    def accounts(self) -> DataFrame:
        """Return the ledger with per-file statistics: stored `n_rows`, distinct `n_submissions` and `reply_bytes`."""
        # The distinct count keeps state per file and submission, so use a numeric surrogate key for the long path.
        ledger = materialize(
            self.ledger().withColumn("file_no", monotonically_increasing_id())
        )
        stored = self.read()
        key = ["file_no", "submission_id"]
        keyed = stored.join(
            broadcast(ledger.select("source_file", "file_no")), "source_file"
        )
        file_stats = (
            repartition_for_row_count(
                keyed.select(*key, octet_length("reply").alias("reply_bytes")),
                key,
                stored.count(),
            )
            .groupBy("file_no")
            .agg(
                count("*").alias("n_rows"),
                count_distinct("submission_id").alias("n_submissions"),
                F.sum("reply_bytes").alias("reply_bytes"),
            )
        )
        return ledger.join(file_stats, "file_no", "left").drop("file_no").fillna(0)

    def _fields(self, files: Sequence[CsvFile]) -> DataFrame:
        if not files:
            return create_local_df(
                self.spark, [], to_ddl(dict.fromkeys(_STORED_COLUMNS, "string"))
            )
        return materialize(read_fields(self.spark, files, list(EXPORT_COLUMNS)))


def _find_malformed_files(raw_rows: DataFrame) -> dict[str, str]:
    """Map each file containing a truncated record or a type mismatch to one of its error messages."""
    checks = {
        f"has a record without {name}": col(name).isNull()
        for name in ("submission_id", "exported_at")
    }
    for name, dtype in EXPORT_COLUMNS.items():
        checks[f"has a {name} that is no {dtype}"] = is_malformed(col(name), dtype)
    first_error = coalesce(
        *(when(condition, reason) for reason, condition in checks.items())
    )
    errors = raw_rows.select("source_file", first_error.alias("fault")).dropna()
    return dict(errors.groupBy("source_file").agg(F.min("fault")).collect())
