"""Experiment tracking in two append-only Parquet tables, one for metrics and one for parameters."""

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lapsewatch.sources.files import Location, staging_folder
from lapsewatch.sources.literals import create_local_df
from lapsewatch.sources.schemas import TABLES
from lapsewatch.sources.scratch import write_table

# The parameters that describe a run. All others are its hyperparameters.
RUN_SETTINGS = ("checkpoint", "model_name", "features", "target")


def new_run_id() -> str:
    """Return a random 32-character hex id."""
    return uuid.uuid4().hex


class RunLog:
    """An experiment log stored under one path as the `run_metrics` and `run_params` tables."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def metrics(self) -> DataFrame:
        """Return one row per run and metric."""
        return self._read("run_metrics")

    def params(self) -> DataFrame:
        """Return one row per run and parameter, with the value as a string."""
        return self._read("run_params")

    def start_from(self, metrics_df: DataFrame, params_df: DataFrame) -> None:
        """Seed a new log with the runs of an earlier one. Tables that already exist are left unchanged."""
        for table, df in (("run_metrics", metrics_df), ("run_params", params_df)):
            if not Location(self.spark, f"{self.path}/{table}").exists():
                with staging_folder(self.spark, self.path) as staging:
                    df.select(self._read(table).columns).write.parquet(
                        f"{staging.path}/{table}"
                    )
                    staging.hand_over(table, f"{self.path}/{table}")

    def record(
        self, run_id: str, metrics: Mapping[str, float], params: Mapping[str, object]
    ) -> None:
        """Append one finished run. Idempotent: a retry, even after a partial failure, writes only what is missing.

        Metrics are written last, so any run that appears in reports also has its parameters.
        """
        param_values = {
            name: None if value is None else str(value)
            for name, value in params.items()
        }
        metric_values = {name: float(value) for name, value in metrics.items()}
        for table, values in (
            ("run_params", param_values),
            ("run_metrics", metric_values),
        ):
            if self._read(table).where(col("run_id") == run_id).isEmpty():
                df = create_local_df(
                    self.spark,
                    [(run_id, *entry) for entry in values.items()],
                    TABLES[table],
                )
                self._add_file(table, df)

    def entries(self, run_id: str) -> DataFrame:
        """Return everything logged for one run, with `kind` set to "metric" or "param"."""
        metrics_df, params_df = (
            df.select(
                "run_id",
                lit(kind).alias("kind"),
                col(kind).alias("name"),
                f"{kind}_value",
            )
            for kind, df in (("metric", self.metrics()), ("param", self.params()))
        )
        return metrics_df.unionByName(params_df, allowMissingColumns=True).where(
            col("run_id") == run_id
        )

    def _add_file(self, table: str, df: DataFrame) -> None:
        """Atomically append a small DataFrame as a single file, so that runs can be logged concurrently."""
        table_path = f"{self.path}/{table}"
        with staging_folder(self.spark, table_path) as staging:
            (staged_file,) = write_table(
                df.coalesce(1), f"{staging.path}/rows"
            ).inputFiles()
            file_name = staged_file.rpartition("/")[2]
            staging.hand_over(f"rows/{file_name}", f"{table_path}/{file_name}")

    def _read(self, table: str) -> DataFrame:
        path = f"{self.path}/{table}"
        if not Location(self.spark, path).exists():
            return create_local_df(self.spark, [], TABLES[table])
        return self.spark.read.schema(TABLES[table]).parquet(path)
