"""Test helpers for comparing Spark results against DuckDB and hand-computed expected values."""

import os
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from lapsewatch.functions.rules import TARGET
from lapsewatch.sources.files import Location
from lapsewatch.sources.schemas import TABLES

CHECKPOINT = date(2024, 3, 15)

# Disable partition coalescing and automatic broadcast joins so small tables are planned like large ones.
FORCE_SHUFFLE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def get_test_data_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
            )
        return pa.table(connection.sql(sql))


def run_sql_to_pandas(data_dir: str, sql: str) -> pd.DataFrame:
    return run_sql(data_dir, sql).to_pandas()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table, ordered: bool = False
) -> None:
    """Assert that column names, types and rows match, with a float tolerance for differences in summation order."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    actual, expected = _normalize_table(actual, ordered), _normalize_table(
        expected, ordered
    )
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"{name} has other nulls"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-12,
                err_msg=name,
            )
        else:
            assert actual_col.equals(expected_col), f"{name} differs"


def _normalize_table(table: pa.Table, ordered: bool) -> pa.Table:
    columns = {}
    for name in table.column_names:
        column = table[name]
        if pa.types.is_timestamp(column.type):
            column = column.cast(pa.timestamp("us"))
        elif pa.types.is_list(column.type):
            column = pa.array(map(str, column.to_pylist()), pa.string())
        columns[name] = column
    sort_keys = sorted(
        columns, key=lambda name: pa.types.is_floating(columns[name].type)
    )
    return (
        pa.table(columns)
        if ordered
        else pa.table(columns).sort_by([(name, "ascending") for name in sort_keys])
    )


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def exact_auc(labels, scores) -> float:
    """Compute the exact ROC AUC using the rank-sum formula."""
    churned = np.asarray(labels) == 1
    ranks = pd.Series(np.asarray(scores)).rank().to_numpy()
    return (ranks[churned].mean() - (churned.sum() + 1) / 2) / (~churned).sum()


def split_train_test(features_pdf, checkpoint=CHECKPOINT):
    """Split a pandas feature table into training rows (before the checkpoint day) and test rows (on that day)."""
    return (
        features_pdf[features_pdf.day < checkpoint],
        features_pdf[features_pdf.day == checkpoint],
    )


def baseline_auc(test_pdf):
    """Compute the baseline ROC AUC, using `days_offline` as the score."""
    return exact_auc(test_pdf[TARGET], test_pdf.days_offline)


def assert_valid_backtest(result, train_pdf, test_pdf):
    assert (result.n_train, result.n_test, result.n_test_churned) == (
        len(train_pdf),
        len(test_pdf),
        test_pdf[TARGET].sum(),
    )
    assert result.true_positive + result.false_negative == result.n_test_churned
    assert (
        result.true_negative + result.false_positive
        == result.n_test - result.n_test_churned
    )
    assert result.roc_auc > baseline_auc(test_pdf) - 0.03


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Return the modification time of every file under `directory`, keyed by path."""
    return {
        file: file.stat().st_mtime_ns for file in directory.rglob("*") if file.is_file()
    }


@contextmanager
def stopped_before_publishing(
    table_name: str, loads_allowed: int = 0
) -> Iterator[None]:
    """Fail the enclosed job after it writes a load of `table_name`, just before that load is committed."""
    original_create = Location.create
    commit_counter = count()

    def create_or_fail(location: Location, text: str = "") -> None:
        if (
            f"/{table_name}/_loads/" in location.path
            and next(commit_counter) >= loads_allowed
        ):
            raise OSError("stopped on purpose")
        original_create(location, text)

    with patch.object(Location, "create", create_or_fail), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield


def fit_reference_logistic(
    pdf: pd.DataFrame, feature_cols: Sequence[str], c: float = 1.0
) -> tuple[np.ndarray, float]:
    """Fit L2-regularised logistic regression by Newton's method and return the weights (intercept first) and loss."""
    design_matrix = _with_intercept(pdf, feature_cols)
    labels = pdf[TARGET].to_numpy()
    penalty = np.diag([0.0] + [1 / c] * len(feature_cols))
    weights = np.zeros(len(feature_cols) + 1)
    for _ in range(50):
        proba = predict_logistic_proba(pdf, feature_cols, weights)
        hessian = (design_matrix.T * proba * (1 - proba)) @ design_matrix + penalty
        weights -= np.linalg.solve(
            hessian, design_matrix.T @ (proba - labels) + penalty @ weights
        )
    loss = np.logaddexp(0, (1 - 2 * labels) * (design_matrix @ weights)).sum()
    return weights, loss + weights @ penalty @ weights / 2


def predict_logistic_proba(
    pdf: pd.DataFrame, feature_cols: Sequence[str], weights: np.ndarray
) -> np.ndarray:
    margins = (_with_intercept(pdf, feature_cols) * weights).sum(axis=1)
    return np.exp(-np.logaddexp(0, -margins))


def _with_intercept(pdf: pd.DataFrame, feature_cols: Sequence[str]) -> np.ndarray:
    return np.column_stack([np.ones(len(pdf)), pdf[list(feature_cols)].to_numpy(float)])


def split_by_export_time(submissions_df: DataFrame) -> list[DataFrame]:
    """Split the submissions into three batches by `exported_at`."""
    since_first_cutoff, since_second_cutoff = (
        col("exported_at") >= lit(day).cast("timestamp")
        for day in ("2024-02-10", "2024-03-25")
    )
    return [
        submissions_df.where(~since_first_cutoff),
        submissions_df.where(since_first_cutoff & ~since_second_cutoff),
        submissions_df.where(since_second_cutoff),
    ]
