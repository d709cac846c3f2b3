"""Test that jobs split a single multiline CSV of synthetic submissions across many partitions."""

from dataclasses import asdict

import pyarrow.csv
import pyarrow.parquet as pq
import pytest
import yaml
from pyspark.sql.functions import spark_partition_id

from lapsewatch.config import JobConfig
from lapsewatch.plans import feature_table
from lapsewatch.plans.scoring import risk_report, score_at_checkpoint
from lapsewatch.plans.training import train_and_evaluate
from lapsewatch.sources.csv_exports import read_submissions
from tests.awkward import ADMIN, START
from tests.support import CHECKPOINT, assert_same_rows


@pytest.fixture(scope="module")
def exports(awkward_dir, tmp_path_factory):
    """Write the submissions, course structure and gradebook as CSV files and return their paths."""
    export_dir = tmp_path_factory.mktemp("exports")
    names = ("submissions", "course_structure", "gradebook")
    for name in names:
        pyarrow.csv.write_csv(
            pq.read_table(f"{awkward_dir}/{name}.parquet"), f"{export_dir}/{name}.csv"
        )
    return [f"{export_dir}/{name}.csv" for name in names]


@pytest.fixture
def assert_shares_the_log(with_settings, monkeypatch):
    """Assert that splitting the CSV preserves a job's result and leaves each partition under 20% of the input rows."""
    partition_sizes = []

    def read_and_count(*args):
        submissions_df = read_submissions(*args)
        partition_sizes.extend(
            n_rows
            for _, n_rows in submissions_df.groupBy(spark_partition_id())
            .count()
            .collect()
        )
        return submissions_df

    def assert_partitioned_read(job):
        expected = job().toArrow()
        with_settings(
            {
                "spark.lapsewatch.wholeCsvBytes": "20000",
                "spark.sql.files.maxPartitionBytes": "20000",
            }
        )
        monkeypatch.setattr(feature_table, "read_submissions", read_and_count)
        assert len(expected) > 0
        assert_same_rows(job(), expected)
        assert max(partition_sizes) < sum(partition_sizes) / 5

    return assert_partitioned_read


def test_feature_table(spark, exports, tmp_path_factory, assert_shares_the_log):
    def build_features():
        output_path = str(tmp_path_factory.mktemp("run") / "features")
        return feature_table.build_feature_table(
            spark, *exports[:2], START, [ADMIN], output_path
        )

    assert_shares_the_log(build_features)


def test_clean_activity(spark, exports, assert_shares_the_log):
    assert_shares_the_log(
        lambda: feature_table.activity_from_exports(spark, *exports[:2], START, [ADMIN])
    )


def test_risk_report(spark, exports, assert_shares_the_log):
    assert_shares_the_log(
        lambda: risk_report(spark, *exports, START, [ADMIN], CHECKPOINT, 80)
    )


def test_train_and_evaluate(spark, exports, tmp_path, assert_shares_the_log):
    config_path = tmp_path / "job.yaml"
    config_path.write_text(
        yaml.safe_dump(asdict(JobConfig(*exports[:2], START, [ADMIN], CHECKPOINT)))
    )
    assert_shares_the_log(lambda: train_and_evaluate(spark, str(config_path)))


def test_score_at_checkpoint(spark, exports, assert_shares_the_log):
    assert_shares_the_log(
        lambda: score_at_checkpoint(
            spark, JobConfig(*exports[:2], START, [ADMIN], CHECKPOINT)
        )
    )
