from pyspark.sql.functions import spark_partition_id

from lapsewatch.operators import diagnostics, sizing
from lapsewatch.queries import features, features_sql
from tests.support import assert_same_rows, get_test_data_dir, run_sql


def test_churn_rate_partitions_are_sized_by_learner_days(spark, monkeypatch):
    original_churn_rate = diagnostics.churn_rate_by_feature
    partition_sizes = []

    def record_partition_sizes(features_df, daily_df):
        partition_sizes.extend(
            size
            for _, size in features_df.groupBy(spark_partition_id()).count().collect()
        )
        return original_churn_rate(features_df, daily_df)

    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 3000)
    monkeypatch.setattr(diagnostics, "churn_rate_by_feature", record_partition_sizes)
    rates_df = features.churn_rate_by_feature(spark, get_test_data_dir("sf0.01"))
    assert_same_rows(
        rates_df,
        run_sql(get_test_data_dir("sf0.01"), features_sql.CHURN_RATE_BY_FEATURE),
    )
    assert max(partition_sizes) < 2 * 3000
