"""Test shuffle volume when merging exports, using synthetic reply text."""

from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    lit,
    sha2,
    timestamp_seconds,
    when,
)

from lapsewatch.plans.refresh import CurrentSubmissions
from tests.support import assert_same_rows


def get_shuffle_write_bytes(spark):
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorSummary("driver").totalShuffleWrite()


def make_export_df(spark, ids, hour):
    reply = concat(
        *(sha2(concat_ws("/", "id", lit(hour), lit(part)), 512) for part in range(16))
    )
    return spark.range(ids.start, ids.stop).select(
        *(
            col("id").alias(name)
            for name in ("submission_id", "step_id", "user_id", "submission_time")
        ),
        lit("correct").alias("status"),
        lit(1.0).alias("score"),
        reply.alias("reply"),
        timestamp_seconds(lit(3600 * hour)).alias("exported_at"),
    )


def test_replies_exported_once_are_not_shuffled(spark, spread_out, tmp_path):
    submissions = CurrentSubmissions(spark, str(tmp_path / "current"))
    bytes_before = get_shuffle_write_bytes(spark)
    submissions.apply(
        "first",
        make_export_df(spark, range(2000), 1).union(
            make_export_df(spark, range(10), 2)
        ),
    )
    submissions.apply("second", make_export_df(spark, range(1990, 4000), 3))
    merged = submissions.read().toArrow()
    assert (
        0 < get_shuffle_write_bytes(spark) - bytes_before < merged["reply"].nbytes / 5
    )

    export_specs = (range(10), 2), (range(10, 1990), 1), (range(1990, 4000), 3)
    regraded_df, unchanged_df, latest_df = (
        make_export_df(spark, ids, hour) for ids, hour in export_specs
    )
    first_exported_at = timestamp_seconds(
        when(col("submission_id") < 2000, 3600).otherwise(3 * 3600)
    )
    assert_same_rows(
        merged,
        regraded_df.union(unchanged_df)
        .union(latest_df)
        .withColumn("first_exported_at", first_exported_at),
    )
