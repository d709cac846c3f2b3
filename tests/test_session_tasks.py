from pyspark.sql.functions import spark_partition_id

from lapsewatch.operators import sizing
from lapsewatch.operators.engagement import study_sessions


def test_partition_size_stays_bounded_with_many_learners(spark, monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 400)
    exprs = (
        "id % 4000 AS user_id",
        "id AS submission_id",
        "1L AS step_id",
        "id DIV 4000 AS submission_time",
    )
    activity = spark.range(8000).selectExpr(
        *exprs, "'correct' AS status", "1D AS score", "1D AS step_cost"
    )
    sessions = (
        study_sessions(activity).withColumn("task", spark_partition_id()).toPandas()
    )
    assert len(sessions) == 4000 and set(sessions.n_submissions) == {2}
    assert sessions.task.value_counts().max() < 200
