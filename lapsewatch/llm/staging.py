"""Materialization of intermediate results between the steps of a corpus job."""

from pyspark.sql import DataFrame

from lapsewatch.sources.scratch import materialize, write_table

# Shuffle files are no longer needed once a step's result is written, and skewed joins are always worth splitting.
_STEP_SPARK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def store(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write `rows` to a new table, by default in the shared checkpoint folder, and clean up its shuffle files.

    This limits a job's disk usage to that of its largest step, and losing an executor only reruns tasks of the
    current step.
    """
    conf = rows.sparkSession.conf
    original_conf = {key: conf.get(key) for key in _STEP_SPARK_CONF}
    try:
        for key, value in _STEP_SPARK_CONF.items():
            conf.set(key, value)
        return write_table(rows, path) if path else materialize(rows)
    finally:
        for key, value in original_conf.items():
            conf.set(key, value)
