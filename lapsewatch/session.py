"""Create a SparkSession tuned for these jobs. The settings affect performance only, never results."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    # Active-day rows expand 10x or more after the shuffle, so even small partitions justify their own task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use hash aggregation for the sketches per course and day; the sort-based fallback would sort the submission log.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "16384",
    # Delete checkpoint files once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Iterative and streaming jobs execute the same plans repeatedly.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(
    app_name: str = "lapsewatch", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active session, or create one with `RECOMMENDED_SETTINGS` overridden by `settings`."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**RECOMMENDED_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
