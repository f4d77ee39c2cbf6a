"""SparkSession setup for the CLI. Library results do not depend on the session configuration."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Capturing a Python call site for every column slows down query plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master and resources come from `spark-submit` unless specified."""
    builder = SparkSession.builder.appName("priceloom")
    if master:
        builder = builder.master(master)
    return apply_default_settings(
        builder.config(map={**_SETTINGS, **(settings or {})}).getOrCreate()
    )


def apply_default_settings(spark: SparkSession) -> SparkSession:
    """Apply default performance settings without overriding values already set on the session."""
    # With dynamic allocation, a cluster reports only a few cores at startup.
    listing_parallelism = max(spark.sparkContext.defaultParallelism, 32)
    defaults = {
        # Split skewed join partitions even if that adds a shuffle downstream.
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        # Spark would otherwise launch one task per file or folder that it lists.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            listing_parallelism
        ),
    }
    for key, value in defaults.items():
        spark.conf.set(key, spark.conf.get(key, value))
    return spark
