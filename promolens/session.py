"""Spark session setup for the CLI."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    # Capturing the Python call site costs several JVM round trips per column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Attribution alone generates more classes than the default codegen cache size of 100. Without
    # a larger cache, every job recompiles and warms up the same code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # These two settings let different plans and micro-batch sessions share generated classes.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    # The top-k filter on purchases in a skewed hour runs before the shuffle only up to this rank.
    "spark.sql.optimizer.windowGroupLimitThreshold": "1000000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session; if ``master`` is omitted, defer to ``spark-submit``."""
    builder = SparkSession.builder.appName("promolens")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()
