"""Spark session configuration for tillmart jobs."""

from pyspark.sql import SparkSession

RECOMMENDED_CONFIG = {
    # Split join partitions skewed by hot branch or item keys, even at the cost of an extra shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Fail on arithmetic overflow instead of letting totals wrap around.
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def session_builder(app_name: str = "tillmart") -> SparkSession.Builder:
    """Return a builder with the recommended configuration. Master and resources come from ``spark-submit``."""
    return SparkSession.builder.appName(app_name).config(map=RECOMMENDED_CONFIG)
