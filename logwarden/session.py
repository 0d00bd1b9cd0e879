"""Spark session configuration for logwarden jobs."""

from pyspark.sql import SparkSession

# A streaming job runs the same few dozen plans in every micro-batch. These settings let Spark
# compile them once; they must be set before the session starts and do not affect results.
STARTUP_SETTINGS = {
    # A single micro-batch generates more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "5000",
    # With isolation, each stream gets its own class loader and cannot share compiled code.
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder(enable_ui: bool = False) -> SparkSession.Builder:
    """Return a builder with :data:`STARTUP_SETTINGS`. The Spark UI is disabled by default."""
    return SparkSession.builder.config(
        map={**STARTUP_SETTINGS, "spark.ui.enabled": enable_ui}
    )
