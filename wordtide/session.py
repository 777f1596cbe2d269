"""Default Spark session for running the jobs directly. The library also works with any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    # Clean up checkpoints once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Loads, batches and iterations repeat the same stages, so cache the generated code to avoid recompiling it.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_or_create_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return the active session or create one; ``settings`` override the defaults."""
    return (
        SparkSession.builder.appName("wordtide")
        .config(map={**DEFAULT_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
