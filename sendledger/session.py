"""Spark session configuration for the CLI."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # The JVM doesn't JIT-compile larger methods, so keep generated methods within this limit.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A load generates about 150 classes, which a stream reuses in every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a Python call site for every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. The master and resource settings are left to ``spark-submit``."""
    builder = SparkSession.builder.appName("sendledger")
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()
