"""Spark session setup for the CLI, tests and scripts.

The library works in any session: results do not depend on the session time zone or ANSI mode.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.ui.enabled": "false",
    # Optimize skewed joins even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Above this many groups per task, sketch aggregation falls back to sorting. The default is 128.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "2048",
    # Keep generated code cached across micro-batches. The default cache holds 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master and resources come from ``settings`` or spark-submit."""
    conf = {**DEFAULTS, **(settings or {})}
    return SparkSession.builder.appName("ordertide").config(map=conf).getOrCreate()
