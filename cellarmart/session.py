"""SparkSession setup for the CLI. The library itself works with any caller-provided session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle for the downstream operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Refreshes and iterative jobs generate more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site adds several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, with ``settings`` overriding the defaults. Omit ``master`` under spark-submit."""
    builder = SparkSession.builder.appName("cellarmart").config(
        map={**DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
