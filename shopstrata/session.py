"""Spark session configuration shared by the CLI and the tests."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A hot key compresses so well that its partition may stay below the default threshold of 5x the median size.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    # Above 2000 partitions, a map task reports only its average block size, which would hide skew.
    "spark.shuffle.accurateBlockSkewedFactor": "2",
    # A pipeline runs the same few hundred plans on every load; the default cache holds only 100 entries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # No session adds its own JARs, and isolation would recompile every plan for each stream.
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site costs milliseconds per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's settings. If `master` is omitted, spark-submit determines it."""
    builder = SparkSession.builder.appName("shopstrata").config(
        map={**SETTINGS, **(overrides or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
