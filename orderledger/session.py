"""Build a Spark session with the recommended configuration. The jobs also work with any other session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every Column makes building the loaders' plans several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A daily run compiles far more than the 100 generated classes that Spark caches by default.
    "spark.sql.codegen.cache.maxEntries": "4000",
}


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Omit ``master`` when running under ``spark-submit``."""
    builder = SparkSession.builder.appName("orderledger").config(
        map={**RECOMMENDED_CONF, **(overrides or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
