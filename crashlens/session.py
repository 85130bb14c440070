"""Spark session setup for the CLI. The library itself works with any session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark import SparkConf
from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.app.name": "crashlens",
    "spark.ui.enabled": "false",
    # Recording the Python call site of each column expression slows down plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single rebuild generates more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Sessions do not add their own JARs, and per-session class loaders slow down compilation.
    "spark.sql.artifact.isolation.enabled": "false",
    # The feeds compress so well that even a few megabytes are worth splitting across tasks.
    "spark.sql.files.openCostInBytes": str(512 * 1024),
}


def create_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session, with ``settings`` taking precedence over the defaults."""
    conf = SparkConf().setAll(list({**_DEFAULTS, **(settings or {})}.items()))
    return SparkSession.builder.config(conf=conf).getOrCreate()
