"""Spark session configuration for the library's jobs."""

from __future__ import annotations

from collections.abc import Mapping
from urllib.parse import urlparse

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.checkpoint.compress": "true",
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    "spark.ui.enabled": "false",
    # Jobs and micro-batches repeat the same query plans. A single class loader and a larger codegen
    # cache avoid recompiling the generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Capturing the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def object_store_settings(endpoint: str) -> dict[str, str]:
    """Return the settings that point ``s3a://`` paths at an S3-compatible object store.

    Hadoop's default providers supply the credentials, so they never pass through this library.
    """
    scheme = urlparse(endpoint).scheme
    if scheme not in ("http", "https"):
        raise ValueError(f"The endpoint must be an http or https URL, not {endpoint!r}")
    return {
        "spark.hadoop.fs.s3a.endpoint": endpoint,
        "spark.hadoop.fs.s3a.path.style.access": "true",
        "spark.hadoop.fs.s3a.connection.ssl.enabled": str(scheme == "https").lower(),
    }


def build_session(
    app_name: str = "citytrips", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master comes from ``spark-submit`` or from ``settings``."""
    conf = SETTINGS | dict(settings or {})
    return SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()
