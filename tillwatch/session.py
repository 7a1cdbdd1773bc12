"""SparkSession setup with default settings tuned for the jobs."""

import re
from collections.abc import Mapping

from pyspark.sql import SparkSession

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every column expression slows down each micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Large enough to cache the generated code for all plans reused across micro-batches.
    "spark.sql.codegen.cache.maxEntries": "1000",
}

SQL_SETTINGS = {
    # Results never depend on the session time zone; this only affects timestamp display.
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default encoding, this one has statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(
    app_name: str = "tillwatch",
    master: str | None = None,
    conf: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. SQL settings from the cluster or `conf` override the defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_SETTINGS, **(conf or {})}).getOrCreate()
    apply_default_settings(spark, SQL_SETTINGS | get_local_mode_settings(spark))
    return spark


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode rather than on a cluster."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_local_mode_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings for one shuffle partition per core in local mode, or none on a cluster."""
    if not is_local_mode(spark):
        return {}
    return {"spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)}


def apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> list[str]:
    """Apply the settings that are not already configured and return their keys."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys
