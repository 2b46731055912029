"""Recommended Spark session configuration for the jobs."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    # User, article and entity join keys are skewed; adaptive query execution splits the skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Delete checkpoint files once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Avoid loopback TCP: a busy host can drop packets to a Python worker, stalling the task for minutes.
    "spark.python.unix.domain.socket.enabled": "true",
    "spark.ui.enabled": "false",
}


def session_builder(app_name: str = "newsloom") -> SparkSession.Builder:
    """Return a session builder with the library's settings. Master, memory and directories are left to the cluster."""
    return SparkSession.builder.appName(app_name).config(map=SETTINGS)


@contextmanager
def default_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
