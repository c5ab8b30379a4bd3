"""Spark session configuration tuned for the warehouse. Job results do not depend on these settings."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A refresh compiles several hundred stages; the default cache of 100 would evict them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression triples plan-building time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # No job adds classes to a session, and the class lookups slow down code generation.
    "spark.sql.artifact.isolation.enabled": "false",
    # Let tasks write to a few output partitions concurrently without sorting rows first.
    _MAX_FILE_WRITERS_KEY: "6",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "grainhouse",
    master: str | None = None,
    conf: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. Omit ``master`` when using ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**RECOMMENDED_CONF, **(conf or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


@contextmanager
def default_conf(spark: SparkSession, defaults: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply defaults for config keys that are not already set on the session."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def enable_concurrent_writers(spark: SparkSession) -> None:
    """Enable concurrent output file writers unless the session already configures them.

    By default, Spark sorts rows by partition column before writing. The setting is never reverted,
    as that could fail a write in another thread that was already planned without the sort.
    """
    if spark.conf.get(_MAX_FILE_WRITERS_KEY, None) is None:
        spark.conf.set(_MAX_FILE_WRITERS_KEY, RECOMMENDED_CONF[_MAX_FILE_WRITERS_KEY])
