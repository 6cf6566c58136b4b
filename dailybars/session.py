"""SparkSession helpers and default configuration tuned for the jobs."""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    # A single micro-batch generates more classes than the default codegen cache (100) can hold.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Capturing the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Unset options, such as the master, use the cluster defaults."""
    builder = SparkSession.builder.appName("dailybars")
    return builder.config(map={**_SETTINGS, **(settings or {})}).getOrCreate()


def copy_session(
    spark: SparkSession, defaults: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a new session with the same configuration, using ``defaults`` for unset keys."""
    new_session = spark.newSession()
    for key, value in {**(defaults or {}), **spark.conf.getAll}.items():
        if new_session.conf.isModifiable(key) or not key.startswith("spark."):
            new_session.conf.set(key, value)
    return new_session


def rebind_to_session(df: DataFrame, spark: SparkSession) -> DataFrame:
    """Rebind a DataFrame to another session through a global temporary view."""
    view_name = f"rows_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        df.sparkSession.catalog.dropGlobalTempView(view_name)


@contextmanager
def unless_configured(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` for config keys that are not set on the session."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
