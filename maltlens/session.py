"""SparkSession setup for the CLI. The library itself works with any session."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Iterative jobs reuse plans, and a single job exceeds the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of each column expression slows plan building severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_or_create_session(
    app_name: str = "maltlens", options: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and directories come from Spark's configuration."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_SPARK_CONF, **(options or {})}
    )
    return builder.getOrCreate()


@contextmanager
def setting_unless_chosen(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily set a SQL config, unless it is already set on the session."""
    if spark.conf.get(key, None) is not None:
        yield
        return
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key)
