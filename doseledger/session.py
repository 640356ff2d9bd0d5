"""Spark session setup for the command-line interface."""

from pyspark.sql import SparkSession

DEFAULT_OPTIONS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A single streaming micro-batch uses more generated classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def get_or_create_session(
    app_name: str, options: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the default options. Jobs also run on any other session, in any time zone."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=DEFAULT_OPTIONS | (options or {}))
        .getOrCreate()
    )
