"""Default values and the session settings that override them (``--conf spark.doseledger.*``)."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import SparkSession

# The default reporting date. It is fixed rather than read from the clock so that results
# are reproducible; scheduled runs pass their own date.
DEFAULT_AS_OF = date(2024, 1, 31)


@dataclass(frozen=True)
class Setting:
    """An integer setting that can be overridden in the Spark session config."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Patients are excluded from reports once they reach this age: 25 years of 365 days.
AGE_LIMIT_DAYS = Setting("spark.doseledger.ageLimitDays", 9125)

# A table is broadcast only if it is verified to have at most this many rows.
BROADCAST_ROWS = Setting("spark.doseledger.broadcastRows", 250_000)

# A key with roughly this many rows or more is treated as a hot key and spread over several tasks.
HOT_KEY_ROWS = Setting("spark.doseledger.hotKeyRows", 100_000)

# Target rows per task for steps that hold their rows in memory, regardless of table size.
TASK_ROWS = Setting("spark.doseledger.taskRows", 500_000)

# Maximum number of update keys pushed down to the Parquet reader. Larger updates fall back to a scan and join.
MAX_PUSHDOWN_KEYS = Setting("spark.doseledger.pushedKeys", 20_000)

# Minimum rows per id range of a merged table. For large tables, ranges grow with the square root of the table size.
RANGE_ROWS = Setting("spark.doseledger.rangeRows", 12_000)

# A range of a merged table is compacted once its pending changes reach this percentage of a range's rows.
COMPACTION_PERCENT = Setting("spark.doseledger.foldPercent", 0)

# Built-in Spark setting, also used as the number of tasks that a hot key is spread over.
SHUFFLE_PARTITIONS = Setting("spark.sql.shuffle.partitions", 200)

# Maximum number of files per streaming micro-batch.
STREAM_FILES_PER_BATCH = Setting("spark.doseledger.stream.filesPerBatch", 10_000)

# Trigger interval for streaming jobs. With 0, a job processes the available files and returns.
STREAM_INTERVAL_SECONDS = Setting("spark.doseledger.stream.intervalSeconds", 0)


@contextmanager
def set_for_now(spark: SparkSession, key: str, value: bool | int) -> Iterator[None]:
    """Temporarily override a built-in Spark config for queries that run inside the ``with`` block."""
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)
