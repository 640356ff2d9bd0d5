"""Shuffle partition sizing based on row counts.

Spark caps the task count at the session's shuffle partition setting and coalesces partitions by compressed size.
Neither reflects how much memory the rows need during sorting and aggregation.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, SparkSession

from doseledger.settings import TASK_ROWS

# Extra partitions are added to use idle cores, as long as each task still gets this many rows.
MIN_ROWS_PER_TASK = 20_000


def get_partition_count(spark: SparkSession, row_count: int) -> int:
    """Return a partition count that scales with ``row_count``, keeping memory per task bounded."""
    usable_cores = min(
        spark.sparkContext.defaultParallelism, row_count // MIN_ROWS_PER_TASK
    )
    return max(ceil(row_count / TASK_ROWS.of(spark)), usable_cores, 2)


def count_by(df: DataFrame, keys: Sequence[str], max_rows: int) -> DataFrame:
    """Return the row ``count`` per key, with the shuffle sized for a table of ``max_rows`` rows.

    Intended for high-cardinality keys. A plain ``groupBy`` would hold nearly every row in memory twice: in the partial
    aggregation of its file split, then in the final aggregation of its shuffle partition. All rows of a key go through
    one task, where they need only a single aggregation buffer.
    """
    return (
        df.repartition(get_partition_count(df.sparkSession, max_rows), *keys)
        .groupBy(*keys)
        .count()
    )
