"""Expansion of row counts into duplicate rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_repeat,
    col,
    explode,
    least,
    lit,
    sequence,
    when,
    xxhash64,
)

from doseledger.settings import HOT_KEY_ROWS

# Up to this many copies are run-length encoded as a single row during the sort.
COPIES_PER_RUN = 4


def repeat_rows(
    df: DataFrame,
    key: str,
    order_by: Sequence[str] = (),
    num_partitions: int | None = None,
) -> DataFrame:
    """Repeat each row by the count in its ``copies`` column, sorted by ``order_by`` if given.

    Copies beyond the hot-key threshold are split into salted blocks, so a row with billions of copies is expanded
    by many tasks. The rest stay partitioned and co-located by ``key``. The sort key ends with the block and run
    offsets, so identical rows can also be split across range partitions. Spark chooses the number of partitions
    unless ``num_partitions`` is given.
    """
    blocks = _split_copies(
        df.filter(col("copies") > 0), HOT_KEY_ROWS.of(df.sparkSession), "_block"
    )
    # Nulls do not affect Spark's hash, so a row's first block is partitioned by its key alone.
    partition_cols = (key, when(col("_block") > 0, xxhash64(*blocks.columns)))
    partitioned = (
        blocks.repartition(num_partitions, *partition_cols)
        if num_partitions
        else blocks.repartition(*partition_cols)
    )
    if order_by:
        runs = _split_copies(partitioned, COPIES_PER_RUN, "_run")
        sort_key = (*order_by, "_block", "_run")
        partitioned = (
            runs.repartitionByRange(num_partitions, *sort_key)
            if num_partitions
            else runs
        ).orderBy(*sort_key)
    exploded_copies = explode(array_repeat(lit(True), col("copies").cast("int")))
    return partitioned.withColumn("_copy", exploded_copies).drop(
        "copies", "_block", "_run", "_copy"
    )


def _split_copies(df: DataFrame, chunk_size: int, offset_col: str) -> DataFrame:
    """Split each row into chunks of at most ``chunk_size`` copies, with each chunk's start offset in ``offset_col``."""
    offsets = sequence(lit(0), col("copies") - 1, lit(chunk_size))
    remaining = col("copies") - col(offset_col)
    return df.withColumn(offset_col, explode(offsets)).withColumn(
        "copies", least(remaining, lit(chunk_size))
    )
