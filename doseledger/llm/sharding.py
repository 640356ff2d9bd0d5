"""Stratified sharding that preserves the corpus's source distribution, using only built-in DataFrame functions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    floor,
    lit,
    row_number,
    sequence,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)

from doseledger.settings import SHUFFLE_PARTITIONS

# Both rankings are computed in range slices so no task sorts a whole source. The slice count does not affect results.
SLICES_PER_PARTITION = 8


def interleave_shards(
    docs: DataFrame,
    num_shards: int,
    seed: int = 0,
    source_col: str = "source",
    id_col: str = "doc_id",
) -> DataFrame:
    """Add ``shard`` and ``slot`` (zero-based position in the shard) by proportional stratified interleaving.

    Each source's rows are ordered by a seeded hash of their ids, and the row with rank r of n is placed
    at the fraction (r + phase) / n. The phase is a seeded per-source offset in [0, 1) that keeps small
    sources from clustering in the middle. All rows are then sorted by fraction and split into shards whose
    row counts differ by at most one. Every contiguous range, and so every shard, matches the source distribution.

    A null source is treated as its own source. Rows with null or duplicate ids each get their own slot, with
    ties broken by row content. Text is passed through unchanged, whether null, empty or very long. With fewer
    rows than shards, some shards are empty. Empty input returns no rows.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    num_partitions = SHUFFLE_PARTITIONS.of(docs.sparkSession)
    num_slices = SLICES_PER_PARTITION * num_partitions
    hashed_df = docs.drop("shard", "slot").select(
        struct("*").alias("row"),
        struct(col(source_col).alias("name")).alias("source"),
        _uniform_hash(seed, col(id_col)).alias("draw"),
    )
    hashed_df = hashed_df.withColumn("slice", floor(col("draw") * num_slices))
    source_counts = _running_counts(hashed_df, "source")

    fraction = (col("rank") + _uniform_hash(seed, col("source"))) / col("total")
    position_cols = {"fraction": fraction, "slice": floor(fraction * num_slices)}
    source_window = Window.partitionBy("source", "slice").orderBy(
        "draw", xxhash64(to_json("row"))
    )
    ranked_df = hashed_df.join(source_counts, ["source", "slice"]).withColumn(
        "rank", _rank(source_window)
    )
    positioned_df = ranked_df.withColumns(position_cols).select(
        "row", "source", "fraction", "slice"
    )

    # The fractions depend only on the counts, so the global ranking needs no extra scan of the rows.
    # Repartition before exploding, or a single task would generate all the ranks of a source.
    exploded_ranks = explode(sequence("before", col("before") + col("count") - 1))
    repartitioned_counts = source_counts.repartition(num_partitions, "source", "slice")
    global_counts = _running_counts(
        repartitioned_counts.withColumn("rank", exploded_ranks).withColumns(
            position_cols
        )
    )

    global_window = Window.partitionBy("slice").orderBy("fraction", "source")
    interleaved_df = positioned_df.join(broadcast(global_counts), "slice").withColumn(
        "rank", _rank(global_window)
    )
    sharded_df = interleaved_df.withColumn(
        "shard", expr(f"rank * {num_shards} DIV total")
    )
    slot = expr(f"rank - (shard * total + {num_shards - 1}) DIV {num_shards}")
    return sharded_df.select("row.*", col("shard").cast("int"), slot.alias("slot"))


def _uniform_hash(seed: int, value: Column) -> Column:
    return shiftrightunsigned(xxhash64(lit(seed), value), 11) / float(1 << 53)


def _running_counts(df: DataFrame, *group_cols: str) -> DataFrame:
    """Return each slice's row ``count``, the number of rows ``before`` it in its group, and the group's ``total``."""
    window = Window.partitionBy(*group_cols)
    offset = F.sum("count").over(window.orderBy("slice")) - col("count")
    return (
        df.groupBy(*group_cols, "slice")
        .count()
        .withColumns({"before": offset, "total": F.sum("count").over(window)})
    )


def _rank(slice_window: Window) -> Column:
    return col("before") + row_number().over(slice_window) - 1
