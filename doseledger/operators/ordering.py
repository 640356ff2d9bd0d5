"""Skew-tolerant ordering and numbering of rows within groups."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lead,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from doseledger.operators.joins import hashed_join
from doseledger.operators.lookups import materialize_lookup
from doseledger.sources.workspace import checkpoint_rows

# Output column -> (source column, row offset). A positive offset is a lead, a negative one a lag.
Neighbours = Mapping[str, tuple[str, int]]


def first_row(columns: Sequence[str], order_by: Sequence[Column]) -> Column:
    """Return an aggregate for a struct of ``columns`` from the group's first row by ascending ``order_by``, nulls last.

    Unlike a ranking window, it is partially aggregated before the shuffle.
    """
    sort_key = [part for value in order_by for part in (value.isNull(), value)]
    return min_by(struct(*columns), struct(*sort_key))


def number_rows(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
    is_hot: Column | None,
    neighbours: Neighbours | None = None,
) -> DataFrame:
    """Add a 1-based bigint row number per group as ``output_col``, plus the lag and lead columns in ``neighbours``.

    Equivalent to ``row_number``, ``lag`` and ``lead``, but groups that match ``is_hot`` are sorted
    across many tasks instead of one. ``order_by`` must have no ties within a group.
    """
    neighbours = neighbours or {}
    if is_hot is None:
        return _number_with_window(df, group_cols, order_by, output_col, neighbours)
    non_hot_df = _number_with_window(
        df.filter(~is_hot), group_cols, order_by, output_col, neighbours
    )
    numbered = hot_df = _number_with_range_partitions(
        df.filter(is_hot), group_cols, order_by, output_col
    )
    for alias, (column, offset) in neighbours.items():
        shifted = numbered.select(
            "_group",
            (col(output_col) - offset).alias(output_col),
            col(column).alias(alias),
        )
        hot_df = hot_df.join(shifted, ["_group", output_col], "left")
    return non_hot_df.unionByName(hot_df.drop("_group"))


def _number_with_window(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
    neighbours: Neighbours,
) -> DataFrame:
    window = Window.partitionBy(*group_cols).orderBy(*order_by)
    lead_cols = {
        alias: lead(column, offset).over(window)
        for alias, (column, offset) in neighbours.items()
    }
    return df.withColumns(
        {output_col: F.row_number().over(window).cast("bigint"), **lead_cols}
    )


def _number_with_range_partitions(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Number rows within sorted range partitions, offset by the group's row count in earlier partitions.

    The partitions are checkpointed because they are read twice and their range bounds come from a sample.
    """
    sorted_df = df.repartitionByRange(*group_cols, *order_by).sortWithinPartitions(
        *group_cols, *order_by
    )
    position_cols = {
        "_slice": spark_partition_id(),
        "_place": monotonically_increasing_id(),
    }
    # Struct equality is null-safe, so groups with a null key still match in the join.
    partitioned = checkpoint_rows(sorted_df.withColumns(position_cols)).withColumn(
        "_group", struct(*group_cols)
    )

    sizes = partitioned.groupBy("_group", "_slice").agg(
        count("*").alias("size"), F.max("_place").alias("end")
    )
    running_count = F.sum("size").over(Window.partitionBy("_group").orderBy("_slice"))
    offsets = materialize_lookup(
        sizes.select("_group", "_slice", (running_count - col("end")).alias("_offset"))
    )
    row_number = col("_place") + col("_offset")
    return hashed_join(partitioned, offsets, ["_group", "_slice"]).select(
        *df.columns, "_group", row_number.alias(output_col)
    )
