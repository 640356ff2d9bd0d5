"""Exact percentiles computed from a histogram, so only each group's distinct values are sorted."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when


def with_running_totals(
    histogram: DataFrame, group_cols: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Add the cumulative and total counts per group that ``centile`` needs to a histogram of ``value_col``."""
    window = Window.partitionBy(*group_cols)
    return histogram.withColumns(
        {
            "_at_or_below": F.sum(count_col).over(window.orderBy(value_col)),
            "_total": F.sum(count_col).over(window),
        }
    )


def centile(value_col: str, percent: int) -> Column:
    """Return an aggregate for the smallest value with at least ``percent`` percent of the group at or below it."""
    return F.min(
        when(col("_at_or_below") * 100 >= col("_total") * percent, col(value_col))
    )
