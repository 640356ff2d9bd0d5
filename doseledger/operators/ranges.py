"""Binned range joins, which match values to their enclosing ranges without a nested loop join."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, floor, greatest, least, lit, sequence


@dataclass(frozen=True)
class RangeBins:
    """Equal-width bins from 0 to ``top``. Out-of-range values are clamped to the first or last bin."""

    width: int
    top: int

    def of(self, value: Column) -> Column:
        return floor(greatest(least(value, lit(self.top)), lit(0)) / self.width)


def range_join(
    df: DataFrame,
    value: Column,
    ranges: DataFrame,
    low: Column,
    high: Column,
    bins: RangeBins,
    how: str = "inner",
) -> DataFrame:
    """Join each row to the ranges with ``low <= value <= high``.

    Each range is exploded into every bin that it overlaps, which turns the comparison into an
    equi-join on the bin.
    """
    overlapping_bins = sequence(bins.of(low), bins.of(high))
    binned_ranges = ranges.filter(low <= high).withColumn(
        "_band", explode(overlapping_bins)
    )
    return df.join(
        binned_ranges, (bins.of(value) == col("_band")) & value.between(low, high), how
    ).drop("_band")
