"""Merge changes into a large table by rewriting only the affected id range partitions."""

from bisect import bisect_right
from collections.abc import Sequence
from itertools import groupby
from math import isqrt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    get,
    isnull,
    lit,
    split,
    when,
    xxhash64,
)

from doseledger.operators.changes import with_null_change_id, get_unapplied_changes
from doseledger.operators.skew import build_hot_key_condition
from doseledger.operators.tasks import get_partition_count
from doseledger.settings import COMPACTION_PERCENT, RANGE_ROWS
from doseledger.sources.files import FolderClient
from doseledger.sources.store import StoredTable
from doseledger.sources.workspace import checkpoint_rows

# Target range size is this factor times sqrt(row count), so partition count and rewrite cost both grow sublinearly.
RANGE_SIZE_SQRT_FACTOR = 6
SAMPLES_PER_RANGE = 16

_RANGE = "_from_id"
_RANGE_NO = "_range_no"
_LEAST_ID = -(2**63)


class RangePartitionedTable(StoredTable):
    """A table with one row per integer id, range-partitioned with each partition named after its lower bound.

    Boundaries are based on id counts, so gaps and clusters in the ids do not cause skew, and a range that grows
    too large is split. The partition folder names are the only record of the boundaries.
    """

    def __init__(self, spark: SparkSession, path: str, key: str):
        super().__init__(spark, path, key=[key], partition_by=_RANGE)
        self._id = key

    def start(self, df: DataFrame) -> None:
        """Initialise the table with the distinct rows of ``df``, each with a null ``last_change_id``."""

        def compute_range_size() -> int:
            return max(
                RANGE_ROWS.of(self.spark), RANGE_SIZE_SQRT_FACTOR * isqrt(df.count())
            )

        FolderClient(self.spark, self.path).settle("range_rows", compute_range_size)
        bounds = self._divided(df, [_LEAST_ID])
        is_hot_key = build_hot_key_condition(df, [self._id])
        if is_hot_key is not None:
            # All duplicates of a row are shuffled to the same task, so deduplicate hot keys first to limit skew.
            df = df.filter(~is_hot_key).unionByName(df.filter(is_hot_key).distinct())
        deduplicated_df = (
            self._gathered(with_null_change_id(df), bounds, len(bounds))
            .distinct()
            .drop(_RANGE_NO)
        )
        self.replace(
            deduplicated_df.sortWithinPartitions(_RANGE, self._id), keep_order=True
        )

    def merge(self, changes_df: DataFrame) -> None:
        """Atomically apply the changes that are newer than their target rows. Unaffected ranges are not read.

        With the ``foldPercent`` setting, changed rows are written as deltas (merge-on-read), and a range is
        compacted only once enough have accumulated. Readers see them immediately, at the cost of a join.
        """
        bounds = sorted({_LEAST_ID, *map(int, self.partitions())})
        affected_df = self.read(self.partitions_of(self._in_ranges(changes_df, bounds)))
        updates_df = checkpoint_rows(
            self._in_ranges(
                get_unapplied_changes(changes_df, affected_df, self._id), bounds
            )
        )
        changed_ranges = self.partitions_of(updates_df)
        compaction_percent = COMPACTION_PERCENT.of(self.spark)
        if changed_ranges and compaction_percent:
            self.upsert(updates_df)
            if ranges_to_compact := self._due(changed_ranges, compaction_percent):
                df = self.read(ranges_to_compact)
                self.replace_partitions(self._in_ranges(df, self._divided(df, bounds)))
        elif changed_ranges:
            # Range sizes are estimated from sampled ids, so growth is only detectable in ranges that receive one.
            candidates_df = self.read(
                self.partitions_of(updates_df.filter(self._is_drawn()))
            )
            new_bounds = self._divided(
                candidates_df.select(self._id).union(updates_df.select(self._id)),
                bounds,
            )
            self._copy_with(
                self.read(changed_ranges),
                updates_df,
                new_bounds,
                len(changed_ranges) + len(new_bounds) - len(bounds),
            )

    def _copy_with(
        self,
        df: DataFrame,
        updates_df: DataFrame,
        bounds: Sequence[int],
        num_ranges: int,
    ) -> None:
        """Rewrite ranges (copy-on-write). Updates are co-partitioned with the rows they replace to avoid a join."""
        new_df = updates_df.select(*df.columns, lit(True).alias("_is_new"))
        combined_df = self._gathered(
            df.withColumn("_is_new", lit(False)).unionByName(new_df), bounds, num_ranges
        )
        flagged_df = combined_df.withColumn(
            "_has_new",
            F.max("_is_new").over(Window.partitionBy(_RANGE, self._id, _RANGE_NO)),
        )
        merged_df = flagged_df.filter(
            col("_is_new") | ~col("_has_new") | isnull(self._id)
        ).drop("_is_new", "_has_new")
        self.replace_partitions(merged_df.drop(_RANGE_NO), keep_order=True)

    def _gathered(
        self, df: DataFrame, bounds: Sequence[int], num_ranges: int
    ) -> DataFrame:
        """Assign whole ranges to tasks round-robin. ``num_ranges`` is the number of ranges present in ``df``."""
        indexed_df = df.withColumn(
            _RANGE_NO, _binary_search_floor(bounds, col(self._id))
        )
        num_partitions = get_partition_count(
            self.spark, num_ranges * self._range_rows()
        )
        return indexed_df.repartitionById(num_partitions, _RANGE_NO).withColumn(
            _RANGE, get(_array_literal(bounds), _RANGE_NO)
        )

    def _due(self, changed_ranges: set[str], compaction_percent: int) -> set[str]:
        """Return the changed ranges due for compaction. Every folder of a range after the first holds deltas."""
        delta_paths = [
            path
            for name, paths in self.partitions().items()
            if name in changed_ranges
            for path in paths[1:]
        ]
        if not delta_paths:
            return changed_ranges
        delta_counts_df = (
            self.spark.read.load(
                delta_paths, "parquet", f"{_RANGE} long", basePath=self.path
            )
            .groupBy(_RANGE)
            .count()
        )
        return self.partitions_of(
            delta_counts_df.filter(
                col("count") * 100 >= compaction_percent * self._range_rows()
            )
        )

    def _range_rows(self) -> int:
        return int(
            FolderClient(self.spark, self.path).settle(
                "range_rows", lambda: RANGE_ROWS.of(self.spark)
            )
        )

    def _is_drawn(self) -> Column:
        return xxhash64(self._id) % max(1, self._range_rows() // SAMPLES_PER_RANGE) == 0

    def _divided(self, df: DataFrame, bounds: Sequence[int]) -> list[int]:
        """Return ``bounds`` plus split points for ranges at least twice the target size, estimated by sampling ids."""
        sampled_ids = sorted(
            df.select(self._id)
            .filter(self._is_drawn())
            .distinct()
            .toArrow()[0]
            .to_pylist()
        )
        ids_by_range = (
            list(ids)
            for _, ids in groupby(
                sampled_ids, lambda row_id: bisect_right(bounds, row_id)
            )
        )
        split_slice = slice(SAMPLES_PER_RANGE, 1 - SAMPLES_PER_RANGE, SAMPLES_PER_RANGE)
        return sorted(
            [*bounds, *(row_id for ids in ids_by_range for row_id in ids[split_slice])]
        )

    def _in_ranges(self, df: DataFrame, bounds: Sequence[int]) -> DataFrame:
        return df.withColumn(
            _RANGE,
            get(_array_literal(bounds), _binary_search_floor(bounds, col(self._id))),
        )


def _array_literal(values: Sequence[int]) -> Column:
    """Build a bigint array from a single string literal, which Spark constant-folds during planning."""
    return split(lit(",".join(map(str, values))), ",").cast("array<bigint>")


def _binary_search_floor(sorted_values: Sequence[int], value: Column) -> Column:
    """Return the 0-based index of the last element less than or equal to ``value``, or 0 if there is none."""
    sorted_array = _array_literal(sorted_values)
    steps = lit(
        [1 << power for power in reversed(range(len(sorted_values).bit_length()))]
    )

    def advance(index: Column, step: Column) -> Column:
        return when(get(sorted_array, index + step) <= value, index + step).otherwise(
            index
        )

    return aggregate(steps, lit(0), advance)
