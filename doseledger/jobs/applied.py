"""Track which changes from an append-only change feed have been applied."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from doseledger.operators.joins import union_all
from doseledger.sources.store import StoredTable
from doseledger.sources.workspace import checkpoint_rows

CHANGE_KEY = ["feed", "change_id"]


class AppliedChangeLog:
    """A table of applied change ids. Changes arrive out of order, so a high-water mark is not sufficient."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = StoredTable(spark, path)

    def pending(self, changes_df: DataFrame, feed: str) -> DataFrame:
        """Checkpoint and return the feed's changes that are not yet in the log."""
        feed_df = changes_df.withColumn("feed", lit(feed))
        return checkpoint_rows(
            feed_df.join(self._table.read(), CHANGE_KEY, "anti")
            if self._table.exists()
            else feed_df
        )

    def add(self, *pending_dfs: DataFrame) -> None:
        """Mark changes as applied. Call this last; an earlier failure replays them, so updates must be idempotent."""
        self._table.append(
            union_all(
                changes_df.select(CHANGE_KEY) for changes_df in pending_dfs
            ).distinct()
        )
