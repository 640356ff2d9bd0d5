"""Change data capture (CDC). Each change is a full row image, and the highest ``change_id`` takes precedence."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit, max_by, struct

from doseledger.operators.joins import prevent_broadcast
from doseledger.operators.lookups import lookup_join


def get_latest_changes(changes: DataFrame, key: str) -> DataFrame:
    """Return the latest change for each key, using partial aggregation before the shuffle."""
    state = struct(*(column for column in changes.columns if column != key))
    return (
        changes.groupBy(key)
        .agg(max_by(state, "change_id").alias("state"))
        .select(key, "state.*")
    )


def with_null_change_id(df: DataFrame) -> DataFrame:
    """Add a null ``last_change_id`` column to an initial snapshot."""
    return df.withColumn("last_change_id", lit(None).cast("bigint"))


def get_unapplied_changes(changes: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Return each key's latest change as a row to upsert, if it is newer than the target's ``last_change_id``.

    Dropping stale changes makes applying them idempotent and order-independent.
    """
    latest = get_latest_changes(changes, key).withColumnRenamed(
        "change_id", "last_change_id"
    )
    applied = (
        target.filter(isnotnull("last_change_id"))
        .select(key, "last_change_id")
        .toDF("key", "applied_id")
    )
    is_stale = (col(key) == col("key")) & (col("last_change_id") <= col("applied_id"))
    return latest.join(prevent_broadcast(applied), is_stale, "anti").select(
        target.columns
    )


def upsert_rows(target: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Upsert ``updates``, which has one row per key, replacing all rows of ``target`` with a matching key."""
    return updates.select(target.columns).unionByName(
        lookup_join(target, updates.select(key), key, "anti")
    )
