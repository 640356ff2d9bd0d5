"""Hot key detection and skew-tolerant joins."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from doseledger.operators.joins import hashed_join
from doseledger.settings import HOT_KEY_ROWS, SHUFFLE_PARTITIONS

log = logging.getLogger(__name__)

# A hot key has at least the average shuffle partition's row count divided by this, which bounds the number of hot keys.
HOT_KEY_SHARE_DIVISOR = 4
SAMPLED_ROWS_PER_HOT_KEY = 100


def build_hot_key_condition(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate that matches the hot keys of ``rows``, or None if there are none.

    The predicate works on any DataFrame with the same key columns, and handles null keys.
    """
    key_hash = xxhash64(*keys)
    hot_hashes = find_hot_values(rows.select(*keys), key_hash)
    return key_hash.isin(hot_hashes) if hot_hashes else None


def find_hot_values(rows: DataFrame, value: Column) -> list:
    """Return the values that are hot by both row count and share of all rows. ``value`` must not be null.

    Counts are estimated from a sample. This affects only where rows are processed, never the query result.
    """
    hot_threshold = HOT_KEY_ROWS.of(rows.sparkSession)
    fraction = min(1.0, SAMPLED_ROWS_PER_HOT_KEY / hot_threshold)
    max_hot_values = HOT_KEY_SHARE_DIVISOR * max(
        SHUFFLE_PARTITIONS.of(rows.sparkSession), SHUFFLE_PARTITIONS.default
    )
    sample_counts = (
        rows.sample(fraction, seed=0)
        .select(value.alias("value"))
        .rollup("value")
        .count()
    )
    # The rollup's grand total sorts first, and at most ``max_hot_values`` values can reach the minimum share of it.
    top_counts = (
        sample_counts.filter(col("count") >= hot_threshold * fraction)
        .orderBy(desc("count"), "value")
        .take(max_hot_values + 1)
    )
    hot_values = [
        row.value
        for row in top_counts[1:]
        if row["count"] * max_hot_values >= top_counts[0]["count"]
    ]
    log.info("Found %d hot values of %s", len(hot_values), ", ".join(rows.columns))
    return hot_values


def salted_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str,
    is_hot: Column | None,
    salt: Column | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join, salting the hot keys of ``rows`` across all shuffle partitions.

    Only the hot-key rows of ``other`` are replicated. The salt defaults to the row's input partition id: unlike
    a row hash it also spreads exact duplicates, and unlike a random number it is stable across task retries.
    However, it blocks predicate pushdown, which a hash does not.
    """
    if is_hot is None:
        return rows.join(other, list(keys), how)
    num_salts = SHUFFLE_PARTITIONS.of(rows.sparkSession)
    salt = pmod(spark_partition_id() if salt is None else salt, lit(num_salts)).cast(
        "int"
    )
    salted = rows.withColumn("_salt", when(is_hot, salt).otherwise(0))
    salt_values = sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0))
    replicated = other.withColumn("_salt", explode(salt_values))
    return hashed_join(salted, replicated, [*keys, "_salt"], how).drop("_salt")


def skew_split_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str,
    is_hot: Column | None,
) -> DataFrame:
    """Like ``salted_join``, but requires one row per key in ``other`` and allows predicate pushdown to both sides.

    Hot-key rows are not shuffled. Their matches in ``other``, at most one per hot key, are broadcast instead.
    """
    if is_hot is None:
        return rows.join(other, list(keys), how)
    hot_joined = rows.filter(is_hot).join(
        broadcast(other.filter(is_hot)), list(keys), how
    )
    return rows.filter(~is_hot).join(other, list(keys), how).unionByName(hot_joined)
